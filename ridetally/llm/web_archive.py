"""Store web pages as WARC files with a capture index for byte-range reads of single records."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    length,
    lit,
    sha1,
    struct,
    when,
)

from ridetally.llm import files, urls
from ridetally.llm.batches import (
    BLOCK_BYTES,
    Batches,
    Columns,
    map_batches,
    iter_sorted_groups,
    spread,
)
from ridetally.llm.capture_index import CAPTURE_SCHEMA, find_captures, write_index
from ridetally.llm.warc_records import RECORD_SCHEMA, RESPONSE, REVISIT, Record
from ridetally.operators.joins import join_lookup
from ridetally.runtime import materialize, shuffle_partitions

_DIGEST_KEY = ["payload_digest"]
_MAX_UNICODE_CHAR = "\U0010ffff"
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class WebArchive:
    """Reader for the WARC archive in `folder`. Lookups return rows with `RECORD_SCHEMA`."""

    spark: SparkSession
    folder: str

    def lookup(self, urls_df: DataFrame) -> DataFrame:
        """Return every capture of each `url` exactly once. Null matches captures without a URL.

        URLs are matched on `urls.sort_key`, which ignores the scheme, `www.` prefix and fragment.
        """
        encoded_df = urls_df.select(urls.percent_encode("url").alias("url"))
        keys_df = encoded_df.select(urls.sort_key("url").alias("low"))
        return self._read(keys_df.withColumn("high", col("low")))

    def domain(self, name: str) -> DataFrame:
        """Return every capture from a domain and its subdomains."""
        host = urls.reversed_host(urls.host(urls.percent_encode(lit(f"//{name}"))))
        delimiters_df = self.spark.createDataFrame(pa.table({"mark": [")", ",", ":"]}))
        prefixes_df = delimiters_df.select(concat(host, "mark").alias("low"))
        return self._read(
            prefixes_df.withColumn("high", concat("low", lit(_MAX_UNICODE_CHAR)))
        )

    def pages(self, urls_df: DataFrame) -> DataFrame:
        """Look up `page_id`, `url` and `html`, resolving revisits to their response's HTML."""
        records_df = materialize(self.lookup(urls_df), "records")
        revisits_df = records_df.filter(col("record_type") == REVISIT).drop("payload")
        referenced_df = self.lookup(
            revisits_df.select(col("refers_to_url").alias("url"))
        )
        payloads_df = referenced_df.select("payload_digest", "payload").dropna()
        resolved_df = join_lookup(
            revisits_df, payloads_df.dropDuplicates(_DIGEST_KEY), _DIGEST_KEY
        )
        pages_df = records_df.filter(col("record_type") == RESPONSE).unionByName(
            resolved_df
        )
        return pages_df.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )

    def _read(self, ranges_df: DataFrame) -> DataFrame:
        folder = files.to_absolute_uri(self.spark, self.folder)
        # Co-locate adjacent records in one partition so that each task reads files sequentially.
        block_index = floor(col("offset") / BLOCK_BYTES)
        num_partitions = shuffle_partitions(self.spark)
        captures_df = find_captures(ranges_df, folder).repartition(
            num_partitions, "file", block_index
        )
        sorted_df = captures_df.sortWithinPartitions("file", "offset")
        return map_batches(sorted_df, partial(_read_records, folder), RECORD_SCHEMA)


def write_archive(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    block_lines: int = 1000,
) -> WebArchive:
    """Write one WARC record per row from `page_id`, `url` and `html`, and build the capture index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest
    `page_id` becomes a response record and the others become revisit records. Rows tied for that id
    are all responses, and a null id sorts lowest. Null HTML is written as an empty payload. URLs
    are stored percent-encoded; a null URL is stored as `about:invalid` and read back as null. Empty
    input produces an empty archive. Other columns are ignored.

    `captured_at` is the record timestamp and defaults to now. Files roll over once they reach
    `file_bytes`. The index manifest is written last and must not already exist in `folder`.
    """
    folder = files.to_absolute_uri(pages_df.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_records, folder, date, file_bytes)
    captures_df = map_batches(
        _build_records(pages_df, min_revisit_bytes), write_partition, CAPTURE_SCHEMA
    )
    write_index(materialize(captures_df, "captures"), folder, block_lines)
    return WebArchive(pages_df.sparkSession, folder)


def _build_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build each row's index `key` and `Record` fields, aggregating digests instead of payloads."""
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    digest_columns = {
        "payload_bytes": length("payload"),
        "payload_digest": sha1("payload"),
    }
    url = urls.percent_encode("url").alias("url")
    hashed_df = (
        spread(pages_df).select("page_id", url, payload).withColumns(digest_columns)
    )
    by_digest = hashed_df.filter(col("payload_bytes") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    original = F.max(struct("page_id", "url")).alias("original")
    originals_df = by_digest.agg(original, count("*").alias("n"))
    joined_df = join_lookup(
        hashed_df, originals_df.filter("n > 1"), _DIGEST_KEY, "left"
    )
    is_revisit = col("n").isNotNull() & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    fields = {
        "key": urls.sort_key("url"),
        "record_type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "refers_to": when(is_revisit, col("original.page_id")),
        "refers_to_url": when(is_revisit, col("original.url")),
        "payload": when(~is_revisit, col("payload")),
    }
    return joined_df.withColumns(fields).select("key", *Record._fields)


def _write_records(
    folder: str, date: str, file_bytes: int, batches: Batches
) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for row in zip(*batch.slice(start, _ROWS_PER_BATCH).to_pydict().values())
    )
    for first_row in rows:
        file_name = files.unique_file_name(
            f"warc/{TaskContext.get().partitionId():05d}", ".warc.gz"
        )
        captures = []
        with files.create(folder, file_name) as file:
            for key, *fields in chain([first_row], rows):
                record_bytes = Record(*fields).to_bytes(date)
                captures.append((key, file_name, file.tell(), len(record_bytes)))
                file.write(record_bytes)
                if len(captures) == _ROWS_PER_BATCH:
                    yield list(zip(*captures))
                    captures = []
                if file.tell() >= file_bytes:
                    break
        yield list(zip(*captures))


def _read_records(folder: str, batches: Batches) -> Iterator[Columns]:
    records, buffered_bytes = [], 0
    for (file_name,), capture_batches in iter_sorted_groups(batches, "file"):
        with files.open_file(folder, file_name) as file:
            for capture in chain.from_iterable(
                batch.to_pylist() for batch in capture_batches
            ):
                record_bytes = file.read_at(capture["length"], capture["offset"])
                records.append(Record.from_bytes(record_bytes))
                buffered_bytes += capture["length"] + records[-1].payload_bytes
                if buffered_bytes >= BLOCK_BYTES:
                    yield list(zip(*records))
                    records, buffered_bytes = [], 0
    yield list(zip(*records))
