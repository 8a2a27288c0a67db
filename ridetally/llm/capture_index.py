"""A two-level index from URL keys to the byte ranges of their records.

Captures are sorted by key and range-partitioned into shards. A shard's `.cdx.gz` file is a
sequence of gzip blocks with one line per capture, `key file offset length`. Its `.idx` file is a
sparse index with one line per block, `first_key offset length`. A lookup binary-searches the
sparse index and reads only the blocks that may contain the key. The Parquet table `manifest` lists
the shards with their first and last keys.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string

from ridetally.llm import files
from ridetally.llm.batches import Batches, Columns, map_batches, iter_sorted_groups
from ridetally.runtime import shuffle_partitions

CAPTURE_SCHEMA = "key string, file string, offset bigint, length bigint"

_MANIFEST = "shard int, name string, first_key string, last_key string"
_CAPTURES_PER_BATCH = 4096

Capture = tuple[str, str, int, int]


def write_index(captures_df: DataFrame, base_dir: str, block_lines: int) -> None:
    """Write the index for `CAPTURE_SCHEMA` rows. A hot key may span multiple shards."""

    def write_shard(batches: Batches) -> Iterator[Columns]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        if not (block := list(islice(lines, block_lines))):
            return
        shard = TaskContext.get().partitionId()
        first_key = _parse_key(block[0])
        name = files.unique_file_name(f"index/{shard:05d}", "")
        with (
            files.create(base_dir, f"{name}.cdx.gz") as cdx_file,
            files.create(base_dir, f"{name}.idx") as index_file,
        ):
            while block:
                compressed = gzip.compress("".join(block).encode(), 6, mtime=0)
                index_file.write(
                    f"{_parse_key(block[0])} {cdx_file.tell()} {len(compressed)}\n".encode()
                )
                cdx_file.write(compressed)
                last_key, block = _parse_key(block[-1]), list(
                    islice(lines, block_lines)
                )
        yield [shard], [name], [first_key], [last_key]

    line_col = format_string("%s %s %s %s\n", "key", "file", "offset", "length").alias(
        "line"
    )
    lines_df = captures_df.orderBy("key", "file", "offset").select(line_col)
    map_batches(lines_df, write_shard, _MANIFEST).write.parquet(f"{base_dir}/manifest")


def find_captures(ranges_df: DataFrame, base_dir: str) -> DataFrame:
    """Return the captures in each distinct key range, from `low` to `high` inclusive."""
    spark = ranges_df.sparkSession
    # The manifest is small enough to collect: one row per task that wrote the index.
    shards = sorted(
        spark.read.schema(_MANIFEST).parquet(f"{base_dir}/manifest").collect()
    )
    names, first_keys, last_keys = (
        [shard[field] for shard in shards] for field in (1, 2, 3)
    )

    def route_to_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            requests = [
                (shard, low, high)
                for low, high in zip(*batch.to_pydict().values())
                for shard in range(
                    bisect_left(last_keys, low), bisect_right(first_keys, high)
                )
            ]
            yield list(zip(*requests))

    def search_partition(batches: Batches) -> Iterator[Columns]:
        for (shard,), requests in iter_sorted_groups(batches, "shard"):
            range_rows = (row for batch in requests for row in batch.to_pylist())
            matches = search_shard(
                base_dir, names[shard], map(itemgetter("low", "high"), range_rows)
            )
            while captures := list(islice(matches, _CAPTURES_PER_BATCH)):
                yield list(zip(*captures))

    distinct_df = ranges_df.select("low", "high").distinct()
    routed_df = map_batches(
        distinct_df, route_to_shards, "shard int, low string, high string"
    )
    partitioned_df = routed_df.repartitionById(shuffle_partitions(spark), "shard")
    return map_batches(
        partitioned_df.sortWithinPartitions("shard", "low"),
        search_partition,
        CAPTURE_SCHEMA,
    )


def search_shard(
    base_dir: str, name: str, ranges: Iterable[tuple[str, str]]
) -> Iterator[Capture]:
    """Yield a shard's captures in each key range. Ascending ranges read each block only once."""
    with files.open_file(base_dir, f"{name}.idx") as file:
        sparse_index = _parse_entries(file.read())
    with files.open_file(base_dir, f"{name}.cdx.gz") as file:
        read_cached_block = lru_cache(maxsize=2)(
            lambda offset, length: _read_block(file, offset, length)
        )
        for low, high in ranges:
            block_slice = _find_key_range(sparse_index, low, high)
            # Include the preceding block, since the range may start partway through it.
            for _, offset, length in sparse_index[
                max(block_slice.start - 1, 0) : block_slice.stop
            ]:
                captures = read_cached_block(offset, length)
                yield from captures[_find_key_range(captures, low, high)]


def _read_block(file: pa.NativeFile, offset: int, length: int) -> list[Capture]:
    return _parse_entries(gzip.decompress(file.read_at(length, offset)))


def _parse_entries(content: bytes) -> list[tuple]:
    rows = (line.split(" ") for line in content.decode().split("\n")[:-1])
    return [(*fields, int(offset), int(length)) for *fields, offset, length in rows]


def _find_key_range(entries: list[tuple], low: str, high: str) -> slice:
    get_key = itemgetter(0)
    return slice(
        bisect_left(entries, low, key=get_key), bisect_right(entries, high, key=get_key)
    )


def _parse_key(line: str) -> str:
    return line.partition(" ")[0]
