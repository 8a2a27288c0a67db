"""Fetch pages from a paginated feed service and land them for the extract stage."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    length,
    lit,
    max_by,
    sequence,
    when,
    zeroifnull,
)

from ridetally.feeds.definitions import Feed, PerFeed, union_feeds
from ridetally.feeds.extract import count_records
from ridetally.operators.columns import empty_dataframe, union_by_name
from ridetally.operators.joins import join_lookup
from ridetally.operators.ordering import with_position
from ridetally.runtime import checkpoint, materialize
from ridetally.sources.services import REQUEST_KEY, RESPONSE_SCHEMA, FeedService
from ridetally.sources.small_files import SmallFiles
from ridetally.sources.tables import table_path

PAGE_SIZE = 1000


def crawl(
    service: FeedService,
    feed: Feed,
    sites: DataFrame,
    page_size: int = PAGE_SIZE,
    row_limit: int | None = None,
    after_page_id: int = 0,
) -> DataFrame:
    """Fetch every page of each site's feed, up to `row_limit` records, and return the responses.

    Pagination ends only at a well-formed empty page directly after the last record. Failed and
    malformed pages are retried, as are pages with fewer records than expected at their offset. A
    site is complete if and only if all its responses are `ok`. Page ids increase with the offset.
    """
    sites_df = checkpoint(
        with_position(sites.select("site_id").distinct(), ["site_id"])
    )
    offset = col("page_offset")
    record_count = col("record_count")
    size = (
        lit(page_size)
        if row_limit is None
        else least(lit(page_size), row_limit - offset)
    )

    def fetch_pages(offsets_df: DataFrame) -> DataFrame:
        page_id = after_page_id + offset * col("group_rows") + col("position")
        requests_df = offsets_df.join(sites_df, "site_id").filter(size > 0)
        columns = [
            page_id.alias("page_id"),
            size.alias("page_size"),
            *offsets_df.columns,
        ]
        responses_df = service.fetch(
            requests_df.select(*columns), partial(count_records, feed)
        )
        return materialize(responses_df, "responses")

    # The feed length is not known in advance, so request pages in batches that double in size.
    # Stop fetching a site once an entire multi-page batch returns nothing usable.
    pages_df = empty_dataframe(sites.sparkSession, RESPONSE_SCHEMA)
    pending_df = sites_df
    first_page = 0
    while not pending_df.isEmpty():
        batch_df = fetch_pages(
            pending_df.select(
                "site_id", _offsets(first_page, 2 * first_page + 1, page_size)
            )
        )
        last_page_df = (
            batch_df.filter("ok")
            .groupBy("site_id")
            .agg(max_by(record_count, offset).alias("records"))
        )
        pages_df = pages_df.unionByName(batch_df)
        pending_df = last_page_df.filter("records > 0")
        first_page = 2 * first_page + 2

    # A truncated CSV page looks like a partial last page. Probe the next offset to tell them apart.
    end_offset = F.max(when(record_count > 0, offset + record_count))
    end_offsets_df = pages_df.groupBy("site_id").agg(end_offset.alias("page_offset"))
    probes_df = empty_dataframe(sites.sparkSession, RESPONSE_SCHEMA)
    while not (
        unconfirmed_df := end_offsets_df.filter(offset % page_size > 0)
    ).isEmpty():
        probe_batch_df = fetch_pages(unconfirmed_df)
        probes_df = probes_df.unionByName(probe_batch_df)
        same_page_df = probe_batch_df.filter(
            offset % page_size + record_count < page_size
        )
        end_offsets_df = same_page_df.groupBy("site_id").agg(
            end_offset.alias("page_offset")
        )

    lengths_df = (
        pages_df.unionByName(probes_df)
        .groupBy("site_id")
        .agg(end_offset.alias("length"))
    )
    expected_count = least(size, zeroifnull("length") - offset)
    expected_df = join_lookup(pages_df, lengths_df, ["site_id"]).withColumn(
        "min_records", expected_count
    )
    is_truncated = col("ok") & (record_count < col("min_records"))
    retried_df = fetch_pages(
        expected_df.filter(is_truncated).select(*REQUEST_KEY, "min_records")
    )
    # Null the body of a page that is still truncated, so its partial last record is never extracted.
    retried_df = retried_df.withColumn("body", when(col("ok"), col("body")))
    untruncated_df = expected_df.filter(~is_truncated).select(*pages_df.columns)
    return union_by_name(
        [untruncated_df, retried_df, probes_df.filter(zeroifnull(record_count) == 0)]
    )


def find_incomplete_sites(responses_df: DataFrame) -> DataFrame:
    """Return each incompletely fetched site, with its failed request count as `unanswered`."""
    return (
        responses_df.filter("NOT ok")
        .groupBy("site_id")
        .agg(count("*").alias("unanswered"))
    )


def get_last_page_id(spark: SparkSession, feed: Feed, output_dir: str) -> int:
    """Return the feed's highest landed page id, or 0. The next crawl assigns ids after it."""
    if not SmallFiles(spark, output_dir).exists(f"{feed.pages_table}.parquet"):
        return 0
    return (
        _read_landed_responses(spark, feed, output_dir)
        .agg(zeroifnull(F.max("page_id")))
        .first()[0]
    )


def land_responses(responses_df: DataFrame, feed: Feed, output_dir: str) -> DataFrame:
    """Append the responses to the feed's pages table and return the full table.

    Accepted responses go to the `ok=true` partition. Failed requests go to `ok=false`,
    where they can be reported and retried.
    """
    responses_df.write.parquet(
        table_path(output_dir, feed.pages_table), "append", partitionBy="ok"
    )
    return _read_landed_responses(responses_df.sparkSession, feed, output_dir)


def summarize_requests(response_dfs: PerFeed) -> DataFrame:
    """Return each request's attempt count, and the status and size of its last response."""
    body_chars = length("body").cast("bigint").alias("body_chars")
    columns = [*REQUEST_KEY, "attempts", "ok", "page_id", "http_status", body_chars]
    return union_feeds(response_dfs, lambda df, _: df.select(*columns))


def _read_landed_responses(
    spark: SparkSession, feed: Feed, output_dir: str
) -> DataFrame:
    return spark.read.schema(RESPONSE_SCHEMA).parquet(
        table_path(output_dir, feed.pages_table)
    )


def _offsets(first_page: int, last_page: int, page_size: int) -> Column:
    sequence_args = (
        lit(page * page_size).cast("bigint") for page in (first_page, last_page, 1)
    )
    return explode(sequence(*sequence_args)).alias("page_offset")
