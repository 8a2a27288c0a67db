"""The extract stage: parse fetched pages into raw records and quarantine invalid pages."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from ridetally.feeds.definitions import FEEDS, Feed, PerFeed, get_spark_session
from ridetally.runtime import cached, run_concurrently
from ridetally.sources.csv_files import read_written_csv, write_csv
from ridetally.sources.pages import (
    filter_bad_pages,
    count_csv_records,
    count_json_records,
    deduplicate_pages,
    explode_page_records,
    parse_csv_pages,
    parse_json_pages,
    select_records_or_body,
)

# Exceeds any page's record count, so a single sort key can order by page and then position.
_RECORDS_PER_PAGE_ID = 10**10

# Callback run on extracted records before cleaning, for example to quarantine invalid ones.
PageValidator = Callable[[PerFeed], None]


class FeedUnavailableError(RuntimeError):
    """A feed has no valid pages. Loading only the other feeds would drop all its fact rows."""


def count_records(feed: Feed, body: str) -> int | None:
    """Count the records that `parse_pages` finds in a response body; None if it is malformed."""
    if feed.page_format == "json":
        return count_json_records(body)
    return count_csv_records(body, feed.required_fields)


def require_valid_pages(pages: PerFeed) -> None:
    """Raise `FeedUnavailableError` if any feed has no valid page.

    Each feed's scan stops at its first valid page.
    """
    for feed, responses_df in pages.items():
        if parse_pages(responses_df, feed).filter(isnull("problem")).isEmpty():
            raise FeedUnavailableError(f"the {feed.name} feed has no good page")


def parse_pages(pages: DataFrame, feed: Feed, tidy_keys: bool = False) -> DataFrame:
    """Add each page's parsed `records`, or its `problem`. CSV headers are always normalized."""
    if feed.page_format == "json":
        return parse_json_pages(pages, feed.fields, tidy_keys)
    return parse_csv_pages(pages, feed.fields, feed.required_fields)


def extract_feed(
    pages: DataFrame,
    feed: Feed,
    output_dir: str,
    tidy_keys: bool = False,
    screen: PageValidator | None = None,
) -> DataFrame:
    """Write the records of valid pages as CSV, quarantine invalid pages, and return the records.

    Pages are deduplicated and values are left unchanged. Records of a terminal feed get a
    `transport_type` column, because their fields do not identify the mode. `screen` is called on
    the records while the parsed pages are still cached, which avoids a scan of the files.
    """
    parsed_df = select_records_or_body(
        parse_pages(deduplicate_pages(pages), feed, tidy_keys)
    )
    with cached(parsed_df):
        records = explode_page_records(parsed_df)
        if feed.has_terminals:
            (mode,) = feed.modes
            records = records.withColumn("transport_type", lit(mode))
        # This write populates the cache. A concurrent write would parse the pages a second time.
        write_csv(records, f"{output_dir}/{feed.raw_table}")
        quarantine(filter_bad_pages(parsed_df), output_dir, feed.pages_table)
        if screen:
            screen({feed: _with_seq(records)})
    return _read_records(pages.sparkSession, feed, output_dir)


def extract_feeds(
    pages: PerFeed,
    output_dir: str,
    tidy_keys: bool = False,
    screen: PageValidator | None = None,
) -> PerFeed:
    """Extract all feeds concurrently and return their records, ready for cleaning."""
    jobs = [
        partial(extract_feed, pages[feed], feed, output_dir, tidy_keys, screen)
        for feed in pages
    ]
    return dict(
        zip(pages, map(_with_seq, run_concurrently(get_spark_session(pages), *jobs)))
    )


def read_extracted(spark: SparkSession, output_dir: str) -> PerFeed:
    """Read the records written by a previous extract, ready for cleaning."""
    return {feed: _with_seq(_read_records(spark, feed, output_dir)) for feed in FEEDS}


def quarantine(rows: DataFrame, output_dir: str, source: str) -> None:
    """Overwrite the quarantine output of table `source` with the given rows."""
    rows.write.parquet(f"{output_dir}/quarantine/{source}", "overwrite")


def _read_records(spark: SparkSession, feed: Feed, output_dir: str) -> DataFrame:
    mode_ddl = ", transport_type string" if feed.has_terminals else ""
    return read_written_csv(
        spark, f"{output_dir}/{feed.raw_table}", feed.record_schema + mode_ddl
    )


def _with_seq(records: DataFrame) -> DataFrame:
    """Add the `seq` sort key used by cleaning: page id first, then position in the page."""
    seq = col("page_id").cast("decimal(19,0)") * _RECORDS_PER_PAGE_ID + col("record_no")
    return records.withColumn("seq", seq.cast("decimal(30,0)"))
