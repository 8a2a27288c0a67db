"""Entry points that run the feed stages on a data directory and write to the shared directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridetally.feeds.cleaning import lenient, strict
from ridetally.feeds.definitions import (
    FEEDS,
    FERRY,
    FIELD_NAME_CORRECTIONS,
    SUBWAY_BUS,
    Feed,
    read_raw,
    union_feeds,
)
from ridetally.feeds.extract import extract_feed
from ridetally.feeds.fetch import land_responses, summarize_requests
from ridetally.feeds.transform import transform, transform_without_file
from ridetally.operators.ordering import top_n_rows
from ridetally.runtime import new_output_path, run_concurrently
from ridetally.sources.csv_files import scan_csv, write_csv
from ridetally.sources.services import RecordedService
from ridetally.sources.tables import read_table

EXTRACT_ROW_LIMIT = 6000


def paged_feed_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded request with retries, land the responses and report each outcome."""
    output_dir = new_output_path(spark, "fetch")

    def fetch_feed(feed: Feed) -> DataFrame:
        service = RecordedService(read_table(spark, data_dir, feed.pages_table))
        return land_responses(service.fetch_all(), feed, output_dir)

    response_dfs = run_concurrently(
        spark, *[partial(fetch_feed, feed) for feed in FEEDS]
    )
    return summarize_requests(dict(zip(FEEDS, response_dfs)))


def extract_subway_bus_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from the subway and bus feed's JSON pages to CSV."""
    pages_df = read_table(spark, data_dir, SUBWAY_BUS.pages_table)
    return extract_feed(pages_df, SUBWAY_BUS, new_output_path(spark, "extract"))


def extract_ferry_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from the ferry feed's CSV pages to CSV, tagged with their mode."""
    pages_df = read_table(spark, data_dir, FERRY.pages_table)
    return extract_feed(pages_df, FERRY, new_output_path(spark, "extract"))


def feed_first_rows(
    spark: SparkSession, data_dir: str, limit: int = EXTRACT_ROW_LIMIT
) -> DataFrame:
    """Return the first `limit` rows of each feed by `seq`, with the number of rows excluded."""
    return union_feeds(
        read_raw(spark, data_dir),
        lambda raw_df, _: top_n_rows(
            raw_df.select("seq", "site_id", "date"), "seq", limit
        ),
    )


def csv_write_and_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw subway and bus feed as CSV and read it back as a downstream consumer would."""
    csv_dir = new_output_path(spark, "handover")
    write_csv(read_table(spark, data_dir, SUBWAY_BUS.raw_table), csv_dir)
    csv_df = scan_csv(spark, csv_dir, line_end="\n", multi_line=True)
    id_cols = [csv_df[name].cast("bigint") for name in ("seq", "site_id")]
    return csv_df.select(*id_cols, *SUBWAY_BUS.fields, "notes").withColumnsRenamed(
        FIELD_NAME_CORRECTIONS
    )


def transform_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both raw feeds with the strict batch policy and write the clean CSV file."""
    return transform(
        read_raw(spark, data_dir), new_output_path(spark, "transform"), strict
    )


def transform_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both raw feeds leniently, tolerating unparseable counts and missing terminal counts."""
    raw_dfs = read_raw(spark, data_dir)
    return transform_without_file(raw_dfs, new_output_path(spark, "transform"), lenient)
