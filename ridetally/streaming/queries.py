"""Queries that backfill the streaming jobs from the tables in a data directory.

Each job receives its input in increments, stopping after each one and resuming from its
checkpoint for the next. The query returns the job's final output from the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from ridetally.feeds.definitions import SUBWAY_BUS, read_pages, read_raw
from ridetally.runtime import new_output_path
from ridetally.schemas import SUMMARY_KEY
from ridetally.sources.releases import latest_release
from ridetally.sources.tables import read_facts, read_table
from ridetally.streaming import facts, feeds, pages
from ridetally.streaming.backfill import backfill
from ridetally.warehouse.tables import FACTS, SUMMARY, Warehouse, last_id


def stream_load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch into the existing tables file by file and return the yearly summary."""
    output_dir = new_output_path(spark, "stream-load")
    warehouse = Warehouse(spark, f"{output_dir}/warehouse").adopt(data_dir)
    is_new = col("id") > last_id(warehouse.snapshot(), FACTS)
    backfill(
        lambda stream: facts.start_load_stream(
            stream, warehouse, f"{output_dir}/checkpoint", numbered_across_files=True
        ),
        [read_table(spark, data_dir, "load_batch")],
        order="line_no",
        deliveries=3,
    )
    inserted_counts = warehouse.read(FACTS).filter(is_new).groupBy(*SUMMARY_KEY).count()
    return (
        warehouse.read(SUMMARY)
        .filter(col("days") > 0)
        .join(inserted_counts, SUMMARY_KEY, "left")
        .select(
            *SUMMARY_KEY,
            "days",
            zeroifnull("count").alias("new_days"),
            "total_ridership",
        )
    )


def stream_extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from a stream of subway and bus pages and return the page ledger."""
    output_dir = new_output_path(spark, "stream-extract")
    backfill(
        lambda stream: pages.start_extract_stream(stream, SUBWAY_BUS, output_dir),
        [read_table(spark, data_dir, SUBWAY_BUS.pages_table)],
        order="page_id",
    )
    return latest_release(spark, output_dir).read(pages.PAGE_LEDGER)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses of both feeds and return daily counts of failed requests."""
    output_dir = new_output_path(spark, "stream-health")
    fetched = read_pages(spark, data_dir)
    backfill(
        lambda *streams: pages.start_feed_health_stream(
            dict(zip(fetched, streams)), output_dir
        ),
        [responses.drop("body") for responses in fetched.values()],
        order="page_id",
    )
    return latest_release(spark, output_dir).read(pages.FEED_HEALTH)


def stream_clean_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into one cleaned table, deduplicating resent values."""
    output_dir = new_output_path(spark, "stream-clean")
    raw = read_raw(spark, data_dir)
    backfill(
        lambda *streams: feeds.start_clean_stream(dict(zip(raw, streams)), output_dir),
        [
            df.select("seq", "site_id", *feed.required_fields)
            for feed, df in raw.items()
        ],
        order="seq",
    )
    return latest_release(spark, output_dir).read(feeds.CLEAN_VALUES)


def stream_latest_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream revisions and return the latest subway and bus figures per site and day."""
    output_dir = new_output_path(spark, "stream-latest")
    raw = read_table(spark, data_dir, SUBWAY_BUS.raw_table)
    backfill(
        lambda stream: feeds.start_latest_figures_stream(
            stream, SUBWAY_BUS, output_dir
        ),
        [raw.select("seq", "site_id", *SUBWAY_BUS.fields)],
        order="seq",
    )
    return feeds.latest_figures_table(SUBWAY_BUS).read(
        latest_release(spark, output_dir)
    )


def stream_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts and return the incrementally updated yearly summary."""
    output_dir = new_output_path(spark, "stream-totals")
    backfill(
        lambda stream: facts.start_yearly_totals_stream(stream, output_dir),
        [read_facts(spark, data_dir)],
        order="id",
    )
    return facts.YEARLY_TOTALS.read(latest_release(spark, output_dir))


def stream_record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts and return each day that set a new peak for its site and mode."""
    output_dir = new_output_path(spark, "stream-records")
    backfill(
        lambda stream: facts.start_record_days_stream(stream, output_dir),
        [read_facts(spark, data_dir)],
        order="id",
    )
    return latest_release(spark, output_dir).read(facts.RECORD_DAYS)
