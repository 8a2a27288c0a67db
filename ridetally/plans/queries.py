"""Entry points that run the end-to-end jobs on a data directory, writing to shared storage.

Each job uses its own warehouse, so it continues with the valid pages even if a feed has none.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ridetally.dashboard.publish import extract_panel_points
from ridetally.feeds.definitions import Feed, read_pages
from ridetally.feeds.extract import count_records
from ridetally.plans.etl import refresh, run_etl
from ridetally.plans.serving import load_and_publish
from ridetally.plans.site_refresh import fetch_and_refresh
from ridetally.runtime import new_output_path
from ridetally.schemas import FACT_COLUMNS, SUMMARY_KEY
from ridetally.sources.services import RecordedService
from ridetally.warehouse.tables import FACTS, SUMMARY, Warehouse


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, transform and load the fetched pages into a new warehouse; return its summary."""
    result = run_etl(
        spark, data_dir, new_output_path(spark, "etl"), allow_feed_down=True
    )
    return result.warehouse.read(SUMMARY).select(
        *SUMMARY_KEY, "days", "total_ridership"
    )


def refresh_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the fact table from the fetched pages with lenient cleaning, and return it."""
    output_dir = new_output_path(spark, "refresh")
    warehouse = Warehouse(spark, f"{output_dir}/warehouse").adopt(data_dir)
    result = refresh(
        warehouse, data_dir, output_dir, allow_empty=True, allow_feed_down=True
    )
    result.require_success()
    return warehouse.read(FACTS).select(*FACT_COLUMNS)


def fetch_and_refresh_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feeds, refresh the fully fetched sites, and report on every site."""
    output_dir = new_output_path(spark, "site-refresh")
    pages = read_pages(spark, data_dir)
    warehouse = Warehouse(spark, f"{output_dir}/warehouse").adopt(data_dir)

    def replay_feed(feed: Feed) -> DataFrame:
        return RecordedService(pages[feed]).fetch_all(partial(count_records, feed))

    return fetch_and_refresh(warehouse, replay_feed, output_dir)


def dashboard_from_loaded_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's data points after the batch job, and again after a refresh."""
    output_dir = new_output_path(spark, "serving")
    warehouse = Warehouse(spark, f"{output_dir}/warehouse")
    run_job = partial(
        load_and_publish, data_dir, output_dir, warehouse, f"{output_dir}/dashboard"
    )

    def run_stage(stage: str, on_demand: bool) -> DataFrame:
        points = extract_panel_points(run_job(on_demand, allow_feed_down=True))
        return points.select(lit(stage).alias("stage"), "*")

    return run_stage("loaded", on_demand=False).union(
        run_stage("refreshed", on_demand=True)
    )
