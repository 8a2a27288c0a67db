"""Audit queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.audits import feeds, pages, stored, versions
from ridetally.feeds.definitions import SUBWAY_BUS, read_pages, read_raw, union_feeds
from ridetally.operators.columns import union_by_name
from ridetally.sources.tables import read_facts, read_summary, read_table


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose data is missing because every response failed or was malformed."""
    return union_feeds(read_pages(spark, data_dir), pages.unanswered_requests)


def feed_field_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field names each feed has used, to detect renamed or new fields."""
    return union_feeds(read_pages(spark, data_dir), pages.field_spellings)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw rows by strict cleaning outcome, per feed and site."""
    return union_feeds(read_raw(spark, data_dir), feeds.funnel)


def cleaning_policy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that differ between the scheduled batch and the on-demand refresh."""
    raw_feeds = read_raw(spark, data_dir)
    return union_by_name(
        feeds.diff_cleaning_policies(df, feed) for feed, df in raw_feeds.items()
    )


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with conflicting subway and bus values, which a first-wins load would ignore."""
    return feeds.find_revisions(
        read_table(spark, data_dir, SUBWAY_BUS.raw_table), SUBWAY_BUS
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delays and out-of-order row counts for each site."""
    return feeds.compute_lateness(read_raw(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sites and site-days in each raw feed, to help size a load."""
    return feeds.estimate_coverage(read_raw(spark, data_dir))


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each version of the clean file to distinguish content changes from reordering."""
    return versions.compute_version_fingerprints(
        read_table(spark, data_dir, "file_versions")
    )


def file_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts added, removed or changed between consecutive versions of the clean file."""
    return versions.diff_versions(read_table(spark, data_dir, "file_versions"))


def tail_load_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the new facts that would be missed by loading only the tail of a file that grew."""
    return versions.find_keys_missed_by_tail_load(
        read_table(spark, data_dir, "file_versions")
    )


def feed_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored subway and bus facts with the raw feed, per site, year and mode."""
    raw_df = read_table(spark, data_dir, SUBWAY_BUS.raw_table)
    return stored.reconcile(raw_df, SUBWAY_BUS, read_facts(spark, data_dir))


def warehouse_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far the stored facts lag behind the feed for each site and mode."""
    return stored.compute_freshness(
        read_raw(spark, data_dir), read_facts(spark, data_dir)
    )


def summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored yearly totals that are missing, orphaned or stale."""
    return stored.find_summary_drift(
        read_facts(spark, data_dir), read_summary(spark, data_dir)
    )


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each stored series."""
    return stored.gaps(read_facts(spark, data_dir))
