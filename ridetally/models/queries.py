"""Entry points that run each model on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.feeds.definitions import FERRY
from ridetally.models.forecast import backtest, forecast_ahead
from ridetally.models.gap_filling import interpolate_by_weekday
from ridetally.models.level_shifts import segment_by_level
from ridetally.models.monthly_index import fit_monthly_index
from ridetally.models.profiles import cluster_profiles
from ridetally.models.terminals import impute_terminal
from ridetally.models.trends import fit_trends
from ridetally.models.trimming import trim_outliers
from ridetally.sources.tables import read_facts, read_table


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's weekday and weekend ridership after iterative outlier removal."""
    return trim_outliers(read_facts(spark, data_dir))


def monthly_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each mode's monthly ridership into site levels and a network-wide index."""
    return fit_monthly_index(read_facts(spark, data_dir))


def forecast_daily_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the four-week forecast on the most recent days of each series."""
    return backtest(read_facts(spark, data_dir))


def forecast_next_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast ridership for the four weeks after each series' last observation."""
    return forecast_ahead(read_facts(spark, data_dir))


def impute_missing_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing ferry terminal count from the other terminal's count."""
    return impute_terminal(read_table(spark, data_dir, FERRY.raw_table), FERRY)


def cluster_weekly_profiles(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster the series by their day-of-week ridership profile."""
    return cluster_profiles(read_facts(spark, data_dir), num_clusters)


def site_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend and a weekend effect for every site and mode."""
    return fit_trends(read_facts(spark, data_dir))


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing days in each series by interpolating within the same day of the week."""
    return interpolate_by_weekday(read_facts(spark, data_dir))


def ridership_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into constant-level segments of at least four weeks, with their levels."""
    return segment_by_level(read_facts(spark, data_dir))
