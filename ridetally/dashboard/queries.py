"""Entry points that run the dashboard queries against the tables in a data directory."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ridetally.dashboard import charts, selection, series, variability
from ridetally.dashboard.kpis import headline, kpis
from ridetally.dashboard.publish import (
    build_chart_panels,
    build_fact_panels,
    extract_panel_points,
    publish,
    publish_kpi_lookup,
)
from ridetally.operators.columns import union_by_name
from ridetally.operators.sampling import sample_per_group
from ridetally.runtime import new_output_path
from ridetally.schemas import FACT_COLUMNS, REPORTING_YEARS
from ridetally.sources.tables import read_facts, read_modes, read_summary

YEARS = range(REPORTING_YEARS[0], REPORTING_YEARS[1] + 1)
FEED_MODES = ("subway", "bus", "ferry")


def dashboard_publish(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    modes: Sequence[str] | None = None,
) -> DataFrame:
    """Publish a selection's chart panels to the shared directory and return their data points."""
    facts = read_facts(spark, data_dir)
    mode_dim = read_modes(spark, data_dir)
    output_dir = new_output_path(spark, "dashboard")
    return extract_panel_points(
        publish(build_chart_panels(facts, mode_dim, years, modes), output_dir)
    )


def selection_drilldown(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = (2021, 2023, 2024),
    modes: Sequence[str] | None = ("subway", "ferry"),
    pattern: str = "B",
) -> DataFrame:
    """Publish a selection's outliers and searchable table, and return the union of their rows."""
    panels = build_fact_panels(read_facts(spark, data_dir), years, modes, pattern)
    published = publish(panels, new_output_path(spark, "dashboard"))
    combined = union_by_name(
        df.withColumn("panel", lit(name)) for name, df in published.items()
    )
    return combined.select("panel", "id", "row_no", *FACT_COLUMNS, "side")


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total riders, average daily riders, peak day and top mode, with display labels."""
    return headline(read_facts(spark, data_dir))


def site_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs for each site."""
    return kpis(read_facts(spark, data_dir), ["site_id"])


def kpis_for_every_filter(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = YEARS,
    modes: Sequence[str] = FEED_MODES,
) -> DataFrame:
    """Publish a lookup table of headline KPIs for every combination of year and mode filters."""
    output_dir = new_output_path(spark, "dashboard")
    return publish_kpi_lookup(read_facts(spark, data_dir), output_dir, years, modes)


def yearly_totals(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Return network-wide ridership by year and mode, from the daily fact table."""
    return charts.totals_from_facts(
        selection.select(read_facts(spark, data_dir), years)
    )


def yearly_by_mode(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = YEARS,
    modes: Sequence[str] = FEED_MODES,
) -> DataFrame:
    """Return network-wide ridership by year and mode, from the summary table."""
    return charts.totals_from_summary(
        selection.select(read_summary(spark, data_dir), years, modes)
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mode's year-over-year percentage change, from the summary table."""
    return charts.year_over_year_totals(read_summary(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide ridership by date and mode."""
    return charts.trend(read_facts(spark, data_dir))


def weekday_weekend_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mode's average daily ridership on weekdays and on weekends."""
    return charts.average_by_day_type(read_facts(spark, data_dir))


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mode's average daily ridership by calendar month, to show seasonality."""
    return charts.average_by_month(read_facts(spark, data_dir))


def monthly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total ridership with one row per year and one column per calendar month."""
    return charts.heatmap(read_facts(spark, data_dir))


def mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mode's total ridership and its percentage of the grand total."""
    return charts.share(read_facts(spark, data_dir))


def busiest_sites(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the `top_n` sites by ridership for each year and mode."""
    return charts.top_sites(read_facts(spark, data_dir), top_n)


def variability_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact box plot statistics for each mode."""
    return variability.compute_box_stats(read_facts(spark, data_dir))


def variability_outliers(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    modes: Sequence[str] | None = None,
) -> DataFrame:
    """Return the selected fact rows that are box plot outliers for their mode."""
    return variability.outliers(
        selection.select(read_facts(spark, data_dir), years, modes)
    )


def approx_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles for each mode, per year and across all years."""
    return variability.estimate_quartiles(read_facts(spark, data_dir))


def site_volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's modes from least to most volatile."""
    return variability.compute_volatility(read_facts(spark, data_dir))


def rolling_average_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row with the 7-day and 28-day trailing averages for its site and mode."""
    return series.add_rolling_averages(read_facts(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth by month and mode, using only site-days present in both years.

    This keeps site openings, closures and missing days from distorting the result.
    """
    return series.compute_like_for_like_growth(read_facts(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with ridership over twice or under half the site's recent same-weekday median."""
    return series.find_anomalies(read_facts(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available year and mode filter values, with the fact row count for each."""
    return selection.get_filter_options(
        read_facts(spark, data_dir), read_modes(spark, data_dir)
    )


def select_slice(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2021, 2023, 2024),
    modes: Sequence[str] = ("subway", "ferry"),
) -> DataFrame:
    """Return the fact rows for the given years and modes, with a label for the selection."""
    label = selection.selection_label(modes, read_modes(spark, data_dir))
    filtered = selection.select(read_facts(spark, data_dir), years, modes)
    return filtered.select(*FACT_COLUMNS, label.alias("selection_label"))


def date_range_slice(
    spark: SparkSession,
    data_dir: str,
    start_date: datetime.date = datetime.date(2021, 11, 15),
    end_date: datetime.date = datetime.date(2023, 2, 28),
) -> DataFrame:
    """Return the fact rows from `start_date` to `end_date`, inclusive."""
    return selection.filter_by_date_range(
        read_facts(spark, data_dir), start_date, end_date
    ).select(*FACT_COLUMNS)


def search_and_browse(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "^S|RR",
    years: Sequence[int] | None = None,
    modes: Sequence[str] | None = None,
) -> DataFrame:
    """Return the selected fact rows whose mode matches `pattern`, numbered newest first."""
    filtered = selection.select(read_facts(spark, data_dir), years, modes)
    return selection.number_rows_newest_first(selection.search(filtered, pattern))


def sample_rows_per_mode(
    spark: SparkSession, data_dir: str, sample_size: int = 500
) -> DataFrame:
    """Return a small, deterministic sample stratified by mode and year, for the dashboard table."""
    facts = read_facts(spark, data_dir).select("id", *FACT_COLUMNS)
    return sample_per_group(facts, ["transport_type", "year"], "id", sample_size)
