"""Audits of the stored tables: feed reconciliation, freshness, summary drift and date gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    equal_null,
    explode,
    greatest,
    isnull,
    lag,
    lit,
    min_by,
    row_number,
    to_date,
    when,
    year,
)

from ridetally.feeds.cleaning import get_accepted_rows, parse_feed, strict
from ridetally.feeds.definitions import Feed, PerFeed
from ridetally.functions.dates import is_in_years
from ridetally.functions.numbers import to_stored_ridership
from ridetally.operators.columns import unpivot_modes, union_by_name
from ridetally.schemas import REPORTING_YEARS, SERIES_KEY, SUMMARY_KEY, YearSpan

_OUTCOMES = ("matching", "differing", "feed_only", "stored_only")


def reconcile(
    raw_df: DataFrame,
    feed: Feed,
    facts_df: DataFrame,
    years: YearSpan = REPORTING_YEARS,
) -> DataFrame:
    """Count the matching, differing, feed-only and stored-only days per site, year and mode.

    The feed's value for a day comes from its first valid row, as in a strict load.
    """

    def classify_outcome(mode: str) -> Column:
        matches_mode = col("transport_type") == mode
        feed_value = min_by(mode, "seq")
        is_stored = count_if(matches_mode) > 0
        stored_value = F.max(when(matches_mode, col("ridership")))
        return (
            when(feed_value.isNull(), when(is_stored, "stored_only"))
            .when(~is_stored, "feed_only")
            .when(to_stored_ridership(feed_value) == stored_value, "matching")
            .otherwise("differing")
        )

    in_year_range = is_in_years("date", range(years[0], years[1] + 1))
    stored_df = facts_df.filter(col("transport_type").isin(*feed.modes) & in_year_range)
    # A single aggregation selects each day's first feed row and compares it with the stored facts.
    daily_df = (
        union_by_name([get_accepted_rows(raw_df, feed, strict, years), stored_df])
        .groupBy("site_id", "date")
        .agg(*[classify_outcome(mode).alias(mode) for mode in feed.modes])
    )
    outcome_counts = [
        count_if(col("outcome") == name).alias(name) for name in _OUTCOMES
    ]
    return (
        unpivot_modes(daily_df, ["site_id", "date"], feed.modes, "outcome")
        .dropna(subset="outcome")
        .groupBy("site_id", year("date").alias("year"), "transport_type")
        .agg(*outcome_counts)
    )


def compute_freshness(raw_feeds: PerFeed, facts_df: DataFrame) -> DataFrame:
    """Compute how many days the stored facts lag behind the feed for each series it reports.

    Valid rows from all years are included, except those dated after their arrival date.
    `last_stored` and `days_behind` are null for a series that was never loaded.
    """

    def get_latest_feed_dates(raw_df: DataFrame, feed: Feed) -> DataFrame:
        valid_df = parse_feed(raw_df, feed).filter(strict(feed).fault.isNull())
        by_site = valid_df.filter(col("day") <= to_date("received_at")).groupBy(
            "site_id"
        )
        modes = explode(lit(list(feed.modes)))
        return by_site.agg(F.max("day").alias("last_sent")).withColumn(
            "transport_type", modes
        )

    last_sent_df = union_by_name(
        get_latest_feed_dates(df, feed) for feed, df in raw_feeds.items()
    )
    last_stored_df = facts_df.groupBy(*SERIES_KEY).agg(
        F.max("date").alias("last_stored")
    )
    days_behind = datediff(greatest("last_sent", "last_stored"), "last_stored")
    return last_sent_df.join(last_stored_df, SERIES_KEY, "left").withColumn(
        "days_behind", days_behind
    )


def find_summary_drift(facts_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Return the summary rows that are `missing`, `orphan` (no matching facts) or `stale`."""
    actual_df = facts_df.groupBy(*SUMMARY_KEY).agg(
        F.sum("ridership").alias("actual_total"), lit(True).alias("has_facts")
    )
    stored_df = summary_df.select(
        *SUMMARY_KEY,
        col("total_ridership").alias("stored_total"),
        lit(True).alias("has_row"),
    )
    status = (
        when(isnull("has_row"), "missing")
        .when(isnull("has_facts"), "orphan")
        .when(~equal_null("stored_total", "actual_total"), "stale")
    )
    return (
        actual_df.join(stored_df, SUMMARY_KEY, "full")
        .select(*SUMMARY_KEY, status.alias("status"), "stored_total", "actual_total")
        .dropna(subset="status")
        .withColumn("difference", col("actual_total") - col("stored_total"))
    )


def gaps(facts_df: DataFrame) -> DataFrame:
    """Return the date ranges within each series that have no value and should be refetched."""
    # A series has at most one fact per calendar day, which bounds the window partition size.
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    previous_date = lag("date").over(series_window)
    return (
        facts_df.withColumn("place", row_number().over(series_window))
        .dropna(subset="ridership")
        .select(
            *SERIES_KEY,
            date_add(previous_date, 1).alias("gap_start"),
            date_sub("date", 1).alias("gap_end"),
            (datediff("date", previous_date) - 1).alias("gap_days"),
            (col("place") - lag("place").over(series_window) - 1).alias("null_rows"),
        )
        .filter(col("gap_days") > 0)
    )
