"""Time series metrics, where a series is the daily ridership of one site and mode.

Each metric needs one shuffle by series key. A series has at most one row per calendar day, so
window partitions do not grow with the number of sites or a site's input volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    trunc,
    unix_date,
    weekday,
    when,
)
from pyspark.sql.window import WindowSpec

from ridetally.functions.numbers import percent_change, ratio, to_cents
from ridetally.functions.quantiles import sorted_quantile
from ridetally.operators.columns import compute_once
from ridetally.schemas import FACT_KEY, SERIES_KEY, SUM_TYPE

# A 52-week offset compares each date with the same weekday a year earlier.
_DAYS_IN_52_WEEKS = 364


def add_rolling_averages(facts: DataFrame) -> DataFrame:
    """Add trailing averages per series over 7 and 28 calendar days, including the current day."""

    def trailing_total(days: int, agg_expr: Column) -> Column:
        # Subtract two running totals: Spark recomputes a sliding frame for every row, but
        # updates a running total incrementally.
        current_window = _series_window().rangeBetween(Window.unboundedPreceding, 0)
        lagged_window = _series_window().rangeBetween(Window.unboundedPreceding, -days)
        return agg_expr.over(current_window) - coalesce(
            agg_expr.over(lagged_window), lit(0)
        )

    rolling_totals = (
        _with_day_number(facts)
        .withColumn("cents", to_cents("ridership"))
        .select(
            *FACT_KEY,
            "ridership",
            *[
                trailing_total(days, F.sum("cents")).alias(f"cents_{days}d")
                for days in (7, 28)
            ],
            *[
                trailing_total(days, count("cents")).alias(f"values_{days}d")
                for days in (7, 28)
            ],
        )
    )
    return rolling_totals.select(
        *FACT_KEY,
        "ridership",
        ratio("cents_7d", col("values_7d") * 100).alias("avg_7d"),
        ratio("cents_28d", col("values_28d") * 100).alias("avg_28d"),
        col("values_28d").cast("int"),
    )


def compute_like_for_like_growth(facts: DataFrame) -> DataFrame:
    """Compute year-over-year change by mode and month, over site-days non-null in both years."""
    prior_year_value = F.max("ridership").over(
        _series_window().rangeBetween(-_DAYS_IN_52_WEEKS, -_DAYS_IN_52_WEEKS)
    )
    # Grouping by site first reuses the window's partitioning and avoids a distinct count.
    site_totals = (
        _with_day_number(facts.dropna(subset="ridership"))
        .withColumn("previous", prior_year_value)
        .dropna(subset="previous")
        .groupBy(*SERIES_KEY, trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("pairs"),
            F.sum("ridership").alias("current"),
            F.sum("previous").alias("previous"),
        )
    )
    return (
        site_totals.groupBy("transport_type", "month_start")
        .agg(
            F.sum("pairs").alias("pairs"),
            count("*").alias("sites"),
            F.sum("current").cast(SUM_TYPE).alias("current_total"),
            F.sum("previous").cast(SUM_TYPE).alias("previous_total"),
        )
        .withColumn("change_pct", percent_change("current_total", "previous_total"))
    )


def find_anomalies(
    facts: DataFrame, lookback_weeks: int = 8, min_history: int = 4, factor: float = 2.0
) -> DataFrame:
    """Return the fact rows with ridership above `baseline * factor` or below `baseline / factor`.

    The baseline is the series' median for the same weekday over the previous `lookback_weeks`.
    Rows are skipped unless it is positive and based on at least `min_history` values.
    """
    non_null_facts = facts.dropna(subset="ridership").select(*FACT_KEY, "ridership")
    history = collect_list("cents").over(
        _series_window("weekday").rangeBetween(-7 * lookback_weeks, -7)
    )
    with_history = (
        _with_day_number(non_null_facts)
        .withColumns({"cents": to_cents("ridership"), "weekday": weekday("date")})
        .withColumn("history", history)
        .filter(size("history") >= min_history)
        .withColumn("history", sort_array("history"))
    )
    cents, baseline = col("cents"), col("usual")
    side = when(cents > baseline * factor, "high").when(
        cents * factor < baseline, "low"
    )
    return (
        compute_once(with_history, usual=sorted_quantile(col("history"), 0.5))
        .filter((baseline > 0) & side.isNotNull())
        .select(
            *non_null_facts.columns,
            (baseline / 100).alias("baseline"),
            side.alias("side"),
        )
    )


def _with_day_number(facts: DataFrame) -> DataFrame:
    return facts.withColumn("day_number", unix_date("date"))


def _series_window(*extra_partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY, *extra_partition_cols).orderBy("day_number")
