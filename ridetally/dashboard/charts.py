"""Chart aggregations. Functions that take facts also accept daily aggregates, unless noted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when

from ridetally.dashboard.tallies import as_aggregates
from ridetally.functions.dates import MONTH_LABELS, day_type, month_label
from ridetally.functions.numbers import percent, percent_change, ratio, sum_or_zero


def trend(facts: DataFrame) -> DataFrame:
    """Sum ridership by date and mode. Missing dates are not filled in."""
    return facts.groupBy("date", "transport_type").agg(
        sum_or_zero("ridership").alias("ridership")
    )


def average_by_day_type(facts: DataFrame) -> DataFrame:
    """Average ridership by mode and day type (weekday or weekend)."""
    return _average_by_mode(facts, day_type("date").alias("day_type"))


def average_by_month(facts: DataFrame) -> DataFrame:
    """Average ridership by mode and calendar month, across all years."""
    label = month_label("month").alias("month_label")
    averages = _average_by_mode(facts, F.month("date").alias("month"))
    return averages.select(
        "transport_type", "month", label, "value_count", "avg_ridership"
    )


def heatmap(facts: DataFrame) -> DataFrame:
    """Pivot total ridership per `year` into columns `jan` to `dec`. Months with no rows are null."""
    monthly_totals = facts.groupBy("year", F.month("date").alias("month")).agg(
        sum_or_zero("ridership").alias("riders")
    )
    month_cols = [
        F.max(when(col("month") == month, col("riders"))).alias(label.lower())
        for month, label in enumerate(MONTH_LABELS, start=1)
    ]
    return monthly_totals.groupBy("year").agg(*month_cols)


def share(facts: DataFrame) -> DataFrame:
    """Return each mode's total ridership and its percentage of the grand total."""
    totals = facts.groupBy("transport_type").agg(
        sum_or_zero("ridership").alias("total_ridership")
    )
    grand_total = totals.select(F.sum("total_ridership")).scalar()
    return totals.withColumn("share_pct", percent("total_ridership", grand_total))


def totals_from_facts(facts: DataFrame) -> DataFrame:
    """Sum ridership and count rows by `year` and mode. Requires unaggregated facts."""
    return facts.groupBy("year", "transport_type").agg(
        F.sum("ridership").alias("total_ridership"), count("*").alias("fact_rows")
    )


def totals_from_summary(summary: DataFrame) -> DataFrame:
    """Count sites and sum ridership by year and mode, without scanning the fact table."""
    return summary.groupBy("year", "transport_type").agg(
        count("*").alias("sites"), F.sum("total_ridership").alias("total_ridership")
    )


def year_over_year_totals(summary: DataFrame) -> DataFrame:
    """Compare each mode's yearly total with the immediately preceding year, if present."""
    prior_year_window = (
        Window.partitionBy("transport_type").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        totals_from_summary(summary)
        .select("transport_type", "year", "total_ridership")
        .withColumn("previous_total", F.max("total_ridership").over(prior_year_window))
        .withColumn("change_pct", percent_change("total_ridership", "previous_total"))
    )


def top_sites(facts: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` sites by ridership per year and mode, with their share of the total.

    Requires unaggregated facts.
    """
    keys = ["year", "transport_type"]
    sites = facts.groupBy(*keys, "site_id").agg(
        sum_or_zero("ridership").alias("total_ridership")
    )
    totals = sites.groupBy(*keys).agg(F.sum("total_ridership").alias("all_riders"))
    # Filter on the rank before anything else uses the window, so that each task shuffles only
    # its local top N rows.
    rank_window = Window.partitionBy(*keys).orderBy(desc("total_ridership"), "site_id")
    rank = row_number().over(rank_window)
    return (
        sites.select(*keys, rank.alias("place"), "site_id", "total_ridership")
        .filter(col("place") <= top_n)
        .join(totals, keys)
        .withColumn("share_pct", percent("total_ridership", "all_riders"))
        .drop("all_riders")
    )


def _average_by_mode(facts: DataFrame, period: Column) -> DataFrame:
    value_count = F.sum("value_count")
    return (
        as_aggregates(facts)
        .groupBy("transport_type", period)
        .agg(
            value_count.alias("value_count"),
            ratio(F.sum("ridership"), value_count).alias("avg_ridership"),
        )
    )
