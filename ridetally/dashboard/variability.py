"""Variability of daily ridership: box plot statistics, outliers and volatility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    rank,
    size,
    sort_array,
    try_divide,
    when,
)

from ridetally.functions.numbers import from_cents, to_cents
from ridetally.functions.quantiles import QUARTILES, outlier_bounds, sorted_quantile
from ridetally.operators.joins import join_lookup
from ridetally.operators.quartiles import exact_quartiles
from ridetally.runtime import checkpoint
from ridetally.schemas import FACT_KEY, SERIES_KEY

_MODE_KEY = ["transport_type"]
# This sketch size keeps the rank error below 0.1% with 99% confidence.
_SKETCH_SIZE = 4096


def compute_box_stats(facts: DataFrame) -> DataFrame:
    """Compute each mode's exact quartiles, whiskers and outlier count in one scan of the facts."""
    histogram = _build_histogram(facts)
    value = col("value")
    is_inlier = value.between(*outlier_bounds(col("q1"), col("q3")))
    return (
        join_lookup(histogram, exact_quartiles(histogram, _MODE_KEY), _MODE_KEY)
        .groupBy(
            *_MODE_KEY,
            "value_count",
            *[(col(name) / 100).alias(name) for name in QUARTILES],
        )
        .agg(
            from_cents(F.min(when(is_inlier, value))).alias("lower_whisker"),
            from_cents(F.max(when(is_inlier, value))).alias("upper_whisker"),
            F.sum(when(is_inlier, 0).otherwise(col("frequency"))).alias(
                "outlier_count"
            ),
        )
    )


def outliers(
    facts: DataFrame, columns: Sequence[str] = (*FACT_KEY, "ridership")
) -> DataFrame:
    """Return `columns` for rows outside their mode's IQR bounds, with `side` set to low or high."""
    quartiles = exact_quartiles(_build_histogram(facts), _MODE_KEY)
    lower_bound, upper_bound = outlier_bounds(col("q1"), col("q3"))
    cents = to_cents("ridership")
    side = when(cents < lower_bound, "low").otherwise("high")
    return (
        join_lookup(facts.select(*columns), quartiles, _MODE_KEY)
        .filter(~cents.between(lower_bound, upper_bound))
        .select(*columns, side.alias("side"))
    )


def estimate_quartiles(facts: DataFrame) -> DataFrame:
    """Estimate each mode's quartiles per `year` and overall, in one pass using KLL sketches.

    The yearly sketches are merged for the `all` period. Counts, minimums and maximums are exact.
    """
    yearly_sketches = (
        facts.dropna(subset="ridership")
        .groupBy(*_MODE_KEY, col("year").cast("string").alias("year"))
        .agg(
            kll_sketch_agg_bigint(to_cents("ridership"), _SKETCH_SIZE).alias("sketch"),
            F.min("ridership").alias("lowest"),
            F.max("ridership").alias("highest"),
        )
    )
    merged_sketch = kll_merge_agg_bigint("sketch", _SKETCH_SIZE)
    quartile_cols = [
        (kll_sketch_get_quantile_bigint(merged_sketch, lit(p)) / 100).alias(name)
        for name, p in QUARTILES.items()
    ]
    return (
        yearly_sketches.withColumn("period", explode(array("year", lit("all"))))
        .groupBy(*_MODE_KEY, "period")
        .agg(
            kll_sketch_get_n_bigint(merged_sketch).alias("value_count"),
            F.min("lowest").alias("min_ridership"),
            *quartile_cols,
            F.max("highest").alias("max_ridership"),
        )
    )


def compute_volatility(facts: DataFrame) -> DataFrame:
    """Compute each series' `spread` (IQR divided by median) and rank it within its site.

    Rank 1 is the most stable mode. Spread and rank are null if the median is not positive.
    """
    # A series has at most one value per calendar day, so the collected array stays small.
    series_values = (
        facts.dropna(subset="ridership")
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list(to_cents("ridership"))).alias("cents"))
    )
    q1, median, q3 = (sorted_quantile(col("cents"), p) for p in QUARTILES.values())
    rank_window = Window.partitionBy("site_id").orderBy(asc_nulls_last("spread"))
    return series_values.select(
        *SERIES_KEY,
        size("cents").cast("bigint").alias("value_count"),
        (median / 100).alias("median"),
        ((q3 - q1) / 100).alias("iqr"),
        when(median > 0, try_divide(q3 - q1, median)).alias("spread"),
    ).withColumn("stability_rank", when(isnotnull("spread"), rank().over(rank_window)))


def _build_histogram(facts: DataFrame) -> DataFrame:
    """Count rows by mode and ridership value in cents. The result is far smaller than the input."""
    grouped = facts.dropna(subset="ridership").groupBy(
        *_MODE_KEY, to_cents("ridership").alias("value")
    )
    return checkpoint(grouped.agg(count("*").alias("frequency")))
