"""Estimate each site's typical ridership by iteratively removing outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    when,
)

from ridetally.functions.dates import day_type
from ridetally.functions.numbers import from_cents, to_cents
from ridetally.functions.quantiles import outlier_bounds, sorted_quantile
from ridetally.operators.columns import compute_once
from ridetally.schemas import SERIES_KEY


def trim_outliers(facts_df: DataFrame) -> DataFrame:
    """Remove IQR outliers per series and day type until none remain, and summarize the inliers.

    A group has at most one value per calendar day, so it fits in one sorted array. All iterations
    run on that array, so there is a single shuffle regardless of the iteration count.
    """
    group_keys = [*SERIES_KEY, "day_type"]
    grouped_df = (
        facts_df.dropna(subset="ridership")
        .withColumn("day_type", day_type("date"))
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(to_cents("ridership"))).alias("cents"))
    )
    trimmed_df = compute_once(grouped_df, run=_inlier_range(col("cents")))
    inliers = F.slice("cents", col("run.first") + 1, "run.size")
    inlier_sum = aggregate(inliers, lit(0).cast("bigint"), lambda acc, x: acc + x)
    return trimmed_df.select(
        *group_keys,
        "run.rounds",
        col("run.size").cast("bigint").alias("kept"),
        (F.size("cents") - col("run.size")).cast("bigint").alias("removed"),
        from_cents(array_min(inliers)).alias("kept_min"),
        from_cents(array_max(inliers)).alias("kept_max"),
        (inlier_sum / (col("run.size") * 100)).alias("kept_mean"),
    )


def _inlier_range(values: Column) -> Column:
    """Return the inliers' `first` index and `size`, and the number of `rounds` that removed values.

    Outliers lie at the ends of the sorted array, so each iteration only moves the two bounds.
    Aggregating over the array runs one iteration per value, which is always enough to converge.
    """

    def build_state(
        first: Column, size: Column, size_before: Column, rounds: Column
    ) -> Column:
        fields = {
            "first": first,
            "size": size,
            "size_before": size_before,
            "rounds": rounds,
        }
        return struct(*[field.alias(name) for name, field in fields.items()])

    def trim_once(state: Column, _: Column) -> Column:
        q1, q3 = (
            sorted_quantile(values, p, state.first, state.size) for p in (0.25, 0.75)
        )
        low, high = outlier_bounds(q1, q3)
        first = greatest(state.first, _count_below(values, low))
        end = least(state.first + state.size, _count_below(values, floor(high) + 1))
        next_state = build_state(first, end - first, state.size, state.rounds + 1)
        return when(state.size < state.size_before, next_state).otherwise(state)

    # The final iteration removes nothing, so the round counter starts at -1.
    initial_state = build_state(
        lit(0), F.size(values), size_before=F.size(values) + 1, rounds=lit(-1)
    )
    return aggregate(values, initial_state, trim_once)


def _count_below(values: Column, limit: Column) -> Column:
    """Count the sorted values that are less than `limit`, using binary search."""
    bits = sequence(log2(F.size(values)).cast("int") + 1, lit(0))

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.pow(2, bit).cast("int")
        return when(get(values, candidate - 1) < limit, candidate).otherwise(count)

    return aggregate(bits, lit(0), advance)
