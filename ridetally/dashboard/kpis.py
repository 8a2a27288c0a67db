"""The four headline KPIs: total riders, average daily riders, peak day and top mode.

Facts are pre-aggregated by mode and 64-day bucket, with a bitmap of the days present. These
partial aggregates are mergeable, so all KPIs come from one scan, and distinct dates are counted
without shuffling a row per date.
"""

from collections.abc import Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    shiftright,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from ridetally.dashboard.selection import select
from ridetally.dashboard.tallies import as_aggregates
from ridetally.functions.dates import long_date_label
from ridetally.functions.numbers import ratio, format_scaled, sum_or_zero, to_cents
from ridetally.functions.text import capitalize

# Placeholders for the KPI cards when there is no peak day or top mode.
NO_PEAK_LABEL = "\N{EM DASH}"
NO_MODE_LABEL = "N/a"

# Each additional year or mode doubles the number of filter combinations.
MAX_FILTER_CHOICES = 16


def kpis(facts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the KPIs per group from facts or daily aggregates.

    Without `group_cols`, the result always has exactly one row. The average is over the distinct
    dates present. The peak is the largest single fact row, not the largest daily total. Peak ties
    are broken by earliest date and then mode name; `top_mode` ties are broken by mode name.
    """
    return _rollup_kpis(_cells(facts, group_cols), group_cols)


def headline(facts: DataFrame) -> DataFrame:
    """Compute the overall KPIs, with a display label for each KPI card."""
    return (
        kpis(facts)
        .drop("days")
        .withColumns(
            {
                "total_label": format_scaled("total_riders", "B"),
                "avg_label": format_scaled("avg_daily_riders", "M"),
                "peak_label": coalesce(
                    long_date_label("peak_date"), lit(NO_PEAK_LABEL)
                ),
                "top_mode_label": coalesce(capitalize("top_mode"), lit(NO_MODE_LABEL)),
            }
        )
    )


def compute_kpis_per_selection(
    facts: DataFrame, years: Sequence[int], modes: Sequence[str]
) -> DataFrame:
    """Compute the KPIs for every combination of non-empty subsets of `years` and `modes`."""
    if not years or not modes or len(years) + len(modes) > MAX_FILTER_CHOICES:
        raise ValueError(
            f"give both years and modes, at most {MAX_FILTER_CHOICES} in all"
        )
    rows = [
        {"years": y, "modes": m}
        for y in _non_empty_subsets(years)
        for m in _non_empty_subsets(modes)
    ]
    selections = facts.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    key_cols = {
        name: concat_ws(",", col(name).cast("array<string>")) for name in rows[0]
    }
    exploded = (
        selections.withColumn("year", explode("years"))
        .withColumn("transport_type", explode("modes"))
        .withColumns(key_cols)
    )
    partial_aggs = _cells(select(facts, years, modes), ["year"])
    metrics = _rollup_kpis(
        partial_aggs.join(exploded, ["year", "transport_type"]), list(key_cols)
    )
    return (
        selections.withColumns(key_cols)
        .join(metrics.drop("days", "peak_mode"), list(key_cols), "left")
        .fillna(0, ["total_riders", "avg_daily_riders"])
    )


def _cells(facts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    epoch_day = unix_date("date")
    bucketed = as_aggregates(facts).withColumns(
        {"span": shiftright(epoch_day, 6), "bit": epoch_day.bitwiseAND(63)}
    )
    peak_sort_key = to_cents("peak_riders") * 64 - col("bit")
    return bucketed.groupBy(*group_cols, "transport_type", "span").agg(
        F.sum("ridership").alias("riders"),
        bit_or(expr("shiftleft(1L, bit)")).alias("day_bits"),
        F.max("peak_riders").alias("peak_riders"),
        max_by("date", peak_sort_key).alias("peak_date"),
    )


def _rollup_kpis(partial_aggs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # min() over this struct picks the highest ridership, breaking ties by date and then mode.
    peak = struct(-col("peak_riders"), "peak_date", "transport_type", "peak_riders")
    with_peak = partial_aggs.withColumn("peak", when(isnotnull("peak_riders"), peak))
    # The per-mode grouping set gives the totals; the per-bucket one gives distinct date counts.
    subtotals = with_peak.groupingSets(
        [[*group_cols, "transport_type"], [*group_cols, "span"]],
        *group_cols,
        "transport_type",
        "span",
    ).agg(
        sum_or_zero("riders").alias("riders"),
        bit_count(bit_or("day_bits")).alias("days"),
        F.min("peak").alias("peak"),
    )
    is_mode_row = isnull("span")
    metrics = subtotals.groupBy(*group_cols).agg(
        sum_or_zero(when(is_mode_row, col("riders"))).alias("total_riders"),
        zeroifnull(F.sum(when(~is_mode_row, col("days")))).alias("days"),
        F.min("peak").alias("peak"),
        F.min(when(is_mode_row, struct(-col("riders"), "transport_type"))).alias("top"),
    )
    return metrics.select(
        *group_cols,
        "total_riders",
        "days",
        zeroifnull(ratio("total_riders", "days")).alias("avg_daily_riders"),
        "peak.peak_date",
        col("peak.transport_type").alias("peak_mode"),
        "peak.peak_riders",
        col("top.transport_type").alias("top_mode"),
    )


def _non_empty_subsets(values: Sequence) -> list[list]:
    distinct = sorted(set(values))
    return [
        list(c)
        for size in range(len(distinct))
        for c in combinations(distinct, size + 1)
    ]
