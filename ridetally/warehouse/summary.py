"""Yearly summary aggregation: one total per site, `year` column value and mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from ridetally.schemas import SUMMARY_KEY, YEARLY_TOTAL_TYPE


def summarize(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `days` and `total_ridership` per key. The total is null if all values are null."""
    total = F.sum("ridership").cast(YEARLY_TOTAL_TYPE).alias("total_ridership")
    return facts.groupBy(*SUMMARY_KEY).agg(count("*").alias("days"), total, *extra_aggs)


def compute_totals(facts: DataFrame) -> DataFrame:
    """Aggregate facts into summary table rows, without ids."""
    return summarize(facts, count("ridership").alias("valued_days"))


def compute_deltas(facts: DataFrame) -> DataFrame:
    """Compute per-key deltas from changed facts. `was_stored` rows replace `old_ridership`."""
    ridership_delta = zeroifnull(F.sum("ridership")) - zeroifnull(
        F.sum("old_ridership")
    )
    return facts.groupBy(*SUMMARY_KEY).agg(
        count_if(~col("was_stored")).alias("days"),
        ridership_delta.cast(YEARLY_TOTAL_TYPE).alias("total_ridership"),
        (count("ridership") - count("old_ridership")).alias("valued_days"),
    )


def merge_totals(summary: DataFrame, totals: DataFrame, add: bool = False) -> DataFrame:
    """Upsert `totals` into a summary. Existing rows keep their `id`; new rows have a null `id`.

    A new total overwrites the stored one even if it is null. With `add`, `totals` holds deltas,
    which are added instead. Summary rows with no match in `totals` are unchanged.
    """
    measures = ("days", "valued_days", "total_ridership")
    updates_df = totals.select(*SUMMARY_KEY, struct(*measures).alias("new"))
    days, valued_days, total = (col("new")[name] for name in measures)
    if add:
        # Treat a stored total as zero if no fact with a non-null ridership contributes to it.
        previous_total = when(col("valued_days") > 0, col("total_ridership")).otherwise(
            0
        )
        days = days + zeroifnull("days")
        valued_days = valued_days + zeroifnull("valued_days")
        total = when(valued_days > 0, total + previous_total)
    return summary.join(updates_df, SUMMARY_KEY, "full").select(
        "id",
        *SUMMARY_KEY,
        nvl2("new", total, "total_ridership").alias("total_ridership"),
        coalesce(days, "days", lit(0)).alias("days"),
        coalesce(valued_days, "valued_days", lit(0)).alias("valued_days"),
    )
