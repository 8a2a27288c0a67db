"""Change point detection for sustained level shifts in a series, such as a slump or a recovery."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    inline,
    pandas_udf,
    sort_array,
    struct,
)

from ridetally.functions.numbers import from_cents, to_cents
from ridetally.operators.partitioning import repartition_by_key
from ridetally.runtime import ship_package
from ridetally.schemas import SERIES_KEY

MIN_SEGMENT_FACTS = 28


def segment_by_level(
    facts_df: DataFrame, min_facts: int = MIN_SEGMENT_FACTS
) -> DataFrame:
    """Label each non-null fact with its `segment_no` in the series and the segment mean `level`."""

    def segment_series(cents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = find_optimal_breakpoints(cents, min_facts)
        sizes = np.diff(starts, append=len(cents))
        levels = np.add.reduceat(cents, starts) / (100 * sizes)
        return np.repeat(np.arange(1, len(starts) + 1), sizes), np.repeat(levels, sizes)

    @pandas_udf("segment_no array<int>, level array<double>")
    def segment_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(segment_series, batch), columns=["segment_no", "level"])

    ship_package(facts_df.sparkSession)
    # A series has at most one value per calendar day, so the collected array stays small.
    sorted_days = sort_array(
        collect_list(struct("date", to_cents("ridership").alias("cents")))
    )
    # An Arrow batch holds thousands of arrays, so keep partitions small to limit worker memory.
    observed_df = facts_df.dropna(subset="ridership").select(
        *SERIES_KEY, "date", "ridership"
    )
    series_df = (
        repartition_by_key(observed_df, SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(sorted_days.alias("days"))
    )
    segmented_df = series_df.select(
        *SERIES_KEY, "days", segment_udf("days.cents").alias("found")
    )
    zipped = arrays_zip("days", "segment_no", "level")
    exploded_df = segmented_df.select(*SERIES_KEY, "days", "found.*").select(
        *SERIES_KEY, inline(zipped)
    )
    ridership = from_cents("days.cents").alias("ridership")
    return exploded_df.select(
        *SERIES_KEY, "days.date", ridership, "segment_no", "level"
    )


def find_optimal_breakpoints(values: np.ndarray, min_size: int) -> list[int]:
    """Return the start indices of the minimum-cost segmentation, by exact dynamic programming.

    Each segment has at least `min_size` values. Its cost is the sum of squared deviations from its
    mean, plus a penalty of `2 * var(values) * log(len(values))`.
    """
    n = len(values)
    if n < 2 * min_size or not np.ptp(values):
        return [0]
    centred = values - values.mean()
    prefix_sums = np.append(0, centred.cumsum())
    penalty = 2 * centred.var() * np.log(n)
    # The total sum of squares is the same for every segmentation, so it is omitted from the cost.
    min_cost = np.append(0, np.full(n, np.inf))
    last_start = np.zeros(n + 1, int)
    # End positions less than `min_size` apart are independent, so they are computed together.
    for first_end in range(min_size, n + 1, min_size):
        ends = np.arange(first_end, min(first_end + min_size, n + 1))
        starts = np.arange(first_end)
        sizes = ends[:, None] - starts
        costs = (
            min_cost[:first_end]
            + penalty
            - (prefix_sums[ends, None] - prefix_sums[:first_end]) ** 2 / sizes
        )
        costs[sizes < min_size] = np.inf
        min_cost[ends], last_start[ends] = costs.min(axis=1), costs.argmin(axis=1)
    breakpoints = [n]
    while breakpoints[-1]:
        breakpoints.append(int(last_start[breakpoints[-1]]))
    return breakpoints[:0:-1]
