"""Upsample and downsample documents to meet a target word count for each source.

Entropy balancing assigns each document a sampling rate. The integer part is its base number of
copies, and Pareto sampling (Rosén, 1997) may add one more: documents are ranked by a priority that
favours large fractional parts and selected until their cell (combination of group values) meets
its word budget. Random draws are hash-based, so reruns and task retries give the same result.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log,
    log1p,
    min_by,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ridetally.llm.batches import spread
from ridetally.llm.entropy_balancing import solve_tilts, tilted_sampling_rate
from ridetally.llm.groups import collect_groups, group_key
from ridetally.llm.words import word_count
from ridetally.operators.columns import compute_once
from ridetally.runtime import materialize

Amounts = Mapping[str | None, float]

# Priorities are logistically distributed, so a bin of this width holds at most 0.1% of a cell.
_PRIORITY_BIN_WIDTH = 1 / 256


def allocate_by_weight(
    sizes: Amounts, weights: Amounts, total: float, max_copies: int
) -> Amounts:
    """Allocate `total` across groups in proportion to their weights.

    Each share is capped at `max_copies` times the group's size, and the excess is redistributed.
    """
    shares = dict.fromkeys(sizes, 0.0)
    weighted_groups = [group for group in sizes if weights[group] > 0]
    remaining_weight = sum(weights[group] for group in weighted_groups)
    for group in sorted(
        weighted_groups, key=lambda group: sizes[group] / weights[group]
    ):
        shares[group] = min(
            total * weights[group] / remaining_weight, float(max_copies * sizes[group])
        )
        total = total - shares[group]
        remaining_weight = remaining_weight - weights[group]
    return shares


class Mixer:
    """Computes document sizes once, for resampling to any targets over the `by` columns.

    A document's size is its word count, or 0 for null text. Documents without words get no copies.
    `prior` names a column of relative sampling rates, such as a quality score; null, negative and
    non-finite values are treated as 0. Null is a valid group value. Rows with the same `doc_id`,
    text and group are all counted and get the same number of copies. Empty input gives empty
    output.
    """

    def __init__(
        self, docs: DataFrame, by: Sequence[str] = ("source",), prior: str | None = None
    ):
        self._by = list(by)
        prior_rate = col(prior).cast("double") if prior else lit(1.0)
        uniform_draw = (
            shiftrightunsigned(xxhash64("doc_id", "text"), 12) + 0.5
        ) / 2**52
        self._rows = spread(docs).select(
            struct("*").alias("row"),
            struct("doc_id", *by).alias("names"),
            group_key(*by).alias("cell"),
            word_count("text").alias("size"),
            when((prior_rate > 0) & (prior_rate < np.inf), prior_rate)
            .otherwise(0.0)
            .alias("prior"),
            uniform_draw.alias("draw"),
        )
        self._sized = materialize(self._rows.drop("row"), "sizes")
        strata_df = self._sized.groupBy("cell", "prior").agg(
            F.sum("size").alias("size")
        )
        self._strata = materialize(strata_df, "strata")
        self._cells = dict(
            collect_groups(self._strata.groupBy("cell").agg(F.sum("size")), "cell")
        )

    def sizes(self, column: str = "source") -> Amounts:
        """Return word counts keyed by `column` value as a string, in code point order, null last."""
        sizes = Counter()
        for cell, size in self._cells.items():
            sizes[json.loads(cell)[self._by.index(column)]] += size
        return dict(sorted(sizes.items(), key=lambda item: (item[0] is None, item[0])))

    def mix(self, targets: Mapping[str, Amounts], max_copies: int = 2) -> "Mix":
        """Build a sampling plan that meets target word counts for values of one or more columns.

        Values without a target are unconstrained. Each cell ends up within half a document of its
        balanced share, and usually within a few words. Raises ValueError for infeasible targets.
        """
        constraints = [
            (column, value) for column in targets for value in targets[column]
        ]
        constraint_indices = {
            constraint: index for index, constraint in enumerate(constraints)
        }
        cell_constraint_pairs = [
            (cell_index, constraint_indices[constraint])
            for cell_index, cell in enumerate(self._cells)
            for constraint in zip(self._by, json.loads(cell))
            if constraint in constraint_indices
        ]
        target_words = np.array(
            [targets[column][value] for column, value in constraints], float
        )
        sizes = {column: self.sizes(column) for column in targets}
        if any(
            target_words
            > [
                max_copies * sizes[column].get(value, 0)
                for column, value in constraints
            ]
        ):
            raise ValueError(
                f"the targets need more than {max_copies} copies of some documents"
            )
        tilts_df = solve_tilts(
            self._strata,
            list(self._cells),
            cell_constraint_pairs,
            target_words,
            max_copies,
        )
        rate = tilted_sampling_rate(max_copies)
        word_budget = F.round(F.sum(col("size") * (rate % 1))).alias("owed")
        cells_df = (
            self._strata.join(broadcast(tilts_df), "cell")
            .groupBy("cell", "tilt")
            .agg(word_budget)
        )
        return Mix(
            self._rows,
            self._sized,
            _with_cutoffs(self._sized, _prepare_cells_for_join(cells_df), rate),
            rate,
        )


@dataclass(frozen=True)
class Mix:
    """A sampling plan that derives each document's copy count from a few parameters per cell."""

    _rows: DataFrame
    _sized: DataFrame
    _cells: DataFrame
    _rate: Column

    def copies(self) -> DataFrame:
        """Return each document's `doc_id`, groups, `size`, balanced `rate` and integer `copies`."""
        return self._decided(self._sized).select("names.*", "size", "rate", "copies")

    def documents(self) -> DataFrame:
        """Return one row per copy with the input columns, shuffled to spread out duplicates."""
        copy_indices = posexplode(array_repeat(lit(0), col("copies").cast("int")))
        copies_df = self._decided(self._rows).select("row", "draw", copy_indices)
        keyed_df = copies_df.select("row", xxhash64("draw", "pos").alias("order"))
        return (
            keyed_df.repartition("order").sortWithinPartitions("order").select("row.*")
        )

    def _decided(self, df: DataFrame) -> DataFrame:
        priority = col("priority")
        fills_gap = (priority < col("second_cutoff")) & (
            col("size") <= col("first_gap")
        )
        has_extra_copy = (
            (priority < col("first_cutoff")) | fills_gap | (priority == col("last"))
        )
        copies = floor("rate") + when(has_extra_copy, 1).otherwise(0)
        ranked_df = _with_sampling_priority(df, self._cells, self._rate)
        return ranked_df.withColumn(
            "copies", when(col("size") > 0, copies).otherwise(0)
        )


def _with_sampling_priority(
    df: DataFrame, cells_df: DataFrame, rate: Column
) -> DataFrame:
    """Add the sampling `rate` and the `priority` for an extra copy.

    Lower priority values are selected first; rows with a null priority are never selected.
    """
    draw, fraction = col("draw"), col("rate") % 1
    priority = log(draw) - log1p(-draw) - log(fraction) + log1p(-fraction)
    return compute_once(
        df.join(cells_df, "cell").withColumn("rate", rate), priority=priority
    )


def _with_cutoffs(sizes_df: DataFrame, cells_df: DataFrame, rate: Column) -> DataFrame:
    """Add the priority cutoffs that select the rows filling each cell's word budget (`owed`).

    The first pass selects rows in priority order until one exceeds the budget. A very long row can
    leave a large gap, so a second pass does the same over later rows that fit within the gap.
    `last` is the priority of the unselected row whose size is closest to the remaining budget.
    """
    candidates_df = _with_sampling_priority(sizes_df, cells_df, rate).filter(
        "size > 0 AND priority IS NOT NULL"
    )
    first_pass_df = _find_overflow_priority(candidates_df, "owed").toDF(
        "cell", "first_cutoff", "first_gap"
    )
    overflow_df = candidates_df.join(first_pass_df, "cell").filter(
        "priority >= first_cutoff"
    )
    second_pass_df = _find_overflow_priority(
        overflow_df.filter("size <= first_gap"), "first_gap"
    )
    second_pass_df = second_pass_df.toDF("cell", "second_cutoff", "second_gap")
    unselected_df = overflow_df.join(second_pass_df, "cell", "left").filter(
        "size > first_gap OR priority >= second_cutoff"
    )
    gap = coalesce("second_gap", "first_gap")
    best_fit = min_by("priority", struct(F.abs(col("size") - gap), "priority")).alias(
        "last"
    )
    best_fit_df = (
        unselected_df.filter(col("size") < 2 * gap).groupBy("cell").agg(best_fit)
    )
    for cutoff_df in (first_pass_df, second_pass_df, best_fit_df):
        cells_df = cells_df.join(cutoff_df, "cell", "left")
    return _prepare_cells_for_join(cells_df)


def _find_overflow_priority(df: DataFrame, budget_col: str) -> DataFrame:
    """Return each cell's first priority at which cumulative size exceeds the budget, and the gap.

    The gap is the budget remaining before that priority. The priority is infinity if all rows fit.
    A histogram locates the bin containing the priority, so only that bin needs to be sorted.
    """

    def find_overflow(df: DataFrame, order_col: str, budget_col: str) -> DataFrame:
        totals_df = df.groupBy("cell", order_col, budget_col).agg(
            F.sum("size").alias("size")
        )
        remaining = col(budget_col) - F.sum("size").over(
            Window.partitionBy("cell").orderBy(order_col)
        )
        first_overflow = F.min(when(col("left") < 0, col(order_col)))
        gap = F.min(when(col("left") >= 0, col("left")).otherwise(col(budget_col)))
        aggregates = coalesce(first_overflow, lit(np.inf)).alias(order_col), gap.alias(
            "gap"
        )
        return totals_df.withColumn("left", remaining).groupBy("cell").agg(*aggregates)

    binned_df = df.withColumn(
        "band", floor(col("priority") / _PRIORITY_BIN_WIDTH).cast("double")
    )
    overflow_bins_df = _prepare_cells_for_join(
        find_overflow(binned_df, "band", budget_col)
    )
    within_budget_df = overflow_bins_df.filter(col("band") == np.inf)
    return _prepare_cells_for_join(
        find_overflow(
            binned_df.join(overflow_bins_df, ["cell", "band"]), "priority", "gap"
        ).union(within_budget_df)
    )


def _prepare_cells_for_join(cells_df: DataFrame) -> DataFrame:
    """Collect a table with at most one row per cell and mark it for a broadcast join.

    Collecting to the driver is safe because the number of cells has already been checked.
    """
    return broadcast(cells_df.sparkSession.createDataFrame(cells_df.toArrow()))
