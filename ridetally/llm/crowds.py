"""Candidate pair pruning for oversized buckets whose texts only share a common passage.

Let `u` and `v` be the unique shingle ratios of two texts: the fraction of each text's weight in
shingles that no other text in the group contains. Their probability Jaccard similarity is at most
`1 / (1 + u / (1 - u) + v / (1 - v))`. A single aggregation over shingles therefore prunes most
pairwise comparisons, with no false negatives.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.llm.batches import (
    Batches,
    Columns,
    map_batches,
    segment_sum,
    iter_text_blocks,
)
from ridetally.llm.probminhash import Shingles

_EPSILON = 1e-9


def compute_unique_shingle_ratios(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return the unique shingle ratio of each `node`'s `text`, in the `own` column.

    Nodes without unique shingles are omitted, and the input may contain duplicate rows. Frequent
    shingles cause no skew, because they are aggregated map-side and never used as a join key.
    """

    def compute_shingle_weights(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, block in iter_text_blocks(batch["text"]):
                shingles = Shingles.of(block, shingle_words)
                text_idx = np.repeat(np.arange(len(block)), np.diff(shingles.offsets))
                total_weights = segment_sum(shingles.weights, shingles.offsets)[
                    text_idx
                ]
                nodes = batch["node"][row_slice].take(text_idx)
                yield shingles.hashes.view(
                    np.int64
                ), nodes, shingles.weights / total_weights

    schema = "shingle bigint, node bigint, share double"
    by_shingle = map_batches(
        texts_df.select("node", "text"), compute_shingle_weights, schema
    ).groupBy("shingle")
    shingle_stats_df = by_shingle.agg(
        F.min("node").alias("node"),
        F.max("node").alias("last"),
        F.max("share").alias("share"),
    )
    return (
        shingle_stats_df.filter("node = last")
        .groupBy("node")
        .agg(F.sum("share").alias("own"))
    )


def cannot_match_any(unique_ratio: Column, threshold: float) -> Column:
    """Return whether the ratio rules out reaching `threshold` with any other text in the group."""
    return unique_ratio > 1 - threshold + _EPSILON


def cannot_match_peers(unique_ratio: Column, threshold: float) -> Column:
    """Return whether two texts that both have at least this ratio cannot reach `threshold`."""
    return unique_ratio > (1 - threshold) / (1 + threshold) + _EPSILON
