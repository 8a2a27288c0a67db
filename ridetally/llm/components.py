"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and long paths halve in length on each iteration. To handle skew,
high-degree nodes only go through aggregations and salted joins. Before the first iteration, each
task finds the components of its own edges locally, which reduces the number of iterations.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from ridetally.llm.batches import Batches, Columns, map_batches
from ridetally.operators.joins import join_lookup
from ridetally.runtime import materialize

_BATCHES_PER_CHUNK = 100


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row.

    `input_edges_df` holds undirected edges as two non-null node columns. Duplicate edges and
    self-loops are ignored.
    """
    rebalanced_df = input_edges_df.toDF("node", "root").hint("rebalance", col("root"))
    edges_df = _deduplicate_and_materialize(
        map_batches(rebalanced_df, _find_local_components, "node bigint, root bigint")
    )
    while not _has_converged(edges_df):
        edges_df = _deduplicate_and_materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _find_local_components(batches: Batches) -> Iterator[Columns]:
    """Map each node to the smallest node reachable within a bounded chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        nodes, endpoints = np.unique(
            np.stack(pa.concat_batches(chunk).columns), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        is_non_root = nodes[roots] != nodes
        yield nodes[is_non_root], nodes[roots[is_non_root]]


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(
        edges_df,
        _min_neighbours(edges_df).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = join_lookup(edges_df, _min_neighbours(edges_df), ["node"])
    return joined_df.select(source_node.alias("node"), col("lowest").alias("root"))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _has_converged(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (end, points)"
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees_df.filter("points AND degree > 1").count() == 0


def _deduplicate_and_materialize(edges_df: DataFrame) -> DataFrame:
    return materialize(edges_df.distinct(), "links")
