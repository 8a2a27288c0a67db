"""Approximate nearest neighbour search by inner product, calibrated to a target recall.

The tree is small and is shipped to every executor. The vectors stay distributed, ordered by leaf
and split into equal-sized shards so that a skewed leaf spans several tasks. Each query traverses
the tree locally and is then routed to the shards containing the leaves it probes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from ridetally.llm.batches import (
    Batches,
    Columns,
    segment_indices,
    map_batches,
    sizes_to_offsets,
    find_key_runs,
    iter_sorted_groups,
)
from ridetally.llm.kmeans_tree import KMeansTree
from ridetally.llm.model_files import load_model, save_model
from ridetally.llm.vector_shard import HIT_SCHEMA, VectorShard, to_matrix
from ridetally.operators.columns import empty_dataframe
from ridetally.runtime import materialize, shuffle_partitions

NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_MIN_SAMPLE_PER_LEAF = 8
_QUERIES_PER_BATCH = 64


class Calibration(NamedTuple):
    """The number of leaves to probe per query and the recall measured on the trial queries."""

    visits: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, target_recall: float = 0.95
) -> DataFrame:
    """Return each query's top `k` matches in `NEIGHBOUR_SCHEMA`, plus `calibrated_recall`.

    Both inputs need `vec_id` and `embedding` columns; other columns are ignored. Scores are exact
    double-precision inner products, with ties broken by the smaller id. Rows with the query's own
    id are excluded, and a query with fewer than `k` candidates returns all of them.

    Rows are skipped if the id is null, or if the vector is null, all zeros, has a null or
    non-finite component, or differs from the most common dimensionality. Duplicate rows are
    separate candidates. Queries are deduplicated by id, keeping the lexicographically smallest
    vector. If either input is empty, the result is empty.
    """
    index = VectorIndex.build(vectors)
    if index is None:
        return empty_dataframe(
            vectors.sparkSession, f"{NEIGHBOUR_SCHEMA}, calibrated_recall double"
        )
    visits, recall = index.calibrate(queries, k, target_recall)
    return index.search(queries, k, visits).withColumn("calibrated_recall", lit(recall))


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, all valid vectors with their leaf assignments, and the size of each leaf."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 50_000,
        branching: int = 16,
        leaf_rows: int = 128,
    ) -> "VectorIndex | None":
        """Fit the tree on at most `sample_rows` vectors and index all valid vectors.

        Returns None if there are no valid vectors.
        """
        length_counts_df = (
            _filter_valid_vectors(vectors)
            .groupBy(size("vector").alias("length"))
            .count()
        )
        most_common = length_counts_df.orderBy(desc("count"), "length").first()
        if most_common is None:
            return None
        dimensions, count = most_common
        valid_df = _filter_valid_vectors(vectors, dimensions)
        downsampled_df = valid_df.filter(
            pmod(xxhash64("vec_id"), lit(count)) < 2 * sample_rows
        )
        sample = to_matrix(
            (
                _sample_vectors(downsampled_df, sample_rows)
                or _sample_vectors(valid_df, 1)
            )["vector"]
        )
        samples_per_leaf = min(leaf_rows, math.sqrt(count)) * len(sample) / count
        tree = KMeansTree.fit(
            sample, branching, max(samples_per_leaf, _MIN_SAMPLE_PER_LEAF)
        )

        def assign_leaves(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield *batch.columns, tree.leaf_of(to_matrix(batch["vector"]))

        schema = f"{valid_df.schema.toNullable().toDDL()}, leaf int"
        return cls._over(
            materialize(map_batches(valid_df, assign_leaves, schema), "vectors"), tree
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by `save`, ready for calibration and search."""
        tree = load_model(spark, KMeansTree, f"{path}/tree.json")
        return cls._over(spark.read.parquet(f"{path}/vectors"), tree)

    def save(self, path: str) -> None:
        """Write the index to a new directory.

        The tree is written last so that a partially written index cannot be loaded.
        """
        self.rows.write.parquet(f"{path}/vectors")
        save_model(self.rows.sparkSession, self.tree, f"{path}/tree.json")

    @classmethod
    def _over(cls, df: DataFrame, tree: KMeansTree) -> "VectorIndex":
        counts = df.groupBy("leaf").count().toArrow()
        leaf_sizes = np.zeros(tree.leaves, np.int64)
        leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
        return cls(tree, df, leaf_sizes)

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float, trial_queries: int = 256
    ) -> Calibration:
        """Increase the number of probed leaves until a query sample reaches `target_recall`.

        Ground truth comes from a brute-force search for `trial_queries` queries, sampled by hash.
        """
        query_sample = _sample_vectors(self._distinct(queries), trial_queries)
        if not query_sample:
            return Calibration(1, 1.0)
        query_ids = query_sample["vec_id"].to_numpy()
        query_vectors = to_matrix(query_sample["vector"])

        def search_brute_force(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield from VectorShard(batch, k).best(query_ids, query_vectors)

        true_leaves = defaultdict(list)
        for hit in _top_k_per_query(
            map_batches(self.rows, search_brute_force, HIT_SCHEMA), k
        ).collect():
            true_leaves[hit.query_id].append(hit.leaf)
        traversals = list(
            zip(
                map(self.tree.best_bins, query_vectors),
                (true_leaves[query_id] for query_id in query_ids),
            )
        )
        visits = 0
        num_found = 0
        num_expected = sum(map(len, true_leaves.values()))
        while num_found < target_recall * num_expected and visits < self.tree.leaves:
            visits += 1
            num_found += sum(
                leaves.count(next(traversal)) for traversal, leaves in traversals
            )
        return Calibration(visits, num_found / num_expected if num_expected else 1.0)

    def search(
        self, queries: DataFrame, k: int, visits: int, shard_rows: int = 16_384
    ) -> DataFrame:
        """Return the top `k` matches from each query's first `visits` leaves.

        Additional leaves are probed if those contain too few vectors.
        """
        spark = self.rows.sparkSession
        tree = self.tree
        leaf_sizes = self.leaf_sizes
        leaf_offsets = sizes_to_offsets(leaf_sizes)[:-1]

        def route_queries(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                for offset in range(0, len(batch), _QUERIES_PER_BATCH):
                    chunk = batch.slice(offset, _QUERIES_PER_BATCH)
                    probes = [
                        (row_index, *probe)
                        for row_index, query in enumerate(to_matrix(chunk["vector"]))
                        for probe in _group_leaves_by_shard(
                            _select_probe_leaves(
                                tree, leaf_sizes, query, visits, 2 * k
                            ),
                            leaf_offsets,
                            leaf_sizes,
                            shard_rows,
                        )
                    ]
                    row_indices, shard_ids, leaves = zip(*probes)
                    yield *chunk.take(list(row_indices)).columns, shard_ids, leaves

        def search_shards(batches: Batches) -> Iterator[Columns]:
            loaded_shard_id = None
            for (shard_id, is_query), group_batches in iter_sorted_groups(
                batches, "shard", "asks"
            ):
                if not is_query:
                    loaded_shard_id = shard_id
                    shard = VectorShard(pa.concat_batches(list(group_batches)), k)
                elif shard_id == loaded_shard_id:
                    for probes in group_batches:
                        query_ids = probes["vec_id"].to_numpy()
                        query_vectors = to_matrix(probes["vector"])
                        yield from shard.best(
                            query_ids, query_vectors, probes["leaves"]
                        )

        num_partitions = shuffle_partitions(spark)
        queries_df = self._distinct(queries).repartition(num_partitions, "vec_id")
        schema = (
            f"{queries_df.schema.toNullable().toDDL()}, shard int, leaves array<int>"
        )
        probes_df = map_batches(queries_df, route_queries, schema).withColumn(
            "asks", lit(True)
        )
        layout = pa.table(
            {"leaf": np.arange(tree.leaves), "start": leaf_offsets, "size": leaf_sizes}
        )
        slot = col("start") + pmod(xxhash64("vec_id"), col("size"))
        vectors_df = self.rows.join(
            broadcast(spark.createDataFrame(layout)), "leaf"
        ).select(
            *self.rows.columns,
            (slot / shard_rows).cast("int").alias("shard"),
            lit(False).alias("asks"),
        )
        combined_df = vectors_df.unionByName(probes_df, allowMissingColumns=True)
        sharded_df = combined_df.repartitionById(num_partitions, "shard")
        hits_df = map_batches(
            sharded_df.sortWithinPartitions("shard", "asks"), search_shards, HIT_SCHEMA
        )
        return _top_k_per_query(hits_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _distinct(self, queries: DataFrame) -> DataFrame:
        by_id = _filter_valid_vectors(queries, self.tree.dimensions).groupBy("vec_id")
        return by_id.agg(F.min("vector").alias("vector"))


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    df = vectors.select(col("vec_id").cast("bigint"), col("embedding").alias("vector"))
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("vector", lambda component: component != 0)
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return (
        valid_df
        if dimensions is None
        else valid_df.filter(size("vector") == dimensions)
    )


def _sample_vectors(df: DataFrame, limit: int) -> pa.Table:
    return df.orderBy(xxhash64("vec_id", "vector")).limit(limit).toArrow()


def _select_probe_leaves(
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    query: np.ndarray,
    visits: int,
    min_rows: int,
) -> np.ndarray:
    traversal = tree.best_bins(query)
    leaves = list(islice(traversal, visits))
    while leaf_sizes[leaves].sum() < min_rows and len(leaves) < tree.leaves:
        leaves.append(next(traversal))
    return np.sort(leaves)


def _group_leaves_by_shard(
    leaves: np.ndarray,
    leaf_offsets: np.ndarray,
    leaf_sizes: np.ndarray,
    shard_rows: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard id with the `leaves` it overlaps. `leaves` must be sorted ascending."""
    first_shard = leaf_offsets[leaves] // shard_rows
    shard_counts = (
        (leaf_offsets[leaves] + leaf_sizes[leaves] - 1) // shard_rows - first_shard + 1
    )
    shard_ids, leaves = np.repeat(first_shard, shard_counts) + segment_indices(
        shard_counts
    ), np.repeat(leaves, shard_counts)
    return (
        (int(shard_ids[run.start]), leaves[run].astype(np.int32))
        for run in find_key_runs(shard_ids)
    )


def _top_k_per_query(hits_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per query. Spark applies the limit per task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.withColumn("rank", rank).filter(col("rank") <= k)
