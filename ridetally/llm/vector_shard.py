"""Exact top-k search within one bounded shard of indexed vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ridetally.llm.batches import Columns, segment_indices, find_key_runs

HIT_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"

_MAX_SCORES_PER_BLOCK = 1 << 21


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


class VectorShard:
    """An in-memory index of `vec_id`, `vector` and `leaf` rows that serves top-`k` queries."""

    def __init__(self, rows: pa.RecordBatch, k: int):
        ids = rows["vec_id"].to_numpy()
        leaves = rows["leaf"].to_numpy()
        vectors = to_matrix(rows["vector"])
        indices = _top_k_candidates(ids, vectors, k)
        indices = indices[np.argsort(leaves[indices], kind="stable")]
        self._ids = ids[indices]
        self._vectors = vectors[indices]
        self._leaves = leaves[indices]
        self._k = k
        self._longest = np.linalg.norm(vectors, axis=1).max()

    def best(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        probed_leaves: pa.Array | None = None,
    ) -> Iterator[Columns]:
        """Yield each query's top `k` as `HIT_SCHEMA` rows from its `probed_leaves` (default: all)."""
        block_size = max(_MAX_SCORES_PER_BLOCK // len(self._ids), 1)
        for block in (
            slice(start, start + block_size)
            for start in range(0, len(queries), block_size)
        ):
            if probed_leaves is None:
                scores = queries[block] @ self._vectors.T
            else:
                scores = self._scores_in_leaves(queries[block], probed_leaves[block])
            scores[query_ids[block, None] == self._ids] = -np.inf
            hits = list(map(self._top, queries[block], scores))
            rows, exact_scores = map(np.concatenate, zip(*hits))
            hit_query_ids = np.repeat(
                query_ids[block], [len(hit_rows) for hit_rows, _ in hits]
            )
            yield hit_query_ids, self._ids[rows], exact_scores, self._leaves[rows]

    def _scores_in_leaves(
        self, queries: np.ndarray, probed_leaves: pa.Array
    ) -> np.ndarray:
        leaves = probed_leaves.flatten().to_numpy()
        order = np.argsort(leaves)
        query_indices = np.repeat(
            np.arange(len(queries)), probed_leaves.value_lengths().to_numpy()
        )[order]
        leaves = leaves[order]
        scores = np.full((len(queries), len(self._ids)), -np.inf)
        for probes in find_key_runs(leaves):
            rows = slice(
                *np.searchsorted(self._leaves, leaves[probes.start] + np.arange(2))
            )
            scores[query_indices[probes], rows] = (
                queries[query_indices[probes]] @ self._vectors[rows].T
            )
        return scores

    def _top(
        self, query: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Matrix multiplication rounds differently from row to row, so use it only to select
        # candidates. Rescore them in a fixed summation order so that identical vectors tie exactly.
        rows = np.flatnonzero(scores > -np.inf)
        if len(rows) > self._k:
            kth_score = np.partition(scores[rows], -self._k)[-self._k]
            rows = np.flatnonzero(
                scores >= kth_score - 1e-12 * self._longest * np.linalg.norm(query)
            )
        exact_scores = (self._vectors[rows] * query).sum(axis=1)
        top_k = np.lexsort((self._ids[rows], -exact_scores))[: self._k]
        return rows[top_k], exact_scores[top_k]


def _top_k_candidates(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the rows that can appear in a top-`k` result.

    Among identical vectors, keep the `k` with the lowest ids, plus `k` more in case one id is the
    query's own and gets excluded.
    """

    def limit_per_group(rows: np.ndarray, limit: int, *keys: np.ndarray) -> np.ndarray:
        sizes = np.array(
            [
                run.stop - run.start
                for run in find_key_runs(*(key[rows] for key in keys))
            ]
        )
        return rows[segment_indices(sizes) < limit]

    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    return limit_per_group(
        limit_per_group(np.lexsort((ids, group_ids)), k, group_ids, ids),
        2 * k,
        group_ids,
    )
