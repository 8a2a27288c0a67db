import math

import numpy as np
import pytest

from ridetally.llm.kmeans_tree import KMeansTree
from ridetally.llm.neighbours import VectorIndex, find_nearest_neighbours
from ridetally.llm.queries import similar_vectors
from ridetally.sources.tables import read_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import frame, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"
COLUMNS = ["query_id", "rank", "vec_id", "score"]


def make_vectors_df(matrix):
    return frame(VECTOR_SCHEMA, enumerate(matrix.astype(np.float32).tolist()))


def brute_force_knn(matrix, query_ids, k):
    matrix = matrix.astype(np.float32).astype(np.float64)
    results = []
    for query in query_ids:
        scores = (matrix * matrix[query]).sum(axis=1)
        top_k = [row for row in np.argsort(-scores, kind="stable") if row != query][:k]
        results += [
            (query, rank, row, scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return results


def recall(actual, expected):
    pairs = {(query, match) for query, _, match, _ in actual}
    return np.mean([(query, match) in pairs for query, _, match, _ in expected])


def test_traversal_visits_each_leaf_once_and_query_leaf_early():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree.fit(points, branching=4, leaf_rows=30)
    assert len(tree.children) > 20
    visit_orders = [list(tree.best_bins(point)) for point in points[:100]]
    assert all(sorted(order) == list(range(tree.leaves)) for order in visit_orders)
    assert (
        np.median(
            [
                order.index(leaf)
                for order, leaf in zip(visit_orders, tree.leaf_of(points))
            ]
        )
        <= 1
    )


def test_exhaustive_search_is_exact_with_many_duplicate_vectors():
    matrix = np.random.default_rng(1).normal(size=(600, 8))
    matrix[::3] = 2 * matrix[0]
    vectors = make_vectors_df(matrix)
    index = VectorIndex.build(vectors, sample_rows=200)
    assert index.leaf_sizes.sum() == 600
    actual = index.search(
        vectors.filter("vec_id < 40"), 10, index.tree.leaves, shard_rows=50
    )
    assert collect_sorted_rows(actual) == brute_force_knn(matrix, range(40), 10)


def test_calibration_reaches_target_recall_in_few_leaves_with_varying_norms():
    rng = np.random.default_rng(2)
    clustered = rng.normal(rng.normal(size=(40, 16)).repeat(100, axis=0), 0.3)
    matrix = clustered * rng.uniform(0.5, 2, (4000, 1))
    vectors = make_vectors_df(matrix)
    index = VectorIndex.build(vectors)
    queries = vectors.filter("vec_id % 10 = 0")
    visits, measured_recall = index.calibrate(queries, 10, 0.95, trial_queries=100)
    assert measured_recall >= 0.95 and visits < index.tree.leaves / 4
    expected = brute_force_knn(matrix, range(0, 4000, 10), 10)
    assert (
        recall(collect_sorted_rows(index.search(queries, 10, visits)), expected) >= 0.9
    )


def test_index_round_trip_preserves_neighbours(spark, output_dir):
    vectors = make_vectors_df(np.random.default_rng(3).normal(size=(300, 4)))
    index = VectorIndex.build(vectors)
    queries = vectors.filter("vec_id < 20")
    index.save(output_dir)
    actual = collect_sorted_rows(
        VectorIndex.load(spark, output_dir).search(queries, 5, visits=2)
    )
    assert len(actual) == 100 and actual == collect_sorted_rows(
        index.search(queries, 5, visits=2)
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k():
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = with_conflicting_columns(
        frame(VECTOR_SCHEMA, [*rows, *enumerate(invalid, 10)])
    )
    assert collect_sorted_rows(
        find_nearest_neighbours(vectors, vectors, 20), *COLUMNS
    ) == [
        *[(1, 1, 2, 2.0), (1, 2, 2, 2.0), (1, 3, 3, -1.0)],
        *[(2, 1, 1, 2.0), (2, 2, 3, -2.0)],
        *[(3, 1, 1, -1.0), (3, 2, 2, -2.0), (3, 3, 2, -2.0)],
    ]


def test_returns_no_rows_without_vectors_queries_or_candidates():
    empty_df = frame(VECTOR_SCHEMA, [])
    single_row_df = frame(VECTOR_SCHEMA, [(0, [1.0])])
    for vectors, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        actual = find_nearest_neighbours(vectors, queries, 5)
        assert actual.columns[:4] == COLUMNS and actual.count() == 0


def test_query_has_exact_scores_and_at_least_90_percent_recall(spark, sample_dir):
    matrix = np.array(
        [
            row[1]
            for row in collect_sorted_rows(read_table(spark, sample_dir, "embeddings"))
        ]
    )
    expected = brute_force_knn(matrix, range(0, len(matrix), 20), 20)
    actual = collect_sorted_rows(similar_vectors(spark, sample_dir), *COLUMNS)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    exact_scores = [matrix[query] @ matrix[match] for query, _, match, _ in actual]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, abs=1e-14)
    assert recall(actual, expected) >= 0.9
