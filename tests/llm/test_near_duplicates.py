import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridetally.llm import probminhash
from ridetally.llm.batches import iter_sorted_groups
from ridetally.llm.components import connected_components
from ridetally.llm.crowds import compute_unique_shingle_ratios
from ridetally.llm.near_duplicates import (
    _CandidateSearch,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ridetally.llm.probminhash import Shingles
from ridetally.llm.queries import near_duplicates
from ridetally.llm.tiles import SimilarityConfig
from ridetally.operators import joins
from ridetally.sources.tables import read_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    WORD_PATTERN,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows


def count_shingles(text):
    words = WORD_PATTERN.findall((text or "").lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def similarity(x, y):
    """Compute probability Jaccard similarity from its definition, grouping shingles by weight."""
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pairs.items())
        for (xi, yi), count in weight_pairs.items()
        if xi and yi
    )


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        if low < high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return sorted(roots.items())


def cluster_by_brute_force(texts):
    bags = {doc_id: count_shingles(text) for doc_id, text in texts}
    hashes = {doc_id: set(map(hash, bag)) for doc_id, bag in bags.items()}
    # Prune pairs: similarity is at most the fraction of a text's weight in shared shingles.
    min_overlap = {
        doc_id: max(len(bag) - 0.21 * bag.total(), 1) for doc_id, bag in bags.items()
    }
    pairs = [
        (a, b)
        for a, b in combinations(bags, 2)
        if len(hashes[a] & hashes[b]) >= min_overlap[a]
    ]
    edges = [(a, b) for a, b in pairs if similarity(bags[a], bags[b]) >= 0.8]
    return find_connected_components(bags, edges)


def mutate_text(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Build near-threshold variants, an edit chain, exact duplicates and shared-passage texts."""
    passage, chain = prose(1, 90), [prose(2, 100)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], step, 2))
    texts = [mutate_text(prose(3, 150), seed, 1 + seed % 5) for seed in range(60)]
    texts += [f"{passage} {prose(100 + n, 6 + n % 25)}" for n in range(70)]
    texts += [*chain, *[prose(4, 60)] * 40, *[prose(200 + n, 50) for n in range(20)]]
    random.Random(0).shuffle(texts)
    return texts


@settings(deadline=None)
@given(*[st.lists(st.sampled_from(["a", "A", "b"]), max_size=40).map(" ".join)] * 2)
def test_exact_similarity_matches_reference_implementation(first, second):
    actual = Shingles.of(pa.array([first, second]), 5).similarity(0, 1)
    assert actual == pytest.approx(
        similarity(count_shingles(first), count_shingles(second))
    )


def test_sketch_collision_rate_approximates_weighted_similarity():
    repeated = prose(1, 12) + " "
    body = prose(2, 60) + " "
    texts = [
        body + repeated,
        body + repeated * 9,
        repeated * 30,
        mutate_text(body, 1, 3),
        "short",
        "",
    ]
    sketches = Shingles.of(pa.array(texts), 5).sketches(8192)
    for a, b in combinations(range(len(texts)), 2):
        exact = similarity(count_shingles(texts[a]), count_shingles(texts[b]))
        assert np.mean(sketches[a] == sketches[b]) == pytest.approx(exact, abs=0.025)


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = pa.array([prose(1, 9), prose(2, 3000), ""])
    batch_sketches = SimilarityConfig().sketch(texts)
    assert batch_sketches == [
        SimilarityConfig().sketch(texts[row : row + 1])[0] for row in range(3)
    ]


def test_sketch_hashes_most_shingles_of_long_text_only_once(monkeypatch):
    mix_spy = Mock(wraps=probminhash._mix)
    monkeypatch.setattr(probminhash, "_mix", mix_spy)
    SimilarityConfig().sketch(pa.array([prose(1, 20_000)]))
    assert sum(call.args[0].size for call in mix_spy.mock_calls) < 25_000


def test_connected_components_handles_long_chain_hub_and_cycles(many_tasks):
    chain = random.Random(0).sample(range(40), 40)
    hub_edges = [(500, n) for n in range(400, 600)]
    edges = [*zip(chain, chain[1:]), *hub_edges, (700, 700), (8, 9), (9, 8)]
    expected = find_connected_components(
        {endpoint for edge in edges for endpoint in edge}, edges
    )
    actual = connected_components(frame("a bigint, b bigint", edges))
    assert collect_sorted_rows(actual) == [
        (node, root) for node, root in expected if node != root
    ]


@pytest.mark.parametrize(("tile_rows", "broadcast_bytes"), [(512, 1 << 25), (7, -1)])
def test_clusters_match_brute_force(tile_rows, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    texts = make_near_duplicate_texts()
    expected = cluster_by_brute_force(enumerate(texts))
    sizes = Counter(root for _, root in expected)
    config = SimilarityConfig(tile_rows=tile_rows, crowd_classes=tile_rows)
    actual = cluster_near_duplicates(documents(texts), config)
    assert collect_sorted_rows(actual) == [
        (n, root, sizes[root], n == root) for n, root in expected
    ]


def test_deduplicates_edge_case_rows_to_one_row_per_cluster():
    null_id_duplicate = (70, prose(4, 90).upper() + " more", "en", "web", 1)
    docs = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, [*make_edge_case_rows(), null_id_duplicate])
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduped, "doc_id")] == [
        -7,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        50,
        50,
        70,
    ]
    members = defaultdict(list)
    for doc_id, class_id, size, _ in collect_sorted_rows(
        cluster_near_duplicates(docs).filter("class_size > 1")
    ):
        members[class_id, size].append(doc_id)
    assert members == {(0, 4): [None, 0, 1, 2], (50, 2): [50, 50], (70, 2): [None, 70]}


def test_handles_empty_input():
    assert drop_near_duplicates(documents([])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    texts = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    actual = collect_sorted_rows(
        near_duplicates(spark, sample_dir), "doc_id", "class_id"
    )
    assert actual == cluster_by_brute_force(texts)


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.sampled_from("ab"), max_size=60).map(" ".join)] * 2)
def test_similarity_never_exceeds_upper_bound(first, second):
    (upper_bound,) = Shingles.of(pa.array([first, second]), 5).ceilings(
        0, np.array([1])
    )
    assert (
        similarity(count_shingles(first), count_shingles(second)) <= upper_bound + 1e-12
    )


def test_upper_bound_is_tight_without_repeated_shingles():
    pair = Shingles.of(pa.array([prose(1, 90), mutate_text(prose(1, 90), 1, 2)]), 5)
    assert pair.ceilings(0, np.array([1])) == pytest.approx([pair.similarity(0, 1)])


def test_unique_shingle_ratios_are_weighted_and_ignore_duplicate_rows():
    rows = [(1, "a b b b"), (1, "a b b b"), (2, "a c"), (3, "A"), (4, None)]
    actual = compute_unique_shingle_ratios(
        frame("node bigint, text string", rows), shingle_words=1
    )
    assert collect_sorted_rows(actual) == [(1, 0.75), (2, 0.5), (4, 1.0)]


@pytest.mark.parametrize("own_words", [15, 30], ids=["aloof", "like none"])
def test_shared_passage_skew_preserves_clusters_with_bounded_tile_rows(
    own_words, monkeypatch
):
    passage = prose(1, 90)
    original_links = _CandidateSearch.links
    row_counts = []
    texts = [f"{passage} {prose(100 + n, own_words)}" for n in range(300)]
    texts += [f"{text} too" for text in texts[:3]]
    monkeypatch.setattr(
        _CandidateSearch,
        "links",
        lambda self, tiles: row_counts.append(tiles.count())
        or original_links(self, tiles),
    )
    actual = cluster_near_duplicates(
        documents(texts), SimilarityConfig(tile_rows=8, crowd_classes=16)
    )
    assert collect_sorted_rows(actual, "doc_id", "class_id") == cluster_by_brute_force(
        enumerate(texts)
    )
    assert row_counts[-1] < len(texts) * SimilarityConfig().bands


def test_long_texts_use_smaller_tiles_without_changing_clusters():
    class SizeCheckingConfig(SimilarityConfig):
        def verify(self, batches):
            batches = list(batches)
            for _, tile in iter_sorted_groups(iter(batches), "band", "tile"):
                assert sum(batch["text"].nbytes for batch in tile) < 5 * self.tile_bytes
            return super().verify(iter(batches))

    texts = [mutate_text(prose(1, 400), seed, 3 + seed % 9) for seed in range(80)]
    config = SizeCheckingConfig(tile_bytes=20_000)
    assert sum(map(len, texts)) > 10 * config.tile_bytes
    actual = cluster_near_duplicates(documents(texts), config)
    assert collect_sorted_rows(actual, "doc_id", "class_id") == cluster_by_brute_force(
        enumerate(texts)
    )


@pytest.mark.parametrize("heaviest", [1, 5])
def test_tiles_cover_each_cross_cluster_pair_exactly_once(heaviest):
    sizes = {1: 2, 2: 9, 3: 14, 4: 23, 5: 60}
    rows = [
        (0, bucket, n, 1 + n % heaviest)
        for bucket in sizes
        for n in range(sizes[bucket])
    ]
    roots = {node: 20 for node in range(21, 50)} | {1: 0}
    tiles = _CandidateSearch(None, None, SimilarityConfig(tile_rows=5)).remaining_tiles(
        frame("band int, bucket int, node bigint, load bigint", rows),
        frame("node bigint, root bigint", roots.items()),
    )
    members = defaultdict(list)
    pair_counts = Counter()
    for _, tile, *member in collect_sorted_rows(tiles):
        members[tile].append(member)
    for tile in members.values():
        for (a, a_root, a_left, a_right), (b, b_root, b_left, b_right) in combinations(
            tile, 2
        ):
            pair_counts[a, b] += a_root != b_root and (
                a_left and b_right or b_left and a_right
            )
    pairs = (pair for size in sizes.values() for pair in combinations(range(size), 2))
    assert +pair_counts == Counter(
        (a, b) for a, b in pairs if roots.get(a, a) != roots.get(b, b)
    )
