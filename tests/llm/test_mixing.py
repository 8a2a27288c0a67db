from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col

from ridetally.llm import groups
from ridetally.llm.mixing import Mixer, allocate_by_weight
from ridetally.llm.queries import source_mix
from ridetally.sources.tables import read_table, table_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    WORD_PATTERN,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows


@pytest.fixture(scope="module")
def scored():
    rows = [
        (
            n,
            "w " * (5 + n % 37),
            ("de", "en")[n % 5 > 1],
            "ab"[n % 3 > 0],
            (1 + n % 7) / 7,
        )
        for n in range(1500)
    ]
    return frame(
        "doc_id bigint, text string, lang string, source string, score double", rows
    )


def count_sampled_words(rows, **filters):
    matching_rows = [row for row in rows if filters.items() <= row.asDict().items()]
    return sum(row.size * row.copies for row in matching_rows)


def test_allocation_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 40, None: 0}
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    assert allocate_by_weight(sizes, weights, 225, 2) == {
        "a": 20,
        "b": 125,
        "c": 80,
        None: 0,
    }
    assert allocate_by_weight(sizes, weights, 30, 2) == {
        "a": 15,
        "b": 5,
        "c": 10,
        None: 0,
    }
    assert allocate_by_weight({}, {}, 0, 2) == {}


def test_sampling_rates_for_two_margins_match_raking(scored):
    targets = {
        "source": {"a": 15_000, "b": 9_000},
        "lang": {"de": 14_000, "en": 10_000},
    }
    rows = Mixer(scored, ["source", "lang"], "score").mix(targets, 3).copies().collect()
    sizes, raw_rates = np.array(
        [(row.size, (1 + row.doc_id % 7) / 7) for row in rows]
    ).T
    margins = [
        (np.array([row[column] == value for row in rows]), target_words)
        for column in targets
        for value, target_words in targets[column].items()
    ]
    for mask, target_words in margins * 200:
        raw_rates[mask] *= target_words / (sizes * np.minimum(raw_rates, 3))[mask].sum()
    assert raw_rates.max() > 3
    assert [row.rate for row in rows] == pytest.approx(
        np.minimum(raw_rates, 3), rel=1e-6
    )
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    assert count_sampled_words(rows, source="a") == pytest.approx(15_000, abs=8)
    assert count_sampled_words(rows, lang="en") == pytest.approx(10_000, abs=8)
    for score_level in range(7):
        errors = [
            row.copies - row.rate for row in rows if row.doc_id % 7 == score_level
        ]
        assert abs(np.mean(errors)) < 0.1


def test_documents_match_copy_counts_regardless_of_partitioning(scored):
    targets = {"source": {"a": 16_000, "b": 5_000}}
    copies = dict(
        collect_sorted_rows(Mixer(scored).mix(targets).copies(), "doc_id", "copies")
    )
    mixed = Mixer(scored.repartition(7)).mix(targets).documents()
    ids = [row.doc_id for row in mixed.collect()]
    assert mixed.columns == scored.columns and Counter(ids) == +Counter(copies)
    assert np.mean(np.diff(ids) == 0) < 0.02


@pytest.mark.parametrize("rate", [1, 2])
def test_rate_just_below_an_integer_rounds_up_for_all_rows(scored, rate):
    mixer = Mixer(scored)
    actual = mixer.mix({"source": {"a": rate * mixer.sizes()["a"] - 0.2}}).copies()
    assert set(collect_sorted_rows(actual, "source", "copies")) == {
        ("a", rate),
        ("b", 1),
    }


def test_zero_target_drops_source_and_infeasible_targets_raise(scored):
    mixer = Mixer(scored)
    actual = mixer.mix({"source": {"a": 0}}).copies()
    assert set(collect_sorted_rows(actual, "source", "copies")) == {("a", 0), ("b", 1)}
    for infeasible_targets in ({"a": 2 * mixer.sizes()["a"] + 1}, {"unknown": 5}):
        with pytest.raises(ValueError, match="targets"):
            mixer.mix({"source": infeasible_targets})


def test_rejects_too_many_groups(scored, monkeypatch):
    monkeypatch.setattr(groups, "MAX_GROUPS", 1)
    with pytest.raises(ValueError, match="groups"):
        Mixer(scored)


def test_upsamples_edge_case_rows_and_drops_rows_without_words():
    docs = with_conflicting_columns(frame(DOCUMENT_SCHEMA, make_edge_case_rows()))
    mixer = Mixer(docs)
    assert list(mixer.sizes()) == ["", "books", "web", None]
    doubled_sizes = {name: 2 * size for name, size in mixer.sizes().items()}
    mixed = mixer.mix({"source": doubled_sizes}).documents()
    docs_with_words = docs.filter(col("text").rlike(WORD_PATTERN.pattern))
    assert collect_sorted_rows(mixed) == collect_sorted_rows(
        docs_with_words.union(docs_with_words)
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_query_handles_corpus_without_words(spark, texts, output_dir):
    documents(texts).write.parquet(table_path(output_dir, "documents"))
    actual = collect_sorted_rows(
        source_mix(spark, output_dir), "size", "source_size", "target", "taken"
    )
    assert actual == [(0, 0, 0, 0)] * len(texts)


def test_query_samples_each_source_close_to_its_target(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = source_mix(spark, sample_dir).collect()
    sizes = {doc_id: len(WORD_PATTERN.findall(text)) for doc_id, text in texts.items()}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    assert sum(target for *_, target in sources) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    scale = max(
        target / weight for (*_, target), weight in zip(sources, cycle([3, 1, 2]))
    )
    for (source, size, target), weight in zip(sources, cycle([3, 1, 2])):
        assert target == pytest.approx(min(scale * weight, 2 * size))
        assert count_sampled_words(rows, source=source) == pytest.approx(
            target, rel=0.02
        )
