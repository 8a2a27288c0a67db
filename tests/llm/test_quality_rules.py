from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ridetally.llm.boosting import FALLING, FREE, RISING, fit_forest
from ridetally.llm.quality_rules import (
    fit_quality_trees,
    keep_good_documents,
    evaluate_quality,
)
from ridetally.llm.queries import quality_rules
from ridetally.llm.text_statistics import STATISTICS, text_statistics
from ridetally.llm.training import is_held_out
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

LABEL_SCHEMA = "doc_id bigint, quality int"


def compute_expected_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_doubled_words": sum(first == second for first, second in pairwise(words)),
        "n_capital_words": sum(map(str.isupper, words)),
        "n_digits": sum(map(text.count, "0123456789")),
        "n_exclamations": text.count("!"),
        "n_stops": sum(map(text.count, ".?")),
    }


def assert_counts(texts):
    actual = pa.table(text_statistics(pa.array(texts, pa.string())))
    assert actual.to_pylist() == [compute_expected_counts(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aaB  \n\n\r\t\u00a0é#!.7", max_size=60), min_size=1, max_size=5)
)
def test_statistics_match_reference_for_arbitrary_text(texts):
    assert_counts(texts)


def test_repeat_count_when_vocabulary_overflows_trigram_key():
    text = " ".join(map(str, range(2_200_000))) + " 5 6 7 8"
    assert text_statistics(pa.array([text]))["n_repeat_words"].tolist() == [8]


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = (
        np.sin(9 * features[:, 0]) + 2 * features[:, 0] - np.sin(7 * features[:, 1])
    )
    labels = (
        signal - 3 * features[:, 1] + 4 * np.abs(features[:, 2] - 0.5) > 0.5
    ).astype(float)

    def compute_slopes(forest, feature_index):
        grid = np.repeat(rng.random((50, 1, 3)), 100, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 100)
        return np.diff(forest.probabilities(grid.reshape(-1, 3)).reshape(50, 100))

    constrained = fit_forest(
        features, labels, np.array([RISING, FALLING, FREE]), depth=4
    )
    assert (
        compute_slopes(constrained, 0).min()
        >= 0
        >= compute_slopes(constrained, 1).max()
    )
    assert (
        compute_slopes(constrained, 0).max() > 0 > compute_slopes(constrained, 1).min()
    )
    assert (
        compute_slopes(constrained, 2).min() < 0 < compute_slopes(constrained, 2).max()
    )
    unconstrained = fit_forest(
        features[:2000], labels[:2000], np.array([FREE] * 3), depth=4
    )
    assert compute_slopes(unconstrained, 0).min() < 0
    assert (
        np.mean((unconstrained.probabilities(features[2000:]) > 0.5) == labels[2000:])
        > 0.92
    )


def test_base_rules_at_threshold_boundaries():
    distinct_words = [f"w{n}" for n in range(50)]
    word_lists = [
        distinct_words[:49],
        distinct_words,
        distinct_words + ["x"] * 50,
        distinct_words + ["x"] * 51,
    ]
    docs_df = documents(map(" ".join, word_lists))
    filtered_df = keep_good_documents(
        docs_df, fit_quality_trees(docs_df, frame(LABEL_SCHEMA, []))
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,), (2,)]


def test_model_rejects_low_quality_documents_that_pass_base_rules():
    # The low-quality documents are synthetic.
    docs_df = documents(
        prose(n, 80).replace(" ", " " if n % 4 else " | ") for n in range(120)
    )
    forest = fit_quality_trees(
        docs_df, frame(LABEL_SCHEMA, [(n, int(n % 4 > 0)) for n in range(60)])
    )
    filtered_df = keep_good_documents(docs_df, forest)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in range(120) if n % 4
    ]


def test_handles_edge_case_rows_and_empty_input():
    docs_df = with_conflicting_columns(frame(DOCUMENT_SCHEMA, make_edge_case_rows()))
    forest = fit_quality_trees(
        docs_df, frame(LABEL_SCHEMA, [(0, 0), (9, 1), (50, 1), (None, None)])
    )
    for text, evaluation in docs_df.select("text", evaluate_quality(forest)).collect():
        assert {
            name: evaluation[name] for name in STATISTICS
        } == compute_expected_counts(text)
    filtered_df = keep_good_documents(docs_df, forest)
    assert filtered_df.schema == docs_df.schema
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (-7,),
        (9,),
        (50,),
        (50,),
        (50,),
    ]
    empty_df = documents([])
    assert (
        keep_good_documents(
            empty_df, fit_quality_trees(empty_df, frame(LABEL_SCHEMA, []))
        ).count()
        == 0
    )


def test_query_matches_reference_counts_and_held_out_labels(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    held_out_df = read_table(spark, sample_dir, "labels").filter(is_held_out())
    labels = dict(collect_sorted_rows(held_out_df, "doc_id", "quality"))
    rows = quality_rules(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            list(row[1:6])
            == list(compute_expected_counts(texts[row.doc_id]).values())[:5]
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) >= 0.98
