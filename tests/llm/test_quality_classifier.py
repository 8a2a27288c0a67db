import zlib

import numpy as np
import pyarrow as pa
import pytest

from ridetally.llm.byte_network import FILTER_WIDTH, ByteNetwork, Chunks
from ridetally.llm.quality_classifier import fit_quality_network, quality_score
from ridetally.llm.queries import quality_scores
from ridetally.llm.training import labelled_sample
from ridetally.sources.tables import read_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_junk_text(text):
    """Return a synthetic low-quality version of the text."""
    return text.upper().replace(" ", "!! ")


def score_documents(network, docs):
    return [row[0] for row in docs.select(quality_score(network)).collect()]


@pytest.fixture(scope="module")
def labelled():
    docs = documents(
        prose(n, 60) if n % 3 else make_junk_text(prose(n, 60)) for n in range(90)
    )
    return docs, frame(LABEL_SCHEMA, [(n, int(n % 3 > 0)) for n in range(90)])


@pytest.fixture(scope="module")
def network(labelled):
    return fit_quality_network(*labelled, steps=60)


@pytest.mark.parametrize("size", [5, 127, 128, 129, 252, 253, 1000])
def test_chunks_cover_every_convolution_window(size):
    text = prose(size, 300)[:size].encode()
    chunks = [
        bytes(row[row < 256].astype(np.uint8))
        for row in Chunks.of(pa.array([text])).codes
    ]
    for start in range(size - FILTER_WIDTH + 1):
        assert any(text[start : start + FILTER_WIDTH] in chunk for chunk in chunks)
    assert all(chunk in text for chunk in chunks)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [weights.shape for weights in ByteNetwork.untrained(rng, 3, 4, 5)]
    network = ByteNetwork(*(rng.normal(0, 0.3, shape) for shape in shapes))
    chunks = Chunks.of(pa.array([prose(1, 70), "", "ab"]))
    labels = np.array([1.0, 0.0, 1.0])

    def loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(np.abs(1 - labels - perturbed.probabilities(chunks))).mean()

    for name, gradient in network.gradients(chunks, labels)._asdict().items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        finite_difference = (loss(name, delta) - loss(name, -delta)) / 2
        assert (gradient * delta).sum() == pytest.approx(
            finite_difference, rel=1e-4
        ), name


def test_end_of_long_text_affects_score(network):
    prefix = prose(200, 2000)
    clean_score, junk_score = score_documents(
        network, documents([prefix * 4, prefix + make_junk_text(prefix * 3)])
    )
    assert clean_score > 0.9 and junk_score < 0.5


def test_edge_case_scores_depend_only_on_text(network):
    actual = score_documents(
        network, with_conflicting_columns(frame(DOCUMENT_SCHEMA, make_edge_case_rows()))
    )
    expected = [
        network.probabilities(Chunks.of(pa.array([row[1] or ""])))[0]
        for row in make_edge_case_rows()
    ]
    assert actual == pytest.approx(expected, abs=1e-5)
    assert all(0 <= score <= 1 for score in actual)
    assert score_documents(network, documents([])) == []


def test_training_ignores_partitioning_and_other_columns(labelled, network):
    docs, labels = (with_conflicting_columns(df).repartition(7) for df in labelled)
    assert all(
        map(np.array_equal, network, fit_quality_network(docs, labels, steps=60))
    )


def test_scores_are_constant_when_a_label_class_is_missing():
    docs = documents(["one", "two", None])
    assert (
        score_documents(fit_quality_network(docs, frame(LABEL_SCHEMA, [])), docs)
        == [0.5] * 3
    )
    positive_only_network = fit_quality_network(
        docs, frame(LABEL_SCHEMA, [(0, 1), (2, 1)])
    )
    assert score_documents(positive_only_network, docs) == pytest.approx([0.75] * 3)


def test_labelled_sample_respects_limit_and_excludes_invalid_labels():
    docs = documents("abcdef").union(documents("z"))
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (None, 1),
        (99, 1),
    ]
    labels = frame(LABEL_SCHEMA, label_rows)
    assert collect_sorted_rows(labelled_sample(docs, labels, "quality", 2)) == [
        (0, 1, "a"),
        (4, 0, "e"),
    ]
    assert labelled_sample(docs, labels, "quality", 1).count() == 1


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "labels"), "doc_id", "quality"
        )
    )
    rows = quality_scores(spark, sample_dir).collect()
    assert len(rows) == read_table(spark, sample_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9
