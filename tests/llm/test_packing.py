import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridetally.llm.packing import pack_sequences
from ridetally.llm.queries import packed_pieces
from ridetally.llm.round_robin import Mixture
from ridetally.llm.tokenizing import vocabulary_path
from ridetally.sources.tables import read_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    unpack_token_ids,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

VOCABULARY_PATH = vocabulary_path("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)


def encode(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def pack(docs, **options):
    return (
        pack_sequences(docs, VOCABULARY_PATH, end_id=1, **options)
        .orderBy("sequence_id")
        .collect()
    )


def unpack_documents(sequences, window):
    """Validate the layout of the packed windows and return counts of the reassembled documents."""
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert all(sequence.n_tokens == window for sequence in sequences[:-1])
    pending_ids = defaultdict(list)
    doc_counts = Counter()
    for sequence in sequences:
        ids, offset = unpack_token_ids(sequence.ids), 0
        for piece in sequence.pieces:
            assert (piece.offset, piece.start) == (
                offset,
                len(pending_ids[piece.source]),
            )
            offset += piece.length
            pending_ids[piece.source] += ids[piece.offset : offset]
            if piece.start + piece.length == piece.doc_tokens:
                doc_counts[
                    piece.doc_id, piece.source, tuple(pending_ids.pop(piece.source))
                ] += 1
        assert offset == sequence.n_tokens
    assert not pending_ids
    return doc_counts


def test_edge_case_documents_round_trip():
    docs = with_conflicting_columns(frame(DOCUMENT_SCHEMA, make_edge_case_rows()))
    expected = Counter(
        (row[0], row[3], tuple(encode(row[1]))) for row in make_edge_case_rows()
    )
    assert unpack_documents(pack(docs, window=500, span_windows=7), 500) == expected


def test_windows_follow_weights_across_spans_and_after_source_is_exhausted():
    sources = ["web"] * 150 + ["books"] * 120 + ["code"] * 12
    docs = documents((prose(n, 100) for n in range(len(sources))), sources).repartition(
        5
    )
    weights = {"web": 5, "books": 3, "code": 2}
    sequences = pack(docs, window=256, weights=weights, min_piece=8, span_windows=3)
    assert len(unpack_documents(sequences, 256)) == len(sources)
    token_counts = np.array(
        [
            [
                sum(piece.length for piece in row.pieces if piece.source == name)
                for name in weights
            ]
            for row in sequences
        ]
    )
    exhausted_at = np.flatnonzero(token_counts[:, 2])[-1]
    assert exhausted_at > 40
    assert (
        np.abs(
            np.cumsum(token_counts[:exhausted_at] - 25.6 * np.array([5, 3, 2]), axis=0)
        ).max()
        <= 8
    )
    assert (
        np.abs(token_counts[exhausted_at + 1 : exhausted_at + 100] - [160, 96, 0]).max()
        <= 16
    )


def test_small_source_accumulates_deficit_to_avoid_short_pieces():
    docs = documents([prose(1, 8000), prose(2, 200)], ["large", "small"])
    pieces = [
        piece for row in pack(docs, window=256, min_piece=64) for piece in row.pieces
    ]
    assert (
        np.median([piece.length for piece in pieces if piece.source == "small"]) >= 32
    )


@pytest.mark.parametrize(("words", "padded"), [(3, 4), (4, 16), (15, 16)])
def test_pads_last_window_unless_length_is_power_of_two(words, padded):
    (sequence,) = pack(documents(["a " * words]), window=16, pad_id=9)
    assert unpack_token_ids(sequence.ids) == [
        *encode("a " * words),
        *[9] * (padded - words - 1),
    ]


def test_empty_input_produces_no_windows():
    assert pack(documents([])) == []


def test_rejects_source_without_weight():
    with pytest.raises(ValueError, match="books"):
        pack(documents(["a", "b"], ["web", "books"]), weights={"web": 1})


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(1, 9)), min_size=1, max_size=6)
)
def test_mixture_serves_each_token_from_exactly_one_queue(queues):
    totals, weights = np.array(queues).T
    mixture = Mixture(totals, weights.astype(float))
    served = np.array([mixture.served(tokens) for tokens in range(totals.sum() + 1)])
    assert served.sum(axis=1).tolist() == list(range(len(served)))
    assert (np.diff(served, axis=0) >= 0).all() and (served[-1] == totals).all()
    for tokens, served_per_queue in enumerate(served):
        assert mixture.entitled(tokens).sum() == pytest.approx(tokens)
        assert (
            np.abs(served_per_queue - mixture.entitled(tokens)).max() <= len(queues) / 2
        )


def test_query_covers_each_token_exactly_once(spark, sample_dir):
    texts = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    encoded = {doc_id: encode(text) for doc_id, text in texts}
    covered = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in collect_sorted_rows(
        packed_pieces(spark, sample_dir)
    ):
        ids = encoded[doc_id]
        assert (start, doc_tokens) == (covered[doc_id], len(ids))
        assert checksum == zlib.crc32(np.array(ids[start : start + length], "<u4"))
        covered[doc_id] += length
    assert covered == {doc_id: len(ids) for doc_id, ids in encoded.items()}
