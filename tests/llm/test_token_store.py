import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridetally.llm.queries import token_shards
from ridetally.llm.token_store import Shard, TokenStore, write_token_store
from ridetally.llm.tokenizing import vocabulary_path
from ridetally.llm.wavelet import WaveletMatrix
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

VOCABULARY_PATH = vocabulary_path("byte_bpe_50k.json")


def compute_expected_layout(rows):
    """Yield each document's ID, start offset and token IDs using only the reference tokenizer."""
    tokenizer = Tokenizer.from_file(VOCABULARY_PATH)
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc_id, offset, ids
        offset += len(ids)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = make_edge_case_rows() + [
        (500 - n, prose(n, 40), "en", "web", 0) for n in range(120)
    ]
    docs_df = frame(DOCUMENT_SCHEMA, rows)
    store_dir = str(tmp_path_factory.mktemp("store") / "a store")
    write_token_store(
        with_conflicting_columns(docs_df),
        store_dir,
        VOCABULARY_PATH,
        end_id=0,
        shard_tokens=700,
    )
    return TokenStore(spark, store_dir), list(
        compute_expected_layout(collect_sorted_rows(docs_df, "doc_id", "text"))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 200_000), max_size=200), st.data())
def test_wavelet_matrix_matches_list_operations(tokens, data):
    matrix = WaveletMatrix.of(np.array(tokens, np.uint32))
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(tokens))).tolist()
        == tokens
    )
    start = data.draw(st.integers(0, len(tokens)))
    end = data.draw(st.integers(start, len(tokens)))
    for token in {0, 3, 1 << 20, *tokens[:3]}:
        assert matrix.count(token, start, end) == tokens[start:end].count(token)
        assert matrix.occurrences(token).tolist() == [
            n for n, t in enumerate(tokens) if t == token
        ]


@pytest.mark.parametrize("length", [63, 64, 128, 100_000])
def test_wavelet_matrix_at_word_and_chunk_boundaries(length):
    tokens = (
        np.random.default_rng(length).integers(0, 1 << 16, length).astype(np.uint16)
    )
    matrix = WaveletMatrix.of(tokens)
    last_token = int(tokens[-1])
    assert np.array_equal(matrix.decode(), tokens)
    assert np.array_equal(
        matrix.occurrences(last_token), np.flatnonzero(tokens == last_token)
    )


def test_edge_case_documents_round_trip_in_order(stored):
    store, expected = stored
    rows = store.documents().orderBy("start").collect()
    assert [
        (row.doc_id, row.start, unpack_token_ids(row.ids)) for row in rows
    ] == expected
    assert store.manifest().count() > 15


def test_token_counts_occurrences_and_range_reads(stored):
    store, expected = stored
    stream = [token for _, _, ids in expected for token in ids]
    tokens = [0, 13, 50_256, 99_999]
    assert collect_sorted_rows(store.counts(tokens)) == [
        (token, stream.count(token)) for token in tokens
    ]
    assert collect_sorted_rows(store.occurrences(0)) == [
        (start + offset, doc_id, offset)
        for doc_id, start, ids in expected
        for offset, token in enumerate(ids)
        if token == 0
    ]
    range_start = len(stream) - 3000
    assert (
        collect_sorted_rows(store.between(range_start, range_start + 9000))
        == list(enumerate(stream))[range_start:]
    )


def test_rejects_corrupt_shard_and_ignores_orphaned_shard(stored):
    store, expected = stored
    shard_path = next(Path(store.folder, "shards").iterdir())
    shard_path.with_name("left-by-a-lost-executor.wavelet").write_bytes(
        shard_path.read_bytes()
    )
    assert store.documents().count() == len(expected)
    # Simulate data corruption.
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(shard_path.read_bytes()[:-4] + b"oops")
    with pytest.raises(ValueError, match="not a token shard"):
        Shard.from_bytes(bytes(100))


def test_handles_empty_input(output_dir):
    assert (
        write_token_store(documents([]), output_dir, VOCABULARY_PATH, 0)
        .documents()
        .count()
        == 0
    )


def test_query_matches_reference_tokenizer(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(token_shards(spark, sample_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in compute_expected_layout(rows)
    ]
