import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from ridetally.llm.tokenizing import Encoder, get_encoder, vocabulary_path
from ridetally.llm.workers import task_scope
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\u1680\u2003\u205f\u3000"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *".,'sdaZ7é\u0301ΣİГ東😀",
    "<|endoftext|>",
    " ab",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return Tokenizer.from_file(vocabulary_path(request.param))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer)


def assert_matches_reference_tokenizer(encoder, tokenizer, texts, end_id=7):
    encoded = [
        document.tolist()
        for _, ids, lengths in encoder.documents(pa.array(texts, pa.string()), end_id)
        for document in np.split(ids, np.cumsum(lengths)[:-1])
    ]
    reference_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoded == [[*ids, end_id] for ids in reference_ids]


def test_encodes_edge_case_texts(encoder, tokenizer):
    assert_matches_reference_tokenizer(encoder, tokenizer, EDGE_CASE_TEXTS)
    assert_matches_reference_tokenizer(encoder, tokenizer, [None, ""], end_id=70_000)
    assert_matches_reference_tokenizer(encoder, tokenizer, [])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encodes_arbitrary_text(encoder, tokenizer, texts):
    assert_matches_reference_tokenizer(encoder, tokenizer, texts)


def test_full_cache_does_not_change_output(tokenizer):
    small_cache_encoder = Encoder(tokenizer, memory_bytes=4000)
    for seed in range(3):
        assert_matches_reference_tokenizer(
            small_cache_encoder, tokenizer, [prose(seed, 100)]
        )


def test_texts_are_not_split_when_tokenizer_prepends_a_prefix():
    prefix_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    prefix_tokenizer.normalizer = normalizers.Prepend("^")
    assert_matches_reference_tokenizer(
        Encoder(prefix_tokenizer), prefix_tokenizer, [prose(1, 50)]
    )


def test_worker_caches_encoder_only_while_consecutive_tasks_use_it(tokenizer):
    def run_task(uses_encoder):
        with task_scope():
            return uses_encoder and get_encoder(tokenizer.to_str())

    first, second, _, after_eviction = map(run_task, [True, True, False, True])
    assert first is second and after_eviction is not first
