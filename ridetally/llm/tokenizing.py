"""Encode blocks of text as token ids, using a vocabulary file from the `tokenizers` library.

The library spends most of its time re-encoding words it has already seen. To avoid that, texts are
split at boundaries that no token can cross, each distinct fragment is encoded once per worker, and
the ids are reassembled with array lookups. The result is identical to encoding each text whole.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ridetally.llm.batches import iter_text_blocks
from ridetally.llm.words import is_space, to_utf8_buffer
from ridetally.llm.workers import get_or_create_cached

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_BLOCK_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_CALL_BYTES = 16 << 10
_WORDS_PER_LINE = 128
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The character that byte-level vocabularies use for a word's leading space.
_BYTE_LEVEL_SPACE = "Ġ"
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
# Covers every kind of split point. If splitting changes its ids, fall back to encoding whole texts.
_PROBE_TEXT = "It's one  of 1,234.5 U.S. Trains,\n\n a\u00a0 \tcafé  ΟΔΟΣ e\u0301... 東京 end.\r\nOk.\n"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of the vocabulary file `name` in `folder` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file (a few megabytes) from the driver to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def get_encoder(vocabulary: str) -> "Encoder":
    """Return this process's encoder, whose fragment cache persists across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return get_or_create_cached(
        vocabulary, lambda: Encoder(Tokenizer.from_str(vocabulary))
    )


class Encoder:
    """Encodes text without added special tokens, truncation or padding."""

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = _CACHE_BYTES):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        self._word_end = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._marks_word = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, token_id in tokenizer.get_vocab().items():
            is_boundary = (
                token.endswith(self._word_end)
                if self._word_end
                else token[0] == _BYTE_LEVEL_SPACE
            )
            self._marks_word[token_id] = is_boundary
        probe = pa.array([_PROBE_TEXT])
        self._may_cut = self._encode_fragments(probe).equals(self._encode_whole(probe))

    def id_type(self, end_id: int) -> np.dtype:
        """Return uint16 if it can hold every token id, otherwise uint32."""
        max_id = max(self._tokenizer.get_vocab_size() - 1, end_id)
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def documents(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, token ids, lengths) per block, appending `end_id` to each text."""
        encode = self._encode_fragments if self._may_cut else self._encode_whole
        id_type = self.id_type(end_id)
        for rows, block in iter_text_blocks(texts, _BLOCK_BYTES):
            encoded = encode(block)
            lengths = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = encoded.flatten().to_numpy().astype(id_type)
            yield rows, np.insert(ids, np.cumsum(lengths), end_id), lengths + 1

    def _encode_fragments(self, texts: pa.Array) -> pa.ListArray:
        fragments, text_offsets = _split_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """Look up the ids of distinct fragments. Cache misses are encoded, and cached if they fit."""
        fragment_indices = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )
        missing = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            fragments.take(missing), r"^ \pL+$"
        ).to_numpy(False)
        words = missing[is_word]
        non_words = missing[~is_word]
        missing = np.concatenate([words, non_words])
        uncached, cache_indices[missing] = fragments.take(missing), len(
            self._known
        ) + np.arange(len(missing))
        new_ids = self._encode_words(uncached[: len(words)]), self._encode_whole(
            uncached[len(words) :]
        )
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        if self._known.nbytes + uncached.nbytes + ids.nbytes <= self._memory_bytes:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as concatenated lines (twice as fast) and split the ids at word boundaries."""
        data, offsets = to_utf8_buffer(words)
        lines = _to_string_array(
            data, np.append(offsets[:-1:_WORDS_PER_LINE], offsets[-1])
        )
        ids = self._encode_whole(lines).flatten()
        boundaries = np.flatnonzero(self._marks_word[ids.to_numpy()])
        if len(boundaries) != len(words):
            return self._encode_whole(words)
        id_offsets = (
            np.append(0, boundaries + 1)
            if self._word_end
            else np.append(boundaries, len(ids))
        )
        return pa.ListArray.from_arrays(id_offsets, ids)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], _TOKEN_IDS_TYPE)]
        for _, block in iter_text_blocks(texts, _CALL_BYTES):
            strings = block.to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(parts)


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments, returning the fragments and each text's offset into them.

    A fragment ends where whitespace follows non-whitespace, or a period or comma follows a letter.
    """
    data, offsets = to_utf8_buffer(texts)
    is_split = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_punctuation = (after == ord(".")) | (after == ord(","))
    is_split[1:-1] = (is_space(after) & (before > 0x20)) | (is_letter & is_punctuation)
    non_ascii_splits = np.flatnonzero(is_split[1:-1] & (before >= 0x80)) + 1
    is_split[
        non_ascii_splits[np.isin(data[non_ascii_splits - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_split[offsets] = True
    fragment_offsets = np.flatnonzero(is_split)
    return _to_string_array(data, fragment_offsets), np.searchsorted(
        fragment_offsets, offsets
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
