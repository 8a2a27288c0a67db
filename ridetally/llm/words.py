"""Vectorized byte access and whitespace tokenization for batches of texts, using NumPy arrays.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ridetally.functions import ColumnOrName
from ridetally.llm.batches import map_texts, sizes_to_offsets


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their boundary offsets."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in order, dictionary-encoded against a shared `vocabulary`."""

    ids: np.ndarray
    text_no: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        text_indices = np.repeat(
            np.arange(len(texts)), word_lists.value_lengths().to_numpy()
        )
        non_empty = pc.binary_length(words).to_numpy() > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            text_indices = text_indices[non_empty]
        encoded = words.dictionary_encode()
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return cls(
            encoded.indices.to_numpy(), text_indices, offsets, encoded.dictionary
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return map_texts(text, _count_words, "bigint")


def _count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(texts)
    space_mask = is_space(data)
    follows_boundary = np.concatenate([[True], space_mask])
    follows_boundary[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(follows_boundary[:-1] & ~space_mask), offsets)
    )
