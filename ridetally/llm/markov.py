"""Likelihood ratio between character-level Markov models of random strings and of identifiers.

Each is a trigram model that backs off to shorter contexts when a context is unseen, interpolated
with a second model over character classes. The class model captures how identifiers alternate
vowels, case and digits, so it generalises to languages missing from the training samples.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.llm.batches import Batches, Columns, segment_indices, map_batches

# The space represents both start-of-token padding and any out-of-alphabet character.
_CHAR_CLASSES = (
    " ",
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_ALPHABET_SIZE = len(_ALPHABET)
_ASCII_TO_CODE = np.array([max(_ALPHABET.find(chr(byte)), 0) for byte in range(128)])
_CODE_TO_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES)), [len(chars) for chars in _CHAR_CLASSES]
)

_BACKOFF_COUNT = 30.0
_CLASS_MODEL_WEIGHT = 0.4


@dataclass(frozen=True)
class RandomnessModel:
    """Per-trigram log-likelihood ratios of the random-string model to the identifier model."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit the model from trigram counts over samples with `token` and `is_random` columns.

        Rows with a null in either column are ignored. With no samples, every log ratio is 0.
        """
        labelled_df = samples.select("token", "is_random").dropna()
        partial_counts_df = map_batches(
            labelled_df, _count_trigrams, "cell int, n bigint"
        )
        totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(2 * _ALPHABET_SIZE**3)
        counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        identifier_probs, random_probs = map(
            _estimate_probabilities,
            counts.reshape(2, _ALPHABET_SIZE, _ALPHABET_SIZE, _ALPHABET_SIZE),
        )
        return cls(np.log(random_probs / identifier_probs).astype(np.float32).ravel())

    def log_likelihood_ratios(self, tokens: Sequence[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio in nats; positive values favour random."""
        token_indices, trigram_ids = _encode_trigrams(tokens)
        return np.bincount(token_indices, self.log_ratios[trigram_ids], len(tokens))


def _encode_trigrams(tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's token index and the id of the trigram ending at that character."""
    lengths = np.array([len(token) for token in tokens], np.int64)
    codes = _ASCII_TO_CODE[
        np.frombuffer("".join(tokens).encode("ascii", "replace"), np.uint8)
    ]
    positions = segment_indices(lengths)
    trigram_ids = sum(
        np.roll(codes, lag) * (positions >= lag) * _ALPHABET_SIZE**lag
        for lag in range(3)
    )
    return np.repeat(np.arange(len(tokens)), lengths), trigram_ids


def _count_trigrams(batches: Batches) -> Iterator[Columns]:
    counts = np.zeros(2 * _ALPHABET_SIZE**3, np.int64)
    for batch in batches:
        token_indices, trigram_ids = _encode_trigrams(batch["token"].to_pylist())
        labels = batch["is_random"].to_numpy(zero_copy_only=False)
        np.add.at(counts, labels[token_indices] * _ALPHABET_SIZE**3 + trigram_ids, 1)
    yield np.flatnonzero(counts), counts[counts > 0]


def _estimate_probabilities(counts: np.ndarray) -> np.ndarray:
    class_counts = np.zeros((len(_CHAR_CLASSES),) * 3)
    class_index = np.ix_(_CODE_TO_CLASS, _CODE_TO_CLASS, _CODE_TO_CLASS)
    np.add.at(class_counts, class_index, counts)
    class_model_probs = (
        _smooth_with_backoff(class_counts)[class_index]
        / np.bincount(_CODE_TO_CLASS)[_CODE_TO_CLASS]
    )
    return (1 - _CLASS_MODEL_WEIGHT) * _smooth_with_backoff(
        counts
    ) + _CLASS_MODEL_WEIGHT * class_model_probs


def _smooth_with_backoff(counts: np.ndarray) -> np.ndarray:
    """Return the conditional distribution over the last axis, with a lower-order model as prior."""
    prior = (
        _smooth_with_backoff(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    return (counts + _BACKOFF_COUNT * prior) / (
        counts.sum(-1, keepdims=True) + _BACKOFF_COUNT
    )
