"""Weighted word shingles, probability Jaccard similarity and ProbMinHash sketches.

The similarity (Moulton and Jiang, 2018) equals the ordinary Jaccard index when no shingle repeats.
In the sketch (Ertl, 2020), each shingle generates arrivals from a Poisson process whose rate is its
weight. Each arrival is assigned to a random register, which keeps the shingle with the earliest
arrival. Two texts match in a register with a probability equal to their similarity.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ridetally.llm.batches import segment_indices, sizes_to_offsets, segment_sum
from ridetally.llm.words import Words

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, as sorted 64-bit hashes weighted by count."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build lowercase shingles of `width` words. A shorter or empty text yields one shingle."""
        words = Words.of(texts)
        lowercase_vocab = (
            pc.utf8_lower(words.vocabulary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, lowercase_vocab), np.uint64, len(lowercase_vocab)
        )
        padded_hashes = np.zeros(len(words.ids) + width * len(texts), np.uint64)
        padded_hashes[np.arange(len(words.ids)) + width * words.text_no] = word_hashes[
            words.ids
        ]
        counts = np.maximum(words.counts - width + 1, 1)
        starts = np.repeat(
            sizes_to_offsets(words.counts + width)[:-1], counts
        ) + segment_indices(counts)
        hashes = np.zeros(len(starts), np.uint64)
        offsets = sizes_to_offsets(counts)
        for shift in range(width):
            hashes = hashes * _FIRST + padded_hashes[starts + shift]
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, offsets),
        )

    def sketches(self, num_registers: int) -> np.ndarray:
        """Return each text's sketch: a one-byte hash of the earliest shingle in each register.

        Arrivals are sampled for all shingles at once. A shingle is pruned once its arrival time
        reaches the maximum over its text's registers, which in a long text takes a single draw.
        """
        num_texts = len(self.offsets) - 1
        min_arrivals = np.full(num_texts * num_registers, np.inf)
        register_hashes = np.zeros(num_texts * num_registers, "u8")
        text_indices = np.repeat(np.arange(num_texts), np.diff(self.offsets))
        hashes = self.hashes
        weights = self.weights
        last_elapsed = np.zeros(len(text_indices))
        num_draws = 0
        while len(hashes):
            draws = np.arange(
                num_draws + 1, num_draws + 2 + num_draws // 4, dtype=np.uint64
            )
            bits = _mix(hashes + draws[:, None] * _GOLDEN)
            elapsed = last_elapsed - np.log(
                ((bits >> 24).view("i8") + 0.5) / 2**40
            ).cumsum(axis=0)
            slots = text_indices * num_registers + (
                (bits & 0xFFFFFF) * num_registers >> 24
            ).view("i8")
            arrivals = elapsed / weights
            np.minimum.at(min_arrivals, slots.ravel(), arrivals.ravel())
            is_min = arrivals == min_arrivals[slots]
            register_hashes[slots[is_min]] = np.broadcast_to(hashes, is_min.shape)[
                is_min
            ]
            stop_times = min_arrivals.reshape(num_texts, num_registers).max(axis=1)
            active = np.flatnonzero(arrivals[-1] < stop_times[text_indices])
            hashes = hashes[active]
            weights = weights[active]
            text_indices = text_indices[active]
            last_elapsed = elapsed[-1, active]
            num_draws = num_draws + len(draws)
        salts = np.arange(num_registers, dtype=np.uint64) * _SECOND
        return _mix(register_hashes.reshape(num_texts, num_registers) ^ salts).astype(
            np.uint8
        )

    def similarity(self, first: int, second: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at the two indices."""
        left, right = (
            slice(*self.offsets[index : index + 2]) for index in (first, second)
        )
        positions = np.searchsorted(self.hashes[right], self.hashes[left])
        is_shared = self.hashes[right].take(positions, mode="clip") == self.hashes[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]
        # A shared shingle i adds 1 / sum(max(x_j / x_i, y_j / y_i)) over all shingles j. Sorted by
        # x / y, the second term is the maximum before i, and the first term from i onwards.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_sums = self.weights[left].sum() - (x.cumsum() - x)
        y_sums = self.weights[right].sum() - y[::-1].cumsum()[::-1]
        return float((1 / (x_sums / x + y_sums / y)).sum())

    def ceilings(self, text_index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return upper bounds on a text's similarity to others, from shingles unique to each."""
        return 1 / (1 + self._own_odds[text_index] + self._own_odds[other_indices])

    @cached_property
    def _own_odds(self) -> np.ndarray:
        """Each text's ratio of unique shingle weight to weight shared with any other text."""
        _, inverse, doc_frequencies = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        unique_weight = segment_sum(
            self.weights * (doc_frequencies[inverse] == 1), self.offsets
        )
        with np.errstate(divide="ignore"):
            return unique_weight / (
                segment_sum(self.weights, self.offsets) - unique_weight
            )


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)
