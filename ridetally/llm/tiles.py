"""Compare two bounded sets of texts within one task, first by sketch and then by exact similarity.

A tile is the group of rows with the same `band` and `tile` number. Its `left` rows are compared
with its `right` rows, and a row may be on both sides. Candidate pairs never leave the task:
screening returns the rows that have a candidate match, and verification returns only the edges
needed to merge the connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from ridetally.llm.batches import Batches, Columns, iter_sorted_groups
from ridetally.llm.probminhash import Shingles
from ridetally.llm.words import to_utf8_buffer

TILE_SCHEMA = (
    "band int, tile bigint, node bigint, root bigint, left boolean, right boolean"
)
# Sentinel band for tiles whose pairs are compared regardless of which band they share.
ANY_BAND = -1

_ROUNDING_TOLERANCE = 1e-12
_SCREENING_DEVIATIONS = 5
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, the false negative rate is 7 in a million for a pair exactly at the
    threshold, and under 1 in a hundred million at 0.85. Each side of a tile holds about `tile_rows`
    texts, or about `tile_bytes` of data if they are long. A bucket with more than `crowd_classes`
    components is pruned first. These three settings never affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_registers: int = 6
    tile_rows: int = 512
    tile_bytes: int = 4 << 20
    crowd_classes: int = 256

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_registers

    def sketch(self, texts: pa.Array) -> list[bytes]:
        """Compute the sketch of each text."""
        return list(
            map(bytes, Shingles.of(texts, self.shingle_words).sketches(self.registers))
        )

    def screen(self, batches: Batches) -> Iterator[Columns]:
        """Yield the rows that have a candidate match in another component.

        The input must be sorted by tile and have a `sketch` column.
        """
        candidate_batches, n_rows = [], 0
        for band, tile in _iter_tiles(batches):
            is_candidate = np.zeros(len(tile), bool)
            for row, candidates in self._likely_partners(
                band, tile, tile["root"].to_numpy()
            ):
                is_candidate[row] = is_candidate[candidates] = True
            if is_candidate.any():
                candidate_batches.append(tile.filter(is_candidate))
                n_rows += len(candidate_batches[-1])
            if n_rows >= _ROWS_PER_BATCH:
                yield pa.concat_batches(candidate_batches).columns
                candidate_batches, n_rows = [], 0
        if candidate_batches:
            yield pa.concat_batches(candidate_batches).columns

    def verify(self, batches: Batches) -> Iterator[Columns]:
        """Yield edges between components that contain near-duplicates of each other.

        The input must be sorted by tile and have `sketch` and `text` columns.
        """
        edges = []
        min_similarity = self.threshold - _ROUNDING_TOLERANCE
        for band, tile in _iter_tiles(batches):
            shingles = Shingles.of(tile["text"], self.shingle_words)
            roots = tile["root"].to_numpy().copy()
            for row, candidates in self._likely_partners(band, tile, roots):
                for candidate in candidates[
                    shingles.ceilings(row, candidates) >= min_similarity
                ]:
                    low, high = sorted((roots[row], roots[candidate]))
                    if (
                        low < high
                        and shingles.similarity(row, candidate) >= min_similarity
                    ):
                        edges.append((high, low))
                        roots[roots == high] = low
            if len(edges) >= _ROWS_PER_BATCH:
                yield list(zip(*edges))
                edges = []
        yield list(zip(*edges))

    def _likely_partners(
        self, band: int, tile: pa.RecordBatch, roots: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        left, right = (
            tile[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
        )
        sketches = to_utf8_buffer(tile["sketch"])[0].reshape(len(tile), -1)
        for row in np.flatnonzero(left):
            right[row] = False
            candidates = np.flatnonzero(right & (roots != roots[row]))
            matches = sketches[candidates] == sketches[row]
            is_likely = (
                np.bitwise_count(np.packbits(matches, axis=1)).sum(axis=1)
                >= self._fewest_equal
            )
            candidates = candidates[is_likely]
            matches = matches[is_likely]
            if band != ANY_BAND and len(candidates):
                # A pair that shares several bands is compared only in the first of them.
                shared_bands = matches.reshape(len(candidates), self.bands, -1).all(
                    axis=2
                )
                candidates = candidates[shared_bands.argmax(axis=1) == band]
            if len(candidates):
                yield row, candidates

    @cached_property
    def _fewest_equal(self) -> float:
        expected = self.registers * self.threshold
        return expected - _SCREENING_DEVIATIONS * math.sqrt(
            expected * (1 - self.threshold)
        )


def _iter_tiles(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for (band, _), tile_batches in iter_sorted_groups(batches, "band", "tile"):
        yield band, pa.concat_batches(list(tile_batches))
