"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) over one shard of token ids.

Bit plane 0 stores the most significant bit of every id. The ids are then stably partitioned by
that bit, plane 1 stores their next bit, and so on. Rank maps a position in one plane to the same
token in the next and select is its inverse, so every query takes one step per plane.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from ridetally.llm.batches import sizes_to_offsets

# Partition planes in chunks so that the index arrays fit in the CPU cache.
_CHUNK_TOKENS = 1 << 15


class BitPlane:
    """Packed bit vector. Rank and select use lazily computed cumulative popcounts per 64 bits."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array into 64-bit words, padded so that rank is valid at `len(bits)`."""
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed.ljust(8 * (len(bits) // 64 + 1), b"\0"), len(bits))

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    @property
    def zeros(self) -> int:
        """The number of 0 bits."""
        return self.length - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of 1 bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        ones = self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )
        return ones.astype(np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        ones = self._ones_before
        prefix_counts = ones if bit else 64 * np.arange(len(ones)) - ones
        positions = 64 * (np.searchsorted(prefix_counts, ranks, "right") - 1)
        for step in (32, 16, 8, 4, 2, 1):
            probe_rank = self.rank(positions + step)
            positions += step * (
                (probe_rank if bit else positions + step - probe_rank) <= ranks
            )
        return positions

    def descend(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map tokens with the given bits and positions to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    @cached_property
    def _words(self) -> np.ndarray:
        return np.frombuffer(self.packed, "<u8")

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self._words)).astype(np.uint32)


class WaveletMatrix:
    """Self-indexed sequence of fewer than 2**32 unsigned ids."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = list(planes)

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix with one plane per bit of the largest id."""
        planes = []
        for shift in reversed(range(int(ids.max(initial=1)).bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate(
                [
                    ids[chunk].take(indices)
                    for chunk, indices in _stable_partition_indices(bits)
                ]
            )
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Reconstruct the id sequence by inverting each stable partition, last plane first."""
        ids = np.zeros(len(self), np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            ids[plane.zeros :] |= 1 << shift
            restored, offset = np.empty_like(ids), 0
            for chunk, indices in _stable_partition_indices(plane.bits()):
                restored[chunk][indices] = ids[offset : offset + len(indices)]
                offset += len(indices)
            ids = restored
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ids = 2 * ids + bits
            positions = plane.descend(bits, positions)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `token` in the half-open range `[start, end)`."""
        lower, upper = self._sorted_range(
            token, start, len(self) if end is None else end
        )
        return int(upper - lower)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of `token` in ascending order."""
        positions = np.arange(*self._sorted_range(token, 0, len(self)))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(token >> shift & 1)
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _sorted_range(self, token: int, start: int, end: int) -> np.ndarray:
        if token >> len(self.planes):
            return np.array([0, 0])
        bounds = np.array([start, end])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(bool(token >> shift & 1), bounds)
        return bounds


def _stable_partition_indices(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (chunk slice, indices within the chunk) for all 0 bits, then for all 1 bits."""
    for mask in (~bits, bits):
        for start in range(0, len(bits) or 1, _CHUNK_TOKENS):
            chunk = slice(start, start + _CHUNK_TOKENS)
            yield chunk, mask[chunk].nonzero()[0]
