"""Deficit round-robin (Shreedhar and Varghese, 1995) over queues of token ids.

For each window, every source's quantum (its share of the window's tokens) is added to its deficit.
Sources are then served in turn up to their deficits, and any unused deficit carries over to the
next window. `Mixture` computes all queue offsets and deficits at any output position, so a task can
resume the schedule at its first window without waiting for preceding tasks.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class Mixture:
    """Queues of `totals` tokens, served in proportion to positive `weights` until exhausted."""

    totals: np.ndarray
    weights: np.ndarray

    def entitled(self, num_tokens: int) -> np.ndarray:
        """Return each source's exact share of the first `num_tokens` output tokens."""
        return np.minimum(
            self.totals, self.weights * np.interp(num_tokens, *self._dry_points)
        )

    def served(self, num_tokens: int) -> np.ndarray:
        """Return integer shares that sum to `num_tokens` and never decrease as it grows."""
        if num_tokens >= self.totals.sum():
            return self.totals
        low = 0.0
        high = 2 * float(self._dry_points[1][-1])
        while low < (middle := (low + high) / 2) < high:
            low, high = (
                (middle, high)
                if self._rounded(middle).sum() <= num_tokens
                else (low, middle)
            )
        shares = self._rounded(low)
        tied = np.flatnonzero(self._rounded(high) > shares)
        shares[tied[: num_tokens - shares.sum()]] += 1
        return shares

    def _rounded(self, tokens_per_weight: float) -> np.ndarray:
        return np.minimum(
            self.totals, np.floor(self.weights * tokens_per_weight + 0.5)
        ).astype(np.int64)

    @cached_property
    def _dry_points(self) -> tuple[np.ndarray, np.ndarray]:
        """The cumulative output and tokens per unit weight at which each queue is exhausted."""
        order = np.argsort(self.totals / self.weights)
        totals = self.totals[order]
        weights = self.weights[order]
        tokens_per_weight = totals / weights
        output_tokens = np.cumsum(totals) + tokens_per_weight * (
            np.cumsum(weights[::-1])[::-1] - weights
        )
        return np.append(0, np.maximum.accumulate(output_tokens)), np.append(
            0, tokens_per_weight
        )


class Piece(NamedTuple):
    """A slice of `length` tokens from a queued item, after the `skipped` tokens already emitted."""

    item: int
    skipped: int
    length: int


def pack_windows(
    queues: dict[int, deque[Piece]],
    mixture: Mixture,
    token_offset: int,
    window_size: int,
    min_piece: int,
) -> Iterator[list[Piece]]:
    """Drain the per-source queues into windows. Only the last window can be partially filled.

    The queues must start at the state of `mixture` after `token_offset` tokens. To limit
    fragmentation, a source waits until its deficit covers `min_piece` tokens or the remainder of
    its first item.
    """
    sources = list(queues)
    shares = mixture.entitled(token_offset)
    deficits = dict(
        zip(sources, (shares - mixture.served(token_offset))[sources].tolist())
    )
    active_sources = deque(sources)

    def get_shortfall(source: int) -> float:
        return min(queues[source][0].length, min_piece) - deficits[source]

    def emit_piece(source: int, max_tokens: int) -> int:
        item, skipped, length = queues[source].popleft()
        if length > max_tokens:
            queues[source].appendleft(
                Piece(item, skipped + max_tokens, length - max_tokens)
            )
            length = max_tokens
        previous_length = pieces[item].length if item in pieces else 0
        pieces[item] = Piece(item, skipped - previous_length, previous_length + length)
        deficits[source] -= length
        return length

    while active_sources := deque(filter(queues.get, active_sources)):
        token_offset += window_size
        previous_shares = shares
        shares = mixture.entitled(token_offset)
        quanta, pieces, capacity = (shares - previous_shares).tolist(), {}, window_size
        for source in active_sources:
            deficits[source] += quanta[source]
            while capacity and queues[source] and get_shortfall(source) < 0.5:
                capacity -= emit_piece(source, min(round(deficits[source]), capacity))
        # Fill leftover capacity from the sources due next, letting their deficits go negative.
        while capacity and (
            waiting_sources := list(filter(queues.get, active_sources))
        ):
            next_source = min(
                waiting_sources,
                key=lambda source: get_shortfall(source) / (quanta[source] + 1),
            )
            capacity -= emit_piece(next_source, min(min_piece, capacity))
        active_sources.rotate(-1)
        yield list(pieces.values())
