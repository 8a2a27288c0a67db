"""A convolutional text classifier over UTF-8 bytes, with backpropagation, in NumPy.

    chunk    -> byte embeddings -> convolution -> max pooling -> hidden layer
    document -> mean and max pooling of its chunks' hidden activations -> probability

Chunks overlap by the filter width minus one byte, so every convolution window lies entirely
within a chunk. Mean pooling represents the document as a whole, while max pooling captures its
strongest local signal.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ridetally.llm.batches import segment_indices, sizes_to_offsets
from ridetally.llm.training import sigmoid
from ridetally.llm.words import to_utf8_buffer

CHUNK_BYTES = 128
FILTER_WIDTH = 5
PADDING = 256

_STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1
_CHUNKS_PER_BATCH = 32


class Chunks(NamedTuple):
    """Chunked texts: one row of byte codes per chunk, and the chunk count of each text."""

    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        """Split each text into overlapping chunks.

        The last chunk is aligned to the end of the text, so only texts shorter than one chunk are
        padded.
        """
        data, offsets = to_utf8_buffer(texts)
        sizes = np.diff(offsets)
        last_start = np.maximum(sizes - CHUNK_BYTES, 0)
        counts = -(-last_start // _STRIDE) + 1
        text_idx = np.repeat(np.arange(len(sizes)), counts)
        starts = offsets[text_idx] + np.minimum(
            segment_indices(counts) * _STRIDE, last_start[text_idx]
        )
        codes = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
        valid_mask = np.arange(CHUNK_BYTES) < sizes[text_idx, None]
        return cls(np.where(valid_mask, codes, np.uint16(PADDING)), counts)


class ByteNetwork(NamedTuple):
    """The network weights. Gradients use the same structure."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        rng: np.random.Generator,
        embedding_dim: int = 8,
        num_filters: int = 32,
        hidden_dim: int = 32,
    ) -> "ByteNetwork":
        """Initialise random weights with a zero output layer, so every text scores 0.5."""

        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

        weights = (
            rng.normal(0, 0.5, (PADDING + 1, embedding_dim)),
            init_layer(FILTER_WIDTH * embedding_dim, num_filters),
            init_layer(num_filters, hidden_dim),
            np.zeros(hidden_dim),
            np.zeros(2 * hidden_dim),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        batches = np.split(
            chunks.codes, range(_CHUNKS_PER_BATCH, len(chunks.codes), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        _, doc_features = self._summarize(pooled.astype(np.float64), chunks.counts)
        return sigmoid(doc_features @ self.output + self.output_bias)

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss.

        Because of max pooling, only each filter's argmax position in a chunk contributes.
        """
        codes, counts = chunks
        responses = self._responses(codes)
        max_positions = responses.argmax(axis=0)
        pooled = responses.max(axis=0)
        hidden, doc_features = self._summarize(pooled, counts)
        grad_logits = (
            sigmoid(doc_features @ self.output + self.output_bias) - labels
        ) / len(labels)

        text_idx = np.repeat(np.arange(len(counts)), counts)
        grad_mean, grad_max = np.split(np.outer(grad_logits, self.output), 2, axis=1)
        is_max = hidden == doc_features[text_idx, hidden.shape[1] :]
        tie_counts = np.add.reduceat(
            is_max, sizes_to_offsets(counts)[:-1], dtype=hidden.dtype
        )
        grad_hidden = (grad_mean / counts[:, None])[text_idx] + is_max * (
            grad_max / tie_counts
        )[text_idx]
        grad_hidden = (grad_hidden * (1 - hidden**2)).astype(hidden.dtype)
        grad_pooled = grad_hidden @ self.hidden.T

        window_positions = max_positions[:, :, None] + np.arange(FILTER_WIDTH)
        window_codes = codes[
            np.arange(len(codes))[:, None, None], window_positions
        ].ravel()
        windows = self.embedding.take(window_codes, axis=0).reshape(
            *max_positions.shape, -1
        )
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            len(window_codes), -1
        )
        return ByteNetwork(
            np.stack(
                [
                    np.bincount(window_codes, column, PADDING + 1)
                    for column in grad_embedded.T
                ],
                axis=1,
            ),
            np.einsum("cfw,cf->wf", windows, grad_pooled),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ doc_features,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, codes: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (position, chunk, filter)."""
        embedding_dim = self.embedding.shape[1]
        window_size = len(self.filters)
        embedded = self.embedding.take(codes, axis=0).reshape(len(codes), -1)
        windows = sliding_window_view(embedded, window_size, axis=1)[:, ::embedding_dim]
        return windows.swapaxes(0, 1) @ self.filters

    def _summarize(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        starts = sizes_to_offsets(counts)[:-1]
        mean = np.add.reduceat(hidden, starts) / counts[:, None].astype(hidden.dtype)
        return hidden, np.hstack([mean, np.maximum.reduceat(hidden, starts)])


def train(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 32,
    chunks_per_text: int = 4,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train the network with Adam.

    Each example holds the chunks of one text, of which a step samples up to `chunks_per_text`.
    Batches are class-balanced, so the output bias is corrected to the true class prior afterwards.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1 if all(map(len, class_indices)) else 0):
        batch_indices = np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in class_indices]
        )
        samples = [
            rng.permutation(examples[idx])[:chunks_per_text] for idx in batch_indices
        ]
        chunks = Chunks(
            np.concatenate(samples), np.array([len(sample) for sample in samples])
        )
        gradients = network.gradients(chunks, labels[batch_indices])
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    network.output_bias[:] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network
