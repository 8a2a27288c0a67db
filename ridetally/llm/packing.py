"""Pack documents into training windows with a fixed mixture of sources.

Each source is a queue of tokens in input order. The output is divided into spans of whole
windows, and each document is assigned to the span in which it is scheduled to be dequeued. Spans
have a fixed token count regardless of source or document size, which prevents task skew.
"""

from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ridetally.llm.batches import (
    Batches,
    Columns,
    map_batches,
    sizes_to_offsets,
    iter_sorted_groups,
    spread,
)
from ridetally.llm.groups import collect_groups, group_key
from ridetally.llm.round_robin import Mixture, Piece, pack_windows
from ridetally.llm.tokenizing import get_encoder, broadcast_vocabulary
from ridetally.operators.joins import join_lookup
from ridetally.runtime import materialize, shuffle_partitions

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<"
    "doc_id: bigint, source: string, start: bigint, length: bigint, doc_tokens: bigint,"
    " offset: bigint>>"
)

_QUEUED_SCHEMA = "task int, source string, place bigint, doc_id bigint, doc_tokens bigint, ids binary"
_ROUTED_SCHEMA = (
    "span int, queue int, place bigint, doc_id bigint, doc_tokens bigint, start bigint,"
    " length bigint, ids binary"
)
_WINDOWS_PER_BATCH = 256


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    min_piece: int = 32,
    pad_id: int = 0,
    span_windows: int = 128,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack the ids into windows by deficit round-robin.

    `weights` must map every `source` to a positive number. It defaults to each source's share of
    all tokens, so each window matches the corpus distribution. When a source is exhausted, its
    share is redistributed among the others. A source never deviates from its share by more than
    a few times `min_piece` tokens.

    Returns rows of `SEQUENCE_SCHEMA`, numbered from 0, with `ids` as little-endian uint32. Every
    token belongs to exactly one piece. All windows are full except the last, which is padded with
    `pad_id` unless its length is a power of two.

    Null or empty text is encoded as just `end_id`, and long text is split across windows. A null
    source is treated like any other source. Duplicate rows and rows with a null `doc_id` count as
    separate documents. Empty input produces no windows. Other columns are ignored.
    """
    tokenized = materialize(
        _tokenize_with_offsets(docs, tokenizer_path, end_id), "queues"
    )
    source_sizes = collect_groups(
        tokenized.groupBy("source").agg(F.sum("doc_tokens")), "source"
    )
    sources = [row[0] for row in source_sizes]
    totals = np.array([row[1] for row in source_sizes], np.int64)
    shares = (
        totals if weights is None else [weights.get(source, 0) for source in sources]
    )
    if unweighted := [
        source for source, share in zip(sources, shares) if not share > 0
    ]:
        raise ValueError(f"these sources need a positive weight: {unweighted}")
    mixture = Mixture(totals, np.array(shares, float))
    span_tokens = span_windows * window

    def pack_spans(batches: Batches) -> Iterator[Columns]:
        for (span,), span_batches in iter_sorted_groups(batches, "span"):
            items = _SpanItems(pa.concat_batches(list(span_batches)), sources)
            first_token = int(span) * span_tokens
            sequence_id = int(span) * span_windows
            windows = pack_windows(
                items.queues(), mixture, first_token, window, min_piece
            )
            while window_batch := list(islice(windows, _WINDOWS_PER_BATCH)):
                yield range(sequence_id, sequence_id + len(window_batch)), *items.cut(
                    window_batch, window, pad_id
                )
                sequence_id += len(window_batch)

    assigned = map_batches(
        _to_global_offsets(tokenized),
        partial(_assign_spans, sources, mixture, span_tokens),
        _ROUTED_SCHEMA,
    )
    partitioned = assigned.repartitionById(
        shuffle_partitions(docs.sparkSession), "span"
    )
    return map_batches(
        partitioned.sortWithinPartitions("span", "queue", "place"),
        pack_spans,
        SEQUENCE_SCHEMA,
    )


def _tokenize_with_offsets(
    docs: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize each document and set `place` to its token offset within its partition and source."""
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def encode(batches: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        token_counts = Counter()
        encoder = get_encoder(vocabulary.value)
        for batch in batches:
            for rows, ids, lengths in encoder.documents(batch["text"], end_id):
                sources, offsets = batch["source"][rows], []
                for source, length in zip(sources.to_pylist(), lengths.tolist()):
                    offsets.append(token_counts[source])
                    token_counts[source] += length
                id_bytes = [
                    doc_token_ids.tobytes()
                    for doc_token_ids in np.split(ids, np.cumsum(lengths)[:-1])
                ]
                yield [partition_id] * len(offsets), sources, offsets, batch["doc_id"][
                    rows
                ], lengths, id_bytes

    return map_batches(
        spread(docs.select("doc_id", "source", "text")), encode, _QUEUED_SCHEMA
    )


def _to_global_offsets(tokenized: DataFrame) -> DataFrame:
    """Make each `place` global by adding the source's token count in preceding partitions."""
    tokenized = tokenized.withColumn("key", group_key("source"))
    partition_totals = tokenized.groupBy("key", "task").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("key").orderBy("task")
    ) - col("tokens")
    offsets = partition_totals.select("key", "task", preceding_tokens.alias("earlier"))
    joined = join_lookup(tokenized, offsets, ["key", "task"])
    return joined.select(
        "source", col("earlier") + col("place"), "doc_id", "doc_tokens", "ids"
    )


def _assign_spans(
    sources: list[str | None], mixture: Mixture, span_tokens: int, batches: Batches
) -> Iterator[Columns]:
    """Assign each document to a span, splitting documents that cross a span boundary."""
    queue_by_source = {source: queue for queue, source in enumerate(sources)}
    spans = range(int(mixture.totals.sum()) // span_tokens + 2)
    queue_offsets = lru_cache(maxsize=1024)(
        lambda span: mixture.served(span * span_tokens)
    )
    last_span_by_queue = {}

    def find_span(queue: int, offset: int) -> tuple[int, int]:
        span, start, end = last_span_by_queue.get(queue, (0, 0, 0))
        if not start <= offset < end:
            span = (
                bisect_right(spans, offset, key=lambda span: queue_offsets(span)[queue])
                - 1
            )
            start = int(queue_offsets(span)[queue])
            end = int(queue_offsets(span + 1)[queue])
            last_span_by_queue[queue] = span, start, end
        return span, end

    for batch in batches:
        segments = []
        for source, offset, doc_id, doc_tokens, ids in zip(*batch.to_pydict().values()):
            queue, start, bytes_per_id = (
                queue_by_source[source],
                0,
                len(ids) // doc_tokens,
            )
            while start < doc_tokens:
                span, span_end = find_span(queue, offset + start)
                stop = min(doc_tokens, span_end - offset)
                segment_ids = ids[start * bytes_per_id : stop * bytes_per_id]
                segments.append(
                    (
                        span,
                        queue,
                        offset,
                        doc_id,
                        doc_tokens,
                        start,
                        stop - start,
                        segment_ids,
                    )
                )
                start = stop
        yield list(zip(*segments))


class _SpanItems:
    """The documents and document segments in one span, in queue order."""

    def __init__(self, rows: pa.RecordBatch, sources: list[str | None]):
        self._rows = rows
        self._sources = pa.array(sources, pa.string())
        self._offsets = sizes_to_offsets(rows["length"].to_numpy())
        id_bytes = b"".join(rows["ids"].to_pylist())
        self._ids = np.frombuffer(
            id_bytes, f"<u{len(id_bytes) // self._offsets[-1]}"
        ).astype("<u4")

    def queues(self) -> dict[int, deque[Piece]]:
        queues = defaultdict(deque)
        columns = self._rows["queue"].to_pylist(), self._rows["length"].to_pylist()
        for item, (queue, length) in enumerate(zip(*columns)):
            queues[queue].append(Piece(item, 0, length))
        return queues

    def cut(self, windows: list[list[Piece]], window: int, pad_id: int) -> Columns:
        """Build the `n_tokens`, `ids` and `pieces` columns for the given windows."""
        flat_pieces = np.fromiter(
            chain.from_iterable(chain.from_iterable(windows)), np.int64
        )
        item_indices, item_offsets, lengths = flat_pieces.reshape(-1, 3).T.copy()
        starts = self._offsets[item_indices] + item_offsets
        bounds = zip(starts.tolist(), (starts + lengths).tolist())
        ids = np.concatenate([self._ids[start:end] for start, end in bounds])
        sequences = np.split(ids, range(window, len(ids), window))
        sizes = [len(sequence) for sequence in sequences]
        if sizes[-1].bit_count() != 1:
            sequences[-1] = np.pad(
                sequences[-1], (0, window - sizes[-1]), constant_values=pad_id
            )
        metadata = self._rows.drop_columns("ids").take(item_indices)
        fields = {
            "doc_id": metadata["doc_id"],
            "source": self._sources.take(metadata["queue"]),
            "start": metadata["start"].to_numpy() + item_offsets,
            "length": lengths,
            "doc_tokens": metadata["doc_tokens"],
            "offset": sizes_to_offsets(lengths)[:-1] % window,
        }
        pieces = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        pieces_by_window = pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, windows))), pieces
        )
        return sizes, [sequence.tobytes() for sequence in sequences], pieces_by_window
