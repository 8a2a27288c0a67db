"""A tokenized corpus stored as wavelet matrix shards, supporting read, count and search queries.

Each shard is one file holding the token ids of consecutive documents in ascending `doc_id` order:

    magic | tokens, sections (uint64) | size of each section (uint64) | sections

Each section is one checksummed Zstandard frame. The first holds the document metadata, and the
rest are the bit planes. The Parquet table `manifest` records each shard's offset in the global
token stream. It is written last, so an incomplete store cannot be opened.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ridetally.llm import files
from ridetally.llm.batches import (
    Batches,
    Columns,
    map_batches,
    sizes_to_offsets,
    find_key_runs,
)
from ridetally.llm.tokenizing import get_encoder, broadcast_vocabulary
from ridetally.llm.wavelet import BitPlane, WaveletMatrix
from ridetally.runtime import materialize, shuffle_partitions

SHARD_TOKENS = 1 << 22

_MAGIC = b"WAVELET1"
_HEADER = struct.Struct("<8sQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"


@dataclass(frozen=True)
class Shard:
    """The concatenated token ids of a group of documents, with per-document metadata."""

    documents: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        uncompressed = [
            self.documents.tobytes(),
            *(plane.packed for plane in self.matrix.planes),
        ]
        sections = [compressor.compress(section) for section in uncompressed]
        sizes = np.array([len(section) for section in sections], "<u8").tobytes()
        return b"".join(
            [_HEADER.pack(_MAGIC, len(self.matrix), len(sections)), sizes, *sections]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard file. Raises an error if it is corrupt or in another format."""
        magic, n_tokens, n_sections = _HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        sizes = np.frombuffer(content, "<u8", n_sections, _HEADER.size)
        offsets = _HEADER.size + sizes.nbytes + sizes_to_offsets(sizes)
        metadata, *planes = (
            zstandard.decompress(content[a:b]) for a, b in zip(offsets, offsets[1:])
        )
        matrix = WaveletMatrix([BitPlane(packed, n_tokens) for packed in planes])
        return cls(np.frombuffer(metadata, _DOCUMENT_DTYPE), matrix)

    @property
    def doc_ids(self) -> pa.Array:
        """The id of each document, which may be null."""
        return pa.array(self.documents["doc_id"].copy(), mask=~self.documents["has_id"])

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each document in the shard, followed by the final end offset."""
        return sizes_to_offsets(self.documents["n_tokens"])


@dataclass(frozen=True)
class TokenStore:
    """Queries the shards in `folder`. Every query reads from the files, one shard at a time."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return each shard's `file`, `start` in the token stream, `n_tokens` and `n_documents`."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""

        def decode_documents(shard: Shard, shard_start: int) -> Columns:
            ids = shard.matrix.decode().astype("<u4")
            offsets = shard.offsets
            buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
            packed = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
            return shard.doc_ids, shard_start + offsets[:-1], np.diff(offsets), packed

        return self._ask(
            decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token` using only rank queries."""
        tokens = sorted(set(tokens))
        shard_counts = self._ask(
            lambda shard, _: (tokens, [shard.matrix.count(token) for token in tokens]),
            "token bigint, occurrences bigint",
        )
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return each stream `position` of a token, with its `doc_id` and in-document `offset`."""

        def find_occurrences(shard: Shard, shard_start: int) -> Columns:
            positions = shard.matrix.occurrences(token)
            offsets = shard.offsets
            doc_indices = np.searchsorted(offsets, positions, "right") - 1
            return (
                shard_start + positions,
                shard.doc_ids.take(doc_indices),
                positions - offsets[doc_indices],
            )

        return self._ask(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def between(self, start: int, end: int) -> DataFrame:
        """Return the `token` at each `position` in `[start, end)`, opening only overlapping shards."""

        def read_range(shard: Shard, shard_start: int) -> Columns:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, len(shard.matrix))
            )
            return shard_start + positions, shard.matrix.access(positions)

        overlap_filter = f"start < {end:d} AND start + n_tokens > {start:d}"
        return self._ask(read_range, "position bigint, token bigint", overlap_filter)

    def _ask(
        self,
        query_fn: Callable[[Shard, int], Columns],
        schema: str,
        shard_filter: str = "true",
    ) -> DataFrame:
        folder = files.to_absolute_uri(self.spark, self.folder)

        def query_shards(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                for entry in batch.to_pylist():
                    with files.open_file(folder, entry["file"]) as file:
                        yield query_fn(Shard.from_bytes(file.read()), entry["start"])

        entries = (
            self.manifest()
            .filter(shard_filter)
            .repartition(shuffle_partitions(self.spark))
        )
        return map_batches(entries, query_shards, schema)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each row's `text`, append `end_id`, and write the ids in ascending `doc_id` order.

    A null or empty text is encoded as just `end_id`. Rows with a null id sort first, and rows with
    duplicate ids are all kept, ordered by text. A document is never split, so a shard can exceed
    `shard_tokens` by one document. Empty input produces a store with no shards. Other columns are
    ignored. `folder` must not already contain a store.
    """
    spark = docs.sparkSession
    folder, vocabulary = files.to_absolute_uri(spark, folder), broadcast_vocabulary(
        spark, tokenizer_path
    )

    def write_shards(batches: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for shard in _split_into_shards(
            _encode_batches(batches, vocabulary.value, end_id), shard_tokens
        ):
            name = files.unique_file_name(
                f"shards/{partition_id:05d}-{tokens_written:012d}", ".wavelet"
            )
            with files.create(folder, name) as file:
                file.write(shard.to_bytes())
            yield [partition_id], [name], [tokens_written], [len(shard.matrix)], [
                len(shard.documents)
            ]
            tokens_written += len(shard.matrix)

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    # Include a text prefix in the range key so that a skewed id can span several partitions.
    partitioned = texts.repartitionByRange(
        shuffle_partitions(spark), "doc_id", texts.text.substr(1, 32)
    )
    sorted_texts = partitioned.sortWithinPartitions("doc_id", "text")
    shards = map_batches(sorted_texts, write_shards, f"task int, {_MANIFEST_SCHEMA}")
    _with_global_offsets(materialize(shards, "shards")).write.parquet(
        f"{folder}/manifest"
    )
    return TokenStore(spark, folder)


def _encode_batches(
    batches: Batches, vocabulary: str, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    encoder = get_encoder(vocabulary)
    for batch in batches:
        for rows, ids, lengths in encoder.documents(batch["text"], end_id):
            doc_ids = batch["doc_id"][rows]
            metadata = np.empty(len(lengths), _DOCUMENT_DTYPE)
            metadata["doc_id"], metadata["has_id"] = (
                doc_ids.fill_null(0),
                doc_ids.is_valid(),
            )
            metadata["n_tokens"] = lengths
            yield metadata, ids


def _split_into_shards(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]], shard_tokens: int
) -> Iterator[Shard]:
    """Emit a shard whenever the cumulative token count crosses a multiple of `shard_tokens`."""

    def flush() -> Shard:
        metadata, ids = map(np.concatenate, zip(*pending))
        pending.clear()
        return Shard(metadata, WaveletMatrix.of(ids))

    pending, tokens_seen = [], 0
    for metadata, ids in blocks:
        offsets = sizes_to_offsets(metadata["n_tokens"])
        shard_indices = (tokens_seen + offsets) // shard_tokens
        for rows in find_key_runs(shard_indices[:-1]):
            pending.append(
                (metadata[rows], ids[offsets[rows.start] : offsets[rows.stop]])
            )
            if shard_indices[rows.stop] > shard_indices[rows.start]:
                yield flush()
        tokens_seen += len(ids)
    if pending:
        yield flush()


def _with_global_offsets(shards: DataFrame) -> DataFrame:
    """Add the token count of all preceding tasks to each shard's `start`.

    The unpartitioned window only processes one row per task.
    """
    task_totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("tokens"))
    task_offset = F.sum("tokens").over(Window.orderBy("task")) - col("tokens")
    joined = shards.join(
        task_totals.select("task", task_offset.alias("earlier")), "task"
    )
    start = (col("earlier") + col("start")).alias("start")
    return joined.select("file", start, "n_tokens", "n_documents")
