"""Train a byte-level text quality classifier and score whole documents with it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ridetally.functions import ColumnOrName
from ridetally.llm.batches import map_texts
from ridetally.llm.byte_network import CHUNK_BYTES, ByteNetwork, Chunks, train
from ridetally.llm.training import labelled_sample


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 8000,
    max_chunks: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Train on the `text` of documents whose `doc_id` is labelled 0 or 1 in `labels`.

    The sample is capped at `max_documents` documents and `max_chunks` evenly spaced chunks per
    document (33 MB by default). Unless both classes are present, the network predicts a constant
    score, which is 0.5 if there are no labels. The result does not depend on partitioning.
    """

    def sample_chunks(texts: pa.Array) -> list[bytes]:
        codes, counts = Chunks.of(texts)
        return [
            doc_chunks[
                np.linspace(
                    0, len(doc_chunks) - 1, min(len(doc_chunks), max_chunks)
                ).astype(int)
            ].tobytes()
            for doc_chunks in np.split(codes, np.cumsum(counts)[:-1])
        ]

    sample = labelled_sample(docs, labels, label_col, max_documents)
    chunks = map_texts("text", sample_chunks, "binary").alias("chunks")
    table = sample.select("doc_id", "label", chunks).toArrow().sort_by("doc_id")
    examples = [
        np.frombuffer(serialized, np.uint16).reshape(-1, CHUNK_BYTES)
        for serialized in table["chunks"].to_pylist()
    ]
    return train(examples, table["label"].to_numpy(), steps, seed)


def quality_score(network: ByteNetwork, text_col: ColumnOrName = "text") -> Column:
    """Return the probability of label 1, computed solely from the full text.

    Null text is scored as empty text, which is a single chunk of padding. Long text is processed a
    few chunks at a time. Scoring is row-wise and needs no shuffle, even with duplicates or skew.
    """
    return map_texts(
        text_col, lambda texts: network.probabilities(Chunks.of(texts)), "double"
    )
