"""Training data helpers for models that are fitted on a single machine."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the test split (one third of ids); false for a null id."""
    return coalesce(crc32(col(id_col).cast("string")) % 3 == 1, lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the `doc_id`, `text` and `label` of at most `max_rows` documents, sampled by hash.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels. If an id has
    several texts, the first in code point order is used.
    """
    mean_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
    )
    valid_labels = mean_labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
