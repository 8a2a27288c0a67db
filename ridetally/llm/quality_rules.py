"""Filter documents by quality using text statistics.

Two fixed rules reject short and repetitive texts, and boosted trees classify the rest. Monotonic
constraints ensure that more symbols, capitalised words, exclamations or repetition never raise a
text's score, even when the training labels are few or noisy.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ridetally.functions import ColumnOrName
from ridetally.llm.batches import map_texts, spread
from ridetally.llm.boosting import FALLING, FREE, RISING, Forest, fit_forest
from ridetally.llm.text_statistics import STATISTICS, text_statistics
from ridetally.llm.training import labelled_sample

# Each feature is (numerator, optional denominator, monotonic constraint).
FEATURES = (
    ("n_words", None, RISING),
    ("word_chars", "n_words", FREE),
    ("n_symbols", "n_words", FALLING),
    ("n_dup_lines", "n_lines", FALLING),
    ("n_repeat_words", "n_words", FALLING),
    ("n_distinct_words", "n_words", FREE),
    ("n_doubled_words", "n_words", FALLING),
    ("n_capital_words", "n_words", FALLING),
    ("n_digits", "word_chars", FALLING),
    ("n_exclamations", "n_words", FALLING),
    ("n_stops", "n_words", FREE),
    ("n_words", "n_lines", FREE),
)

_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 20_000,
) -> Forest:
    """Train on the statistics of at most `max_documents` documents labelled 0 or 1 in `labels`.

    Without labels, the trees accept every text. The result does not depend on partitioning.
    """
    sample = labelled_sample(docs, labels, label_col, max_documents)
    counts = map_texts(
        "text", lambda texts: _to_struct_array(text_statistics(texts)), _COUNTS_SCHEMA
    )
    sample_stats = sample.withColumn("counts", counts).select(
        "doc_id", "label", "counts.*"
    )
    table = sample_stats.toArrow().sort_by("doc_id")
    features = build_feature_matrix(
        {name: table[name].to_numpy() for name in STATISTICS}
    )
    constraints = np.array([constraint for _, _, constraint in FEATURES])
    return fit_forest(features, table["label"].to_numpy(), constraints)


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return one row of `FEATURES` per text, treating 0 / 0 as 0."""
    columns = [
        counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
        for numerator, denominator, _ in FEATURES
    ]
    return np.stack(columns, axis=1)


def evaluate_quality(
    forest: Forest,
    text_col: ColumnOrName = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> Column:
    """Return a struct of the full text's `STATISTICS`, `base_failed`, `probability` and `kept`.

    Null text is treated as empty: all counts are 0 and it fails the minimum word count. The result
    depends only on the row's text, so duplicate rows get the same result and no shuffle is needed.
    """

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        counts = text_statistics(texts)
        is_repetitive = (
            100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < min_words) | is_repetitive
        probability = forest.probabilities(build_feature_matrix(counts))
        is_kept = ~base_failed & (probability >= min_probability)
        return _to_struct_array(
            {
                **counts,
                "base_failed": base_failed,
                "probability": probability,
                "kept": is_kept,
            }
        )

    schema = f"{_COUNTS_SCHEMA}, base_failed boolean, probability double, kept boolean"
    return map_texts(text_col, evaluate_batch, schema)


def keep_good_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    """Return rows whose `text` passes the quality filter, unchanged. Empty input is supported."""
    return spread(docs).filter(evaluate_quality(forest)["kept"])


def _to_struct_array(columns: Mapping[str, np.ndarray]) -> pa.Array:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
