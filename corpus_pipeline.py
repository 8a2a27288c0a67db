"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve their input columns, and all accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ridetally.llm.batches import spread
from ridetally.llm.mixing import Mixer
from ridetally.llm.near_duplicates import drop_near_duplicates
from ridetally.llm.quality_rules import fit_quality_trees, keep_good_documents
from ridetally.llm.queries import (
    MAX_COPIES,
    pack_into_pieces,
    fit_secret_scanner,
    compute_source_targets,
)
from ridetally.llm.training import is_held_out
from ridetally.runtime import materialize
from ridetally.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed rules or by trees trained on the `labels` table.

    Null and empty texts are dropped. Nulls in other columns have no effect, and duplicate rows
    are kept or dropped together.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return keep_good_documents(docs, fit_quality_trees(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each near-duplicate cluster.

    Identical rows also count as duplicates, as do all null and empty texts.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars`. No rows are dropped.

    A null text stays null and gets a null `n_chars`.
    """
    masked_text = when(col("text").isNotNull(), fit_secret_scanner(docs).masked())
    n_chars = length("text").cast("bigint")
    return spread(docs).withColumn("text", masked_text).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, keeping its `doc_id`, to reach the target source weights.

    A null source is treated as a separate source, and rows without words are excluded.
    """
    mixer = Mixer(docs)
    return mixer.mix({"source": compute_source_targets(mixer)}, MAX_COPIES).documents()


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates, into pieces packed into training windows.

    Each window reflects the overall mix. A null or empty text contributes only its end token.
    """
    return pack_into_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
