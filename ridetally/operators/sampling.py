"""Deterministic fixed-size sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ridetally.operators.joins import join_lookup


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample `sample_size` rows per group, or all if it has fewer, adding its size `group_rows`.

    The rows with the lowest hashes of the unique `id_col` are selected. A first pass counts hashes
    by bit length, which gives the exact maximum bit length of a selected hash. As a result, only
    about twice `sample_size` rows per group are shuffled and ranked.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), id_col), 1)
    hashed_df = df.withColumn("_digits", floor(log2(row_hash + 1.0)))

    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("count").over(group_window.orderBy("_digits")) - col(
        "count"
    )
    cutoffs = (
        hashed_df.groupBy(*group_cols, "_digits")
        .count()
        .withColumn("can_win", preceding_count < sample_size)
        .groupBy(*group_cols)
        .agg(
            F.max(when(col("can_win"), col("_digits"))).alias("_most_digits"),
            F.sum("count").alias("group_rows"),
        )
    )
    return (
        join_lookup(hashed_df, cutoffs, group_cols)
        .filter(col("_digits") <= col("_most_digits"))
        .withColumn("_place", row_number().over(group_window.orderBy(row_hash, id_col)))
        .filter(col("_place") <= sample_size)
        .select(*df.columns, "group_rows")
    )
