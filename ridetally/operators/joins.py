"""Skew-aware joins of a large DataFrame to a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from ridetally.runtime import checkpoint, run_with_metrics, shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_MAX_SALTS = 4096


def salt_count(spark: SparkSession) -> int:
    """Return the number of salts needed to spread one key across all shuffle partitions."""
    return min(4 * shuffle_partitions(spark), _MAX_SALTS)


def with_salt(
    rows: DataFrame, *columns: str, num_salts: int | None = None
) -> DataFrame:
    """Add a `salt` column hashed from `columns`, so it is deterministic across task retries."""
    num_salts = num_salts or salt_count(rows.sparkSession)
    return rows.withColumn("salt", pmod(F.hash(*columns), lit(num_salts)))


class Lookup:
    """A lookup table with one row per key, checkpointed and sized before it is joined.

    Spark cannot know the size of an aggregate in advance, so it would otherwise shuffle the
    large side before discovering that a broadcast join was possible. `metrics` are additional
    aggregates to compute over the table in the same pass.
    """

    def __init__(self, table: DataFrame, key: Sequence[str], **metrics: Column):
        size = coalesce(F.sum(octet_length(to_json(struct(*table.columns)))), lit(0))
        self.key = list(key)
        self.table, self.metrics = run_with_metrics(
            table, checkpoint, size_bytes=size, **metrics
        )

    def join_to(
        self, rows: DataFrame, how: str = "inner", hot_keys: bool = True
    ) -> DataFrame:
        """Join `rows` to the table (inner, left, semi or anti), broadcasting it if small enough.

        A larger table uses a shuffle join, with the most frequent keys of `rows` salted. Pass
        `hot_keys=False` to skip salting when `rows` is known not to be skewed.
        """
        if self.metrics["size_bytes"] <= BROADCAST_LIMIT_BYTES:
            return rows.join(broadcast(self.table), self.key, how)
        if not hot_keys:
            return rows.join(self.table, self.key, how)
        skewed_keys = broadcast(_salts_for_skewed_keys(rows, self.key))
        num_salts = coalesce("_salts", lit(1))
        replicated_df = self.table.join(skewed_keys, self.key, "left").select(
            *self.table.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
        )
        salted_df = rows.join(skewed_keys, self.key, "left").select(
            *rows.columns, pmod(F.hash(*rows.columns), num_salts).alias("_salt")
        )
        return salted_df.join(replicated_df, [*self.key, "_salt"], how).drop("_salt")


def _salts_for_skewed_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return up to `_MAX_SALTS` most frequent keys, with `_salts` proportional to row count.

    Any other key has less than one task's share of the rows, so it needs no salting or replication.
    """
    total_salts = salt_count(rows.sparkSession)
    key_counts = (
        rows.groupBy(*key).agg(count("*").alias("_rows")).orderBy(desc("_rows"))
    )
    row_fraction = col("_rows") / F.sum("_rows").over(Window.partitionBy())
    num_salts = ceil(row_fraction * total_salts).cast("int").alias("_salts")
    return checkpoint(key_counts.limit(total_salts).select(*key, num_salts))


def join_lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `table` through a single-use `Lookup`."""
    return Lookup(table, key).join_to(rows, how)
