"""Repartitioning by row count, to keep task size constant as a table grows.

Spark sizes shuffle partitions by compressed bytes, and never creates more than the session's
configured number. Narrow rows compress to a few bytes, so one task can get many millions of them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK_SETTING = "spark.ridetally.rowsPerTask"

_ROWS_PER_TASK = 500_000


def task_count(df: DataFrame) -> int:
    """Return the smallest multiple of the core count that keeps average rows per task in bounds.

    The bound is set by `ROWS_PER_TASK_SETTING`. Triggers a count of `df`.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK)))
    return cores * max(1, math.ceil(df.count() / (rows_per_task * cores)))


def repartition_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by `key` into `task_count` partitions.

    Subsequent windows and aggregations on `key` need no further shuffle.
    """
    return df.repartition(task_count(df), *key)
