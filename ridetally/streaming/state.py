"""Deduplication of streaming rows across micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, current_timestamp, lit


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Use in update mode.

    A streaming `dropDuplicates` shuffles every duplicate of a row to the same task, whereas an
    aggregation combines them map-side. The aggregation state tracks when a row was first seen,
    and `current_timestamp` is fixed for each micro-batch, even on replay.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    return (
        timestamped.groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_first"))
        .filter("_is_first")
        .drop("_is_first")
    )


def deduplicate_against_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct rows of a micro-batch that are not in `stored`.

    `stored` must contain all previously seen rows. Duplicates are combined before the shuffle,
    as in `deduplicate_stream`, and the comparison is null-safe.
    """
    existing = stored.select(*batch.columns, lit(False).alias("_is_first"))
    return (
        batch.withColumn("_is_first", lit(True))
        .unionByName(existing)
        .groupBy(*batch.columns)
        .agg(bool_and("_is_first").alias("_is_first"))
        .filter("_is_first")
        .drop("_is_first")
    )
