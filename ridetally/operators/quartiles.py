"""Exact quartiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, signum, sqrt

from ridetally.functions.quantiles import QUARTILES, quantile_weight
from ridetally.operators.joins import join_lookup


def exact_quartiles(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `value_count`, `q1`, `median` and `q3` for each group of a histogram.

    The histogram has one row per group and integer `value`, with its `frequency`. It is scanned
    twice. Values are bucketed by their square root, so values up to v produce about sqrt(v)
    buckets of at most 2 * sqrt(v) + 1 values: two million at the storage limit. Bucket totals
    identify the buckets that contain a quartile, and only those are ranked value by value.
    """
    bucket = (signum("value") * sqrt(F.abs("value"))).cast("bigint")
    bucketed_df = histogram.withColumn("band", bucket)
    bucket_key = [*group_cols, "band"]
    value_count = col("value_count")
    bucket_size = col("band_size")
    bucket_end = col("band_end")

    group_window = Window.partitionBy(*group_cols)
    bucket_weights = [
        quantile_weight(bucket_size, bucket_end, value_count, p)
        for p in QUARTILES.values()
    ]
    quartile_buckets = (
        bucketed_df.groupBy(*bucket_key)
        .agg(F.sum("frequency").alias("band_size"))
        .withColumn("band_end", F.sum(bucket_size).over(group_window.orderBy("band")))
        .withColumn("value_count", F.sum(bucket_size).over(group_window))
        .filter(greatest(*bucket_weights) > 0)
    )

    bucket_cum_freq = F.sum("frequency").over(
        Window.partitionBy(*bucket_key).orderBy("value")
    )
    ranked_df = join_lookup(bucketed_df, quartile_buckets, bucket_key).withColumn(
        "up_to", bucket_end - bucket_size + bucket_cum_freq
    )
    value = col("value")
    frequency = col("frequency")
    cum_freq = col("up_to")
    return ranked_df.groupBy(*group_cols, "value_count").agg(
        *[
            F.sum(value * quantile_weight(frequency, cum_freq, value_count, p)).alias(
                name
            )
            for name, p in QUARTILES.items()
        ]
    )
