"""Cluster series by their day-of-week ridership profile, such as commuter or leisure."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, weekday, when

from ridetally.functions.numbers import ratio
from ridetally.operators.kmeans import kmeans
from ridetally.runtime import checkpoint
from ridetally.schemas import SERIES_KEY

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def weekly_profiles(facts_df: DataFrame) -> DataFrame:
    """Return each series' mean ridership per day of the week, normalized to average 1.

    Series that are missing a day of the week, or whose means sum to 0 or less, are excluded.
    """
    day_columns = [
        when(weekday("date") == day_index, col("ridership")) for day_index in range(7)
    ]
    means_df = facts_df.groupBy(*SERIES_KEY).agg(
        *[
            ratio(F.sum(column), count(column)).alias(day)
            for day, column in zip(WEEKDAYS, day_columns)
        ]
    )
    average = reduce(add, map(col, WEEKDAYS)) / len(WEEKDAYS)
    return means_df.filter(average > 0).withColumns(
        {day: col(day) / average for day in WEEKDAYS}
    )


def cluster_profiles(facts_df: DataFrame, num_clusters: int) -> DataFrame:
    """Return each series' weekly profile, its k-means `cluster` and `distance` to the centroid."""
    features_df = checkpoint(weekly_profiles(facts_df)).withColumn(
        "point", array(*WEEKDAYS)
    )
    return kmeans(features_df, num_clusters).drop("point")
