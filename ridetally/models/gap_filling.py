"""Interpolate missing days in each series so that outages do not bias trends and totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    weekday,
    when,
)

from ridetally.functions.numbers import to_cents
from ridetally.schemas import SERIES_KEY


def interpolate_by_weekday(facts_df: DataFrame) -> DataFrame:
    """Return the observed days plus interpolated rows, flagged `estimated`, for the gaps.

    Interpolation is linear between the nearest observations on the same day of the week, with no
    limit on gap length. Days of the week never observed in a series are not filled.
    """
    # A series has at most one fact per calendar day, which bounds the window size.
    weekday_window = Window.partitionBy(*SERIES_KEY, weekday("date")).orderBy("date")
    cents = to_cents("ridership")
    gap_weeks = col("weeks")
    week_offset = col("week")
    days_to_next = coalesce(datediff(lead("date").over(weekday_window), "date"), lit(7))
    intervals_df = facts_df.dropna(subset="ridership").withColumns(
        {
            "weeks": (days_to_next / 7).cast("int"),
            "next_cents": coalesce(lead(cents).over(weekday_window), cents),
        }
    )
    interpolated = (
        cents * (gap_weeks - week_offset) + col("next_cents") * week_offset
    ) / (gap_weeks * 100)
    return intervals_df.withColumn(
        "week", explode(sequence(lit(0), gap_weeks - 1))
    ).select(
        *SERIES_KEY,
        date_add("date", 7 * week_offset).alias("date"),
        when(week_offset > 0, interpolated).otherwise(cents / 100).alias("ridership"),
        (week_offset > 0).alias("estimated"),
    )
