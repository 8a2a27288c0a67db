"""Forecast daily ridership by scaling each series' weekly seasonality to its recent level.

Both components are exponentially weighted medians over the full history, which makes them robust
to spikes and outages. Every step is a window over one series (at most one fact per calendar day),
so all steps share a single shuffle. Each window sort buffers its whole partition, so the
partition count scales with the number of facts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    median,
    sequence,
    weekday,
    when,
)
from pyspark.sql.window import WindowSpec

from ridetally.functions.numbers import ratio
from ridetally.operators.partitioning import repartition_by_key
from ridetally.schemas import SERIES_KEY

HORIZON_DAYS = 28
MIN_TRAINING_FACTS = 56


class HalfLives(NamedTuple):
    """Weight half-lives, in observations, for the weekly seasonality (`shape`) and the `level`."""

    shape: float = 63
    level: float = 7


def backtest(
    facts_df: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    half_lives: HalfLives = HalfLives(),
    min_training_facts: int = MIN_TRAINING_FACTS,
) -> DataFrame:
    """Hold out the last `horizon_days` of each series and forecast them from the earlier days.

    Each forecast is returned with the `actual` value and a `baseline`, the mean of the training
    values. Series with fewer than `min_training_facts` training values are excluded.
    """
    days_to_end = datediff(F.max("date").over(Window.partitionBy(*SERIES_KEY)), "date")
    daily_df = _values_by_series(facts_df).select(
        *SERIES_KEY,
        "date",
        col("ridership").alias("actual"),
        when(days_to_end >= horizon_days, col("ridership")).alias("known"),
    )
    predictions_df = _predict(daily_df, half_lives).filter(
        col("values") >= min_training_facts
    )
    return predictions_df.select(*SERIES_KEY, "date", "actual", "baseline", "forecast")


def forecast_ahead(
    facts_df: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    half_lives: HalfLives = HalfLives(),
) -> DataFrame:
    """Forecast the `horizon_days` after each series' last observation.

    Only days of the week observed in the series are forecast. There is no minimum history length.
    """
    observed_df = _values_by_series(facts_df)
    is_last = col("date") == F.max("date").over(Window.partitionBy(*SERIES_KEY))
    daily_df = (
        observed_df.withColumn("extra_days", when(is_last, horizon_days).otherwise(0))
        .withColumn("ahead", explode(sequence(lit(0), "extra_days")))
        .select(
            *SERIES_KEY,
            date_add("date", "ahead").alias("date"),
            when(col("ahead") == 0, col("ridership")).alias("known"),
        )
    )
    predictions_df = _predict(daily_df, half_lives).dropna(subset="usual")
    return predictions_df.select(*SERIES_KEY, "date", "forecast")


def _values_by_series(facts_df: DataFrame) -> DataFrame:
    observed_df = facts_df.dropna(subset="ridership").select(
        *SERIES_KEY, "date", "ridership"
    )
    return repartition_by_key(observed_df, SERIES_KEY)


def _predict(daily_df: DataFrame, half_lives: HalfLives) -> DataFrame:
    """Return the rows where `known` is null, with a forecast fitted on the remaining rows."""
    series_window = Window.partitionBy(*SERIES_KEY)
    weekday_window = Window.partitionBy(*SERIES_KEY, "weekday")
    known, age = col("known"), col("age")
    features = {
        "age": count(known).over(series_window.orderBy(desc("date"))),
        "values": count(known).over(series_window),
        "baseline": ratio(
            F.sum(known).over(series_window), count(known).over(series_window)
        ),
        "weekday": weekday("date"),
    }
    daily_df = daily_df.withColumns(features)
    daily_df = _with_weighted_median(
        daily_df, "usual", known, 0.5 ** (age / half_lives.shape), weekday_window
    )
    deseasonalized = ratio(known, "usual")
    daily_df = _with_weighted_median(
        daily_df,
        "level",
        deseasonalized,
        0.5 ** (age / half_lives.level),
        series_window,
    )
    seasonal = coalesce("usual", median("usual").over(series_window))
    forecast = greatest(seasonal * coalesce("level", lit(1.0)), lit(0.0))
    return daily_df.withColumn("forecast", forecast).filter(known.isNull())


def _with_weighted_median(
    df: DataFrame, output_col: str, value: Column, weight: Column, window: WindowSpec
) -> DataFrame:
    """Add the lower weighted median of the non-null values in each window partition."""
    weighted_df = df.withColumns(
        {output_col: value, "weight": when(value.isNotNull(), weight)}
    )
    cumulative_window = window.orderBy(output_col, "date")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_upper_half = 2 * F.sum("weight").over(cumulative_window) >= F.sum("weight").over(
        full_window
    )
    candidates_df = weighted_df.withColumn(
        "upper", when(is_upper_half, col(output_col))
    )
    return candidates_df.withColumn(
        output_col, F.min("upper").over(window).cast("double")
    )
