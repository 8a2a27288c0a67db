"""Fit a linear trend and a weekend effect for every series by ordinary least squares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    regr_sxx,
    regr_sxy,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from ridetally.functions.dates import is_weekend
from ridetally.operators.joins import Lookup
from ridetally.schemas import SERIES_KEY

DAYS_PER_YEAR = 365.25


def fit_trends(facts_df: DataFrame, min_values: int = 28) -> DataFrame:
    """Fit `ridership = level + yearly_slope * years + weekend_effect * is_weekend` per series.

    Time is measured from the series' first observation. The model is two parallel lines through
    the weekday and weekend means, so it has a closed-form solution using built-in aggregates.
    `weekend_effect` is null for a series with only weekdays or only weekends.
    """
    observed_df = facts_df.dropna(subset="ridership").select(
        *SERIES_KEY,
        unix_date("date").alias("day"),
        is_weekend("date").alias("weekend"),
        col("ridership").cast("double").alias("riders"),
    )
    model_lookup = Lookup(
        _fit_coefficients(observed_df).filter(col("value_count") >= min_values),
        SERIES_KEY,
    )
    # Aggregate the residuals directly; deriving them from the moments would cause catastrophic
    # cancellation for a series that the model fits closely.
    fitted = (
        col("level")
        + col("yearly_slope") * (col("day") - col("first_day")) / DAYS_PER_YEAR
        + zeroifnull(when(col("weekend"), col("weekend_effect")))
    )
    return (
        model_lookup.join_to(observed_df, hot_keys=False)
        .groupBy(*SERIES_KEY, "value_count", "level", "yearly_slope", "weekend_effect")
        .agg(sqrt(avg(F.pow(col("riders") - fitted, 2))).alias("rmse"))
    )


def _fit_coefficients(observed_df: DataFrame) -> DataFrame:
    moments_df = observed_df.groupBy(*SERIES_KEY, "weekend").agg(
        count("*").alias("values"),
        F.min("day").alias("first_day"),
        struct(avg("day").alias("day"), avg("riders").alias("riders")).alias("mean"),
        regr_sxx("riders", "day").alias("sxx"),
        regr_sxy("riders", "day").alias("sxy"),
    )
    pooled_df = moments_df.groupBy(*SERIES_KEY).agg(
        F.sum("values").alias("value_count"),
        F.min("first_day").alias("first_day"),
        zeroifnull(try_divide(F.sum("sxy"), F.sum("sxx"))).alias("slope"),
        F.max(when(~col("weekend"), col("mean"))).alias("weekdays"),
        F.max(when(col("weekend"), col("mean"))).alias("weekends"),
    )
    weekday_intercept, weekend_intercept = (
        mean.riders - col("slope") * (mean.day - col("first_day"))
        for mean in (col("weekdays"), col("weekends"))
    )
    return pooled_df.select(
        *SERIES_KEY,
        "value_count",
        "first_day",
        coalesce(weekday_intercept, weekend_intercept).alias("level"),
        (col("slope") * DAYS_PER_YEAR).alias("yearly_slope"),
        (weekend_intercept - weekday_intercept).alias("weekend_effect"),
    )
