"""A monthly ridership index per mode that is not distorted by sites opening and closing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    size,
    sort_array,
    struct,
    trunc,
)

from ridetally.operators.columns import compute_once
from ridetally.operators.joins import Lookup
from ridetally.runtime import checkpoint
from ridetally.schemas import SERIES_KEY

_MODE_MONTH_KEY = ["transport_type", "month_start"]


def fit_monthly_index(facts_df: DataFrame, tolerance: float = 0.004) -> DataFrame:
    """Decompose each site's monthly ridership into `days * site_level * month_index`.

    Uses iterative proportional fitting: alternately fit the levels to the site totals and the
    index to the monthly totals, until every month's relative error is within `tolerance`. Only
    positive facts are used, which guarantees convergence. Each series is one row with an array of
    its months, so an iteration shuffles only partial sums per month.
    """
    monthly_df = (
        facts_df.filter(col("ridership") > 0)
        .groupBy(*SERIES_KEY, trunc("date", "month").alias("month_start"))
        .agg(count("*").alias("days"), F.sum("ridership").alias("total_ridership"))
    )
    month_struct = struct("month_start", "days", "total_ridership")
    series_df = checkpoint(
        monthly_df.groupBy(*SERIES_KEY).agg(
            sort_array(collect_list(month_struct)).alias("months"),
            F.sum("total_ridership").cast("double").alias("riders"),
        )
    )
    ones = array_repeat(lit(1.0), size("months"))
    fitted_df = _fit_levels(
        series_df.withColumn("index", map_from_arrays("months.month_start", ones))
    )
    while (index_lookup := _fit_index(fitted_df)).metrics["misfit"] > tolerance:
        fitted_df = _fit_levels(index_lookup.join_to(series_df))
    return fitted_df


def _fit_levels(series_df: DataFrame) -> DataFrame:
    """Fit each site level to its series total given `index`; return a row per series and month."""
    index = col("index")
    weighted_days = aggregate(
        "months",
        lit(0.0),
        lambda acc, month: acc + month.days * index[month.month_start],
    )
    return (
        compute_once(series_df, site_level=col("riders") / weighted_days)
        .select("transport_type", "site_id", inline("months"), "site_level", "index")
        .withColumn("month_index", index[col("month_start")])
        .withColumn("fitted", col("days") * col("site_level") * col("month_index"))
        .drop("index")
    )


def _fit_index(fitted_df: DataFrame) -> Lookup:
    """Refit each mode's index to its monthly totals and report the input's max relative error."""
    monthly_df = fitted_df.groupBy(*_MODE_MONTH_KEY, "month_index").agg(
        (F.sum("fitted") / F.sum("total_ridership")).alias("excess")
    )
    corrected_index = col("month_index") / col("excess")
    normalized_index = corrected_index / avg(corrected_index).over(
        Window.partitionBy("transport_type")
    )
    index_df = (
        monthly_df.withColumn("value", normalized_index)
        .groupBy("transport_type")
        .agg(
            map_from_entries(collect_list(struct("month_start", "value"))).alias(
                "index"
            ),
            F.max(F.abs(col("excess") - 1)).alias("misfit"),
        )
    )
    return Lookup(
        index_df, ["transport_type"], misfit=coalesce(F.max("misfit"), lit(0))
    )
