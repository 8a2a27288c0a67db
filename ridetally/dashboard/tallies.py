"""Daily aggregates across all sites, which let several panels share one scan of the facts.

An aggregate row can be used in place of the fact rows it summarizes: `ridership` is their sum,
`value_count` their non-null count, and `peak_riders` their maximum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull


def aggregate_daily_totals(facts: DataFrame) -> DataFrame:
    """Aggregate the facts to one row per `year`, date and mode."""
    return facts.groupBy("year", "date", "transport_type").agg(
        F.sum("ridership").alias("ridership"),
        count("ridership").alias("value_count"),
        F.max("ridership").alias("peak_riders"),
    )


def as_aggregates(df: DataFrame) -> DataFrame:
    """Add the aggregate columns to each fact row. Already aggregated input is returned unchanged."""
    if "value_count" in df.columns:
        return df
    return df.withColumns(
        {
            "value_count": isnotnull("ridership").cast("int"),
            "peak_riders": col("ridership"),
        }
    )
