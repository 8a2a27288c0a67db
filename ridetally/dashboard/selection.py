"""Dashboard filters, filter options, and search and pagination for the fact table."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    desc,
    lit,
    when,
)

from ridetally.functions.numbers import count_label
from ridetally.functions.text import capitalize
from ridetally.operators.ordering import with_position
from ridetally.schemas import FACT_COLUMNS

ALL_MODES_LABEL = "All Modes Combined"


def select(
    df: DataFrame,
    years: Sequence[int] | None = None,
    modes: Sequence[str] | None = None,
) -> DataFrame:
    """Filter fact or summary rows by their `year` column and mode.

    None disables a filter; an empty sequence matches no rows.
    """
    for column, values in (("year", years), ("transport_type", modes)):
        if values is not None:
            df = df.filter(col(column).isin(list(values)))
    return df


def filter_by_date_range(
    facts: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return the fact rows from `start_date` to `end_date`, inclusive."""
    return facts.filter(col("date").between(start_date, end_date))


def selection_label(selected_modes: Sequence[str], mode_dim: DataFrame) -> Column:
    """Build the chart title label for the modes selected from `mode_dim`."""
    mode_names = concat_ws(", ", *[capitalize(lit(mode)) for mode in selected_modes])
    all_selected = mode_dim.select(count("*")).scalar() == len(selected_modes)
    return when(all_selected, ALL_MODES_LABEL).otherwise(mode_names)


def get_filter_options(facts: DataFrame, mode_dim: DataFrame) -> DataFrame:
    """Return each year in `facts` and each mode in `mode_dim`, with its fact row count."""
    counts = facts.groupBy("year", "transport_type").count()
    fact_options = counts.select(
        "count", col("year").cast("string"), col("transport_type").alias("mode")
    ).unpivot("count", ["year", "mode"], "kind", "choice")
    mode_options = mode_dim.select(
        lit(0).alias("count"),
        lit("mode").alias("kind"),
        col("transport_type").alias("choice"),
    )
    return (
        fact_options.withColumn("offered", col("kind") == "year")
        .unionByName(mode_options.withColumn("offered", lit(True)))
        .groupBy("kind", "choice")
        .agg(F.sum("count").alias("fact_rows"), bool_or("offered").alias("offered"))
        .filter("offered")
        .drop("offered")
    )


def search(facts: DataFrame, pattern: str) -> DataFrame:
    """Return the fact rows whose mode contains a case-insensitive match of a Java regex."""
    return (
        facts.filter(col("transport_type").rlike(f"(?iu){pattern}"))
        if pattern
        else facts
    )


def number_rows_newest_first(
    facts: DataFrame, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Number the rows by descending date, so that they can be paginated by `row_no` range."""
    sort_order = [desc("date"), "transport_type", "site_id"]
    caption = concat(count_label("group_rows"), lit(" rows shown"))
    return with_position(facts.select(*columns), sort_order).select(
        col("position").alias("row_no"), *columns, caption.alias("caption")
    )
