"""Helpers to rename, reshape and combine DataFrames. None of them triggers a shuffle."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from ridetally.functions.text import normalize_text, tidy_name


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Normalize every column name, raising `ValueError` if the normalized names collide."""
    names = [tidy_name(name) for name in rows.columns]
    collisions = sorted({name for name in names if names.count(name) > 1})
    if collisions:
        raise ValueError(f"column names collide once tidied: {collisions}")
    return rows.toDF(*names)


def map_text_columns(rows: DataFrame, transform: Callable[[str], Column]) -> DataFrame:
    """Apply `transform` to every string column."""
    string_columns = [name for name, data_type in rows.dtypes if data_type == "string"]
    return rows.withColumns({name: transform(f"`{name}`") for name in string_columns})


def normalize_text_columns(rows: DataFrame) -> DataFrame:
    """Trim and lower-case every string column."""
    return map_text_columns(rows, normalize_text)


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With `withColumn`, Catalyst inlines the expression into every filter that references it. Using
    a generator prevents this, because predicates on its output cannot be pushed down through it.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*aliased_columns))))


def unpivot_modes(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    modes: Iterable[str],
    value_col: str = "ridership",
) -> DataFrame:
    """Unpivot one column per mode into one row per mode, keeping rows with null values."""
    return wide_df.unpivot(list(id_cols), list(modes), "transport_type", value_col)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")
