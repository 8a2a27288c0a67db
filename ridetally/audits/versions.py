"""Audits of successive versions of the clean file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    equal_null,
    isnotnull,
    lag,
    lead,
    min_by,
    when,
)

from ridetally.functions.numbers import nan_to_null
from ridetally.operators.fingerprints import fingerprint
from ridetally.operators.joins import Lookup
from ridetally.operators.ordering import with_position
from ridetally.schemas import FACT_COLUMNS, FACT_KEY

_VERSIONED_KEY = ["version_no", *FACT_KEY]


def compute_version_fingerprints(versions_df: DataFrame) -> DataFrame:
    """Fingerprint each version with and without row order, and find its first matching version."""
    fingerprints_df = (
        with_position(versions_df, ["line_no"], within=["version_no"])
        .groupBy("version_no")
        .agg(
            count("*").alias("row_count"),
            fingerprint(FACT_COLUMNS).alias("content_fingerprint"),
            fingerprint(["position", *FACT_COLUMNS]).alias("ordered_fingerprint"),
        )
    )
    same_rows_window = Window.partitionBy("content_fingerprint")
    same_order_window = Window.partitionBy("content_fingerprint", "ordered_fingerprint")
    return fingerprints_df.withColumn(
        "same_rows_as", F.min("version_no").over(same_rows_window)
    ).withColumn("same_order_as", F.min("version_no").over(same_order_window))


def diff_versions(versions_df: DataFrame) -> DataFrame:
    """Return the facts `added`, `removed` or `changed` between consecutive versions.

    If a key is duplicated within a version, its first line is used, as in a load.
    """
    ridership = nan_to_null("ridership").alias("ridership")
    lines_df = _build_version_lookup(versions_df).join_to(
        versions_df.select(*_VERSIONED_KEY, "line_no", ridership)
    )
    # Each line is on the new side of its own version's diff and the old side of the next version's.
    current_version = when(isnotnull("previous_rows"), col("version_no"))
    unpivoted_df = lines_df.withColumns(
        {"old": col("next_version"), "new": current_version}
    ).unpivot([*FACT_KEY, "line_no", "ridership"], ["old", "new"], "side", "version_no")
    is_old = col("side") == "old"
    comparison_df = (
        unpivoted_df.dropna(subset="version_no")
        .groupBy(*_VERSIONED_KEY)
        .agg(
            when(bool_and(is_old), "removed")
            .when(~bool_or(is_old), "added")
            .alias("change"),
            min_by("ridership", when(is_old, col("line_no"))).alias("old_ridership"),
            min_by("ridership", when(~is_old, col("line_no"))).alias("new_ridership"),
        )
    )
    has_changed = isnotnull("change") | ~equal_null("old_ridership", "new_ridership")
    return comparison_df.filter(has_changed).fillna("changed", "change")


def find_keys_missed_by_tail_load(versions_df: DataFrame) -> DataFrame:
    """Return the new keys in each version that grew, flagging those `missed` by a tail load."""
    version_lookup = _build_version_lookup(versions_df)
    lines_df = version_lookup.join_to(versions_df.select(*_VERSIONED_KEY, "line_no"))
    grown_versions_df = lines_df.filter(col("rows") > col("previous_rows"))
    previous_keys_df = (
        lines_df.filter(col("next_rows") > col("rows"))
        .select(col("next_version").alias("version_no"), *FACT_KEY)
        .distinct()
    )
    numbered_df = with_position(
        grown_versions_df.select(*_VERSIONED_KEY, "line_no", "previous_rows"),
        ["line_no"],
        ["version_no"],
    )
    return (
        numbered_df.groupBy(*_VERSIONED_KEY)
        .agg(
            F.min("position").alias("row_position"),
            bool_and(col("position") <= col("previous_rows")).alias("missed"),
        )
        .join(previous_keys_df, _VERSIONED_KEY, "left_anti")
    )


def _build_version_lookup(versions_df: DataFrame) -> Lookup:
    """Build a lookup of the row counts of each version and its adjacent versions.

    The unpartitioned window processes only one row per version.
    """
    version_window = Window.orderBy("version_no")
    row_counts_df = versions_df.groupBy("version_no").agg(count("*").alias("rows"))
    adjacent_version_cols = {
        "previous_rows": lag("rows").over(version_window),
        "next_rows": lead("rows").over(version_window),
        "next_version": lead("version_no").over(version_window),
    }
    return Lookup(row_counts_df.withColumns(adjacent_version_cols), ["version_no"])
