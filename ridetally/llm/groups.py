"""Helpers for low-cardinality, nullable grouping columns such as source and language."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, to_json

MAX_GROUPS = 100_000


def group_key(*columns: str) -> Column:
    """Encode the columns as a composite string key. It is never null, so it is a safe join key."""
    return to_json(array(*[col(name).cast("string") for name in columns]))


def collect_groups(groups_df: DataFrame, *order: str) -> list[Row]:
    """Collect one row per group, sorted by the `order` columns in code point order, nulls last.

    Raises ValueError if there are more than `MAX_GROUPS` rows.
    """
    rows = groups_df.coalesce(1).take(MAX_GROUPS + 1)
    if len(rows) > MAX_GROUPS:
        raise ValueError(
            f"more than {MAX_GROUPS} groups of {', '.join(order)}; use coarser ones"
        )
    return sorted(
        rows, key=lambda row: [(row[name] is None, row[name] or "") for name in order]
    )
