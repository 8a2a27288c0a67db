"""Deduplication to one row per key.

These use aggregations rather than ranking windows. Partial aggregation runs before the shuffle,
so even a key with a billion duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by


def first_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Return each key's row with the lowest `order_col`, which must be unique within the key."""
    return _pick_row_per_key(df, key, order_col, F.min, min_by)


def last_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Return each key's row with the highest `order_col`, which must be unique within the key."""
    return _pick_row_per_key(df, key, order_col, F.max, max_by)


def deduplicate(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except `order_col`, keeping the first row in that order."""
    return first_per_key(
        df, [name for name in df.columns if name != order_col], order_col
    )


def _pick_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    order_agg: Callable[[str], Column],
    value_agg: Callable[[str, str], Column],
) -> DataFrame:
    # Aggregate each column separately, because a struct would force a sort-based aggregation.
    value_cols = [name for name in df.columns if name not in (*key, order_col)]
    agg_exprs = [value_agg(name, order_col).alias(name) for name in value_cols]
    return df.groupBy(*key).agg(order_agg(order_col).alias(order_col), *agg_exprs)
