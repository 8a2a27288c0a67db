"""Row numbering, offset and top-N without moving a whole table or group to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from ridetally.functions import ColumnOrName
from ridetally.operators.joins import join_lookup
from ridetally.runtime import checkpoint

# A top-N merges N rows from every task in a single partition, so cap the number of tasks.
_TOP_N_TASKS = 4096


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's consecutive 1-based `position` in its group, and the group size `group_rows`.

    The rows are range-partitioned and checkpointed, which keeps each row's partition stable even
    if executors are lost. A position is the row's index in its partition plus the sizes of the
    preceding partitions, so the only window runs over one row per group and partition.
    `order_by` must break all ties.
    """
    index_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed_df = checkpoint(df.orderBy(*within, *order_by).withColumns(index_cols))
    range_key = [*within, "_range"]
    range_stats = indexed_df.groupBy(*range_key).agg(
        count("*").alias("size"), F.max("_place").alias("last_place")
    )
    window = Window.partitionBy(*within)
    offsets = range_stats.select(
        *range_key,
        (F.sum("size").over(window.orderBy("_range")) - col("last_place")).alias(
            "_offset"
        ),
        F.sum("size").over(window).alias("group_rows"),
    )
    return join_lookup(indexed_df, offsets, range_key).select(
        *df.columns, (col("_place") + col("_offset")).alias("position"), "group_rows"
    )


def rows_after(df: DataFrame, order_by: Sequence[str], offset: int) -> DataFrame:
    """Skip the first `offset` rows in `order_by` order. The first sort column must not be null.

    Only the `order_by` columns are sorted. Full rows are selected by a filter that is pushed down
    to the scan.
    """
    ranked_df = with_position(df.select(*order_by), order_by)
    first_row = ranked_df.filter(col("position") == offset + 1).first()
    if first_row is None:
        return df.limit(0)
    lower_bound = [
        lit(first_row[name]).cast(df.schema[name].dataType).alias(name)
        for name in order_by
    ]
    return df.filter(
        (col(order_by[0]) >= lower_bound[0])
        & (struct(*order_by) >= struct(*lower_bound))
    )


def top_n_rows(df: DataFrame, order_col: str, limit: int) -> DataFrame:
    """Return the first `limit` rows by `order_col`, with `row_no` and `rows_cut` (rows omitted)."""
    omitted_count = df.select(greatest(count("*") - limit, lit(0))).scalar()
    top_df = df.coalesce(_TOP_N_TASKS).orderBy(order_col).limit(limit)
    row_no = row_number().over(Window.orderBy(order_col))
    return top_df.select(row_no.alias("row_no"), "*", omitted_count.alias("rows_cut"))
