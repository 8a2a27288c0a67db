"""Backfill a streaming job with historical data from batch tables."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from ridetally.operators.columns import union_by_name
from ridetally.runtime import new_output_path, run_concurrently
from ridetally.streaming.runs import read_file_stream

# A row group cannot be split across tasks, so large row groups would leave most cores idle.
_LANDING_OPTIONS = {"parquet.block.size": 8 << 20}


def backfill(
    start_job: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    order: str,
    deliveries: int = 2,
    bytes_per_batch: int | None = None,
) -> None:
    """Replay tables through a job in `deliveries` similar-sized chunks, ascending by column `order`.

    `start_job` takes one stream per table and must stop once it has caught up. After each chunk is
    written to the landing folders, the job resumes from its checkpoint and processes it as one
    micro-batch. If the job does not depend on row order, `bytes_per_batch` can limit batch size.
    """
    spark = tables[0].sparkSession
    tables_by_folder = {new_output_path(spark, "landing"): table for table in tables}
    for in_range in _range_predicates(
        union_by_name(table.select(order) for table in tables), order, deliveries
    ):
        writes = [
            partial(
                table.filter(in_range).write.options(**_LANDING_OPTIONS).parquet,
                folder,
                "append",
            )
            for folder, table in tables_by_folder.items()
        ]
        run_concurrently(spark, *writes)
        streams = [
            read_file_stream(
                spark, folder, table.schema, bytes_per_batch=bytes_per_batch
            )
            for folder, table in tables_by_folder.items()
        ]
        start_job(*streams).awaitTermination()


def _range_predicates(df: DataFrame, order: str, num_ranges: int) -> list[Column]:
    """Return predicates that split the rows into `num_ranges` ascending ranges of similar size."""
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    upper_bounds = (
        df.select(percentile_approx(order, quantiles, accuracy=100)).first()[0] or []
    )
    cumulative_predicates = [
        lit(False),
        *(col(order) <= bound for bound in upper_bounds[:-1]),
        lit(True),
    ]
    return [
        current & ~previous for previous, current in pairwise(cumulative_predicates)
    ]
