"""Load failure simulations that demonstrate warehouse recovery on real data."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ridetally.sources.releases import Table
from ridetally.warehouse.changes import LoadReport
from ridetally.warehouse.lines import Batch, InvalidBatchError
from ridetally.warehouse.loads import append_unseen
from ridetally.warehouse.tables import FACTS, Warehouse

log = logging.getLogger(__name__)


class InjectedFailure(Exception):
    """Raised to abort a load at a chosen point."""


def simulate_failure_and_restart(
    warehouse: Warehouse, batch: Batch, stop_after: Table = FACTS
) -> LoadReport:
    """Abort a load after it writes the `stop_after` table, then rerun it as an operator would."""

    def inject_failure(table: Table) -> None:
        if table == stop_after:
            raise InjectedFailure(f"stopped after writing {table.name}")

    try:
        append_unseen(replace(warehouse, on_write=inject_failure), batch)
    except InjectedFailure as error:
        log.info("%s; restarting", error)
    return append_unseen(warehouse, batch)


def attempt_atomic_load(warehouse: Warehouse, batch: Batch) -> DataFrame:
    """Load the batch only if every line is valid; return per-table row counts before and after."""
    counts_before = warehouse.row_counts().withColumnRenamed("row_count", "rows_before")
    try:
        append_unseen(warehouse, batch.require_valid())
        outcome = "committed"
    except InvalidBatchError as error:
        log.warning("load rolled back: %s", error)
        outcome = "rolled_back"
    return counts_before.join(warehouse.row_counts(), "table_name").select(
        "table_name",
        lit(outcome).alias("outcome"),
        lit(batch.invalid_rows).cast("bigint").alias("invalid_rows"),
        "rows_before",
        col("row_count").alias("rows_after"),
    )
