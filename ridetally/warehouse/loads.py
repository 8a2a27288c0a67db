"""Strategies for loading a batch into the warehouse.

Each load is atomic: modes, facts, summary and load state are committed together, and a failed
load is retried by calling it again. Invalid lines are quarantined; pass
`batch.require_valid()` to fail the load instead.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ridetally.functions.dates import is_in_years
from ridetally.operators.joins import BROADCAST_LIMIT_BYTES, Lookup
from ridetally.operators.keyed import first_per_key, last_per_key
from ridetally.runtime import run_concurrently
from ridetally.schemas import FACT_KEY
from ridetally.warehouse.changes import Transaction, LoadReport
from ridetally.warehouse.lines import (
    Batch,
    InvalidBatchError,
    select_new_facts,
    valid_lines,
)
from ridetally.warehouse.tables import FACTS, Warehouse

FULL = "full"
INCREMENTAL = "incremental"
SKIP = "skip"

# The key of a valid line takes at most 128 bytes, since its mode has at most 20 characters.
SMALL_BATCH_LINES = BROADCAST_LIMIT_BYTES // 128


def append_unseen(
    warehouse: Warehouse, batch: Batch, whole_file: bool = False
) -> LoadReport:
    """Insert the first line for each new key, leaving existing facts unchanged."""

    def write_facts(txn: Transaction, valid_df: DataFrame) -> None:
        txn.insert_facts(
            select_new_facts(valid_df, _prune_stored_facts(txn, batch, valid_df))
        )
        txn.add_changes_to_summary()

    return _load(warehouse, batch, INCREMENTAL, write_facts, whole_file)


def replace_all(
    warehouse: Warehouse, batch: Batch, allow_empty: bool = False
) -> LoadReport:
    """Overwrite all facts with the first line per key and rebuild the summary.

    Existing modes are retained. A batch with no valid lines usually indicates a broken feed, so
    it is rejected unless `allow_empty` is set.
    """
    if batch.invalid_rows == batch.row_count and not allow_empty:
        raise InvalidBatchError(
            "the batch has no valid line, and would empty the warehouse"
        )

    def write_facts(txn: Transaction, valid_df: DataFrame) -> None:
        txn.clear_facts()
        txn.insert_facts(first_per_key(valid_df, FACT_KEY, "line_no"))
        txn.rebuild_summary()

    return _load(warehouse, batch, FULL, write_facts, whole_file=True)


def replace_year(warehouse: Warehouse, lines: DataFrame, year: int) -> LoadReport:
    """Overwrite the fact partition for `year`, ignoring lines not dated in that year."""

    def write_facts(txn: Transaction, valid_df: DataFrame) -> None:
        txn.clear_facts([year])
        txn.insert_facts(first_per_key(valid_df, FACT_KEY, "line_no"))
        txn.rebuild_summary_year(year)

    batch = Batch.of(lines.filter(is_in_years("date", [year])))
    return _load(warehouse, batch, f"year {year}", write_facts)


def replace_sites(warehouse: Warehouse, batch: Batch, sites: DataFrame) -> LoadReport:
    """Overwrite all facts and totals for `sites`. The batch must not contain other sites."""

    def write_facts(txn: Transaction, valid_df: DataFrame) -> None:
        site_lookup = Lookup(sites.select("site_id").distinct(), ["site_id"])
        txn.remove_sites(site_lookup)
        txn.insert_facts(first_per_key(valid_df, FACT_KEY, "line_no"))
        txn.rebuild_summary_of_sites(site_lookup)

    return _load(warehouse, batch, "sites", write_facts)


def apply_corrections(warehouse: Warehouse, batch: Batch) -> LoadReport:
    """Upsert the last line per key, so that the latest value replaces the stored one."""

    def write_facts(txn: Transaction, valid_df: DataFrame) -> None:
        latest_df = last_per_key(valid_df, FACT_KEY, "line_no")
        txn.correct_facts(latest_df, _prune_stored_facts(txn, batch, valid_df))
        txn.add_changes_to_summary()

    return _load(warehouse, batch, "corrections", write_facts)


def choose_load_mode(warehouse: Warehouse, batch: Batch) -> str:
    """Return `FULL`, `INCREMENTAL` or `SKIP` for a new version of the whole cleaned file.

    The batch is compared with the last whole-file load, ignoring later corrections and appends.
    """
    previous_file = warehouse.snapshot().state.get("file")
    if previous_file is None:
        return FULL
    if batch.fingerprint == previous_file["fingerprint"]:
        return SKIP
    return INCREMENTAL if batch.row_count > previous_file["rows"] else FULL


def load_if_changed(
    warehouse: Warehouse,
    batch: Batch,
    tail_only: bool = False,
    allow_empty: bool = False,
) -> LoadReport:
    """Load a new version of the whole cleaned file, using change detection to pick the load mode.

    If the file has grown, all lines are processed, so that new days are found at any position.
    `tail_only` processes only the lines after the previous row count, which is correct only for
    append-only files.
    """
    load_mode = choose_load_mode(warehouse, batch)
    if load_mode == SKIP:
        return Transaction(warehouse).commit(SKIP, replace(batch, offered=0))
    if load_mode == FULL:
        return replace_all(warehouse, batch, allow_empty)
    if tail_only:
        batch = batch.after(warehouse.snapshot().state["file"]["rows"])
    return append_unseen(warehouse, batch, whole_file=True)


def register_modes(warehouse: Warehouse, lines: DataFrame) -> LoadReport:
    """Insert new modes from `lines` into the mode table, without validating the other columns."""
    txn = Transaction(warehouse)
    txn.add_modes(lines)
    return txn.commit("modes")


def refresh_summary(warehouse: Warehouse, rebuild: bool = False) -> LoadReport:
    """Recompute all totals from the stored facts. `rebuild` also deletes rows without facts."""
    txn = Transaction(warehouse)
    if rebuild:
        txn.rebuild_summary()
    else:
        txn.upsert_summary()
    return txn.commit("summary")


def _prune_stored_facts(
    txn: Transaction, batch: Batch, valid_df: DataFrame
) -> DataFrame:
    """Prune the stored facts to a subset that includes every key match for the valid lines."""
    stored_df = txn.before.read(FACTS, batch.years).filter(batch.spans_date())
    if batch.offered > SMALL_BATCH_LINES:
        return stored_df
    # Broadcast the batch's keys to avoid shuffling the stored facts.
    return stored_df.join(broadcast(valid_df.select(*FACT_KEY)), FACT_KEY, "left_semi")


def _load(
    warehouse: Warehouse,
    batch: Batch,
    load_mode: str,
    write_facts: Callable[[Transaction, DataFrame], None],
    whole_file: bool = False,
) -> LoadReport:
    txn = Transaction(warehouse)
    valid_df = valid_lines(batch.lines)
    steps = [lambda: write_facts(txn, valid_df), lambda: txn.add_modes(valid_df)]
    if batch.invalid_rows:
        steps.append(lambda: txn.quarantine(batch.lines))
    run_concurrently(warehouse.spark, *steps)
    return txn.commit(load_mode, batch, whole_file)
