"""Entry points that run warehouse loads against a data directory.

The data directory is read-only. Each load creates a new warehouse in the shared directory, either
empty or initialized from the data directory's tables, and returns its resulting contents.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, zeroifnull

from ridetally.operators.columns import union_by_name
from ridetally.runtime import new_output_path, run_concurrently
from ridetally.schemas import FACT_COLUMNS, FACT_KEY, SUMMARY_KEY
from ridetally.sources.tables import read_facts, read_modes, read_summary, read_table
from ridetally.warehouse import loads
from ridetally.warehouse.constraints import find_constraint_violations, table_health
from ridetally.warehouse.drills import attempt_atomic_load, simulate_failure_and_restart
from ridetally.warehouse.lines import (
    Batch,
    normalize_modes,
    read_lines,
    rejection_reason,
    select_new_facts,
    valid_lines,
    with_consecutive_ids,
)
from ridetally.warehouse.tables import FACTS, MODES, SUMMARY, Warehouse, last_id

log = logging.getLogger(__name__)

BATCH_FILE = "load_batch.parquet"
DATABASE_URL_SETTING = "spark.ridetally.jdbc.url"

_SYNC_SCHEMA = (
    "sync_no int, table_name string, inserted bigint, updated bigint, deleted bigint, "
    "row_count bigint, total decimal(25,2)"
)


def load_first_run(
    spark: SparkSession, data_dir: str, file: str = BATCH_FILE
) -> DataFrame:
    """Load a Parquet or CSV `file` into an empty warehouse, and return the stored facts."""
    warehouse = _create_empty_warehouse(spark)
    batch = Batch.of(read_lines(spark, f"{data_dir}/{file}"), source=file)
    loads.load_if_changed(warehouse, batch, allow_empty=True)
    log.info("rows stored: %s", dict(warehouse.row_counts().collect()))
    return warehouse.read(FACTS).select("id", *FACT_COLUMNS)


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch's new facts, and return all facts with an `is_new` flag."""
    warehouse, batch = _create_warehouse_and_batch(spark, data_dir)
    loads.append_unseen(warehouse, batch)
    return warehouse.read(FACTS).select(
        "id", *FACT_COLUMNS, isnotnull("load_no").alias("is_new")
    )


def load_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the facts with the batch, and return the new summary with the previous totals."""
    warehouse, batch = _create_warehouse_and_batch(spark, data_dir)
    previous_total = col("total_ridership").alias("previous_total")
    previous_df = warehouse.read(SUMMARY).select(*SUMMARY_KEY, previous_total)
    loads.replace_all(warehouse, batch, allow_empty=True)
    return (
        warehouse.read(SUMMARY)
        .join(previous_df, SUMMARY_KEY, "left")
        .select(*SUMMARY_KEY, "days", "total_ridership", "previous_total")
    )


def load_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file version, treating growth as append-only, and return the load log."""
    warehouse = _load_versions(spark, data_dir, tail_only=True)
    return warehouse.load_log().select(
        col("source").cast("bigint").alias("version_no"),
        "decision",
        col("row_count").alias("file_rows"),
        "offered",
        "inserted",
        "stored_rows",
        "stored_total",
    )


def load_changed_files_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file version by key, and return the facts with their source `version_no`."""
    warehouse = _load_versions(spark, data_dir, tail_only=False)
    version_no = col("source").cast("bigint").alias("version_no")
    versions = warehouse.load_log().select("load_no", version_no)
    return (
        warehouse.read(FACTS)
        .join(versions, "load_no")
        .select(*FACT_COLUMNS, "version_no")
    )


def load_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a load between the fact and summary writes, restart it, and return the summary."""
    warehouse, batch = _create_warehouse_and_batch(spark, data_dir)
    simulate_failure_and_restart(warehouse, batch)
    return warehouse.read(SUMMARY).select(*SUMMARY_KEY, "days", "total_ridership")


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try an atomic load of all lines, then of only valid lines; return row counts per attempt."""
    warehouse = _create_empty_warehouse(spark).adopt(data_dir)
    lines = _lines(spark, data_dir)
    valid_df = lines.filter(rejection_reason().isNull())
    return union_by_name(
        attempt_atomic_load(warehouse, Batch.of(input_df)).select(
            lit(n).alias("attempt"), "*"
        )
        for n, input_df in enumerate([lines, valid_df], start=1)
    )


def upsert_daily_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch's latest values, and return all facts with the `action` taken on each."""
    warehouse, batch = _create_warehouse_and_batch(spark, data_dir)
    is_new = col("id") > last_id(warehouse.snapshot(), FACTS)
    loads.apply_corrections(warehouse, batch)
    action = (
        when(is_new, "inserted")
        .when(isnull("load_no"), "unchanged")
        .otherwise("updated")
    )
    return warehouse.read(FACTS).select(*FACT_COLUMNS, action.alias("action"))


def yearly_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fact totals into the summary, and return its rows with the `action` taken."""
    warehouse = _create_empty_warehouse(spark).adopt(data_dir, (FACTS, SUMMARY))
    is_new = col("id") > last_id(warehouse.snapshot(), SUMMARY)
    loads.refresh_summary(warehouse)
    action = when(is_new, "inserted").when(col("days") > 0, "updated").otherwise("kept")
    return (
        warehouse.read(SUMMARY).withColumn("action", action).drop("days", "valued_days")
    )


def reload_one_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Overwrite one year of the stored facts from the batch, and return all facts."""
    warehouse = _create_empty_warehouse(spark).adopt(data_dir)
    loads.replace_year(warehouse, _lines(spark, data_dir), year)
    return warehouse.read(FACTS).select(*FACT_COLUMNS)


def register_transport_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the batch's new modes, and return all modes with an `is_new` flag."""
    warehouse = _create_empty_warehouse(spark).adopt(data_dir, (MODES,))
    is_new = col("transport_type_id") > last_id(warehouse.snapshot(), MODES)
    loads.register_modes(warehouse, _lines(spark, data_dir))
    modes = warehouse.read(MODES)
    return modes.select("transport_type", "transport_type_id", is_new.alias("is_new"))


def normalize_mode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized mode and display label for each batch line."""
    return normalize_modes(_lines(spark, data_dir).select("line_no", "transport_type"))


def assign_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids, in file order, to the facts that loading the batch would insert."""
    stored_df = read_facts(spark, data_dir)
    new_df = select_new_facts(valid_lines(_lines(spark, data_dir)), stored_df).select(
        "line_no", *FACT_KEY
    )
    max_id = stored_df.select(zeroifnull(F.max("id"))).scalar()
    return with_consecutive_ids(new_df, max_id).select("line_no", "id", *FACT_KEY)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch's key, foreign key, length and precision constraint violations."""
    lines = _lines(spark, data_dir)
    return find_constraint_violations(
        lines, read_facts(spark, data_dir), read_modes(spark, data_dir)
    )


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and quality checks on modes and measures for the three stored tables."""
    return table_health(*_read_stored_tables(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, f"{data_dir}/{BATCH_FILE}")


def _create_warehouse_and_batch(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, Batch]:
    warehouse, batch = run_concurrently(
        spark,
        lambda: _create_empty_warehouse(spark).adopt(data_dir),
        lambda: Batch.of(_lines(spark, data_dir), source=BATCH_FILE),
    )
    return warehouse, batch


def _read_stored_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        reader(spark, data_dir) for reader in (read_facts, read_summary, read_modes)
    ]


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_output_path(spark, "warehouse"))


def _load_versions(spark: SparkSession, data_dir: str, tail_only: bool) -> Warehouse:
    warehouse = _create_empty_warehouse(spark)
    for batch in Batch.per_version(read_table(spark, data_dir, "file_versions")):
        loads.load_if_changed(warehouse, batch, tail_only, allow_empty=True)
    return warehouse
