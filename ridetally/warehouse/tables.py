"""Warehouse table definitions and read access."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ridetally.operators.columns import union_by_name
from ridetally.schemas import FACT_SCHEMA, MODE_SCHEMA, SUM_TYPE, SUMMARY_SCHEMA
from ridetally.sources.releases import Release, Table, latest_release, release_log
from ridetally.sources.tables import table_path

MODES = Table("transport_types", MODE_SCHEMA)
# `load_no` is the load that wrote the fact's value; null for facts imported by `adopt`.
FACTS = Table("daily_ridership", f"{FACT_SCHEMA}, load_no bigint", by_year=True)
# `days` counts the facts aggregated into a total; `valued_days` those with a non-null ridership.
SUMMARY = Table(
    "yearly_ridership",
    f"{SUMMARY_SCHEMA}, days bigint, valued_days bigint",
    by_year=True,
)
QUARANTINE = Table(
    "quarantine",
    "line_no decimal(30,0), site_id bigint, date date, transport_type string, ridership double, "
    "year int, reason string",
)
ID_COLUMNS = {MODES: "transport_type_id", FACTS: "id", SUMMARY: "id"}

_LOAD_LOG_SCHEMA = (
    "load_no bigint, decision string, source string, fingerprint string, row_count bigint, "
    "offered bigint, inserted bigint, invalid_rows bigint, stored_rows bigint, "
    f"stored_total {SUM_TYPE}, finished_at timestamp"
)


@dataclass(frozen=True)
class Warehouse:
    """A warehouse stored under `root`. All tables are empty before the first load.

    `on_write` is a progress callback, called with each table that a load finishes writing.
    """

    spark: SparkSession
    root: str
    # Assign gapless ids in file order. This requires sorting the new facts on every load.
    consecutive_ids: bool = False
    on_write: Callable[[Table], None] | None = None

    def snapshot(self) -> Release:
        """Return a snapshot of all tables as of the latest load, isolated from later loads."""
        return latest_release(self.spark, self.root)

    def existing(self) -> Release:
        """Return the latest snapshot, raising if nothing was loaded (e.g. a mistyped `root`)."""
        snapshot = self.snapshot()
        if snapshot.number == 0:
            raise FileNotFoundError(f"there is no warehouse in {self.root}")
        return snapshot

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table)

    def create_views(self) -> None:
        """Register each table in the latest snapshot as a temporary view of the same name."""
        snapshot = self.existing()
        for table in (*ID_COLUMNS, QUARANTINE):
            snapshot.read(table).createOrReplaceTempView(table.name)

    def row_counts(self) -> DataFrame:
        """Return the `row_count` of the mode, daily and yearly tables, counted from their files."""
        snapshot = self.snapshot()
        return union_by_name(
            snapshot.read(table).select(
                lit(table.name).alias("table_name"), count("*").alias("row_count")
            )
            for table in ID_COLUMNS
        )

    def load_log(self) -> DataFrame:
        """Return one row per committed load, with its `load_no` and report."""
        entries = release_log(self.spark, self.root, f"load struct<{_LOAD_LOG_SCHEMA}>")
        # Exclude non-load releases, such as compactions, which repeat the last load's report.
        return entries.filter(col("load.load_no") == col("number")).select("load.*")

    def adopt(
        self, data_dir: str, tables: tuple[Table, ...] = tuple(ID_COLUMNS)
    ) -> "Warehouse":
        """Initialize a warehouse from existing tables, which are read in place and never modified.

        A single scan collects their maximum ids and the years they cover. The imported summary
        is marked stale, so the first load recomputes it from all facts.
        """
        draft = self.snapshot().draft()
        if draft.number > 1:
            raise FileExistsError(f"{self.root} already holds a warehouse")

        def get_max_id_per_year(table: Table) -> DataFrame:
            df = self.spark.read.schema(table.schema).parquet(
                table_path(data_dir, table.name)
            )
            year = {FACTS: F.year("date"), SUMMARY: col("year"), MODES: lit(0)}[table]
            return df.groupBy(lit(table.name).alias("name"), year.alias("year")).agg(
                F.max(ID_COLUMNS[table]).alias("last_id")
            )

        stats = union_by_name(map(get_max_id_per_year, tables)).collect()
        last_ids = {}
        for table in tables:
            if table_stats := [row for row in stats if row.name == table.name]:
                draft.adopt(
                    table,
                    table_path(data_dir, table.name),
                    [row.year for row in table_stats],
                )
                last_ids[table.name] = max(0, *(row.last_id for row in table_stats))
        draft.publish(last_ids=last_ids, summary_is_stale=True)
        return self


def last_id(snapshot: Release, table: Table) -> int:
    """Return the table's id high-water mark, or 0 if it has none. Ids are never reused."""
    return snapshot.state.get("last_ids", {}).get(table.name, 0)
