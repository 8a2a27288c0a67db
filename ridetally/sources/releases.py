"""Atomic commits across multiple Parquet tables.

Plain Parquet has no transactions, so a job writes only to new folders and then commits by adding a
numbered log entry that lists the active folders. Readers use the latest entry. A job that stops
before committing has no visible effect and is safe to rerun.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.types import StructType

from ridetally.functions.dates import is_in_years
from ridetally.operators.columns import empty_dataframe, union_by_name
from ridetally.runtime import run_with_metrics
from ridetally.sources.small_files import SmallFiles


class Table(NamedTuple):
    """A table's name and schema.

    If `by_year` is set, it is partitioned by the year of `date`, or by `year` if it has no `date`.
    """

    name: str
    schema: str
    by_year: bool = False


class DataFolder(NamedTuple):
    """The location of data files for a table or one of its year partitions.

    The path is relative to the root, unless the folder is external (`adopted`). An external
    folder may also contain other years.
    """

    path: str
    year: int | None = None
    adopted: bool = False


@dataclass
class Release:
    """A snapshot of the tables as of one log entry, and the job `state` committed with it."""

    spark: SparkSession
    root: str
    number: int = 0
    schemas: dict[str, str] = field(default_factory=dict)
    folders: dict[str, list[DataFolder]] = field(default_factory=dict)
    state: dict[str, Any] = field(default_factory=dict)

    def read(self, table: Table, years: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions for `years`."""
        selected = [
            f
            for f in self.folders.get(table.name, [])
            if years is None or f.year in years
        ]
        reader = self.spark.read.schema(table.schema)
        managed_paths = [
            f"{self.root}/{folder.path}" for folder in selected if not folder.adopted
        ]
        dfs = [reader.parquet(*managed_paths)] if managed_paths else []
        if adopted := [folder for folder in selected if folder.adopted]:
            rows = reader.parquet(adopted[0].path)
            if adopted_years := [
                folder.year for folder in adopted if folder.year is not None
            ]:
                has_date = "date" in rows.columns
                rows = rows.filter(
                    is_in_years("date", adopted_years)
                    if has_date
                    else col("year").isin(adopted_years)
                )
            dfs.append(rows)
        return union_by_name(dfs) if dfs else empty_dataframe(self.spark, table.schema)

    def draft(self) -> "Draft":
        """Start a draft of the next release, based on this one."""
        metadata = dict(self.schemas), dict(self.folders), dict(self.state)
        return Draft(self.spark, self.root, self.number + 1, *metadata)


class Draft(Release):
    """An uncommitted release. It reads its own writes, which others see only once it is published."""

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist. Raise if it exists with a different schema."""
        self.folders.setdefault(table.name, [])
        if self.schemas.setdefault(table.name, table.schema) != table.schema:
            raise ValueError(
                f"{table.name} has other columns: {self.schemas[table.name]}"
            )

    def adopt(self, table: Table, path: str, years: Collection[int] = ()) -> None:
        """Register existing Parquet data as a table. The files are never copied or modified."""
        self.create(table)
        path = SmallFiles(self.spark, path).absolute_folder()
        partitions = sorted(years) if table.by_year else [None]
        self.folders[table.name] = [
            DataFolder(path, year, adopted=True) for year in partitions
        ]

    def append(
        self, table: Table, rows: DataFrame, **metrics: Column
    ) -> dict[str, Any]:
        """Append rows to a table. Return their `row_count`, `folders` and the observed `metrics`."""
        self.create(table)
        path = f"{table.name}/{self.number:08d}-{uuid.uuid4().hex[:8]}"
        rows = rows.to(StructType.fromDDL(table.schema))
        metrics["row_count"] = count("*")
        date_cols = ["date"] if "date" in rows.columns else []
        if table.by_year:
            rows = rows.withColumn(
                "in_year", F.year("date") if date_cols else col("year")
            )
            metrics["years"] = collect_set("in_year")

        def write(observed_df: DataFrame) -> None:
            writer = observed_df.write
            if table.by_year:
                sorted_df = observed_df.sortWithinPartitions("in_year", *date_cols)
                writer = sorted_df.write.partitionBy("in_year")
            writer.parquet(f"{self.root}/{path}")

        _, stats = run_with_metrics(rows, write, **metrics)
        if table.by_year:
            new_folders = [
                DataFolder(f"{path}/in_year={year}", year)
                for year in sorted(stats["years"])
            ]
        else:
            new_folders = [DataFolder(path)] if stats["row_count"] else []
        self.folders[table.name] = self.folders[table.name] + new_folders
        return stats | {"folders": new_folders}

    def appended(self, table: Table, folders: Collection[DataFolder]) -> DataFrame:
        """Read only the rows in the `folders` returned by an `append` call."""
        return Release(self.spark, self.root, folders={table.name: list(folders)}).read(
            table
        )

    def clear(self, table: Table, years: Collection[int] | None = None) -> None:
        """Remove all the table's rows, or those for `years`, from this release. No files are deleted."""
        folders = self.folders.get(table.name, [])
        self.folders[table.name] = [
            f for f in folders if years is not None and f.year not in years
        ]

    def publish(self, **state: Any) -> Release:
        """Commit the draft. Fails if another run has published since the draft was started."""
        self.state.update(state)
        folders = {
            name: [f._asdict() for f in table_folders]
            for name, table_folders in self.folders.items()
        }
        entry = dict(
            number=self.number, state=self.state, schemas=self.schemas, folders=folders
        )
        _log_store(self.spark, self.root).create(
            _entry_name(self.number), json.dumps(entry, default=str)
        )
        return Release(
            self.spark, self.root, self.number, self.schemas, self.folders, self.state
        )


def latest_release(spark: SparkSession, root: str) -> Release:
    """Return the latest release under `root`, or an empty release numbered 0 if there is none."""
    log = _log_store(spark, root)
    # Entry numbers are contiguous, so exponential search finds the last one without listing the log.
    upper_bound = 1
    while log.exists(_entry_name(upper_bound)):
        upper_bound *= 2
    number = bisect_left(
        range(1, upper_bound), True, key=lambda n: not log.exists(_entry_name(n))
    )
    if number == 0:
        return Release(spark, root)
    entry = json.loads(log.read(_entry_name(number)))
    folders = {
        name: [DataFolder(**f) for f in table_folders]
        for name, table_folders in entry["folders"].items()
    }
    return Release(spark, root, number, entry["schemas"], folders, entry["state"])


def release_log(spark: SparkSession, root: str, state_schema: str) -> DataFrame:
    """Return one row per published release, with its `number` and the `state_schema` fields."""
    log = _log_store(spark, root)
    schema = f"number bigint, state struct<{state_schema}>"
    if log.exists(_entry_name(1)):
        return spark.read.json(log.folder, schema).select("number", "state.*")
    return empty_dataframe(spark, schema).select("number", "state.*")


def _log_store(spark: SparkSession, root: str) -> SmallFiles:
    return SmallFiles(spark, f"{root}/log")


def _entry_name(number: int) -> str:
    return f"{number:08d}.json"
