"""Readers for input tables, stored in one data folder as `<name>.parquet` files or folders.

The fact, summary and mode tables fall back to a warehouse in that folder or its `warehouse` subfolder.
"""

from pyspark.sql import DataFrame, SparkSession

from ridetally.schemas import FACT_SCHEMA, MODE_SCHEMA, SUMMARY_SCHEMA
from ridetally.sources.releases import Table, latest_release
from ridetally.sources.small_files import SmallFiles


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its inferred schema, so that missing columns can be detected."""
    return spark.read.parquet(table_path(data_dir, name))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily ridership fact table."""
    return _read_with_schema(spark, data_dir, Table("daily_ridership", FACT_SCHEMA))


def read_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the summary table of totals per site, year and mode."""
    return _read_with_schema(spark, data_dir, Table("yearly_ridership", SUMMARY_SCHEMA))


def read_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transport mode table."""
    return _read_with_schema(spark, data_dir, Table("transport_types", MODE_SCHEMA))


def _read_with_schema(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    if not SmallFiles(spark, data_dir).exists(f"{table.name}.parquet"):
        for root in (data_dir, f"{data_dir}/warehouse"):
            if table.name in (release := latest_release(spark, root)).schemas:
                return release.read(table)
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table.name))
