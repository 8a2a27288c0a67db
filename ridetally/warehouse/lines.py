"""Read, validate and profile the lines of a cleaned file before they are loaded.

A line is an unvalidated input row with the fact columns and a `line_no`, which defines the
file order.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    equal_null,
    expr,
    isnull,
    length,
    lit,
    raise_error,
    when,
)

from ridetally.functions.numbers import nan_to_null, to_stored_ridership
from ridetally.functions.parsing import parse_date, parse_double
from ridetally.functions.text import capitalize, normalize_text
from ridetally.operators.fingerprints import fingerprint
from ridetally.operators.keyed import first_per_key
from ridetally.operators.ordering import rows_after, with_position
from ridetally.runtime import materialize
from ridetally.schemas import FACT_COLUMNS, FACT_KEY, MODE_MAX_CHARS, SINGLE_SITE
from ridetally.sources.csv_files import with_file_position, scan_csv

LINE_COLUMNS = ["line_no", *FACT_COLUMNS]


class InvalidBatchError(ValueError):
    """Raised when a batch cannot be loaded as requested. The warehouse is left unchanged."""


def mode_too_long() -> Column:
    """Check whether the transport mode exceeds the warehouse's maximum length."""
    return length("transport_type") > MODE_MAX_CHARS


def ridership_overflows() -> Column:
    """Check whether the ridership is infinite or overflows the storage type."""
    return (
        nan_to_null("ridership").isNotNull() & to_stored_ridership("ridership").isNull()
    )


def rejection_reason() -> Column:
    """Return the reason a line fails validation, or null if it is valid."""
    return (
        when(isnull("site_id"), "missing_site")
        .when(isnull("date"), "missing_date")
        .when(isnull("transport_type"), "missing_mode")
        .when(isnull("year"), "missing_year")
        .when(mode_too_long(), "mode_too_long")
        .when(ridership_overflows(), "ridership_overflow")
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines, with ridership cast to the storage type."""
    valid_df = lines.filter(rejection_reason().isNull())
    return valid_df.withColumn("ridership", to_stored_ridership("ridership"))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their original values and a rejection `reason` column."""
    return lines.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )


def select_new_facts(valid_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Deduplicate valid lines, keeping the first per key, and exclude keys already stored."""
    return first_per_key(valid_df, FACT_KEY, "line_no").join(
        stored_df, FACT_KEY, "left_anti"
    )


def with_consecutive_ids(facts: DataFrame, last_id: Column | int) -> DataFrame:
    """Assign consecutive ids to new facts in file order, starting at `last_id` + 1."""
    numbered_df = with_position(facts, ["line_no"])
    return numbered_df.select((col("position") + last_id).alias("id"), *facts.columns)


def normalize_modes(lines: DataFrame) -> DataFrame:
    """Normalize `transport_type`, and add a `mode_label` column and a `changed` flag."""
    normalized = normalize_text("transport_type")
    return lines.withColumns(
        {
            "transport_type": normalized,
            "mode_label": capitalize(normalized),
            "changed": ~equal_null(normalized, "transport_type"),
        }
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned file as Parquet if the path ends in `.parquet`, otherwise as CSV."""
    is_parquet = path.rstrip("/").endswith(".parquet")
    return spark.read.parquet(path) if is_parquet else read_csv_lines(spark, path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from CSV files, resolving columns by their normalized header names.

    Line order comes from a `line_no` or `seq` column, falling back to file name and row position.
    A malformed site, date or year becomes null, so the loader rejects the line. A malformed
    ridership raises an error, since null would be stored as a day without a count. The result is
    materialized, so the CSV is parsed only once even if a load makes several passes.
    """
    raw_df = scan_csv(spark, path)
    if "site_id" not in raw_df.columns:
        raw_df = raw_df.withColumn("site_id", lit(SINGLE_SITE))
    if missing_columns := [name for name in FACT_COLUMNS if name not in raw_df.columns]:
        raise InvalidBatchError(f"{path} lacks the columns {missing_columns}")
    ridership = parse_double("ridership")
    is_malformed = ridership.isNull() & col("ridership").isNotNull()
    parse_error = raise_error(concat(lit("unreadable ridership: "), "ridership"))
    columns = (
        col("site_id").try_cast("bigint").alias("site_id"),
        parse_date("date").alias("date"),
        "transport_type",
        when(is_malformed, parse_error).otherwise(ridership).alias("ridership"),
        col("year").try_cast("int").alias("year"),
    )
    for order_col in ("line_no", "seq"):
        if order_col in raw_df.columns:
            return materialize(raw_df.select(_as_line_no(order_col), *columns), "lines")
    return with_file_position(raw_df.select(*columns)).select(
        _as_line_no("position"), *FACT_COLUMNS
    )


@dataclass(frozen=True)
class Batch:
    """A file's lines, with the metadata and statistics that a load needs before writing."""

    lines: DataFrame
    # Identifies the file in the load log.
    source: str | None
    fingerprint: str
    row_count: int
    # Number of rows in `lines`, which may be a subset of the file.
    offered: int
    invalid_rows: int
    # Covers the dates of all valid lines, so key lookups can prune other year partitions.
    years: tuple[int, ...]
    # Min and max date of the valid lines, as strings; both None if no line is valid.
    date_span: tuple[str | None, str | None]

    @classmethod
    def of(cls, lines: DataFrame, source: str | None = None) -> "Batch":
        """Create a batch by profiling a file's lines in a single pass."""
        return cls._from_profile(lines, source, _collect_profiles(lines)[0])

    @classmethod
    def per_version(cls, versions: DataFrame) -> Iterator["Batch"]:
        """Yield one batch per `version_no` in ascending order, profiling all in a single pass."""
        for profile in _collect_profiles(versions, "version_no"):
            lines = versions.filter(col("version_no") == profile.version_no)
            yield cls._from_profile(lines, str(profile.version_no), profile)

    def after(self, offset: int) -> "Batch":
        """Return a copy that skips the first `offset` lines but keeps the file's statistics."""
        # Lines from the same feed row share a `line_no`, so the mode is the tiebreaker.
        tail_df = rows_after(self.lines, ["line_no", "transport_type"], offset)
        return replace(self, lines=tail_df, offered=max(self.row_count - offset, 0))

    def spans_date(self) -> Column:
        """Return a predicate for the batch's date range, which scans can use to skip files."""
        return col("date").between(
            *(lit(bound).cast("date") for bound in self.date_span)
        )

    def require_valid(self) -> "Batch":
        """Return the batch, or raise if any line is invalid. Use for all-or-nothing loads."""
        if self.invalid_rows:
            raise InvalidBatchError(
                f"{self.invalid_rows} of {self.row_count} lines cannot be stored"
            )
        return self

    @classmethod
    def _from_profile(
        cls, lines: DataFrame, source: str | None, profile: Row
    ) -> "Batch":
        year_range = (
            range(profile.first_year, profile.last_year + 1)
            if profile.year_bits
            else ()
        )
        return cls(
            lines=lines.select(*LINE_COLUMNS),
            source=source,
            fingerprint=profile.fingerprint,
            row_count=profile.row_count,
            offered=profile.row_count,
            invalid_rows=profile.invalid_rows,
            years=tuple(
                year for year in year_range if profile.year_bits >> (year % 64) & 1
            ),
            date_span=(profile.first_date, profile.last_date),
        )


def _as_line_no(order_col: str) -> Column:
    return col(order_col).cast("decimal(30,0)").alias("line_no")


def _collect_profiles(lines: DataFrame, *group_cols: str) -> list[Row]:
    validated_df = lines.withColumn(
        "valid_date", when(rejection_reason().isNull(), col("date"))
    )
    min_date = F.min("valid_date")
    max_date = F.max("valid_date")
    profiles = validated_df.groupBy(*group_cols).agg(
        fingerprint(LINE_COLUMNS).alias("fingerprint"),
        count("*").alias("row_count"),
        count_if(isnull("valid_date")).alias("invalid_rows"),
        min_date.cast("string").alias("first_date"),
        max_date.cast("string").alias("last_date"),
        F.year(min_date).alias("first_year"),
        F.year(max_date).alias("last_year"),
        # Track years in a bitmask: collecting a set would disable codegen for the aggregate.
        expr("bit_or(shiftleft(1L, pmod(year(valid_date), 64)))").alias("year_bits"),
    )
    return sorted(profiles.collect())
