"""The scheduled batch ETL job and the on-demand full refresh."""

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridetally.feeds.cleaning import lenient, strict
from ridetally.feeds.definitions import PerFeed, read_pages
from ridetally.feeds.extract import extract_feeds, require_valid_pages
from ridetally.feeds.transform import (
    quarantine_rejected,
    transform,
    transform_without_file,
)
from ridetally.runtime import cached
from ridetally.schemas import REPORTING_YEARS, YearSpan
from ridetally.warehouse.changes import LoadReport
from ridetally.warehouse.lines import Batch
from ridetally.warehouse.loads import load_if_changed, replace_all
from ridetally.warehouse.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlResult:
    """The result of a batch run: the target warehouse, load report and row count per table."""

    warehouse: Warehouse
    load: LoadReport
    row_counts: dict[str, int]


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh, with a user-facing status message."""

    rows_fetched: int
    message: str
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the warehouse now holds the new data."""
        return self.error is None

    def require_success(self) -> None:
        """Raise `RuntimeError` if the refresh failed, for callers that require the new data."""
        if not self.succeeded:
            raise RuntimeError(self.message) from self.error


def run_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    years: YearSpan = REPORTING_YEARS,
    allow_feed_down: bool = False,
    warehouse: Warehouse | None = None,
) -> EtlResult:
    """Extract the pages in `input_dir`, apply strict cleaning, and load the data if it changed.

    The raw feeds, cleaned file, quarantine and default `warehouse` are written to `output_dir`.
    A failing stage raises and later stages do not run; rerunning the job is always safe. A feed
    with no valid page also raises, unless `allow_feed_down` is set. A batch that is empty after
    cleaning may initialize a warehouse, but cannot truncate an existing one.
    """
    quarantine_fn = partial(quarantine_rejected, output_dir=output_dir, policy=strict)
    raw_feeds = extract_feeds(
        _pages(spark, input_dir, allow_feed_down), output_dir, screen=quarantine_fn
    )
    warehouse = warehouse or Warehouse(spark, f"{output_dir}/warehouse")
    with ExitStack() as caches:
        clean_df = transform(
            raw_feeds, output_dir, strict, years, caches=caches, screened=True
        )
        is_first_run = warehouse.snapshot().number == 0
        load_report = load_if_changed(
            warehouse, as_batch(clean_df, input_dir), allow_empty=is_first_run
        )
    row_counts = dict(warehouse.row_counts().collect())
    log.info("rows stored: %s", row_counts)
    return EtlResult(warehouse, load_report, row_counts)


def refresh(
    warehouse: Warehouse,
    input_dir: str,
    output_dir: str,
    years: YearSpan = REPORTING_YEARS,
    allow_empty: bool = False,
    allow_feed_down: bool = False,
) -> RefreshResult:
    """Overwrite the fact and summary tables from the pages in `input_dir`, with lenient cleaning.

    Intended to be triggered from a UI, so errors are returned rather than raised, and the existing
    tables are left unchanged. A feed with no valid page is an error unless `allow_feed_down` is
    set. The raw feeds and quarantine are written to `output_dir`.
    """
    rows_fetched, stage = 0, "read the feeds"
    try:
        pages = _pages(warehouse.spark, input_dir, allow_feed_down)
        quarantine_fn = partial(
            quarantine_rejected, output_dir=output_dir, policy=lenient
        )
        raw_feeds = extract_feeds(
            pages, output_dir, tidy_keys=True, screen=quarantine_fn
        )
        clean_df = transform_without_file(
            raw_feeds, output_dir, lenient, years, screened=True
        )
        with cached(clean_df):
            batch = as_batch(clean_df, input_dir)
            rows_fetched, stage = batch.row_count, "replace the stored facts"
            load_report = replace_all(warehouse, batch, allow_empty)
    except Exception as error:
        log.exception("could not %s", stage)
        return RefreshResult(rows_fetched, f"Could not {stage}: {error}", error)
    return RefreshResult(
        rows_fetched,
        f"{rows_fetched:,} rows fetched, {load_report.inserted:,} facts stored.",
    )


def as_batch(clean_df: DataFrame, source: str) -> Batch:
    """Convert cleaned feed rows to a `Batch` for the loader, preserving source order."""
    return Batch.of(clean_df.withColumnRenamed("seq", "line_no"), source)


def _pages(spark: SparkSession, input_dir: str, allow_feed_down: bool) -> PerFeed:
    pages = read_pages(spark, input_dir)
    if not allow_feed_down:
        require_valid_pages(pages)
    return pages
