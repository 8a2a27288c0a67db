"""The transform stage: raw feeds become the clean file, and unusable rows are set aside."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ridetally.feeds.cleaning import Policy, clean_feeds, rejected_rows, strict
from ridetally.feeds.definitions import PerFeed, session_of
from ridetally.feeds.extract import quarantine
from ridetally.operators.columns import normalize_headers
from ridetally.runtime import cached, run_together
from ridetally.schemas import REPORTING_YEARS, YearSpan
from ridetally.sources.csv_files import land_csv

CLEAN_FOLDER = "clean_ridership"


class UnreadableFeed(ValueError):
    """A feed holds a date or count that cannot be read, and the run was told to stop at that."""


def transform(
    raw: PerFeed,
    output_dir: str,
    policy: Policy = strict,
    years: YearSpan = REPORTING_YEARS,
    stop_at_junk: bool = False,
    caches: ExitStack | None = None,
    screened: bool = False,
) -> DataFrame:
    """Replace the clean CSV file and the quarantined rows, and return the file's rows.

    A feed that lacks a column fails before anything is written. With `stop_at_junk`, so does
    one with an unreadable value, which is otherwise only quarantined. Given `caches`, the rows
    stay cached until that stack closes, so that the next stage need not parse the file.
    `screened` says that `quarantine_rejected` has already seen the feeds.
    """
    raw = _with_tidy_headers(raw)
    clean = clean_feeds(raw, policy, years)
    if stop_at_junk:
        _require_readable(raw, policy)
    if caches:
        caches.enter_context(cached(clean))
    writes = [lambda: land_csv(clean, f"{output_dir}/{CLEAN_FOLDER}")]
    if not screened:
        writes.append(lambda: quarantine_rejected(raw, output_dir, policy))
    landed, *_ = run_together(clean.sparkSession, *writes)
    return clean if caches else landed


def transform_without_file(
    raw: PerFeed,
    output_dir: str,
    policy: Policy,
    years: YearSpan = REPORTING_YEARS,
    screened: bool = False,
) -> DataFrame:
    """Quarantine like `transform`, but hand the clean rows straight on to the next stage."""
    raw = _with_tidy_headers(raw)
    clean = clean_feeds(raw, policy, years)
    if not screened:
        quarantine_rejected(raw, output_dir, policy)
    return clean


def quarantine_rejected(raw: PerFeed, output_dir: str, policy: Policy) -> None:
    """Set aside each feed's unusable rows, as they came and with a reason."""
    writes = [
        partial(
            quarantine, rejected_rows(rows, feed, policy), output_dir, feed.raw_table
        )
        for feed, rows in raw.items()
    ]
    run_together(session_of(raw), *writes)


def _with_tidy_headers(raw: PerFeed) -> PerFeed:
    return {feed: normalize_headers(rows) for feed, rows in raw.items()}


def _require_readable(raw: PerFeed, policy: Policy) -> None:
    for feed, rows in raw.items():
        junk = (
            rejected_rows(rows, feed, policy)
            .filter(col("reason") != "missing_value")
            .first()
        )
        if junk:
            raise UnreadableFeed(
                f"{junk.reason} in row {junk.seq} of the {feed.name} feed"
            )
