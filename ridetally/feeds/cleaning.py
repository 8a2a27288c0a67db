"""Cleaning rules that convert raw feed rows into ridership per site, day and mode.

The two policies intentionally produce different results. The scheduled batch uses `strict`, which
stores only complete, parseable rows. The on-demand refresh uses `lenient`, which keeps partial
data rather than dropping the day. Batch jobs, streams and audits all share these rules.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when, year, zeroifnull

from ridetally.feeds.definitions import Feed, PerFeed
from ridetally.functions.parsing import is_missing, parse_count, parse_date
from ridetally.operators.columns import compute_once, unpivot_modes, union_by_name
from ridetally.operators.keyed import deduplicate
from ridetally.schemas import REPORTING_YEARS, YearSpan


class CleaningRules(NamedTuple):
    """A policy's rules for one feed, as expressions over the output of `parse_feed`."""

    # Rejection reason, or null if the row is valid.
    fault: Column
    # Ridership expression for each mode.
    riders: dict[str, Column]
    # Deduplication key within a site. May include mode columns.
    identity: list[str]


Policy = Callable[[Feed], CleaningRules]


def strict(feed: Feed) -> CleaningRules:
    """Require every field to be present, and the date and all counts to be parseable."""
    rejection_reason = (
        when(_any_of(is_missing(name) for name in feed.fields), "missing_value")
        .when(isnull("day"), "bad_date")
        .when(_any_of(isnull(name) for name in feed.counts), "bad_count")
    )
    dedup_key = (
        ["day", *feed.counts, *feed.extras] if feed.has_terminals else feed.fields
    )
    return CleaningRules(rejection_reason, _mode_totals(feed, col), dedup_key)


def lenient(feed: Feed) -> CleaningRules:
    """Treat missing or unparseable terminal counts as 0, and other unparseable counts as null."""
    reason = when(isnull("day"), "bad_date")
    if feed.has_terminals:
        return CleaningRules(
            reason, _mode_totals(feed, zeroifnull), identity=["day", *feed.modes]
        )
    reason = reason.when(
        _any_of(isnull(name) for name in feed.counts.values()), "missing_value"
    )
    return CleaningRules(reason, _mode_totals(feed, col), identity=feed.required_fields)


POLICIES: dict[str, Policy] = {"strict": strict, "lenient": lenient}


def parse_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add `day` and a numeric column per count, under its short name; null if unparseable."""
    return compute_once(raw_df, **_parsed_columns(feed))


def in_years(years: YearSpan | None) -> Column:
    """Check whether a parsed row's `day` is in the year range. Always true if `years` is None."""
    return year("day").between(*years) if years else lit(True)


def get_accepted_rows(
    raw_df: DataFrame,
    feed: Feed,
    policy: Policy,
    years: YearSpan | None = REPORTING_YEARS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that the policy accepts, including duplicates.

    The result has `seq`, `site_id`, `date`, one column per mode, and any columns listed in `keep`.
    """
    accepted_df = _apply_rules(
        raw_df, feed, policy(feed)._replace(identity=list(keep)), years
    )
    return accepted_df.select(
        "seq", "site_id", col("day").alias("date"), *feed.modes, *keep
    )


def get_rejected_rows(raw_df: DataFrame, feed: Feed, policy: Policy) -> DataFrame:
    """Return the raw rows that the policy rejects, across all years, with a `reason` column.

    Columns that cleaning ignores, such as free-text notes, are not read; look them up by `seq`.
    """
    # Unlike `parse_feed`, a plain projection lets Spark prune columns that validation does not use.
    validated_df = raw_df.withColumns(_parsed_columns(feed)).withColumn(
        "reason", policy(feed).fault
    )
    fields = [name for name in feed.fields if name in raw_df.columns]
    return validated_df.dropna(subset="reason").select(
        "seq", "site_id", *fields, "reason"
    )


def clean_feed(
    raw_df: DataFrame, feed: Feed, policy: Policy, years: YearSpan = REPORTING_YEARS
) -> DataFrame:
    """Return one row per accepted raw row and mode, keeping the lowest `seq` among duplicates.

    Rows with conflicting values for the same site and day are all kept; the loader resolves them.
    """
    rules = policy(feed)
    if rules.identity == feed.fields:
        # The deduplication key uses only raw strings, so deduplicate before parsing.
        deduped_raw_df = deduplicate(
            raw_df.select("seq", "site_id", *feed.fields), "seq"
        )
        deduped_df = _apply_rules(deduped_raw_df, feed, rules, years)
    else:
        deduped_df = deduplicate(_apply_rules(raw_df, feed, rules, years), "seq")
    return unpivot_modes(deduped_df, ["seq", "site_id", "day"], feed.modes).select(
        "transport_type",
        "seq",
        "site_id",
        col("day").alias("date"),
        "ridership",
        year("day").alias("year"),
    )


def clean_feeds(
    raw_dfs: PerFeed, policy: Policy, years: YearSpan = REPORTING_YEARS
) -> DataFrame:
    """Clean all feeds and union them into one long-format DataFrame."""
    return union_by_name(
        clean_feed(df, feed, policy, years) for feed, df in raw_dfs.items()
    )


def _parsed_columns(feed: Feed) -> dict[str, Column]:
    counts = {name: parse_count(source) for name, source in feed.counts.items()}
    return {"day": parse_date("date"), **counts}


def _apply_rules(
    raw_df: DataFrame, feed: Feed, rules: CleaningRules, years: YearSpan | None
) -> DataFrame:
    valid_df = parse_feed(raw_df, feed).filter(rules.fault.isNull() & in_years(years))
    columns = dict.fromkeys(["seq", "site_id", "day", *feed.modes, *rules.identity])
    return valid_df.withColumns(rules.riders).select(*columns)


def _mode_totals(feed: Feed, to_column: Callable[[str], Column]) -> dict[str, Column]:
    return {
        mode: reduce(add, map(to_column, names)) for mode, names in feed.modes.items()
    }


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
