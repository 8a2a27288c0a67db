"""Streaming jobs that process raw feed rows."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from ridetally.feeds.cleaning import (
    Policy,
    CleaningRules,
    get_accepted_rows,
    lenient,
    get_rejected_rows,
    strict,
)
from ridetally.feeds.definitions import Feed, PerFeed, union_feeds
from ridetally.operators.columns import unpivot_modes
from ridetally.runtime import run_with_metrics
from ridetally.schemas import REPORTING_YEARS, YearSpan
from ridetally.sources.releases import Draft, Table
from ridetally.streaming.runs import small_task_settings, start
from ridetally.streaming.sinks import KeyedTable, exactly_once
from ridetally.streaming.state import deduplicate_against_stored

CLEAN_VALUES = Table(
    "clean_ridership",
    "site_id bigint, date date, transport_type string, ridership double, year int",
)
REJECTED_ROWS = Table(
    "quarantine", "feed string, seq bigint, reason string, raw_row string"
)

_SITE_DAY_KEY = ["site_id", "date"]

# Broadcast a batch's site-day keys if it has at most this many rows and this fraction of the table's rows.
_SMALL_BATCH_ROWS = 2_000_000
_SMALL_BATCH_FRACTION = 0.1


def start_clean_stream(
    raw_feeds: PerFeed,
    output_dir: str,
    years: YearSpan = REPORTING_YEARS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean the feeds into one table using the lenient policy, and quarantine invalid rows.

    Each batch is deduplicated against the output table, so duplicates are dropped however late they
    arrive, while a revised value is appended alongside the earlier one. Spark's state store would
    hold a second copy of the table, read and written one value at a time.
    """
    # Filters are not pushed down to a micro-batch's scan, so selecting one feed would read them all.
    unified_feed, policy = _unify_feeds(raw_feeds, lenient)

    def get_clean_values(df: DataFrame) -> DataFrame:
        accepted_df = get_accepted_rows(df, unified_feed, policy, years, keep=["feed"])
        unpivoted_df = unpivot_modes(
            accepted_df, ["feed", *_SITE_DAY_KEY], unified_feed.modes
        )
        is_feed_mode = _value_by_feed(
            raw_feeds, lambda feed: col("transport_type").isin(*feed.modes)
        )
        return unpivoted_df.filter(is_feed_mode).drop("feed")

    def get_quarantine_rows(df: DataFrame) -> DataFrame:
        raw_row = _value_by_feed(
            raw_feeds, lambda feed: to_json(struct("site_id", *feed.required_fields))
        )
        rejected_df = get_rejected_rows(df, unified_feed, policy)
        return rejected_df.select("feed", "seq", "reason", raw_row.alias("raw_row"))

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        def write_quarantine(observed_df: DataFrame) -> None:
            draft.append(REJECTED_ROWS, get_quarantine_rows(observed_df))

        batch_size = run_with_metrics(batch_df, write_quarantine, size=count("*"))[1][
            "size"
        ]
        incoming_df = get_clean_values(batch_df)
        stored_df = draft.read(CLEAN_VALUES)
        if (
            batch_size <= _SMALL_BATCH_ROWS
            and batch_size <= _SMALL_BATCH_FRACTION * stored_df.count()
        ):
            stored_df = _prune_to_batch_site_days(incoming_df, stored_df)
        draft.append(
            CLEAN_VALUES,
            deduplicate_against_stored(incoming_df, stored_df).withColumn(
                "year", year("date")
            ),
        )

    combined_df = union_feeds(
        raw_feeds, lambda df, feed: df.select("seq", "site_id", *feed.required_fields)
    )
    writer = combined_df.writeStream.foreachBatch(exactly_once(output_dir, write_batch))
    spark = combined_df.sparkSession
    return start(
        spark,
        writer,
        f"{output_dir}/checkpoint",
        trigger_interval,
        small_task_settings(spark),
    )


def _unify_feeds(feeds: Collection[Feed], policy: Policy) -> tuple[Feed, Policy]:
    """Return a `Feed` for the union of `feeds`, and a policy that applies `policy` by each row's feed."""
    counts = {name: field for feed in feeds for name, field in feed.counts.items()}
    if not all(feed.counts.items() <= counts.items() for feed in feeds):
        raise ValueError("the feeds give one short name to different count fields")
    modes = {mode: parts for feed in feeds for mode, parts in feed.modes.items()}

    def get_ridership(mode: str) -> Column:
        feeds_with_mode = [feed for feed in feeds if mode in feed.modes]
        return _value_by_feed(feeds_with_mode, lambda feed: policy(feed).riders[mode])

    fault = _value_by_feed(feeds, lambda feed: policy(feed).fault)
    rules = CleaningRules(
        fault, {mode: get_ridership(mode) for mode in modes}, identity=[]
    )
    unified_feed = Feed(
        "stacked", page_format="", counts=counts, modes=modes, extras=("feed",)
    )
    return unified_feed, lambda _: rules


def _value_by_feed(
    feeds: Collection[Feed], value_fn: Callable[[Feed], Column]
) -> Column:
    """Return a column that evaluates to `value_fn(feed)` for each row's source feed."""
    return coalesce(*[when(col("feed") == feed.name, value_fn(feed)) for feed in feeds])


def _prune_to_batch_site_days(
    incoming_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the stored rows a small batch could duplicate, using a broadcast join to avoid a shuffle."""
    min_date, max_date = incoming_df.select(F.min("date"), F.max("date")).first()
    key_hash = xxhash64(*_SITE_DAY_KEY)
    batch_keys = broadcast(incoming_df.select(key_hash.alias("site_day")).distinct())
    in_range_df = stored_df.filter(col("date").between(min_date, max_date))
    return in_range_df.join(batch_keys, key_hash == col("site_day"), "left_semi")


def latest_figures_table(feed: Feed) -> KeyedTable:
    """Define the table of the latest figures (by `seq`) and row count (`sendings`) per site and day."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*_SITE_DAY_KEY).agg(
            F.max("seq").alias("seq"),
            *[max_by(mode, "seq").alias(mode) for mode in feed.modes],
            F.sum("sendings").alias("sendings"),
        )

    mode_columns_ddl = ", ".join(f"{mode} double" for mode in feed.modes)
    schema = (
        f"site_id bigint, date date, seq bigint, {mode_columns_ddl}, sendings bigint"
    )
    return KeyedTable(
        Table(f"latest_{feed.name}", schema), merge, rewrite_at_share=0.25
    )


def start_latest_figures_stream(
    raw_df: DataFrame,
    feed: Feed,
    output_dir: str,
    years: YearSpan = REPORTING_YEARS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert valid rows into the feed's `latest_figures_table`. Rows may arrive out of order.

    The output table serves as the job's state. Spark's state store would hold a full second copy.
    """
    table = latest_figures_table(feed)
    accepted_df = get_accepted_rows(raw_df, feed, strict, years).withColumn(
        "sendings", lit(1)
    )
    writer = accepted_df.writeStream.foreachBatch(
        exactly_once(
            output_dir,
            lambda batch_df, draft: table.upsert(draft, table.merge(batch_df)),
        )
    )
    return start(
        raw_df.sparkSession, writer, f"{output_dir}/checkpoint", trigger_interval
    )
