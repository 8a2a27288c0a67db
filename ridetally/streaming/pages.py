"""Streaming jobs on fetched pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    to_date,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from ridetally.feeds.definitions import Feed, PerFeed, union_feeds
from ridetally.feeds.extract import parse_pages
from ridetally.functions.numbers import percent
from ridetally.runtime import cached, run_concurrently
from ridetally.schemas import PAGE_SCHEMA
from ridetally.sources.pages import (
    filter_bad_pages,
    deduplicate_pages,
    explode_page_records,
    select_records_or_body,
    succeeded,
)
from ridetally.sources.releases import Draft, Table
from ridetally.streaming.runs import start
from ridetally.streaming.sinks import exactly_once
from ridetally.streaming.state import deduplicate_stream

PAGE_LEDGER = Table(
    "page_ledger", "page_id bigint, site_id bigint, status string, records bigint"
)
BAD_PAGES = Table("quarantine", f"{PAGE_SCHEMA}, reason string")
FEED_HEALTH = Table(
    "feed_health",
    "feed string, fetch_day date, responses bigint, failures bigint, timeouts bigint, "
    "failure_pct double",
)


def raw_records_table(feed: Feed) -> Table:
    """Return the table to which `start_extract_stream` appends a feed's records."""
    return Table(feed.raw_table, feed.record_schema)


def start_extract_stream(
    pages: DataFrame, feed: Feed, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each new page's records, quarantine bad pages, and track every page in a ledger.

    Pages already in the ledger are dropped before parsing. Page ids increase over time, so
    filtering on the batch's id range skips most of the ledger's files.
    """

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        id_range = batch_df.select(F.min("page_id"), F.max("page_id")).first()
        processed_pages = draft.read(PAGE_LEDGER).filter(
            col("page_id").between(*id_range)
        )
        new_pages = deduplicate_pages(batch_df, processed_pages)
        with cached(select_records_or_body(parse_pages(new_pages, feed))) as parsed:
            status = coalesce("problem", lit("ok"))
            record_count = zeroifnull(array_size("records"))
            ledger = parsed.withColumns({"status": status, "records": record_count})
            run_concurrently(
                draft.spark,
                lambda: draft.append(
                    raw_records_table(feed), explode_page_records(parsed)
                ),
                lambda: draft.append(BAD_PAGES, filter_bad_pages(parsed)),
                lambda: draft.append(PAGE_LEDGER, ledger),
            )

    writer = pages.writeStream.foreachBatch(exactly_once(output_dir, write_batch))
    return start(pages.sparkSession, writer, f"{output_dir}/checkpoint", every)


def start_feed_health_stream(
    pages: PerFeed, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each feed's daily counts of responses, failures and timeouts.

    Duplicate responses are counted once. Response bodies are not read.
    """
    count_cols = ["responses", "failures", "timeouts"]

    def select_counts(responses: DataFrame, _: Feed) -> DataFrame:
        return responses.select(
            "page_id",
            to_date("fetched_at").alias("fetch_day"),
            lit(1).alias("responses"),
            (~succeeded()).cast("int").alias("failures"),
            isnull("http_status").cast("int").alias("timeouts"),
        )

    def write_batch(new_responses: DataFrame, draft: Draft) -> None:
        # With one row per feed and day, the table is small enough to rewrite on every batch.
        daily = (
            draft.read(FEED_HEALTH)
            .unionByName(new_responses, allowMissingColumns=True)
            .groupBy("feed", "fetch_day")
            .agg(*[F.sum(name).alias(name) for name in count_cols])
        )
        draft.clear(FEED_HEALTH)
        draft.append(
            FEED_HEALTH,
            daily.withColumn("failure_pct", percent("failures", "responses")),
        )

    responses = deduplicate_stream(union_feeds(pages, select_counts))
    writer = responses.writeStream.outputMode("update")
    writer = writer.foreachBatch(exactly_once(output_dir, write_batch))
    return start(responses.sparkSession, writer, f"{output_dir}/checkpoint", every)
