"""Test that streaming jobs produce the same tables regardless of arrival order or restarts."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import rand

from ridetally.feeds.cleaning import lenient, get_rejected_rows
from ridetally.feeds.definitions import (
    FERRY,
    SUBWAY_BUS,
    read_pages,
    read_raw,
    union_feeds,
)
from ridetally.feeds.duckdb_sql import EXTRACT_SUBWAY_BUS_FEED
from ridetally.schemas import FACT_COLUMNS, LINE_SCHEMA
from ridetally.sources.releases import Draft, latest_release
from ridetally.sources.tables import read_facts, read_table
from ridetally.sources.upkeep import compact
from ridetally.streaming import duckdb_sql, facts, feeds, pages
from ridetally.streaming.backfill import backfill
from ridetally.streaming.runs import read_file_stream, start
from ridetally.streaming.sinks import exactly_once
from ridetally.warehouse.duckdb_sql import LOAD_FIRST_RUN_WITHOUT_IDS
from ridetally.warehouse.tables import FACTS, MODES, QUARANTINE, SUMMARY
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    frame,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def crashing_run(spark, monkeypatch, output_dir):
    """Backfill in three batches, failing the second once before and once after it publishes."""
    original_publish = Draft.publish
    crash_points = [None, "before", "after"]

    def flaky_publish(draft, **state):
        crash_point = crash_points.pop(0) if crash_points else None
        if crash_point != "before":
            original_publish(draft, **state)
        if crash_point:
            raise OSError("power cut")

    def run(start_job, tables, order=None):
        def restart_until_done(*streams):
            while True:
                query = start_job(*streams)
                try:
                    query.awaitTermination()
                    return query
                except StreamingQueryException as error:
                    assert "power cut" in str(error)

        if order is None:
            tables = [table.withColumn("arrival", rand(3)) for table in tables]
        backfill(restart_until_done, tables, order or "arrival", deliveries=3)
        assert not crash_points
        return latest_release(spark, output_dir)

    monkeypatch.setattr(Draft, "publish", flaky_publish)
    return run


@pytest.fixture
def assert_sql(awkward_dir):
    return lambda df, sql: assert_same_rows(df.toArrow(), run_sql(sql, awkward_dir))


def test_extract_stream_is_exactly_once(
    spark, awkward_dir, output_dir, crashing_run, assert_sql
):
    release = crashing_run(
        lambda stream: pages.start_extract_stream(stream, SUBWAY_BUS, output_dir),
        [read_table(spark, awkward_dir, SUBWAY_BUS.pages_table)],
    )
    ledger_df = release.read(pages.PAGE_LEDGER)
    assert_sql(ledger_df, duckdb_sql.STREAM_EXTRACT_PAGES)
    assert_sql(
        release.read(pages.raw_records_table(SUBWAY_BUS)), EXTRACT_SUBWAY_BUS_FEED
    )
    bad_pages = collect_sorted_rows(
        ledger_df.filter("status <> 'ok'"), "page_id", "status"
    )
    assert (
        collect_sorted_rows(release.read(pages.BAD_PAGES), "page_id", "reason")
        == bad_pages
    )


def test_feed_health_is_exactly_once(
    spark, awkward_dir, output_dir, crashing_run, assert_sql
):
    pages_by_feed = read_pages(spark, awkward_dir)
    release = crashing_run(
        lambda *streams: pages.start_feed_health_stream(
            dict(zip(pages_by_feed, streams)), output_dir
        ),
        list(pages_by_feed.values()),
    )
    assert_sql(release.read(pages.FEED_HEALTH), duckdb_sql.STREAM_FEED_HEALTH)


def test_clean_stream_removes_duplicates(
    spark, awkward_dir, output_dir, crashing_run, assert_sql
):
    raw_feeds = read_raw(spark, awkward_dir)
    release = crashing_run(
        lambda *streams: feeds.start_clean_stream(
            dict(zip(raw_feeds, streams)), output_dir
        ),
        list(raw_feeds.values()),
    )
    assert_sql(release.read(feeds.CLEAN_VALUES), duckdb_sql.STREAM_CLEAN_FEEDS)
    rejected_df = union_feeds(
        raw_feeds, lambda df, feed: get_rejected_rows(df, feed, lenient)
    )
    columns = ["feed", "seq", "reason"]
    assert collect_sorted_rows(
        release.read(feeds.REJECTED_ROWS), *columns
    ) == collect_sorted_rows(rejected_df, *columns)


def test_small_late_batches_are_deduplicated_against_the_table_without_a_state_store(
    spark, tmp_path, output_dir
):
    fields = ", ".join(f"{name} string" for name in SUBWAY_BUS.required_fields)
    schema = f"seq bigint, site_id bigint, {fields}"
    # All rows, including the invalid values, are synthetic.
    initial_rows = [(site, site, "2021-03-01", "10", "junk") for site in range(50)]
    resent_rows = [
        (50, 1, "03/01/2021", "10.0", "NA"),
        (51, 2, "2021-03-01", "11", "junk"),
    ]
    for batch in (initial_rows, resent_rows, [(52, 1, "someday", "1", "2")]):
        frame(schema, batch).write.parquet(f"{tmp_path}/landing", "append")
        stream = read_file_stream(spark, f"{tmp_path}/landing", schema)
        query = feeds.start_clean_stream({SUBWAY_BUS: stream}, output_dir)
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []

    release = latest_release(spark, output_dir)
    counts_df = (
        release.read(feeds.CLEAN_VALUES).groupBy("transport_type", "ridership").count()
    )
    assert collect_sorted_rows(counts_df) == [
        ("bus", None, 50),
        ("subway", 10, 50),
        ("subway", 11, 1),
    ]
    assert collect_sorted_rows(release.read(feeds.REJECTED_ROWS), "seq", "reason") == [
        (52, "bad_date")
    ]


def write_deliveries(spark, landing_dir, rows):
    """Append the same rows to each feed's landing directory and return a file stream per feed."""
    streams = {}
    for feed in (SUBWAY_BUS, FERRY):
        fields = ", ".join(f"{name} string" for name in feed.required_fields)
        schema = f"seq bigint, site_id bigint, {fields}"
        frame(schema, rows).write.parquet(f"{landing_dir}/{feed.name}", "append")
        streams[feed] = read_file_stream(spark, f"{landing_dir}/{feed.name}", schema)
    return streams


def test_micro_batch_is_read_once_per_output_table(spark, tmp_path, output_dir):
    for first_seq in (0, 10):
        rows = [
            (n, n, "2021-03-01", "1", "2") for n in range(first_seq, first_seq + 10)
        ]
        query = feeds.start_clean_stream(
            write_deliveries(spark, tmp_path, rows), output_dir
        )
        query.awaitTermination()
        assert [source.numInputRows for source in query.lastProgress.sources] == [
            20,
            20,
        ]


def test_malformed_rows_in_one_batch_are_validated_per_feed(
    spark, tmp_path, output_dir
):
    # All rows, including the invalid values, are synthetic.
    malformed_rows = [
        (1, None, "2021-03-01", "x", "2"),
        (2, 7, "2021-03-01", None, "3"),
        (3, 7, None, "4", ""),
    ]
    for rows in ([], malformed_rows * 2, [], malformed_rows[:1]):
        feeds.start_clean_stream(
            write_deliveries(spark, tmp_path, rows), output_dir
        ).awaitTermination()

    release = latest_release(spark, output_dir)
    clean_rows = collect_sorted_rows(
        release.read(feeds.CLEAN_VALUES), "site_id", "transport_type", "ridership"
    )
    assert clean_rows == [
        (None, "bus", 2),
        (None, "ferry", 2),
        (None, "subway", None),
        (7, "ferry", 3),
    ]

    def make_rejected_pair(feed, row, reason):
        fields = zip(["site_id", *feed.required_fields], row[1:])
        payload = {name: value for name, value in fields if value is not None}
        return [
            (feed.name, row[0], reason, json.dumps(payload, separators=(",", ":")))
        ] * 2

    assert collect_sorted_rows(release.read(feeds.REJECTED_ROWS)) == [
        *make_rejected_pair(FERRY, malformed_rows[2], "bad_date"),
        *make_rejected_pair(SUBWAY_BUS, malformed_rows[1], "missing_value"),
        *make_rejected_pair(SUBWAY_BUS, malformed_rows[2], "bad_date"),
    ]


def test_latest_figures_ignore_stale_rows(
    spark, awkward_dir, output_dir, crashing_run, assert_sql
):
    release = crashing_run(
        lambda stream: feeds.start_latest_figures_stream(
            stream, SUBWAY_BUS, output_dir
        ),
        [read_table(spark, awkward_dir, SUBWAY_BUS.raw_table)],
    )
    latest_df = feeds.latest_figures_table(SUBWAY_BUS).read(release)
    assert_sql(latest_df, duckdb_sql.STREAM_LATEST_FIGURES)


def test_yearly_totals_are_exactly_once(
    spark, awkward_dir, output_dir, crashing_run, assert_sql
):
    release = crashing_run(
        lambda stream: facts.start_yearly_totals_stream(stream, output_dir),
        [read_facts(spark, awkward_dir)],
    )
    assert_sql(facts.YEARLY_TOTALS.read(release), duckdb_sql.STREAM_YEARLY_TOTALS)


def test_peaks_persist_across_restarts(
    spark, awkward_dir, output_dir, crashing_run, assert_sql
):
    release = crashing_run(
        lambda stream: facts.start_record_days_stream(stream, output_dir),
        [read_facts(spark, awkward_dir)],
        order="id",
    )
    assert_sql(release.read(facts.RECORD_DAYS), duckdb_sql.STREAM_RECORD_DAYS)


def test_load_stream_matches_batch_load_and_is_idempotent(
    spark, awkward_dir, output_dir, warehouse, crashing_run, assert_sql
):
    lines_df = read_table(spark, awkward_dir, "load_batch")
    crashing_run(
        lambda stream: facts.start_load_stream(
            stream, warehouse, f"{output_dir}/first"
        ),
        [lines_df],
        order="line_no",
    )
    assert_sql(warehouse.read(FACTS).select(*FACT_COLUMNS), LOAD_FIRST_RUN_WITHOUT_IDS)

    def snapshot_tables():
        return [
            str(collect_sorted_rows(warehouse.read(t)))
            for t in (MODES, FACTS, SUMMARY, QUARANTINE)
        ]

    before_replay = snapshot_tables()
    lines_df.write.parquet(f"{output_dir}/replayed")
    replay_stream = read_file_stream(spark, f"{output_dir}/replayed", LINE_SCHEMA)
    facts.start_load_stream(
        replay_stream, warehouse, f"{output_dir}/second"
    ).awaitTermination()
    assert snapshot_tables() == before_replay


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_older_file_takes_precedence_regardless_of_name_and_line_number(
    spark, tmp_path, output_dir, warehouse, files_per_batch
):
    (landing_dir := tmp_path / "landing").mkdir()
    for mtime, file_name, line_no, ridership in [
        (1000, "b", 2, 10),
        (2000, "a", 1, 99),
    ]:
        line = (line_no, 1, "2021-03-01", ridership, "bus", 2021)
        pq.write_table(make_arrow_table(LINE_SCHEMA, [line]), landing_dir / file_name)
        os.utime(landing_dir / file_name, (mtime, mtime))
    stream = read_file_stream(spark, str(landing_dir), LINE_SCHEMA, files_per_batch)
    facts.start_load_stream(stream, warehouse, output_dir).awaitTermination()
    assert collect_sorted_rows(warehouse.read(FACTS), "ridership") == [(10,)]


def test_small_batch_does_not_rewrite_existing_totals(
    spark, awkward_dir, tmp_path, output_dir
):
    facts_df = read_facts(spark, awkward_dir)
    folder_history = []
    for batch_df in (facts_df.filter("id > 1"), facts_df.filter("id = 1")):
        batch_df.write.parquet(f"{tmp_path}/landing", "append")
        stream = read_file_stream(spark, f"{tmp_path}/landing", facts_df.schema)
        facts.start_yearly_totals_stream(stream, output_dir).awaitTermination()
        folder_history.append(
            latest_release(spark, output_dir).folders["yearly_totals"]
        )
    assert folder_history[1][:-1] == folder_history[0]


def test_small_upserts_are_appended_until_the_rewrite_threshold(spark, output_dir):
    draft = latest_release(spark, output_dir).draft()
    folder_counts = []
    for peak, sites in enumerate([range(8), [1], [2], [1, 8]]):
        updates_df = frame(
            facts.PEAKS.table.schema, [(site, "bus", peak) for site in sites]
        )
        facts.PEAKS.upsert(draft, updates_df)
        folder_counts.append(len(draft.folders["peaks"]))
    assert folder_counts == [1, 2, 3, 1]
    assert [peak for *_, peak in collect_sorted_rows(facts.PEAKS.read(draft))] == [
        0,
        3,
        2,
        0,
        0,
        0,
        0,
        0,
        3,
    ]


def test_compaction_keeps_the_latest_row_per_key(spark, output_dir):
    draft = latest_release(spark, output_dir).draft()
    for peak in (1, 2):
        facts.PEAKS.upsert(draft, frame(facts.PEAKS.table.schema, [(7, "bus", peak)]))
    compacted = compact(draft.publish())
    assert len(compacted.folders["peaks"]) == 1
    assert collect_sorted_rows(facts.PEAKS.read(compacted)) == [(7, "bus", 2)]


def test_sink_rejects_writes_from_a_different_checkpoint(spark, tmp_path, output_dir):
    spark.range(1).write.parquet(f"{tmp_path}/landing")
    stream = read_file_stream(spark, f"{tmp_path}/landing", "id bigint")
    writer = stream.writeStream.foreachBatch(
        exactly_once(output_dir, lambda batch_df, draft: None)
    )
    start(spark, writer, f"{tmp_path}/checkpoint", every=None).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start(
            spark, writer, f"{tmp_path}/new-checkpoint", every=None
        ).awaitTermination()
