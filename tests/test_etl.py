"""End-to-end tests for the batch job, refresh and CLI, from raw pages to published metrics."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ridetally.cli import main
from ridetally.dashboard.kpis import headline
from ridetally.dashboard.publish import read_panels
from ridetally.dashboard.queries import headline_kpis, yearly_by_mode
from ridetally.feeds.cleaning import lenient, get_rejected_rows, strict
from ridetally.feeds.definitions import read_pages
from ridetally.feeds.extract import (
    FeedUnavailableError,
    extract_feeds,
    quarantine,
    read_extracted,
)
from ridetally.feeds.transform import CLEAN_FOLDER
from ridetally.plans.etl import as_batch, refresh, run_etl
from ridetally.plans.serving import load_and_publish
from ridetally.warehouse.tables import FACTS, SUMMARY
from tests.golden_feeds import write_pages
from tests.support import assert_same_rows, day, frame, collect_sorted_rows


def get_headline_metrics(warehouse):
    columns = ["total_riders", "avg_daily_riders", "peak_date", "top_mode"]
    return tuple(headline(warehouse.read(FACTS)).select(*columns).first())


def test_batch_job_loads_all_tables_and_skips_unchanged_data(
    spark, tmp_path, output_dir
):
    first_run = run_etl(spark, write_pages(tmp_path), output_dir)
    assert (first_run.load.decision, first_run.load.row_count) == ("full", 13)
    assert first_run.row_counts == {
        "transport_types": 3,
        "daily_ridership": 10,
        "yearly_ridership": 8,
    }
    assert get_headline_metrics(first_run.warehouse) == (
        8200,
        2050,
        day("2021-03-01"),
        "subway",
    )
    for pages_table in ("subway_bus_pages", "ferry_pages"):
        quarantined_df = spark.read.parquet(f"{output_dir}/quarantine/{pages_table}")
        assert collect_sorted_rows(quarantined_df, "page_id", "reason") == [
            (0, "failed"),
            (1, "malformed"),
        ]
    assert headline_kpis(spark, output_dir).first().total_riders == 8200
    assert yearly_by_mode(spark, first_run.warehouse.root).count() == 8

    second_run = run_etl(spark, str(tmp_path), output_dir)
    assert (second_run.load.decision, second_run.row_counts) == (
        "skip",
        first_run.row_counts,
    )


def test_batch_job_loads_from_cache_without_rereading_clean_csv(
    spark, tmp_path, output_dir, monkeypatch
):
    captured_batches = []

    def capture_batch(clean_df, source):
        captured_batches.append((clean_df, clean_df.storageLevel))
        return as_batch(clean_df, source)

    monkeypatch.setattr("ridetally.plans.etl.as_batch", capture_batch)
    result = run_etl(spark, write_pages(tmp_path), output_dir)

    ((clean_df, storage_level_during_load),) = captured_batches
    assert not any(CLEAN_FOLDER in file for file in clean_df.select("*").inputFiles())
    assert storage_level_during_load.useDisk and not clean_df.storageLevel.useDisk
    written_df = spark.read.csv(f"{output_dir}/{CLEAN_FOLDER}", header=True)
    assert written_df.count() == result.load.row_count == 13


@pytest.mark.parametrize("policy", [strict, lenient])
def test_rejected_rows_are_computed_without_rescanning_raw_files(
    spark, data_dir, warehouse, output_dir, monkeypatch, policy
):
    plans = {}

    def capture_plan(df, base_dir, source):
        plans[source] = df._jdf.queryExecution().executedPlan().toString()
        quarantine(df, base_dir, source)

    monkeypatch.setattr("ridetally.feeds.transform.quarantine", capture_plan)
    if policy is strict:
        run_etl(spark, data_dir, output_dir, allow_feed_down=True)
    else:
        refresh_options = {"allow_empty": True, "allow_feed_down": True}
        refresh(warehouse, data_dir, output_dir, **refresh_options).require_success()

    for feed, raw_df in read_extracted(spark, output_dir).items():
        plan = plans[feed.raw_table]
        assert "InMemoryTableScan" in plan and "FileScan csv" not in plan
        quarantined_df = spark.read.parquet(f"{output_dir}/quarantine/{feed.raw_table}")
        assert_same_rows(
            quarantined_df.toArrow(), get_rejected_rows(raw_df, feed, policy).toArrow()
        )


def test_only_one_write_parses_the_pages(spark, tmp_path, output_dir, monkeypatch):
    raw_table_written = []

    def record_raw_table_status(df, base_dir, source):
        raw_table = f"raw_{source.removesuffix('_pages')}"
        raw_table_written.append(Path(base_dir, raw_table, "_SUCCESS").exists())

    monkeypatch.setattr("ridetally.feeds.extract.quarantine", record_raw_table_status)
    extract_feeds(read_pages(spark, write_pages(tmp_path)), output_dir)
    assert raw_table_written == [True, True]


def test_failed_stage_stops_downstream_stages(spark, tmp_path, output_dir):
    with pytest.raises(AnalysisException):
        run_etl(spark, str(tmp_path), output_dir)
    assert not Path(output_dir).exists()


def test_feed_without_valid_pages_leaves_tables_and_panels_unchanged(
    spark, tmp_path, output_dir
):
    pages_dir = write_pages(tmp_path)
    ferry_path = tmp_path / "ferry_pages.parquet"
    warehouse = run_etl(spark, pages_dir, output_dir).warehouse
    snapshot_before = warehouse.snapshot()
    pq.write_table(pq.read_table(ferry_path).slice(0, 2), ferry_path)
    assert main(["refresh", pages_dir, output_dir, warehouse.root]) == 1
    with pytest.raises(FeedUnavailableError, match="ferry"):
        main(["etl", pages_dir, output_dir])
    with pytest.raises(RuntimeError, match="ferry"):
        load_and_publish(
            pages_dir, output_dir, warehouse, f"{tmp_path}/panels", on_demand=True
        )
    assert (
        warehouse.snapshot() == snapshot_before
        and read_panels(spark, f"{tmp_path}/panels") == {}
    )


def test_refresh_replaces_facts_atomically(warehouse, tmp_path, output_dir):
    result = refresh(warehouse, write_pages(tmp_path), output_dir)
    assert (result.succeeded, result.rows_fetched) == (True, 14)
    assert get_headline_metrics(warehouse) == (
        8215,
        pytest.approx(8215 / 6),
        day("2021-03-01"),
        "subway",
    )
    snapshot_before = warehouse.snapshot()

    def fail_on_summary_write(table):
        if table == SUMMARY:
            raise OSError("disk full")

    failures = {
        "read the feeds": refresh(warehouse, f"{tmp_path}/nowhere", output_dir),
        "disk full": refresh(
            replace(warehouse, on_write=fail_on_summary_write),
            str(tmp_path),
            output_dir,
        ),
        "would empty": refresh(warehouse, write_pages(tmp_path, [], []), output_dir),
    }
    for expected_message, failure in failures.items():
        assert not failure.succeeded and expected_message in failure.message
    assert warehouse.snapshot() == snapshot_before


def test_cli_runs_queries_and_reports_failure(awkward_dir, output_dir, capsys):
    assert main(["query", "mode_share", awkward_dir]) == 0
    assert "share_pct" in capsys.readouterr().out
    assert (
        main(
            ["refresh", f"{output_dir}/nowhere", output_dir, f"{output_dir}/warehouse"]
        )
        == 1
    )


def test_missing_warehouse_does_not_publish_empty_panels(tmp_path, output_dir):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        main(["publish", f"{tmp_path}/nowhere", output_dir])
    assert not Path(output_dir).exists()
