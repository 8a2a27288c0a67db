"""Test that the partition count scales with table size, keeping rows per task bounded."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ridetally.audits.feeds import compute_lateness
from ridetally.feeds.definitions import FERRY
from ridetally.models.forecast import backtest, forecast_ahead
from ridetally.models.level_shifts import segment_by_level
from tests.support import get_query_plan, collect_sorted_rows

SITES, DAYS, SITES_PER_TASK = 400, 90, 10


@pytest.fixture(autouse=True)
def few_rows_per_task(spark):
    spark.conf.set("spark.ridetally.rowsPerTask", SITES_PER_TASK * DAYS)
    yield
    spark.conf.unset("spark.ridetally.rowsPerTask")


@pytest.fixture
def facts(spark, output_dir):
    """Return one synthetic time series per site, with daily ridership equal to the site ID."""
    spark.range(SITES * DAYS).selectExpr(
        "id",
        f"id % {SITES} AS site_id",
        "'bus' AS transport_type",
        f"date_add(DATE '2024-01-01', int(id / {SITES})) AS date",
        f"CAST(id % {SITES} AS decimal(12,2)) AS ridership",
    ).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def assert_few_sites_per_task(df: DataFrame) -> None:
    site_partitions_df = df.select(
        "site_id", spark_partition_id().alias("task")
    ).distinct()
    assert (
        site_partitions_df.groupBy("task").count().agg(F.max("count")).first()[0]
        <= 2.5 * SITES_PER_TASK
    )


def test_backtest_limits_series_per_partition(facts):
    result_df = backtest(facts)
    assert_few_sites_per_task(result_df)
    assert collect_sorted_rows(result_df, "site_id", "forecast") == sorted(
        [(n, n) for n in range(SITES)] * 28
    )


def test_forecast_limits_series_per_partition(facts):
    result_df = forecast_ahead(facts)
    assert_few_sites_per_task(result_df)
    assert collect_sorted_rows(result_df, "site_id", "forecast") == sorted(
        [(n, n) for n in range(SITES)] * 28
    )


def test_level_shifts_limit_series_per_python_worker(facts):
    result_df = segment_by_level(facts)
    assert_few_sites_per_task(result_df)
    segments_df = result_df.groupBy("site_id", "segment_no", "level").count()
    assert collect_sorted_rows(segments_df) == [(n, 1, n, DAYS) for n in range(SITES)]


def test_lateness_scales_window_and_join_partitions_with_row_count(facts):
    newest_first_df = facts.selectExpr(
        "-id AS seq",
        "site_id",
        "string(date)",
        "TIMESTAMP_NTZ '2024-03-31 08:00' AS received_at",
    )
    result_df = compute_lateness({FERRY: newest_first_df})
    shuffles = re.findall(
        r"hashpartitioning\(.*, (\d+)\).*\n(.*)", get_query_plan(result_df)
    )
    unaggregated_partition_counts = {
        int(count) for count, child in shuffles if "partial_count" not in child
    }
    assert unaggregated_partition_counts == {SITES // SITES_PER_TASK}
    assert collect_sorted_rows(result_df) == [
        ("ferry", n, 90, 89, 45.5, 90, 89) for n in range(SITES)
    ]
