"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from ridetally.catalog import discover_queries
from ridetally.feeds.cleaning import lenient, get_rejected_rows, strict
from ridetally.feeds.definitions import read_raw
from tests.support import get_query_plan

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, awkward_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield lambda name: get_query_plan(QUERIES[name](spark, awkward_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("yearly_totals", "In(year"),
        ("select_slice", "In(transport_type"),
        ("date_range_slice", "GreaterThanOrEqual(date,2021-11-15)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert any(
        pushed in filters for filters in re.findall(r"PushedFilters: (.*)", plan(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_trend",
        "rolling_average_trend",
        "unusual_days",
        "missing_day_gaps",
        "iterative_outlier_trim",
        "forecast_daily_ridership",
    ],
)
def test_query_uses_one_scan_and_one_shuffle(plan, name):
    plan_text = plan(name)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "name", ["transform_lenient", "cleaning_funnel", "feed_revisions"]
)
def test_raw_rows_are_parsed_once_without_window_functions(plan, name):
    plan_text = plan(name)
    assert plan_text.count("T00:00:00") == plan_text.count("FileScan")
    assert (
        "Window" not in plan_text
        and "SortAggregate" not in plan_text
        and "notes" not in plan_text
    )


@pytest.mark.parametrize(
    ("policy", "parses_counts"), [(lenient, False), (strict, True)]
)
def test_get_rejected_rows_parses_counts_only_if_policy_requires(
    spark, awkward_dir, policy, parses_counts
):
    for feed, raw_df in read_raw(spark, awkward_dir).items():
        assert (
            "as double" in get_query_plan(get_rejected_rows(raw_df, feed, policy))
        ) == parses_counts


def test_busiest_sites_uses_partial_window_group_limit(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("busiest_sites"))
