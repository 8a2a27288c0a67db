"""Tests for dashboard metrics using hand-computed cases and non-default arguments."""

import pytest

from ridetally.dashboard import selection, variability
from ridetally.dashboard.kpis import headline, compute_kpis_per_selection
from ridetally.dashboard.publish import (
    build_chart_panels,
    build_fact_panels,
    extract_panel_points,
    publish,
    read_panels,
)
from ridetally.schemas import FACT_SCHEMA, MODE_SCHEMA
from ridetally.sources.tables import read_facts, read_modes
from tests.support import day, frame, collect_sorted_rows


def make_facts_df(*rows):
    return frame(
        FACT_SCHEMA, [(n, n, *row, int(row[0][:4])) for n, row in enumerate(rows)]
    )


@pytest.fixture
def facts():
    return make_facts_df(
        ("2021-03-01", 2000, "subway"),
        ("2021-03-01", 2000, "ferry"),
        ("2024-12-31", 2000, "bus"),
        ("2024-12-31", 1900, "subway"),
        ("2024-12-31", 1900, "ferry"),
    )


@pytest.fixture
def modes():
    return frame(MODE_SCHEMA, [(1, "subway"), (2, "bus"), (3, "ferry")])


def test_breaks_ties_by_earliest_date_then_mode_name(facts):
    kpis = headline(facts).first()
    assert (kpis.peak_date, kpis.peak_mode) == (day("2021-03-01"), "ferry")
    assert (kpis.peak_label, kpis.top_mode_label) == ("Mar 01, 2021", "Ferry")
    assert (kpis.total_riders, kpis.avg_daily_riders) == (9800, 4900)


def test_empty_selection_shows_placeholders(facts):
    assert collect_sorted_rows(headline(selection.select(facts, years=[]))) == [
        (0, 0, None, None, None, None, "0.00B", "0.00M", "\N{EM DASH}", "N/a")
    ]


@pytest.mark.parametrize(
    ("largest", "whisker", "outliers"), [(12.5, 12.5, []), (100, 7, [(100, "high")])]
)
def test_value_on_iqr_fence_is_not_an_outlier(largest, whisker, outliers):
    facts_df = make_facts_df(
        *[("2021-03-01", value, "bus") for value in [*range(1, 8), largest, None]]
    )
    expected = ("bus", 8, 2.5, 4.5, 6.5, 1, whisker, len(outliers))
    assert collect_sorted_rows(variability.compute_box_stats(facts_df)) == [expected]
    assert (
        collect_sorted_rows(variability.outliers(facts_df), "ridership", "side")
        == outliers
    )


@pytest.mark.parametrize(
    ("pattern", "hits"), [("", 5), ("^S", 2), ("s$", 1), ("tram", 0)]
)
def test_search_uses_case_insensitive_regex(facts, pattern, hits):
    assert selection.search(facts, pattern).count() == hits


@pytest.mark.parametrize(
    ("chosen", "label"),
    [
        (["bus", "ferry", "subway"], "All Modes Combined"),
        (["subway", "bus"], "Subway, Bus"),
        ([], ""),
    ],
)
def test_selection_labels(facts, modes, chosen, label):
    assert facts.select(selection.selection_label(chosen, modes)).first()[0] == label


def test_republishing_replaces_all_panels(facts, modes, output_dir):
    publish(build_chart_panels(facts, modes) | build_fact_panels(facts), output_dir)
    points_df = extract_panel_points(
        publish(build_chart_panels(facts, modes, [2024], ["bus"]), output_dir)
    )
    assert "table" not in read_panels(facts.sparkSession, output_dir)
    assert collect_sorted_rows(points_df.filter("value <> 2000")) == [
        ("share", "bus", "percent", 100)
    ]
    assert set(collect_sorted_rows(points_df, "series")) == {
        ("all",),
        ("2024",),
        ("bus",),
    }


def test_failed_publish_preserves_previous_panels(spark, facts, output_dir):
    publish(build_fact_panels(facts, [2021], ["subway", "ferry"], "B"), output_dir)
    failing_df = facts.selectExpr("string(raise_error('disk full')) AS side")
    with pytest.raises(Exception, match="disk full"):
        publish({"table": facts, "outliers": failing_df}, output_dir)
    published_df = read_panels(spark, output_dir)["table"]
    assert collect_sorted_rows(published_df, "row_no", "transport_type", "caption") == [
        (1, "subway", "1 rows shown")
    ]


def test_panel_totals_are_consistent_after_repartitioning(
    spark, sample_dir, output_dir
):
    facts_df = read_facts(spark, sample_dir).repartition(11)
    points_df = extract_panel_points(
        publish(build_chart_panels(facts_df, read_modes(spark, sample_dir)), output_dir)
    )
    total = pytest.approx(
        float(facts_df.groupBy().sum("ridership").first()[0]), rel=1e-12
    )
    panel_totals = dict(collect_sorted_rows(points_df.groupBy("panel").sum("value")))
    assert (panel_totals["trend"], panel_totals["heatmap"], panel_totals["share"]) == (
        total,
        total,
        pytest.approx(100),
    )
    assert collect_sorted_rows(points_df.filter("label = 'total_riders'"), "value") == [
        (total,)
    ]


def test_rejects_too_many_filter_combinations(facts):
    with pytest.raises(ValueError):
        compute_kpis_per_selection(facts, range(1990, 2025), ["bus"])
