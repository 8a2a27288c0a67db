"""Compare queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from ridetally.audits import duckdb_sql as audits_sql
from ridetally.audits import queries as audits
from ridetally.catalog import discover_queries
from ridetally.dashboard import duckdb_sql as dashboard_sql
from ridetally.dashboard import queries as dashboard
from ridetally.warehouse import duckdb_sql as warehouse_sql
from ridetally.warehouse import queries as warehouse
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def get_reference_sql(query) -> str | None:
    module = import_module(query.__module__.replace(".queries", ".duckdb_sql"))
    return getattr(module, query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


def run_and_compare_with_sql(spark, query, sql, data_dir):
    """Assert that the query matches the SQL on the SQL's output columns and return the full result."""
    result = query(spark, data_dir).toArrow()
    expected = run_sql(sql, data_dir)
    assert_same_rows(result.select(expected.schema.names), expected)
    return result


def assert_ids_stable_and_increasing(
    rows_after: list[tuple], rows_before: list[tuple]
) -> None:
    """Assert that existing IDs (first column) are preserved and new IDs are unique and above the previous max."""
    assert set(rows_before) <= set(rows_after)
    assert len({row[0] for row in rows_after}) == len(rows_after)
    max_existing_id = max((row[0] for row in rows_before), default=0)
    assert all(row[0] > max_existing_id for row in set(rows_after) - set(rows_before))


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Run the selected queries concurrently, since each spends most of its time waiting on small tables."""
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]

    def run_query(name):
        return QUERIES_WITH_SQL[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_equals_its_sql(runs, data_dir, name):
    assert_same_rows(
        runs[name].result(),
        run_sql(get_reference_sql(QUERIES_WITH_SQL[name]), data_dir),
    )


def test_initial_load_assigns_unique_positive_ids(spark, data_dir):
    sql = warehouse_sql.LOAD_FIRST_RUN_WITHOUT_IDS
    result = run_and_compare_with_sql(spark, warehouse.load_first_run, sql, data_dir)
    assert_ids_stable_and_increasing(collect_sorted_rows(result, "id"), [])


@pytest.mark.parametrize(
    ("query", "sql", "table", "columns"),
    [
        (
            warehouse.load_incremental,
            warehouse_sql.LOAD_INCREMENTAL_WITHOUT_IDS,
            "daily_ridership",
            ["id", "site_id", "date", "transport_type"],
        ),
        (
            warehouse.yearly_summary_upsert,
            warehouse_sql.YEARLY_SUMMARY_UPSERT_WITHOUT_IDS,
            "yearly_ridership",
            ["id", "site_id", "year", "transport_type"],
        ),
        (
            warehouse.register_transport_types,
            warehouse_sql.REGISTER_TRANSPORT_TYPES_WITHOUT_IDS,
            "transport_types",
            ["transport_type_id", "transport_type"],
        ),
    ],
    ids=["facts", "summary", "modes"],
)
def test_new_ids_exceed_existing_ids(spark, data_dir, query, sql, table, columns):
    result = run_and_compare_with_sql(spark, query, sql, data_dir)
    existing = run_sql(f"FROM {table}", data_dir)
    assert_ids_stable_and_increasing(
        collect_sorted_rows(result, *columns), collect_sorted_rows(existing, *columns)
    )


def test_search_results_are_numbered_newest_first(spark, data_dir):
    sql = dashboard_sql.SEARCH_AND_BROWSE_WITHOUT_NUMBERS
    result = run_and_compare_with_sql(spark, dashboard.search_and_browse, sql, data_dir)
    rows = collect_sorted_rows(result, "row_no", "date")
    assert [row_no for row_no, _ in rows] == list(range(1, len(rows) + 1))
    assert [date for _, date in rows] == sorted(
        (date for _, date in rows), reverse=True
    )


def test_drilldown_panels_are_numbered_newest_first(spark, data_dir):
    sql = dashboard_sql.SELECTION_DRILLDOWN_WITHOUT_NUMBERS
    result = run_and_compare_with_sql(
        spark, dashboard.selection_drilldown, sql, data_dir
    )
    for panel in ("outliers", "table"):
        panel_rows = [
            row[1:]
            for row in collect_sorted_rows(result, "panel", "row_no", "date")
            if row[0] == panel
        ]
        assert panel_rows == list(
            enumerate(sorted((date for _, date in panel_rows), reverse=True), start=1)
        )


def test_fingerprints_match_iff_file_versions_are_equal(spark, data_dir):
    sql = audits_sql.EQUAL_FILE_VERSIONS
    result = run_and_compare_with_sql(spark, audits.file_fingerprints, sql, data_dir)
    for column_pair in [
        ("content_fingerprint", "same_rows_as"),
        ("ordered_fingerprint", "same_order_as"),
    ]:
        distinct_pair_count = len(set(collect_sorted_rows(result, *column_pair)))
        assert all(
            len(set(collect_sorted_rows(result, column))) == distinct_pair_count
            for column in column_pair
        )
