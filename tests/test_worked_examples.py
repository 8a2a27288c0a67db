"""Test queries on small synthetic inputs against results calculated by hand from their specs."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from ridetally.catalog import discover_queries
from ridetally.schemas import (
    FACT_SCHEMA,
    LINE_SCHEMA,
    MODE_SCHEMA,
    PAGE_SCHEMA,
    SUMMARY_SCHEMA,
)
from tests.awkward_tables import RAW_FERRY_SCHEMA, RAW_SUBWAY_BUS_SCHEMA
from tests.golden_feeds import FERRY_RECORDS, SUBWAY_BUS_RECORDS
from tests.support import make_arrow_table, day, collect_sorted_rows

# Each schema starts with a sequence column. Test rows omit it and the `result` fixture fills it in.
SCHEMAS = {
    "subway_bus_pages": PAGE_SCHEMA,
    "ferry_pages": PAGE_SCHEMA,
    "raw_subway_bus": f"{RAW_SUBWAY_BUS_SCHEMA}, received_at timestamp_ntz",
    "raw_ferry": f"{RAW_FERRY_SCHEMA}, received_at timestamp_ntz",
    "load_batch": LINE_SCHEMA,
    "file_versions": f"{LINE_SCHEMA}, version_no bigint",
    "daily_ridership": FACT_SCHEMA,
    "yearly_ridership": SUMMARY_SCHEMA,
    "transport_types": MODE_SCHEMA,
}


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name, **tables):
        for name, schema in SCHEMAS.items():
            rows = [
                (seq, *row) for seq, row in enumerate(tables.get(name, []), start=1)
            ]
            pq.write_table(make_arrow_table(schema, rows), tmp_path / f"{name}.parquet")
        return collect_sorted_rows(discover_queries()[query_name](spark, str(tmp_path)))

    return run_query


def march_date(day_number):
    """Return the date for a day number, where day 1 is Monday, 1 March 2021."""
    return day("2021-02-28") + timedelta(day_number)


def make_fact(day_number, ridership, mode="bus", site=1):
    return site, march_date(day_number), ridership, mode, march_date(day_number).year


def make_raw_rows(*records, received="2025-06-01"):
    return [(1, *record, received) for record in records]


def test_pages_to_refetch(result):
    responses = [
        (0, 503, "[]"),
        (0, 200, "[]"),
        (20, None, None),
        (20, 200, "[{"),
        (20, 200, ""),
    ]
    pages = [
        (1, offset, f"2021-03-0{n}", *rest)
        for n, (offset, *rest) in enumerate(responses, 1)
    ]
    actual = result("pages_to_refetch", subway_bus_pages=pages)
    assert actual == [("subway_bus", 1, 20, 3, 1, 2, march_date(5))]


def test_feed_field_spellings(result):
    bodies = [
        '[{"date":1},{"date":2}]',
        '[{"Date ":1,"trams":2}]',
        '[{"date":1}]',
        '[{"cut":',
    ]
    pages = [(1, 0, f"2021-03-0{n}", 200, body) for n, body in enumerate(bodies, 1)]
    assert result("feed_field_spellings", subway_bus_pages=pages) == [
        ("subway_bus", "Date ", 1, march_date(2), march_date(2), "refresh_only"),
        ("subway_bus", "date", 2, march_date(1), march_date(3), "all"),
        ("subway_bus", "trams", 1, march_date(2), march_date(2), "none"),
    ]


def test_warehouse_freshness_includes_all_years_but_ignores_future_dated_rows(result):
    raw_rows = make_raw_rows(
        ("2025-01-10", "1", "1"), ("2099-01-01", "1", "1"), ("2025-02-01", "junk", "1")
    )
    facts = [(1, "2024-12-31", 5, "bus", 2024)]
    assert result(
        "warehouse_freshness", raw_subway_bus=raw_rows, daily_ridership=facts
    ) == [
        (1, "bus", day("2025-01-10"), day("2024-12-31"), 10),
        (1, "subway", day("2025-01-10"), None, None),
    ]


def test_cleaning_funnel(result):
    raw_rows = make_raw_rows(
        *SUBWAY_BUS_RECORDS, ("2021-02-30", "junk", "1"), ("2021-02-28", "12d", "1")
    )
    assert {
        row[2]: row[3] for row in result("cleaning_funnel", raw_subway_bus=raw_rows)
    } == dict(
        missing_value=1, bad_date=1, bad_count=1, outside_years=2, repeat=1, kept=5
    )


def test_cleaning_policy_diff(result):
    raw_rows = make_raw_rows(("2021-03-01", "junk", "5"), ("2021-03-01", "7", "5"))
    assert result(
        "cleaning_policy_diff",
        raw_subway_bus=raw_rows,
        raw_ferry=make_raw_rows(*FERRY_RECORDS),
    ) == [
        (1, day("2020-01-05"), "ferry", "lenient_only", None, 15),
        (1, march_date(1), "subway", "value_differs", 7, None),
        (1, march_date(2), "ferry", "lenient_only", None, 0),
    ]


def test_feed_revisions(result):
    raw_rows = make_raw_rows(*SUBWAY_BUS_RECORDS, ("2020-01-04", "650.0", "350"))
    actual = result("feed_revisions", raw_subway_bus=raw_rows)
    assert actual == [(1, day("2020-01-04"), 3, 2, 600, 300, 650, 350)]


def test_feed_lateness(result):
    raw_rows = make_raw_rows(
        *[(f"2021-03-0{n}", "1", "1") for n in (6, 9, 2, 9)],
        received="2021-03-10T23:00:00",
    )
    assert result("feed_lateness", raw_subway_bus=raw_rows) == [
        ("subway_bus", 1, 4, 2, 2.5, 8, 1)
    ]


VERSIONS = [
    *[(*line, 1) for line in (make_fact(1, 10), make_fact(2, 20), make_fact(3, None))],
    *[
        (*line, 4)
        for line in (
            make_fact(1, 10),
            make_fact(9, 90),
            make_fact(3, 30),
            make_fact(1, 11),
            make_fact(8, 80),
        )
    ],
]


def test_file_version_diff(result):
    assert result("file_version_diff", file_versions=VERSIONS) == [
        (4, 1, march_date(2), "bus", "removed", 20, None),
        (4, 1, march_date(3), "bus", "changed", None, 30),
        (4, 1, march_date(8), "bus", "added", None, 80),
        (4, 1, march_date(9), "bus", "added", None, 90),
    ]


def test_tail_load_missed_rows(result):
    actual = result("tail_load_missed_rows", file_versions=VERSIONS)
    assert actual == [
        (4, 1, march_date(8), "bus", 5, False),
        (4, 1, march_date(9), "bus", 2, True),
    ]


def test_feed_warehouse_reconciliation(result):
    raw_rows = make_raw_rows(
        *[(f"2021-03-0{n}", "1", "5") for n in (1, 2, 3, 4)], ("2021-03-01", "1", "6")
    )
    facts = [
        make_fact(1, 5),
        make_fact(2, 6),
        make_fact(3, None),
        make_fact(9, 5),
        make_fact(1, 5, "ferry"),
    ]
    actual = result(
        "feed_warehouse_reconciliation", raw_subway_bus=raw_rows, daily_ridership=facts
    )
    assert actual == [(1, 2021, "bus", 1, 2, 1, 1), (1, 2021, "subway", 0, 0, 4, 0)]


def test_missing_day_gaps(result):
    facts = [
        make_fact(1, 5),
        make_fact(2, 0),
        make_fact(4, None),
        make_fact(6, 5),
        make_fact(8, None),
    ]
    actual = result("missing_day_gaps", daily_ridership=facts)
    assert actual == [(1, "bus", march_date(3), march_date(5), 3, 1)]


def test_constraint_violations(result):
    lines = [
        make_fact(1, 1),
        make_fact(2, 1),
        make_fact(2, 1e10),
        make_fact(3, 1, "x" * 21),
        (1, None, 1, "bus", None),
    ]
    existing_tables = {
        "daily_ridership": [make_fact(1, 5)],
        "transport_types": [("bus",)],
    }
    assert result("constraint_violations", load_batch=lines, **existing_tables) == [
        *[(1, "stored_key"), (3, "repeated_key"), (3, "ridership_overflow")],
        *[(4, "mode_too_long"), (4, "unknown_mode"), (5, "bad_year"), (5, "null_key")],
    ]


STORED_TABLES = {
    "daily_ridership": [
        make_fact(1, 10),
        make_fact(2, None),
        make_fact(366, 30),
        make_fact(32, None, "tram"),
    ],
    "transport_types": [("bus",), ("ferry",)],
}


def test_verify_warehouse(result):
    assert result("verify_warehouse", **STORED_TABLES) == [
        ("daily_ridership", 4, 2, 1, 2),
        ("transport_types", 2, 2, 0, 0),
        ("yearly_ridership", 0, 0, 0, 0),
    ]


def test_monthly_average(result):
    actual = result("monthly_average", **STORED_TABLES)
    assert actual == [("bus", 3, "Mar", 2, 20), ("tram", 4, "Apr", 0, None)]


def test_filter_options(result):
    assert result("filter_options", **STORED_TABLES) == [
        *[("mode", "bus", 3), ("mode", "ferry", 0)],
        *[("year", "2021", 3), ("year", "2022", 1)],
    ]


def test_rolling_average_trend(result):
    facts = [make_fact(1, 10), make_fact(7, 20), make_fact(8, 60), make_fact(29, None)]
    actual = [row[4:] for row in result("rolling_average_trend", daily_ridership=facts)]
    assert actual == [(10, 10, 1), (15, 15, 2), (40, 30, 3), (None, 40, 2)]


def test_like_for_like_growth(result):
    facts = [
        make_fact(2, 100),
        make_fact(366, 150),
        make_fact(3, None),
        make_fact(367, 9),
        make_fact(366, 999, site=2),
    ]
    actual = result("like_for_like_growth", daily_ridership=facts)
    assert actual == [("bus", day("2022-03-01"), 1, 1, 150, 100, 50)]


def test_unusual_days(result):
    monday_facts = [
        make_fact(1 + 7 * week, n) for week, n in enumerate([10, 10, 10, 99, 20, 21, 7])
    ]
    assert result("unusual_days", daily_ridership=monday_facts) == [
        (1, march_date(36), "bus", 21, 10, "high"),
        (1, march_date(43), "bus", 7, 15, "low"),
    ]


def test_busiest_sites(result):
    facts = [
        *[make_fact(1, 5, site=site) for site in range(1, 12)],
        make_fact(1, 45, site=12),
    ]
    actual = [row[2:] for row in result("busiest_sites", daily_ridership=facts)]
    assert actual == [
        (1, 12, 45, 45),
        *[(site + 1, site, 5, 5) for site in range(1, 10)],
    ]


def test_site_volatility_ranking(result):
    facts = [
        *[make_fact(n, 10 * n) for n in (1, 2, 3, 4)],
        make_fact(1, 7, "ferry"),
        make_fact(1, 0, "tram"),
    ]
    assert result("site_volatility_ranking", daily_ridership=facts) == [
        (1, "bus", 4, 25, 20, 0.8, 2),
        (1, "ferry", 1, 7, 0, 0, 1),
        (1, "tram", 1, 0, 0, None, None),
    ]


TOTALS = [
    (1, 2019, "bus", 80),
    (1, 2020, "bus", 100),
    (2, 2020, "bus", None),
    (1, 2022, "bus", 5),
]


def test_year_over_year_change(result):
    actual = [
        row[1:] for row in result("year_over_year_change", yearly_ridership=TOTALS)
    ]
    assert actual == [
        (2019, 80, None, None),
        (2020, 100, 80, 25),
        (2022, 5, None, None),
    ]


def test_yearly_by_mode(result):
    actual = result("yearly_by_mode", yearly_ridership=[*TOTALS, (1, 2020, "tram", 1)])
    assert actual == [(2020, "bus", 2, 100), (2022, "bus", 1, 5)]


def test_date_range_slice(result):
    dates = ["2021-11-14", "2021-11-15", "2023-02-28", "2023-03-01"]
    actual = result(
        "date_range_slice", daily_ridership=[(1, d, None, "bus", 1999) for d in dates]
    )
    assert actual == [(1, day(date), "bus", None, 1999) for date in dates[1:3]]


def test_impute_missing_terminal(result):
    counts = [
        (1, "10", "20"),
        (2, "10", "40"),
        (1, "4", None),
        (1, "junk", "6"),
        (3, "5", ""),
    ]
    raw_rows = [
        (site, "2021-03-01", *terminal_counts, "9", "2021-03-02")
        for site, *terminal_counts in counts
    ]
    assert result("impute_missing_terminal", raw_ferry=raw_rows) == [
        (3, 1, "stgeorge_terminal", 4, 2, 8, 12),
        (4, 1, "whitehall_terminal", 6, 0.5, 3, 9),
        (5, 3, "stgeorge_terminal", 5, 3, 15, 20),
    ]
