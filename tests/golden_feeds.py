"""Two synthetic feeds for one site, small enough to compute the expected results by hand."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from ridetally.feeds.definitions import FERRY, SUBWAY_BUS, PerFeed
from ridetally.schemas import PAGE_SCHEMA
from tests.awkward_tables import RAW_FERRY_SCHEMA, RAW_SUBWAY_BUS_SCHEMA
from tests.support import make_arrow_table, frame

SUBWAY_BUS_RECORDS = [
    ("2019-12-31", "900", "400"),  # before the date range
    ("2020-01-01", "1000", "500"),
    ("2020-01-01", "1000", "500"),  # exact duplicate
    ("01/04/2020", "600", "300"),  # a Saturday
    (
        "2020-01-04",
        "650",
        "350",
    ),  # passes cleaning, but is dropped as a duplicate key on load
    ("2020-02-29", "700", None),  # the null count drops the record for both modes
    ("2021-03-01T00:00:00.000", "2000", "800"),  # peak ridership
    ("2024-12-31", "2000", "900"),  # ties the peak, and has the highest daily total
    ("2025-01-01", "3000", "1000"),  # after the date range
]
FERRY_RECORDS = [
    ("2019-12-31", "1", "1", "9"),
    ("2020-01-01", "10", "20", "9"),
    ("2020-01-01", "20", "10", "9"),  # a duplicate only with lenient cleaning
    ("2020-01-05", "15", None, "9"),  # a Sunday; totals 15 with lenient cleaning
    ("2021-03-01", "30", "40", "9"),
    ("2021-03-02", None, None, "9"),  # totals 0 with lenient cleaning
]


def make_raw_feeds(subway_bus=SUBWAY_BUS_RECORDS, ferry=FERRY_RECORDS) -> PerFeed:
    return {
        SUBWAY_BUS: frame(
            RAW_SUBWAY_BUS_SCHEMA, [(n, 1, *r) for n, r in enumerate(subway_bus)]
        ),
        FERRY: frame(RAW_FERRY_SCHEMA, [(n, 1, *r) for n, r in enumerate(ferry)]),
    }


def write_pages(
    directory: Path, subway_bus=SUBWAY_BUS_RECORDS, ferry=FERRY_RECORDS
) -> str:
    """Write each feed as one valid page, preceded by a failed and a truncated response."""
    csv_rows = [FERRY.fields, *([value or "" for value in record] for record in ferry)]
    bodies = {
        SUBWAY_BUS: json.dumps(
            [dict(zip(SUBWAY_BUS.fields, record)) for record in subway_bus]
        ),
        FERRY: "\n".join(map(",".join, csv_rows)),
    }
    for feed, body in bodies.items():
        responses = [(500, body), (200, body[:10]), (200, body)]
        pages = [(n, 1, 0, "2025-01-02T06:00:00", *r) for n, r in enumerate(responses)]
        pq.write_table(
            make_arrow_table(PAGE_SCHEMA, pages),
            directory / f"{feed.pages_table}.parquet",
        )
    return str(directory)
