"""Generate small edge-case tables. All data, including the corrupted text, is synthetic."""

import datetime
import json
import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from ridetally.feeds.definitions import SUBWAY_BUS
from ridetally.schemas import (
    FACT_SCHEMA,
    LINE_SCHEMA,
    MODE_SCHEMA,
    PAGE_SCHEMA,
    SUMMARY_SCHEMA,
)
from tests.support import make_arrow_table, day

RAW_SUBWAY_BUS_SCHEMA = (
    "seq bigint, site_id bigint, date string, subways_total_estimated_ridership string, "
    "buses_total_estimated_ridersip string"
)
RAW_FERRY_SCHEMA = (
    "seq bigint, site_id bigint, date string, whitehall_terminal string, "
    "stgeorge_terminal string, sailings string"
)

SITES = [-4, 0, 7, 2**62]
GOOD_DATES = [
    *["2020-01-01", "01/01/2020", "2020-01-01T00:00:00.000", "2020-02-29T23:59:59.999"],
    *[
        "2021-03-01",
        "03/02/2021",
        "2023-07-04",
        "12/31/2024",
        "2019-12-31",
        "2025-01-01",
    ],
    *["0001-01-01", "1582-10-10", "9999-12-31"],
]
BAD_DATES = [
    *[
        None,
        "",
        "N/A",
        "2021-02-29",
        "13/01/2021",
        "2021-3-1",
        " 2021-03-01",
        "2021-03-01\n",
    ],
    *[
        "2021-03-01T24:00:00.000",
        "2021-03-01T00:00:00",
        "0000-01-01",
        "2021-03-01 00:00:00.000",
    ],
]
GOOD_COUNTS = [
    "10",
    "10.0",
    " 10 ",
    "+10",
    "010",
    "20",
    "0",
    "-0",
    "-1",
    "1.005",
    "99999999999",
]
BAD_COUNTS = [
    None,
    "",
    " ",
    "NA",
    "NaN",
    "null",
    "12d",
    "1,234",
    "1e3",
    ".5",
    "5.",
    "\t7",
    "7\n",
]
NOTES = [
    None,
    "",
    "NA",
    " a, b ",
    '"',
    'say "hi"',
    "a\r\nb",
    "a\rb",
    "\n",
    "\\",
    '\\"',
    "換乗",
    "#",
]
LINE_MODES = [
    *["subway", "subway", "bus", "ferry", "Bus", "bus ", "", None, "x" * 21],
    *[
        "é" * 20,
        "\N{TRAM}" * 20,
        "\N{NO-BREAK SPACE}Light Rail\N{EM SPACE}",
        "\t SubWay \n",
    ],
]
LINE_VALUES = [
    *[None, math.nan, math.inf, -math.inf, 1e10, 9999999999.995, 9999999999.99],
    *[0.0, -0.0, -1.0, 10.0, 10.0, 20.0, 1.005, 2.675, -0.125, 0.004],
]
LINE_DATES = [
    *[None, "2020-01-01", "2021-03-01", "2022-12-31"],
    *["2023-01-01", "2023-12-31", "1969-07-20"],
]
TIMES = ["2020-01-02T00:00:00", "2021-03-02T23:59:59.999999", "2023-07-04T12:00:00"]
STORED_MODES = [(2, "subway"), (5, "bus"), (9, "all null"), (11, "idle")]


def write_tables(directory: Path, empty: bool = False) -> str:
    random = Random(7)
    tables = {
        "subway_bus_pages": (PAGE_SCHEMA, _pages(random, _random_json_body)),
        "ferry_pages": (PAGE_SCHEMA, _pages(random, _random_csv_body)),
        "raw_subway_bus": (
            f"{RAW_SUBWAY_BUS_SCHEMA}, notes string, received_at timestamp_ntz",
            _random_raw_rows(random, NOTES),
        ),
        "raw_ferry": (
            f"{RAW_FERRY_SCHEMA}, received_at timestamp_ntz",
            _random_raw_rows(
                random, ["40", "40", "40", "40.0", "many", None, "", "N/A"]
            ),
        ),
        "load_batch": (LINE_SCHEMA, _lines(random, 400)),
        "file_versions": (
            f"version_no bigint, {LINE_SCHEMA}",
            _random_file_versions(random),
        ),
        "daily_ridership": (FACT_SCHEMA, _random_facts(random)),
        "yearly_ridership": (
            SUMMARY_SCHEMA,
            [
                (3, 7, 2018, "subway", 5),
                (4, 7, 2020, "subway", 0),
                (9, 7, 2021, "subway", None),
                (10, 0, 2021, "subway", 12.5),
                (11, 0, 2022, "subway", -3),
                (12, 99, 2023, "bus", 1),
                (13, 7, 2021, "all null", None),
                (14, 7, 2021, "one value", 3),
            ],
        ),
        "transport_types": (MODE_SCHEMA, STORED_MODES),
    }
    for name, (schema, rows) in tables.items():
        random.shuffle(rows)
        pq.write_table(
            make_arrow_table(schema, [] if empty else rows),
            directory / f"{name}.parquet",
        )
    return str(directory)


def _random_record(random: Random) -> list[str | None]:
    def pick_value(valid: list, invalid: list) -> str | None:
        return random.choice(valid if random.random() < 0.8 else invalid)

    return [
        pick_value(GOOD_DATES, BAD_DATES),
        *(pick_value(GOOD_COUNTS, BAD_COUNTS) for _ in range(2)),
    ]


def _random_raw_rows(random: Random, extra_values: list) -> list[tuple]:
    rows = [
        (
            n**3,
            random.choice(SITES),
            *_random_record(random),
            random.choice(extra_values),
            random.choice(TIMES),
        )
        for n in range(-300, 900)
    ]
    incomplete_row = (
        2**62,
        55,
        "2021-03-01",
        "10",
        None,
        extra_values[0],
        random.choice(TIMES),
    )
    return [*rows, incomplete_row]


def _random_json_body(random: Random) -> str | None:
    if random.random() < 0.25:
        return random.choice(
            [
                None,
                "",
                "[]",
                "[{}]",
                "{}",
                "[1]",
                "[null]",
                '[{"date":"2020-01-01"}',
                "[{}] x",
            ]
        )
    records = []
    for _ in range(random.randrange(1, 14)):
        names = SUBWAY_BUS.fields
        if random.random() < 0.2:
            names = [f" {name.title().replace('_', ' ')}" for name in names]
        values = [20 if value == "20" else value for value in _random_record(random)]
        pairs = [
            *zip(names, values),
            ("notes", random.choice(NOTES)),
            ("DATE", "2024-06-01"),
        ]
        records.append(dict(random.sample(pairs, random.choice([4, 5, 5]))))
    return json.dumps(records, ensure_ascii=False)


def _random_csv_body(random: Random) -> str | None:
    def format_field(text: str | None) -> str:
        text = (text or "").replace("\n", "")
        is_unquoted = random.random() < 0.5 and not set(text) & set(',"')
        return text if is_unquoted else '"' + text.replace('"', '""') + '"'

    header = random.choice(
        [
            "date,whitehall_terminal,stgeorge_terminal,sailings",
            '" Date ",StGeorge Terminal,"Whitehall Terminal",SAILINGS,date',
            "date,whitehall_terminal,stgeorge_terminal",
            "date,whitehall_terminal,sailings",
        ]
    )
    records = [
        [*_random_record(random), random.choice(["40", "40", ""]), 'hull "4", spare'][
            :num_fields
        ]
        for num_fields in random.choices([0, 2, 4, 5, 5], k=random.randrange(14))
    ]
    lines = [header, *(",".join(map(format_field, record)) for record in records)]
    return random.choice(
        [None, "", *[line_sep.join(lines) for line_sep in ("\n", "\r\n")] * 5]
    )


def _pages(random: Random, make_body) -> list[tuple]:
    statuses = [200, 200, 200, 200, 503, None]
    pages = [
        (
            i * 2**55,
            random.choice(SITES),
            random.randrange(12) * 20,
            random.choice(TIMES),
            random.choice(statuses),
            make_body(random),
        )
        for i in range(-20, 130)
    ]
    return pages + random.choices(pages, k=30)


def _lines(random: Random, count: int) -> list[tuple]:
    lines = []
    for i in range(count):
        date = random.choice(LINE_DATES)
        year = random.choice([int(date[:4])] * 6 + [None, 2023, 1999]) if date else 2020
        value = random.choice(LINE_VALUES)
        mode = random.choice(LINE_MODES)
        lines.append(((i - 50) ** 3, random.choice(SITES), date, value, mode, year))
    return lines


def _random_file_versions(random: Random) -> list[tuple]:
    complete_lines = [
        line[1:] for line in _lines(random, 200) if None not in (line[2], *line[4:])
    ]
    base_lines = complete_lines[:60]
    extra_lines = complete_lines[60:]
    extended_lines = base_lines + extra_lines[:20]
    files = [
        (base_lines, 1),
        (base_lines, 1),
        (base_lines, 2),
        (base_lines[::-1], 1),
        (base_lines[:40], 1),
        (extended_lines, 1),
        (extended_lines, 1),
        (extended_lines[:30] + extra_lines[20:50] + extended_lines[30:], 5),
    ]
    return [
        (version * 3 - 2, position * step, *line)
        for version, (lines, step) in enumerate(files)
        for position, line in enumerate(lines)
    ]


def _random_facts(random: Random) -> list[tuple]:
    def date_range(start: str, count: int) -> list[datetime.date]:
        return [day(start) + datetime.timedelta(n) for n in range(count)]

    def sample_ridership(date: datetime.date, baseline: int) -> float | None:
        ridership = (
            baseline * (0.4 if date.weekday() > 4 else 1) * random.uniform(0.9, 1.1)
        )
        return random.choice([round(ridership, 2)] * 12 + [None, 0, -1, baseline * 9])

    series = {
        (site, mode): [
            (d, sample_ridership(d, baseline))
            for d in date_range(start, days)
            if random.random() < 0.9
        ]
        for site, mode, baseline, start, days in [
            (7, "subway", 1000, "2019-12-01", 500),
            (7, "bus", 1000, "2020-11-01", 200),
            (0, "subway", 10, "2021-02-01", 800),
            (2**62, "ferry", 300, "2022-12-01", 400),
            (-4, "téléphérique", 50, "1969-11-01", 120),
        ]
    }
    series[7, "all null"] = [(d, None) for d in date_range("2021-03-01", 9)]
    series[7, "one value"] = [(day("2021-03-01"), 3)]
    series[8, "all null"] = [(d, None) for d in date_range("2018-03-01", 3)]
    series[0, "bus"] = [(d, 10) for d in date_range("2020-01-01", 100)]
    series[0, "negative"] = [
        (d, -n) for n, d in enumerate(date_range("2024-12-01", 90))
    ]
    series[0, "weekends"] = [
        (d, sample_ridership(d, 70))
        for d in date_range("2023-01-01", 350)
        if d.weekday() > 4
    ]
    series[9, "straight"] = [
        (d, 9e9 - n * 1e6) for n, d in enumerate(date_range("2021-01-01", 60))
    ]
    series[9, "doubling"] = [
        (d, 2**n) for n, d in enumerate(date_range("2021-01-01", 33))
    ]
    series[9, "ferry"] = [(day("0001-01-01"), 9999999999.99), (day("9999-12-31"), 1)]
    series[10, "bus"] = [
        (day("0001-01-01"), 9999999999.99),
        (day("2023-01-01"), -9999999999.99),
    ]

    facts = [
        (site, date, value, mode, random.choice([date.year] * 30 + [2023, 2021]))
        for (site, mode), values in series.items()
        for date, value in values
    ]
    random.shuffle(facts)
    return [(i * 7 + 1, *fact) for i, fact in enumerate(facts)]
