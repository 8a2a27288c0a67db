"""Value-level tests for column expressions. The invalid inputs are synthetic."""

import datetime
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from ridetally.functions import dates, numbers, parsing, text
from ridetally.functions.quantiles import sorted_quantile
from tests.awkward_tables import BAD_COUNTS, BAD_DATES
from tests.support import day, frame, collect_sorted_rows


def assert_maps(column_fn, data_type: str, expected: dict) -> None:
    input_df = frame(f"place int, value {data_type}", enumerate(expected))
    results = collect_sorted_rows(input_df.select("place", column_fn("value")))
    assert dict(zip(expected, (result for _, result in results))) == expected


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_date_accepts_only_valid_dates_in_supported_formats(any_ansi_mode):
    valid = {
        "2020-02-29": day("2020-02-29"),
        "2020-02-29T23:59:59.999": day("2020-02-29"),
        "03/01/2021": day("2021-03-01"),
        "1582-10-10": day("1582-10-10"),
    }
    invalid = [
        *BAD_DATES,
        "2021-03-01T00:60:00.000",
        "03/01/2021T00:00:00.000",
        "٢٠٢١-03-01",
    ]
    assert_maps(parsing.parse_date, "string", valid | dict.fromkeys(invalid))


def test_parse_count_accepts_only_plain_decimals(any_ansi_mode):
    valid = {"  +010.50 ": 10.5, "-1": -1.0, "9" * 400: math.inf}
    invalid = [*BAD_COUNTS, "Infinity", "1 200", "0x1F", "٣"]
    assert_maps(parsing.parse_count, "string", valid | dict.fromkeys(invalid))


def test_parse_double_accepts_exponent_and_rejects_type_suffix():
    expected = {
        "1.0E10": 1e10,
        "-inf": -math.inf,
        "12d": None,
        "7.F ": None,
        "many": None,
    }
    assert_maps(parsing.parse_double, "string", expected)


def test_missing_to_null_matches_only_exact_tokens():
    unchanged = {value: value for value in ("na", " NA", "NULL", " ", "0")}
    assert_maps(
        parsing.missing_to_null,
        "string",
        unchanged | dict.fromkeys(parsing.MISSING_TOKENS),
    )


def test_stored_ridership_rounds_half_up_and_never_overflows(any_ansi_mode):
    valid = {1.005: "1.01", -0.125: "-0.13", 9999999999.994: "9999999999.99"}
    invalid = dict.fromkeys([None, math.nan, math.inf, 9999999999.995, -1e10])
    expected = {value: Decimal(rounded) for value, rounded in valid.items()} | invalid
    assert_maps(numbers.to_stored_ridership, "double", expected)


def test_normalize_text_trims_and_lowercases():
    expected = {
        "\t SubWay \n": "subway",
        "\xa0TÉLÉ  Rail\N{IDEOGRAPHIC SPACE}": "télé  rail",
    }
    assert_maps(text.normalize_text, "string", expected | {" ": "", None: None})


def test_capitalize_uppercases_only_first_letter():
    expected = {"light RAIL": "Light rail", "été": "Été", "İKİ": "İki̇", "ΩΣ": "Ως"}
    assert_maps(text.capitalize, "string", expected | {"": "", None: None})


def test_name_normalization_matches_in_python_and_spark():
    expected = {" Date\t": "date", "StGeorge  Terminal": "stgeorge__terminal"}
    assert {name: text.tidy_name(name) for name in expected} == expected
    assert_maps(text.tidy_name_column, "string", expected)


def test_calendar_labels():
    week = [day("2021-03-01") + datetime.timedelta(n) for n in range(7)]
    assert_maps(
        dates.day_type, "date", dict(zip(week, ["Weekday"] * 5 + ["Weekend"] * 2))
    )
    assert_maps(dates.month_label, "int", {1: "Jan", 12: "Dec"})
    assert_maps(dates.long_date_label, "date", {"2021-03-01": "Mar 01, 2021"})
    assert_maps(dates.iso_date_label, "date", {"2021-03-01": "2021-03-01"})


def test_number_labels_round_half_to_even():
    billions = {0: "0.00B", 125e6: "0.12B", 135e6: "0.14B", 125000000.01: "0.13B"}
    billions[12345e9] = "12345.00B"
    assert_maps(
        lambda value: numbers.format_scaled(value, "B"), "decimal(22,2)", billions
    )
    assert_maps(
        lambda value: numbers.format_scaled(value, "M"),
        "double",
        {-2505000.0: "-2.50M"},
    )
    assert_maps(numbers.count_label, "bigint", {0: "0", 1234567: "1,234,567"})


@pytest.mark.parametrize("p", [0.25, 0.5, 0.75])
def test_sorted_quantile_matches_hazen_method(p):
    arrays = [tuple(n * n for n in range(size)) for size in range(1, 14)]
    expected = {values: np.quantile(values, p, method="hazen") for values in arrays}
    expected[()] = None
    assert_maps(lambda name: sorted_quantile(col(name), p), "array<bigint>", expected)
