"""Tests for the page parsers against Python's json and csv modules. All bodies are synthetic."""

import csv
import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from ridetally.feeds.definitions import read_pages
from ridetally.feeds.extract import count_records, parse_pages
from ridetally.sources.pages import (
    count_json_records,
    deduplicate_pages,
    parse_csv_pages,
    parse_json_pages,
)
from tests.support import frame, get_query_plan, collect_sorted_rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def parse_bodies(parser, bodies, status=200, **options) -> list:
    """Return each body's records as (`a`, `b_c`) tuples, or its `problem` value on failure."""
    responses = [(n, status, body) for n, body in enumerate(bodies)]
    pages_df = frame("n int, http_status int, body string", responses)
    return [
        page.problem or [tuple(record) for record in page.records]
        for page in parser(pages_df, ["a", "b_c"], **options).orderBy("n").collect()
    ]


def test_failed_response_is_rejected_even_with_valid_body():
    for status in (None, 500):
        assert parse_bodies(parse_json_pages, ['[{"a":"1"}]'], status) == ["failed"]
        assert parse_bodies(parse_csv_pages, ["a\n1"], status, required=["a"]) == [
            "failed"
        ]


def test_json_body_must_be_single_array_of_objects():
    bodies = [
        *[
            None,
            "",
            " ",
            "null",
            "{}",
            '"[]"',
            "<html>",
            '[{"a":"1"},{"a":"2',
            '[{"a":"1"}',
        ],
        *[
            "[null]",
            "[1]",
            '[""]',
            "[[{}]]",
            "[{},2]",
            "[{},]",
            "[{}] x",
            "[{}][{}]",
            "[{}],[{}]",
        ],
        *["[{}]]", "[{'a':1}]", "[{a:1}]", '[{"a":NaN}]', '[{"a":01}]', '[{"a":"\t"}]'],
        *['[{"a":1.}]', '[{"a":01.5}]', '[{"a":1.5.2}]', '[{"a":1e}]', '[{"a":.5}]'],
        *[
            '[{"a":+1.5}]',
            '[{"a":"1"}],[]] junk',
            '[{"a":"1"}],[{}]]',
            '[{"a":{"x":}}]',
        ],
    ]
    assert parse_bodies(parse_json_pages, bodies) == ["malformed"] * len(bodies)
    assert {count_json_records(body or "") for body in bodies} == {None}


def test_json_values_preserve_raw_text():
    expected = {
        " [ ]\n": [],
        '[{}, {"a":null,"b_c":""}]': [(None, None), (None, "")],
        '[{"b_c":" x ","A":"no"}]': [(None, " x ")],
        '[{"a":12345678.50,"b_c" : -1E+3}]': [("12345678.50", "-1E+3")],
        '[{"a":"\\":1.50,","b_c":2.0}]': [('":1.50,', "2.0")],
        '[{"a":{"x":1.5},"b_c":[1,true]},{"a":7,"b_c":false}]': [
            ('{"x":1.5}', "[1,true]"),
            ("7", "false"),
        ],
    }
    assert parse_bodies(parse_json_pages, expected) == list(expected.values())


def test_nested_json_values_are_preserved_verbatim():
    values = [
        *['[{"x":1.5}]', '{"x":1.5,"y":{"z":2}}', "[12345678.50]", "-0", "[]"],
        *['{ "é\\"]" : [ 1e3,\n-0 ] }', "[" * 20 + '{"x":1.50}' + "]" * 20],
    ]
    bodies = [f'[{{"b_c":"[: 1","a": {value} }},{{"a":0.10}}]' for value in values]
    expected = [[(value, "[: 1"), ("0.10", None)] for value in values]
    assert parse_bodies(parse_json_pages, bodies) == expected


def test_fetch_and_extract_record_counts_match(spark, data_dir):
    for feed, pages_df in read_pages(spark, data_dir).items():
        for page in parse_pages(pages_df.filter("http_status = 200"), feed).collect():
            extracted_count = None if page.problem else len(page.records)
            assert count_records(feed, page.body or "") == extracted_count


def test_only_duplicate_pages_are_shuffled():
    pages_df = frame(
        "page_id int, body string", [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "c")]
    )
    deduplicated_df = deduplicate_pages(
        pages_df, seen=frame("page_id int", [(3,), (4,)])
    )
    unique_plan, duplicate_plan = get_query_plan(deduplicated_df).split("\n   +- ")
    assert "LeftAnti" in unique_plan and "hashpartitioning" not in unique_plan
    assert duplicate_plan.index("hashpartitioning") < duplicate_plan.index(
        "BroadcastHashJoin"
    )
    assert collect_sorted_rows(deduplicated_df) == [(1, "a"), (2, "b")]


def test_duplicate_normalized_keys_keep_first_value_even_if_null():
    body = '[{" A":null,"a":"2","B C ":"3","b_c":"4"}]'
    assert parse_bodies(parse_json_pages, [body], tidy_keys=True) == [[(None, "3")]]


def test_large_pages_and_values_are_not_truncated():
    records = [
        {"a": n + 0.5, "b_c": 'x"' * (50_000 if n == 7 else 1)} for n in range(20_000)
    ]
    expected = [[(str(record["a"]), record["b_c"]) for record in records]]
    assert parse_bodies(parse_json_pages, [json.dumps(records)]) == expected
    assert (
        parse_bodies(parse_csv_pages, [to_csv(expected[0])], required=["a"]) == expected
    )


def test_csv_columns_are_matched_by_normalized_name():
    expected = {
        '" B C ",x,A,a\r\n1,2,3,4\r\n\r\n5\r\n': [("3", "1"), (None, "5")],
        'a\n""\n \n"x,""y"""': [(None, None), (" ", None), ('x,"y"', None)],
        "a\n1,2\n,": [("1", None), (None, None)],
        "a,b_c": [],
        "b_c\n1": "malformed",
        ",\n1": "malformed",
        "": "malformed",
        None: "malformed",
    }
    assert parse_bodies(parse_csv_pages, expected, required=["a"]) == list(
        expected.values()
    )


def to_csv(records, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([("a", "b_c"), *records])
    return buffer.getvalue()


def pages_strategy(characters):
    value = (
        st.text(st.sampled_from('",\\: 1.{') | characters, min_size=1, max_size=8)
        | st.none()
    )
    return st.lists(
        st.lists(st.tuples(value, value), max_size=5), min_size=10, max_size=20
    )


@few_examples
@given(pages_strategy(st.characters(codec="utf-8")), st.booleans())
def test_json_round_trip(pages, ensure_ascii):
    payloads = [[{"x": 1.5, "b_c": b, "a": a} for a, b in page] for page in pages]
    bodies = [json.dumps(page, ensure_ascii=ensure_ascii) for page in payloads]
    assert parse_bodies(parse_json_pages, bodies) == pages


@few_examples
@given(
    pages_strategy(st.characters(codec="utf-8", exclude_characters="\r\n")),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trip(pages, quoting):
    bodies = [to_csv(page, quoting=quoting) for page in pages]
    assert parse_bodies(parse_csv_pages, bodies, required=["a", "b_c"]) == pages
