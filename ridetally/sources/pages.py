"""Parse the bodies of fetched pages into records using native Spark expressions.

Each parser adds three columns to the pages. `problem` is the reason a page is invalid, or null for
a valid page. Valid pages have `records`, an array of structs with one string per requested field,
and `spellings`, the raw names of all fields in the page.
"""

import csv
import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_remove,
    btrim,
    col,
    concat,
    count,
    flatten,
    forall,
    from_json,
    get,
    length,
    lit,
    map_keys,
    map_values,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)

from ridetally.functions.text import tidy_name, tidy_name_column
from ridetally.operators.columns import compute_once
from ridetally.operators.joins import Lookup

HTTP_OK = 200
FAILED = "failed"
MALFORMED = "malformed"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Random, so that it cannot collide with a key in a response body.
_END_SENTINEL = uuid.uuid4().hex

# These patterns split a body around each field value that is a number, an array or an object.
# All quantifiers are possessive to avoid a stack overflow on long bodies.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_MAX_NESTING_DEPTH = 32
_NESTED_VALUE = (
    rf'[\[{{](?:[^"\[\]{{}}]++|{_JSON_STRING}|' * _MAX_NESTING_DEPTH
    + r")*+[\]}]" * _MAX_NESTING_DEPTH
)
_UNQUOTED_VALUE = rf"(?:[-0-9][-+.0-9eE]*+|{_NESTED_VALUE})"
_UNQUOTED_VALUE_PREFIX = (
    rf'(?:[^":]++|{_JSON_STRING}|:(?!\s*+[-0-9\[{{]))*+:\s*+(?={_UNQUOTED_VALUE})'
)
_PREFIX_AND_UNQUOTED_VALUE = (
    rf"(?s)\G({_UNQUOTED_VALUE_PREFIX}|.++)({_UNQUOTED_VALUE})?"
)
# Matches values that `from_json` might reformat. Strings and plain integers are safe.
_NEEDS_QUOTING_PATTERN = r'"\s*+:\s*+(?:[\[{]|-0|-?[0-9]++[.eE])'

# Matches a quoted or unquoted field and its trailing comma.
_CSV_FIELD = r'\G("(?:[^"]++|"")*+"|[^,]*+),'


def succeeded() -> Column:
    """Return whether a response has status 200. A timeout (null status) counts as a failure."""
    return col("http_status").eqNullSafe(HTTP_OK)


def parse_json_pages(
    pages: DataFrame, fields: Sequence[str], tidy_keys: bool = False
) -> DataFrame:
    """Parse page bodies, each expected to be a single JSON array of flat objects.

    Keys are matched exactly, or after normalization if `tidy_keys` is set. For duplicate keys, the
    first is used. Missing keys become null, and non-string values keep their raw JSON text.
    """
    body = when(succeeded(), col("body"))
    # Validate the raw body first, because quoting would hide a syntax error inside a value.
    quoted_body = when(_parse_with_sentinel(body).isNotNull(), _quote_values(body))
    outer_array = _parse_with_sentinel(
        when(body.rlike(_NEEDS_QUOTING_PATTERN), quoted_body).otherwise(body)
    )
    objects = get("_outer", 0)
    has_sentinel = get(get("_outer", 1), 0)[_END_SENTINEL].isNotNull()
    well_formed = has_sentinel & forall(objects, lambda item: item.isNotNull())

    def to_record(item: Column) -> Column:
        return struct(*[item[name].alias(name) for name in fields])

    def normalize_keys(item: Column) -> Column:
        names = transform(
            map_keys(item),
            lambda key: when(key.isin(*fields), key).otherwise(tidy_name_column(key)),
        )
        return struct(names.alias("names"), map_values(item).alias("texts"))

    def normalized_to_record(item: Column) -> Column:
        values = {name: get(item.texts, _index_of(item.names, name)) for name in fields}
        return struct(*[value.alias(name) for name, value in values.items()])

    if tidy_keys:
        records = transform(transform(objects, normalize_keys), normalized_to_record)
    else:
        records = transform(objects, to_record)
    raw_names = flatten(transform(objects, lambda item: map_keys(item)))
    return compute_once(pages, _outer=outer_array).select(
        *pages.columns, *_parse_result_columns(well_formed, records, raw_names)
    )


def parse_csv_pages(
    pages: DataFrame, fields: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Parse page bodies, each expected to be a CSV header and one record per non-empty line.

    Fields are matched by normalized header name, per page. A page missing a `required` column is
    malformed. Fields that are empty, or missing from the header or a short line, become null.
    """
    lines = array_remove(split(when(succeeded(), col("body")), r"\r?\n"), "")
    raw_names = transform(_split_fields(get("_lines", 0)), _unquote)
    header = transform(raw_names, tidy_name_column)
    indexes = struct(*[_index_of(header, name).alias(name) for name in fields])
    well_formed = array_min(array(*[f"_indexes.{name}" for name in required])) >= 0

    def select_fields(line: Column) -> Column:
        return transform(
            array(*[get(line, f"_indexes.{name}") for name in fields]), _unquote
        )

    def to_record(values: Column) -> Column:
        return struct(*[values[index].alias(name) for index, name in enumerate(fields)])

    # Use one `transform` per step, since Spark does no subexpression elimination inside a lambda.
    records = F.slice("_lines", 2, size("_lines"))
    for step in (_split_fields, select_fields, to_record):
        records = transform(records, step)
    return compute_once(compute_once(pages, _lines=lines), _indexes=indexes).select(
        *pages.columns, *_parse_result_columns(well_formed, records, raw_names)
    )


def count_json_records(body: str) -> int | None:
    """Return a JSON body's record count, or None if it is malformed. Used to decide on retries."""
    try:
        # `int` rejects NaN and Infinity, which are not valid JSON.
        records = json.loads(body, parse_int=str, parse_constant=int)
    except (ValueError, RecursionError):
        return None
    is_valid_page = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return len(records) if is_valid_page else None


def count_csv_records(body: str, required: Sequence[str]) -> int | None:
    """Return a CSV body's record count, or None if its header is invalid or lacks a `required` column."""
    lines = [line for line in re.split(r"\r?\n", body) if line]
    try:
        header = next(csv.reader(lines[:1]), [])
    except csv.Error:
        return None
    return len(lines) - 1 if set(required) <= set(map(tidy_name, header)) else None


def deduplicate_pages(pages: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Deduplicate pages by `page_id`, and drop those already in `seen`.

    Duplicates are detected from the ids alone, so only the bodies of duplicates are shuffled.
    """
    ids = pages.select("page_id", lit(False).alias("_seen"))
    if seen is not None:
        ids = ids.union(seen.select("page_id", lit(True)))
    counts = ids.groupBy("page_id").agg(
        F.max("_seen").alias("_seen"), count("*").alias("copies")
    )
    duplicate_ids = Lookup(counts.filter("copies > 1").drop("copies"), ["page_id"])
    duplicates = duplicate_ids.join_to(pages).filter("NOT _seen").drop("_seen")
    return duplicate_ids.join_to(pages, "left_anti").unionByName(
        duplicates.dropDuplicates(["page_id"])
    )


def explode_page_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record, with a 1-based `record_no` within the page."""
    exploded = parsed_pages.select(
        "page_id", "site_id", posexplode("records").alias("index", "record")
    )
    record_no = (col("index") + 1).alias("record_no")
    return exploded.select("page_id", record_no, "site_id", "record.*")


def filter_bad_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the failed and malformed pages, with the cause in a `reason` column."""
    bad_pages = parsed_pages.filter(col("problem").isNotNull())
    return bad_pages.drop("records").withColumnRenamed("problem", "reason")


def select_records_or_body(parsed_pages: DataFrame) -> DataFrame:
    """Keep only what extraction needs: the records of valid pages and the body of invalid ones."""
    body = when(col("problem").isNotNull(), col("body"))
    return parsed_pages.withColumn("body", body).drop("spellings")


def _parse_result_columns(
    well_formed: Column, records: Column, raw_names: Column
) -> list[Column]:
    problem = when(~succeeded(), FAILED).when(well_formed, None).otherwise(MALFORMED)
    return [
        problem.alias("problem"),
        when(well_formed, records).alias("records"),
        when(well_formed, array_distinct(raw_names)).alias("spellings"),
    ]


def _parse_with_sentinel(body: Column) -> Column:
    """Parse the body wrapped in an outer array, followed by an end sentinel.

    `from_json` ignores trailing text after the first value. With the wrapper, trailing text either
    causes a syntax error or displaces the sentinel.
    """
    wrapped = concat(lit("["), body, lit(f',[{{"{_END_SENTINEL}":""}}]]'))
    return from_json(wrapped, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS)


def _quote_values(body: Column) -> Column:
    """Quote values to preserve their raw text; `from_json` rewrites 12345678.5 as 1.23456785E7."""

    def concat_quoted(prefix: Column, value: Column) -> Column:
        quoted = btrim(to_json(array(value)), lit("[]"))
        return when(value == "", prefix).otherwise(concat(prefix, quoted))

    parts = [
        regexp_extract_all(body, lit(_PREFIX_AND_UNQUOTED_VALUE), group)
        for group in (1, 2)
    ]
    return array_join(zip_with(*parts, concat_quoted), "")


def _index_of(names: Column, name: str) -> Column:
    """Return the first 0-based index of `name`, or -1 if absent, for which `F.get` returns null."""
    return array_position(names, name).cast("int") - 1


def _split_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD))


def _unquote(field: Column) -> Column:
    """Return the unquoted value of a CSV field, or null if it is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)
