"""Tests for the generic operators against brute-force references, using many partitions."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ridetally.operators import joins
from ridetally.operators.columns import (
    unpivot_modes,
    normalize_headers,
    normalize_text_columns,
    union_by_name,
)
from ridetally.operators.fingerprints import fingerprint
from ridetally.operators.keyed import deduplicate, first_per_key, last_per_key
from ridetally.operators.ordering import top_n_rows, rows_after, with_position
from ridetally.operators.quartiles import exact_quartiles
from ridetally.runtime import default_settings
from tests.support import frame, get_query_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_normalize_headers_renames_columns_and_rejects_collisions():
    df = frame("a int, b int", [])
    assert normalize_headers(df.toDF(" Date ", "Bus Count")).columns == [
        "date",
        "bus_count",
    ]
    with pytest.raises(ValueError, match="date"):
        normalize_headers(df.toDF("date", "Date "))


def test_normalize_text_columns_changes_only_string_columns():
    df = frame("mode string, `a.b` string, n int", [(" BUS\t", None, 1)])
    assert collect_sorted_rows(normalize_text_columns(df)) == [("bus", None, 1)]


def test_unpivot_keeps_nulls_and_union_matches_by_name():
    wide_df = frame("id int, subway int, bus int", [(1, 5, None)])
    ferry_df = frame("ridership int, transport_type string", [(7, "ferry")])
    combined_df = union_by_name(
        [unpivot_modes(wide_df, ["id"], ["subway", "bus"]), ferry_df]
    )
    assert collect_sorted_rows(combined_df) == [
        (None, "ferry", 7),
        (1, "bus", None),
        (1, "subway", 5),
    ]


def test_deduplication_keeps_selected_row_with_null_value():
    df = frame(
        "key int, seq int, value int",
        [(1, 1, None), (1, 2, 5), (1, 3, 5), (1, 4, None)],
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], "seq")) == [(1, 1, None)]
    assert collect_sorted_rows(last_per_key(df, ["key"], "seq")) == [(1, 4, None)]
    assert collect_sorted_rows(deduplicate(df, "seq"), "seq") == [(1,), (2,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit", [0, joins.BROADCAST_LIMIT_BYTES], ids=["salted", "broadcast"]
)
def test_join_lookup_matches_plain_join(monkeypatch, how, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    df = frame(
        "key int, id int", [([1, 1, 1, 2, 3, None][n % 6], n) for n in range(600)]
    )
    lookup_df = frame("key int, name string", [(1, "hot"), (2, "cold"), (4, "unused")])
    joined_df = joins.join_lookup(df, lookup_df, ["key"], how)
    assert ("salt" in get_query_plan(joined_df)) == (limit == 0)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, ["key"], how)
    )


def test_skewed_key_is_spread_across_partitions(spark, monkeypatch):
    def get_max_partition_size(df):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    skewed_df = frame("key int, id int", [(1, n) for n in range(3000)])
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_max_partition_size(
                joins.join_lookup(skewed_df, frame("key int", [(1,)]), ["key"])
            )
            < 1000
        )
    monkeypatch.undo()
    assert (
        get_max_partition_size(with_position(skewed_df, ["id"], within=["key"])) < 1000
    )


def test_positions_are_consecutive_for_sparse_sort_keys():
    rng = Random(1)
    values = [-(2**63), 2**63 - 1, *range(300), *(2**n for n in range(20, 62))]
    pairs = [(rng.choice("aaaabc"), value) for value in values]
    df = frame("part string, value bigint", rng.sample(pairs, len(pairs)))

    expected_global = [
        (value, n, len(values)) for n, value in enumerate(sorted(values), 1)
    ]
    assert (
        collect_sorted_rows(
            with_position(df, ["value"]), "value", "position", "group_rows"
        )
        == expected_global
    )
    groups = [sorted(pair for pair in pairs if pair[0] == key) for key in "abc"]
    expected_per_group = [
        (*pair, n, len(group)) for group in groups for n, pair in enumerate(group, 1)
    ]
    assert (
        collect_sorted_rows(with_position(df, ["value"], within=["part"]))
        == expected_per_group
    )


def test_top_n_rows_and_rows_after_split_by_position():
    df = frame("seq int", [(n * n,) for n in range(10, 0, -1)])
    assert collect_sorted_rows(top_n_rows(df, "seq", 2)) == [(1, 1, 8), (2, 4, 8)]
    assert collect_sorted_rows(rows_after(df, ["seq"], 8)) == [(81,), (100,)]
    assert collect_sorted_rows(rows_after(df, ["seq"], 10)) == []


def test_histogram_quartiles_are_exact():
    rng = Random(2)
    groups = {
        size * 10
        + digits: [rng.randint(-(10**digits), 10**digits) for _ in range(size)]
        for size in [*range(1, 14), 500]
        for digits in (0, 2, 9)
    }
    df = frame(
        "key int, value bigint",
        [(k, v) for k, values in groups.items() for v in values],
    )
    histogram_df = df.groupBy("key", "value").agg(count("*").alias("frequency"))
    assert collect_sorted_rows(exact_quartiles(histogram_df, ["key"])) == [
        (key, len(values), *np.quantile(values, [0.25, 0.5, 0.75], method="hazen"))
        for key, values in sorted(groups.items())
    ]


def test_fingerprint_ignores_row_order_but_detects_data_changes():
    tables = {
        "base": [(1, None), (2, 3)],
        "reordered": [(2, 3), (1, None)],
        "null moved": [(None, 1), (2, 3)],
        "nan": [(1, math.nan), (2, 3)],
        "swapped": [(1, 3), (2, None)],
        "tripled": [(1, None), (2, 3), (2, 3), (2, 3)],
    }
    labeled_rows = [(name, *row) for name, rows in tables.items() for row in rows]
    df = frame("name string, a double, b double", labeled_rows)
    fingerprints = dict(
        collect_sorted_rows(df.groupBy("name").agg(fingerprint(["a", "b"])))
    )
    assert fingerprints.pop("reordered") == fingerprints["base"]
    assert len(set(fingerprints.values())) == len(fingerprints)
