"""Test the strict and lenient cleaning policies and the files written by the transform stage."""

from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from ridetally.feeds.cleaning import clean_feeds, lenient, strict
from ridetally.feeds.definitions import FERRY, SUBWAY_BUS
from ridetally.feeds.transform import CLEAN_FOLDER, UnreadableFeedError, transform
from ridetally.plans.etl import as_batch
from tests.golden_feeds import make_raw_feeds
from tests.support import collect_sorted_rows

DATE = "2021-03-01"


@pytest.mark.parametrize(
    ("subway_bus", "ferry", "strictly", "leniently"),
    [
        ([], [(DATE, "5", None, "9")], [], [5]),
        ([], [(DATE, None, None, "9")], [], [0]),
        ([], [(DATE, "abc", "5", "9")], [], [5]),
        ([], [(DATE, "1", "2", None)], [], [3]),
        ([], [(DATE, "1", "2", "9"), (DATE, "2", "1", "9")], [3, 3], [3]),
        ([], [(DATE, "1", "2", "9"), ("03/01/2021", "1.0", "+2", "9")], [3], [3]),
        ([(DATE, "abc", "5")], [], [], [None, 5]),
        ([(DATE, None, "5")], [], [], []),
        (
            [(DATE, "1", "2"), (DATE, "1.0", "2"), (DATE, "1", "2")],
            [],
            [1, 1, 2, 2],
            [1, 1, 2, 2],
        ),
    ],
)
def test_cleaning_policies(subway_bus, ferry, strictly, leniently):
    for policy, expected in [(strict, strictly), (lenient, leniently)]:
        clean_df = clean_feeds(make_raw_feeds(subway_bus, ferry), policy)
        assert [
            value for (value,) in collect_sorted_rows(clean_df, "ridership")
        ] == expected


def test_overwrites_clean_file_and_quarantines_invalid_rows(spark, output_dir):
    assert transform(make_raw_feeds(), output_dir).count() == 13
    invalid_rows = [("soon", "1", "2"), (DATE, "12d", "2"), (DATE, "N/A", "2")]
    transform(make_raw_feeds(invalid_rows, [("03/01/2021", "1", "2", "9")]), output_dir)

    files = Path(output_dir, CLEAN_FOLDER).glob("*.csv")
    assert {line for file in files for line in file.read_text().splitlines()} == {
        "transport_type,seq,site_id,date,ridership,year",
        "ferry,0,1,2021-03-01,3.0,2021",
    }
    quarantined_df = spark.read.parquet(
        f"{output_dir}/quarantine/{SUBWAY_BUS.raw_table}"
    )
    expected_reasons = [(0, "bad_date"), (1, "bad_count"), (2, "missing_value")]
    assert collect_sorted_rows(quarantined_df, "seq", "reason") == expected_reasons


@pytest.mark.parametrize(
    "counts", [[], [None, "", "junk", "-0", "0.005", "7", "7", "9" * 400]]
)
def test_cached_rows_match_clean_file(output_dir, counts):
    # The edge-case counts are synthetic. Each row is also included with a null site_id.
    base_feeds = make_raw_feeds(
        [(DATE, n, "1") for n in counts], [(DATE, n, n, "9") for n in counts]
    )
    raw_feeds = {
        feed: df.union(df.withColumn("site_id", lit(None)))
        for feed, df in base_feeds.items()
    }
    file_df = transform(raw_feeds, f"{output_dir}/landed")
    with ExitStack() as caches:
        cached_df = transform(raw_feeds, f"{output_dir}/kept", caches=caches)
        assert (cached_df.dtypes, collect_sorted_rows(cached_df)) == (
            file_df.dtypes,
            collect_sorted_rows(file_df),
        )
        assert (
            as_batch(cached_df, "kept").fingerprint
            == as_batch(file_df, "landed").fingerprint
        )


def test_missing_column_or_disallowed_invalid_value_fails_before_any_write(output_dir):
    raw_feeds = make_raw_feeds()
    with pytest.raises(AnalysisException, match="sailings"):
        transform({**raw_feeds, FERRY: raw_feeds[FERRY].drop("sailings")}, output_dir)
    with pytest.raises(UnreadableFeedError, match="bad_count"):
        transform(make_raw_feeds([(DATE, "abc", "5")]), output_dir, stop_at_junk=True)
    assert not Path(output_dir).exists()


def test_lenient_policy_normalizes_headers_and_allows_missing_sailings_column(
    output_dir,
):
    raw_feeds = {
        feed: df.toDF(*[f" {name.replace('_', ' ').title()}" for name in df.columns])
        for feed, df in make_raw_feeds().items()
    }
    raw_feeds[FERRY] = raw_feeds[FERRY].drop(" Sailings")
    assert transform(raw_feeds, output_dir, lenient).count() == 14
