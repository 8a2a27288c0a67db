"""Tests for CSV directories, published tables, the database export and the shared folder."""

from itertools import product

import pytest
from ridetally.schemas import MODE_SCHEMA
from ridetally.sources.csv_files import write_and_read_csv, scan_csv
from ridetally.sources.releases import Table, latest_release, release_log
from ridetally.sources.tables import read_facts, read_summary
from tests.support import day, frame, collect_sorted_rows

DAYS = Table("days", "date date, riders int", by_year=True)


def test_csv_round_trip_preserves_strings(output_dir):
    tokens = [
        "",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        "#",
        "\0",
        "\N{BYTE ORDER MARK}",
        "é",
        "NA",
    ]
    values = [None, "x" * 100_000, *map("".join, product(tokens, repeat=3))]
    df = frame(
        "first string, n int, last string", [(v, n, v) for n, v in enumerate(values)]
    )
    write_and_read_csv(df.limit(3), output_dir)
    assert collect_sorted_rows(
        write_and_read_csv(df, output_dir)
    ) == collect_sorted_rows(df)


def test_scan_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text(" A ,b\r\n007,N/A\r\n")
    assert scan_csv(spark, str(tmp_path)).toArrow().to_pylist() == [
        {"a": "007", "b": None}
    ]
    (tmp_path / "2.csv").write_text("b, A \n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        scan_csv(spark, str(tmp_path)).collect()


def test_draft_is_invisible_until_published_and_old_releases_stay_readable(
    spark, output_dir
):
    draft = latest_release(spark, output_dir).draft()
    draft.append(DAYS, frame(DAYS.schema, [("2020-01-01", 1), ("2021-01-01", 2)]))
    assert collect_sorted_rows(latest_release(spark, output_dir).read(DAYS)) == []
    first_release = draft.publish()

    draft = first_release.draft()
    draft.clear(DAYS, [2021])
    draft.append(DAYS, frame(DAYS.schema, [("2021-06-01", 3)]))
    draft.publish()
    latest = latest_release(spark, output_dir)
    assert collect_sorted_rows(latest.read(DAYS), "riders") == [(1,), (3,)]
    assert collect_sorted_rows(latest.read(DAYS, [2020])) == [(day("2020-01-01"), 1)]
    assert collect_sorted_rows(first_release.read(DAYS), "riders") == [(1,), (2,)]


def test_only_first_concurrent_draft_is_published(spark, output_dir):
    for version in range(1, 10):
        first_draft, conflicting_draft = (
            latest_release(spark, output_dir).draft() for _ in range(2)
        )
        first_draft.publish(square=version * version)
        with pytest.raises(FileExistsError):
            conflicting_draft.publish(square=0)
    log_df = release_log(spark, output_dir, "square int")
    assert collect_sorted_rows(log_df) == [(n, n * n) for n in range(1, 10)]


@pytest.fixture
def stored_tables(spark, awkward_dir):
    facts_df = read_facts(spark, awkward_dir)
    mode_names = {
        mode for (mode,) in collect_sorted_rows(facts_df, "transport_type")
    } | {"bus "}
    return (
        facts_df,
        read_summary(spark, awkward_dir),
        frame(MODE_SCHEMA, enumerate(sorted(mode_names))),
    )
