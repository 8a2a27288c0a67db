import gzip
import hashlib
import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from ridetally.llm import capture_index, urls
from ridetally.llm.duckdb_sql import ARCHIVED_PAGES
from ridetally.llm.queries import archived_pages
from ridetally.llm.warc_records import Record
from ridetally.llm.web_archive import write_archive
from ridetally.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, PAGE_SCHEMA, with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_sorted_rows, run_sql

LARGE, SMALL = "é" * 500, "x" * 999
ROWS = [
    *[
        (n, f"https://blog.example.com/{n}", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    *[(n, f"http://example.com:8080/{n}", LARGE) for n in (20, 22, 22, 21, None)],
    *[(n, "http://example.community/", SMALL) for n in (30, 31)],
    *[(n, "http://busy.example.org/", f"visit {n}") for n in range(100, 300)],
    *[(n, f"http://example.net/{n}", f"page {n}") for n in range(300, 500)],
    (40, None, "WARC/1.1\r\n\r\nContent-Length: 0\r\n\r\n"),
    (41, "", "no address"),
]


def make_urls_df(*url_values):
    return frame("url string", [(url,) for url in url_values])


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = with_conflicting_columns(frame(PAGE_SCHEMA, ROWS))
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    web_archive = write_archive(pages_df, archive_dir, file_bytes=9000, block_lines=5)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return web_archive


def test_sort_keys():
    expected_keys = {
        "HTTPS://user@WWW.Blog.Example.com:443/A?z=1&b=2#top": "com,example,blog)/A?b=2&z=1",
        "http://example.com.:8080": "com,example:8080)/",
        "no url": ")no url",
        None: ")/",
    }
    assert (
        dict(make_urls_df(*expected_keys).select("url", urls.sort_key("url")).collect())
        == expected_keys
    )


def test_edge_case_pages_round_trip(archive):
    expected_df = frame(
        PAGE_SCHEMA, [(page_id, url, html or "") for page_id, url, html in ROWS]
    )
    assert collect_sorted_rows(archive.pages(expected_df)) == collect_sorted_rows(
        expected_df
    )


def test_only_large_duplicates_become_revisits_of_max_page_id(archive):
    captures_df = archive.lookup(frame(PAGE_SCHEMA, ROWS)).filter(
        "payload_bytes IN (999, 1000)"
    )
    assert collect_sorted_rows(captures_df, "page_id", "record_type", "refers_to") == [
        *[(page_id, "revisit", 22) for page_id in (None, 20, 21)],
        *[(page_id, "response", None) for page_id in (22, 22, 30, 31)],
    ]


def test_lookups_by_url_and_by_domain(archive):
    urls_df = make_urls_df(
        "https://busy.example.org", "http://www.example.net/333", "http://zz.zz/"
    )
    captures_df = archive.lookup(urls_df)
    assert collect_sorted_rows(captures_df, "page_id") == [
        (n,) for n in [*range(100, 300), 333]
    ]
    domain_page_ids = [None, *range(len(EDGE_CASE_TEXTS)), 20, 21, 22, 22]
    assert collect_sorted_rows(archive.domain("Example.com"), "page_id") == [
        (n,) for n in domain_page_ids
    ]


def test_lookup_reads_at_most_two_blocks_of_one_shard(spark, archive, monkeypatch):
    key = "net,example)/333"
    read_block_spy = Mock(wraps=capture_index._read_block)
    monkeypatch.setattr(capture_index, "_read_block", read_block_spy)
    shards = spark.read.parquet(f"{archive.folder}/manifest").collect()
    (shard_name,) = [
        shard.name for shard in shards if shard.first_key <= key <= shard.last_key
    ]
    assert (
        len(list(capture_index.search_shard(archive.folder, shard_name, [(key, key)])))
        == 1
    )
    assert 1 <= read_block_spy.call_count <= 2
    assert sum(shard.last_key == "org,example,busy)/" for shard in shards) > 1


def test_files_are_valid_warc_and_revisits_reference_existing_records(archive):
    headers = []
    for path in Path(archive.folder.removeprefix("file:"), "warc").iterdir():
        content = gzip.decompress(path.read_bytes())
        while content:
            header, _, content = content.partition(b"\r\n\r\n")
            version, *fields = header.decode().split("\r\n")
            headers.append(dict(field.split(": ", 1) for field in fields))
            content = content[int(headers[-1]["Content-Length"]) :]
            assert version == "WARC/1.1" and content.startswith(b"\r\n\r\n")
            assert re.fullmatch(r"\d{4}-\d\d-\d\dT[\d:]{8}Z", headers[-1]["WARC-Date"])
            content = content[4:]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    referenced_ids = {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    }
    assert (
        len(headers) == len(ROWS)
        and len(referenced_ids) == 1
        and referenced_ids <= response_ids
    )


def test_rejects_payload_with_digest_mismatch():
    # Simulate data corruption.
    record = Record(
        1, None, "response", 4, hashlib.sha1(b"sent").hexdigest(), None, None, b"came"
    )
    with pytest.raises(ValueError, match="digest"):
        Record.from_bytes(record.to_bytes("2024-01-01T00:00:00Z"))


@pytest.mark.parametrize("rows", [None, ROWS, []], ids=["sample", "odd", "empty"])
def test_query_matches_reference_sql(spark, rows, sample_dir, output_dir):
    if rows is not None:
        frame(PAGE_SCHEMA, rows).write.parquet(table_path(output_dir, "pages"))
    input_dir = sample_dir if rows is None else output_dir
    assert_same_rows(
        archived_pages(spark, input_dir).toArrow(), run_sql(ARCHIVED_PAGES, input_dir)
    )
