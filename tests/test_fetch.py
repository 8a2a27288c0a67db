"""Tests for pagination and retries, using a fake API instead of the network."""

import json
from collections import Counter
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from ridetally import cli
from ridetally.feeds.definitions import FEEDS, FERRY, SUBWAY_BUS, Feed
from ridetally.feeds.extract import extract_feed
from ridetally.feeds.fetch import crawl, find_incomplete_sites, land_responses
from ridetally.schemas import LINE_SCHEMA, PAGE_SCHEMA
from ridetally.sources import services
from ridetally.sources.services import (
    HttpService,
    RecordedService,
    RetryPolicy,
    http_get,
)
from ridetally.sources.tables import read_table
from ridetally.warehouse.lines import Batch
from ridetally.warehouse.loads import replace_all
from ridetally.warehouse.tables import SUMMARY
from tests.support import frame, collect_sorted_rows

URL = "https://feeds.invalid/resource/riders?site={site_id}"
BROKEN_SITE = 99


@dataclass
class FlakyApi:
    """Fake API where site n has n records. Each page times out once; `BROKEN_SITE` always fails.

    Pages whose (site, offset) is in `always_cut` return a truncated body with status 200. Pages
    with an empty marker file in the `cut_once` directory are truncated only the first time.
    """

    always_cut: tuple = ()
    cut_once: Path | None = None
    cut_at: int = -25
    calls: Counter = field(default_factory=Counter)

    def __call__(self, url: str):
        self.calls[url] += 1
        query = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        site, offset, limit = (
            int(query[name]) for name in ("site", "$offset", "$limit")
        )
        if self.calls[url] == 1:
            return None, None
        if site == BROKEN_SITE:
            return 503, "Service Unavailable"
        records = [
            [date, "10", "20"] for date in get_site_dates(site)[offset : offset + limit]
        ]
        if ".json" in url:
            body = json.dumps(
                [dict(zip(SUBWAY_BUS.fields, record)) for record in records]
            )
        else:
            body = "\n".join(map(",".join, [FERRY.required_fields, *records]))
        return 200, body[: self.cut_at] if self.is_cut(site, offset) else body

    def is_cut(self, site: int, offset: int) -> bool:
        marker = self.cut_once and self.cut_once / f"{site}-{offset}"
        if marker and marker.exists() and not marker.read_text():
            return bool(marker.write_text("done"))
        return (site, offset) in self.always_cut


def get_site_dates(site: int) -> list[str]:
    return [f"2021-03-{n + 1:02d}" for n in range(site)]


def service(url: str, page_format: str, connections: int = 2, **faults) -> HttpService:
    return HttpService(
        url, page_format, connections, RetryPolicy(3, 0), FlakyApi(**faults)
    )


def make_sites_df(*sites: int):
    return frame("site_id bigint", [(site,) for site in sites])


def fetched(feed: Feed, sites: list[int], **options):
    return crawl(
        service(URL, feed.page_format), feed, make_sites_df(*sites), 4, **options
    )


def extract_site_dates(pages_df, feed: Feed, output_dir: str) -> list[tuple]:
    records_df = extract_feed(pages_df, feed, output_dir)
    sorted_rows = collect_sorted_rows(
        records_df, "site_id", "page_id", "record_no", "date"
    )
    return [(site, date) for site, _, _, date in sorted_rows]


@pytest.fixture
def command(tmp_path, monkeypatch):
    """Return a function that runs a CLI fetch command for the given sites against the fake API."""
    monkeypatch.setattr(service, "connections", 2, raising=False)
    monkeypatch.setattr(cli, "HttpService", service)

    def run(sites: list[int], *arguments: str) -> int:
        make_sites_df(*sites).write.parquet(f"{tmp_path}/sites", "overwrite")
        return cli.main(
            [*arguments, "--sites", f"{tmp_path}/sites", "--page-size", "4"]
        )

    return run


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_fetches_each_record_once_in_order(spark, output_dir, feed):
    landed_df = land_responses(
        fetched(feed, [0, 3, 4, 4, 21, BROKEN_SITE]), feed, output_dir
    )
    assert set(
        collect_sorted_rows(landed_df.filter("ok"), "attempts", "http_status")
    ) == {(2, 200)}
    failed = collect_sorted_rows(
        landed_df.filter("NOT ok"), "site_id", "page_offset", "attempts", "http_status"
    )
    assert failed == [(BROKEN_SITE, 0, 3, 503), (BROKEN_SITE, 4, 3, 503)]
    records = extract_site_dates(
        read_table(spark, output_dir, feed.pages_table), feed, output_dir
    )
    assert records == [
        (site, date) for site in (3, 4, 21) for date in get_site_dates(site)
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_truncated_page_is_retried_or_site_is_reported_incomplete(
    tmp_path, output_dir, feed
):
    for marker_name in (
        "9-0",
        "10-4",
        "11-8",
        "12-8",
    ):  # Covers first, middle and last pages
        (tmp_path / marker_name).touch()
    always_truncated = ((13, 0), (14, 4), (15, 12))
    flaky_service = service(
        URL, feed.page_format, always_cut=always_truncated, cut_once=tmp_path
    )
    responses_df = crawl(flaky_service, feed, make_sites_df(*range(9, 16)), 4)
    assert collect_sorted_rows(find_incomplete_sites(responses_df)) == [
        (13, 1),
        (14, 1),
        (15, 1),
    ]
    assert extract_site_dates(responses_df, feed, output_dir) == [
        (site, date)
        for site in range(9, 16)
        for index, date in enumerate(get_site_dates(site))
        if (site, index - index % 4) not in always_truncated
    ]


def test_page_truncated_to_header_does_not_stop_pagination(tmp_path, output_dir):
    (tmp_path / "12-0").touch()
    header = ",".join(FERRY.required_fields)
    flaky_service = service(URL, "csv", cut_once=tmp_path, cut_at=len(header))
    responses_df = crawl(flaky_service, FERRY, make_sites_df(12), 4)
    assert extract_site_dates(responses_df, FERRY, output_dir) == [
        (12, date) for date in get_site_dates(12)
    ]


def test_row_limit_applies_per_site(output_dir):
    records_df = extract_feed(
        fetched(SUBWAY_BUS, [3, 21], row_limit=10), SUBWAY_BUS, output_dir
    )
    assert collect_sorted_rows(records_df.groupBy("site_id").count()) == [
        (3, 3),
        (21, 10),
    ]


def test_recorded_service_replays_only_requested_sites():
    recorded_df = fetched(SUBWAY_BUS, [3, 7])
    replayed_df = crawl(RecordedService(recorded_df), SUBWAY_BUS, make_sites_df(7), 4)
    assert collect_sorted_rows(replayed_df, "page_id", "body") == collect_sorted_rows(
        recorded_df.filter("site_id = 7"), "page_id", "body"
    )


def test_heavily_retried_request_is_split_across_tasks(many_tasks, monkeypatch):
    def spy_ask(*args):
        ask_results.append(original_ask(*args))
        return ask_results[-1]

    responses = [
        (n, 1, 0, "2025-01-01", 200 if n > 700 else 503, "") for n in range(1, 900)
    ]
    pages_df = frame(PAGE_SCHEMA, responses * 2)
    ask_results = []
    original_ask = services._ask
    monkeypatch.setattr(services, "_ask", spy_ask)
    columns = ["page_id", "attempts", "ok"]
    assert collect_sorted_rows(RecordedService(pages_df).fetch_all(), *columns) == [
        (701, 701, True)
    ]
    assert max(collect_sorted_rows(ask_results[0], "attempts")) < (300,)
    assert collect_sorted_rows(
        RecordedService(pages_df, RetryPolicy(5, 0)).fetch_all(), *columns
    ) == [(5, 5, False)]


def test_second_fetch_appends_with_new_page_ids(spark, command, output_dir):
    assert command([3, BROKEN_SITE], "fetch", URL, output_dir, "--feed", "ferry") == 1
    assert command([4], "fetch", URL, output_dir, "--feed", "ferry") == 0
    pages = collect_sorted_rows(
        read_table(spark, output_dir, FERRY.pages_table), "page_id", "site_id"
    )
    assert len(dict(pages)) == len(pages)
    assert [site for _, site in pages if site != BROKEN_SITE] == [3, 3, 3, 4, 4]


def test_fetch_and_refresh_updates_only_successfully_fetched_sites(
    command, warehouse, output_dir
):
    lines = [
        (site, site, "2020-01-01", 1, "tram", 2020) for site in (0, 2, 50, BROKEN_SITE)
    ]
    replace_all(warehouse, Batch.of(frame(LINE_SCHEMA, lines)))
    locations = URL, URL, output_dir, warehouse.root
    assert command([0, 2, BROKEN_SITE], "fetch-and-refresh", *locations) == 1
    assert collect_sorted_rows(
        warehouse.read(SUMMARY), "site_id", "transport_type", "total_ridership"
    ) == [
        *[(2, "bus", 40), (2, "ferry", 60), (2, "subway", 20)],
        *[(50, "tram", 1), (BROKEN_SITE, "tram", 1)],
    ]


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        ("/resource/site-{site_id}", "/resource/site-7.csv?"),
        ("/resource/riders.csv?site={site_id}", "/resource/riders.csv?site=7&"),
        ("/api/views/riders?accessType=DOWNLOAD", "/resource/riders.csv?"),
    ],
)
def test_builds_page_url(url, expected):
    page_url = HttpService(f"https://feeds.invalid{url}", "csv").page_url(7, 40, 20)
    assert page_url == f"https://feeds.invalid{expected}$limit=20&$offset=40&$order=:id"


def test_http_get_returns_no_status_for_unreachable_url(tmp_path):
    assert http_get((tmp_path / "absent").as_uri()) == (None, None)
