"""Paginated feed services: a live HTTP client, and an offline replay of recorded responses.

A request is identified by `site_id` and `page_offset`. Both services pass its responses, one
attempt at a time, to a `RetryPolicy` on the executors, and return the last response per request,
even if it failed. Bodies are kept as raw text, so the same services fetch JSON and CSV.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from ridetally.operators.joins import join_lookup
from ridetally.runtime import ship_package
from ridetally.schemas import PAGE_SCHEMA
from ridetally.sources.pages import HTTP_OK, deduplicate_pages

REQUEST_KEY = ["site_id", "page_offset"]
# `ok` is true if the response was accepted. `record_count` is null unless the body was validated.
RESPONSE_SCHEMA = f"{PAGE_SCHEMA}, attempts bigint, record_count bigint, ok boolean"

# URL paths of an open-data portal's bulk download and paginated endpoints.
_DOWNLOAD_PATH = "/api/views/"
_PAGED_PATH = "/resource/"

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "site_id": pa.int64(),
        "page_offset": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "attempts": pa.int64(),
        "record_count": pa.int64(),
        "ok": pa.bool_(),
    }
)

Response = tuple[int | None, str | None]
Page = dict[str, Any]
# Returns the number of records in a body, or None if it is malformed.
BodyValidator = Callable[[str], int | None]

_PAGES_PER_BATCH = 64


class FeedService(Protocol):
    """Interface for fetching the pages of a feed."""

    def fetch(
        self, requests: DataFrame, validator: BodyValidator | None = None
    ) -> DataFrame:
        """Return the last response per request, with schema `RESPONSE_SCHEMA`."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retries with exponential backoff until a response is accepted. `max_attempts=None` is unlimited."""

    max_attempts: int | None = 5
    first_pause_seconds: float = 1.0

    def last_response(
        self, responses: Iterator[Page], validator: BodyValidator | None
    ) -> Page:
        """Consume responses until one is accepted or attempts run out, and return the last one.

        An accepted response has status 200. With a `validator`, its body must also be well-formed
        and contain at least the request's `min_records`, if set.
        """
        backoff_seconds = self.first_pause_seconds
        for attempt, page in enumerate(islice(responses, self.max_attempts), start=1):
            ok = page["http_status"] == HTTP_OK
            record_count = None
            if ok and validator:
                record_count = validator(page["body"] or "")
                ok = record_count is not None and record_count >= page.get(
                    "min_records", 0
                )
            if ok or attempt == self.max_attempts:
                break
            time.sleep(backoff_seconds)
            backoff_seconds *= 2
        return page | {"attempts": attempt, "record_count": record_count, "ok": ok}


def http_get(url: str, timeout_seconds: float = 60) -> Response:
    """Send a GET request and return (status, body), or (None, None) if no complete response arrives."""
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )
    except HTTPError as error:
        return error.code, error.reason
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpService:
    """Executor-side client for an open-data API paginated with `$limit` and `$offset`.

    `url` identifies the dataset and may contain `{site_id}`. Each request also needs a `page_size`
    and the `page_id` to assign to its response. At most `connections` requests run concurrently.
    """

    url: str
    page_format: str
    connections: int = 16
    retry: RetryPolicy = RetryPolicy()
    get: Callable[[str], Response] = http_get

    def page_url(self, site_id: int, page_offset: int, page_size: int) -> str:
        """Build the URL of one page. Ordering by row id keeps pages from overlapping."""
        parts = urlsplit(self.url.replace("{site_id}", str(site_id)))
        if _DOWNLOAD_PATH in parts.path:
            parts = parts._replace(
                path=parts.path.replace(_DOWNLOAD_PATH, _PAGED_PATH), query=""
            )
        suffix = f".{self.page_format}"
        paging_params = {"$limit": page_size, "$offset": page_offset, "$order": ":id"}
        query = "&".join(
            filter(None, [parts.query, urlencode(paging_params, safe="$:")])
        )
        return parts._replace(
            path=parts.path.removesuffix(suffix) + suffix, query=query
        ).geturl()

    def fetch(
        self, requests: DataFrame, validator: BodyValidator | None = None
    ) -> DataFrame:
        """Return the last response per request. Every action on the result calls the API again."""
        partitioned = requests.repartition(self.connections, *REQUEST_KEY)
        return _ask(
            partitioned, lambda rows: map(self._responses, rows), self.retry, validator
        )

    def _responses(self, request: Page) -> Iterator[Page]:
        url = self.page_url(*(request[name] for name in (*REQUEST_KEY, "page_size")))
        while True:
            status, body = self.get(url)
            now = datetime.now(UTC).replace(tzinfo=None)
            yield request | {"fetched_at": now, "http_status": status, "body": body}


@dataclass(frozen=True)
class RecordedService:
    """Replays each request's responses from a table of recorded pages, in `page_id` order."""

    pages: DataFrame
    retry: RetryPolicy = RetryPolicy(max_attempts=None, first_pause_seconds=0)

    def fetch(
        self, requests: DataFrame, validator: BodyValidator | None = None
    ) -> DataFrame:
        """Return the last response per request. Requests that were never recorded are omitted."""
        return self._replay(
            join_lookup(self.pages, requests.drop("page_id"), REQUEST_KEY), validator
        )

    def fetch_all(self, validator: BodyValidator | None = None) -> DataFrame:
        """Return the last response for every recorded request."""
        return self._replay(self.pages, validator)

    def _replay(self, pages: DataFrame, validator: BodyValidator | None) -> DataFrame:
        def group_by_request(rows: Iterator[Page]) -> Iterator[Iterator[Page]]:
            return map(itemgetter(1), groupby(rows, itemgetter(*REQUEST_KEY)))

        # With unlimited attempts, a request can have any number of responses. They are then split
        # across range partitions, and the partial attempt counts are summed up to the first success.
        sort_cols = [*REQUEST_KEY, "page_id"]
        partitioned = deduplicate_pages(pages).repartitionByRange(
            *(sort_cols if self.retry.max_attempts is None else REQUEST_KEY)
        )
        partial_results = _ask(
            partitioned.sortWithinPartitions(*sort_cols),
            group_by_request,
            self.retry,
            validator,
        )
        request_window = Window.partitionBy(*REQUEST_KEY)
        first_success_id = F.min(when(col("ok"), col("page_id"))).over(request_window)
        window_cols = {
            "attempts": F.sum("attempts").over(request_window.orderBy("page_id")),
            "last": coalesce(first_success_id, F.max("page_id").over(request_window)),
        }
        return (
            partial_results.withColumns(window_cols)
            .filter("page_id = last")
            .drop("last")
        )


def _ask(
    rows: DataFrame,
    transport: Callable[[Iterator[Page]], Iterator[Iterator[Page]]],
    retry: RetryPolicy,
    validator: BodyValidator | None,
) -> DataFrame:
    """Fetch with retries on the executors. `transport` maps a partition to each request's responses."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses_per_request = transport(
            row for batch in batches for row in batch.to_pylist()
        )
        pages = (
            retry.last_response(responses, validator)
            for responses in responses_per_request
        )
        while chunk := list(islice(pages, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _RESPONSE_ARROW_SCHEMA)

    ship_package(rows.sparkSession)
    return rows.mapInArrow(fetch_partition, RESPONSE_SCHEMA)
