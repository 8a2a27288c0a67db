"""A single job that fetches the feeds and refreshes the warehouse per site."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from ridetally.feeds.cleaning import lenient
from ridetally.feeds.definitions import FEEDS, Feed, union_feeds
from ridetally.feeds.extract import extract_feeds, quarantine
from ridetally.feeds.transform import transform_without_file
from ridetally.functions.numbers import sum_or_zero
from ridetally.operators.joins import Lookup
from ridetally.plans.etl import as_batch
from ridetally.runtime import cached, checkpoint, materialize, run_concurrently
from ridetally.schemas import REPORTING_YEARS, YearSpan
from ridetally.warehouse.loads import replace_sites
from ridetally.warehouse.tables import FACTS, Warehouse

# Fetches one feed, and returns the last response to each request, as `crawl` does.
FeedSource = Callable[[Feed], DataFrame]


def fetch_and_refresh(
    warehouse: Warehouse,
    source: FeedSource,
    output_dir: str,
    years: YearSpan = REPORTING_YEARS,
) -> DataFrame:
    """Overwrite the facts of each site whose requests all succeeded; leave other sites unchanged.

    Returns each site's `outcome` (`refreshed`, `feed_down` or `not_asked`), its `attempts` and
    `unanswered` request counts, and its `stored_rows` and `stored_total` after the refresh. Failed
    requests and rows rejected by lenient cleaning are quarantined in `output_dir`.
    """
    fetch_actions = [
        partial(lambda feed: materialize(source(feed), "responses"), feed)
        for feed in FEEDS
    ]
    responses = dict(zip(FEEDS, run_concurrently(warehouse.spark, *fetch_actions)))
    requests_df = union_feeds(responses, lambda df, _: df)
    agg_exprs = F.sum("attempts").alias("attempts"), count_if(~col("ok")).alias(
        "unanswered"
    )
    request_stats = checkpoint(requests_df.groupBy("site_id").agg(*agg_exprs))
    quarantine(requests_df.filter("NOT ok"), output_dir, "unanswered_requests")

    complete_sites = Lookup(
        request_stats.filter("unanswered = 0").select("site_id"), ["site_id"]
    )
    pages = {
        feed: complete_sites.join_to(df, "left_semi") for feed, df in responses.items()
    }
    raw_feeds = extract_feeds(pages, output_dir, tidy_keys=True)
    with cached(
        transform_without_file(raw_feeds, output_dir, lenient, years)
    ) as clean_df:
        replace_sites(
            warehouse, as_batch(clean_df, "fetched feeds"), complete_sites.table
        )
    return _build_site_report(request_stats, warehouse.read(FACTS))


def _build_site_report(request_stats: DataFrame, facts: DataFrame) -> DataFrame:
    fact_stats = facts.groupBy("site_id").agg(
        count("*").alias("stored_rows"), sum_or_zero("ridership").alias("stored_total")
    )
    unanswered = col("unanswered")
    outcome = when(unanswered == 0, "refreshed").when(unanswered > 0, "feed_down")
    metric_cols = ["attempts", "unanswered", "stored_rows", "stored_total"]
    return request_stats.join(fact_stats, "site_id", "full").select(
        "site_id",
        outcome.otherwise("not_asked").alias("outcome"),
        *[zeroifnull(name).alias(name) for name in metric_cols],
    )
