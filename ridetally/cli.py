"""Command-line interface with one subcommand per job. Paths may be on any Hadoop file system."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridetally.catalog import discover_queries
from ridetally.dashboard.publish import publish_warehouse
from ridetally.feeds.cleaning import POLICIES
from ridetally.feeds.definitions import FEEDS, Feed, read_pages
from ridetally.feeds.extract import extract_feeds, read_extracted
from ridetally.feeds.fetch import (
    PAGE_SIZE,
    crawl,
    find_incomplete_sites,
    land_responses,
    get_last_page_id,
)
from ridetally.feeds.transform import transform
from ridetally.operators.columns import normalize_text_columns
from ridetally.plans.etl import refresh, run_etl
from ridetally.plans.site_refresh import fetch_and_refresh
from ridetally.schemas import LINE_SCHEMA, REPORTING_YEARS, SINGLE_SITE
from ridetally.session import build_session
from ridetally.sources.database import Database
from ridetally.sources.releases import latest_release
from ridetally.sources.services import HttpService
from ridetally.sources.upkeep import compact, find_orphaned_folders
from ridetally.streaming.facts import start_load_stream
from ridetally.streaming.runs import read_file_stream
from ridetally.warehouse import loads
from ridetally.warehouse.export import export_tables
from ridetally.warehouse.lines import Batch, read_lines
from ridetally.warehouse.tables import FACTS, MODES, SUMMARY, Warehouse

# A command returns its exit status, or None for success.
Command = Callable[[SparkSession, Namespace], int | None]

_FEEDS = {feed.name: feed for feed in FEEDS}
_LOADS = {
    "changed": loads.load_if_changed,
    "tail": lambda warehouse, batch: loads.load_if_changed(
        warehouse, batch, tail_only=True
    ),
    "append": loads.append_unseen,
    "replace": loads.replace_all,
    "corrections": loads.apply_corrections,
}


def _crawl(
    spark: SparkSession, args: Namespace, feed: Feed, url: str, after_page_id: int = 0
) -> DataFrame:
    default_site_df = spark.range(SINGLE_SITE, SINGLE_SITE + 1).toDF("site_id")
    sites = spark.read.parquet(args.sites) if args.sites else default_site_df
    service = HttpService(url, feed.page_format, args.connections)
    return crawl(service, feed, sites, args.page_size, args.row_limit, after_page_id)


def _fetch(spark: SparkSession, args: Namespace) -> int:
    """Fetch a feed's pages over HTTP and append them to OUTPUT; fails if a site is incomplete."""
    feed = _FEEDS[args.feed]
    responses_df = _crawl(
        spark, args, feed, args.url, get_last_page_id(spark, feed, args.output)
    )
    land_responses(responses_df, feed, args.output)
    return _report_sites(find_incomplete_sites(responses_df), "were not fetched whole")


def _fetch_and_refresh(spark: SparkSession, args: Namespace) -> int:
    """Fetch both feeds and refresh each fully fetched site; fails if any site is incomplete."""

    def fetch_feed(feed: Feed) -> DataFrame:
        return _crawl(spark, args, feed, getattr(args, f"{feed.name}_url"))

    sites = fetch_and_refresh(
        Warehouse(spark, args.warehouse), fetch_feed, args.output, args.span
    )
    return _report_sites(
        sites.filter("outcome = 'feed_down'"), "keep their earlier facts"
    )


def _report_sites(sites: DataFrame, message: str) -> int:
    if count := sites.count():
        print(f"{count} sites {message}")
        sites.show()
    return int(count > 0)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the records from fetched pages and write them as CSV."""
    extract_feeds(read_pages(spark, args.input), args.output)


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Clean the extracted records and write them to a single CSV file."""
    raw_feeds = read_extracted(spark, args.input)
    transform(
        raw_feeds, args.output, POLICIES[args.policy], args.span, args.stop_at_junk
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a clean CSV or Parquet file into a warehouse."""
    lines_df = read_lines(spark, args.file)
    batch = Batch.of(
        normalize_text_columns(lines_df) if args.tidy_modes else lines_df, args.file
    )
    if args.all_or_nothing:
        batch.require_valid()
    warehouse = Warehouse(spark, args.warehouse, args.consecutive_ids)
    print(_LOADS[args.how](warehouse, batch))
    warehouse.row_counts().show()


def _reload_year(spark: SparkSession, args: Namespace) -> None:
    """Replace one year of a warehouse from a clean file."""
    lines_df = read_lines(spark, args.file)
    print(loads.replace_year(Warehouse(spark, args.warehouse), lines_df, args.year))


def _etl(spark: SparkSession, args: Namespace) -> None:
    """Extract, transform and load fetched pages into OUTPUT/warehouse."""
    result = run_etl(spark, args.input, args.output, args.span)
    print(result.load, result.row_counts, sep="\n")


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Replace a warehouse's facts with data from fetched pages, using lenient cleaning."""
    result = refresh(
        Warehouse(spark, args.warehouse), args.input, args.output, args.span
    )
    print(result.message)
    return int(not result.succeeded)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream files from a landing folder into a warehouse, loading each file once."""
    reader_options = args.files_per_batch, args.format, args.multi_line
    lines_df = read_file_stream(spark, args.landing, LINE_SCHEMA, *reader_options)
    warehouse = Warehouse(spark, args.warehouse)
    start_load_stream(
        lines_df, warehouse, args.checkpoint, args.every
    ).awaitTermination()


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from the stored tables in a data folder, without copying them."""
    Warehouse(spark, args.warehouse).adopt(args.input)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small folders of a warehouse or a stopped stream, and list orphaned folders."""
    for folder in find_orphaned_folders(
        compact(latest_release(spark, args.root), args.max_folders)
    ):
        print(folder)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard panels for a selection of a warehouse's facts."""
    warehouse = Warehouse(spark, args.warehouse)
    publish_warehouse(warehouse, args.output, args.years, args.modes, args.search)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Sync a warehouse to the database at a JDBC URL, writing only the differences."""
    snapshot = Warehouse(spark, args.warehouse).existing()
    tables = [snapshot.read(table) for table in (FACTS, SUMMARY, MODES)]
    print(*export_tables(Database(spark, args.url), *tables), sep="\n")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder, a warehouse or the output of etl."""
    result_df = discover_queries()[args.name](spark, args.input)
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("ridetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *positional_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    fetch_parser = add_command("fetch", _fetch, "url", "output")
    fetch_parser.add_argument("--feed", choices=_FEEDS, required=True)
    url_args = [f"{name}_url" for name in _FEEDS]
    fetch_refresh_parser = add_command(
        "fetch-and-refresh", _fetch_and_refresh, *url_args, "output", "warehouse"
    )
    for job_parser in (fetch_parser, fetch_refresh_parser):
        job_parser.add_argument(
            "--sites", help="Parquet table of the site_id values to put into the URL"
        )
        job_parser.add_argument("--page-size", type=int, default=PAGE_SIZE)
        job_parser.add_argument(
            "--row-limit", type=int, help="take only this many records per site"
        )
        job_parser.add_argument(
            "--connections", type=int, default=HttpService.connections
        )

    add_command("extract", _extract, "input", "output")
    transform_parser = add_command("transform", _transform, "input", "output")
    transform_parser.add_argument("--policy", choices=POLICIES, default="strict")
    transform_parser.add_argument(
        "--stop-at-junk", action="store_true", help="fail, do not quarantine"
    )

    load_parser = add_command("load", _load, "file", "warehouse")
    load_parser.add_argument("--how", choices=_LOADS, default="changed")
    load_parser.add_argument(
        "--all-or-nothing", action="store_true", help="fail, do not quarantine"
    )
    load_parser.add_argument(
        "--tidy-modes", action="store_true", help="trim and lower-case them first"
    )
    load_parser.add_argument("--consecutive-ids", action="store_true")
    add_command("reload-year", _reload_year, "file", "warehouse").add_argument(
        "year", type=int
    )

    etl_parser = add_command("etl", _etl, "input", "output")
    refresh_parser = add_command("refresh", _refresh, "input", "output", "warehouse")
    for job_parser in (
        transform_parser,
        etl_parser,
        refresh_parser,
        fetch_refresh_parser,
    ):
        job_parser.add_argument(
            "--span", type=int, nargs=2, default=REPORTING_YEARS, metavar="YEAR"
        )

    follow_parser = add_command("follow", _follow, "landing", "warehouse", "checkpoint")
    follow_parser.add_argument(
        "--every", help='keep running, and look for files this often: "5 minutes"'
    )
    follow_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    follow_parser.add_argument("--files-per-batch", type=int)
    follow_parser.add_argument(
        "--multi-line", action="store_true", help="CSV values have line breaks"
    )

    add_command("adopt", _adopt, "input", "warehouse")
    add_command("compact", _compact, "root").add_argument(
        "--max-folders", type=int, default=1
    )
    publish_parser = add_command("publish", _publish, "warehouse", "output")
    publish_parser.add_argument("--years", type=int, nargs="*")
    publish_parser.add_argument("--modes", nargs="*")
    publish_parser.add_argument(
        "--search",
        nargs="?",
        const="",
        help="add the outliers and the table of matching facts",
    )
    add_command("export", _export, "warehouse", "url")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("input")
    query_parser.add_argument(
        "--save-to", help="a new Parquet folder; without it, the first rows print"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ridetally").setLevel(logging.INFO)
    return args.command(SparkSession.getActiveSession() or build_session(), args) or 0
