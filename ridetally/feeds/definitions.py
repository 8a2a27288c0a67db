"""Definitions of the feeds that every site sends, and of their fields."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ridetally.operators.columns import union_by_name
from ridetally.sources.tables import read_table


@dataclass(frozen=True, eq=False)
class Feed:
    """The format and schema of one feed, shared by fetching, cleaning and auditing.

    `counts` maps short names to source count fields. `modes` maps each transport mode to the short
    names of the counts that sum to its ridership. `extras` are retained but excluded from totals.
    """

    name: str
    page_format: str
    counts: Mapping[str, str]
    modes: Mapping[str, tuple[str, ...]]
    extras: tuple[str, ...] = ()

    @property
    def required_fields(self) -> list[str]:
        """The fields that every record needs: the date and the counts."""
        return ["date", *self.counts.values()]

    @property
    def fields(self) -> list[str]:
        """All fields extracted from a page."""
        return [*self.required_fields, *self.extras]

    @property
    def record_schema(self) -> str:
        """The DDL schema of an extracted record. Feed values remain strings until cleaning."""
        fields = ", ".join(f"{name} string" for name in self.fields)
        return f"page_id bigint, record_no int, site_id bigint, {fields}"

    @property
    def has_terminals(self) -> bool:
        """Whether the counts are per-terminal subtotals of one mode, rather than one per mode."""
        return len(self.modes) < len(self.counts)

    @property
    def pages_table(self) -> str:
        """The name of the table of fetched pages."""
        return f"{self.name}_pages"

    @property
    def raw_table(self) -> str:
        """The name of the table of raw records."""
        return f"raw_{self.name}"


# Field names match the source services exactly, including the misspelt bus count.
SUBWAY_BUS = Feed(
    name="subway_bus",
    page_format="json",
    counts={
        "subway": "subways_total_estimated_ridership",
        "bus": "buses_total_estimated_ridersip",
    },
    modes={"subway": ("subway",), "bus": ("bus",)},
)
FERRY = Feed(
    name="ferry",
    page_format="csv",
    counts={"whitehall": "whitehall_terminal", "stgeorge": "stgeorge_terminal"},
    modes={"ferry": ("whitehall", "stgeorge")},
    extras=("sailings",),
)
FEEDS = (SUBWAY_BUS, FERRY)
FIELD_NAME_CORRECTIONS = {
    "buses_total_estimated_ridersip": "buses_total_estimated_ridership"
}

PerFeed = Mapping[Feed, DataFrame]


def read_pages(spark: SparkSession, data_dir: str) -> PerFeed:
    """Read the fetched pages of every feed."""
    return {feed: read_table(spark, data_dir, feed.pages_table) for feed in FEEDS}


def read_raw(spark: SparkSession, data_dir: str) -> PerFeed:
    """Read the raw records of every feed."""
    return {feed: read_table(spark, data_dir, feed.raw_table) for feed in FEEDS}


def get_spark_session(feed_dfs: PerFeed) -> SparkSession:
    """Return the SparkSession that the DataFrames belong to."""
    return next(iter(feed_dfs.values())).sparkSession


def union_feeds(
    feed_dfs: PerFeed, transform_fn: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Apply `transform_fn` to each feed and union the results, with a leading `feed` column."""
    return union_by_name(
        transform_fn(df, feed).select(lit(feed.name).alias("feed"), "*")
        for feed, df in feed_dfs.items()
    )
