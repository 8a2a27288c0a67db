"""Audits of fetched pages: requests that need a retry, and schema drift in field names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    explode,
    to_date,
    when,
)

from ridetally.feeds.definitions import Feed
from ridetally.feeds.extract import parse_pages
from ridetally.functions.text import tidy_name_column
from ridetally.sources.pages import FAILED, MALFORMED
from ridetally.sources.services import REQUEST_KEY


def unanswered_requests(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return the requests with no usable response, with counts of failed and malformed responses.

    A truncated page still has HTTP status 200, so it can only be detected by parsing.
    """
    problem = col("problem")
    # Deduplicate pages after parsing to avoid shuffling response bodies.
    responses_df = parse_pages(pages, feed).select(
        *REQUEST_KEY, "page_id", "fetched_at", problem
    )
    return (
        responses_df.distinct()
        .groupBy(*REQUEST_KEY)
        .agg(
            count("*").alias("responses"),
            count_if(problem == FAILED).alias("failed"),
            count_if(problem == MALFORMED).alias("malformed"),
            to_date(F.max("fetched_at")).alias("last_tried"),
        )
        .filter(col("responses") == col("failed") + col("malformed"))
    )


def field_spellings(pages: DataFrame, feed: Feed) -> DataFrame:
    """List each field name in valid pages, when it was first and last seen, and which jobs read it.

    The batch job requires an exact match on JSON keys and silently ignores other spellings.
    """
    spelling = col("spelling")
    is_known_field = tidy_name_column(spelling).isin(*feed.fields)
    is_read_by_batch = (
        spelling.isin(*feed.fields) if feed.page_format == "json" else is_known_field
    )
    read_by = (
        when(is_read_by_batch, "all")
        .when(is_known_field, "refresh_only")
        .otherwise("none")
    )
    return (
        parse_pages(pages, feed)
        .select("page_id", to_date("fetched_at").alias("day"), "spellings")
        .distinct()
        .select("day", explode(array_compact("spellings")).alias("spelling"))
        .groupBy("spelling")
        .agg(
            count("*").alias("pages"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
        .withColumn("read_by", read_by)
    )
