"""Impute missing terminal counts that cleaning would otherwise drop or treat as zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nvl2, try_divide, when

from ridetally.feeds.definitions import Feed
from ridetally.functions.parsing import parse_count
from ridetally.operators.columns import compute_once
from ridetally.operators.joins import Lookup


def impute_terminal(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Impute the missing count for each row where exactly one terminal count can be parsed.

    The `estimate` is the `known` count times a least-squares `slope` through the origin. The slope
    is fitted on the site's complete rows, falling back to all sites if it has no usable ones.
    """
    terminal_a, terminal_b = feed.counts.values()
    counts_df = compute_once(
        raw_df, a=parse_count(terminal_a), b=parse_count(terminal_b)
    )
    counts_df = counts_df.select("seq", "site_id", "a", "b")
    a, b = col("a"), col("b")
    products = {"aa": a * a, "ab": a * b, "bb": b * b}
    site_sums_df = (
        counts_df.dropna(subset=["a", "b"])
        .groupBy("site_id")
        .agg(*[F.sum(product).alias(name) for name, product in products.items()])
    )
    sums_lookup = Lookup(
        site_sums_df, ["site_id"], **{name: F.sum(name) for name in products}
    )

    def compute_slope(sum_aa: Column, sum_ab: Column, sum_bb: Column) -> Column:
        return try_divide(sum_ab, nvl2(a, sum_aa, sum_bb))

    site_slope = compute_slope(*map(col, products))
    network_slope = compute_slope(
        *[lit(sums_lookup.metrics[name]).cast("double") for name in products]
    )
    return (
        sums_lookup.join_to(counts_df.filter(a.isNull() != b.isNull()), "left")
        .select(
            "seq",
            "site_id",
            when(a.isNull(), terminal_a)
            .otherwise(terminal_b)
            .alias("missing_terminal"),
            coalesce(a, b).alias("known"),
            coalesce(site_slope, network_slope).alias("slope"),
        )
        .withColumn("estimate", col("slope") * col("known"))
        .withColumn("ridership", col("known") + col("estimate"))
    )
