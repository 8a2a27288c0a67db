"""Audits of the raw feeds. All pre-aggregate to handle skew: one site may be a third of a feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    datediff,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    max_by,
    min_by,
    nvl2,
    unix_date,
    when,
    xxhash64,
    year,
)

from ridetally.feeds.cleaning import (
    Policy,
    get_accepted_rows,
    in_years,
    lenient,
    parse_feed,
    strict,
)
from ridetally.feeds.definitions import Feed, PerFeed, union_feeds
from ridetally.functions.parsing import parse_date
from ridetally.functions.quantiles import quantile_weight
from ridetally.operators.columns import compute_once, unpivot_modes
from ridetally.operators.joins import with_salt
from ridetally.operators.partitioning import task_count
from ridetally.runtime import materialize, shuffle_partitions
from ridetally.schemas import REPORTING_YEARS, YearSpan

# Records are due the morning after their service day.
ON_TIME_DAYS = 1

# HLL sketches with 2^15 buckets have a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15
_FEED_SITE_KEY = ["feed", "site_id"]


def funnel(
    raw_df: DataFrame,
    feed: Feed,
    policy: Policy = strict,
    years: YearSpan = REPORTING_YEARS,
) -> DataFrame:
    """Count each site's rows by cleaning outcome: `kept`, or the reason they were dropped."""
    rules = policy(feed)
    drop_reason = coalesce(rules.fault, when(~in_years(years), "outside_years"))
    validated_df = parse_feed(raw_df, feed).withColumns(
        {"loss": drop_reason, **rules.riders}
    )
    # Rejected rows need no deduplication key. Nulling it lets them aggregate before the shuffle.
    dedup_key = [when(isnull("loss"), col(name)).alias(name) for name in rules.identity]
    outcome_counts = nvl2(
        "loss",
        create_map("loss", "count"),
        create_map(lit("kept"), lit(1), lit("repeat"), col("count") - 1),
    )
    return (
        validated_df.groupBy("site_id", "loss", *dedup_key)
        .count()
        .select("site_id", explode(outcome_counts).alias("outcome", "rows"))
        .filter(col("rows") > 0)
        .groupBy("site_id", "outcome")
        .agg(F.sum("rows").alias("row_count"))
    )


def diff_cleaning_policies(
    raw_df: DataFrame, feed: Feed, years: YearSpan = REPORTING_YEARS
) -> DataFrame:
    """Return the facts that would be loaded differently under strict and lenient cleaning."""
    first_values = [
        min_by(ridership, when(rules.fault.isNull(), col("seq"))).alias(
            f"{name}_{mode}"
        )
        for name, rules in {"strict": strict(feed), "lenient": lenient(feed)}.items()
        for mode, ridership in rules.riders.items()
    ]
    value_pairs = {
        mode: array(f"strict_{mode}", f"lenient_{mode}") for mode in feed.modes
    }
    # A null strict value means no row was accepted, but a lenient row can have null ridership.
    has_lenient_row = bool_or(lenient(feed).fault.isNull()).alias("has_lenient_row")
    daily_df = (
        parse_feed(raw_df, feed)
        .filter(in_years(years))
        .groupBy("site_id", col("day").alias("date"))
        .agg(*first_values, has_lenient_row)
        .filter("has_lenient_row")
        .withColumns(value_pairs)
    )
    strict_value = get("pair", 0)
    lenient_value = get("pair", 1)
    return (
        unpivot_modes(daily_df, ["site_id", "date"], feed.modes, "pair")
        .filter(strict_value.isNull() | ~strict_value.eqNullSafe(lenient_value))
        .withColumns(
            {
                "status": when(strict_value.isNull(), "lenient_only").otherwise(
                    "value_differs"
                ),
                "strict_ridership": strict_value,
                "lenient_ridership": lenient_value,
            }
        )
        .drop("pair")
    )


def find_revisions(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return site-days in any year that have conflicting values, with the first and last values."""
    site_day_key = ["site_id", "date"]
    versions_df = (
        get_accepted_rows(raw_df, feed, strict, years=None)
        .groupBy(*site_day_key, *feed.modes)
        .agg(
            count("*").alias("rows"),
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
        )
    )
    return (
        versions_df.groupBy(*site_day_key)
        .agg(
            F.sum("rows").alias("sendings"),
            count("*").alias("versions"),
            *[min_by(mode, "first").alias(f"first_{mode}") for mode in feed.modes],
            *[max_by(mode, "last").alias(f"last_{mode}") for mode in feed.modes],
        )
        .filter(col("versions") > 1)
    )


def compute_lateness(
    raw_feeds: PerFeed, years: YearSpan = REPORTING_YEARS
) -> DataFrame:
    """Compute arrival delays in days and out-of-order row counts per feed and site."""
    dated_df = _union_with_parsed_dates(raw_feeds, "seq", "received_at").filter(
        in_years(years)
    )
    delay = datediff("received_at", "day").alias("delay")
    arrivals_df = materialize(
        dated_df.select(*_FEED_SITE_KEY, "seq", "day", delay), "arrivals"
    )
    num_partitions = task_count(arrivals_df)
    return (
        _compute_delay_stats(arrivals_df, num_partitions)
        .join(
            _count_out_of_order_rows(arrivals_df, num_partitions),
            _FEED_SITE_KEY,
            "left",
        )
        .fillna(0, "out_of_order_rows")
    )


def estimate_coverage(raw_feeds: PerFeed) -> DataFrame:
    """Count each feed's rows and estimate its distinct sites and site-days, per year and overall.

    The yearly HLL sketches are merged for the `all` period, so the feeds are scanned only once.
    """
    yearly_df = (
        _union_with_parsed_dates(raw_feeds)
        .groupBy("feed", year("day").cast("string").alias("year"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("site_id", _HLL_LG_CONFIG_K).alias("sites"),
            hll_sketch_agg(xxhash64("site_id", "day"), _HLL_LG_CONFIG_K).alias(
                "site_days"
            ),
        )
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(c)).alias(c) for c in ("sites", "site_days")
    ]
    return (
        yearly_df.withColumn("period", explode(array("year", lit("all"))))
        .groupBy("feed", "period")
        .agg(F.sum("rows").alias("row_count"), *estimates)
    )


def _union_with_parsed_dates(raw_feeds: PerFeed, *columns: str) -> DataFrame:
    unioned_df = union_feeds(
        raw_feeds, lambda df, _: df.select("site_id", "date", *columns)
    )
    return compute_once(unioned_df, day=parse_date("date")).dropna(subset="day")


def _compute_delay_stats(arrivals_df: DataFrame, num_partitions: int) -> DataFrame:
    """Compute delay statistics from a histogram with one row per feed, site and delay in days."""
    delay, row_count = col("delay"), col("count")
    histogram_df = (
        arrivals_df.groupBy(*_FEED_SITE_KEY, "delay")
        .count()
        .repartition(num_partitions, *_FEED_SITE_KEY)
    )
    site_window = Window.partitionBy(*_FEED_SITE_KEY)
    cumulative_df = histogram_df.withColumns(
        {
            "up_to": F.sum(row_count).over(site_window.orderBy(delay)),
            "all_rows": F.sum(row_count).over(site_window),
        }
    )
    median_weight = quantile_weight(row_count, col("up_to"), col("all_rows"), 0.5)
    return cumulative_df.groupBy(*_FEED_SITE_KEY).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(delay > ON_TIME_DAYS, row_count).otherwise(0)).alias("late_rows"),
        F.sum(delay * median_weight).alias("median_delay"),
        F.max(delay).alias("max_delay"),
    )


def _count_out_of_order_rows(arrivals_df: DataFrame, num_partitions: int) -> DataFrame:
    """Count the rows that arrived after the first row of any later day.

    The window that finds that first arrival runs over per-day aggregates rather than raw rows.
    Days are salted so that the join back spreads a heavily resent day across many tasks.
    """
    salted_key = [*_FEED_SITE_KEY, "day_number", "salt"]
    # The aggregation and join reuse one shuffle only if their input plans match, so explicitly add
    # the null filters and minimum partition count that Catalyst would apply only to the join.
    salted_df = (
        with_salt(arrivals_df, "seq")
        .withColumn("day_number", unix_date("day"))
        .select(*salted_key, "seq")
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in salted_key))
        .repartition(
            max(num_partitions, shuffle_partitions(arrivals_df.sparkSession)),
            *salted_key,
        )
    )
    day_desc_window = Window.partitionBy(*_FEED_SITE_KEY).orderBy(desc("day_number"))
    later_days_window = day_desc_window.rangeBetween(Window.unboundedPreceding, -1)
    out_of_order_days_df = (
        salted_df.groupBy(*salted_key)
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .repartition(num_partitions, *_FEED_SITE_KEY)
        .withColumn("overtaken_at", F.min("first_seq").over(later_days_window))
        .filter(col("last_seq") > col("overtaken_at"))
    )
    return (
        salted_df.join(out_of_order_days_df, salted_key)
        .groupBy(*_FEED_SITE_KEY)
        .agg(count_if(col("seq") > col("overtaken_at")).alias("out_of_order_rows"))
    )
