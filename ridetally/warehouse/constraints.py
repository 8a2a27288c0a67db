"""Database-style constraint checks, implemented as queries because Parquet enforces none."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    year,
    zeroifnull,
)

from ridetally.operators.columns import union_by_name
from ridetally.operators.joins import join_lookup, with_salt
from ridetally.schemas import FACT_KEY
from ridetally.warehouse.lines import mode_too_long, ridership_overflows
from ridetally.warehouse.tables import FACTS, MODES, SUMMARY


def find_constraint_violations(
    lines: DataFrame, facts: DataFrame, modes: DataFrame
) -> DataFrame:
    """Return one row per line and violated `rule`. Rules are evaluated independently."""
    # Keep one row per key and salt, so the join back spreads a skewed key across many tasks.
    key_stats = (
        with_salt(lines.dropna(subset=FACT_KEY), "line_no")
        .groupBy(*FACT_KEY, "salt")
        .agg(F.min("line_no").alias("first_line"))
        .withColumn(
            "first_line", F.min("first_line").over(Window.partitionBy(*FACT_KEY))
        )
        .join(facts.select(*FACT_KEY, lit(True).alias("is_stored")), FACT_KEY, "left")
    )
    with_mode = join_lookup(lines, _known(modes), ["transport_type"], "left")
    enriched = with_salt(with_mode, "line_no").join(
        key_stats, [*FACT_KEY, "salt"], "left"
    )
    rules = {
        "null_key": isnull("date") | isnull("transport_type"),
        "repeated_key": col("line_no") > col("first_line"),
        "stored_key": col("is_stored"),
        "unknown_mode": isnotnull("transport_type") & isnull("is_known"),
        "mode_too_long": mode_too_long(),
        "ridership_overflow": ridership_overflows(),
        "bad_year": isnull("year") | (col("year") != year("date")),
    }
    violations = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return enriched.select("line_no", explode(violations).alias("rule")).dropna(
        subset="rule"
    )


def table_health(facts: DataFrame, summary: DataFrame, modes: DataFrame) -> DataFrame:
    """Count each table's rows, distinct modes, unknown-mode rows and null-measure rows."""
    checks = [
        (MODES, modes, lit(False)),
        (FACTS, facts, isnull("ridership")),
        (SUMMARY, summary, isnull("total_ridership")),
    ]
    unknown_mode_rows = when(isnull("is_known"), col("rows"))
    return union_by_name(
        df.groupBy("transport_type")
        .agg(
            count("*").alias("rows"), count_if(measure_is_null).alias("without_measure")
        )
        .join(_known(modes), "transport_type", "left")
        .select(
            lit(table.name).alias("table_name"),
            zeroifnull(F.sum("rows")).alias("row_count"),
            count("transport_type").alias("modes"),
            zeroifnull(F.sum(unknown_mode_rows)).alias("unknown_mode_rows"),
            zeroifnull(F.sum("without_measure")).alias("null_measure_rows"),
        )
        for table, df, measure_is_null in checks
    )


def _known(modes: DataFrame) -> DataFrame:
    return modes.select("transport_type", lit(True).alias("is_known")).distinct()
