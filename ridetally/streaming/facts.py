"""Streaming jobs that load the fact table or maintain tables derived from it."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, row_number, when
from pyspark.sql.streaming import StreamingQuery

from ridetally.operators.joins import join_lookup
from ridetally.operators.keyed import last_per_key
from ridetally.runtime import cached
from ridetally.schemas import RIDERSHIP_TYPE, SERIES_KEY, SUMMARY_KEY, YEARLY_TOTAL_TYPE
from ridetally.sources.releases import Draft, Table
from ridetally.streaming.runs import start
from ridetally.streaming.sinks import KeyedTable, exactly_once
from ridetally.warehouse.lines import Batch, rejection_reason
from ridetally.warehouse.loads import append_unseen
from ridetally.warehouse.summary import summarize
from ridetally.warehouse.tables import Warehouse

YEARLY_TOTALS = KeyedTable(
    Table(
        "yearly_totals",
        "site_id bigint, year int, transport_type string, days bigint, "
        f"total_ridership {YEARLY_TOTAL_TYPE}, last_date date",
    ),
    # `days` increases with every update of a key, so it identifies the latest total.
    merge=lambda totals: last_per_key(totals, SUMMARY_KEY, "days"),
    rewrite_at_share=0.25,
)
RECORD_DAYS = Table(
    "record_days",
    "id bigint, site_id bigint, transport_type string, date date, "
    f"ridership {RIDERSHIP_TYPE}, previous_peak {RIDERSHIP_TYPE}",
)
PEAKS = KeyedTable(
    Table("peaks", f"site_id bigint, transport_type string, peak {RIDERSHIP_TYPE}"),
    merge=lambda peaks: peaks.groupBy(*SERIES_KEY).agg(F.max("peak").alias("peak")),
    rewrite_at_share=0.25,
)

_ARRIVAL_ORDER = ["file_modification_time", "file_path"]


def start_load_stream(
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    numbered_across_files: bool = False,
) -> StreamingQuery:
    """Load lines from incoming files into the warehouse, one load per micro-batch.

    For duplicate keys, the first line of the oldest file is kept, regardless of batch boundaries.
    If the files are parts of one file and `numbered_across_files` is set, only `line_no` sets the
    order. The checkpoint tracks which files have been read. Existing facts are never overwritten,
    so reprocessing a batch or a file is idempotent.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            numbered_df = (
                batch_df if numbered_across_files else _renumber_by_arrival(batch_df)
            )
            append_unseen(
                warehouse, Batch.of(numbered_df, source=f"micro-batch {batch_id}")
            )

    if not numbered_across_files:
        lines = lines.select("*", *[f"_metadata.{name}" for name in _ARRIVAL_ORDER])
    return start(
        warehouse.spark,
        lines.writeStream.foreachBatch(load_batch),
        checkpoint_dir,
        trigger_interval,
    )


def start_yearly_totals_stream(
    facts: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `YEARLY_TOTALS`. Sums are kept in Spark's state store; only changed ones are upserted."""
    totals = summarize(facts, F.max("date").alias("last_date"))
    writer = totals.writeStream.outputMode("update").foreachBatch(
        exactly_once(
            output_dir, lambda batch_df, draft: YEARLY_TOTALS.upsert(draft, batch_df)
        )
    )
    return start(
        facts.sparkSession, writer, f"{output_dir}/checkpoint", trigger_interval
    )


def start_record_days_stream(
    facts: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each fact that sets a new ridership peak for its series to `RECORD_DAYS`.

    Batches must arrive in id order, but rows within a batch can be in any order. The running peaks
    are committed atomically with the record days.
    """

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        with cached(find_new_peaks(batch_df, PEAKS.read(draft))) as new_peaks:
            draft.append(RECORD_DAYS, new_peaks)
            PEAKS.upsert(
                draft, PEAKS.merge(new_peaks.withColumnRenamed("ridership", "peak"))
            )

    writer = facts.writeStream.foreachBatch(exactly_once(output_dir, write_batch))
    return start(
        facts.sparkSession, writer, f"{output_dir}/checkpoint", trigger_interval
    )


def find_new_peaks(facts: DataFrame, peaks: DataFrame) -> DataFrame:
    """Return facts that exceed both the stored `peak` and all lower-id facts of their series."""
    # A series has at most one fact per calendar day, which bounds the window partition size.
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("id")
    previous_max = F.max("ridership").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_peak = isnull("previous_peak") | (col("ridership") > col("previous_peak"))
    return (
        facts.dropna(subset="ridership")
        .withColumn("previous_peak", previous_max)
        .filter(is_new_peak)
        .join(peaks, SERIES_KEY, "left")
        .withColumn("previous_peak", greatest("previous_peak", "peak"))
        .filter(is_new_peak)
        .drop("peak")
    )


def _renumber_by_arrival(lines: DataFrame) -> DataFrame:
    """Offset `line_no` so valid lines sort after those of older files. Invalid lines keep their number."""
    file_no = row_number().over(Window.orderBy(*_ARRIVAL_ORDER)) - 1
    files = lines.select(*_ARRIVAL_ORDER).distinct().withColumn("file_no", file_no)
    offset = when(rejection_reason().isNull(), col("file_no")).otherwise(0) * Decimal(
        2**64
    )
    line_no = (offset + col("line_no")).cast("decimal(30,0)")
    return join_lookup(lines, files, _ARRIVAL_ORDER).withColumn("line_no", line_no)
