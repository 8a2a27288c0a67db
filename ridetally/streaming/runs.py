"""Helpers for reading a landing directory as a stream and starting streaming queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ridetally.runtime import default_settings, is_local, shuffle_partitions
from ridetally.sources.csv_files import CSV_OPTIONS

# State without a watermark outgrows the heap, so use RocksDB with changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SMALL_TASK_BYTES = "16m"
_MIN_SHUFFLE_PARTITIONS = 1000


def read_file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    multi_line: bool = False,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files in a landing directory, oldest first. CSV headers must match `schema`.

    Line breaks in CSV values require `multi_line`, which makes each file unsplittable.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if file_format == "csv":
        strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
        reader = reader.options(**CSV_OPTIONS, **strict_options, multiLine=multi_line)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.load(landing_dir)


def small_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for a stateless job whose rows are much larger in memory than on disk.

    Shuffles start with many partitions, which AQE coalesces to suit the size of each batch.
    """
    num_partitions = max(_MIN_SHUFFLE_PARTITIONS, shuffle_partitions(spark))
    return {
        "spark.sql.files.maxPartitionBytes": _SMALL_TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SMALL_TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
    job_settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    `every` is the trigger interval, such as "5 minutes". Without it, the query processes all
    available data and stops. Settings not set on the session get defaults for this query only.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = {**_STATE_STORE_SETTINGS, **(job_settings or {})}
    if is_local(spark):
        # Each shuffle partition has a state store; the default 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )
