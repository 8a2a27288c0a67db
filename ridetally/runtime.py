"""Spark runtime helpers: shared storage, checkpointing, caching and concurrent actions."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ridetally.sources.small_files import SmallFiles

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, AQE does not coalesce small shuffle partitions in a cached plan.
_CACHED_PLAN_AQE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_SETTINGS_LOCK = threading.RLock()
_CONTEXTS_WITH_LIBRARY = weakref.WeakSet()

Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not shared_dir and not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="ridetally-"))
    return shared_dir or sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for runs with no explicit output location."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet, which is smaller on disk and allows column pruning."""
    path = new_output_path(rows.sparkSession, prefix)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, so Python workers can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SETTINGS_LOCK:
        # If the package is not a directory, it was already shipped as an archive via --py-files.
        if sc in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        store = SmallFiles(spark, new_output_path(spark, "library"))
        zip_name = f"{package_dir.name}-code.zip"
        store.create(zip_name, buffer.getvalue())
        sc.addPyFile(f"{store.absolute_folder()}/{zip_name}")
        _CONTEXTS_WITH_LIBRARY.add(sc)


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], Result], **metrics: Column
) -> tuple[Result, dict[str, Any]]:
    """Run `action` on `rows` and return its result with the `metrics` observed in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    result = action(rows.observe(observation, *metric_exprs))
    return result, observation.get


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set. Holds a lock, so keep the block short."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the `with` block. Partitions lost with an executor are recomputed."""
    with default_settings(rows.sparkSession, _CACHED_PLAN_AQE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Returns their results in order. If any fail, the first error is raised after all have finished.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]
