"""Test retry idempotency by failing every Python task once, after it has written its output."""

from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from functools import partial
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from ridetally.llm import batches, queries
from ridetally.session import local_session
from tests.support import collect_sorted_rows

JOBS = [
    queries.archived_pages,
    queries.main_text,
    queries.near_duplicates,
    queries.packed_pieces,
    queries.quality_rules,
    queries.quality_scores,
    queries.secret_spans,
    queries.similar_vectors,
    queries.source_mix,
    queries.token_shards,
]


@contextmanager
def lost_at_first(marker: Path):
    yield
    if TaskContext.get().attemptNumber() == 0:
        marker.touch()
        raise OSError("executor lost")


def run_calmly_and_with_losses(data_dir: str, marker_dir: Path) -> dict:
    repo_root = str(Path(__file__).parents[2])
    retry_conf = {
        "spark.master": "local[4,2]",
        "spark.executorEnv.PYTHONPATH": repo_root,
    }
    with local_session(4, memory="2g", overrides=retry_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        results = {job: [collect_sorted_rows(job(spark, data_dir))] for job in JOBS}
        for job in JOBS:
            failing_scope = partial(lost_at_first, marker_dir / job.__name__)
            with patch.object(batches, "task_scope", failing_scope):
                results[job].append(collect_sorted_rows(job(spark, data_dir)))
        return results


@pytest.fixture(scope="module")
def markers(tmp_path_factory):
    return tmp_path_factory.mktemp("losses")


@pytest.fixture(scope="module")
def results(sample_dir, markers):
    # Use a subprocess: the shared session does not retry tasks, and a process can have only one.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(run_calmly_and_with_losses, sample_dir, markers).result()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_task_retries_produce_identical_rows(job, results, markers):
    baseline_rows, retried_rows = results[job]
    assert (markers / job.__name__).exists()
    assert baseline_rows and retried_rows == baseline_rows
