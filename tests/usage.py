"""Helpers for measuring the disk and memory usage of Spark jobs."""

import uuid
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tastetrail.session import get_checkpoint_dir


def generate_random_ratings(
    spark: SparkSession, n_rows: int, n_users: int, n_movies: int
) -> DataFrame:
    id_exprs = [
        f"pmod(xxhash64(id, 1), {n_users}) AS user_id",
        f"pmod(xxhash64(id, 2), {n_movies}) AS item_id",
    ]
    return spark.range(n_rows).selectExpr(
        *id_exprs, "(pmod(hash(id), 10) + 1) / 2 AS rating", "id AS ts"
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return Spark's metrics for each stage it executed."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    # Long-running sessions evict skipped stages from the status store.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages = map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)
    return [stage for stage in stages if stage.numCompleteTasks()]


def get_max_task_shuffle_read_records(spark: SparkSession, stages: list) -> int:
    """Return the maximum number of shuffle records read by any task in the given stages."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    record_counts = []
    for stage in stages:
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        record_counts += [
            tasks.apply(i).taskMetrics().get().shuffleReadMetrics().recordsRead()
            for i in range(tasks.size())
        ]
    return max(record_counts)


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path: size
        for local_dir in local_dirs
        for path, size in _get_file_sizes(local_dir, "shuffle_*.data").items()
    }


def get_checkpoint_file_sizes(spark: SparkSession) -> dict[Path, int]:
    return _get_file_sizes(urlparse(get_checkpoint_dir(spark)).path, "rdd-*/part-*")


def sum_new_file_bytes(before: dict[Path, int], after: dict[Path, int]) -> int:
    return sum(size for path, size in after.items() if path not in before)


def _get_file_sizes(directory: str, pattern: str) -> dict[Path, int]:
    sizes = {}
    for path in Path(directory).rglob(pattern):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes
