"""Spark session utilities: shared storage, checkpointing, caching and concurrent jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from urllib.parse import urlparse

from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_ROOT_SETTING = "spark.tastetrail.outputRoot"
CONCURRENCY_SETTING = "spark.tastetrail.concurrentJobs"
DEFAULT_CONCURRENCY = 9
LARGE_STEP_BYTES = 64 * 2**20

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let a task hold sketches for a few thousand groups before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording the Python call site of every column expression takes longer than many of the queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_lock = threading.Lock()
_large_shuffle_lock = threading.Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("tastetrail").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which is shared by all executors.

    It is created under ``spark.checkpoint.dir``. That setting is required except in local mode,
    which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                current_dir is None
                or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastetrail-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage for temporary files that later runs do not need."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def get_default_output_path(spark: SparkSession, query: str) -> str:
    """Return the default path for a query's model or tables, which is stable across runs.

    The directory is named after the query, under ``spark.tastetrail.outputRoot`` or, if unset, the warehouse.
    """
    root = (
        spark.conf.get(OUTPUT_ROOT_SETTING, None)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/tastetrail"
    )
    return f"{root.rstrip('/')}/{query}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_rdd(rdd: RDD, upstream_rdd: RDD) -> RDD:
    """Checkpoint ``rdd`` to shared storage, then clean up the shuffle files of ``upstream_rdd``."""
    rdd.checkpoint()
    # Any job on the RDD triggers the checkpoint write. Running on zero partitions avoids computing it twice.
    rdd.context.runJob(rdd, iter, [])
    upstream_rdd.cleanShuffleDependencies(blocking=True)
    return rdd


class IterationCheckpointer:
    """Checkpoints an iterative algorithm's state to shared storage, deleting the previous checkpoint on each save."""

    def __init__(self):
        self._own_folder = None

    def save(self, state: RDD, upstream_rdd: RDD, keep: bool = False) -> RDD:
        """Checkpoint ``state`` with ``checkpoint_rdd``. If ``keep`` is set, later saves do not delete it."""
        checkpoint_rdd(state, upstream_rdd)
        if self._own_folder:
            path = state.context._jvm.org.apache.hadoop.fs.Path(self._own_folder)
            path.getFileSystem(state.context._jsc.hadoopConfiguration()).delete(
                path, True
            )
        self._own_folder = None if keep else state.getCheckpointFile()
        return state


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the ``with`` block and unpersist it on exit, unless it was already cached."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def large_shuffle_guard(shuffle_bytes: int) -> AbstractContextManager:
    """Guard a step that writes about ``shuffle_bytes`` of shuffle files and cleans them up when done.

    Large steps run one at a time to limit peak disk usage. They must not be nested.
    """
    return _large_shuffle_lock if shuffle_bytes > LARGE_STEP_BYTES else nullcontext()


def run_concurrently[Item, Result](
    spark: SparkSession,
    task: Callable[[Item], Result],
    items: Iterable[Item],
    at_most: int | None = None,
) -> dict[Item, Result]:
    """Run ``task`` for each item in a thread pool and return the results keyed by item.

    Iterative fits leave cores idle at stage boundaries, so concurrent jobs improve utilisation. Each holds
    its own data, so use ``at_most`` or ``spark.tastetrail.concurrentJobs`` to limit concurrency.
    """
    max_concurrency = int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))
    pool = ThreadPoolExecutor(min(max_concurrency, at_most or max_concurrency))
    try:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(task), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
