"""Write partitioned files without buffering a task's rows in memory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 100


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers, so tasks keep one file open per partition value instead of sorting.

    A task that reaches ``MAX_OPEN_FILES`` writers sorts its remaining rows. An existing session limit is preserved.
    """
    previous_limit = spark.conf.get(OPEN_FILES_SETTING)
    if int(previous_limit) > 0:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_limit)
