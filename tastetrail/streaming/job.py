"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastetrail.operators.joins import fits_broadcast
from tastetrail.session import checkpoint, new_scratch_path
from tastetrail.sources.tables import KeyedTable


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint under one ``output`` directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, str(output)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``) or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(stream_df)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its last committed micro-batch."""


class MergingStreamJob(StreamJob):
    """A streaming job that aggregates each micro-batch and merges it into its output tables.

    The tables are the only state. Bounding Spark's state store would require a watermark, which drops
    late data; here rows are included however late they arrive. Each table commits the batch ID with
    its data, so replaying a batch after a failure is idempotent.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Set on the stream's cloned session so that AQE can coalesce the partitions of a small cached batch.
            batch_df.sparkSession.conf.set(
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
            )
            self.merge_batch(batch_df, batch_id)

        return stream_df.writeStream.foreachBatch(process_batch)

    @abstractmethod
    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables."""


class StaticTable:
    """A static lookup table with one row per ``key``, joined to every micro-batch. Its size is checked once.

    If too large to broadcast, it is stored in buckets so that each batch reads only those for its keys.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows = checkpoint(rows)
        self._key = key
        self._stored = None
        if not fits_broadcast(self._rows):
            spark = rows.sparkSession
            schema = rows.schema.toNullable().toDDL()
            self._stored = KeyedTable(
                spark, new_scratch_path(spark, "static"), schema, [key], lambda df: df
            )
            self._stored.merge(self._rows)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows matching the batch's keys, or the whole table if it is small enough to broadcast."""
        if self._stored is None:
            return self._rows
        return checkpoint(
            self._stored.read_keys(
                checkpoint(batch_df.select(self._key).dropna().distinct())
            )
        )
