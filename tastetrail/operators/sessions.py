"""Sessionization of events by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from tastetrail.functions.times import ntz_to_epoch_seconds


def aggregate_event_intervals(
    events: DataFrame, key: str, gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Aggregate events into one interval per key and ``time`` bucket of ``gap_seconds``.

    A key's events in one bucket always belong to the same session, so even a hot key is reduced to at
    most one row per bucket, with partial aggregation before the shuffle.
    """
    time_bucket = floor(ntz_to_epoch_seconds(col("time")) / gap_seconds).alias("_slot")
    return (
        events.groupBy(key, time_bucket)
        .agg(*_interval_aggregates("time", "time", sum_cols))
        .drop("_slot")
    )


def merge_intervals(
    intervals: DataFrame, key: str, gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge intervals that overlap or are at most ``gap_seconds`` apart into sessions numbered by ``session_no``.

    Sessions are also intervals, so stored sessions can be merged with those of late-arriving events.
    """
    window = Window.partitionBy(key).orderBy("start_time")
    max_prev_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        ntz_to_epoch_seconds(col("start_time")) - ntz_to_epoch_seconds(max_prev_end)
        <= gap_seconds
    )
    return (
        intervals.withColumn("_opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(window))
        .groupBy(key, "session_no")
        .agg(*_interval_aggregates("start_time", "end_time", sum_cols))
    )


def _interval_aggregates(
    start_col: str, end_col: str, sum_cols: Sequence[str]
) -> list[Column]:
    return [
        F.min(start_col).alias("start_time"),
        F.max(end_col).alias("end_time"),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
