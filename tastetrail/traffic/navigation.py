"""Clickstream analyses: path transitions within sessions and HTTP errors by path."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    lead,
    lit,
    nullif,
    when,
)

from tastetrail.functions.logs import extract_request_path
from tastetrail.functions.measures import percent
from tastetrail.functions.times import ntz_to_epoch_seconds
from tastetrail.operators.frames import compute_once, union_all, filter_not_null
from tastetrail.operators.joins import SAMPLES_PER_HOT_KEY, lookup_join
from tastetrail.session import checkpoint, get_shuffle_partitions
from tastetrail.traffic.activity import SESSION_GAP_SECONDS
from tastetrail.traffic.parsing import (
    filter_dated_requests,
    request_count,
    filter_valid_hosts,
)

TRANSITION_ALIASES = "AS (from_path, to_path, n_moves)"


def count_path_transitions(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count path transitions within sessions, with ``pct`` as the share of all transitions from the source path.

    A null path marks the start and end of a session. Requests in the same second are ordered by path.
    Requests are shuffled once, by host; only skewed hosts are split into time buckets first.
    """
    second = ntz_to_epoch_seconds(col("time")).alias("second")
    weight = (col("requests") if "requests" in requests.columns else lit(1)).alias(
        "requests"
    )
    events = checkpoint(
        _with_path(filter_valid_hosts(requests)).select("host", second, "path", weight)
    )
    # Each task both sorts requests and counts transitions, so halve the usual partition size.
    num_partitions = 2 * get_shuffle_partitions(requests.sparkSession)
    is_skewed = col("host").isin(_find_skewed_hosts(events, num_partitions))
    non_skewed = _transitions_by_host(
        events.where(~is_skewed).repartition(num_partitions, "host"), gap_seconds
    )
    skewed = _transitions_by_time_bucket(events.where(is_skewed), gap_seconds)
    transitions = (
        union_all([non_skewed, skewed])
        .where("n_moves > 0")
        .groupBy("from_path", "to_path")
    )
    # Paths never contain spaces, so a space is a safe sentinel for a null join key.
    transitions = checkpoint(
        transitions.agg(F.sum("n_moves").alias("n_moves")).fillna(" ", "from_path")
    )
    with_totals = lookup_join(
        transitions,
        transitions.groupBy("from_path").agg(F.sum("n_moves").alias("all_moves")),
        "from_path",
    )
    from_path = nullif("from_path", lit(" ")).alias("from_path")
    return with_totals.select(
        from_path, "to_path", "n_moves", percent("n_moves", "all_moves").alias("pct")
    )


def path_failures(requests: DataFrame) -> DataFrame:
    """Summarize 4xx and 5xx responses per path: count, affected hosts, time range and whether it has recovered."""
    responses = _with_path(
        compute_once(requests, "status").where(col("status").between(200, 599))
    )
    is_failure = col("status") >= 400
    by_host = responses.groupBy(
        "path", when(is_failure, nullif("host", lit(""))).alias("failed_host")
    ).agg(
        request_count(requests),
        count_if(is_failure).alias("failures"),
        F.min(when(is_failure, col("time"))).alias("first_failure"),
        F.max(when(is_failure, col("time"))).alias("last_failure"),
        F.max(when(~is_failure, col("time"))).alias("last_success"),
    )
    by_path = by_host.groupBy("path").agg(
        request_count(by_host),
        F.sum("failures").alias("failures"),
        count("failed_host").alias("failed_hosts"),
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
        coalesce(F.max("last_success") > F.max("last_failure"), lit(False)).alias(
            "recovered"
        ),
    )
    return by_path.where(col("failures") > 0)


def _find_skewed_hosts(events: DataFrame, num_partitions: int) -> list[str]:
    """Sample events to find hosts that would fill at least half a partition (at most two per partition).

    Missing a skewed host affects partition balance but not correctness.
    """
    fraction = min(
        1.0, 2 * num_partitions * SAMPLES_PER_HOT_KEY / max(1, events.count())
    )
    sample_counts = (
        events.select("host").sample(fraction, seed=0).groupBy("host").count()
    )
    return [
        row.host
        for row in sample_counts.where(col("count") >= SAMPLES_PER_HOT_KEY).collect()
    ]


def _transitions_by_host(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Return transitions for hosts whose events can be sorted in a single task."""
    return _with_adjacent_paths(events, gap_seconds).selectExpr(
        f"stack(3, path, path, bigint(requests - 1), path, next, 1L, NULL, path, bigint(last IS NULL)) {TRANSITION_ALIASES}"
    )


def _transitions_by_time_bucket(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Return transitions for hosts with any number of events, using time buckets to handle skew.

    Duplicate events are aggregated first. Events are then sorted within buckets of ``gap_seconds``, and
    only each bucket's first and last events enter the per-host window.
    """
    events = events.groupBy("host", "second", "path").agg(request_count(events))
    bucket_window = Window.partitionBy(
        "host", floor(col("second") / gap_seconds)
    ).orderBy("second", "path")
    adjacent_paths = {
        "before": lag("path").over(bucket_window),
        "after": lead("path").over(bucket_window),
    }
    events = checkpoint(events.withColumns(adjacent_paths))
    boundary_events = _with_adjacent_paths(
        events.where("before IS NULL OR after IS NULL"), gap_seconds
    )
    bucket_transitions = events.selectExpr(
        f"stack(2, path, path, requests - 1, path, after, bigint(after IS NOT NULL)) {TRANSITION_ALIASES}"
    )
    boundary_transitions = boundary_events.selectExpr(
        f"stack(2, path, next, bigint(after IS NULL), NULL, path, bigint(before IS NULL AND last IS NULL)) {TRANSITION_ALIASES}"
    )
    return union_all([bucket_transitions, boundary_transitions])


def _with_adjacent_paths(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``last`` and ``next``: the host's previous and next path in the same session, or null if none."""
    host_window = Window.partitionBy("host").orderBy("second", "path")

    def get_adjacent_path(offset: int) -> Column:
        second, path = (
            lead(name, offset).over(host_window) for name in ("second", "path")
        )
        return when(F.abs(second - col("second")) <= gap_seconds, path)

    return events.withColumns(
        {"last": get_adjacent_path(-1), "next": get_adjacent_path(1)}
    )


def _with_path(requests: DataFrame) -> DataFrame:
    """Add ``path`` and drop requests with a null timestamp or path."""
    return filter_not_null(
        filter_dated_requests(requests).withColumn(
            "path", extract_request_path(col("request"))
        ),
        "path",
    )
