"""Traffic over time: daily metrics, domain activity profiles and sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    hour,
    lag,
    lit,
    nullif,
    when,
)

from tastetrail.functions.measures import arg_max, percent, to_overflow_safe, total
from tastetrail.operators.ranking import top_k
from tastetrail.operators.sessions import aggregate_event_intervals, merge_intervals
from tastetrail.session import checkpoint
from tastetrail.traffic.groups import TOP_N, join_groups_by_rank_suffix
from tastetrail.traffic.parsing import (
    filter_dated_requests,
    request_count,
    filter_valid_hosts,
)

SESSION_GAP_SECONDS = 1800


def daily_summary(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Return request, host and new-host counts per group and date, with the share of that date's traffic."""
    host_days = checkpoint(
        filter_dated_requests(requests)
        .groupBy("host", "log_date")
        .agg(request_count(requests))
    )
    daily_totals = host_days.groupBy("log_date").agg(
        F.sum("requests").alias("all_requests")
    )
    is_new = col("log_date") == F.min("log_date").over(Window.partitionBy("host"))
    summary = (
        join_groups_by_rank_suffix(host_days, groups)
        .withColumn("is_new", is_new)
        .groupBy("grp", "log_date")
        .agg(
            request_count(host_days),
            count("*").alias("hosts"),
            count_if("is_new").alias("new_hosts"),
        )
    )
    return summary.join(daily_totals, "log_date").select(
        *summary.columns, percent("requests", "all_requests").alias("pct")
    )


def daily_top_hosts(
    requests: DataFrame, groups: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` hosts per group and date, with the previous day's rank if they were in its top ``n``."""
    counts = (
        filter_dated_requests(join_groups_by_rank_suffix(requests, groups))
        .groupBy("grp", "log_date", "host")
        .agg(request_count(requests))
    )
    ranked = top_k(counts, n, [desc("requests"), "host"], ["grp", "log_date"])
    host_window = Window.partitionBy("grp", "host").orderBy("log_date")
    ranked_previous_day = datediff("log_date", lag("log_date").over(host_window)) == 1
    previous_pos = when(ranked_previous_day, lag("pos").over(host_window))
    return ranked.select(
        "grp", "log_date", "pos", "host", "requests", previous_pos.alias("previous_pos")
    )


def domain_profiles(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each domain's request and host counts, active days, first and last date, and peak hour."""
    keys = ["grp", "domain"]
    dimensions = ["host", "log_date", "hour"]
    dated_requests = filter_dated_requests(
        join_groups_by_rank_suffix(requests, groups)
    ).withColumn("hour", hour("time"))
    # Count each domain by host, by date and by hour in one pass; each row's other two dimensions are null.
    counts = dated_requests.groupingSets(
        [[*keys, dim] for dim in dimensions], *keys, *dimensions
    ).agg(request_count(requests))
    return counts.groupBy(*keys).agg(
        F.sum(when(col("hour").isNotNull(), col("requests"))).alias("requests"),
        count("host").alias("hosts"),
        count("log_date").alias("active_days"),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
        arg_max("hour", "requests").alias("peak_hour"),
    )


def host_sessions(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each host's requests in time order. Inactivity longer than ``gap_seconds`` ends a session.

    ``total_bytes`` is null if a session's exact sum overflows a 64-bit integer.
    """
    measures = {"requests": lit(1), "total_bytes": to_overflow_safe("bytes")}
    intervals = aggregate_event_intervals(
        filter_dated_requests(filter_valid_hosts(requests)).withColumns(measures),
        "host",
        gap_seconds,
        list(measures),
    )
    sessions = merge_intervals(intervals, "host", gap_seconds, list(measures))
    return sessions.withColumn("total_bytes", col("total_bytes").try_cast("bigint"))


def field_coverage_by_date(requests: DataFrame) -> DataFrame:
    """Return counts of requests, distinct hosts and populated fields, plus total bytes, per ``log_date``."""
    return requests.groupBy("log_date").agg(
        count("*").alias("requests"),
        count_distinct(nullif("host", lit(""))).alias("hosts"),
        count_if(col("request") != "").alias("with_request"),
        count("status").alias("with_status"),
        total("bytes").alias("total_bytes"),
    )
