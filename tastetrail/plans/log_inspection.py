"""Queries for exploring an access log and tracing report metrics back to their source lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, hour, lit, when

from tastetrail.functions import logs
from tastetrail.functions.measures import percent, format_share_label
from tastetrail.operators.frames import compute_once, union_all
from tastetrail.operators.joins import lookup_join
from tastetrail.operators.ranking import name_or_others_label
from tastetrail.plans.inputs import Inputs
from tastetrail.plans.sql_views import (
    GROUP_TOTALS,
    HOST_SHARES,
    LEADER_GRID,
    PARSED_LOG,
    RANKED_HOSTS,
)
from tastetrail.session import cached, checkpoint
from tastetrail.traffic import groups, views
from tastetrail.traffic.heatmaps import with_day_and_hour
from tastetrail.traffic.parsing import (
    REQUEST_COLUMNS,
    filter_dated_requests,
    time_range_aggregates,
)

PREVIEW_ROWS = 20


def log_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest requests."""
    dated_requests = filter_dated_requests(Inputs(spark, data_dir).requests()).select(
        REQUEST_COLUMNS
    )
    return dated_requests.orderBy("time", "host", "request", "status", "bytes").limit(
        PREVIEW_ROWS
    )


LOG_PREVIEW_SQL = f"""
WITH {PARSED_LOG}
SELECT host, time, request, status, bytes FROM parsed WHERE time IS NOT NULL
ORDER BY time, host, request, status NULLS FIRST, bytes NULLS FIRST LIMIT {PREVIEW_ROWS}
"""


def request_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the HTTP method and path from each request."""
    request = col("request")
    parts = [
        logs.extract_request_method(request).alias("method"),
        logs.extract_request_path(request).alias("path"),
    ]
    return Inputs(spark, data_dir).requests().select("request", *parts)


REQUEST_PARTS_SQL = f"""
WITH {PARSED_LOG},
worded AS (SELECT request, [word FOR word IN string_split(request, ' ') IF word <> ''] AS words FROM parsed)
SELECT request, coalesce(words[1], '') AS method, string_split(words[2], '?')[1] AS path FROM worded
"""


def request_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with an error flag and the number of days from its date to its log file's date."""
    derived_cols = {
        "is_error": col("status") >= 400,
        "days_late": datediff(
            logs.parse_file_date(col("log_file")), col("time").cast("date")
        ),
    }
    return (
        Inputs(spark, data_dir)
        .requests()
        .withColumns(derived_cols)
        .select(*REQUEST_COLUMNS, *derived_cols)
    )


REQUEST_FLAGS_SQL = rf"""
WITH {PARSED_LOG}
SELECT host, time, request, status, bytes, status >= 400 AS is_error,
       (TRY_CAST(regexp_extract(log_file, '^access-(\d\d\d\d-\d\d-\d\d)\.gz$', 1) AS DATE) - time::DATE)::INT
           AS days_late
FROM parsed
"""


def reply_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines by the raw token in the HTTP status code position."""
    token = logs.extract_status_token(col("raw_line")).alias("status_token")
    return _count_by(Inputs(spark, data_dir).table("access_log"), token)


REPLY_TOKENS_SQL = f"""
WITH {PARSED_LOG} SELECT coalesce(tokens[-2], '') AS status_token, count(*) AS requests FROM parsed GROUP BY ALL
"""


def reply_size_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines by their last token and the response size parsed from it, if any."""
    token = logs.extract_bytes_token(col("raw_line")).alias("bytes_token")
    return _count_by(Inputs(spark, data_dir).requests(), token, "bytes")


REPLY_SIZE_READINGS_SQL = f"""
WITH {PARSED_LOG} SELECT tokens[-1] AS bytes_token, bytes, count(*) AS requests FROM parsed GROUP BY ALL
"""


def timestamp_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each log line."""
    return Inputs(spark, data_dir).requests().select("ts_text", "time")


TIMESTAMP_READINGS_SQL = f"WITH {PARSED_LOG} SELECT ts_text, time FROM parsed"


def requests_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines by the month in their raw timestamp, even if the rest of it is malformed."""
    return _count_by(
        Inputs(spark, data_dir).requests(),
        logs.parse_month(col("ts_text")).alias("month"),
    )


REQUESTS_BY_MONTH_SQL = f"""
WITH {PARSED_LOG}
SELECT list_position({logs.MONTHS}, substr(ts_text, 4, 3)) AS month, count(*) AS requests FROM parsed GROUP BY ALL
"""


def log_file_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest timestamp in each log file."""
    return (
        Inputs(spark, data_dir)
        .requests()
        .groupBy("log_file")
        .agg(*time_range_aggregates())
    )


LOG_FILE_SPANS_SQL = f"""
WITH {PARSED_LOG} SELECT log_file, min(time) AS first_time, max(time) AS last_time FROM parsed GROUP BY ALL
"""


def request_days_and_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host, timestamp, day of month and hour of each log line."""
    return with_day_and_hour(Inputs(spark, data_dir).requests().select("host", "time"))


REQUEST_DAYS_AND_HOURS_SQL = f"""
WITH {PARSED_LOG} SELECT host, time, day(time)::INT AS day, hour(time)::INT AS hour FROM parsed
"""


def requests_by_day_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all requests by day of month and hour, as a baseline for a top domain's heatmap."""
    return _count_by(request_days_and_hours(spark, data_dir), "day", "hour")


REQUESTS_BY_DAY_AND_HOUR_SQL = f"""
SELECT day, hour, count(*) AS requests FROM ({REQUEST_DAYS_AND_HOURS_SQL}) GROUP BY ALL
"""


def hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count server-wide requests by date and hour, in chronological order."""
    dated_requests = filter_dated_requests(Inputs(spark, data_dir).requests())
    return _count_by(dated_requests, "log_date", hour("time").alias("hour")).orderBy(
        "log_date", "hour"
    )


HOURLY_TIMELINE_SQL = f"""
WITH {PARSED_LOG}
SELECT time::DATE AS log_date, hour(time)::INT AS hour, count(*) AS requests
FROM parsed WHERE time IS NOT NULL GROUP BY ALL ORDER BY log_date, hour
"""


def requests_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by host, including hosts that belong to no group."""
    return _count_by(Inputs(spark, data_dir).requests(), "host")


REQUESTS_BY_HOST_SQL = (
    f"WITH {PARSED_LOG} SELECT host, count(*) AS requests FROM parsed GROUP BY host"
)


def reply_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests in total and by HTTP status class (2xx to 5xx) in a single pass."""
    classes = {
        "succeeded": 200,
        "redirected": 300,
        "client_errors": 400,
        "server_errors": 500,
    }
    counts = [
        count_if(col("status").between(start, start + 99)).alias(name)
        for name, start in classes.items()
    ]
    return Inputs(spark, data_dir).requests().agg(count("*").alias("requests"), *counts)


REPLY_CLASS_COUNTS_SQL = f"""
WITH {PARSED_LOG}
SELECT count(*) AS requests,
       count(*) FILTER (status // 100 = 2) AS succeeded, count(*) FILTER (status // 100 = 3) AS redirected,
       count(*) FILTER (status // 100 = 4) AS client_errors, count(*) FILTER (status // 100 = 5) AS server_errors
FROM parsed
"""


def group_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests included in each group's total."""
    data = Inputs(spark, data_dir)
    return groups.join_groups_by_count_suffix(data.requests(), data.groups()).select(
        "grp", *REQUEST_COLUMNS
    )


GROUP_REQUESTS_SQL = f"""
WITH {PARSED_LOG}
SELECT grp, host, time, request, status, bytes FROM parsed JOIN host_groups ON ends_with(host, count_suffix)
"""


def requests_like(
    spark: SparkSession, data_dir: str, pattern: str = "%.ac.__"
) -> DataFrame:
    """Return requests from hosts matching a ``LIKE`` pattern (by default, academic hosts in any country)."""
    requests = compute_once(Inputs(spark, data_dir).requests(), "host")
    return requests.where(col("host").like(pattern)).select(REQUEST_COLUMNS)


REQUESTS_LIKE_SQL = f"WITH {PARSED_LOG} SELECT host, time, request, status, bytes FROM parsed WHERE host LIKE '%.ac.__'"


def hosts_like(spark: SparkSession, data_dir: str, pattern: str = "%.edu") -> DataFrame:
    """Count requests for each matching host using SQL on the ``parsed_log`` view."""
    data = Inputs(spark, data_dir)
    views.register_views(data.requests(), data.groups())
    return views.hosts_like(spark, pattern)


HOSTS_LIKE_SQL = f"SELECT * FROM ({REQUESTS_BY_HOST_SQL}) WHERE host LIKE '%.edu'"


def busiest_host_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests from each group's top host."""
    data = Inputs(spark, data_dir)
    top_hosts = checkpoint(groups.top_hosts(data.host_counts(), 1).select("host"))
    return lookup_join(
        compute_once(data.requests(), "host"), top_hosts, "host", "left_semi"
    ).select(REQUEST_COLUMNS)


BUSIEST_HOST_REQUESTS_SQL = f"""
WITH {RANKED_HOSTS}
SELECT host, time, request, status, bytes FROM parsed WHERE host IN (SELECT host FROM ranked WHERE pos = 1)
"""


def leader_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days of the month on which each group's top domain had traffic."""
    return (
        Inputs(spark, data_dir).leader_hours().select("grp", "domain", "day").distinct()
    )


LEADER_ACTIVE_DAYS_SQL = f"""
WITH {RANKED_HOSTS}, {LEADER_GRID} SELECT DISTINCT grp, domain, day FROM traffic WHERE day IS NOT NULL
"""


def leader_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top domain's first and last active day, which bound its heatmap's day axis."""
    days_by_domain = leader_active_days(spark, data_dir).groupBy("grp", "domain")
    return days_by_domain.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


LEADER_DAY_RANGE_SQL = f"""
SELECT grp, domain, min(day) AS first_day, max(day) AS last_day FROM ({LEADER_ACTIVE_DAYS_SQL}) GROUP BY grp, domain
"""


def host_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ranked host to its institution's domain."""
    return Inputs(spark, data_dir).host_counts().drop("requests")


HOST_DOMAINS_SQL = f"WITH {RANKED_HOSTS} SELECT grp, host, domain FROM ranked"


def host_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranked host's percentage of its group's requests."""
    return groups.host_shares(Inputs(spark, data_dir).host_counts())


HOST_SHARES_SQL = f"""
WITH {RANKED_HOSTS}
SELECT grp, host, requests, 100 * requests / sum(requests) OVER (PARTITION BY grp) AS pct FROM ranked
"""


def top_hosts_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's pie chart data: its top hosts plus an "Others" row for the rest."""
    data = Inputs(spark, data_dir)
    slices = groups.top_hosts_with_others(data.host_counts(), data.groups())
    return slices.select("grp", "pos", name_or_others_label("host"), "requests")


TOP_HOSTS_WITH_OTHERS_SQL = f"""
WITH {HOST_SHARES} SELECT grp, pos, coalesce(host, 'Others') AS host, requests FROM shares
"""


def long_tail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each group's requests from ranked hosts outside the top nine, and from all ranked hosts."""
    data = Inputs(spark, data_dir)
    slices = groups.top_hosts_with_others(data.host_counts(), data.groups())
    tail_requests = F.sum(when(col("host").isNull(), col("requests")))
    return slices.groupBy("grp").agg(
        tail_requests.alias("tail"), F.sum("requests").alias("total")
    )


LONG_TAIL_REQUESTS_SQL = f"""
WITH {RANKED_HOSTS}
SELECT grp, coalesce(sum(requests) FILTER (pos > 9), 0)::BIGINT AS tail, coalesce(sum(requests), 0)::BIGINT AS total
FROM host_groups LEFT JOIN ranked USING (grp) GROUP BY grp
"""


def group_share_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's percentage of all log lines, with a bar chart label."""
    data = Inputs(spark, data_dir)
    pct = percent("requests", lit(data.table("access_log").count()))
    shares = groups.group_totals(data.requests(), data.groups()).withColumn("pct", pct)
    return shares.withColumn("legend", format_share_label("grp", "pct"))


GROUP_SHARE_LABELS_SQL = f"""
WITH {PARSED_LOG}, {GROUP_TOTALS}, whole AS (SELECT nullif(count(*), 0) AS n FROM access_log)
SELECT grp, requests, 100 * requests / n AS pct,
       printf('%s - %.2f%%', grp, round_even(10000 * requests / n, 0) / 100) AS legend
FROM totals, whole
"""


def group_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's counted, ranked and top-nine request totals from one cached scan of the log."""
    data = Inputs(spark, data_dir)
    with cached(requests_by_host(spark, data_dir)) as host_counts:
        ranked = groups.join_groups_by_rank_suffix(host_counts, data.groups())
        stages = {
            "counted": groups.join_groups_by_count_suffix(host_counts, data.groups()),
            "ranked": ranked,
            "top": groups.top_hosts(ranked),
        }
        combined = union_all(
            df.select("grp", lit(name).alias("stage"), "requests")
            for name, df in stages.items()
        )
        return checkpoint(
            combined.groupBy("grp", "stage").agg(F.sum("requests").alias("requests"))
        )


GROUP_RECONCILIATION_SQL = f"""
WITH {RANKED_HOSTS}, {GROUP_TOTALS}
SELECT grp, 'counted' AS stage, requests FROM totals WHERE requests > 0
UNION ALL SELECT grp, 'ranked', sum(requests)::BIGINT FROM ranked GROUP BY grp
UNION ALL SELECT grp, 'top', sum(requests)::BIGINT FROM ranked WHERE pos <= 9 GROUP BY grp
"""


def _count_by(lines: DataFrame, *keys: Column | str) -> DataFrame:
    return lines.groupBy(*keys).agg(count("*").alias("requests"))
