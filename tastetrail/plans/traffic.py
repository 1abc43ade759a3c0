"""Access log reports on traffic by host, path and time."""

from pyspark.sql import DataFrame, SparkSession

from tastetrail.plans.inputs import Inputs
from tastetrail.plans.sql_views import (
    GROUP_REQUESTS,
    GROUP_TOTALS,
    HOST_SHARES,
    LEADER_GRID,
    PARSED_LOG,
    RANKED_HOSTS,
)
from tastetrail.session import checkpoint, get_default_output_path
from tastetrail.sources.tables import publish
from tastetrail.traffic import (
    activity,
    audits,
    estimates,
    groups,
    heatmaps,
    incidents,
    navigation,
    views,
)


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log line, including malformed ones, into five typed columns."""
    return (
        Inputs(spark, data_dir)
        .requests()
        .select("host", "ts_text", "request", "status", "bytes")
    )


PARSE_ACCESS_LOG_SQL = (
    f"WITH {PARSED_LOG} SELECT host, ts_text, request, status, bytes FROM parsed"
)


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed log with a wall-clock event time in place of the timestamp string."""
    return (
        Inputs(spark, data_dir)
        .requests()
        .select("host", "request", "status", "bytes", "time")
    )


WITH_EVENT_TIME_SQL = (
    f"WITH {PARSED_LOG} SELECT host, request, status, bytes, time FROM parsed"
)


def requests_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per host group for a bar chart."""
    inputs = Inputs(spark, data_dir)
    return groups.group_totals(inputs.requests(), inputs.groups())


REQUESTS_BY_GROUP_SQL = f"WITH {PARSED_LOG}, {GROUP_TOTALS} SELECT * FROM totals"


def rank_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts within each group by descending request count."""
    return groups.rank_hosts(Inputs(spark, data_dir).host_counts())


RANK_HOSTS_SQL = f"WITH {RANKED_HOSTS} SELECT grp, host, pos, requests FROM ranked"


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's top nine hosts by request count, labeled by institution domain."""
    return groups.top_hosts(Inputs(spark, data_dir).host_counts()).drop("host")


TOP_DOMAINS_SQL = f"WITH {RANKED_HOSTS} SELECT grp, pos::INT AS pos, domain, requests FROM ranked WHERE pos <= 9"


def top_domain_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per group with arrays of its top nine hosts, their domains and their request counts."""
    inputs = Inputs(spark, data_dir)
    return groups.top_host_lists(inputs.host_counts(), inputs.groups())


TOP_DOMAIN_LISTS_SQL = f"""
WITH {RANKED_HOSTS}
SELECT grp,
       coalesce(list(host ORDER BY pos) FILTER (pos <= 9), []) AS hosts,
       coalesce(list(domain ORDER BY pos) FILTER (pos <= 9), []) AS domains,
       coalesce(list(requests ORDER BY pos) FILTER (pos <= 9), []) AS requests
FROM host_groups LEFT JOIN ranked USING (grp) GROUP BY grp
"""


def top_domains_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request shares of each group's top nine hosts and an "Others" bucket for a pie chart."""
    inputs = Inputs(spark, data_dir)
    return groups.top_hosts_with_others(inputs.host_counts(), inputs.groups()).drop(
        "host"
    )


TOP_DOMAINS_WITH_OTHERS_SQL = f"""
WITH {HOST_SHARES},
rounded AS (
    SELECT *, round_even(10000 * requests / nullif(sum(requests) OVER (PARTITION BY grp), 0), 0) AS hundredths
    FROM shares
)
SELECT grp, pos, domain, requests, pct, printf('%s - %.2f%%', domain, hundredths / 100) AS legend FROM rounded
"""


def institution_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hosts by institution and compute request shares for each group's top nine and an "Others" bucket."""
    inputs = Inputs(spark, data_dir)
    return groups.top_institutions_with_others(inputs.host_counts(), inputs.groups())


INSTITUTION_SHARES_SQL = f"""
WITH {GROUP_REQUESTS},
domains AS (
    SELECT grp, domain, count(DISTINCT host) AS hosts, count(*) AS requests,
           row_number() OVER (PARTITION BY grp ORDER BY count(*) DESC, domain) AS pos
    FROM grouped GROUP BY grp, domain
),
slices AS (
    SELECT grp, pos::INT AS pos, domain, hosts, requests FROM domains WHERE pos <= 9
    UNION ALL
    SELECT grp, 10, 'Others', coalesce(sum(hosts) FILTER (pos > 9), 0)::BIGINT,
           coalesce(sum(requests) FILTER (pos > 9), 0)::BIGINT
    FROM host_groups LEFT JOIN domains USING (grp) GROUP BY grp
)
SELECT *, 100 * requests / nullif(sum(requests) OVER (PARTITION BY grp), 0) AS pct FROM slices
"""


def top_paths_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request shares of each group's top nine paths and an "Others" bucket."""
    inputs = Inputs(spark, data_dir)
    return groups.top_paths_with_others(inputs.requests(), inputs.groups())


TOP_PATHS_WITH_OTHERS_SQL = f"""
WITH {GROUP_REQUESTS},
targets AS (SELECT grp, [word FOR word IN string_split(request, ' ') IF word <> ''][2] AS target FROM grouped),
counts AS (
    SELECT grp, string_split(target, '?')[1] AS path, count(*) AS requests
    FROM targets WHERE target IS NOT NULL GROUP BY ALL
),
paths AS (SELECT *, row_number() OVER (PARTITION BY grp ORDER BY requests DESC, path) AS pos FROM counts),
slices AS (
    SELECT grp, pos::INT AS pos, path, requests FROM paths WHERE pos <= 9
    UNION ALL
    SELECT grp, 10, 'Others', coalesce(sum(requests) FILTER (pos > 9), 0)::BIGINT
    FROM host_groups LEFT JOIN paths USING (grp) GROUP BY grp
)
SELECT *, 100 * requests / nullif(sum(requests) OVER (PARTITION BY grp), 0) AS pct FROM slices
"""


def leader_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests from the domain of each group's top host, with day and hour columns."""
    return (
        Inputs(spark, data_dir)
        .leader_traffic()
        .select("grp", "domain", "host", "time", "day", "hour")
    )


LEADER_TRAFFIC_SQL = f"WITH {RANKED_HOSTS}, {LEADER_GRID} SELECT * FROM traffic"


def day_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by day and hour for the domain of each group's top host, omitting empty hours."""
    return heatmaps.day_hour_counts(Inputs(spark, data_dir).leader_hours())


DAY_HOUR_COUNTS_SQL = f"""
WITH {RANKED_HOSTS}, {LEADER_GRID} SELECT grp, domain, day, hour, requests FROM grid WHERE requests > 0
"""


def day_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by day and hour for the domain of each group's top host, zero-filling empty hours."""
    return heatmaps.day_hour_grid(Inputs(spark, data_dir).leader_hours())


DAY_HOUR_GRID_SQL = f"WITH {RANKED_HOSTS}, {LEADER_GRID} SELECT * FROM grid"


def day_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the day-hour grid into a heatmap matrix with hours as rows and days as columns."""
    return heatmaps.day_hour_matrix(day_hour_grid(spark, data_dir))


DAY_HOUR_MATRIX_SQL = f"""
WITH {RANKED_HOSTS}, {LEADER_GRID}
SELECT grp, hour, {", ".join(f"max(requests) FILTER (day = {day}) AS d{day}" for day in range(1, 32))}
FROM grid GROUP BY grp, hour
"""


def institution_calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly heatmap data by calendar date for each group's top nine institutions."""
    inputs = Inputs(spark, data_dir)
    return heatmaps.calendar_grid(inputs.requests(), inputs.groups())


INSTITUTION_CALENDAR_GRID_SQL = f"""
WITH {GROUP_REQUESTS},
timed AS (SELECT grp, domain, log_date, hour(time)::INT AS hour, time FROM grouped WHERE time IS NOT NULL),
busiest AS (
    SELECT grp, domain, min(log_date) AS first_date, max(log_date) AS last_date FROM timed GROUP BY grp, domain
    QUALIFY row_number() OVER (PARTITION BY grp ORDER BY count(*) DESC, domain) <= 9
),
dates AS (SELECT grp, domain, first_date + unnest(range(last_date - first_date + 1))::INT AS log_date FROM busiest),
cells AS (SELECT *, unnest(range(24))::INT AS hour FROM dates)
SELECT grp, domain, log_date, hour, count(time) AS requests
FROM cells LEFT JOIN timed USING (grp, domain, log_date, hour) GROUP BY ALL
"""


def domain_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each institution's activity: active days, first and last date, and peak hour."""
    inputs = Inputs(spark, data_dir)
    return activity.domain_profiles(inputs.requests(), inputs.groups())


DOMAIN_ACTIVE_DAYS_SQL = f"""
WITH {GROUP_REQUESTS},
timed AS (
    SELECT *, count(*) OVER (PARTITION BY grp, domain, hour(time)) AS in_hour FROM grouped WHERE time IS NOT NULL
)
SELECT grp, domain, count(*) AS requests, count(DISTINCT host) AS hosts, count(DISTINCT log_date) AS active_days,
       min(log_date) AS first_date, max(log_date) AS last_date,
       first(hour(time) ORDER BY in_hour DESC, hour(time))::INT AS peak_hour
FROM timed GROUP BY grp, domain
"""


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each group's daily requests, distinct hosts, new hosts and share of total traffic."""
    inputs = Inputs(spark, data_dir)
    return activity.daily_summary(inputs.requests(), inputs.groups())


DAILY_TRAFFIC_SUMMARY_SQL = f"""
WITH {GROUP_REQUESTS},
timed AS (SELECT *, min(log_date) OVER (PARTITION BY host) AS first_date FROM grouped WHERE time IS NOT NULL),
days AS (SELECT time::DATE AS log_date, count(*) AS all_requests FROM parsed GROUP BY ALL)
SELECT grp, log_date, count(*) AS requests, count(DISTINCT host) AS hosts,
       count(DISTINCT host) FILTER (log_date = first_date) AS new_hosts, 100 * count(*) / min(all_requests) AS pct
FROM timed JOIN days USING (log_date) GROUP BY grp, log_date
"""


def daily_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's top nine hosts per day with their rank on the previous day."""
    inputs = Inputs(spark, data_dir)
    return activity.daily_top_hosts(inputs.requests(), inputs.groups())


DAILY_TOP_HOSTS_SQL = f"""
WITH {GROUP_REQUESTS},
listed AS (
    SELECT grp, log_date, row_number() OVER (PARTITION BY grp, log_date ORDER BY count(*) DESC, host)::INT AS pos,
           host, count(*) AS requests
    FROM grouped WHERE time IS NOT NULL GROUP BY grp, log_date, host QUALIFY pos <= 9
)
SELECT today.*, yesterday.pos AS previous_pos
FROM listed today LEFT JOIN listed yesterday
    ON today.grp = yesterday.grp AND today.host = yesterday.host AND today.log_date = yesterday.log_date + 1
"""


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's requests, starting a new session after more than 30 minutes of inactivity."""
    return activity.host_sessions(Inputs(spark, data_dir).requests())


HOST_SESSIONS_SQL = f"""
WITH {PARSED_LOG},
gaps AS (
    SELECT host, time, bytes, epoch(time) - epoch(lag(time) OVER (PARTITION BY host ORDER BY time)) AS gap
    FROM parsed WHERE host <> '' AND time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800) OVER (PARTITION BY host ORDER BY time) AS session_no
    FROM gaps
)
SELECT host, session_no, min(time) AS start_time, max(time) AS end_time, count(*) AS requests,
       TRY_CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM numbered GROUP BY host, session_no
"""


def log_sql_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``parsed_log`` view and summarize each group's HTTP status codes with Spark SQL."""
    inputs = Inputs(spark, data_dir)
    views.register_views(inputs.requests(), inputs.groups())
    return views.status_summary(spark)


LOG_SQL_STATUS_SUMMARY_SQL = f"""
WITH {GROUP_REQUESTS}
SELECT grp, status, count(*) AS requests, count(DISTINCT host) AS hosts,
       TRY_CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM grouped GROUP BY grp, status
"""


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, duplicate and late-arriving lines in each log file."""
    return audits.audit_file_quality(Inputs(spark, data_dir).table("access_log"))


LOG_QUALITY_AUDIT_SQL = rf"""
WITH {PARSED_LOG},
filed AS (
    SELECT *, TRY_CAST(regexp_extract(log_file, '^access-(\d\d\d\d-\d\d-\d\d)\.gz$', 1) AS DATE) AS file_date
    FROM parsed
)
SELECT log_file, count(*) AS n_lines,
       count(*) FILTER (host = '') AS no_host, count(*) - count(time) AS no_time,
       count(*) FILTER (request = '') AS no_request, count(*) - count(status) AS no_status,
       count(*) - count(bytes) AS no_bytes, count(*) - count(DISTINCT raw_line) AS repeats,
       count(*) FILTER (time::DATE < file_date) AS late
FROM filed GROUP BY log_file
"""


def suffix_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts misclassified by the suffix rules, to explain discrepancies between totals, rankings and heatmaps."""
    inputs = Inputs(spark, data_dir)
    return audits.find_misclassified_hosts(inputs.requests(), inputs.groups())


SUFFIX_RULE_AUDIT_SQL = f"""
WITH {RANKED_HOSTS},
hosts AS (SELECT host, count(*) AS requests FROM parsed GROUP BY host),
letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS big, 'abcdefghijklmnopqrstuvwxyz' AS small),
unranked AS (SELECT * FROM hosts, host_groups, letters WHERE NOT ends_with(host, rank_suffix))
SELECT grp, host, 'counted_not_ranked' AS reason, requests FROM unranked WHERE ends_with(host, count_suffix)
UNION ALL
SELECT grp, host, 'wrong_case', requests
FROM unranked WHERE ends_with(translate(host, big, small), translate(rank_suffix, big, small))
UNION ALL
SELECT grp, hosts.host, 'look_alike', hosts.requests
FROM hosts JOIN ranked ON pos = 1 AND ends_with(hosts.host, domain) AND NOT ends_with('.' || hosts.host, '.' || domain)
"""


_WITH_PATHS = f"""{PARSED_LOG},
paths AS (
    SELECT *, string_split(regexp_extract_all(request, '[^ ]+')[2], '?')[1] AS path
    FROM parsed WHERE time IS NOT NULL AND path IS NOT NULL
)"""


def visit_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count path transitions within sessions, including entries and exits."""
    return navigation.count_path_transitions(Inputs(spark, data_dir).requests())


VISIT_NAVIGATION_SQL = f"""
WITH {_WITH_PATHS},
steps AS (
    SELECT path,
           if(epoch(time) - epoch(lag(time) OVER visits) <= 1800, lag(path) OVER visits, NULL) AS came_from,
           coalesce(epoch(lead(time) OVER visits) - epoch(time) > 1800, true) AS is_last
    FROM paths WHERE host <> '' WINDOW visits AS (PARTITION BY host ORDER BY time, path)
),
moves AS (
    SELECT came_from AS from_path, path AS to_path FROM steps UNION ALL SELECT path, NULL FROM steps WHERE is_last
)
SELECT from_path, to_path, count(*) AS n_moves, 100 * n_moves / sum(n_moves) OVER (PARTITION BY from_path) AS pct
FROM moves GROUP BY from_path, to_path
"""


def failing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paths with failed requests, the number of affected hosts, and whether each path has recovered."""
    return navigation.path_failures(Inputs(spark, data_dir).requests())


FAILING_PATHS_SQL = f"""
WITH {_WITH_PATHS}
SELECT path, count(*) AS requests, count(*) FILTER (status >= 400) AS failures,
       count(DISTINCT host) FILTER (status >= 400 AND host <> '') AS failed_hosts,
       min(time) FILTER (status >= 400) AS first_failure, max(time) FILTER (status >= 400) AS last_failure,
       coalesce(max(time) FILTER (status < 400) > last_failure, false) AS recovered
FROM paths WHERE status BETWEEN 200 AND 599 GROUP BY path HAVING failures > 0
"""


def traffic_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect server outages and traffic surges, with their durations and each surge's top host."""
    return incidents.find_incidents(Inputs(spark, data_dir).requests())


TRAFFIC_INCIDENTS_SQL = f"""
WITH {PARSED_LOG},
timed AS (SELECT host, date_trunc('hour', time) AS slot FROM parsed WHERE time IS NOT NULL),
slots AS (
    SELECT slot, count(*) AS n, n > 2 * median(n) OVER (PARTITION BY hour(slot)) AS is_surge,
           date_diff('hour', slot, lead(slot) OVER (ORDER BY slot)) - 1 AS silent_hours
    FROM timed GROUP BY slot
),
surges AS (
    SELECT min(slot) AS start_time, max(slot) AS last_slot, count(*) AS n_hours, sum(n)::BIGINT AS requests
    FROM (SELECT *, slot - to_hours(row_number() OVER (ORDER BY slot)) AS run FROM slots WHERE is_surge) GROUP BY run
)
SELECT start_time, 'surge' AS kind, n_hours, requests, (
    SELECT host FROM timed WHERE host <> '' AND slot BETWEEN start_time AND last_slot
    GROUP BY host ORDER BY count(*) DESC, host LIMIT 1
) AS top_host
FROM surges
UNION ALL SELECT slot + INTERVAL 1 HOUR, 'outage', silent_hours, 0, NULL FROM slots WHERE silent_hours > 0
"""


def approx_distinct_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save daily host sketches per group and use them to estimate daily, monthly and all-time distinct hosts."""
    inputs = Inputs(spark, data_dir)
    sketches = estimates.daily_visitor_sketches(inputs.requests(), inputs.groups())
    saved_sketches = publish(
        sketches, output or get_default_output_path(spark, "approx_distinct_hosts")
    )
    return checkpoint(estimates.estimate_visitors_by_period(saved_sketches))


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter hosts that send at least 0.1% of all requests, with approximate counts."""
    return estimates.find_heavy_hitter_hosts(Inputs(spark, data_dir).requests())


def approx_reply_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile response size for each HTTP status code."""
    return estimates.estimate_reply_size_quantiles(Inputs(spark, data_dir).requests())
