"""Spark SQL views and queries over the parsed log."""

from pyspark.sql import DataFrame, SparkSession

# Match host suffixes by equality so that wildcard characters in a suffix are treated literally.
STATUS_SUMMARY_QUERY = """
WITH replies AS (
    SELECT host, status, count(*) AS requests, sum(CAST(coalesce(bytes, 0) AS DECIMAL(38, 0))) AS total_bytes
    FROM parsed_log
    GROUP BY host, status
),
endings AS (
    SELECT explode(array_distinct(transform(suffix_lengths, n -> right(host, n)))) AS rank_suffix,
           status, requests, total_bytes
    FROM (SELECT *, (SELECT collect_set(length(rank_suffix)) FROM log_groups) AS suffix_lengths FROM replies)
)
SELECT grp, status, sum(requests) AS requests, count(*) AS hosts,
       try_cast(sum(total_bytes) AS BIGINT) AS total_bytes
FROM endings JOIN log_groups USING (rank_suffix)
GROUP BY grp, status
"""

HOSTS_LIKE_QUERY = """
SELECT host, count(*) AS requests
FROM parsed_log
WHERE host LIKE :pattern
GROUP BY host
"""


def register_views(requests: DataFrame, groups: DataFrame) -> None:
    """Register requests and groups as the session-scoped temporary views ``parsed_log`` and ``log_groups``."""
    requests.createOrReplaceTempView("parsed_log")
    groups.createOrReplaceTempView("log_groups")


def status_summary(spark: SparkSession) -> DataFrame:
    """Return request, host and byte totals per group and status code from the registered views."""
    return spark.sql(STATUS_SUMMARY_QUERY)


def hosts_like(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the request count of each host matching a ``LIKE`` pattern from the registered views."""
    return spark.sql(HOSTS_LIKE_QUERY, args={"pattern": pattern})
