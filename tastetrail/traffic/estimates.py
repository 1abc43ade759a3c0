"""Approximate traffic metrics for cases where exact results would require shuffling every host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
)

from tastetrail.operators.frames import filter_not_null
from tastetrail.operators.sketches import (
    build_distinct_sketches,
    estimate_quantiles,
    heavy_hitters,
)
from tastetrail.traffic.groups import join_groups_by_rank_suffix
from tastetrail.traffic.parsing import filter_dated_requests, filter_valid_hosts

HEAVY_HOST_SHARE = 0.001
REPLY_SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_visitor_sketches(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the request count and an HLL ``sketch`` of hosts (at most 16 KB) per group and date."""
    dated_requests = filter_dated_requests(
        join_groups_by_rank_suffix(requests, groups)
    ).select("grp", "log_date", "host")
    return build_distinct_sketches(
        dated_requests, ["grp", "log_date"], "host"
    ).withColumnRenamed("n_rows", "requests")


def estimate_visitors_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each group's distinct hosts per day, per month and overall, without rescanning the log."""
    day = col("log_date").cast("string")
    periods = daily_sketches.withColumn(
        "period", explode(array(day, substring(day, 1, 7), lit("all")))
    )
    return periods.groupBy("grp", "period").agg(
        F.sum("requests").alias("requests"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_hosts"),
    )


def find_heavy_hitter_hosts(
    requests: DataFrame, min_share: float = HEAVY_HOST_SHARE
) -> DataFrame:
    """Find hosts, such as proxies and crawlers, that send at least ``min_share`` of requests with a valid host."""
    heavy_hosts = heavy_hitters(filter_valid_hosts(requests), "host", min_share)
    return heavy_hosts.withColumnsRenamed(
        {"estimate": "approx_requests", "n_rows": "total_requests"}
    )


def estimate_reply_size_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate response size quantiles for each status code."""
    responses = filter_not_null(requests.select("status", "bytes"), "bytes")
    estimates = estimate_quantiles(
        responses, ["status"], "bytes", list(REPLY_SIZE_QUANTILES.values())
    )
    quantile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(REPLY_SIZE_QUANTILES)
    ]
    return estimates.select("status", col("n_rows").alias("n_replies"), *quantile_cols)
