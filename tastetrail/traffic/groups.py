"""Totals, rankings and shares for groups of hosts, such as each country's universities.

``groups`` has one row per ``grp``. Hosts ending in its ``count_suffix`` count toward the group's total;
hosts ending in its ``rank_suffix`` are ranked. The last ``n_labels`` labels of a host form its
domain, which identifies its institution.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, desc

from tastetrail.functions import logs
from tastetrail.functions.measures import (
    collect_ordered_list,
    percent,
    format_share_label,
)
from tastetrail.operators.frames import (
    fill_missing_keys,
    create_local_df,
    filter_not_null,
)
from tastetrail.operators.joins import join_on_suffix, lookup_join
from tastetrail.operators.ranking import (
    with_row_number,
    name_or_others_label,
    top_k,
    top_k_with_others,
)
from tastetrail.session import checkpoint
from tastetrail.sources.catalog import SCHEMAS
from tastetrail.traffic.parsing import request_count

TOP_N = 9

# University hosts by country: name, suffix for totals, suffix for rankings, number of domain labels.
UNIVERSITY_GROUPS = [
    ("JP", "ac.jp", ".ac.jp", 3),
    ("UK", "ac.uk", ".ac.uk", 3),
    ("US", ".edu", ".edu", 2),
]


def university_groups(spark: SparkSession) -> DataFrame:
    """Return the default host groups."""
    return create_local_df(spark, UNIVERSITY_GROUPS, SCHEMAS["host_groups"])


def join_groups_by_count_suffix(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each request to every group whose ``count_suffix`` matches its host, adding ``grp``."""
    return join_on_suffix(requests, col("host"), groups, col("count_suffix")).select(
        "grp", *requests.columns
    )


def join_groups_by_rank_suffix(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each request to every group whose ``rank_suffix`` matches its host, adding ``grp`` and ``domain``."""
    matched = join_on_suffix(requests, col("host"), groups, col("rank_suffix"))
    return matched.select(
        "grp",
        logs.domain(col("host"), col("n_labels")).alias("domain"),
        *requests.columns
    )


def group_totals(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Count requests per group, returning 0 for groups with no requests."""
    counts = (
        join_groups_by_count_suffix(requests, groups)
        .groupBy("grp")
        .agg(request_count(requests))
    )
    return fill_missing_keys(counts, groups.select("grp"), ["requests"])


def host_counts(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Count ``requests`` by ``grp``, ``host`` and ``domain`` for ranked hosts, as input to the rankings."""
    return (
        join_groups_by_rank_suffix(requests, groups)
        .groupBy("grp", "host", "domain")
        .agg(request_count(requests))
    )


def rank_hosts(hosts: DataFrame) -> DataFrame:
    """Rank all hosts in each group by descending request count, breaking ties by host name."""
    counts = hosts.select("grp", "host", "requests")
    return with_row_number(counts, [desc("requests"), "host"], ["grp"]).select(
        "grp", "host", "pos", "requests"
    )


def host_shares(hosts: DataFrame) -> DataFrame:
    """Return each host's percentage of its group's requests."""
    hosts = checkpoint(hosts)
    totals = hosts.groupBy("grp").agg(F.sum("requests").alias("total"))
    return lookup_join(hosts, totals, "grp").select(
        "grp", "host", "requests", percent("requests", "total").alias("pct")
    )


def top_hosts(hosts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each group's top ``n`` hosts by request count. Several may share a domain."""
    return top_k(hosts, n, [desc("requests"), "host"], ["grp"]).select(
        "grp", "pos", "host", "domain", "requests"
    )


def top_host_lists(hosts: DataFrame, groups: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return one row per group with its top hosts, their domains and their request counts as parallel arrays."""
    source_cols = {"hosts": "host", "domains": "domain", "requests": "requests"}
    lists = (
        top_hosts(hosts, n)
        .groupBy("grp")
        .agg(
            *[
                collect_ordered_list(source).alias(name)
                for name, source in source_cols.items()
            ]
        )
    )
    all_groups = groups.select("grp").join(lists, "grp", "left")
    return all_groups.withColumns(
        {name: coalesce(name, array()) for name in source_cols}
    )


def top_hosts_with_others(
    hosts: DataFrame, groups: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return pie chart data: request shares for each group's top ``n`` hosts, plus an "others" row."""
    shares = top_k_with_others(hosts, n, "grp", "host", ["requests"], groups)
    labelled = shares.select(
        "grp", "pos", "host", name_or_others_label("domain"), "requests", "pct"
    )
    return labelled.withColumn("legend", format_share_label("domain", "pct"))


def top_institutions_with_others(
    hosts: DataFrame, groups: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Aggregate hosts by domain and return request shares for each group's top ``n``, plus an "others" row."""
    domains = hosts.groupBy("grp", "domain").agg(
        count("*").alias("hosts"), F.sum("requests").alias("requests")
    )
    shares = top_k_with_others(
        domains, n, "grp", "domain", ["requests", "hosts"], groups
    )
    return shares.select(
        "grp", "pos", name_or_others_label("domain"), "hosts", "requests", "pct"
    )


def top_paths_with_others(
    requests: DataFrame, groups: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return request shares for each group's top ``n`` paths, plus an "others" row."""
    paths = join_groups_by_rank_suffix(requests, groups).withColumn(
        "path", logs.extract_request_path(col("request"))
    )
    counts = (
        filter_not_null(paths, "path")
        .groupBy("grp", "path")
        .agg(request_count(requests))
    )
    shares = top_k_with_others(counts, n, "grp", "path", ["requests"], groups)
    return shares.select("grp", "pos", name_or_others_label("path"), "requests", "pct")
