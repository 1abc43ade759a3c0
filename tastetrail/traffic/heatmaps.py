"""Day-by-hour heatmap data for the activity of top institutions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, desc, hour

from tastetrail.functions.logs import is_within_domain
from tastetrail.operators.frames import filter_not_null
from tastetrail.operators.grids import DAYS_OF_MONTH, HOURS, fill_hours, pivot_wider
from tastetrail.operators.joins import join_on_suffix
from tastetrail.operators.ranking import top_k
from tastetrail.session import checkpoint
from tastetrail.traffic.groups import TOP_N, join_groups_by_rank_suffix, top_hosts
from tastetrail.traffic.parsing import filter_dated_requests, request_count


def top_host_domains(hosts: DataFrame) -> DataFrame:
    """Return the domain of each group's top host, which may differ from the domain with the most requests."""
    return checkpoint(top_hosts(hosts, 1).select("grp", "domain"))


def leader_requests(
    requests: DataFrame, top_domains: DataFrame, whole_labels: bool = False
) -> DataFrame:
    """Return requests whose host ends in one of ``top_domains``, adding ``grp`` and ``domain``.

    By default ``a.xx.edu`` matches ``x.edu``; set ``whole_labels`` to match only on label boundaries.
    """
    matched = join_on_suffix(requests, col("host"), top_domains, col("domain"))
    return (
        matched.where(is_within_domain(col("host"), col("domain")))
        if whole_labels
        else matched
    )


def with_day_and_hour(requests: DataFrame) -> DataFrame:
    """Add the day of the month and the hour; both are null when ``time`` is null."""
    return requests.withColumns({"day": dayofmonth("time"), "hour": hour("time")})


def day_hour_counts(traffic: DataFrame) -> DataFrame:
    """Count ``leader_requests`` by non-null ``day`` and ``hour``, combining the same day across months."""
    return (
        filter_not_null(traffic, "day")
        .groupBy("grp", "domain", "day", "hour")
        .agg(request_count(traffic))
    )


def day_hour_grid(traffic: DataFrame) -> DataFrame:
    """Return ``day_hour_counts`` with missing hours zero-filled from each domain's first to last active day."""
    grid = fill_hours(day_hour_counts(traffic), ["grp", "domain"], "day", "requests")
    return grid.select("grp", "day", "hour", "domain", "requests")


def day_hour_matrix(grid: DataFrame, rows: str = "hour") -> DataFrame:
    """Pivot the grid to hour rows with columns ``d1`` to ``d31``, or day rows with columns ``h0`` to ``h23``.

    Days outside a group's active range are null.
    """
    if rows == "hour":
        return pivot_wider(grid, ["grp", "hour"], "day", DAYS_OF_MONTH, "requests")
    if rows == "day":
        return pivot_wider(grid, ["grp", "day"], "hour", HOURS, "requests")
    raise ValueError(f"rows must be 'hour' or 'day', not {rows!r}.")


def calendar_grid(requests: DataFrame, groups: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return a zero-filled grid by calendar date and hour for each group's top ``n`` domains.

    Unlike ``day_hour_grid``, this does not combine months or domains that merely share a suffix.
    """
    keys = ["grp", "domain"]
    dated_requests = filter_dated_requests(join_groups_by_rank_suffix(requests, groups))
    counts = checkpoint(
        dated_requests.groupBy(*keys, "log_date", hour("time").alias("hour")).agg(
            request_count(requests)
        )
    )
    totals = counts.groupBy(*keys).agg(request_count(counts))
    top_domains = top_k(totals, n, [desc("requests"), "domain"], ["grp"])
    return fill_hours(
        counts.join(top_domains, keys, "left_semi"), keys, "log_date", "requests"
    )
