"""Pre-aggregated counts for the group reports, computed in a single scan of the log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from tastetrail.functions import logs
from tastetrail.operators.frames import fill_missing_keys
from tastetrail.operators.joins import broadcast_if_small, join_on_suffix
from tastetrail.session import checkpoint
from tastetrail.traffic.heatmaps import top_host_domains, with_day_and_hour
from tastetrail.traffic.parsing import request_count


class GroupRollup:
    """Each group's request counts by host, and by domain, day and hour. Unmatched hosts are never shuffled."""

    def __init__(self, requests: DataFrame, groups: DataFrame):
        self._groups = groups
        host = col("host")
        count_suffix = col("count_suffix")
        rank_suffix = col("rank_suffix")
        # Every possible top host domain ends in this suffix, as does any host that suffix-matches that domain.
        domain_suffix = logs.domain(rank_suffix, col("n_labels"))
        # If one suffix ends with the other, match only the shorter, so a request joins each group at most once.
        suffixes = when(domain_suffix.endswith(count_suffix), array(count_suffix)).when(
            count_suffix.endswith(domain_suffix), array(domain_suffix)
        )
        rules = groups.withColumn(
            "ending", explode(suffixes.otherwise(array(count_suffix, domain_suffix)))
        )
        matched = with_day_and_hour(
            join_on_suffix(requests, host, rules, col("ending"))
        ).withColumns(
            {
                "domain": logs.domain(host, col("n_labels")),
                "is_counted": host.endswith(count_suffix),
                "is_ranked": host.endswith(rank_suffix),
            }
        )
        keys = ["grp", "domain"]
        host_cols = ["host", "is_counted", "is_ranked"]
        hour_cols = ["day", "hour"]
        grouped = matched.groupingSets(
            [keys + host_cols, keys + hour_cols], *keys, *host_cols, *hour_cols
        )
        self._counts = checkpoint(grouped.agg(request_count(requests)))

    def totals(self) -> DataFrame:
        """Return request counts per group, equivalent to ``group_totals``."""
        counts = (
            self._counts.where("is_counted")
            .groupBy("grp")
            .agg(request_count(self._counts))
        )
        return fill_missing_keys(counts, self._groups.select("grp"), ["requests"])

    def hosts(self) -> DataFrame:
        """Return request counts per ranked host, equivalent to ``host_counts``."""
        return self._counts.where("is_ranked").select(
            "grp", "host", "domain", "requests"
        )

    def leader_hours(self) -> DataFrame:
        """Return counts of timestamped ``leader_requests`` in ``requests``. A day and hour may have several rows."""
        hourly_counts = self._counts.where(col("day").isNotNull()).withColumnRenamed(
            "domain", "own_domain"
        )
        joined = hourly_counts.join(
            broadcast_if_small(top_host_domains(self.hosts())), "grp"
        )
        matched = joined.where(col("own_domain").endswith(col("domain")))
        return matched.select("grp", "domain", "day", "hour", "requests")
