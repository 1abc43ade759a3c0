"""End-to-end job that aggregates compressed log files into tables for a bar chart, pie charts and heatmaps."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastetrail.operators.frames import union_all
from tastetrail.session import run_concurrently
from tastetrail.sources.tables import publish
from tastetrail.sources.text import create_log_source
from tastetrail.traffic.groups import top_hosts_with_others, university_groups
from tastetrail.traffic.heatmaps import day_hour_grid
from tastetrail.traffic.parsing import parse_lines
from tastetrail.traffic.rollup import GroupRollup


class LogReport(NamedTuple):
    """The three report tables. Field names match the output subdirectories."""

    totals: DataFrame
    shares: DataFrame
    grids: DataFrame

    def as_one_table(self) -> DataFrame:
        """Union the report tables, tagging each row with its ``section``. Missing columns are null."""
        sections = {"total": self.totals, "share": self.shares, "grid": self.grids}
        combined_df = union_all(
            df.withColumn("section", lit(name)) for name, df in sections.items()
        )
        return combined_df.select(
            "section", "grp", "pos", "domain", "day", "hour", "requests", "pct"
        )


def run_log_report(
    spark: SparkSession, input_dir: str, output: str, groups: DataFrame | None = None
) -> LogReport:
    """Publish each group's request total, top-host shares and top domain's day-by-hour grid under ``output``.

    The logs are read and parsed once, into a rollup shared by all three tables.
    """
    groups = university_groups(spark) if groups is None else groups
    rollup = GroupRollup(
        parse_lines(create_log_source(spark, input_dir).read()), groups
    )
    tables = {
        "totals": rollup.totals(),
        "shares": top_hosts_with_others(rollup.hosts(), groups),
        "grids": day_hour_grid(rollup.leader_hours()),
    }
    return LogReport(
        **run_concurrently(
            spark, lambda name: publish(tables[name], f"{output}/{name}"), tables
        )
    )
