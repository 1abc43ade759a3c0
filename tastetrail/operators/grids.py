"""Dense day-by-hour grids from sparse counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

HOURS = list(range(24))
DAYS_OF_MONTH = list(range(1, 32))


def fill_hours(
    counts: DataFrame, group_cols: Sequence[str], day_col: str, value_col: str
) -> DataFrame:
    """Expand each group to all 24 hours of every day from its first to its last, filling gaps with 0.

    ``day_col`` may hold numbers or dates. Each active day also emits the missing days that follow it,
    so the counts are scanned once with no join. Days are repartitioned before being exploded into hours,
    because one outlier date can create a gap of thousands of years.
    """
    active_days = counts.groupBy(*group_cols, day_col).agg(
        map_from_entries(collect_list(struct("hour", value_col))).alias("_hours")
    )
    next_day = lead(day_col).over(Window.partitionBy(*group_cols).orderBy(day_col))
    grid = (
        active_days.withColumn(
            "_days", coalesce((next_day - col(day_col)).cast("int"), lit(1))
        )
        .withColumn("_offset", explode(sequence(lit(0), col("_days") - 1)))
        .repartition(*group_cols, day_col, "_offset")
        .withColumn("hour", explode(lit(HOURS)))
    )
    hourly_count = when(col("_offset") == 0, try_element_at("_hours", "hour"))
    return grid.select(
        *group_cols,
        (col(day_col) + col("_offset")).alias(day_col),
        "hour",
        coalesce(hourly_count, lit(0)).alias(value_col),
    )


def pivot_wider(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    labels: Sequence[int],
    value_col: str,
) -> DataFrame:
    """Pivot the ``labels`` of ``pivot_col`` into columns prefixed with its first letter, such as ``d1`` for day 1."""
    pivoted = df.groupBy(*group_cols).pivot(pivot_col, list(labels)).sum(value_col)
    return pivoted.withColumnsRenamed(
        {str(label): f"{pivot_col[0]}{label}" for label in labels}
    )
