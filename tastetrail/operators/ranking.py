"""Rankings within groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tastetrail.functions.measures import percent, total
from tastetrail.operators.frames import union_all
from tastetrail.operators.joins import broadcast_if_small
from tastetrail.session import checkpoint

OTHERS_LABEL = "Others"


def top_k(
    df: DataFrame,
    k: int,
    order_cols: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``pos``.

    For ``k`` up to 1,000, Spark limits each input partition to ``k`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("pos", row_number).where(col("pos") <= k)


def with_row_number(
    df: DataFrame, order_cols: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group as ``pos``, without shuffling a whole group to one task.

    Rows are range-partitioned, then sorted and numbered within each partition. Only each group's
    per-partition row counts go through a window, to compute the starting offsets.
    """
    sort_keys = [*group_cols, *order_cols]
    partitioned = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range boundaries are sampled, so checkpoint to ensure both reads see the same partitioning.
    partitioned = checkpoint(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("_range", *group_cols).agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    n_preceding = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("_rows")
    offsets = partition_stats.select(
        "_range", *group_cols, (n_preceding + 1 - col("_first")).alias("_shift")
    )
    joined = partitioned.join(broadcast_if_small(offsets), ["_range", *group_cols])
    return joined.select(*df.columns, (col("_serial") + col("_shift")).alias("pos"))


def top_k_with_others(
    counts: DataFrame,
    k: int,
    group_col: str,
    name_col: str,
    measures: Sequence[str],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return each group's top ``k`` rows, plus an "Others" row with a null name at ``pos = k + 1``.

    Rows are ranked by the first measure, with ties broken by name, and ``pct`` is their share of that
    measure. "Others" is the group total minus the top ``k``, so the long tail is never ranked. Groups
    that appear only in ``groups`` get an "Others" row of 0.
    """
    top_rows = top_k(counts, k, [desc(measures[0]), name_col], [group_col])
    all_rows = (
        counts if groups is None else union_all([counts, groups.select(group_col)])
    )
    totals = all_rows.groupBy(group_col).agg(
        *[total(measure).alias(measure) for measure in measures]
    )
    group_window = Window.partitionBy(group_col)
    is_top_k = col("pos") <= k

    def subtract_top_k_from_total(measure: Column) -> Column:
        top_k_sum = F.sum(when(is_top_k, measure).otherwise(0)).over(group_window)
        return when(is_top_k, measure).otherwise(measure - top_k_sum)

    return (
        union_all([top_rows, totals.withColumn("pos", lit(k + 1))])
        .withColumns(
            {measure: subtract_top_k_from_total(col(measure)) for measure in measures}
        )
        .withColumn("pct", percent_of_total(measures[0], group_col))
    )


def name_or_others_label(name_col: str) -> Column:
    """Return the name of a ``top_k_with_others`` row, or ``OTHERS_LABEL`` if it is null."""
    return coalesce(name_col, lit(OTHERS_LABEL)).alias(name_col)


def percent_of_total(value_col: str, *group_cols: str) -> Column:
    """Return each row's percentage of its group total. Intended for aggregated data with few rows per group."""
    return percent(value_col, F.sum(value_col).over(Window.partitionBy(*group_cols)))
