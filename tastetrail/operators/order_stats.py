"""Exact global order statistics without a single-partition sort.

Both operators order by an integer column, with nulls first.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    rank,
    shiftleft,
    shiftright,
    spark_partition_id,
    when,
)

from tastetrail.functions.vectors import array_literal
from tastetrail.operators.sketches import estimate_quantiles
from tastetrail.session import get_shuffle_partitions

HISTOGRAM_BITS = 16
RANGES_PER_PARTITION = 16
MAX_RANGES = 10_000


class _SearchRange(NamedTuple):
    """Inclusive range from ``low`` to ``high``, with the target at 0-based ``offset`` among its sorted values."""

    low: int
    high: int
    offset: int


def exact_percentiles(
    df: DataFrame, column: str, percents: Sequence[int], bits: int = HISTOGRAM_BITS
) -> dict[int, int | None]:
    """Return, for each percentage, the largest value whose percent rank does not exceed it.

    Each pass builds a histogram of the remaining range with at most ``2 ** bits + 1`` bins and narrows to
    the bin containing the target position; Unix timestamps take two passes. The data is never sorted, and
    equal values are aggregated before the shuffle. The result is None where the position falls on a null.
    """
    n_rows, n_non_null, low, high = df.agg(
        count("*"), count(column), F.min(column), F.max(column)
    ).first()
    offsets = {
        pct: pct * (n_rows - 1) // 100 - (n_rows - n_non_null) for pct in percents
    }
    searches = {
        pct: _SearchRange(low, high, offset)
        for pct, offset in offsets.items()
        if 0 <= offset < n_non_null
    }
    while unresolved := {
        pct: search for pct, search in searches.items() if search.low < search.high
    }:
        bins = _histogram(df, col(column), unresolved.values(), bits)
        searches |= {
            pct: _narrow_search(search, bins) for pct, search in unresolved.items()
        }
    return {pct: searches[pct].low if pct in searches else None for pct in percents}


def with_percent_rank(
    df: DataFrame, column: str, output_col: str = "pct_rank"
) -> DataFrame:
    """Add the equivalent of a global ``percent_rank()``, using one balanced shuffle.

    Rows are ranked within range buckets of similar size, then offset by the sizes of preceding buckets.
    A very frequent value gets its own bucket, which can be salted because all of its rows tie.
    """
    bucketed = _with_range_bucket(df, column)
    is_single_valued = F.min(column).eqNullSafe(F.max(column))
    bucket_stats = (
        bucketed.groupBy("_range").agg(count("*"), is_single_valued).collect()
    )
    sizes, is_tied = np.zeros(
        (2, max((row[0] for row in bucket_stats), default=0) + 1), dtype=np.int64
    )
    for bucket_id, size, tied in bucket_stats:
        sizes[bucket_id], is_tied[bucket_id] = size, tied
    salt = spark_partition_id() * get(array_literal(is_tied, "int"), "_range")
    salted = bucketed.withColumn("_salt", salt)
    local_rank = rank().over(Window.partitionBy("_range", "_salt").orderBy(column)) - 1
    global_rank = (
        get(array_literal(np.cumsum(sizes) - sizes, "bigint"), "_range") + local_rank
    )
    return salted.select(
        *df.columns, (global_rank / max(1, int(sizes.sum()) - 1)).alias(output_col)
    )


def _histogram(
    df: DataFrame, value: Column, searches: Iterable[_SearchRange], bits: int
) -> np.ndarray:
    """Return the sorted, non-empty bins of the search ranges as (min value, max value, row count)."""
    conditions, bin_starts = [], []
    for low, high in sorted({(search.low, search.high) for search in searches}):
        shift = max(0, (high - low).bit_length() - bits)
        conditions.append(value.between(low, high))
        bin_start = greatest(shiftleft(shiftright(value, shift), shift), lit(low))
        bin_starts.append(when(conditions[-1], bin_start))
    bins = (
        df.where(reduce(operator.or_, conditions))
        .groupBy(coalesce(*bin_starts))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count("*").alias("rows"),
        )
        .select("low", "high", "rows")
    )
    return np.column_stack(bins.toArrow().sort_by("low").columns)


def _narrow_search(search: _SearchRange, bins: np.ndarray) -> _SearchRange:
    lows, highs, sizes = bins[
        (bins[:, 0] >= search.low) & (bins[:, 1] <= search.high)
    ].T
    bin_offsets = np.cumsum(sizes) - sizes
    bin_idx = np.searchsorted(bin_offsets, search.offset, side="right") - 1
    return _SearchRange(
        int(lows[bin_idx]),
        int(highs[bin_idx]),
        search.offset - int(bin_offsets[bin_idx]),
    )


def _with_range_bucket(df: DataFrame, column: str) -> DataFrame:
    """Add ``_range``, a bucket id that increases with the column and is 0 for nulls.

    Bucket boundaries affect only load balance, not correctness.
    """
    n_buckets = min(
        RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_RANGES
    )
    quantiles = estimate_quantiles(
        df.select(column).dropna(), [], column, np.arange(n_buckets) / n_buckets
    )
    bounds = np.array(quantiles.first()["quantiles"] or [0], dtype=np.float64)
    numeric_df = df.withColumn("_number", col(column).cast("double"))
    splits = np.unique([-np.inf, *bounds, *np.nextafter(bounds, np.inf), np.inf])
    bucketed = Bucketizer(
        splits=splits.tolist(), inputCol="_number", outputCol="_range"
    ).transform(numeric_df)
    return bucketed.select(
        *df.columns, coalesce(col("_range").cast("int") + 1, lit(0)).alias("_range")
    )
