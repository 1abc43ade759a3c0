"""Single-pass approximate aggregations using bounded-size sketches."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tastetrail.functions.vectors import array_literal
from tastetrail.session import checkpoint

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error within 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
PARTITIONS_PER_MERGE = 512


def build_distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Return ``n_rows`` and a mergeable HyperLogLog ``sketch`` of the column for each group."""
    # Hash first so that empty strings, which the sketch would otherwise skip, are counted.
    sketch = hll_sketch_agg(xxhash64(column), DISTINCT_SKETCH_BITS)
    return _aggregate_sketches(df, group_cols, sketch, hll_union_agg)


def estimate_quantiles(
    df: DataFrame, group_cols: Sequence[str], column: str, probs: Sequence[float]
) -> DataFrame:
    """Return ``n_rows`` and an array of approximate ``quantiles`` of a non-null integer column for each group.

    Each estimate is a value from the input. ``percentile_approx`` would round values beyond 53 bits.
    """
    sketch = kll_sketch_agg_bigint(column, QUANTILE_SKETCH_SIZE)
    sketches = _aggregate_sketches(df, group_cols, sketch, kll_merge_agg_bigint)
    quantiles = kll_sketch_get_quantile_bigint("sketch", array_literal(probs, "double"))
    return sketches.select(
        *group_cols, "n_rows", when(col("n_rows") > 0, quantiles).alias("quantiles")
    )


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the values that make up at least ``share`` of a non-null column, with ``estimate`` and ``n_rows``.

    Each task keeps a Misra-Gries summary, so only a few thousand counters per task are shuffled,
    regardless of cardinality. Estimates never overcount, and undercount by at most a quarter
    of ``share`` of all rows; values that close to the threshold may be false positives. Spark's
    ``freqItems`` returns no counts and merges all summaries in a single task.
    """
    epsilon = share / 4
    capacity = math.ceil(1 / epsilon)
    weighted = df.select(
        col(column).alias("value"), lit(1).cast("bigint").alias("weight")
    )
    schema = f"value {df.schema[column].dataType.simpleString()}, weight bigint"
    summaries = weighted.mapInArrow(
        lambda batches: _misra_gries_summary(batches, capacity), schema
    )
    estimates = checkpoint(
        summaries.groupBy(col("value").alias(column)).agg(
            F.sum("weight").alias("estimate")
        )
    )
    n_rows = estimates.agg(F.sum("estimate")).first()[0] or 0
    frequent = estimates.where(
        col(column).isNotNull() & (col("estimate") >= (share - epsilon) * n_rows)
    )
    return frequent.withColumn("n_rows", lit(n_rows).cast("bigint"))


def _aggregate_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    sketch: Column,
    merge: Callable[[str], Column],
) -> DataFrame:
    """Aggregate sketches in two stages so that no task receives one from every partition of a large table."""
    bucketed = df.select(
        "*", floor(spark_partition_id() / PARTITIONS_PER_MERGE).alias("_lane")
    )
    partial = bucketed.groupBy(*group_cols, "_lane").agg(
        count("*").alias("n_rows"), sketch.alias("sketch")
    )
    n_rows = coalesce(F.sum("n_rows"), lit(0))
    return partial.groupBy(*group_cols).agg(
        n_rows.alias("n_rows"), merge("sketch").alias("sketch")
    )


def _misra_gries_summary(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most ``capacity`` counters, then a row with a null value holding the total discarded weight."""
    counters, n_rows = None, 0
    for batch in batches:
        n_rows += batch.num_rows
        batch_table = pa.table(batch.columns, names=["value", "weight"])
        combined = (
            batch_table
            if counters is None
            else pa.concat_tables([counters, batch_table])
        )
        summed = combined.group_by("value", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = summed["weight_sum"].to_numpy()
        if len(weights) > capacity:
            weights = weights - np.partition(weights, -capacity - 1)[-capacity - 1]
        counters = pa.table({"value": summed["value"], "weight": weights}).filter(
            weights > 0
        )
    if counters is not None:
        discarded_weight = n_rows - int(counters["weight"].to_numpy().sum())
        yield from counters.to_batches()
        yield pa.RecordBatch.from_pylist(
            [{"value": None, "weight": discarded_weight}], counters.schema
        )
