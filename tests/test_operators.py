"""Test generic operators against single-task Spark or plain Python references, and under data skew."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    hll_sketch_estimate,
    length,
    lit,
    percent_rank,
    repeat,
    row_number,
    spark_partition_id,
)
from tastetrail.operators.frames import create_local_df
from tastetrail.operators.grids import fill_hours
from tastetrail.operators.joins import Lookup, fits_broadcast, join_on_suffix
from tastetrail.operators.order_stats import exact_percentiles, with_percent_rank
from tastetrail.operators.ranking import with_row_number, top_k_with_others
from tastetrail.operators.sessions import aggregate_event_intervals, merge_intervals
from tastetrail.operators.sketches import (
    build_distinct_sketches,
    estimate_quantiles,
    heavy_hitters,
)
from tests.compare import assert_same_rows
from tests.made_up import MAX_LONG

N_SKEWED_ROWS = 30_000
ORDERING_CASES = {
    "ties": [1, 2, 2, 2, 3],
    "no rows": [],
    "one row": [5],
    "only nulls": [None, None],
    "mostly nulls": [None] * 6 + [1, 2, 3, 4],
    "extremes": [
        -MAX_LONG - 1,
        -1,
        0,
        None,
        MAX_LONG - 2,
        MAX_LONG - 1,
        MAX_LONG,
        MAX_LONG,
    ],
    "scattered": [
        value * value
        for value in random.Random(0).choices(range(-40_000, 40_000), k=600)
    ]
    + [77] * 300,
}


@pytest.fixture
def skewed(spark, set_conf) -> DataFrame:
    """Return a DataFrame with key 0 in a third of its rows. Disable coalescing to keep all eight shuffle partitions."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(N_SKEWED_ROWS, numPartitions=16).select(
        expr("if(id % 3 = 0, 0, id % 5000 + 1)").alias("key")
    )


def max_partition_size(df: DataFrame) -> int:
    return max(
        Counter(
            row.part for row in df.withColumn("part", spark_partition_id()).collect()
        ).values()
    )


def test_fits_broadcast_uses_measured_size(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10k")
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(2000))
    assert not fits_broadcast(
        spark.range(2).select(repeat(lit("x"), 6000).alias("text"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, no_broadcast, how):
    df = skewed.union(create_local_df(spark, [(None,)], "key bigint"))
    lookup_df = spark.range(6000).select(
        (col("id") % 4000).alias("key"), col("id").alias("value")
    )
    salted_lookup = Lookup.measure(df, lookup_df, "key", hot_rows=1000)
    assert salted_lookup.hot_keys == [0]
    assert_same_rows(
        salted_lookup.join(df, lookup_df, how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"], ids=["a value", "null"])
def test_salted_lookup_reduces_partition_skew(spark, skewed, no_broadcast, key):
    df = skewed.selectExpr(f"{key} AS key")
    lookup_df = spark.range(6000).selectExpr("id AS key", "id AS value")
    assert max_partition_size(df.join(lookup_df, "key", "left")) > N_SKEWED_ROWS / 3
    salted_lookup = Lookup.measure(df, lookup_df, "key", hot_rows=1000)
    assert (
        max_partition_size(salted_lookup.join(df, lookup_df, "left"))
        < N_SKEWED_ROWS / 4
    )


def test_suffix_join_matches_literal_and_overlapping_suffixes(spark):
    texts = ["a.edu", "edu", "", "x%", "xy", "né", "A.EDU"]
    suffixes = [".edu", "edu", "edu", "", "%", "_", "é", "©"]
    df = create_local_df(spark, zip(texts), "text string")
    matched_df = join_on_suffix(
        df,
        col("text"),
        create_local_df(spark, zip(suffixes), "suffix string"),
        col("suffix"),
    )
    assert_same_rows(
        matched_df,
        [
            (text, suffix)
            for text in texts
            for suffix in suffixes
            if text.endswith(suffix)
        ],
    )


def test_row_number_matches_window_without_partition_skew(spark, skewed):
    df = spark.range(9000).select(
        "id", (col("id") % 10 == 0).alias("grp"), (F.hash("id") % 50).alias("score")
    )
    numbered_df = with_row_number(df, [desc("score"), "id"], ["grp"])
    window_row_number = row_number().over(
        Window.partitionBy("grp").orderBy(desc("score"), "id")
    )
    assert_same_rows(numbered_df, df.withColumn("pos", window_row_number))
    assert max_partition_size(numbered_df) < 9000 / 4


def test_top_k_with_others_breaks_cutoff_ties_by_name(spark):
    counts_df = create_local_df(
        spark,
        [("g", "c", 1), ("g", "b", 1), ("g", "a", 2)],
        "grp string, name string, n bigint",
    )
    groups_df = create_local_df(spark, [("g",), ("empty",)], "grp string")
    assert_same_rows(
        top_k_with_others(counts_df, 2, "grp", "name", ["n"], groups_df),
        [
            ("g", "a", 2, 1, 50.0),
            ("g", "b", 1, 2, 25.0),
            ("g", None, 1, 3, 25.0),
            ("empty", None, 0, 3, None),
        ],
    )


@pytest.mark.parametrize("values", ORDERING_CASES.values(), ids=ORDERING_CASES)
def test_percent_ranks_and_percentiles_match_global_window(spark, values):
    df = create_local_df(spark, zip(values), "ts bigint").repartition(3)
    expected = df.withColumn(
        "pct_rank", percent_rank().over(Window.orderBy("ts"))
    ).collect()
    assert_same_rows(with_percent_rank(df, "ts"), expected, tolerance=0)
    percents = [0, 50, 65, 80, 100]
    non_null_rows = [row for row in expected if row.ts is not None]
    cutoffs = {
        pct: max((ts for ts, rank in non_null_rows if rank <= pct / 100), default=None)
        for pct in percents
    }
    assert exact_percentiles(df, "ts", percents, bits=4) == cutoffs


def test_percent_rank_spreads_hot_key_across_partitions(skewed):
    assert max_partition_size(with_percent_rank(skewed, "key")) < N_SKEWED_ROWS / 3


def test_sessions_split_only_when_gap_is_exceeded(spark):
    def time_at(seconds):
        return datetime(2024, 3, 10, 1, 30) + timedelta(seconds=seconds)

    rows = [
        ("h", time_at(seconds), 1) for seconds in (0, 0, 1800, 3600, 5401, 5402)
    ] + [("other", time_at(4000), 1)]
    events_df = create_local_df(spark, rows, "host string, time timestamp_ntz, n int")
    assert_same_rows(
        merge_intervals(
            aggregate_event_intervals(events_df, "host", 1800, ["n"]),
            "host",
            1800,
            ["n"],
        ),
        [
            ("h", 1, time_at(0), time_at(3600), 4),
            ("h", 2, time_at(5401), time_at(5402), 2),
            ("other", 1, time_at(4000), time_at(4000), 1),
        ],
    )


def test_fill_hours_fills_only_within_observed_date_range(spark):
    counts = [("g", date(2024, 2, 28), 0, 5), ("g", date(2024, 3, 1), 23, 7)]
    sparse_df = create_local_df(
        spark, counts, "grp string, day date, hour int, n bigint"
    )
    grid = fill_hours(sparse_df, ["grp"], "day", "n").collect()
    assert len({(row.day, row.hour) for row in grid}) == len(grid) == 72
    assert_same_rows([row for row in grid if row.n], counts)


@pytest.mark.parametrize("order", ["key", "hash(id)"])
def test_heavy_hitters_error_bounds_hold_beyond_counter_capacity(spark, order):
    key = expr(
        "CASE WHEN id < 30000 THEN -1 WHEN id < 31000 THEN -2 WHEN id < 31499 THEN -3 ELSE id END"
    )
    df = (
        spark.range(100_000)
        .withColumn("key", key)
        .repartition(2)
        .sortWithinPartitions(expr(order))
    )
    hitters_by_key = {
        row.key: row for row in heavy_hitters(df, "key", share=0.01).collect()
    }
    assert set(hitters_by_key) == {-1, -2}
    for key, count in ((-1, 30_000), (-2, 1000)):
        assert count - 250 <= hitters_by_key[key].estimate <= count
        assert hitters_by_key[key].n_rows == 100_000


def test_sketches_stay_accurate_on_high_cardinality_input(spark):
    n_rows, start_id = 1_000_000, 2**60
    df = spark.range(start_id, start_id + n_rows, numPartitions=6)
    quantiles = estimate_quantiles(df, [], "id", [0.5, 0.99]).first()
    assert quantiles.n_rows == n_rows
    assert [
        (value - start_id) / n_rows for value in quantiles.quantiles
    ] == pytest.approx([0.5, 0.99], abs=0.001)
    sketch_df = build_distinct_sketches(df, [], "id")
    estimate, size_bytes = sketch_df.select(
        hll_sketch_estimate("sketch"), length("sketch")
    ).first()
    assert estimate == pytest.approx(n_rows, rel=0.03)
    assert size_bytes < 17_000
