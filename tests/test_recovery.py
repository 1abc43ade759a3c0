"""Test that query results are unchanged after all executor state is lost."""

import pytest
from pyspark.sql import SparkSession

from tastetrail.plans import ratings, recommender, segments, traffic
from tests.compare import assert_same_rows


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    env = spark.sparkContext._jsc.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        traffic.rank_hosts,
        ratings.ratings_time_rank,
        recommender.als_test_predictions,
        recommender.rating_bias_model,
        segments.largest_cluster_members,
    ],
)
def test_result_is_recomputed_from_shared_storage_after_executor_loss(
    spark, awkward_dir, query
):
    result_df = query(spark, awkward_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert expected
    assert_same_rows(result_df, expected, tolerance=0)
