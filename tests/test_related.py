"""Test that co-likes are counted exactly without shuffling movie pairs. All ratings are synthetic."""

import pytest

from tastetrail.models.related import co_liked_movies
from tastetrail.plans.recommender import CO_LIKED_MOVIES_SQL
from tastetrail.sources.catalog import SCHEMAS, load_table
from tests.compare import assert_matches_sql
from tests.made_up import write_tables
from tests.usage import generate_random_ratings, collect_stage_metrics


def assert_lists_match_sql(spark, base_dir, rows, **options) -> None:
    data_dir = write_tables(base_dir, dict.fromkeys(SCHEMAS, ()) | {"ratings": rows})
    co_liked_df = co_liked_movies(load_table(spark, data_dir, "ratings"), **options)
    assert_matches_sql(co_liked_df, CO_LIKED_MOVIES_SQL, data_dir)


def test_shuffles_fewer_records_than_movie_pairs(spark):
    n_movies = 600
    ratings_df = generate_random_ratings(spark, 50_000, 50, n_movies)
    stages = collect_stage_metrics(spark, lambda: co_liked_movies(ratings_df).collect())
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages)
        < n_movies * (n_movies - 1) / 2
    )


@pytest.mark.parametrize(
    ("partitions", "broadcast_limit"), [("1", "10m"), ("8", "-1"), ("30", "10m")]
)
def test_counts_with_hot_movie_and_user_are_independent_of_tiling(
    spark, tmp_path, set_conf, partitions, broadcast_limit
):
    set_conf("spark.sql.shuffle.partitions", partitions)
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    hot_movie_rows = [(user, 0, 5.0, 1) for user in range(40)]
    hot_user_rows = [(0, movie, 4.0, 1) for movie in range(60)]
    rows = (
        generate_random_ratings(spark, 800, 40, 60).collect()
        + hot_movie_rows
        + hot_user_rows
    )
    assert_lists_match_sql(spark, tmp_path, rows, likes_per_chunk=4)


def test_handles_nulls_duplicates_and_extreme_values(spark, tmp_path):
    likes = [
        (user, movie, 4.0, None)
        for user in (None, -1, 2**63 - 1)
        for movie in (None, -(2**63), -1, 2**63 - 1)
    ]
    non_likes = [
        (-1, 5, rating, 1) for rating in (None, 3.5, float("nan"), float("inf"))
    ]
    assert_lists_match_sql(
        spark, tmp_path, [*likes, *likes, *non_likes, (3, -1, 5.0, 1), (4, 6, 5.0, 1)]
    )


def test_empty_ratings_return_empty_result(spark, tmp_path):
    assert_lists_match_sql(spark, tmp_path, [])
