"""Test edge cases of train/test splits and genre counts against small, hand-computed examples."""

import pytest

from tastetrail.models.segments import favourite_genres_by_side
from tastetrail.operators.frames import create_local_df
from tastetrail.ratings.baselines import cold_start_coverage, evaluate_mean_baselines
from tastetrail.ratings.splits import TimeSplits, train_test_split
from tastetrail.sources.catalog import SCHEMAS
from tests.compare import assert_same_rows

SPLITS_WITH_CUTOFF_10 = TimeSplits({50: 10})


def create_ratings_df(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["ratings"])


@pytest.mark.parametrize(
    ("times", "test_times"),
    [([1, 2, 2, 2, 3], [3]), ([7], []), ([None, None, 1], [1]), ([None, 1, 2], [2])],
    ids=[
        "equal times stay together",
        "a single row trains",
        "only undated rows train",
        "undated rows come first",
    ],
)
def test_train_test_split_at_50_percent(spark, times, test_times):
    train_df, test_df = train_test_split(
        create_ratings_df(spark, [(1, 1, 1.0, ts) for ts in times]), 50
    )
    assert [row.ts for row in test_df.collect()] == test_times
    assert train_df.count() == len(times) - len(test_times)


@pytest.mark.parametrize("percents", [[], [100], [-1, 50]])
def test_rejects_invalid_split_percentages(spark, percents):
    with pytest.raises(ValueError, match="0 to 99"):
        TimeSplits.of(create_ratings_df(spark, [(1, 1, 1.0, 1)]), percents)


def test_users_and_movies_with_only_invalid_train_rows_are_cold_start(spark):
    train_rows = [(1, 1, 2.0, 1), (1, 2, 4.0, 1), (2, 2, 3.0, 1), (9, 9, None, 1)]
    ratings_df = create_ratings_df(
        spark,
        [
            *train_rows,
            (2, 1, 5.0, 11),
            (9, 1, 5.0, 11),
            (9, 2, 5.0, 11),
            (9, 9, 5.0, 11),
        ],
    )
    assert_same_rows(
        cold_start_coverage(ratings_df, SPLITS_WITH_CUTOFF_10).drop("train_pct"),
        [
            ("scored", 1, 1, 25.0),
            ("new_user", 2, 1, 50.0),
            ("new_movie", 0, 0, 0.0),
            ("both_new", 1, 1, 25.0),
        ],
    )
    assert_same_rows(
        evaluate_mean_baselines(ratings_df, SPLITS_WITH_CUTOFF_10).select(
            "predictor", "n_scored", "mae"
        ),
        [("global_mean", 1, 2.0), ("user_mean", 1, 2.0), ("movie_mean", 1, 3.0)],
    )


def test_member_ratings_of_four_or_more_count_for_every_genre(spark):
    movies_df = create_local_df(
        spark, [(1, "Made Up", "Quest|Farce")], SCHEMAS["movies"]
    )
    members_df = create_local_df(spark, [(1,), (2,), (3,)], "user_id bigint")
    ratings_df = create_ratings_df(
        spark,
        [
            (1, 1, 3.5, 1),
            (2, 1, 4.0, 1),
            (3, 1, 5.0, 1),
            (3, 1, 5.0, 11),
            (4, 1, 5.0, 11),
        ],
    )
    assert_same_rows(
        favourite_genres_by_side(
            members_df, ratings_df, movies_df, SPLITS_WITH_CUTOFF_10
        ).drop("train_pct"),
        [
            ("train", 1, "Farce", 2),
            ("train", 2, "Quest", 2),
            ("test", 1, "Farce", 1),
            ("test", 2, "Quest", 1),
        ],
    )
