"""Test exact and approximate top-N recommendations against brute-force scoring in NumPy."""

import numpy as np
import pytest

from tastetrail.models.factors import FactorModel
from tastetrail.models.recommend import top_movies
from tastetrail.models.shortlists import ShortlistConfig, approximate_top_movies
from tastetrail.operators.frames import create_local_df
from tastetrail.plans import recommender
from tastetrail.plans.inputs import Inputs
from tests import brute_force
from tests.compare import assert_same_rows


def read_stored_tables(data_dir):
    users, movies = (
        brute_force.read_vectors(data_dir, f"{entity}_vectors")
        for entity in ("user", "movie")
    )
    return users, movies, brute_force.read_rows(data_dir, "ratings")


def create_model_and_seen_df(spark, users, movies, seen):
    def create_vectors_df(vectors, id_col):
        return create_local_df(
            spark, vectors.items(), f"{id_col} bigint, features array<double>"
        )

    model = FactorModel.of(
        create_vectors_df(users, "user_id"), create_vectors_df(movies, "item_id")
    )
    return model, create_local_df(spark, seen, "user_id bigint, item_id bigint")


def assert_high_top_k_recall(result_df, users, movies, seen):
    rows = sorted(result_df.collect())
    exact_rows = brute_force.top_n_recommendations(users, movies, seen)
    assert [row[:2] for row in rows] == sorted(row[:2] for row in exact_rows)
    assert rows == sorted(rows, key=lambda row: (row.user_id, -row.score, row.item_id))
    pairs = {(row.user_id, row.item_id) for row in rows}
    assert len(pairs) == len(rows) and pairs.isdisjoint(row[:2] for row in seen)
    assert [row.score for row in rows] == pytest.approx(
        [users[row.user_id] @ movies[row.item_id] for row in rows]
    )
    kth_score_by_user = {user: score for user, _, _, score in exact_rows}
    assert sum(
        row.score >= kth_score_by_user[row.user_id] for row in rows
    ) >= 0.9 * len(rows)


@pytest.mark.parametrize("n", [1, 10, 100])
def test_tiled_recommendations_match_brute_force(spark, awkward_dir, n):
    inputs = Inputs(spark, awkward_dir)
    recommendations_df = top_movies(
        inputs.stored_model(), inputs.ratings(), n, users_per_tile=20, movies_per_tile=7
    )
    assert_same_rows(
        recommendations_df,
        brute_force.top_n_recommendations(*read_stored_tables(awkward_dir), n),
    )


def test_score_ties_are_broken_by_lowest_item_id(spark):
    rng = np.random.default_rng(0)
    shared_vector = rng.normal(1, 0.1, 10)
    movies = {
        item: shared_vector if item % 3 == 0 else rng.normal(0, 1, 10)
        for item in range(1001)
    }
    users = {0: np.zeros(10)} | {user: rng.normal(1, 0.1, 10) for user in range(1, 40)}
    seen = [(user, item) for user in users for item in range(user)]
    assert_same_rows(
        top_movies(*create_model_and_seen_df(spark, users, movies, seen)),
        brute_force.top_n_recommendations(users, movies, seen),
    )


def test_approximate_recommendations_have_high_recall(spark, any_dir):
    assert_high_top_k_recall(
        recommender.approx_recommendations(spark, any_dir), *read_stored_tables(any_dir)
    )


@pytest.mark.parametrize(
    "spread", [0.2, 50], ids=["similar tastes", "unrelated tastes"]
)
def test_recall_holds_across_user_variance_and_with_few_unseen_movies(spark, spread):
    rng = np.random.default_rng(1)
    movies = {item: rng.normal(0, 1, 10) for item in range(1500)}
    users = {user: rng.normal(1, spread, 10) for user in range(100)}
    seen = [(0, item) for item in range(1496)] + [
        (1, item) for item in movies if movies[item].sum() > -1
    ]
    assert_high_top_k_recall(
        approximate_top_movies(*create_model_and_seen_df(spark, users, movies, seen)),
        users,
        movies,
        seen,
    )


def test_recommendations_are_unchanged_when_shortlist_exceeds_tile_size(spark):
    rng = np.random.default_rng(2)
    users, movies = (
        {key: rng.normal(0, 1, 10) for key in range(size)} for size in (300, 600)
    )
    seen = [(user, user + offset) for user in users for offset in range(20)]
    single_tile_df, multi_tile_df = (
        approximate_top_movies(
            *create_model_and_seen_df(spark, users, movies, seen),
            config=ShortlistConfig(0.95, 8, 100, tile_size),
        )
        for tile_size in (600, 100)
    )
    assert_high_top_k_recall(multi_tile_df, users, movies, seen)
    assert_same_rows(multi_tile_df, single_tile_df)
