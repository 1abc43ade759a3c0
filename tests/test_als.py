"""Tests for ALS model invariants and prediction accuracy on held-out ratings."""

from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from tastetrail.models.als import (
    MAX_RATINGS_PER_BLOCK,
    AlsConfig,
    TrainingSet,
    block_count,
    fit_als,
)
from tastetrail.plans import recommender
from tastetrail.ratings.splits import train_test_split
from tastetrail.sources.catalog import load_table
from tests import brute_force
from tests.brute_force import MOVIE, RATING, USER
from tests.compare import assert_same_rows
from tests.made_up import write_tables


class Fit:
    """The base ALS model for a data directory, with its factors and train/test rows as local Python objects."""

    def __init__(self, spark, data_dir, output):
        self.data_dir, self.output = data_dir, str(output)
        self.rows = recommender.fit_als(spark, data_dir, self.output).collect()
        self.users, self.movies = (
            brute_force.vectors_of_kind(self.rows, kind) for kind in ("user", "movie")
        )
        self.train, self.test = brute_force.split(
            brute_force.read_rows(data_dir, "ratings"), 80
        )

    def predict(self, rows):
        scorable_rows = [
            row for row in rows if row[USER] in self.users and row[MOVIE] in self.movies
        ]
        return [
            (*row, float(self.users[row[USER]] @ self.movies[row[MOVIE]]))
            for row in scorable_rows
        ]

    def errors(self, rows):
        return [row[RATING] - row[-1] for row in self.predict(rows)]

    def test_rows_with_support(self, min_support, max_support=float("inf")):
        supports = brute_force.min_train_support(self.train, self.test)
        return [
            row
            for row, support in zip(self.test, supports, strict=True)
            if min_support <= support <= max_support
        ]


@pytest.fixture(scope="module")
def typical(spark, typical_dir, tmp_path_factory) -> Fit:
    return Fit(spark, typical_dir, tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir, tmp_path_factory) -> Fit:
    return Fit(spark, awkward_dir, tmp_path_factory.mktemp("model"))


def test_preserves_64_bit_ids_and_user_factors_match_ridge_solution(awkward):
    for kind, key_index in (("user", USER), ("movie", MOVIE)):
        counts = [(row.id, row.n_ratings) for row in awkward.rows if row.kind == kind]
        assert_same_rows(
            counts, Counter(row[key_index] for row in awkward.train).items()
        )
    for user, expected in brute_force.solve_ridge(
        awkward.train, USER, awkward.movies
    ).items():
        assert awkward.users[user] == pytest.approx(expected, abs=1e-4)


def test_predictions_are_dot_products_and_drop_cold_start_rows(spark, awkward):
    expected = awkward.predict(awkward.test)
    assert len(expected) < len(awkward.test)
    assert_same_rows(
        recommender.als_test_predictions(spark, awkward.data_dir), expected
    )


def test_recommends_top_n_movies_not_rated_in_train(spark, awkward):
    expected = brute_force.top_n_recommendations(
        awkward.users, awkward.movies, awkward.train
    )
    assert_same_rows(recommender.als_recommendations(spark, awkward.data_dir), expected)


def test_fit_is_independent_of_row_order_and_test_rows(spark, awkward, tmp_path):
    ratings = brute_force.read_rows(awkward.data_dir, "ratings")
    modified_ratings = [
        (999, 999, 0.5, row[-1]) if row in awkward.test else row
        for row in reversed(ratings)
    ]
    refitted = recommender.fit_als(
        spark, write_tables(tmp_path, {"ratings": modified_ratings})
    )
    assert_same_rows(refitted, awkward.rows, tolerance=0)


def test_different_seed_produces_different_factors(spark, awkward):
    vectors = dict(recommender.user_factors(spark, awkward.data_dir, seed=1).collect())
    assert set(vectors) == set(awkward.users)
    assert not np.allclose(vectors[1], awkward.users[1])


def test_model_outperforms_movie_mean_baseline_on_held_out_ratings(typical):
    warm_rows = typical.test_rows_with_support(10)
    means = {
        movie: fmean(row[RATING] for row in typical.train if row[MOVIE] == movie)
        for movie in typical.movies
    }
    assert len(warm_rows) > 1000
    assert brute_force.rmse(typical.errors(warm_rows)) < brute_force.rmse(
        row[RATING] - means[row[MOVIE]] for row in warm_rows
    )


def test_errors_by_activity(spark, typical):
    mean = fmean(row[RATING] for row in typical.train)
    expected = []
    for bucket, bounds in {
        "1-9": (1, 9),
        "10-49": (10, 49),
        "50-199": (50, 199),
        "200+": (200,),
    }.items():
        if rows := typical.test_rows_with_support(*bounds):
            errors = typical.errors(rows)
            baseline = brute_force.rmse(row[RATING] - mean for row in rows)
            n_users = len({row[USER] for row in rows})
            expected.append(
                (
                    bucket,
                    n_users,
                    len(rows),
                    baseline,
                    brute_force.rmse(errors),
                    fmean(map(abs, errors)),
                )
            )
    assert_same_rows(
        recommender.als_errors_by_activity(spark, typical.data_dir), expected
    )


def test_all_configs_outperform_mean_baseline_on_all_splits(spark, typical):
    rows = {
        row[:2]: row
        for row in recommender.evaluate_als_grid(spark, typical.data_dir).collect()
    }
    assert sorted(rows) == [
        (f"ALS_{i}", pct) for i in (1, 2, 3) for pct in (50, 65, 80)
    ]
    ratings = brute_force.read_rows(typical.data_dir, "ratings")
    for row in rows.values():
        supports = np.array(
            brute_force.min_train_support(*brute_force.split(ratings, row.train_pct))
        )
        assert (row.n_test, row.n_scored, row.n_warm) == (
            len(supports),
            sum(supports >= 1),
            sum(supports >= 10),
        )
        assert row.mae <= row.rmse == pytest.approx(row.mse**0.5)
        assert row.warm_rmse < row.warm_baseline
    assert rows["ALS_1", 80].rmse == pytest.approx(
        brute_force.rmse(typical.errors(typical.test))
    )
    assert len({row.rmse for row in rows.values()}) == 9


def test_skewed_user_with_120000_ratings_matches_ridge_solution(spark):
    uniform_ids = "id % 2000 + 1", "pmod(xxhash64(id), 120000)"
    id_exprs = [
        f"if(id < 120000, 0, {uniform_ids[0]}) AS user_id",
        f"if(id < 120000, id, {uniform_ids[1]}) AS item_id",
    ]
    ratings = spark.range(180_000).selectExpr(
        *id_exprs, "(pmod(hash(id), 10) + 1) / 2 AS rating"
    )
    model = fit_als(ratings)

    user_factors, movie_factors = (
        dict(df.drop("n_ratings").collect()) for df in (model.users, model.movies)
    )
    assert model.users.where("user_id = 0").first().n_ratings == 120_000
    for user, expected in brute_force.solve_ridge(
        ratings.collect(), USER, movie_factors
    ).items():
        assert np.linalg.norm(user_factors[user] - expected) < 0.001


def test_block_size_is_bounded_and_block_counts_are_configurable(spark, awkward):
    assert all(
        10**power / block_count(10**power) <= MAX_RATINGS_PER_BLOCK
        for power in range(13)
    )
    train, _ = train_test_split(load_table(spark, awkward.data_dir, "ratings"))
    first, second = (
        TrainingSet(df, user_blocks=3, movie_blocks=2).fit()
        for df in (train, train.repartition(5))
    )
    assert_same_rows(first.users, second.users, tolerance=0)
