"""Tests for deterministic least-squares fits against NumPy reference implementations."""

from collections import Counter
from statistics import fmean

from tastetrail.models.factors import FactorModel
from tastetrail.models.least_squares import continue_als
from tastetrail.plans import recommender
from tastetrail.sources.catalog import load_table
from tests import brute_force
from tests.brute_force import MOVIE, RATING, USER, read_ratings_and_movie_vectors
from tests.compare import assert_same_rows


def test_new_users_are_folded_in(spark, any_dir):
    ratings, movie_factors = read_ratings_and_movie_vectors(any_dir)
    user_factors = brute_force.read_vectors(any_dir, "user_vectors")
    new_user_rows = [row for row in ratings if row[USER] not in user_factors]
    expected = brute_force.vector_rows(
        new_user_rows, USER, brute_force.solve_ridge(new_user_rows, USER, movie_factors)
    )
    assert_same_rows(recommender.fold_in_new_users(spark, any_dir), expected)


def test_warm_start_resumes_from_stored_movie_factors_and_saves_model(
    spark, any_dir, tmp_path
):
    ratings, movie_factors = read_ratings_and_movie_vectors(any_dir)
    for _ in range(10):
        user_factors = brute_force.solve_ridge(ratings, USER, movie_factors)
        movie_factors = brute_force.solve_ridge(ratings, MOVIE, user_factors)
    user_rows = brute_force.vector_rows(ratings, USER, user_factors)
    movie_rows = brute_force.vector_rows(ratings, MOVIE, movie_factors)
    expected = [("user", *row) for row in user_rows] + [
        ("movie", *row) for row in movie_rows
    ]
    assert_same_rows(
        recommender.als_warm_start(spark, any_dir, str(tmp_path)), expected
    )
    assert_same_rows(FactorModel.load(spark, str(tmp_path)).users, user_rows)


def test_warm_start_works_without_broadcast_joins(spark, awkward_dir, no_broadcast):
    ratings, movie_factors = read_ratings_and_movie_vectors(awkward_dir)
    movie_factors = brute_force.solve_ridge(
        ratings,
        MOVIE,
        brute_force.solve_ridge(ratings, USER, movie_factors, reg=0.3),
        reg=0.3,
    )
    tables = [
        load_table(spark, awkward_dir, name) for name in ("ratings", "movie_vectors")
    ]
    model = continue_als(*tables, iterations=1, reg=0.3)
    assert_same_rows(
        model.movies, brute_force.vector_rows(ratings, MOVIE, movie_factors)
    )


def test_bias_model_alternates_movie_then_user_updates_from_zero(spark, any_dir):
    train, _ = brute_force.split(brute_force.read_rows(any_dir, "ratings"), 80)
    global_mean, user_biases = fmean([row[RATING] for row in train] or [0]), {}
    for _ in range(10):
        movie_biases = brute_force.offsets(train, MOVIE, user_biases, global_mean)
        user_biases = brute_force.offsets(train, USER, movie_biases, global_mean)
    expected = [
        (kind, key, count, biases[key], global_mean)
        for kind, key_index, biases in (
            ("user", USER, user_biases),
            ("movie", MOVIE, movie_biases),
        )
        for key, count in Counter(row[key_index] for row in train).items()
    ]
    assert_same_rows(recommender.rating_bias_model(spark, any_dir), expected)
