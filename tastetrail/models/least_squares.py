"""Warm-start ALS from existing factors. MLlib's ALS only supports random initialisation.

With one side's vectors fixed, each vector x on the other side minimises the sum of
(r - x.v)^2 + reg * |x|^2 over its ratings r of vectors v. The normal equations need only the sums of
v v' (``gram``) and r v (``moment``). These are ordinary aggregates, so popular movies are partially
aggregated across tasks, and sums from different batches can be merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from tastetrail.functions.vectors import from_matrix, to_matrix
from tastetrail.models.als import BASE_CONFIG
from tastetrail.models.factors import FactorModel, vector_length
from tastetrail.models.pairs import held_by_user, aggregate_rating_pairs
from tastetrail.operators.joins import Lookup, lookup_join
from tastetrail.session import checkpoint


def build_user_equations(
    ratings: DataFrame, movie_vectors: DataFrame, rank: int
) -> DataFrame:
    """Compute ``n_ratings``, ``gram`` and ``moment`` per user from the valid ratings of movies that have a vector."""
    movies = movie_vectors.select("item_id", "features")
    movie_lookup = Lookup.measure(ratings, movies, "item_id")
    # Repartition the narrow pairs first, which shuffles far less data than the partial sums would.
    pairs = aggregate_rating_pairs(
        movie_lookup.join(ratings, movies, "left_semi")
    ).repartition("user_id")
    return _build_normal_equations(movie_lookup.join(pairs, movies), "user_id", rank)


def sum_equations(equations: DataFrame, key: str, rank: int) -> DataFrame:
    """Sum the normal equations element-wise by key."""
    lengths = {"gram": rank * (rank + 1) // 2, "moment": rank}
    sums = [
        _array_of_sums([f"{name}[{i}]" for i in range(length)], name)
        for name, length in lengths.items()
    ]
    return equations.groupBy(key).agg(F.sum("n_ratings").alias("n_ratings"), *sums)


def solve(equations: DataFrame, reg: float) -> DataFrame:
    """Solve each row's regularised normal equations and add the solution as ``features``."""

    @arrow_udf("array<double>")
    def solve_batch(gram: pa.Array, moment: pa.Array, n_ratings: pa.Array) -> pa.Array:
        rhs = to_matrix(moment)
        rank = rhs.shape[1]
        rows, columns = np.triu_indices(rank)
        lhs = np.empty((len(rhs), rank, rank))
        lhs[:, rows, columns] = lhs[:, columns, rows] = to_matrix(gram)
        lhs[:, range(rank), range(rank)] += reg * n_ratings.to_numpy()[:, None]
        return from_matrix(np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0])

    return equations.withColumn("features", solve_batch("gram", "moment", "n_ratings"))


def fold_in_users(
    ratings: DataFrame, model: FactorModel, reg: float = BASE_CONFIG.reg
) -> DataFrame:
    """Compute vectors for users missing from the model, using their ratings of movies in the model."""
    new_user_ratings = lookup_join(
        ratings, model.users.select("user_id"), "user_id", "left_anti"
    )
    return solve(
        build_user_equations(new_user_ratings, model.movies, model.rank), reg
    ).select("user_id", "n_ratings", "features")


def continue_als(
    ratings: DataFrame,
    movie_vectors: DataFrame,
    iterations: int = BASE_CONFIG.max_iter,
    reg: float = BASE_CONFIG.reg,
) -> FactorModel:
    """Warm-start ALS from the given movie vectors, training on those movies' ratings in double precision.

    Each iteration updates the user vectors, then updates and checkpoints the movie vectors.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    rank = vector_length(movie_vectors)

    def solve_factors(df: DataFrame, key: str) -> DataFrame:
        return solve(_build_normal_equations(df, key, rank), reg).select(
            key, "n_ratings", "features"
        )

    movies = movie_vectors.select("item_id", "features")
    movie_lookup = Lookup.measure(ratings, movies, "item_id")
    with held_by_user(
        aggregate_rating_pairs(movie_lookup.join(ratings, movies, "left_semi"))
    ) as pairs:
        for _ in range(iterations):
            users = solve_factors(
                movie_lookup.join(pairs, movies.select("item_id", "features")),
                "user_id",
            )
            with_user_factors = pairs.join(
                users.select("user_id", "features").hint("merge"), "user_id"
            )
            movies = checkpoint(solve_factors(with_user_factors, "item_id"))
        return FactorModel(checkpoint(users), movies, rank)


def _build_normal_equations(pairs: DataFrame, key: str, rank: int) -> DataFrame:
    """Aggregate pairs joined with the fixed side's ``features`` by key. ``gram`` stores only the upper triangle."""
    flattened = pairs.selectExpr(
        key,
        "n_ratings",
        "rating_sum",
        *[f"double(features[{i}]) AS v{i}" for i in range(rank)],
    )
    return flattened.groupBy(key).agg(
        F.sum("n_ratings").alias("n_ratings"),
        _array_of_sums(
            [f"n_ratings * v{i} * v{j}" for i in range(rank) for j in range(i, rank)],
            "gram",
        ),
        _array_of_sums([f"rating_sum * v{i}" for i in range(rank)], "moment"),
    )


def _array_of_sums(terms: list[str], name: str) -> Column:
    return (
        expr(f"array({', '.join(f'sum({term})' for term in terms)})")
        .cast("array<double>")
        .alias(name)
    )
