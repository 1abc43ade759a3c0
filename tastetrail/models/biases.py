"""Additive baseline model: rating = global mean + user bias + movie bias."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tastetrail.models.factors import union_users_and_movies
from tastetrail.models.pairs import held_by_user, aggregate_rating_pairs
from tastetrail.operators.joins import Lookup
from tastetrail.session import checkpoint


def fit_biases(ratings: DataFrame, iterations: int = 10, reg: float = 0.1) -> DataFrame:
    """Fit user and movie biases, returning ``bias`` and ``global_mean`` per ``kind`` and ``id``.

    Biases are initialised to 0. Each iteration sets the movie biases and then the user biases to their
    mean residual with the other side held fixed, shrunk by a factor of ``1 + reg``.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    with held_by_user(aggregate_rating_pairs(ratings)) as pairs:
        global_mean = lit(
            pairs.agg(F.sum("rating_sum") / F.sum("n_ratings")).first()[0]
        ).cast("double")
        movies = checkpoint(
            _offsets(pairs.withColumn("bias", lit(0.0)), "item_id", global_mean, reg)
        )
        movie_lookup = Lookup.measure(pairs, movies, "item_id")
        for remaining in reversed(range(iterations)):
            users = _offsets(
                movie_lookup.join(pairs, movies.select("item_id", "bias")),
                "user_id",
                global_mean,
                reg,
            )
            if remaining:
                with_user_bias = pairs.join(
                    users.select("user_id", "bias").hint("merge"), "user_id"
                )
                movies = checkpoint(
                    _offsets(with_user_bias, "item_id", global_mean, reg)
                )
        return union_users_and_movies(checkpoint(users), movies).withColumn(
            "global_mean", global_mean
        )


def _offsets(pairs: DataFrame, key: str, global_mean: Column, reg: float) -> DataFrame:
    """Compute the optimal bias per key, given pairs with the other side's bias in the ``bias`` column."""
    residual_sum = F.sum(
        col("rating_sum") - col("n_ratings") * (global_mean + col("bias"))
    )
    n_ratings = F.sum("n_ratings")
    return pairs.groupBy(key).agg(
        n_ratings.alias("n_ratings"),
        (residual_sum / ((1 + reg) * n_ratings)).alias("bias"),
    )
