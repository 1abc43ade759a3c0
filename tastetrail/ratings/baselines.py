"""Cold-start coverage and mean-rating baselines for evaluating a recommender."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    element_at,
    lit,
    try_divide,
    when,
)

from tastetrail.functions.measures import error_metrics
from tastetrail.functions.ratings import is_valid_rating, prediction_error
from tastetrail.operators.frames import fill_missing_keys
from tastetrail.operators.joins import lookup_join, lookup_join_all
from tastetrail.operators.ranking import percent_of_total
from tastetrail.ratings.splits import TimeSplits
from tastetrail.session import checkpoint

COLD_START_CATEGORIES = ("scored", "new_user", "new_movie", "both_new")
BASELINE_PREDICTORS = ("global_mean", "user_mean", "movie_mean")


def cold_start_coverage(ratings: DataFrame, splits: TimeSplits) -> DataFrame:
    """Count each split's valid test rows by whether their user and movie appear in its train set."""
    banded_ratings = splits.with_band(ratings.where(is_valid_rating()))
    movie_first_bands = checkpoint(
        banded_ratings.groupBy("item_id").agg(F.min("band").alias("movie_debut"))
    )
    # Pre-aggregate to one row per user and band pair, so window partitions stay small even for the most active users.
    counts = (
        lookup_join(banded_ratings, movie_first_bands, "item_id")
        .groupBy("user_id", "band", "movie_debut")
        .agg(count("*").alias("rows"))
    )
    counts = counts.withColumn(
        "user_debut", F.min("band").over(Window.partitionBy("user_id"))
    )

    is_new_user, is_new_movie = (
        col(name) > col("train_pct") for name in ("user_debut", "movie_debut")
    )
    outcome = (
        when(is_new_user & is_new_movie, "both_new")
        .when(is_new_user, "new_user")
        .when(is_new_movie, "new_movie")
    )
    outcome_counts = (
        splits.with_sides(counts)
        .where(col("side") == "test")
        .groupBy("train_pct", outcome.otherwise("scored").alias("outcome"))
        .agg(F.sum("rows").alias("n_rows"), count_distinct("user_id").alias("n_users"))
    )
    report = fill_missing_keys(
        outcome_counts,
        splits.keys(ratings.sparkSession, outcome=COLD_START_CATEGORIES),
        ["n_rows", "n_users"],
    )
    return report.withColumn("pct", percent_of_total("n_rows", "train_pct"))


def evaluate_mean_baselines(ratings: DataFrame, splits: TimeSplits) -> DataFrame:
    """Compute error metrics for baselines that predict the global, per-user or per-movie mean train rating.

    All three are evaluated on the rows a recommender can score: those whose user and movie are in the train set.
    """
    valid_ratings = ratings.where(is_valid_rating())
    user_totals, movie_totals = (
        checkpoint(_train_totals(valid_ratings, splits, key))
        for key in ("user_id", "item_id")
    )
    global_totals = movie_totals.agg(
        *[F.sum(name).alias(name) for name in movie_totals.columns if name != "item_id"]
    )
    global_means = global_totals.select(_means(splits)).first()[0]

    means_by_key = {
        "user_id": user_totals.select("user_id", _means(splits).alias("user_mean")),
        "item_id": movie_totals.select("item_id", _means(splits).alias("movie_mean")),
    }
    test_ratings = lookup_join_all(
        splits.test(valid_ratings, splits.percents[0]), means_by_key
    )
    test_ratings = test_ratings.withColumn(
        "global_mean", lit(global_means).cast("array<double>")
    )
    split_index = array_position(lit(splits.percents), col("train_pct")).cast("int")
    metrics = (
        splits.test_sets(test_ratings)
        .withColumns(
            {name: element_at(name, split_index) for name in BASELINE_PREDICTORS}
        )
        .where(col("user_mean").isNotNull() & col("movie_mean").isNotNull())
        .unpivot(
            ["train_pct", "rating"],
            list(BASELINE_PREDICTORS),
            "predictor",
            "prediction",
        )
        .groupBy("train_pct", "predictor")
        .agg(*error_metrics(prediction_error()))
    )
    return fill_missing_keys(
        metrics,
        splits.keys(ratings.sparkSession, predictor=BASELINE_PREDICTORS),
        ["n_scored"],
    )


def _train_totals(valid_ratings: DataFrame, splits: TimeSplits, key: str) -> DataFrame:
    """Compute the sum and count of train ratings per key for each split."""
    agg_exprs = []
    for pct in splits.percents:
        train_rating = when(splits.is_train(pct), col("rating"))
        agg_exprs += [
            F.sum(train_rating).alias(f"sum_{pct}"),
            count(train_rating).alias(f"count_{pct}"),
        ]
    return splits.train(valid_ratings, splits.percents[-1]).groupBy(key).agg(*agg_exprs)


def _means(splits: TimeSplits) -> Column:
    """Build an array of per-split means from ``_train_totals``, with null where there are no train ratings."""
    return array(*[try_divide(f"sum_{pct}", f"count_{pct}") for pct in splits.percents])
