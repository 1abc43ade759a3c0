"""Rating and like aggregations by genre.

A rating is counted once for each entry in its movie's genre list. Ratings of unknown movies, or of
movies without a genre list, are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_estimate,
    posexplode,
    year,
)

from tastetrail.functions.measures import arg_max, percent
from tastetrail.functions.ratings import split_genres, is_liked, is_valid_rating
from tastetrail.functions.times import utc_date
from tastetrail.operators.joins import lookup_join
from tastetrail.operators.ranking import name_or_others_label, top_k, top_k_with_others
from tastetrail.operators.sketches import build_distinct_sketches

TOP_GENRES = 5


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode each movie's genre list into one row per entry, with its 1-based position in ``pos``."""
    exploded = movies.select(
        "item_id", "title", posexplode(split_genres()).alias("index", "genre")
    )
    return exploded.select("item_id", (col("index") + 1).alias("pos"), "title", "genre")


def with_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Join each row to its movie's genres, producing one row per ``genre``."""
    return lookup_join(df, _genre_rows(movies), "item_id")


def genre_counts(
    ratings: DataFrame, movies: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_ratings`` per group and genre, pre-aggregating by movie before the genre join fans out."""
    per_movie = ratings.groupBy(*group_cols, "item_id").agg(
        count("*").alias("n_ratings")
    )
    per_genre = per_movie.join(_genre_rows(movies), "item_id").groupBy(
        *group_cols, "genre"
    )
    return per_genre.agg(F.sum("n_ratings").alias("n_ratings"))


def top_genres(
    counts: DataFrame, group_cols: Sequence[str] = (), n: int = TOP_GENRES
) -> DataFrame:
    """Return the top ``n`` genres per group from ``genre_counts``, breaking ties by name."""
    return top_k(counts, n, [desc("n_ratings"), "genre"], group_cols).select(
        *group_cols, "pos", "genre", "n_ratings"
    )


def genre_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each genre's rating and like counts, distinct users and movies, and mean rating."""
    valid_ratings = ratings.where(is_valid_rating())
    per_movie = valid_ratings.groupBy("item_id").agg(
        count("*").alias("n_ratings"),
        count_if(is_liked()).alias("n_liked"),
        F.sum("rating").alias("rating_sum"),
    )
    per_genre = (
        per_movie.join(_genre_rows(movies), "item_id")
        .groupBy("genre")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("n_liked").alias("n_liked"),
            count_distinct("item_id").alias("n_movies"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
        )
    )
    user_counts = (
        with_genres(valid_ratings, movies)
        .groupBy("genre")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    return per_genre.join(user_counts, "genre").select(
        "genre", "n_ratings", "n_liked", "n_users", "n_movies", "mean_rating"
    )


def yearly_genre_shares(
    ratings: DataFrame, movies: DataFrame, n: int = TOP_GENRES
) -> DataFrame:
    """Compute the share of likes for each year's top ``n`` genres and an "Others" bucket."""
    counts = genre_counts(_liked_with_year(ratings), movies, ["rating_year"])
    shares = top_k_with_others(counts, n, "rating_year", "genre", ["n_ratings"])
    return shares.select(
        "rating_year", "pos", name_or_others_label("genre"), "n_ratings", "pct"
    )


def yearly_genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate likes by genre and year into an exact count and an approximate distinct user count."""
    likes = with_genres(
        _liked_with_year(ratings).where(col("user_id").isNotNull()), movies
    )
    sketches = build_distinct_sketches(
        likes.select("genre", "rating_year", "user_id"),
        ["genre", "rating_year"],
        "user_id",
    )
    approx_users = hll_sketch_estimate("sketch").alias("approx_users")
    return sketches.select(
        "genre", "rating_year", col("n_rows").alias("n_ratings"), approx_users
    )


def favourite_genre_per_user(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's most liked genre and its share of that user's likes."""
    likes = with_genres(ratings.where(is_valid_rating() & is_liked()), movies)
    counts = likes.groupBy("user_id", "genre").agg(count("*").alias("likes"))
    return counts.groupBy("user_id").agg(
        arg_max("genre", "likes").alias("genre"),
        F.max("likes").alias("n_ratings"),
        percent(F.max("likes"), F.sum("likes")).alias("pct"),
    )


def _genre_rows(movies: DataFrame) -> DataFrame:
    return explode_genres(movies).select("item_id", "genre")


def _liked_with_year(ratings: DataFrame) -> DataFrame:
    likes = ratings.where(is_liked()).withColumn(
        "rating_year", year(utc_date(col("ts")))
    )
    return likes.where(col("rating_year").isNotNull())
