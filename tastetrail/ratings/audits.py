"""Data quality checks to run on the ratings before training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, lit, when

from tastetrail.functions.measures import percent
from tastetrail.functions.ratings import RATING_SCALE, has_ids
from tastetrail.sources.catalog import RATING_COLUMNS


def find_incomplete_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows that contain nulls, listing the null column names in ``missing``."""
    null_columns = array_compact(
        array(*[when(col(name).isNull(), name) for name in RATING_COLUMNS])
    )
    return ratings.where(_is_incomplete()).select(
        *RATING_COLUMNS, null_columns.alias("missing")
    )


def integrity_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count rows with nulls, off-scale ratings or unknown movies, plus duplicate rows and user-movie pairs.

    The ratings are scanned once and aggregated in stages: by distinct row, by user-movie pair, then by movie.
    """
    row_count = col("rows")
    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(count("*").alias("rows"))
    per_pair = distinct_rows.groupBy("user_id", "item_id").agg(
        F.sum(row_count).alias("rows"),
        F.sum(when(_is_incomplete(), row_count)).alias("null_field"),
        F.sum(when(~col("rating").isin(RATING_SCALE), row_count)).alias("off_scale"),
        F.sum(row_count - 1).alias("repeated_row"),
    )
    per_pair = per_pair.withColumn("repeated_pair", when(has_ids(), row_count - 1))
    check_columns = ["null_field", "off_scale", "repeated_row", "repeated_pair"]
    per_movie = per_pair.groupBy("item_id").agg(
        *[F.sum(name).alias(name) for name in ["rows", *check_columns]]
    )

    joined = per_movie.join(
        movies.select("item_id", lit(True).alias("listed")), "item_id", "left"
    )
    joined = joined.withColumn(
        "unknown_movie",
        when(col("item_id").isNotNull() & col("listed").isNull(), row_count),
    )
    check_columns.append("unknown_movie")
    totals = joined.agg(
        *[F.sum(name).alias(name) for name in ["rows", *check_columns]]
    ).fillna(0)
    report = totals.unpivot("rows", check_columns, "problem", "n_rows")
    return report.select("problem", "n_rows", percent("n_rows", row_count).alias("pct"))


def _is_incomplete() -> Column:
    return ~has_ids() | col("rating").isNull() | col("ts").isNull()
