"""Column expressions for rating validation, likes, prediction errors and genre parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import col, split

LIKE_THRESHOLD = 4.0
RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]


def has_ids() -> Column:
    return col("user_id").isNotNull() & col("item_id").isNotNull()


def has_finite_rating() -> Column:
    """Check for a finite rating, using a range to allow predicate pushdown. Spark orders NaN above infinity."""
    return (col("rating") > float("-inf")) & (col("rating") < float("inf"))


def is_valid_rating() -> Column:
    """Check that a row has both ids and a finite rating, as required for training and evaluation."""
    return has_ids() & has_finite_rating()


def is_liked(threshold: float = LIKE_THRESHOLD) -> Column:
    return has_finite_rating() & (col("rating") >= threshold)


def prediction_error() -> Column:
    return col("rating") - col("prediction")


def split_genres() -> Column:
    """Split the pipe-delimited ``genres`` column, preserving empty and duplicate values."""
    return split("genres", r"\|")
