"""Ratings aggregated to one row per user and movie, the sufficient statistics for least-squares fits."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tastetrail.functions.ratings import is_valid_rating
from tastetrail.session import cached, checkpoint, get_shuffle_partitions

MIN_PAIRS_PER_PARTITION = 20_000


def aggregate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Aggregate valid ratings into ``n_ratings`` and ``rating_sum``, with at most one row per user and movie."""
    pairs = ratings.where(is_valid_rating()).groupBy("user_id", "item_id")
    return pairs.agg(count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))


@contextmanager
def held_by_user(pairs: DataFrame) -> Iterator[DataFrame]:
    """Cache pairs partitioned by user to avoid a shuffle in each iteration's per-user aggregations and joins."""
    pairs = checkpoint(pairs)
    n_partitions = min(
        get_shuffle_partitions(pairs.sparkSession),
        pairs.count() // MIN_PAIRS_PER_PARTITION + 1,
    )
    with cached(
        pairs.repartition(n_partitions, "user_id").sortWithinPartitions("user_id")
    ) as cached_pairs:
        # The planner only uses a cache's partitioning once the cache is materialized.
        cached_pairs.count()
        yield cached_pairs
