"""User segment profiles: sizes, members, genre preferences and migration.

The functions take cluster *assignments* with ``user_id`` and ``cluster_id`` columns. The optional
``group_cols`` distinguish multiple segmentations, such as one per ``train_pct``.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from tastetrail.functions.ratings import LIKE_THRESHOLD, is_liked, is_valid_rating
from tastetrail.operators.frames import union_all
from tastetrail.operators.joins import broadcast_if_small, lookup_join
from tastetrail.operators.ranking import percent_of_total
from tastetrail.ratings.genres import TOP_GENRES, genre_counts, top_genres
from tastetrail.ratings.splits import TimeSplits, split_label_for_band
from tastetrail.session import checkpoint

TOP_SEGMENTS = 3


def segment_sizes(assignments: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``n_users`` for each non-empty segment, with its size rank in ``pos``."""
    return rank_by_size(
        assignments.groupBy(*group_cols, "cluster_id").agg(count("*").alias("n_users")),
        group_cols,
    )


def rank_by_size(sizes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank segments by descending size, breaking ties by lowest ``cluster_id``."""
    size_window = Window.partitionBy(*group_cols).orderBy(desc("n_users"), "cluster_id")
    return sizes.withColumn("pos", row_number().over(size_window))


def largest_segment_members(
    assignments: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the members of the largest segment in each segmentation."""
    join_keys = [*group_cols, "cluster_id"]
    members = checkpoint(assignments.select(*group_cols, "user_id", "cluster_id"))
    # Safe to broadcast: one row per segmentation.
    largest = broadcast(segment_sizes(members, group_cols).where(col("pos") == 1))
    return checkpoint(
        members.join(largest, join_keys, "left_semi").select(members.columns)
    )


def with_member_activity(members: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each member's counts of valid ratings and likes, defaulting to 0."""
    member_ratings = lookup_join(
        ratings.where(is_valid_rating()),
        members.select("user_id"),
        "user_id",
        "left_semi",
    )
    activity = member_ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"), count_if(is_liked()).alias("n_liked")
    )
    return members.join(activity, "user_id", "left").fillna(0, ["n_ratings", "n_liked"])


def liked_genre_counts(
    assignments: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Count likes per segment and genre."""
    likes = lookup_join(
        ratings.where(is_liked(like_threshold)),
        assignments.select("user_id", "cluster_id"),
        "user_id",
    )
    return genre_counts(likes, movies, ["cluster_id"])


def favourite_genres_by_side(
    members: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    splits: TimeSplits,
    n: int = TOP_GENRES,
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Return the members' most-liked genres before and after each time split.

    If ``members`` has a ``train_pct`` column, each row applies to that split only; otherwise to all splits.
    """
    if "train_pct" not in members.columns:
        members = members.withColumn("train_pct", explode(lit(splits.percents)))
    likes = splits.with_band(ratings.where(is_liked(like_threshold)))
    likes = lookup_join(
        likes, members.select("user_id", "train_pct"), "user_id"
    ).withColumn("side", split_label_for_band())
    return top_genres(
        genre_counts(likes, movies, ["train_pct", "side"]), ["train_pct", "side"], n
    )


def genre_lift(counts: DataFrame) -> DataFrame:
    """Add each genre's percentage of a segment's ``liked_genre_counts`` and its lift over the overall percentage."""
    counts = checkpoint(counts)
    total_likes = counts.agg(F.sum("n_ratings")).first()[0]
    overall_pct = (
        F.sum("n_ratings").over(Window.partitionBy("genre")) * 100.0 / lit(total_likes)
    )
    shares = counts.withColumn("pct", percent_of_total("n_ratings", "cluster_id"))
    return shares.withColumn("lift", col("pct") / overall_pct)


def segment_migration(assignments: DataFrame, train_pcts: Sequence[int]) -> DataFrame:
    """Track each user's segment across consecutive ``train_pct`` segmentations.

    Cluster ids are not stable across fits, so segments are matched by member overlap. An earlier
    segment's *successor* is the later one that received the most users from it, and a later segment's
    *predecessor* is the earlier one that contributed the most. A flow's ``transition`` is ``persist`` if
    both relations hold, ``merge`` if it goes to a successor with a different predecessor, ``split`` if
    it comes from a predecessor with a different successor, and ``move`` otherwise. Users missing from
    the earlier fit are ``new``. ``from_share`` and ``to_share`` give the flow as a percentage of its
    source and destination segments.
    """
    users = checkpoint(
        union_all(
            _join_consecutive_splits(assignments, *pcts)
            for pcts in pairwise(sorted(train_pcts))
        )
    )
    flow_keys = ["from_pct", "to_pct", "from_cluster", "to_cluster"]
    flows = checkpoint(
        _classify_transitions(
            users.groupBy(*flow_keys).agg(count("*").alias("flow_users"))
        )
    )
    join_conditions = [
        col(f"users.{key}").eqNullSafe(col(f"flows.{key}")) for key in flow_keys
    ]
    joined = users.alias("users").join(
        broadcast_if_small(flows).alias("flows"), join_conditions
    )
    return joined.select(
        "users.*", "transition", "flow_users", "from_share", "to_share"
    )


def _join_consecutive_splits(
    assignments: DataFrame, from_pct: int, to_pct: int
) -> DataFrame:
    earlier, later = (
        assignments.where(col("train_pct") == pct).select(
            "user_id", col("cluster_id").alias(name)
        )
        for pct, name in ((from_pct, "from_cluster"), (to_pct, "to_cluster"))
    )
    split_cols = [lit(from_pct).alias("from_pct"), lit(to_pct).alias("to_pct")]
    return later.join(earlier, "user_id", "left").select(
        *split_cols, "user_id", "from_cluster", "to_cluster"
    )


def _classify_transitions(flows: DataFrame) -> DataFrame:
    is_new = col("from_cluster").isNull()
    outgoing = Window.partitionBy("from_pct", "from_cluster").orderBy(
        desc("flow_users"), "to_cluster"
    )
    incoming = Window.partitionBy("to_pct", "to_cluster").orderBy(
        is_new, desc("flow_users"), "from_cluster"
    )
    to_successor = row_number().over(outgoing) == 1
    from_predecessor = row_number().over(incoming) == 1
    transition = (
        when(is_new, "new")
        .when(to_successor & from_predecessor, "persist")
        .when(to_successor, "merge")
    )
    return flows.withColumns(
        {
            "transition": transition.when(from_predecessor, "split").otherwise("move"),
            "from_share": when(
                ~is_new, percent_of_total("flow_users", "from_pct", "from_cluster")
            ),
            "to_share": percent_of_total("flow_users", "to_pct", "to_cluster"),
        }
    )
