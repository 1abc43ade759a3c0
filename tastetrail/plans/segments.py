"""Queries that analyze the stored user segments or fit new ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tastetrail.functions.measures import arg_max, collect_ordered_list
from tastetrail.jobs.segmentation import SavedSegmentation
from tastetrail.models import clustering, segments
from tastetrail.models.als import BASE_CONFIG, BASE_CONFIG_NAME
from tastetrail.models.factors import DEFAULT_SEED
from tastetrail.models.study import Study
from tastetrail.operators.frames import union_all
from tastetrail.operators.joins import broadcast_if_small, lookup_join
from tastetrail.plans.inputs import Inputs
from tastetrail.plans.sql_views import (
    GENRES,
    IS_LIKED,
    SPLITS,
    STORED_SEGMENTS,
    IS_VALID_RATING,
)
from tastetrail.ratings import genres
from tastetrail.session import checkpoint, get_default_output_path
from tastetrail.sources.tables import publish


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to the nearest stored cluster center."""
    return Inputs(spark, data_dir).stored_segments().drop("features")


ASSIGN_CLUSTERS_SQL = (
    f"WITH {STORED_SEGMENTS} SELECT user_id, cluster_id, sq_distance FROM assigned"
)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored segments by user count, including empty ones, and flag the three largest."""
    inputs = Inputs(spark, data_dir)
    sizes = clustering.cluster_costs(
        inputs.user_vectors(), inputs.table("segment_centers")
    ).select("cluster_id", "n_users")
    return segments.rank_by_size(sizes).withColumn(
        "in_top_three", col("pos") <= segments.TOP_SEGMENTS
    )


CLUSTER_SIZES_SQL = (
    f"WITH {STORED_SEGMENTS} SELECT *, pos <= 3 AS in_top_three FROM sizes"
)


def top_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest stored segments."""
    return (
        cluster_sizes(spark, data_dir)
        .where("in_top_three")
        .select("pos", "cluster_id", "n_users")
    )


TOP_CLUSTER_SIZES_SQL = (
    f"WITH {STORED_SEGMENTS} SELECT pos, cluster_id, n_users FROM sizes WHERE pos <= 3"
)


def largest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored segment with the most users."""
    sizes = cluster_sizes(spark, data_dir)
    return sizes.agg(
        arg_max("cluster_id", "n_users").alias("cluster_id"),
        F.max("n_users").alias("n_users"),
    )


LARGEST_CLUSTER_SQL = f"""
WITH {STORED_SEGMENTS} SELECT min(cluster_id) AS cluster_id, min(n_users) AS n_users FROM sizes WHERE pos = 1
"""


def largest_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users in the largest stored segment with their rating and like counts."""
    inputs = Inputs(spark, data_dir)
    return segments.with_member_activity(
        segments.largest_segment_members(inputs.stored_segments()), inputs.ratings()
    )


LARGEST_CLUSTER_MEMBERS_SQL = f"""
WITH {STORED_SEGMENTS}, usable AS (SELECT * FROM ratings WHERE {IS_VALID_RATING})
SELECT user_id, cluster_id, count(rating) AS n_ratings, count(*) FILTER (rating >= 4) AS n_liked
FROM members LEFT JOIN usable USING (user_id) GROUP BY user_id, cluster_id
"""


def largest_cluster_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings by users in the largest stored segment."""
    inputs = Inputs(spark, data_dir)
    members = segments.largest_segment_members(inputs.stored_segments())
    return lookup_join(
        inputs.ratings(), members.select("user_id"), "user_id", "left_semi"
    )


LARGEST_CLUSTER_RATINGS_SQL = (
    f"WITH {STORED_SEGMENTS} SELECT * FROM ratings SEMI JOIN members USING (user_id)"
)


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest stored segment's five most liked genres over the full rating history."""
    inputs = Inputs(spark, data_dir)
    members = segments.largest_segment_members(inputs.stored_segments())
    return genres.top_genres(
        segments.liked_genre_counts(members, inputs.ratings(), inputs.movies())
    )


TOP_GENRES_SQL = f"""
WITH {STORED_SEGMENTS}, {GENRES}
SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS pos, genre, count(*) AS n_ratings
FROM ratings JOIN members USING (user_id) JOIN genres USING (item_id) WHERE {IS_LIKED} GROUP BY genre QUALIFY pos <= 5
"""


def segment_genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest stored segment's five most liked genres in each time split's train and test sets."""
    inputs = Inputs(spark, data_dir)
    members = segments.largest_segment_members(inputs.stored_segments())
    return segments.favourite_genres_by_side(
        members, inputs.ratings(), inputs.movies(), inputs.splits()
    )


SEGMENT_GENRE_REPORT_SQL = f"""
WITH {STORED_SEGMENTS}, {GENRES}, {SPLITS}
SELECT train_pct, side, row_number() OVER (PARTITION BY train_pct, side ORDER BY count(*) DESC, genre)::INT AS pos,
       genre, count(*) AS n_ratings
FROM sides JOIN members USING (user_id) JOIN genres USING (item_id) WHERE {IS_LIKED}
GROUP BY train_pct, side, genre QUALIFY pos <= 5
"""


def cluster_genre_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre lift: a genre's share of likes in each stored segment relative to all segments."""
    return segments.genre_lift(_liked_genres_per_segment(Inputs(spark, data_dir)))


CLUSTER_GENRE_LIFT_SQL = f"""
WITH {STORED_SEGMENTS}, {GENRES},
counts AS (
    SELECT cluster_id, genre, count(*) AS n_ratings
    FROM ratings JOIN assigned USING (user_id) JOIN genres USING (item_id) WHERE {IS_LIKED} GROUP BY ALL
),
shares AS (SELECT *, 100 * n_ratings / sum(n_ratings) OVER (PARTITION BY cluster_id) AS pct FROM counts)
SELECT *, pct / (100 * sum(n_ratings) OVER (PARTITION BY genre) / sum(n_ratings) OVER ()) AS lift FROM shares
"""


def cluster_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ranked array of the five most liked genres for each stored segment that has likes."""
    ranked_genres = genres.top_genres(
        _liked_genres_per_segment(Inputs(spark, data_dir)), ["cluster_id"]
    )
    return ranked_genres.groupBy("cluster_id").agg(
        collect_ordered_list("genre").alias("genres")
    )


CLUSTER_GENRE_LISTS_SQL = f"""
SELECT cluster_id, list(genre ORDER BY n_ratings DESC, genre)[:5] AS genres
FROM ({CLUSTER_GENRE_LIFT_SQL}) GROUP BY cluster_id
"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored segment's cost and mean silhouette score over all of its users."""
    return clustering.cluster_silhouettes(Inputs(spark, data_dir).stored_segments())


CLUSTER_SILHOUETTE_SQL = f"""
WITH {STORED_SEGMENTS},
means AS (
    SELECT me.user_id, me.cluster_id = other.cluster_id AS is_own,
           avg(list_distance(me.x, other.x) ** 2) FILTER (me.user_id <> other.user_id) AS distance
    FROM assigned me, assigned other GROUP BY me.user_id, me.cluster_id, other.cluster_id
),
terms AS (
    SELECT user_id, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b FROM means GROUP BY ALL
)
SELECT cluster_id, count(*) AS n_users, sum(sq_distance) AS cost,
       avg(CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM assigned JOIN terms USING (user_id) GROUP BY cluster_id
"""


def refine_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the stored centers to the current user vectors, preserving cluster IDs."""
    inputs = Inputs(spark, data_dir)
    centers, iterations = clustering.refine_centers(
        inputs.user_vectors(), inputs.stored_centers()
    )
    costs = clustering.cluster_costs(inputs.user_vectors(), centers.to_frame(spark))
    return costs.withColumn("rounds", lit(iterations))


def fit_user_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit 20 clusters to the stored user vectors, save the centers, and assign each user to a cluster."""
    user_vectors = Inputs(spark, data_dir).user_vectors()
    centers = clustering.fit_centers(user_vectors, seed=seed)
    saved_centers = checkpoint(
        publish(
            centers.to_frame(spark),
            output or get_default_output_path(spark, "fit_user_clusters"),
        )
    )
    assignments = lookup_join(
        centers.assign(user_vectors), saved_centers, "cluster_id", "left"
    )
    return assignments.select(
        "user_id", col("cluster_id").cast("int"), "center", "sq_distance"
    )


def choose_cluster_count(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare 5, 10, 20 and 40 clusters by cost and separation to validate the choice of 20."""
    return clustering.compare_cluster_counts(
        Inputs(spark, data_dir).user_vectors(), seed=seed
    )


def als_user_segments(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster the users of each time split by their ALS factors and rank the segments by size."""
    study = _create_base_study(Inputs(spark, data_dir), seed)
    sizes = study.segment_sizes().withColumnsRenamed(
        {"n_users": "cluster_size", "pos": "size_pos"}
    )
    segments_with_sizes = study.segments.join(
        broadcast_if_small(checkpoint(sizes)), ["train_pct", "cluster_id"]
    )
    return segments_with_sizes.select(
        *study.segments.columns, "cluster_size", "size_pos"
    )


def als_segment_genres(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the members of each time split's largest ALS segment and its top genres in the train and test sets."""
    inputs = Inputs(spark, data_dir)
    study = _create_base_study(inputs, seed)
    members = study.largest_segments.withColumn("section", lit("member"))
    ranked_genres = study.favourite_genres(inputs.movies()).withColumnRenamed(
        "side", "section"
    )
    return union_all([members, ranked_genres]).select(
        "train_pct", "section", "user_id", "pos", "genre", "n_ratings"
    )


def segment_migration(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Track user migration across the 50%, 65% and 80% fits, and whether their segments persist, merge or split."""
    study = _create_base_study(Inputs(spark, data_dir), seed)
    return segments.segment_migration(study.segments, study.splits.percents)


def publish_study_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Save each time split's vectors, centers, segment sizes and user assignments, and return the saved data."""
    output = output or get_default_output_path(spark, "publish_study_segments")
    return checkpoint(
        SavedSegmentation.publish(
            _create_base_study(Inputs(spark, data_dir), seed), output
        ).as_one_table()
    )


def _create_base_study(inputs: Inputs, seed: int) -> Study:
    return Study(inputs.ratings(), {BASE_CONFIG_NAME: BASE_CONFIG}, seed=seed)


def _liked_genres_per_segment(inputs: Inputs) -> DataFrame:
    assignments = checkpoint(inputs.stored_segments().select("user_id", "cluster_id"))
    return segments.liked_genre_counts(assignments, inputs.ratings(), inputs.movies())
