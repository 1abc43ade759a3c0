"""Item-to-item recommendations, by cosine similarity of model vectors or Jaccard similarity of likes."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sqrt,
    transform,
)

from tastetrail.functions.ratings import has_ids, is_liked
from tastetrail.functions.vectors import dot
from tastetrail.models.factors import FactorModel, vector_length
from tastetrail.models.recommend import DEFAULT_TOP_N, top_movies
from tastetrail.operators.frames import compute_once
from tastetrail.operators.joins import broadcast_if_small
from tastetrail.operators.ranking import top_k
from tastetrail.session import checkpoint, get_shuffle_partitions

LIKES_PER_CHUNK = 256


def similar_movies(movie_vectors: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each movie's ``n`` nearest neighbours by cosine ``similarity``, excluding zero vectors."""
    rank = vector_length(movie_vectors)
    with_norm = compute_once(
        movie_vectors.withColumn("length", sqrt(dot("features", "features", rank))),
        "length",
    )
    unit_vector = transform("features", lambda x: x / col("length"))
    movies = with_norm.where("length > 0").select(
        "item_id", unit_vector.alias("features")
    )
    # Treat each movie as a user who has seen only that movie, which excludes self-matches.
    pseudo_users = movies.withColumn("user_id", col("item_id"))
    neighbours = top_movies(FactorModel(pseudo_users, movies, rank), pseudo_users, n)
    return neighbours.selectExpr(
        "user_id AS item_id", "pos", "item_id AS similar_id", "score AS similarity"
    )


def co_liked_movies(
    ratings: DataFrame, n: int = DEFAULT_TOP_N, likes_per_chunk: int = LIKES_PER_CHUNK
) -> DataFrame:
    """Return each movie's top ``n`` neighbours by ``overlap``, the Jaccard similarity of the users who liked them."""
    likes = checkpoint(
        ratings.where(has_ids() & is_liked()).select("user_id", "item_id").distinct()
    )
    pairs = _count_co_likes(likes, likes_per_chunk)
    like_counts = broadcast_if_small(checkpoint(likes.groupBy("item_id").count()))
    joined = pairs.join(like_counts.toDF("other_id", "other_fans"), "other_id").join(
        like_counts.toDF("item_id", "fans"), "item_id"
    )
    scored = joined.selectExpr(
        "stack(2, item_id, other_id, other_id, item_id) AS (item_id, other_id)",
        "n_both",
        "n_both / (fans + other_fans - n_both) AS overlap",
    )
    neighbours = top_k(scored, n, [desc("overlap"), "other_id"], ["item_id"])
    return neighbours.select("item_id", "pos", "other_id", "n_both", "overlap")


def _count_co_likes(likes: DataFrame, likes_per_chunk: int) -> DataFrame:
    """Count co-occurrences as ``n_both`` for each unordered pair of movies liked by the same user.

    Movies are hashed into blocks, and each pair of blocks forms a tile. A tile's task receives every
    user's likes in its blocks and fully aggregates its pairs, so arrays of likes are shuffled instead of
    exploded pairs. This also limits skew: a user who likes the whole catalogue is spread over all tiles,
    and a popular movie over as many tiles as there are blocks.
    """
    n_partitions = get_shuffle_partitions(likes.sparkSession)
    # Each task both counts and ranks its pairs, so aim for two tiles per shuffle partition.
    n_blocks = math.ceil(2 * math.sqrt(n_partitions))
    n_tiles = n_blocks * (n_blocks + 1) // 2
    row_number = F.row_number().over(
        Window.partitionBy("user_id", "block").orderBy("item_id")
    )
    chunks = (
        likes.withColumn("block", pmod(F.hash("item_id"), lit(n_blocks)))
        .withColumn("chunk", floor((row_number - 1) / likes_per_chunk))
        .groupBy("user_id", "block", "chunk")
        .agg(collect_list("item_id").alias("items"))
        # The self-join fans out, so fix the partition count to stop AQE from coalescing small partitions.
        .repartition(n_partitions, "user_id")
    )
    chunk_pairs = chunks.join(
        chunks.toDF("user_id", "other_block", "other_chunk", "others"), "user_id"
    )
    tile_id = expr("int(other_block * (other_block + 1) DIV 2 + block)").alias("tile")
    return (
        chunk_pairs.where(
            "block < other_block OR (block = other_block AND chunk <= other_chunk)"
        )
        .select(
            tile_id,
            expr("block < other_block").alias("blocks_differ"),
            "items",
            "others",
        )
        .repartitionById(n_tiles, "tile")
        .withColumn("item_id", explode("items"))
        .withColumn("other_id", explode("others"))
        .where("blocks_differ OR item_id < other_id")
        .groupBy("tile", "item_id", "other_id")
        .agg(count("*").alias("n_both"))
        .drop("tile")
    )
