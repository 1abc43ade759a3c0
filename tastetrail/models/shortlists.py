"""Approximate top-N recommendations that score only a shortlist of candidate movies per user.

A sample of users serves as *anchors*. Each user is assigned to the nearest anchor by cosine
similarity and scored against that anchor's top movies. The shortlist length is calibrated on a
second sample of users to reach the target recall against the exact top N. Users whose shortlist
has too few unseen movies fall back to scoring against the whole catalogue.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tastetrail.functions.vectors import to_matrix
from tastetrail.models.factors import DEFAULT_SEED, FactorModel
from tastetrail.models.recommend import (
    DEFAULT_TOP_N,
    MOVIES_PER_TILE,
    ROUNDING_MARGIN,
    USERS_PER_TILE,
    top_n_per_tile,
    top_movies,
)
from tastetrail.operators.frames import create_local_df
from tastetrail.operators.joins import broadcast_if_small, lookup_join
from tastetrail.operators.ranking import top_k
from tastetrail.session import checkpoint


@dataclass(frozen=True)
class ShortlistConfig:
    """Settings for approximate recommendations. ``recall`` is the target recall against the exact top N.

    ``anchors`` and ``calibration_users`` are maximum sample sizes. More anchors give shorter shortlists
    and more calibration users give a more reliable recall, but each sampled user is scored against the
    whole catalogue. Shortlists longer than ``movies_per_tile`` are split across tasks.
    """

    recall: float = 0.95
    anchors: int = 256
    calibration_users: int = 1_000
    movies_per_tile: int = MOVIES_PER_TILE
    seed: int = DEFAULT_SEED


def approximate_top_movies(
    model: FactorModel,
    seen: DataFrame,
    n: int = DEFAULT_TOP_N,
    config: ShortlistConfig = ShortlistConfig(),
) -> DataFrame:
    """Approximate ``top_movies`` with a recall of about ``config.recall``. The returned scores are exact."""
    anchor_features = (
        _sample(model.users, config.anchors, config.seed)
        .select("features")
        .toArrow()["features"]
    )
    if not len(anchor_features):
        return top_movies(model, seen, n)
    anchors = _normalize_vectors(to_matrix(anchor_features))
    users = checkpoint(_with_anchor(model.users.select("user_id", "features"), anchors))
    calibration_users = checkpoint(
        _sample(users, config.calibration_users, config.seed + 1)
    )
    exact_recs = _exact_top_movies(calibration_users, model, seen, n).join(
        calibration_users.select("user_id", "anchor"), "user_id"
    )
    length = max(
        n, _calibrate_shortlist_length(exact_recs, config.recall, anchors, model.movies)
    )
    shortlists = _build_shortlists(anchors, model, length, config.movies_per_tile)
    recs = _score_shortlists(
        users, shortlists, math.ceil(length / config.movies_per_tile), model, seen, n
    )
    return _backfill_incomplete_lists(checkpoint(recs), users, model, seen, n)


def _sample(users: DataFrame, size: int, seed: int) -> DataFrame:
    return users.orderBy(xxhash64(lit(seed), "user_id"), "user_id").limit(size)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each non-zero row. A user's movie ranking depends only on the direction of their vector."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _with_anchor(users: DataFrame, anchors: np.ndarray) -> DataFrame:
    @arrow_udf("bigint")
    def find_nearest_anchor(features: pa.Array) -> pa.Array:
        return pa.array((to_matrix(features) @ anchors.T).argmax(axis=1))

    return users.withColumn("anchor", find_nearest_anchor("features"))


def _calibrate_shortlist_length(
    exact_recs: DataFrame, recall: float, anchors: np.ndarray, movies: DataFrame
) -> int:
    """Return the shortlist length that achieves ``recall`` on ``exact_recs``.

    This is the ``recall`` quantile of each movie's rank for its ``anchor``, computed in one pass over all movies.
    """
    targets = exact_recs.join(movies, "item_id").select("anchor", "features").toArrow()
    if not len(targets):
        return 0
    anchor_ids = targets["anchor"].to_numpy()
    thresholds = (anchors[anchor_ids] * to_matrix(targets["features"])).sum(axis=1)
    thresholds -= ROUNDING_MARGIN * (1 + np.abs(thresholds))

    def count_above_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_above = np.zeros(len(thresholds), np.int64)
        for batch in batches:
            vectors = to_matrix(batch["features"])
            for anchor_id in np.unique(anchor_ids):
                mask = anchor_ids == anchor_id
                n_above[mask] += len(vectors) - np.searchsorted(
                    np.sort(vectors @ anchors[anchor_id]), thresholds[mask]
                )
        yield pa.record_batch({"target": np.arange(len(thresholds)), "above": n_above})

    counts = movies.select("features").mapInArrow(
        count_above_thresholds, "target bigint, above bigint"
    )
    ranks = counts.groupBy("target").agg(F.sum("above").alias("rank")).toArrow()["rank"]
    return int(np.quantile(ranks, recall, method="higher"))


def _build_shortlists(
    anchors: np.ndarray, model: FactorModel, length: int, movies_per_tile: int
) -> DataFrame:
    spark = model.movies.sparkSession
    anchor_users = create_local_df(
        spark, enumerate(anchors.tolist()), "user_id bigint, features array<double>"
    )
    recs = top_movies(FactorModel(anchor_users, model.movies, model.rank), None, length)
    return checkpoint(
        recs.selectExpr(
            "user_id AS anchor", "item_id", f"(pos - 1) DIV {movies_per_tile} AS piece"
        )
    )


def _score_shortlists(
    users: DataFrame,
    shortlists: DataFrame,
    n_movie_blocks: int,
    model: FactorModel,
    seen: DataFrame,
    n: int,
) -> DataFrame:
    """Score tiles that pair a block of an anchor's users (``part``) with a block of its shortlist (``piece``)."""
    spark = users.sparkSession
    # Safe to collect: one row per anchor.
    anchor_ids, n_parts = zip(
        *users.groupBy("anchor").agg(ceil(count("*") / USERS_PER_TILE)).collect(),
        strict=True,
    )
    rows = zip(
        anchor_ids, n_parts, (np.cumsum(n_parts) - n_parts).tolist(), strict=True
    )
    block_layout = broadcast_if_small(
        create_local_df(spark, rows, "anchor bigint, n_parts bigint, first_part bigint")
    )
    tile_id = ((col("first_part") + col("part")) * n_movie_blocks + col("piece")).cast(
        "int"
    )

    history = lookup_join(
        seen.select("user_id", "item_id"), users.select("user_id", "anchor"), "user_id"
    )
    seen_candidates = history.join(
        broadcast_if_small(shortlists), ["anchor", "item_id"]
    ).groupBy("user_id", "piece")
    tile_users = (
        users.join(block_layout, "anchor")
        .withColumn("part", pmod(xxhash64("user_id"), "n_parts"))
        .withColumn("piece", explode(sequence(lit(0), lit(n_movie_blocks - 1))))
        .join(
            seen_candidates.agg(collect_set("item_id").alias("seen")),
            ["user_id", "piece"],
            "left",
        )
    )
    candidates = lookup_join(
        shortlists, model.movies.select("item_id", "features"), "item_id"
    ).join(block_layout, "anchor")
    candidates = candidates.withColumn(
        "part", explode(sequence(lit(0), col("n_parts") - 1))
    )
    # An anchor's first user block may be tiny, so only its additional blocks increase the task count.
    n_tasks = n_movie_blocks * (
        spark.sparkContext.defaultParallelism + sum(n_parts) - len(anchor_ids)
    )
    recs = top_n_per_tile(
        tile_users.withColumn("tile", tile_id),
        candidates.withColumn("tile", tile_id),
        n_tasks,
        n,
    )
    return top_k(recs, n, [desc("score"), "item_id"], ["user_id"])


def _backfill_incomplete_lists(
    recs: DataFrame, users: DataFrame, model: FactorModel, seen: DataFrame, n: int
) -> DataFrame:
    fallback_users = checkpoint(
        users.join(recs.where(col("pos") == n), "user_id", "left_anti")
    )
    if fallback_users.isEmpty():
        return recs
    complete_recs = lookup_join(
        recs, fallback_users.select("user_id"), "user_id", "left_anti"
    )
    return complete_recs.unionByName(_exact_top_movies(fallback_users, model, seen, n))


def _exact_top_movies(
    users: DataFrame, model: FactorModel, seen: DataFrame, n: int
) -> DataFrame:
    user_history = lookup_join(seen, users.select("user_id"), "user_id", "left_semi")
    return top_movies(FactorModel(users, model.movies, model.rank), user_history, n)
