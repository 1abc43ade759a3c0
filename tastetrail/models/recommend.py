"""Top-N recommendations of unseen movies, and ranking metrics to evaluate them.

Scoring is a blocked matrix multiplication. Users and movies are hashed into blocks of bounded size.
Each task scores one *tile* (a user block by a movie block) and emits only each user's top N, so the
remaining scores are never shuffled and neither table has to fit in memory.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from tastetrail.functions.ratings import has_ids, is_liked
from tastetrail.functions.vectors import to_matrix
from tastetrail.models.factors import FactorModel
from tastetrail.operators.joins import lookup_join
from tastetrail.operators.ranking import top_k
from tastetrail.session import checkpoint

DEFAULT_TOP_N = 10
USERS_PER_TILE = 50_000
MOVIES_PER_TILE = 50_000
# Smaller tiles do not justify the overhead of a separate task.
MIN_USERS_PER_TILE = 500
# Scores are computed in slices that fit in the CPU cache.
SCORES_PER_SLICE = 250_000
# Candidate pruning: movie groups per result, whose maxima set the score threshold, and that threshold's tolerance.
GROUPS_PER_RESULT = 16
ROUNDING_MARGIN = 1e-12

_RECOMMENDATION_SCHEMA = "user_id bigint, pos int, item_id bigint, score double"
_EMPTY_RECOMMENDATIONS = pa.schema(
    {
        "user_id": pa.int64(),
        "pos": pa.int32(),
        "item_id": pa.int64(),
        "score": pa.float64(),
    }
)


def top_movies(
    model: FactorModel,
    seen: DataFrame | None,
    n: int = DEFAULT_TOP_N,
    users_per_tile: int = USERS_PER_TILE,
    movies_per_tile: int = MOVIES_PER_TILE,
) -> DataFrame:
    """Return the ``n`` highest-scoring movies for each user in the model, excluding the pairs in ``seen``.

    Ties are broken by lowest ``item_id``.
    """
    n_users = model.users.count()
    n_cores = model.users.sparkSession.sparkContext.defaultParallelism
    min_blocks = max(1, math.ceil(n_users / users_per_tile))
    core_aligned_blocks = n_cores * math.ceil(min_blocks / n_cores)
    user_blocks = max(
        min_blocks, min(core_aligned_blocks, n_users // MIN_USERS_PER_TILE)
    )
    movie_blocks = max(1, math.ceil(model.movies.count() / movies_per_tile))
    users = model.users.select(
        "user_id",
        "features",
        _assign_block("user_id", user_blocks, "user_block"),
        _explode_block_ids(movie_blocks, "movie_block"),
    )
    movies = model.movies.select(
        "item_id", "features", _assign_block("item_id", movie_blocks, "movie_block")
    )
    users = with_seen(users, seen, movies.select("item_id", "movie_block"))
    if user_blocks > n_cores:
        # Repartition first: replicating movies to this many user blocks would overload the few input tasks.
        movies = movies.repartition(n_cores, "item_id")
    movies = movies.select("*", _explode_block_ids(user_blocks, "user_block"))

    tile_id = col("user_block") * movie_blocks + col("movie_block")
    users, movies = (df.withColumn("tile", tile_id) for df in (users, movies))
    recs = top_n_per_tile(users, movies, user_blocks * movie_blocks, n)
    return (
        recs
        if movie_blocks == 1
        else top_k(recs, n, [desc("score"), "item_id"], ["user_id"])
    )


def with_seen(
    users: DataFrame, seen: DataFrame | None, catalogue: DataFrame
) -> DataFrame:
    """Add a ``seen`` array of the user's distinct movies in ``catalogue``, grouped by its other columns.

    The array is bounded by the size of the catalogue, or catalogue block, regardless of the user's rating count.
    """
    if seen is None:
        return users.withColumn("seen", lit(None).cast("array<bigint>"))
    join_keys = ["user_id", *catalogue.drop("item_id").columns]
    pairs = lookup_join(
        seen.where(has_ids()).select("user_id", "item_id"), catalogue, "item_id"
    )
    return users.join(
        pairs.groupBy(*join_keys).agg(collect_set("item_id").alias("seen")),
        join_keys,
        "left",
    )


def top_n_per_tile(
    users: DataFrame, movies: DataFrame, n_tasks: int, n: int
) -> DataFrame:
    """Return each user's top ``n`` unseen movies within each ``tile``."""
    # Tiles are small but compute-heavy, so partition evenly by tile id rather than by hash or size.
    # toDF re-aliases the columns to avoid ambiguous references when both sides share a source.
    user_tiles, movie_tiles = (
        df.select("tile", *columns)
        .toDF("tile", *columns)
        .repartitionById(n_tasks, "tile")
        .groupBy("tile")
        for df, columns in (
            (users, ["user_id", "features", "seen"]),
            (movies, ["item_id", "features"]),
        )
    )
    return user_tiles.cogroup(movie_tiles).applyInArrow(
        lambda left, right: _score_tile(left, right, n), _RECOMMENDATION_SCHEMA
    )


def evaluate_ranking(
    model: FactorModel, train: DataFrame, test: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute mean precision, recall and NDCG at ``n`` over users who liked a candidate in ``test``.

    A user's candidates are the model's movies that do not appear in that user's training rows.
    """
    pair_keys = ["user_id", "item_id"]
    test_likes = test.where(is_liked()).select(*pair_keys, lit(True).alias("is_new"))
    history = test_likes.unionByName(
        train.select(*pair_keys, lit(False).alias("is_new"))
    )
    in_catalogue = lookup_join(
        history.where(has_ids()), model.movies.select("item_id"), "item_id", "left_semi"
    )
    pairs = checkpoint(
        in_catalogue.groupBy(*pair_keys).agg(bool_and("is_new").alias("is_new"))
    )
    relevant = pairs.where("is_new").select(pair_keys)
    seen = pairs.where(~col("is_new"))

    eval_users = checkpoint(
        model.users.join(
            relevant.groupBy("user_id").agg(count("*").alias("n_liked")), "user_id"
        )
    )
    recs = top_movies(FactorModel(eval_users, model.movies, model.rank), seen, n)
    hits = recs.join(relevant, pair_keys).groupBy("user_id")
    hits = hits.agg(
        count("*").alias("hits"), F.sum(1 / log2(col("pos") + 1)).alias("gain")
    )
    ideal_dcgs = list(accumulate(1 / math.log2(pos + 1) for pos in range(1, n + 1)))
    ideal_dcg = element_at(lit(ideal_dcgs), least("n_liked", lit(n)).cast("int"))
    user_metrics = eval_users.join(hits, "user_id", "left").fillna(0, ["hits", "gain"])
    return user_metrics.agg(
        count("*").alias("n_users"),
        avg(col("hits") / n).alias(f"precision_at_{n}"),
        avg(col("hits") / col("n_liked")).alias(f"recall_at_{n}"),
        avg(col("gain") / ideal_dcg).alias(f"ndcg_at_{n}"),
    )


def _assign_block(key: str, n_blocks: int, output_col: str) -> Column:
    return pmod(xxhash64(key), lit(n_blocks)).cast("int").alias(output_col)


def _explode_block_ids(n_blocks: int, output_col: str) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1))).alias(output_col)


def _score_tile(users: pa.Table, movies: pa.Table, n: int) -> pa.Table:
    if not len(users) or not len(movies):
        return _EMPTY_RECOMMENDATIONS.empty_table()
    movies = movies.sort_by("item_id")
    item_ids = movies["item_id"].to_numpy()
    item_factors = to_matrix(movies["features"])
    results = []
    for batch in users.to_batches(max(1, SCORES_PER_SLICE // len(movies))):
        user_factors = to_matrix(batch["features"])
        scores = user_factors @ item_factors.T
        scores[_seen_cells(batch["seen"], item_ids)] = -np.inf
        rows, columns = _top_n_candidates(scores, n)
        # BLAS does not guarantee summation order. Rescore in a fixed order so identical vectors tie exactly.
        exact_scores = (user_factors[rows] * item_factors[columns]).sum(axis=1)
        ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
        top_idx = np.lexsort((columns, -exact_scores, rows))[ranks <= n]
        arrays = [
            batch["user_id"].take(rows[top_idx]),
            ranks[ranks <= n],
            item_ids[columns[top_idx]],
            exact_scores[top_idx],
        ]
        results.append(pa.table(arrays, schema=_EMPTY_RECOMMENDATIONS))
    return pa.concat_tables(results)


def _seen_cells(seen: pa.Array, item_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the score matrix row and column indices of seen movies in ``item_ids``, which must be sorted."""
    seen_ids = seen.flatten().to_numpy()
    rows = np.repeat(np.arange(len(seen)), seen.value_lengths().fill_null(0).to_numpy())
    columns = np.searchsorted(item_ids, seen_ids).clip(max=len(item_ids) - 1)
    is_present = item_ids[columns] == seen_ids
    return rows[is_present], columns[is_present]


def _top_n_candidates(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a small superset of each row's top ``n`` finite scores.

    The maxima of ``n`` disjoint column groups are ``n`` separate entries, so their minimum is a lower
    bound for the top ``n``. Of the scores equal to that threshold, only the first ``n`` can qualify.
    """
    n_rows, n_columns = scores.shape
    n_groups = min(GROUPS_PER_RESULT * n, n_columns)
    maxima = (
        scores[:, : n_columns - n_columns % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    threshold = np.sort(maxima, axis=1)[:, [-min(n, n_groups)]]
    is_candidate = scores > threshold - ROUNDING_MARGIN * (1 + np.abs(threshold))
    for row in np.flatnonzero(np.count_nonzero(maxima == threshold, axis=1) > n):
        is_candidate[row, np.flatnonzero(scores[row] == threshold[row])[n:]] = False
    return np.divmod(np.flatnonzero(is_candidate), n_columns)
