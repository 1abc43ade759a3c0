"""Explicit-feedback matrix factorisation by alternating least squares (ALS), with support for 64-bit ids.

MLlib provides the random initialisation, and the resulting model matches MLlib's. Iterations run on ``RatingBlocks``,
which need a fraction of the disk and time at high ranks. A single task holds all ratings for a given user or movie.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark import RDD
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tastetrail.functions.ratings import is_valid_rating
from tastetrail.models.blocks import (
    RatingBlocks,
    group_count,
    one_model,
    solve_side,
    vector_rows,
)
from tastetrail.models.factors import DEFAULT_SEED, FactorModel
from tastetrail.session import IterationCheckpointer, checkpoint, large_shuffle_guard

RATINGS_PER_BLOCK_PAIR = 25_000
MAX_RATINGS_PER_BLOCK = 4_000_000
# Soft limit on the block count, exceeded only to bound the block size.
FEW_BLOCKS = 4
MAX_RATINGS_PER_RANDOM_STREAM = 25_000_000
# Checkpoint and clean up shuffle files after this many iterations or bytes, whichever comes first.
# Concurrent fits share the byte budget.
MAX_ITERATIONS_WITHOUT_CHECKPOINT = 10
MAX_UNSAVED_BYTES = 128 * 2**20
# Number of window partitions used to assign interleaved 32-bit surrogate user ids in parallel.
SLOT_LANES = 1021


@dataclass(frozen=True, order=True)
class AlsConfig:
    """ALS hyperparameters: number of latent factors, per-rating regularisation and number of iterations."""

    rank: int = 10
    reg: float = 0.1
    max_iter: int = 10


# Configurations compared in a study. User segmentation uses the first.
BASE_CONFIG_NAME = "ALS_1"
STUDY_CONFIGS = {
    "ALS_1": AlsConfig(rank=10, reg=0.1, max_iter=10),
    "ALS_2": AlsConfig(rank=50, reg=0.1, max_iter=50),
    "ALS_3": AlsConfig(rank=75, reg=0.05, max_iter=50),
}
BASE_CONFIG = STUDY_CONFIGS[BASE_CONFIG_NAME]


def block_count(n_ratings: int) -> int:
    """Return the default number of user and movie blocks. Each block is solved by one task.

    Factor vectors are replicated to every block whose ratings reference them, so the count is kept low
    while ensuring that each block fits in a task's memory.
    """
    return max(
        min(_sqrt_block_count(n_ratings), FEW_BLOCKS),
        math.ceil(n_ratings / MAX_RATINGS_PER_BLOCK),
    )


class TrainingSet:
    """Valid ratings, partitioned into blocks once and reused across fits.

    Partitioning depends only on the data and block counts, not on row order or cluster size, so results
    are reproducible for a given seed. Use more blocks to increase parallelism on a large cluster.
    """

    def __init__(
        self,
        ratings: DataFrame,
        user_blocks: int | None = None,
        movie_blocks: int | None = None,
    ):
        valid_ratings = ratings.where(is_valid_rating()).select(
            "user_id", "item_id", "rating"
        )
        self.spark = valid_ratings.sparkSession
        self.id_types = dict(valid_ratings.dtypes[:2])
        stats = valid_ratings.agg(
            count("*"), avg("rating"), *map(approx_count_distinct, self.id_types)
        )
        self.n_ratings, self.mean_rating, n_users, n_movies = stats.first()
        self.user_blocks = user_blocks or block_count(self.n_ratings)
        self.movie_blocks = movie_blocks or block_count(self.n_ratings)
        n_replicas = n_users * group_count(self.movie_blocks) + n_movies * group_count(
            self.user_blocks
        )
        self._n_vectors, self._vectors_sent = n_users + n_movies, min(
            n_replicas, 2 * self.n_ratings
        )
        n_streams = max(
            _sqrt_block_count(self.n_ratings),
            math.ceil(self.n_ratings / MAX_RATINGS_PER_RANDOM_STREAM),
        )
        self._start = _RandomInitializer(valid_ratings, user_blocks or n_streams)
        self.blocks = self.lay_out(valid_ratings, "float")

    def lay_out(self, ratings: DataFrame, rating_type: str = "double") -> RatingBlocks:
        """Partition the valid ``ratings`` like this training set, so that any of its fits can score them."""
        columns = [
            col(name).cast(dtype)
            for name, dtype in {**self.id_types, "rating": rating_type}.items()
        ]
        return RatingBlocks(
            ratings.where(is_valid_rating()).select(columns),
            self.user_blocks,
            self.movie_blocks,
        )

    def fits_at_once(self) -> int:
        """Return the number of concurrent fits that saturates all cores. More would only retain more shuffle files."""
        return math.ceil(
            1.5
            * self.spark.sparkContext.defaultParallelism
            / min(self.user_blocks, self.movie_blocks)
        )

    def fit(
        self, config: AlsConfig = BASE_CONFIG, seed: int = DEFAULT_SEED
    ) -> FactorModel:
        """Fit a model from randomly initialised factors."""
        return self.fit_together([config], seed)[config].model

    def fit_together(
        self, configs: Sequence[AlsConfig], seed: int = DEFAULT_SEED
    ) -> dict[AlsConfig, "Fit"]:
        """Fit configurations of the same rank in shared Spark jobs, with the same results as fitting each separately.

        Progress is checkpointed to shared storage at least every ten iterations.
        """
        (rank,) = {config.rank for config in configs}
        regs = sorted({config.reg for config in configs})
        max_iters = {config.max_iter for config in configs}
        if rank < 1 or regs[0] < 0 or min(max_iters) < 1:
            raise ValueError(
                "ALS needs a positive rank, at least one iteration and no negative regularisation."
            )
        if not self.n_ratings:
            return dict.fromkeys(
                configs, Fit(self, configs[0], self.spark.sparkContext.emptyRDD())
            )
        checkpointer = IterationCheckpointer()
        checkpoints = {}
        # The initial factors are shuffled twice: to join them to user ids, then to partition them by block.
        with large_shuffle_guard(2 * self.model_bytes(rank)):
            users = checkpointer.save(
                *self.blocks.user_vectors(self._start.draw(rank, seed), rank, len(regs))
            )
        interval = max(
            1,
            min(
                MAX_ITERATIONS_WITHOUT_CHECKPOINT,
                self.unsaved_iterations(rank) // len(regs),
            ),
        )
        for iteration in range(1, max(max_iters) + 1):
            movies, shuffled = solve_side(self.blocks.movies, users, regs)
            if iteration in max_iters:
                checkpoints[iteration] = checkpointer.save(movies, shuffled, keep=True)
            elif iteration % interval == 0:
                checkpointer.save(movies, shuffled)
            users, _ = solve_side(self.blocks.users, movies, regs)
        return {
            cfg: Fit(
                self, cfg, one_model(checkpoints[cfg.max_iter], regs.index(cfg.reg))
            )
            for cfg in configs
        }

    def unsaved_iterations(self, rank: int) -> int:
        """Estimate the iterations until one model's shuffle files fill its share of ``MAX_UNSAVED_BYTES``."""
        return MAX_UNSAVED_BYTES // max(
            1, 4 * rank * self._vectors_sent * self.fits_at_once()
        )

    def model_bytes(self, rank: int) -> int:
        """Estimate the size in bytes of one copy of all factor vectors."""
        return 4 * rank * self._n_vectors


class Fit:
    """A completed fit, stored as checkpointed movie factors. User factors are derived from them in one solve step."""

    def __init__(self, train: TrainingSet, config: AlsConfig, movies: RDD):
        self._train = train
        self._config = config
        self._movies = movies

    @cached_property
    def model(self) -> FactorModel:
        users, shuffled = self._users()
        factor_rdds = zip(
            (users, self._movies), self._train.id_types.items(), strict=True
        )
        tables = [
            checkpoint(vector_rows(self._train.spark, rdd, *id_field))
            for rdd, id_field in factor_rdds
        ]
        shuffled.cleanShuffleDependencies()
        return FactorModel(*tables, self._config.rank)

    @contextmanager
    def predictions(self, test: RatingBlocks) -> Iterator[DataFrame]:
        """Yield a DataFrame of each test ``rating``, ``prediction`` and ``support``, as in ``predict_with_support``.

        Each vector is shuffled once per group rather than once per rating. Shuffle files are cleaned up on exit.
        """
        scored, shuffled = test.score(
            self._train.spark, self._users()[0], self._movies, self._config.rank
        )
        try:
            yield scored
        finally:
            shuffled.cleanShuffleDependencies(blocking=True)

    def _users(self) -> tuple[RDD, RDD]:
        return solve_side(self._train.blocks.users, self._movies, [self._config.reg])


def fit_als(
    ratings: DataFrame, config: AlsConfig = BASE_CONFIG, seed: int = DEFAULT_SEED
) -> FactorModel:
    """Fit one model on the rows that have both ids and a finite rating."""
    return TrainingSet(ratings).fit(config, seed)


def _sqrt_block_count(n_ratings: int) -> int:
    return max(1, math.ceil(math.sqrt(n_ratings / RATINGS_PER_BLOCK_PAIR)))


class _RandomInitializer:
    """Generate initial user factors with MLlib's ALS. It requires 32-bit ids, so each user gets a surrogate id."""

    def __init__(self, rows: DataFrame, n_streams: int):
        self._n_streams = n_streams
        users = rows.groupBy("user_id").agg(count("*").alias("n_ratings"))
        bucket = pmod(xxhash64("user_id"), lit(SLOT_LANES))
        row_index = (
            row_number()
            .over(Window.partitionBy(bucket).orderBy("user_id"))
            .cast("bigint")
            - 1
        )
        self._users = checkpoint(
            users.withColumn("id", (row_index * SLOT_LANES + bucket).try_cast("int"))
        )
        if self._users.where(col("id").isNull()).count():
            raise ValueError(
                "MLlib's ALS takes about two billion distinct values of user_id at most."
            )

    def draw(self, rank: int, seed: int) -> DataFrame:
        """Sample initial factors. They depend only on surrogate ids, so one placeholder rating per user is enough."""
        placeholders = self._users.selectExpr("id AS user", "id AS item", "0 AS rating")
        als = ALS(
            rank=rank, maxIter=0, seed=seed, finalStorageLevel="NONE"
        ).setNumBlocks(self._n_streams)
        return self._users.join(als.fit(placeholders).userFactors, "id").drop("id")
