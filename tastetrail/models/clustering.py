"""Euclidean k-means on user vectors: fitting centers, assigning users and evaluating clusters."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
)

from tastetrail.functions.vectors import to_matrix
from tastetrail.models.factors import DEFAULT_SEED, vector_length
from tastetrail.operators.frames import fill_missing_keys, create_local_df, union_all
from tastetrail.operators.ranking import top_k
from tastetrail.session import cached, checkpoint, run_concurrently

N_CLUSTERS = 20
CANDIDATE_CLUSTER_COUNTS = (5, 10, 20, 40)
MAX_ITERATIONS = 20
TOLERANCE = 1e-4
# Maximum number of centers per task. As in MLlib, fitting and refining need all centers in every task.
MAX_CENTERS = 100_000
MAX_USERS_PER_PARTITION = 500_000


@dataclass(frozen=True)
class Centers:
    """Cluster ids in ascending order, and their centers as the rows of a matrix."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def from_frame(cls, centers: DataFrame) -> "Centers":
        """Collect ``cluster_id`` and ``center`` to the driver."""
        rows = (
            centers.select("cluster_id", "center")
            .orderBy("cluster_id")
            .take(MAX_CENTERS + 1)
        )
        if len(rows) > MAX_CENTERS:
            raise ValueError(
                f"A task holds {MAX_CENTERS} centers at most. Use assign_to_nearest for more."
            )
        return cls(
            np.array([row.cluster_id for row in rows], dtype=np.int64),
            np.array([row.center for row in rows]),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = zip(self.ids.tolist(), self.vectors.tolist(), strict=True)
        return create_local_df(spark, rows, "cluster_id bigint, center array<double>")

    def assign(self, users: DataFrame) -> DataFrame:
        """Add the nearest center's ``cluster_id`` and ``sq_distance``, breaking ties by lowest id.

        NumPy does this about ten times as fast as Spark's interpreted array functions.
        """

        @arrow_udf("cluster_id bigint, sq_distance double")
        def find_nearest(features: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                self.nearest(to_matrix(features)), ["cluster_id", "sq_distance"]
            )

        assignable = users if len(self.ids) else users.where(lit(False))
        return assignable.withColumn("_nearest", find_nearest("features")).select(
            *users.columns, "_nearest.*"
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest center's id and squared distance for each row of ``points``."""
        nearest_ids = np.zeros(len(points), dtype=np.int64)
        min_distances = np.full(len(points), np.inf)
        for cluster_id, distances in zip(
            self.ids, _sq_distances(points, self.vectors), strict=True
        ):
            nearest_ids[distances < min_distances] = cluster_id
            min_distances = np.minimum(min_distances, distances)
        return nearest_ids, min_distances


def assign_to_nearest(
    users: DataFrame, centers: DataFrame, centers_per_task: int = MAX_CENTERS
) -> DataFrame:
    """Assign users like ``Centers.assign``, but for any number of centers. ``user_id`` must be unique.

    If the centers do not fit in one task, they are hash-partitioned into tiles. Each tile is compared with
    every user block and the nearest candidate is kept. The result is the same either way.
    """
    n_tiles = math.ceil(centers.count() / centers_per_task)
    if n_tiles <= 1:
        return Centers.from_frame(centers).assign(users)

    def find_nearest_in_tile(block: pa.Table, tile: pa.Table) -> pa.Table:
        if not len(block) or not len(tile):
            return pa.table({})
        tile = tile.sort_by("cluster_id")
        tile_centers = Centers(tile["cluster_id"].to_numpy(), to_matrix(tile["center"]))
        assignments = tile_centers.nearest(to_matrix(block["features"]))
        return pa.table(
            [block["user_id"], *assignments], ["user_id", "cluster_id", "sq_distance"]
        )

    def partition_and_replicate(
        df: DataFrame, key: str, partition_col: str, replica_col: str
    ) -> GroupedData:
        df = df.withColumn(partition_col, pmod(F.hash(key), lit(counts[partition_col])))
        return df.withColumn(
            replica_col, explode(sequence(lit(0), lit(counts[replica_col] - 1)))
        ).groupBy(*counts)

    counts = {"block": max(1, _partition_count(users.count())), "tile": n_tiles}
    blocks = partition_and_replicate(
        users.select("user_id", "features"), "user_id", "block", "tile"
    )
    tiles = partition_and_replicate(
        centers.select("cluster_id", "center"), "cluster_id", "tile", "block"
    )
    candidates = blocks.cogroup(tiles).applyInArrow(
        find_nearest_in_tile, "user_id bigint, cluster_id bigint, sq_distance double"
    )
    nearest = candidates.groupBy("user_id").agg(
        F.min(struct("sq_distance", "cluster_id")).alias("_nearest")
    )
    return users.join(nearest, "user_id").select(
        *users.columns, "_nearest.cluster_id", "_nearest.sq_distance"
    )


def fit_centers(
    users: DataFrame, k: int = N_CLUSTERS, seed: int = DEFAULT_SEED
) -> Centers:
    """Fit up to ``k`` centers, numbered from 0, using MLlib's parallel k-means++ initialisation."""
    n_users = users.count()
    if not n_users:
        return Centers(np.empty(0, dtype=np.int64), np.empty((0, 0)))
    # Initialisation samples by partition and row position, so partition and sort by id to make it deterministic.
    partitioned = users.repartition(
        _partition_count(n_users), "user_id"
    ).sortWithinPartitions("user_id")
    points = checkpoint(
        partitioned.select(array_to_vector("features").alias("features"))
    )
    # MLlib's block solver fails when there are fewer distinct vectors than clusters.
    model = KMeans(
        k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    ).fit(points)
    vectors = np.array(model.clusterCenters())
    return Centers(np.arange(len(vectors), dtype=np.int64), vectors)


def refine_centers(
    users: DataFrame,
    centers: Centers,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> tuple[Centers, int]:
    """Run Lloyd's algorithm from the given centers, and return the updated centers and iteration count.

    Ids are preserved, and empty clusters keep their centers. MLlib's estimator does not accept initial centers.
    """
    iterations, max_shift = 0, math.inf
    with cached(users.select("features")) as vectors:
        while iterations < max_iterations and max_shift > tolerance:
            clusters = _ClusterMoments.of(
                centers.assign(vectors), centers.vectors.shape[-1]
            )
            new_centers = centers.vectors.copy()
            if len(clusters.ids):
                new_centers[np.searchsorted(centers.ids, clusters.ids)] = clusters.means
            max_shift = np.linalg.norm(new_centers - centers.vectors, axis=-1).max(
                initial=0.0
            )
            centers, iterations = Centers(centers.ids, new_centers), iterations + 1
    return centers, iterations


def cluster_costs(users: DataFrame, centers: DataFrame) -> DataFrame:
    """Return each center with its ``n_users`` and ``cost`` (sum of squared distances), for any number of centers."""
    costs = assign_to_nearest(users, centers).groupBy("cluster_id")
    costs = costs.agg(count("*").alias("n_users"), F.sum("sq_distance").alias("cost"))
    return (
        centers.select("cluster_id", "center")
        .join(costs, "cluster_id", "left")
        .fillna(0, ["n_users", "cost"])
    )


def cluster_silhouettes(assignments: DataFrame) -> DataFrame:
    """Return each non-empty cluster's user count, cost and mean silhouette under squared Euclidean distance.

    The mean squared distance to a cluster's users is the squared distance to their mean plus their
    variance. This gives exact scores in two passes without computing pairwise distances.
    """
    assignments = checkpoint(
        assignments.select("cluster_id", "features", "sq_distance")
    )
    clusters = _ClusterMoments.of(assignments, vector_length(assignments))

    @arrow_udf("double")
    def compute_silhouette(features: pa.Array, cluster_id: pa.Array) -> pa.Array:
        return pa.array(
            clusters.silhouettes(to_matrix(features), cluster_id.to_numpy())
        )

    score = (
        compute_silhouette("features", "cluster_id")
        if len(clusters.ids) > 1
        else lit(None).cast("double")
    )
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("n_users"),
        F.sum("sq_distance").alias("cost"),
        avg(score).alias("silhouette"),
    )


def compare_cluster_counts(
    users: DataFrame,
    k_values: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means for each ``k`` and report its cost and silhouette. ``is_best`` flags the highest silhouette."""
    global_moments = _ClusterMoments.of(
        users.withColumn("cluster_id", lit(0)), vector_length(users)
    )
    total_cost = float(global_moments.sizes @ global_moments.variances)

    def evaluate_k(k: int) -> DataFrame:
        clusters = cluster_silhouettes(fit_centers(users, k, seed).assign(users))
        return clusters.groupBy(lit(k).alias("k")).agg(
            F.sum("n_users").alias("n_users"),
            lit(total_cost).alias("total_cost"),
            F.sum("cost").alias("cost"),
            F.max("n_users").alias("largest_size"),
            (F.sum(col("silhouette") * col("n_users")) / F.sum("n_users")).alias(
                "silhouette"
            ),
        )

    spark = users.sparkSession
    metrics = union_all(run_concurrently(spark, evaluate_k, k_values).values())
    fill_cols = ["n_users", "total_cost", "cost", "largest_size"]
    metrics = fill_missing_keys(
        metrics, create_local_df(spark, [(k,) for k in k_values], "k int"), fill_cols
    )
    ranked = top_k(metrics, len(k_values), [desc_nulls_last("silhouette"), "k"])
    return ranked.select(*metrics.columns, (col("pos") == 1).alias("is_best"))


@dataclass(frozen=True)
class _ClusterMoments:
    """Size, mean and variance (mean squared distance to the mean) of each non-empty cluster, ordered by id."""

    ids: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, assignments: DataFrame, n_dims: int) -> "_ClusterMoments":
        mean = expr(f"array({', '.join(f'avg(features[{i}])' for i in range(n_dims))})")
        variance = expr(
            " + ".join(f"var_pop(features[{i}])" for i in range(n_dims)) or "0"
        )
        rows = sorted(
            assignments.groupBy("cluster_id").agg(count("*"), mean, variance).collect()
        )
        return cls(*(np.array([row[i] for row in rows]) for i in range(4)))

    def silhouettes(self, vectors: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
        cluster_indices = np.searchsorted(self.ids, cluster_ids)
        intra_dist = np.zeros(len(vectors))
        inter_dist = np.full(len(vectors), np.inf)
        for index, distances in enumerate(_sq_distances(vectors, self.means)):
            mean_distances = distances + self.variances[index]
            intra_dist = np.where(cluster_indices == index, mean_distances, intra_dist)
            inter_dist = np.where(
                cluster_indices == index,
                inter_dist,
                np.minimum(inter_dist, mean_distances),
            )
        # Exclude each user's zero self-distance from the intra-cluster mean.
        n_peers = self.sizes[cluster_indices] - 1
        intra_dist *= (n_peers + 1) / np.maximum(n_peers, 1)
        scale = np.maximum(intra_dist, inter_dist)
        return np.divide(
            inter_dist - intra_dist,
            scale,
            out=np.zeros(len(vectors)),
            where=(n_peers > 0) & (scale > 0),
        )


def _sq_distances(vectors: np.ndarray, centers: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the vectors' squared distances to each center. Subtracting coordinates directly preserves exact ties."""
    transposed = np.ascontiguousarray(vectors.T)
    return (np.square(transposed - center[:, None]).sum(axis=0) for center in centers)


def _partition_count(n_users: int) -> int:
    """Return a partition count that parallelises medium-sized tables and bounds partition size for large ones."""
    return math.ceil(max(math.sqrt(n_users) / 100, n_users / MAX_USERS_PER_PARTITION))
