"""Approximate nearest neighbour search by inner product, using random-projection forests.

Input rows have an integer ``vec_id`` and an ``embedding``. They are hash-partitioned into bounded-size shards.
The hash includes the id, so heavily duplicated embeddings do not cause skew. Each shard has its own forest.
Queries run in blocks against every shard, and the per-shard top results are merged.

Rows are ignored if the id is null, or if the vector is null, empty, all zeros, or contains a null or non-finite
value. Only vectors of the same dimension are compared. Indexed rows with duplicate ids remain separate
candidates; queries are deduplicated by id, keeping the lexicographically smallest vector.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from tastetrail.functions.vectors import to_matrix
from tastetrail.llm.forest import Forest, Searcher
from tastetrail.operators.joins import broadcast_if_small
from tastetrail.operators.ranking import top_k
from tastetrail.session import checkpoint, get_shuffle_partitions

TileSearch = Callable[
    [Searcher, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class ForestConfig:
    trees: int = 64
    leaf_size: int = 64
    shard_size: int = 16_384
    seed: int = 7

    def __post_init__(self):
        if min(self.trees, self.shard_size) < 1 or self.leaf_size < 2:
            raise ValueError(
                "A forest needs a tree, a row per shard, and room for two rows in a leaf."
            )


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. The search budget is calibrated per shard and query block to meet the target ``recall``.

    Calibration also runs a brute-force search for up to ``calibration_queries`` queries in each block.
    """

    recall: float = 0.95
    calibration_queries: int = 64
    block_size: int = 2_048


def build_index(vectors: DataFrame, config: ForestConfig = ForestConfig()) -> DataFrame:
    """Build an index that can be saved as a table, with one row per shard: vector ``length``, ``shard`` and ``forest``."""

    def build_shard_index(shard: pa.Table) -> pa.Table:
        forest = Forest.build(
            *_ids_and_matrix(shard), config.trees, config.leaf_size, config.seed
        )
        return pa.table(
            {
                "length": shard["length"][:1],
                "shard": shard["part"][:1],
                "forest": [forest.to_bytes()],
            }
        )

    shards = _assign_partitions(
        _filter_valid_vectors(vectors), config.shard_size
    ).groupBy("length", "part")
    return checkpoint(
        shards.applyInArrow(
            build_shard_index, "length int, shard bigint, forest binary"
        )
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Self-matches are excluded. Scores are exact double-precision inner products, and ties go to the smaller ``vec_id``.
    """

    def search_tile(
        searcher: Searcher, ids: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple]:
        calibration_slice = slice(config.calibration_queries)
        search_budget = searcher.calibrate(
            ids[calibration_slice], vectors[calibration_slice], config.recall
        )
        return (
            searcher.search(query_id, query, search_budget)
            for query_id, query in zip(ids, vectors, strict=True)
        )

    return _top_k_over_tiles(index, queries, k, config.block_size, search_tile)


def exact_search(
    index: DataFrame, queries: DataFrame, k: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the exact top ``k`` neighbours by brute force, with the same schema as ``search``."""
    return _top_k_over_tiles(
        index,
        queries,
        k,
        config.block_size,
        lambda searcher, *block: map(searcher.scan, *block),
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours found in ``approximate``, or 1.0 if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
    recall = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _top_k_over_tiles(
    index: DataFrame, queries: DataFrame, k: int, block_size: int, search_fn: TileSearch
) -> DataFrame:
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")

    def search_shard(shard_index: pa.Table, query_block: pa.Table) -> pa.Table:
        forest, (ids, vectors) = Forest.from_bytes(
            shard_index["forest"][0].as_py()
        ), _ids_and_matrix(query_block)
        indices, scores = zip(
            *search_fn(Searcher(forest, k), ids, vectors), strict=True
        )
        columns = [
            np.repeat(ids, list(map(len, indices))),
            forest.ids[np.concatenate(indices)],
            np.concatenate(scores),
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    query_blocks = _assign_partitions(checkpoint(unique_queries), block_size)
    block_keys = broadcast_if_small(query_blocks.select("length", "part").distinct())
    shard_keys = broadcast_if_small(index.select("length", "shard"))
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    tile_cols = ["length", "shard", "part"]
    n_partitions = get_shuffle_partitions(index.sparkSession)
    sides = index.join(block_keys, "length"), query_blocks.join(shard_keys, "length")
    index_groups, query_groups = (
        df.toDF(*df.columns).repartition(n_partitions, *tile_cols).groupBy(*tile_cols)
        for df in sides
    )
    candidates = index_groups.cogroup(query_groups).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    ranked = top_k(candidates, k, [desc("score"), "vec_id"], ["query_id"])
    return ranked.select("query_id", col("pos").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    non_null = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    ).dropna()
    return non_null.where(
        forall("embedding", is_finite) & exists("embedding", lambda value: value != 0)
    )


def _assign_partitions(vectors: DataFrame, partition_size: int) -> DataFrame:
    """Add ``length``, a row hash (``draw``) and a partition id (``part``) for groups of about ``partition_size``.

    Vectors of each length are partitioned separately.
    """
    hashed = vectors.withColumns(
        {"length": size("embedding"), "draw": xxhash64("vec_id", "embedding")}
    )
    partition_counts = checkpoint(
        hashed.groupBy("length").agg(ceil(count("*") / partition_size).alias("n_parts"))
    )
    return hashed.join(broadcast_if_small(partition_counts), "length").withColumn(
        "part", pmod("draw", "n_parts")
    )


def _ids_and_matrix(partition: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a partition's ids and embedding matrix in a deterministic pseudorandom order."""
    partition = partition.sort_by("draw")
    return partition["vec_id"].to_numpy(), to_matrix(partition["embedding"])
