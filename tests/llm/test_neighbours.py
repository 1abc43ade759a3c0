import math

import numpy as np

from tastetrail.llm import queries
from tastetrail.llm.forest import Forest, Searcher
from tastetrail.llm.neighbours import (
    ForestConfig,
    SearchConfig,
    build_index,
    exact_search,
    measure_recall,
    search,
)
from tastetrail.llm.tables import load_table
from tests.compare import assert_same_rows
from tests.llm.made_up import with_conflicting_columns


def brute_force_knn(vectors, k):
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        )


def test_recall_and_scores_on_stored_embeddings(spark, larger_dir):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(load_table(spark, larger_dir, "embeddings").collect())
        ]
    )
    result = queries.nearest_embeddings(spark, larger_dir).collect()
    ground_truth = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force_knn(vectors, 20)
    }
    assert len(result) == len(ground_truth)
    assert sum(
        (row.query_id, row.vec_id) in ground_truth for row in result
    ) >= 0.9 * len(ground_truth)
    assert all(
        math.isclose(
            row.score, vectors[row.query_id] @ vectors[row.vec_id], abs_tol=1e-12
        )
        for row in result
    )


def test_search_across_shards_and_blocks_with_skewed_norms_and_duplicate_vectors(table):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 16)) * rng.lognormal(0, 0.5, (3_000, 1))
    vectors[::3] = vectors[0] * 5
    df = table("embeddings", list(enumerate(vectors.tolist())))
    index = build_index(df, ForestConfig(trees=8, leaf_size=16, shard_size=1_000))
    query_df = df.where("vec_id % 20 = 0")
    config = SearchConfig(block_size=100, calibration_queries=40)
    exact_df = exact_search(index, query_df, 10, config)
    assert index.count() == 3
    assert_same_rows(exact_df, brute_force_knn(vectors, 10))
    assert measure_recall(search(index, query_df, 10, config), exact_df) >= 0.9


def test_search_scores_small_fraction_of_clustered_vectors():
    class CountingSearcher(Searcher):
        scored = 0

        def _rerank(self, rows, query):
            self.scored += len(rows)
            return super()._rerank(rows, query)

    rng = np.random.default_rng(1)
    vectors = np.tile(rng.normal(size=(400, 32)), (40, 1)) + rng.normal(
        0, 0.2, (16_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    searcher = CountingSearcher(
        Forest.build(ids, vectors, trees=16, leaf_size=32, seed=1), k=10
    )
    search_limit = searcher.calibrate(ids[:50], vectors[:50], recall=0.95)
    ground_truth = [set(searcher.scan(i, vectors[i])[0]) for i in range(50, 150)]
    searcher.scored = 0
    result = [
        set(searcher.search(i, vectors[i], search_limit)[0]) for i in range(50, 150)
    ]
    assert (
        sum(
            len(expected & actual)
            for expected, actual in zip(ground_truth, result, strict=True)
        )
        >= 900
    )
    assert searcher.scored < 0.05 * 100 * len(vectors)


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(table):
    valid = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
        (5, [1.0] * 3),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    df = with_conflicting_columns(
        table("embeddings", [*valid, (None, [9.0, 9.0]), *enumerate(invalid, 10)])
    )
    assert_same_rows(
        search(build_index(df), df.where("vec_id NOT IN (2, 3)"), k=20),
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0), (1, 4, 4, -1.0)]
        + [(4, 1, 1, -1.0), (4, 2, 2, -2.0), (4, 3, 3, -2.0)],
    )


def test_empty_index_or_queries_return_no_rows(table):
    empty_df = table("embeddings", [])
    single_row_df = table("embeddings", [(1, [1.0])])
    assert search(build_index(empty_df), single_row_df, k=3).collect() == []
    assert search(build_index(single_row_df), empty_df, k=3).collect() == []
