"""Tests that blocked ALS matches MLlib and cleans up its shuffle and checkpoint files."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from tastetrail.models import als
from tastetrail.models.als import AlsConfig, TrainingSet
from tests.usage import (
    sum_new_file_bytes,
    get_checkpoint_file_sizes,
    generate_random_ratings,
    get_shuffle_file_sizes,
)


def test_item_factors_match_mllib(spark):
    ratings = generate_random_ratings(spark, 9000, 900, 200).selectExpr(
        "if(ts < 3000, 0, user_id) user_id", "item_id", "rating"
    )
    bucket = f"pmod(xxhash64(user_id), {als.SLOT_LANES})"
    user_index = f"(dense_rank() OVER (PARTITION BY {bucket} ORDER BY user_id) - 1) * {als.SLOT_LANES} + {bucket} AS user"
    estimator = ALS(
        rank=8, regParam=0.05, maxIter=3, seed=5, itemCol="item_id"
    ).setNumBlocks(3)
    expected = dict(
        estimator.fit(ratings.selectExpr("*", user_index)).itemFactors.collect()
    )

    model = TrainingSet(ratings, user_blocks=3, movie_blocks=2).fit(
        AlsConfig(8, 0.05, 3), seed=5
    )
    movie_factors = dict(model.movies.drop("n_ratings").collect())
    assert movie_factors.keys() == expected.keys()
    assert all(
        np.allclose(movie_factors[movie], vector, atol=1e-6)
        for movie, vector in expected.items()
    )


def test_cleans_up_shuffle_and_checkpoint_files_from_earlier_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(als, "MAX_UNSAVED_BYTES", 1, raising=False)
    train = TrainingSet(generate_random_ratings(spark, 20_000, 2000, 2000))
    model_bytes = 4000 * 32 * 4
    shuffle_sizes_before = get_shuffle_file_sizes(spark)
    checkpoint_sizes_before = get_checkpoint_file_sizes(spark)
    model = train.fit(AlsConfig(rank=32, max_iter=9))
    assert (
        sum_new_file_bytes(shuffle_sizes_before, get_shuffle_file_sizes(spark))
        < model_bytes
    )
    assert (
        sum_new_file_bytes(checkpoint_sizes_before, get_checkpoint_file_sizes(spark))
        < 2.5 * model_bytes
    )
    assert model.users.groupBy().sum("n_ratings").first()[0] == 20_000
