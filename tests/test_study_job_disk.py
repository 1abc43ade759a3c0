"""Test the ratings job's shuffle and checkpoint disk usage."""

from itertools import pairwise

from tastetrail import session
from tastetrail.models.als import AlsConfig, TrainingSet
from tests.usage import (
    sum_new_file_bytes,
    get_checkpoint_file_sizes,
    generate_random_ratings,
    collect_stage_metrics,
)


def test_vectors_are_shuffled_once_per_block_group(spark):
    training_set = TrainingSet(
        generate_random_ratings(spark, 40_000, 1000, 100), user_blocks=4, movie_blocks=4
    )
    stages = collect_stage_metrics(
        spark, lambda: training_set.fit(AlsConfig(rank=100, max_iter=2))
    )
    assert max(stage.shuffleWriteBytes() for stage in stages) < 1.5 * 1000 * 100 * 4


def test_user_and_movie_checkpoints_total_under_six_bytes_per_rating(spark):
    sizes_before = get_checkpoint_file_sizes(spark)
    training_set = TrainingSet(generate_random_ratings(spark, 100_000, 1000, 500))
    assert (
        sum_new_file_bytes(sizes_before, get_checkpoint_file_sizes(spark))
        < 6 * training_set.n_ratings
    )


def test_large_rating_shuffles_run_sequentially(spark, monkeypatch):
    monkeypatch.setattr(session, "LARGE_STEP_BYTES", 1, raising=False)
    stages = collect_stage_metrics(
        spark, lambda: TrainingSet(generate_random_ratings(spark, 200_000, 1000, 500))
    )
    write_starts = sorted(
        stage.submissionTime().get().getTime()
        for stage in stages
        if stage.shuffleWriteRecords() == 200_000
    )
    read_ends = sorted(
        stage.completionTime().get().getTime()
        for stage in stages
        if stage.shuffleReadRecords() == 200_000
    )
    timestamps = [
        ts for interval in zip(write_starts, read_ends, strict=True) for ts in interval
    ]
    assert len(timestamps) == 4
    assert all(earlier <= later for earlier, later in pairwise(timestamps))
