"""Publish train/test splits for downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tastetrail.ratings.splits import (
    SPLIT_LABELS,
    TRAIN_PERCENTS,
    TimeSplits,
    summarise_splits,
)
from tastetrail.sources.catalog import RATING_COLUMNS
from tastetrail.sources.tables import publish, read_published


def write_splits(
    ratings: DataFrame, output: str, percents: Sequence[int] = TRAIN_PERCENTS
) -> DataFrame:
    """Publish all train/test splits and return a summary of the written data.

    Each row is written once, to a partition such as ``side_50=test/side_65=train``. The splits are
    nested, so n splits need only n + 1 partitions.
    """
    splits = TimeSplits.of(ratings, percents)
    partition_cols = {
        _side_column(pct): when(splits.is_train(pct), "train").otherwise("test")
        for pct in splits.percents
    }
    published_df = publish(
        ratings.select(RATING_COLUMNS).withColumns(partition_cols),
        output,
        list(partition_cols),
    )
    return summarise_splits(splits.with_band(published_df), splits)


def read_split(
    spark: SparkSession, path: str, train_pct: int, split_label: str
) -> DataFrame:
    """Read one train or test set, using partition pruning to skip other files."""
    published_df = read_published(spark, path)
    if (
        split_label not in SPLIT_LABELS
        or _side_column(train_pct) not in published_df.columns
    ):
        raise ValueError(f"{path} holds no {split_label!r} set for {train_pct}%.")
    return published_df.where(col(_side_column(train_pct)) == split_label).select(
        RATING_COLUMNS
    )


def _side_column(train_pct: int) -> str:
    return f"side_{train_pct}"
