"""Time-based train/test splits, so that a model is always tested on ratings newer than its training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from tastetrail.operators.frames import fill_missing_keys, create_local_df
from tastetrail.operators.order_stats import exact_percentiles
from tastetrail.operators.ranking import top_k
from tastetrail.operators.sketches import estimate_quantiles
from tastetrail.sources.catalog import RATING_COLUMNS

# Train percentages compared in a study, and the default for a single model.
TRAIN_PERCENTS = (50, 65, 80)
MAIN_TRAIN_PERCENT = 80
SPLIT_LABELS = ("train", "test")


@dataclass(frozen=True)
class TimeSplits:
    """Nested train/test splits, defined by an inclusive ``ts`` cutoff per train percentage.

    Rows with a null ``ts`` are always in the train set; a cutoff of None means it contains only those
    rows. Each set is selected by a simple predicate on ``ts``, which Spark pushes down to the scan.
    """

    cutoffs: Mapping[int, int | None]

    def __post_init__(self):
        if not self.cutoffs or not all(0 <= pct < 100 for pct in self.cutoffs):
            raise ValueError(
                f"Train percentages must lie from 0 to 99, not {self.percents}."
            )

    @classmethod
    def of(
        cls, ratings: DataFrame, percents: Sequence[int] = TRAIN_PERCENTS
    ) -> "TimeSplits":
        """Compute exact cutoffs: train rows have a percent rank by ``ts`` of at most the train percentage."""
        return cls(exact_percentiles(ratings, "ts", percents))

    @classmethod
    def estimate(
        cls, ratings: DataFrame, percents: Sequence[int] = TRAIN_PERCENTS
    ) -> "TimeSplits":
        """Estimate cutoffs in one pass from approximate quantiles of the non-null ``ts`` values."""
        timestamps = ratings.select("ts").dropna()
        cutoffs = estimate_quantiles(
            timestamps, [], "ts", [pct / 100 for pct in percents]
        ).first()["quantiles"]
        return cls(
            dict(zip(percents, cutoffs, strict=True))
            if cutoffs
            else dict.fromkeys(percents)
        )

    @property
    def percents(self) -> list[int]:
        return sorted(self.cutoffs)

    def is_train(self, pct: int) -> Column:
        ts, cutoff = col("ts"), self.cutoffs[pct]
        return ts.isNull() if cutoff is None else ts.isNull() | (ts <= cutoff)

    def train(self, ratings: DataFrame, pct: int) -> DataFrame:
        return ratings.where(self.is_train(pct))

    def test(self, ratings: DataFrame, pct: int) -> DataFrame:
        return ratings.where(~self.is_train(pct))

    def with_band(self, ratings: DataFrame) -> DataFrame:
        """Add ``band``: the smallest percentage whose train set includes the row, or 100 if none does.

        The band determines a row's train/test label in every split, so the splits can share computation.
        """
        bands = [when(self.is_train(pct), pct) for pct in self.percents]
        return ratings.withColumn("band", coalesce(*bands, lit(100)))

    def with_sides(self, banded_df: DataFrame) -> DataFrame:
        """Explode rows with a ``band`` into one row per split, adding ``train_pct`` and ``side``."""
        return banded_df.withColumn(
            "train_pct", explode(lit(self.percents))
        ).withColumn("side", split_label_for_band())

    def test_sets(self, ratings: DataFrame) -> DataFrame:
        """Return the test rows of all splits, each labelled with its ``train_pct``."""
        holdout_df = self.with_band(self.test(ratings, self.percents[0]))
        return self.with_sides(holdout_df).where(col("side") == "test")

    def keys(self, spark: SparkSession, **labels: Sequence[str]) -> DataFrame:
        """Return every combination of ``train_pct`` and labels, so reports can include empty groups."""
        keys_df = create_local_df(
            spark, [(pct,) for pct in self.percents], "train_pct int"
        )
        for name, values in labels.items():
            keys_df = keys_df.withColumn(name, explode(lit(list(values))))
        return keys_df


def split_label_for_band() -> Column:
    """Label a row as train or test by comparing its ``band`` with its ``train_pct``."""
    return when(col("band") <= col("train_pct"), "train").otherwise("test")


def train_test_split(
    ratings: DataFrame, pct: int = MAIN_TRAIN_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets for a single split."""
    splits = TimeSplits.of(ratings, [pct])
    return splits.train(ratings, pct), splits.test(ratings, pct)


def summarise_splits(banded_df: DataFrame, splits: TimeSplits) -> DataFrame:
    """Return the row, user and movie counts and the time range of every train and test set."""
    # Pre-aggregate to one row per band and ID to avoid exploding the full table for every split.
    id_stats = banded_df.groupingSets(
        [["band", "user_id"], ["band", "item_id"]], "band", "user_id", "item_id"
    ).agg(
        (count("*") * grouping("item_id")).alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    split_stats = (
        splits.with_sides(id_stats)
        .groupBy("train_pct", "side")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("item_id").alias("n_movies"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    return fill_missing_keys(
        split_stats,
        splits.keys(banded_df.sparkSession, side=SPLIT_LABELS),
        ["n_rows", "n_users", "n_movies"],
    )


def preview_splits(ratings: DataFrame, splits: TimeSplits, n: int = 5) -> DataFrame:
    """Return the ``n`` earliest rows of every train and test set, drawn from the ``n`` earliest per band."""
    order_by = ["ts", "user_id", "item_id", "rating"]
    earliest_per_band = top_k(splits.with_band(ratings), n, order_by, ["band"])
    preview_df = top_k(
        splits.with_sides(earliest_per_band), n, order_by, ["train_pct", "side"]
    )
    return preview_df.select("train_pct", "side", "pos", *RATING_COLUMNS)


def describe_cutoffs(ratings: DataFrame, splits: TimeSplits) -> DataFrame:
    """Return each split's cutoff with its exact train and test row counts."""
    split_structs = [
        struct(
            lit(pct).alias("train_pct"),
            count("ts").alias("n_timed"),
            lit(splits.cutoffs[pct]).cast("bigint").alias("cutoff_ts"),
            count_if(splits.is_train(pct)).alias("n_train"),
            count_if(~splits.is_train(pct)).alias("n_test"),
        )
        for pct in splits.percents
    ]
    return ratings.agg(array(*split_structs).alias("splits")).select(inline("splits"))
