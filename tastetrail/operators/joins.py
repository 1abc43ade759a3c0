"""Joins between large, skewed tables and lookup tables of any size."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from tastetrail.functions.text import last_bytes
from tastetrail.session import get_shuffle_partitions

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000
SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class Lookup:
    """Strategy for joining a possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, and hot keys
    are salted across partitions, with their lookup rows replicated for each salt. An iterative fit can
    choose the strategy once and reuse it for tables of the same size.
    """

    key: str
    broadcast: bool
    hot_keys: Sequence = ()

    @classmethod
    def measure(
        cls, df: DataFrame, lookup_df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
    ) -> "Lookup":
        """Choose a broadcast join if ``lookup_df`` fits; otherwise detect keys with about ``hot_rows`` rows or more."""
        return (
            cls(key, True)
            if fits_broadcast(lookup_df)
            else cls(key, False, _detect_hot_keys(df, key, hot_rows))
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.broadcast:
            return df.join(F.broadcast(lookup_df), self.key, how)
        if not self.hot_keys:
            return df.join(lookup_df, self.key, how)
        is_hot = col(self.key).isin(*self.hot_keys) | col(self.key).isNull()
        n_salts = when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
        # Salting by source partition also spreads duplicate rows, which hashing their values would not.
        salted = df.withColumn("_salt", pmod(spark_partition_id(), n_salts))
        replicated = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(replicated, [self.key, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Choose a join strategy and apply it in one step."""
    return lookup_join_all(df, {key: lookup_df}, how)


def lookup_join_all(
    df: DataFrame, lookup_dfs: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join one lookup table per join key, in order. Hot keys are detected on ``df``, so sampling runs no join."""
    joined = df
    for key, lookup_df in lookup_dfs.items():
        joined = Lookup.measure(df, lookup_df, key).join(joined, lookup_df, how)
    return joined


def join_on_suffix(
    df: DataFrame, text: Column, rules: DataFrame, suffix: Column
) -> DataFrame:
    """Join each row to every rule whose literal ``suffix`` matches the end of the row's ``text``.

    Each row is exploded into one candidate suffix per distinct suffix length. This turns the match into
    an equi-join whose cost does not grow with the number of rules.
    """
    key = "_ending"
    rules = rules.withColumn(key, suffix)
    size_bytes, lengths = rules.agg(
        _total_bytes(rules), collect_set(octet_length(key))
    ).first()
    suffixes = array(
        *[last_bytes(col("_text"), length) for length in sorted(lengths)]
    ).cast("array<string>")
    exploded = df.withColumn("_text", text).select(
        *df.columns, explode(suffixes).alias(key)
    )
    is_small = size_bytes <= _get_broadcast_threshold(df.sparkSession)
    return (
        Lookup(
            key,
            is_small,
            () if is_small else _detect_hot_keys(exploded, key, HOT_KEY_ROWS),
        )
        .join(exploded, rules)
        .drop(key)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a flat table against the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's own estimate for an aggregate or a checkpoint is far too high. It would find out only
    after shuffling the large side of the join.
    """
    threshold = _get_broadcast_threshold(df.sparkSession)
    return threshold >= 0 and df.agg(_total_bytes(df)).first()[0] <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def _detect_hot_keys(df: DataFrame, key: str, hot_rows: int) -> list:
    """Detect the most frequent keys from a sample. A missed key causes skew but does not affect correctness."""
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / hot_rows)
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_key_counts = sample_counts.where(col("count") >= hot_rows * fraction).orderBy(
        desc("count"), key
    )
    return [row[key] for row in hot_key_counts.take(MAX_HOT_KEYS)]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _total_bytes(df: DataFrame) -> Column:
    return coalesce(F.sum(sum(_field_bytes(field) for field in df.schema)), lit(0))


def _field_bytes(field: StructField) -> Column:
    """Estimate a field's size in Spark's row format: one 8-byte word plus any variable-length data."""
    if isinstance(field.dataType, StringType | BinaryType):
        return coalesce(octet_length(field.name) + 16, lit(8))
    if isinstance(field.dataType, ArrayType):
        return coalesce(array_size(field.name) * 8 + 24, lit(8))
    return lit(8)
