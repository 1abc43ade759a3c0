"""Salted joins for skewed keys.

Salting distributes each key's rows across the shuffle partitions. The other side of the join is replicated
only for the salt values that occur for that key, so rare keys add no overhead and no sampling is needed.
Join keys must be non-null; wrap nullable keys in a struct.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from tastetrail.session import get_shuffle_partitions


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key. ``salt_by`` names a column that varies within a key."""
    salted = _with_salt(df, salt_by)
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, keeping only the groups that satisfy ``having``."""
    salted = _with_salt(df, salt_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted.groupBy(key).agg(*agg_exprs, collect_set("_salt").alias("_salt"))
    filtered_groups = groups if having is None else groups.where(having)
    return salted.join(
        filtered_groups.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df.sparkSession)))
    )
