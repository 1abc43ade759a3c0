"""Small helpers for creating and transforming DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to keep Python workers out of the plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fill_missing_keys(
    df: DataFrame, keys_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Left join ``keys_df`` to ``df``. Unmatched keys get 0 in ``count_cols`` and null in the other columns."""
    return keys_df.join(df, keys_df.columns, "left").fillna(0, list(count_cols))


def compute_once(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, but block predicate pushdown so later filters do not recompute ``columns``.

    Spark pushes a filter below a projection by inlining the column's expression once per reference,
    which multiplies the cost of text parsing. Filters on a generator's output cannot be pushed below it.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(struct(*columns)))).select(df.columns)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where an expensive computed column is not null, without recomputing it."""
    return compute_once(df, column).where(col(column).isNotNull())
