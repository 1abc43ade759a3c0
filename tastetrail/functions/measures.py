"""Percentage, label and aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null on division by zero."""
    return try_divide(
        (col(numerator) if isinstance(numerator, str) else numerator) * 100.0,
        denominator,
    )


def format_share_label(name_col: str, pct_col: str) -> Column:
    """Format a chart label such as ``x.edu - 3.12%``, using half-even rounding."""
    pct_text = bround(pct_col, 2).cast("decimal(5, 2)").cast("string")
    return concat(name_col, lit(" - "), pct_text, lit("%"))


def to_overflow_safe(column: str) -> Column:
    """Replace nulls with 0 and widen a bigint column to decimal so that its sum cannot overflow."""
    return coalesce(column, lit(0)).cast("decimal(38, 0)")


def total(column: str) -> Column:
    """Sum a column, treating nulls as 0. Return null on bigint overflow so that outliers cannot fail the job."""
    return F.sum(to_overflow_safe(column)).try_cast("bigint")


def arg_max(key_col: str, value_col: str) -> Column:
    """Return the non-null key with the largest value, breaking ties by smallest key."""
    candidate = struct((-col(value_col)).alias("order"), col(key_col).alias("key"))
    return F.min(when(col(key_col).isNotNull(), candidate))["key"]


def collect_ordered_list(column: str, position_col: str = "pos") -> Column:
    """Collect a group's values into an array ordered by position. Intended for small groups such as top-k results."""
    return sort_array(collect_list(struct(position_col, column)))[column]


def rmse(error: Column) -> Column:
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    return avg(F.abs(error))


def error_metrics(error: Column) -> list[Column]:
    """Return single-pass aggregates for ``n_scored``, ``rmse``, ``mse`` and ``mae``, ignoring null errors."""
    return [
        count(error).alias("n_scored"),
        rmse(error).alias("rmse"),
        avg(error * error).alias("mse"),
        mae(error).alias("mae"),
    ]
