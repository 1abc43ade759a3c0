"""Column expressions shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from tastetrail.operators.frames import compute_once

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col(col_name), lit("")))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(NON_WHITESPACE_PATTERN + "+"), 0)


def first_words(text: Column, count: Column) -> Column:
    """Truncate text after its first ``count`` words."""
    return array_join(
        F.slice(
            split(text, f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"),
            1,
            count.cast("int"),
        ),
        "",
    )


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is null or not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and text hash, to distinguish documents with null or duplicate IDs."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    Spark may otherwise inline an array expression into a lambda that indexes it, recomputing the
    array for each element.
    """
    return compute_once(df.withColumns(columns), *columns)
