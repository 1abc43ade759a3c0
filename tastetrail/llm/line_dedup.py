"""Deduplicate sequences of lines across a corpus.

Each sliding window of ``window`` lines is hashed. The first occurrence of a window is kept, and lines
covered by later occurrences are removed, even within the same document. Lines are split on line feeds
and compared with surrounding whitespace trimmed. Blank lines are excluded from windows and are removed
only when they fall inside a removed span.

Occurrences are ordered by ``doc_id`` (nulls first), then text hash, then line number. Rows with the
same ID and text are treated as one document and all get the same result. Null texts and texts shorter
than one window are left unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tastetrail.llm.columns import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_CHARS,
    document_key,
    index_range,
    text_or_empty,
    with_computed,
)

WINDOW_LINES = 3


def dedup_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines``, ``n_removed`` and ``removed_spans`` per row.

    Each span's ``first_line`` and ``last_line`` are zero-based indices into the original text's lines.
    """
    return _compute_line_dedup(docs, window).select(
        "key.doc_id", "text", "n_lines", "n_removed", "removed_spans"
    )


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Return the documents with deduplicated text, dropping any that become blank as a result."""
    deduped = _compute_line_dedup(docs, window).where(
        (col("n_removed") == 0) | col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    return deduped.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _compute_line_dedup(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window holds at least one line.")
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("key"))
    # Join first occurrences by document key and derive the duplicates from them. This avoids a skewed join
    # on window hashes: even a window that makes up a third of the corpus is aggregated to one row per task.
    df = _with_lines(
        keyed_docs.join(_find_first_occurrences(keyed_docs, window), "key", "left")
    )
    lines = col("lines")
    non_blank_indices = col("filled")
    duplicates = array_except(
        index_range(size(non_blank_indices) - window + 1), coalesce("firsts", array())
    )
    df = with_computed(df, repeats=duplicates)
    df = with_computed(
        df, removed_spans=_merge_spans(col("repeats"), non_blank_indices, window)
    )
    removed_indices = flatten(
        transform(
            "removed_spans", lambda span: sequence(span.first_line, span.last_line)
        )
    )
    retained_lines = transform(
        array_except(index_range(size(lines)), removed_indices), lambda i: lines[i]
    )
    return with_computed(
        df,
        text=when(size("repeats") > 0, array_join(retained_lines, "\n")).otherwise(
            col("row.text")
        ),
        n_lines=when(col("row.text") != "", size(lines)).otherwise(0).cast("bigint"),
        n_removed=size(removed_indices).cast("bigint"),
    )


def _with_lines(df: DataFrame) -> DataFrame:
    """Add the columns ``lines`` and ``filled`` (the indices of non-blank lines)."""
    lines = col("lines")
    df = with_computed(df, lines=split(text_or_empty("row.text"), "\n"))
    return with_computed(
        df,
        filled=F.filter(
            index_range(size(lines)), lambda i: lines[i].rlike(NON_WHITESPACE_PATTERN)
        ),
    )


def _find_first_occurrences(keyed_docs: DataFrame, window: int) -> DataFrame:
    """Return ``firsts``, the indices of windows that are first occurrences in the corpus, per document ``key``."""
    trimmed = transform(
        "filled", lambda i: btrim(col("lines")[i], lit(WHITESPACE_CHARS))
    )
    df = with_computed(_with_lines(keyed_docs), trimmed=trimmed)

    def hash_window(start: Column) -> Column:
        return struct(
            *[
                xxhash64(lit(seed), F.slice("trimmed", start + 1, window))
                for seed in (1, 2)
            ]
        )

    digests = transform(index_range(size("trimmed") - window + 1), hash_window)
    windows = df.select("key", posexplode(digests).alias("number", "digest"))
    first_seen = windows.groupBy("digest.col1", "digest.col2").agg(
        F.min(struct("key", "number")).alias("first")
    )
    return (
        first_seen.select("first.*")
        .groupBy("key")
        .agg(collect_list("number").alias("firsts"))
    )


def _merge_spans(window_starts: Column, line_indices: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into line spans. ``window_starts`` must be in ascending order."""

    def has_gap(offset: int):
        return lambda start, i: coalesce(
            F.abs(get(window_starts, i + offset) - start) > window, lit(True)
        )

    return zip_with(
        F.filter(window_starts, has_gap(-1)),
        F.filter(window_starts, has_gap(1)),
        lambda first, last: struct(
            line_indices[first].alias("first_line"),
            line_indices[last + window - 1].alias("last_line"),
        ),
    )
