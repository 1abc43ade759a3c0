"""Synthetic documents for the tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key size score kept lines words label node chunk band block ids serial training origin start stratum host "
    "path rule verdict position segments length part rank _salt copy digest document leader taken n_words"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, special characters, duplicate ids and rows."""
    multiline_text = "one line\ntwo lines\nthree lines\nfour lines"
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\n\x0b\x0c\r ", "en", "a"),
        (4, "Word", "en", "b"),
        (5, "word", None, "b"),
        (
            6,
            "ÉCOLE École\u00a0no\u2003break\x1cand\x85more 漢字 😀 it's 12½ <|endoftext|> \x00",
            "fr",
            "é",
        ),
        (7, multiline_text, "en", "a"),
        (7, multiline_text, "en", "a"),
        (7, "another text under the same id", "en", None),
        (8, multiline_text + "\r\n\nfive lines\n", "en", "B"),
        (None, generate_text(1, 80), "de", "c"),
        (None, None, None, None),
        (-9, "\n".join(generate_text(line, 12) for line in range(5_000)), "en", "c"),
        (2**62, "ab" * 10_000, "en", ""),
        (11, "la " * 3_000, "es", "c"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(name)
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
