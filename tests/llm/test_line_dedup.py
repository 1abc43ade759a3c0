import random

import pytest

from tastetrail.llm import queries
from tastetrail.llm.line_dedup import dedup_lines, drop_repeated_lines
from tastetrail.llm.tables import load_table
from tests.compare import assert_same_rows
from tests.llm.brute_force import deduplicate_lines
from tests.llm.made_up import make_edge_case_documents, with_conflicting_columns


def test_merges_overlapping_duplicates_into_spans_and_keeps_first_occurrence(table):
    docs = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\n\n b\r\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb\nz"),
        (4, "q\nq\nq\nq"),
    ]
    assert_same_rows(
        dedup_lines(table("documents", docs)),
        [
            (1, "a\nb\nc\nd", 4, 0, []),
            (2, "x\ny", 10, 8, [(1, 5), (7, 9)]),
            (3, "a\nb\nz", 3, 0, []),
            (4, "q", 4, 3, [(1, 3)]),
        ],
    )


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force_on_random_lines(table, window):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices([*"abcdefgh", "", " a "], k=rng.randrange(15)))
        for _ in range(150)
    ]
    result = dedup_lines(table("documents", list(enumerate(texts))), window)
    assert_same_rows(
        result.select("doc_id", "text"), enumerate(deduplicate_lines(texts, window))
    )


def test_matches_brute_force_on_corpus(spark, typical_dir):
    ids, texts = zip(
        *sorted(
            load_table(spark, typical_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    result = queries.deduplicated_lines(spark, typical_dir).select("doc_id", "text")
    assert_same_rows(result, zip(ids, deduplicate_lines(texts), strict=True))


def test_edge_case_rows_preserve_schema_and_only_fully_duplicated_docs_are_dropped(
    table,
):
    long_text = next(
        text for doc_id, text, *_ in make_edge_case_documents() if doc_id == -9
    )
    docs = with_conflicting_columns(
        table("documents", [*make_edge_case_documents(), (99, long_text)])
    )
    expected = [
        (8, "\nfive lines\n", *row[2:]) if row[0] == 8 else row
        for row in make_edge_case_documents()
    ]
    result = drop_repeated_lines(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result, with_conflicting_columns(table("documents", expected)))


def test_empty_input_returns_no_rows(table):
    assert dedup_lines(table("documents", [])).collect() == []
