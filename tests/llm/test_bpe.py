from hashlib import sha256
from itertools import batched

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tastetrail.llm import bpe, queries
from tastetrail.llm.tables import load_table
from tastetrail.llm.word_blocks import WordBlocks, unpack_words
from tastetrail.llm.words import lower_case_words
from tastetrail.operators.frames import create_local_df
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def standard(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("block_bytes", [1, bpe.BLOCK_BYTES])
def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, table, vocabulary, standard, block_bytes
):
    docs = with_conflicting_columns(table("documents", make_edge_case_documents()))
    encoded = bpe.encode(docs, vocabulary, block_bytes)
    result = encoded.withColumn("decoded", bpe.decode(spark, col("ids"), vocabulary))
    texts = [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_documents()]
    expected = [
        (doc_id, standard.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert_same_rows(result, expected)
    assert_same_rows(bpe.round_trip(docs, vocabulary, block_bytes), expected)


def test_corpus_token_digests_match_tiktoken(spark, typical_dir, standard):
    def compute_digests(text):
        ids = standard.encode_ordinary(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc.doc_id, *compute_digests(doc.text))
        for doc in load_table(spark, typical_dir, "documents").collect()
    ]
    assert_same_rows(queries.token_digests(spark, typical_dir), expected)


def test_code_point_splitting_matches_tiktoken(table):
    # In this synthetic vocabulary, two characters form one token if and only if they are pre-tokenized as one word.
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    pairs = [prefix + character for prefix in "a!" for character in characters]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*map(bytes, zip(range(256))), *map(str.encode, pairs)]
        )
    }
    texts = ["\n".join(batch) for batch in batched(pairs, 50_000)]
    reference = tiktoken.Encoding(
        "pairs", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = dict(
        bpe.encode(
            table("documents", list(enumerate(texts))), bpe.Vocabulary(ranks)
        ).collect()
    )
    assert all(
        encoded[i] == reference.encode_ordinary(text) for i, text in enumerate(texts)
    )


@given(st.text(min_size=1) | st.text("ab e", min_size=1, max_size=200))
def test_merging_matches_tiktoken(vocabulary, standard, word):
    assert bpe.merge_bytes(
        word.encode(), vocabulary.ranks
    ) == standard._encode_single_piece(word)


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    id_arrays = [
        [token_id, token_id],
        [],
        None,
        [token_id, None],
        [-1],
        [10**9],
        [token_id],
    ]
    df = create_local_df(
        spark, enumerate(id_arrays), "at int, ids array<int>"
    ).coalesce(1)
    decoded = df.select("at", bpe.decode(spark, col("ids"), vocabulary))
    assert_same_rows(decoded, enumerate([b"aa", b"", None, None, None, None, b"a"]))


def test_empty_input_returns_no_rows(table, vocabulary):
    assert bpe.encode(table("documents", []), vocabulary).collect() == []
    assert bpe.round_trip(table("documents", []), vocabulary).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_words_are_deduplicated_per_block_and_bucketed_consistently(table):
    docs = table(
        "documents", [(i, generate_text(i, 200, vocabulary=50)) for i in range(30)]
    ).select("doc_id", "text")
    word_lists = (
        WordBlocks.of(docs, lower_case_words, block_bytes=2_000).word_lists().collect()
    )
    entries = [
        (word, row.bucket, row.block)
        for row in word_lists
        for word in unpack_words(row.words)
    ]
    assert len({block for *_, block in entries}) > 5
    assert len(entries) == len(set(entries))
    assert len({(word, bucket) for word, bucket, _ in entries}) == 50


def test_encode_shuffles_twice_and_leaves_no_temp_views(spark, table, vocabulary):
    encoded = bpe.encode(table("documents", [(1, "a text")]), vocabulary)
    assert get_physical_plan(encoded).count("Exchange") == 2
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("word_blocks")
    ]
