import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tastetrail.llm import queries
from tastetrail.llm.bloom import LogFrequencyCode
from tastetrail.llm.language_model import (
    TOKENS_PER_BATCH,
    BloomLanguageModel,
    NgramConfig,
    UnigramModel,
    score_corpus,
    tokenize,
)
from tastetrail.llm.tables import load_table
from tests.compare import assert_same_rows
from tests.llm.brute_force import ngram_scores, unigram_scores
from tests.llm.made_up import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.test_recovery import simulate_executor_loss


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    code = LogFrequencyCode()
    rng = np.random.default_rng(1)
    stored_keys, absent_keys = np.split(
        rng.choice(2**32, 40_000, replace=False).astype(np.int32), 2
    )
    counts = np.minimum(rng.zipf(1.5, len(stored_keys)), 2**50)
    shard = code.build(stored_keys, counts)
    errors = code.probe(shard, stored_keys) - code.levels(counts)
    assert errors.min() == 0
    assert (errors > 0).mean() < 0.015
    assert (code.probe(shard, absent_keys) > 0).mean() < 0.015
    assert np.abs(code.counts(code.levels(counts)) / counts - 1).max() <= 0.25


def test_unigram_baseline_matches_brute_force_and_model_beats_it_on_held_out_texts(
    spark, typical_dir
):
    docs = sorted(load_table(spark, typical_dir, "documents").collect())
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 5 == 1 for doc in docs]
    train_texts = [
        doc.text
        for doc, is_held_out in zip(docs, held_out, strict=True)
        if not is_held_out
    ]
    baseline = unigram_scores([doc.text for doc in docs], train_texts)
    result = queries.language_model_scores(spark, typical_dir).collect()
    expected = [
        (doc.doc_id, is_held_out, *base)
        for doc, is_held_out, base in zip(docs, held_out, baseline, strict=True)
    ]
    assert_same_rows([row[:-1] for row in result], expected)
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0


def test_handles_edge_case_rows(table):
    docs = make_edge_case_documents()
    result = score_corpus(
        with_conflicting_columns(table("documents", docs)), col("lang") == "en"
    ).collect()
    baseline = unigram_scores(
        [doc[1] for doc in docs], [doc[1] for doc in docs if doc[2] == "en"]
    )
    expected = [
        (doc[0], doc[2] == "en", *base)
        for doc, base in zip(docs, baseline, strict=True)
    ]
    assert_same_rows([row[:-1] for row in result], expected)
    assert all(-np.inf < row.score < 0 for row in result)


@pytest.mark.parametrize("order", [1, 3])
def test_broadcast_and_shuffle_lookups_match_brute_force(table, order):
    texts = [generate_text(i, i % 40, vocabulary=12) for i in range(90)]
    config = NgramConfig(order, code=LogFrequencyCode(bits_per_entry=48))
    blocks = tokenize(
        table("documents", list(enumerate(texts))),
        col("doc_id") < 60,
        block_bytes=4_000,
    )
    model = BloomLanguageModel.fit(
        blocks, UnigramModel.fit(blocks).totals, config, ngrams_per_shard=1_000
    )
    expected = list(enumerate(ngram_scores(texts, texts[:60], config)))
    assert_same_rows(model.score(blocks).select("doc_id", "score"), expected)
    assert_same_rows(
        model.score(blocks, max_broadcast_bytes=0).select("doc_id", "score"), expected
    )


def test_block_scored_in_batches_matches_brute_force(table):
    lengths = [5, 0, TOKENS_PER_BATCH + 10, 0, 7, TOKENS_PER_BATCH, 3, 0]
    texts = [
        generate_text(i, length, vocabulary=12) for i, length in enumerate(lengths)
    ]
    config = NgramConfig(3, code=LogFrequencyCode(bits_per_entry=48))
    blocks = tokenize(
        table("documents", list(enumerate(texts))).coalesce(1), col("doc_id") < 4
    )
    assert blocks.table.count() == 1
    model = BloomLanguageModel.fit(blocks, UnigramModel.fit(blocks).totals, config)
    expected = list(enumerate(ngram_scores(texts, texts[:4], config)))
    assert_same_rows(model.score(blocks).select("doc_id", "score"), expected)
    assert_same_rows(
        model.score(blocks, max_broadcast_bytes=0).select("doc_id", "score"), expected
    )


def test_scores_survive_broadcast_cleanup_and_executor_loss(spark, table, monkeypatch):
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast

    def record_broadcast(value):
        broadcasts.append(original_broadcast(value))
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    result = score_corpus(
        table("documents", [(i, generate_text(i, 20)) for i in range(9)]),
        col("doc_id") < 6,
    )
    assert broadcasts
    assert not any(shard._jbroadcast.isValid() for shard in broadcasts)
    before = result.collect()
    simulate_executor_loss(spark)
    assert len(before) == 9
    assert_same_rows(result, before, tolerance=0)


def test_training_word_order_scores_higher_than_reversed_on_new_corpus(table):
    phrases = [generate_text(i, 6) for i in range(30)]
    texts = [" ".join(random.Random(i).choices(phrases, k=10)) for i in range(101)]
    train_blocks = tokenize(table("documents", list(enumerate(texts[:100]))))
    model = BloomLanguageModel.fit(train_blocks, UnigramModel.fit(train_blocks).totals)
    test_blocks = tokenize(
        table(
            "documents", [(0, texts[100]), (1, " ".join(reversed(texts[100].split())))]
        )
    )
    scores = dict(model.score(test_blocks).select("doc_id", "score").collect())
    assert scores[0] > scores[1] / 2


@pytest.mark.parametrize("docs", [[], [(1, "never seen")]])
def test_scores_are_zero_without_training_texts(table, docs):
    result = score_corpus(table("documents", docs), lit(False))
    assert_same_rows(result, [(1, False, 3, 0, 0, 0.0, 0.0)] * len(docs))
