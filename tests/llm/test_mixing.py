from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tastetrail.llm.mixing import Mix, MixConfig
from tastetrail.llm.queries import cycling_weights
from tastetrail.llm.tables import load_table
from tests.compare import assert_same_rows
from tests.llm.brute_force import mix_targets, allocate_sainte_lague, words
from tests.llm.made_up import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

DOCS = [
    (i, generate_text(i, 10 + i % 37), "en", "aaaaaaaaabbbbccd"[i % 16])
    for i in range(200)
]


def assert_usage_matches_targets(docs, usage):
    sizes, sampled_words = Counter(), Counter()
    for doc in docs:
        sizes[doc[3]] += len(words(doc[1]))
    targets = mix_targets(sizes)
    expected = [
        (doc[0], len(words(doc[1])), sizes[doc[3]], float(targets[doc[3]]))
        for doc in docs
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    for row in usage:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 1 + target / 100
        for source, target in targets.items()
    )


def test_corpus_mix_meets_source_targets(spark, typical_dir):
    docs = load_table(spark, typical_dir, "documents")
    assert_usage_matches_targets(
        docs.collect(), Mix(docs, cycling_weights()).usage().collect()
    )


@pytest.mark.parametrize(
    "docs",
    [make_edge_case_documents(), [(1, "", "en", "a"), (2, None, None, None)], []],
)
def test_handles_edge_case_rows_with_capped_sources(table, docs):
    mix = Mix(with_conflicting_columns(table("documents", docs)), cycling_weights())
    usage = mix.usage().collect()
    assert_usage_matches_targets(docs, usage)
    assert sum(len(words(row.text)) for row in mix.documents().collect()) == sum(
        row.taken for row in usage
    )


def test_shard_quotas_follow_sainte_lague_allocation(table):
    mix = Mix(
        table("documents", DOCS),
        cycling_weights(),
        MixConfig(shards=7, max_block_words=5),
    )
    targets = {row.source: row.target for row in mix.usage().collect()}
    n_blocks = round(sum(targets.values()) / 5)
    block_sources = list(allocate_sainte_lague(targets, n_blocks))
    shards = [
        block_sources[n_blocks * shard // 7 : n_blocks * (shard + 1) // 7]
        for shard in range(7)
    ]
    expected = [
        (shard, source, blocks.count(source), 5)
        for shard, blocks in enumerate(shards)
        for source in targets
    ]
    assert_same_rows(mix.quotas(), expected)

    word_counts = Counter()
    copies = mix.copies().collect()
    for copy in copies:
        word_counts[copy.shard, copy.document.source] += len(words(copy.document.text))
    assert all(
        abs(word_counts[shard, source] - 5 * quota) < 47
        for shard, source, quota, _ in expected
    )
    assert_same_rows([copy.document for copy in copies], mix.documents())


def test_mix_depends_on_seed_but_not_partitioning(table, set_conf):
    def collect_usage(docs, seed):
        return sorted(
            Mix(docs, cycling_weights(), MixConfig(seed=seed)).usage().collect()
        )

    baseline = collect_usage(table("documents", DOCS), 1)
    set_conf("spark.sql.shuffle.partitions", "3")
    assert baseline == collect_usage(table("documents", DOCS[::-1]).repartition(5), 1)
    assert baseline != collect_usage(table("documents", DOCS), 2)


def test_whole_documents_mode_never_truncates_and_skips_sources_without_positive_weight(
    table,
):
    docs = with_conflicting_columns(table("documents", DOCS))
    weight = (
        when(col("source") == "a", 1)
        .when(col("source") == "b", 2)
        .when(col("source") == "c", -1)
    )
    mixed = Mix(docs, weight, MixConfig(whole_documents=True)).documents()
    assert mixed.dtypes == docs.dtypes
    rows, sizes = mixed.collect(), Counter()
    assert set(rows) <= set(docs.collect())
    for row in rows:
        sizes[row.source] += len(words(row.text))
    words_per_weight = sum(len(words(doc[1])) for doc in DOCS) / 3
    assert sizes == {
        "a": pytest.approx(words_per_weight, abs=40),
        "b": pytest.approx(2 * words_per_weight, abs=40),
    }
