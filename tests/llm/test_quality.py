import math
import random
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import avg, col

from tastetrail.llm import queries
from tastetrail.llm.quality import (
    QualityConfig,
    apply_cutoffs,
    calibrate,
    evaluate_quality,
    max_allowed_errors,
)
from tastetrail.llm.tables import load_table
from tastetrail.operators.frames import create_local_df
from tests.compare import assert_same_rows
from tests.llm.brute_force import text_statistics
from tests.llm.made_up import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_STATS_SCHEMA = (
    "doc_id bigint, stratum string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean"
)


def test_corpus_text_statistics_match_brute_force(spark, typical_dir):
    docs = load_table(spark, typical_dir, "documents").collect()
    result = queries.quality_verdicts(spark, typical_dir).drop("kept", "failed_rules")
    assert_same_rows(result, [(doc.doc_id, *text_statistics(doc.text)) for doc in docs])


@pytest.mark.parametrize("n_rows", [0, 200])
def test_only_base_rules_apply_to_edge_case_rows_with_too_few_labels(table, n_rows):
    repetitive_docs = [
        (20, "a b c a b cd a b c\x01 a b c"),
        (21, "x\n \n \nx\nx\r\n#|"),
        (22, "a a a a"),
    ]
    docs = [
        *make_edge_case_documents(),
        *repetitive_docs,
        *[(100 + i, generate_text(i, i, vocabulary=4)) for i in range(90)],
    ][:n_rows]
    labels = with_conflicting_columns(
        table("labels", [(-9, 1), (-9, 1), (-9, 0), (None, 0), (4, None), (160, 0)])
    )
    result = evaluate_quality(
        with_conflicting_columns(table("documents", docs)), labels, col("lang")
    )
    statistics = [(doc[0], *text_statistics(doc[1])) for doc in docs]
    assert_same_rows(
        result.drop("stratum"), [(*row, not row[-1], []) for row in statistics]
    )


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(trials, rate=Fraction(1, 20)):
        terms = (
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(trials // 20 + 1)
        )
        return sum(cdf <= Fraction(1, 100) for cdf in accumulate(terms)) - 1

    sizes = [0, 1, 89, 90, 500, 2_000]
    trials_df = create_local_df(
        spark, [(size,) for size in [*sizes, 10**6]], "trials bigint"
    )
    bounds = dict(
        trials_df.select(
            "trials", max_allowed_errors(col("trials"), 0.05, 0.01)
        ).collect()
    )
    assert bounds.pop(10**6) == pytest.approx(50_000 - 2.326 * math.sqrt(47_500), abs=2)
    assert bounds == {size: compute_exact_bound(size) for size in sizes}


def test_per_stratum_cutoffs_meet_false_rejection_limit_on_held_out_documents(
    spark, table
):
    # Symbols are common in code, and the good and bad distributions overlap, so the false rejection limit is binding.
    rng = random.Random(1)
    symbol_means = {"prose": 30, "code": 300, None: 100, "rare": 30}
    strata = rng.choices(list(symbol_means), [100, 100, 100, 1], k=24_000)
    is_good = [rng.random() < 0.5 for _ in strata]
    symbols = [
        max(0, round(rng.gauss(symbol_means[name] + 40 * (not good), 20)))
        for name, good in zip(strata, is_good)
    ]
    rows = [
        (i, name, 200, 1_000, symbols[i], 0, 0, False) for i, name in enumerate(strata)
    ]
    stats_df = create_local_df(spark, rows, TEXT_STATS_SCHEMA)
    labels = table("labels", [(i, int(good)) for i, good in enumerate(is_good)])
    cutoffs = calibrate(
        stats_df, labels.where("doc_id % 2 = 0"), QualityConfig(max_false_rejection=0.2)
    )
    held_out_df = apply_cutoffs(stats_df, cutoffs).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    rate_rows = (
        held_out_df.groupBy("stratum", "quality")
        .agg(avg((~col("kept")).cast("int")))
        .collect()
    )
    rejection_rates = {(name, quality): rate for name, quality, rate in rate_rows}
    assert rejection_rates["rare", 0] == rejection_rates["rare", 1] == 0
    for name in ("prose", "code", None):
        assert 0 < rejection_rates[name, 1] <= 0.2 / 4
        assert rejection_rates[name, 0] > 0.4
