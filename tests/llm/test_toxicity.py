import random
from itertools import combinations, product

import numpy as np
import pytest

from tastetrail.llm import queries
from tastetrail.llm.factorization import Examples, FactorizationMachine
from tastetrail.llm.tables import load_table
from tastetrail.llm.toxicity import ToxicityConfig, drop_toxic, fit_toxicity
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def scores(table, model, texts):
    scores_df = table("documents", list(enumerate(texts))).select(
        "doc_id", model.score()
    )
    return [score for _, score in sorted(scores_df.collect())]


def fit(table, cases):
    docs = table("documents", [(i, text) for i, (text, _) in enumerate(cases)])
    return fit_toxicity(
        docs, table("labels", [(i, 1, toxic) for i, (_, toxic) in enumerate(cases)])
    )


def test_factorization_machine_matches_naive_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        np.array(0.3), rng.normal(size=5), rng.normal(size=(3, 5))
    )
    active_features = [0, 2, 3]
    interactions = sum(
        model.factors[:, i] @ model.factors[:, j]
        for i, j in combinations(active_features, 2)
    )
    log_odds = np.array(
        [0.3 + model.weights[active_features].sum() + interactions, 0.3]
    )
    actual = model.probabilities(
        Examples(np.zeros(3, int), np.array(active_features), 2)
    )
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_feature_interactions_that_linear_model_cannot(table):
    # The insults and groups are synthetic. Each insult is toxic only when paired with one specific group.
    cases = {"blarg zorps": 1, "snerk quibs": 1, "blarg quibs": 0, "snerk zorps": 0}
    samples = random.Random(1).choices(list(cases), k=1_000)
    docs = table(
        "documents",
        [(i, f"{generate_text(i, 20)} {case}!") for i, case in enumerate(samples)],
    )
    labels = table("labels", [(i, 1, cases[case]) for i, case in enumerate(samples)])

    def fit_predict(config, texts):
        return {
            text: int(score >= 0.7)
            for text, score in zip(
                texts,
                scores(table, fit_toxicity(docs, labels, config), texts),
                strict=True,
            )
        }

    expected = cases | dict.fromkeys(
        [None, "", "hello", generate_text(5_000, 20), generate_text(5_001, 500)], 0
    )
    assert fit_predict(ToxicityConfig(), expected) == expected
    assert fit_predict(ToxicityConfig(rank=0), cases) != cases


def test_learns_interactions_and_standalone_insult_in_long_texts(table):
    # The insults and groups are synthetic. No word in a pair is correlated with the label on its own.
    cases = {
        "blarg zorps": 1,
        "snerk quibs": 1,
        "blarg quibs": 0,
        "snerk zorps": 0,
        "grunk": 1,
        "": 0,
    }
    model = fit(
        table,
        [
            (f"{generate_text(i, 300)} {case}", cases[case])
            for i, case in enumerate(list(cases) * 200)
        ],
    )
    actual = scores(
        table,
        model,
        [f"{generate_text(5_000 + i, 300)} {case}" for i, case in enumerate(cases)],
    )
    assert [int(score >= 0.7) for score in actual] == list(cases.values())


def test_learns_large_toxic_vocabulary(table):
    # The insults are synthetic.
    insults = ["".join(letters) for letters in product("bdfgkpz", repeat=4)]
    toxic_cases = [
        (f"{generate_text(i, 3)} {insult}", 1) for i, insult in enumerate(insults * 9)
    ]
    model = fit(
        table,
        toxic_cases
        + [
            (generate_text(len(toxic_cases) + i, 4), 0) for i in range(len(toxic_cases))
        ],
    )
    assert min(scores(table, model, insults)) >= 0.7
    assert (
        max(scores(table, model, [generate_text(10**6 + i, 4) for i in range(100)]))
        < 0.7
    )


@pytest.mark.parametrize("label", [0, 1])
def test_near_duplicates_are_downweighted_to_about_one_example(table, label):
    # The insults and the long text are synthetic. Each near-duplicate of that text has one word replaced,
    # and together they make up a third of the training set.
    insults = ["".join(letters) for letters in product("bz", repeat=4)]
    cases = [
        (f"{generate_text(i, 20)} {insult}", 1) for i, insult in enumerate(insults * 10)
    ]
    cases += [(generate_text(1_000 + i, 20), 0) for i in range(440)]
    words = generate_text(2_000, 3_500).split()
    near_duplicates = [
        (" ".join([*words[:i], f"edit{i}", *words[i + 1 :]]), label) for i in range(300)
    ]
    texts = [*insults, "", *(generate_text(3_000 + i, 20) for i in range(50))]
    actual = scores(table, fit(table, cases + near_duplicates), texts)
    assert [score >= 0.7 for score in actual] == [text in insults for text in texts]
    assert actual == pytest.approx(
        scores(table, fit(table, cases + near_duplicates[:1]), texts), abs=0.1
    )


def test_held_out_accuracy_on_corpus(spark, larger_dir):
    scored_df = queries.toxicity_scores(spark, larger_dir).where("held_out")
    rates_df = (
        scored_df.join(load_table(spark, larger_dir, "labels"), "doc_id")
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rate_by_label = dict(rates_df.collect())
    assert positive_rate_by_label[1] > 0.9
    assert positive_rate_by_label[0] < 0.01


def test_edge_case_rows_are_preserved_and_fit_is_independent_of_partitioning(table):
    # "blarg" is a synthetic insult.
    toxic = [(100 + i, f"{generate_text(i, 9)} Blarg.") for i in range(30)]
    non_toxic = [(200 + i, generate_text(i, 9)) for i in range(60)]
    label_rows = [(doc_id, 1, int(doc_id < 200)) for doc_id, _ in toxic + non_toxic]
    labels = with_conflicting_columns(
        table(
            "labels",
            [*label_rows, *label_rows[:5], (None, 1, 1), (4, 1, None), (1, None, 0)],
        )
    )
    docs = with_conflicting_columns(
        table("documents", [*make_edge_case_documents(), *toxic, *non_toxic])
    )
    model = fit_toxicity(docs, labels)
    assert_same_rows(
        drop_toxic(docs, model),
        with_conflicting_columns(
            table("documents", [*make_edge_case_documents(), *non_toxic])
        ),
    )
    assert (
        fit_toxicity(docs.repartition(7), labels).machine.weights.tolist()
        == model.machine.weights.tolist()
    )


def test_handles_empty_and_single_class_training_data(table):
    docs = table("documents", [(i, generate_text(i, 5)) for i in range(20)])
    assert (
        scores(table, fit_toxicity(docs, table("labels", [])), [None, "", "text"])
        == [0.5] * 3
    )
    assert (
        max(
            scores(
                table,
                fit_toxicity(docs, table("labels", [(i, 1, 0) for i in range(20)])),
                ["text"],
            )
        )
        < 0.05
    )
    empty_df = table("documents", [])
    assert (
        drop_toxic(
            empty_df, fit_toxicity(empty_df, table("labels", [(1, 1, 1)]))
        ).collect()
        == []
    )
