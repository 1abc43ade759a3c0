import random

import numpy as np
import pytest

from tastetrail.llm import queries
from tastetrail.llm.components import find_component_roots
from tastetrail.llm.minhash import MinHashConfig, band_keys, min_hashes, odd_sketches
from tastetrail.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tastetrail.llm.tables import load_table
from tastetrail.operators.frames import create_local_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("shared, passes", [(170, True), (120, False)])
def test_lsh_bands_and_sketches_accept_pairs_at_threshold_and_reject_far_below(
    shared, passes
):
    config = MinHashConfig(percent=85)
    n_unique = (200 - shared) // 2
    unions = np.random.default_rng(1).integers(
        2**64, size=(2_000, 200), dtype=np.uint64
    )
    left = min_hashes(list(unions[:, n_unique:]), config)
    right = min_hashes(list(unions[:, :-n_unique]), config)
    distances = np.bitwise_count(
        odd_sketches(left, config) ^ odd_sketches(right, config)
    ).sum(axis=1)
    has_band_match = (band_keys(left, config) == band_keys(right, config)).any(axis=1)
    assert (left == right).mean() == pytest.approx(shared / 200, abs=0.005)
    assert set(has_band_match & (distances <= config.max_sketch_distance())) == {passes}


def test_matches_brute_force_on_corpus(spark, typical_dir):
    docs = load_table(spark, typical_dir, "documents").collect()
    assert_same_rows(
        queries.near_duplicate_groups(spark, typical_dir),
        brute_force.near_duplicates(docs, 85),
    )


@pytest.mark.parametrize("chunk_nodes", [8, 1_024])
def test_large_clusters_near_threshold_match_brute_force(table, chunk_nodes):
    rng = random.Random(1)
    texts = [generate_text(1, 150)]
    for _ in range(200):
        texts.append(apply_random_edits(rng.choice(texts[:30]), rng.randrange(5), rng))
    chain_words = generate_text(2, 1_000).split()
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 400, 8)]
    # The first two texts share exactly 17 of 20 shingles (85%); the third falls just below the threshold.
    texts += [
        " ".join(generate_text(3, 24).split()[:length]) for length in (24, 21, 18)
    ]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    result = find_near_duplicates(
        table("documents", docs), MinHashConfig(percent=85), chunk_nodes
    )
    assert_same_rows(result, brute_force.near_duplicates(docs, 85))


def test_handles_edge_case_rows(table):
    docs = with_conflicting_columns(table("documents", make_edge_case_documents()))
    assert_same_rows(
        find_near_duplicates(docs),
        brute_force.near_duplicates(make_edge_case_documents(), 80),
    )
    expected = [row for row in dict.fromkeys(make_edge_case_documents()) if row[0] != 5]
    assert_same_rows(
        drop_near_duplicates(docs),
        with_conflicting_columns(table("documents", expected)),
    )


def test_empty_input_returns_no_rows(table):
    assert find_near_duplicates(table("documents", [])).collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(150), 150)
    edges = [*zip(path, path[1:]), *[(399, i) for i in range(200, 400)], (7, 7)]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(170)]
    expected = [
        (node, root)
        for node, root in enumerate(brute_force.connected_components(700, edges))
        if node != root
    ]
    assert_same_rows(
        find_component_roots(create_local_df(spark, edges, "a bigint, b bigint")),
        expected,
    )
