"""Tests for URL filtering. All URLs are synthetic."""

import numpy as np
import pytest

from tastetrail.llm import queries
from tastetrail.llm.page_labels import label_pages
from tastetrail.llm.tables import load_table
from tastetrail.llm.url_filter import host_reputation, classify_urls
from tastetrail.operators.frames import create_local_df
from tests.compare import assert_same_rows
from tests.llm.made_up import with_conflicting_columns


def make_rules_df(spark, rows):
    return create_local_df(spark, rows, "host string, path string, verdict string")


def make_labelled_urls_df(spark, counts):
    rows = [
        (f"http://{host}/{i}", i < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for i in range(n_pages)
    ]
    return create_local_df(
        spark, [*rows, ("http://unlabelled.test/", None)], "url string, bad boolean"
    )


def test_longest_matching_rule_takes_precedence(spark, table):
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?x#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/fr/\n://b/c", "net", "/fr/\n://b/c", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (
            "http://" + "a." * 20_000 + "net/es/",
            "a." * 20_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("http://tie.test/", "tie.test", "/", "tie.test", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    extra_rules = [
        ("Tie.test", None, "allow"),
        ("tie.test", "", "block"),
        (None, "/", "block"),
        ("com", "/en/", None),
    ]
    pages = with_conflicting_columns(table("pages", [(None, url) for url, *_ in cases]))
    result = classify_urls(
        pages,
        make_rules_df(spark, queries.URL_RULES + extra_rules),
        make_labelled_urls_df(spark, {}),
    )
    assert_same_rows(
        result.select("host", "path", "rule", "verdict"), [case[1:] for case in cases]
    )


def test_hosts_are_classified_by_own_labels_with_fallback_to_domain_prior(spark, table):
    counts = {
        f"h{i}.{name}.co.uk": (n_bad, 30)
        for i in range(8)
        for name, n_bad in [("spam", 27), ("fine", 2)]
    }
    counts |= {f"h{i}.site{i % 5}.test": (i % 3, 20) for i in range(30)}
    counts |= {"huge.mixed.test": (2_700, 3_000), "once.fine.co.uk": (1, 1)}
    counts |= {f"h{i}.mixed.test": (1, 20) for i in range(4)}
    verdicts = {
        "h0.spam.co.uk": "block",
        "user@H1.spam.co.uk.:8080": "block",
        "h2.spam.co.uk": "allow",
        "once.fine.co.uk": "allow",
        "huge.mixed.test": "block",
        "new.mixed.test": "allow",
        "unknown.invalid": "allow",
        "192.0.2.1": "allow",
    }
    pages = table("pages", [(i, f"http://{host}/") for i, host in enumerate(verdicts)])
    result = classify_urls(
        pages,
        make_rules_df(spark, [("h2.spam.co.uk", "/", "allow")]),
        make_labelled_urls_df(spark, counts),
    )
    assert_same_rows(result.select("page_id", "verdict"), enumerate(verdicts.values()))


def test_recovers_beta_prior_from_sampled_hosts(spark):
    rng = np.random.default_rng(1)
    bad_counts = rng.binomial(30, rng.beta(16, 4, 600)).tolist()
    counts = {f"h{i}.one.test": (count, 30) for i, count in enumerate(bad_counts)}
    hosts = create_local_df(spark, [("h0.one.test",), ("new.one.test",)], "host string")
    seen, unseen = sorted(
        host_reputation(hosts, make_labelled_urls_df(spark, counts)).collect()
    )
    for row, alpha, beta in [
        (seen, 16 + bad_counts[0], 34 - bad_counts[0]),
        (unseen, 16, 4),
    ]:
        assert row.domain == "one.test"
        assert row.bad_rate == pytest.approx(alpha / (alpha + beta), abs=0.02)
        assert row.bad_rate_bound == pytest.approx(
            np.quantile(rng.beta(alpha, beta, 100_000), 0.05), abs=0.04
        )


def test_empty_tables(spark, table):
    assert (
        classify_urls(
            table("pages", []),
            make_rules_df(spark, []),
            make_labelled_urls_df(spark, {}),
        ).collect()
        == []
    )


def test_pages_inherit_labels_from_matching_documents(table):
    docs = table(
        "documents",
        [(1, "A & B\nsecond"), (2, "fine"), (3, "unlabelled"), (4, ""), (5, None)],
    )
    labels = table(
        "labels", [(1, 1, 1), (2, 1, None), (3, None, None), (4, 0, 0), (5, 0, 0)]
    )
    bodies = {
        "a": "<p>A &amp; B</p><p>second</p>",
        "b": "<p>fine",
        "c": "unlabelled",
        "d": "",
    }
    pages = [
        (9, url, f"<nav>x</nav><article><h1>T</h1>{body}</article>y")
        for url, body in bodies.items()
    ]
    assert_same_rows(
        label_pages(table("pages", [*pages, (9, "e", None)]), docs, labels),
        [("a", True), ("b", False)],
    )


def test_every_stored_page_is_classified(spark, typical_dir):
    result = queries.url_verdicts(spark, typical_dir).collect()
    urls = dict(
        load_table(spark, typical_dir, "pages").select("page_id", "url").collect()
    )
    assert sorted(row.page_id for row in result) == sorted(urls)
    for row in result:
        matching_rules = [
            rule for rule in queries.URL_RULES if f".{row.host}".endswith(f".{rule[0]}")
        ]
        matching_rules = {
            host + path: verdict
            for host, path, verdict in matching_rules
            if row.path.startswith(path)
        }
        assert f"://{row.host}{row.path}" in urls[row.page_id]
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == matching_rules.get(
            row.rule, "block" if row.bad_rate_bound > 0.5 else "allow"
        )
