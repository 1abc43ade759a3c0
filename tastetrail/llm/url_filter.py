"""Allow or block URLs by rule, falling back to host reputation, using only DataFrame operations.

Reputation is an empirical Bayes estimate of a host's bad-page rate. Each host has a beta prior centered on
its registered domain's rate, each domain on its suffix's rate, and each suffix on the global rate. The prior
strength at each level is estimated from the variance among siblings. Hosts with few or no labels therefore
shrink towards their parent's rate, while hosts with many labels stay close to their observed rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from tastetrail.functions.text import ascii_lower
from tastetrail.llm.columns import text_or_empty, with_computed
from tastetrail.llm.skew import salted_join
from tastetrail.session import checkpoint

# Common two-label public suffixes under which domains are registered.
PUBLIC_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
        "com.br",
    ),
    *(
        "com.cn",
        "com.mx",
        "com.tr",
        "edu.au",
        "gov.uk",
        "ne.jp",
        "net.au",
        "or.jp",
        "org.au",
        "org.uk",
    ),
)
LEVELS = ("site", "domain", "suffix", "web")
# Prior strength in pseudo-counts of pages: minimum, default when it cannot be estimated, and maximum.
WEAKEST_PRIOR = 1.0
USUAL_PRIOR = 10.0
STRONGEST_PRIOR = 1_000.0


@dataclass(frozen=True)
class ReputationConfig:
    """A host is blocked if its bad-page rate exceeds ``max_bad_rate`` at the given ``confidence`` level."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    labelled_urls: DataFrame,
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation for each row of ``pages``.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches URLs on its host and all
    subdomains by path prefix. The longest rule takes precedence, then the longer host, then block. Rules with a null
    host or verdict are ignored, and a null path matches any path. See ``host_reputation`` for ``labelled_urls``.

    A null URL, or one without ``://``, gets an empty host and path and is classified under the empty host. Each
    input row produces exactly one output row.
    """
    parsed = checkpoint(
        pages.select(
            "page_id",
            extract_url_host("url").alias("host"),
            extract_url_path("url").alias("path"),
        )
    )
    hosts = checkpoint(parsed.select("host").distinct())
    host_lookup = host_reputation(hosts, labelled_urls, config).join(
        _rules_by_host(hosts, rules), "host", "left"
    )
    with_salt_key = parsed.withColumn("page", xxhash64("page_id", "path"))
    matching_rules = F.filter("rules", lambda rule: col("path").startswith(rule.path))
    matched = with_computed(
        salted_join(with_salt_key, host_lookup, "host", "page"),
        best=array_max(matching_rules),
    )
    reputation_verdict = when(
        col("bad_rate_bound") > config.max_bad_rate, "block"
    ).otherwise("allow")
    return matched.select(
        "page_id",
        "host",
        "path",
        concat("best.host", "best.path").alias("rule"),
        coalesce("best.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def host_reputation(
    hosts: DataFrame,
    labelled_urls: DataFrame,
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Return the ``domain``, posterior mean ``bad_rate`` and lower bound ``bad_rate_bound`` for each ``host``.

    ``labelled_urls`` has one row per page, with its ``url`` and a ``bad`` flag. Null labels are ignored.
    With no labels at all, every rate is 0.5 and nothing is blocked.
    """
    labelled = labelled_urls.select(
        extract_url_host("url").alias("host"), col("bad").cast("boolean")
    ).dropna()
    host_counts = labelled.groupBy("host").agg(
        F.count("*").alias("pages"), count_if("bad").alias("bad")
    )
    counts = _with_ancestors(host_counts, config.public_suffixes)

    # Bottom-up pass: the prior strength caps the effective sample size a child contributes to its parent,
    # so one very large host cannot dominate the reputation of its siblings.
    levels = []
    for depth, (level, parent) in enumerate(pairwise(LEVELS)):
        sums = [F.sum(name).cast("double").alias(name) for name in ("pages", "bad")]
        counts = checkpoint(counts.groupBy(*LEVELS[depth:]).agg(*sums))
        strength = _prior_strength(counts, parent)
        levels.append((level, counts.select(level, "pages", "bad"), strength))
        discount = (strength + 1) / (strength + col("pages"))
        counts = counts.withColumns(
            {name: col(name) * discount for name in ("pages", "bad")}
        )
    global_rate = counts.agg(
        coalesce((F.sum("bad") + 0.5) / (F.sum("pages") + 1), lit(0.5))
    ).first()[0]

    # Top-down pass: each level's posterior mean is the prior mean of the level below.
    scored = _with_ancestors(hosts.select("host"), config.public_suffixes).withColumn(
        "bad_rate", lit(global_rate)
    )
    for level, level_counts, strength in reversed(levels):
        weight = strength + coalesce("pages", lit(0.0))
        rate = (strength * col("bad_rate") + coalesce("bad", lit(0.0))) / weight
        updated = salted_join(scored, level_counts, level, "host", "left").withColumns(
            {"bad_rate": rate, "weight": weight}
        )
        scored = checkpoint(updated.drop("pages", "bad"))
    lower_bound = _wilson_lower_bound(col("bad_rate"), col("weight"), config.confidence)
    return scored.select(
        "host", "domain", "bad_rate", lower_bound.alias("bad_rate_bound")
    )


def extract_url_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://``, up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(text_or_empty(url_col), "://([^/?#]*)", 1))


def extract_url_path(url_col: str) -> Column:
    """Extract the path: the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url_col), "://[^/?#]*([^?#]*)", 1)


def _with_ancestors(hosts: DataFrame, public_suffixes: Sequence[str]) -> DataFrame:
    """Add the ``LEVELS`` columns.

    ``site`` is the host without userinfo, port or trailing dot. IP addresses share an empty suffix.
    """
    site, n_labels = col("site"), lit(1)
    hosts = with_computed(
        hosts,
        site=regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""),
    )
    for count in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        n_labels = when(
            substring_index(site, ".", -count).isin(*public_suffixes), count
        ).otherwise(n_labels)
    is_ip_address = site.rlike(r"\A(\[.*\]|[0-9.]+)\z")
    return hosts.withColumns(
        {
            "domain": when(is_ip_address, site).otherwise(
                _last_labels(site, n_labels + 1)
            ),
            "suffix": when(is_ip_address, "").otherwise(_last_labels(site, n_labels)),
            "web": lit(""),
        }
    )


def _last_labels(host: Column, count: Column) -> Column:
    return call_function("substring_index", host, lit("."), -count)


def _prior_strength(child_counts: DataFrame, parent_col: str) -> float:
    """Estimate the beta-binomial ``alpha + beta`` by the method of moments, pooled over all parent groups.

    For ``k`` siblings with ``n`` pages each and ``N`` in total, the expected Pearson chi-squared statistic is
    ``k - 1 + (N - sum(n * n) / N - (k - 1)) / (strength + 1)``.
    """
    pages, bad = col("pages"), col("bad")
    rate = F.sum(bad) / F.sum(pages)
    dof = F.count("*") - 1
    chi_squared = try_divide(
        F.sum(bad * bad / pages) - F.sum(bad) * rate, rate * (1 - rate)
    )
    coefficient = F.sum(pages) - F.sum(pages * pages) / F.sum(pages) - dof
    group_stats = child_counts.groupBy(parent_col).agg(
        (chi_squared - dof).alias("excess"), coefficient.alias("room")
    )
    excess, coefficient = (
        group_stats.where("excess IS NOT NULL AND room >= 1")
        .agg(F.sum("excess"), F.sum("room"))
        .first()
    )
    if coefficient is None:
        return USUAL_PRIOR
    return (
        min(max(coefficient / excess - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if excess > 0
        else STRONGEST_PRIOR
    )


def _wilson_lower_bound(mean: Column, weight: Column, confidence: float) -> Column:
    """Return Wilson's approximation to the lower quantile of a beta distribution with ``alpha + beta = weight``."""
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / weight
    return (
        mean + z2_over_n / 2 - sqrt(z2_over_n * (mean * (1 - mean) + z2_over_n / 4))
    ) / (1 + z2_over_n)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, as structs where the greatest takes precedence."""
    host = ascii_lower(col("host"))
    path = text_or_empty("path")
    rule = struct(
        length(concat(host, path)),
        length(host),
        "verdict",
        host.alias("host"),
        path.alias("path"),
    )
    valid_rules = rules.dropna(subset=["host", "verdict"])
    rules_by_suffix = valid_rules.groupBy(host.alias("ending")).agg(
        collect_set(rule).alias("rules")
    )
    max_depth = rules_by_suffix.agg(F.max(size(split("ending", r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(
            *[substring_index("host", ".", -count) for count in range(1, max_depth + 1)]
        )
    )
    host_suffixes = hosts.select("host", explode(suffixes).alias("ending"))
    matches = salted_join(host_suffixes, rules_by_suffix, "ending", "host")
    return matches.groupBy("host").agg(flatten(collect_list("rules")).alias("rules"))
