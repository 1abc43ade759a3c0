"""Unoptimized reference implementations of the operators in plain Python."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words((text or "").encode().lower().decode())


def deduplicate_lines(texts, window=3):
    """Yield each text with previously seen line windows removed. The texts must be in corpus order."""
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        non_blank, removed = [i for i, line in enumerate(lines) if words(line)], set()
        for start in range(len(non_blank) - window + 1):
            window_indices = non_blank[start : start + window]
            content = tuple(lines[i].strip(" \t\x0b\x0c\r") for i in window_indices)
            if content in seen:
                removed.update(window_indices)
            seen.add(content)
        removed.update(
            i
            for left, right in pairwise(non_blank)
            if {left, right} <= removed
            for i in range(left, right)
        )
        yield (
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
            if removed
            else text
        )


def unigram_scores(texts, train_texts):
    """Yield (token count, in-vocabulary token count, total training tokens, log10 probability) for each text."""
    counts = Counter(
        token for text in train_texts for token in [*tokenize_lowercase(text), None]
    )
    total = counts.total()
    for text in texts:
        token_counts = [counts[token] for token in [*tokenize_lowercase(text), None]]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield len(token_counts), sum(count > 0 for count in token_counts), total, score


def ngram_scores(texts, train_texts, config):
    """Yield each text's log10 probability, using quantized n-gram counts stored in a dictionary."""

    def iter_ngrams(text):
        tokens = [None, *tokenize_lowercase(text), None]
        for end in range(1, len(tokens)):
            yield [
                tuple(tokens[end - lookback : end + 1])
                for lookback in range(min(config.order, end + 1))
            ]

    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    quantized = defaultdict(
        float,
        {
            ngram: config.code.counts(config.code.levels(n))
            for ngram, n in counts.items()
        },
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)
    for text in texts:
        score = 0.0
        for unigram, *higher_order in iter_ngrams(text):
            prob = (min(quantized[unigram], total) + 0.5) / (
                total + 0.5 * (len(unigram_counts) + 1)
            )
            for ngram in higher_order:
                context_count = (
                    len(train_texts) if ngram[:-1] == (None,) else quantized[ngram[:-1]]
                )
                backoff_weight = (
                    config.novelty * max(context_count, 1) ** config.novelty_power
                )
                prob = (
                    min(quantized[ngram], context_count) + backoff_weight * prob
                ) / (context_count + backoff_weight)
            score += math.log10(prob)
        yield score


def shingles(text):
    tokens = tokenize_lowercase(text)
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def connected_components(n_nodes, edges):
    """Return the smallest node id in each node's connected component."""
    parents = list(range(n_nodes))

    def find(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return [find(node) for node in range(n_nodes)]


def near_duplicates(docs, threshold_pct):
    docs = sorted(docs, key=lambda doc: -math.inf if doc[0] is None else doc[0])
    sets = [shingles(doc[1]) for doc in docs]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if left
        and 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        if 100 * (n_shared := len(left & right))
        >= threshold_pct * (len(left) + len(right) - n_shared)
    ]
    roots = connected_components(len(docs), edges)
    return [
        (doc[0], len(sets[i]), docs[roots[i]][0], doc[0] == docs[roots[i]][0])
        for i, doc in enumerate(docs)
    ]


def mix_targets(sizes):
    """Return source targets for cycling weights 1, 2, 3, capping each at 3x its size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while weights:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        if not (
            over_cap := [
                source
                for source, weight in weights.items()
                if weight * scale > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


def allocate_sainte_lague(votes, n_seats):
    """Yield the winner of each seat in order, using the Sainte-Lague method."""
    seats_won = Counter()
    for _ in range(n_seats):
        winner = max(
            sorted(votes), key=lambda name: votes[name] / (2 * seats_won[name] + 1)
        )
        seats_won[winner] += 1
        yield winner


def text_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )
