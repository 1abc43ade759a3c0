"""Document quality filters with a bounded false rejection rate, using only DataFrame operations.

Two fixed base rules reject very short and very repetitive texts. Four more rules are calibrated on labelled
documents per stratum, such as language. With probability ``confidence`` over a random calibration sample,
these four rules together reject at most ``max_false_rejection`` of the good documents that pass the base
rules. The guarantee holds for all strata simultaneously.

The error budget is split equally across rules, and each cutoff is certified by an exact binomial test on its
false rejections. The significance level is Bonferroni-corrected across rules and strata. A rule's cutoffs are
nested, so testing them from lenient to strict is fixed-sequence testing and needs no further correction
(Angelopoulos et al., "Learn then Test", 2021).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    flatten,
    floor,
    greatest,
    length,
    lit,
    log,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
)

from tastetrail.llm.columns import (
    NON_WHITESPACE_PATTERN,
    index_range,
    text_or_empty,
    with_computed,
    words,
)
from tastetrail.llm.skew import salted_join
from tastetrail.session import checkpoint

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
TYPICAL_WORD_LENGTH = 5
# Cutoffs are quantized to multiples of 1 / STEPS_PER_UNIT.
STEPS_PER_UNIT = 200


@dataclass(frozen=True)
class QualityConfig:
    min_words: int = 50
    max_repeat_percent: int = 50
    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "The rate must lie between 0 and 1, and the confidence from 0.5 to below 1."
            )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column,
    config: QualityConfig = QualityConfig(),
) -> DataFrame:
    """Compute metrics for all documents, calibrate cutoffs on the labelled subset, and apply them."""
    metrics = checkpoint(measure(docs, stratum, config))
    return apply_cutoffs(metrics, calibrate(metrics, labels, config))


def measure(
    docs: DataFrame, stratum: Column, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, text metrics and ``base_failed`` for each row, without a shuffle.

    The metrics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram).
    Null and empty texts have all counts set to 0 and fail the base rules.
    """
    text = col("text")
    df = docs.select("doc_id", stratum.alias("stratum"), text_or_empty().alias("text"))
    df = with_computed(
        df,
        words=words(text),
        lines=F.filter(
            split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        ),
    )
    df = with_computed(df, windows=_sorted_windows(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    metrics = df.select(
        "doc_id",
        "stratum",
        *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )
    is_repetitive = 100 * col("n_repeat_words") > config.max_repeat_percent * col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (col("n_words") < config.min_words) | is_repetitive
    )


def calibrate(
    metrics: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the upper ``cutoff`` for each ``stratum`` and ``rule``, with its rejection counts on the labelled data.

    ``labels`` has ``doc_id`` and ``quality`` (1 means good). Nulls are ignored, conflicting labels resolve to good,
    and duplicate rows count once. The selected cutoff is the certified one that maximizes true rejections minus
    false rejections, with ties going to the most lenient. A rule is omitted, and so rejects nothing, if it has
    no net gain or too few labels. Null is treated as a separate stratum.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    calibration_set = (
        metrics.where(~col("base_failed")).join(doc_labels, "doc_id").distinct()
    )
    signals = calibration_set.select(
        "stratum", "good", explode(_quantized_signals()).alias("rule", "reading")
    )
    label_counts = [count_if("good").alias("good"), count_if(~col("good")).alias("bad")]
    histogram = checkpoint(
        signals.groupBy("stratum", "rule", "reading").agg(*label_counts)
    )

    n_tests = max(1, histogram.select("stratum", "rule").distinct().count())
    rate = config.max_false_rejection / len(_signals())
    alpha = (1 - config.confidence) / n_tests
    rule_window = Window.partitionBy("stratum", "rule")
    cumulative_window = rule_window.orderBy(desc("reading"))
    # The most lenient cutoff that rejects a signal value is one grid step below it.
    candidates = histogram.select(
        "stratum",
        "rule",
        ((F.round(col("reading") * STEPS_PER_UNIT) - 1) / STEPS_PER_UNIT).alias(
            "cutoff"
        ),
        F.sum("good").over(rule_window).alias("n_good"),
        F.sum("good").over(cumulative_window).alias("good_rejected"),
        F.sum("bad").over(cumulative_window).alias("bad_rejected"),
    )
    error_limits = with_computed(
        candidates.select("n_good").distinct(),
        allowed=max_allowed_errors(col("n_good"), rate, alpha),
    )
    gain = col("bad_rejected") - col("good_rejected")
    certified = candidates.join(error_limits, "n_good").where(
        (col("good_rejected") <= col("allowed")) & (gain > 0)
    )
    rank = row_number().over(rule_window.orderBy(gain.desc(), desc("cutoff")))
    return (
        certified.withColumn("place", rank)
        .where("place = 1")
        .select(candidates.columns)
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add a ``kept`` flag and a ``failed_rules`` array listing the calibrated rules that reject the document."""
    join_key = struct("stratum").alias("group")
    cutoff_maps = cutoffs.groupBy(join_key).agg(
        map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs")
    )
    joined = salted_join(
        metrics.select("*", join_key), cutoff_maps, "group", "doc_id", "left"
    )
    failed_rules = map_keys(
        map_filter(
            _quantized_signals(),
            lambda rule, value: value > try_element_at("cutoffs", rule),
        )
    )
    is_kept = ~col("base_failed") & (size("failed_rules") == 0)
    return joined.withColumn("failed_rules", failed_rules).select(
        *metrics.columns, is_kept.alias("kept"), "failed_rules"
    )


def max_allowed_errors(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest ``k`` with ``P(Binomial(trials, rate) <= k) <= alpha``, or -1. Requires ``alpha <= 0.5``."""

    def make_state(log_pmf: Column, cdf: Column, max_errors: Column) -> Column:
        return struct(
            log_pmf.alias("log_term"), cdf.alias("total"), max_errors.alias("most")
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc.total + exp(acc.log_term)
        next_log_pmf = acc.log_term + log((trials - k) / (k + 1) * (rate / (1 - rate)))
        return make_state(next_log_pmf, cdf, acc.most + (cdf <= alpha).cast("int"))

    initial_state = make_state(trials * math.log1p(-rate), lit(0.0), lit(-1))
    return aggregate(
        sequence(lit(0), floor(trials * rate)), initial_state, add_term
    ).most


def _signals() -> dict[str, Column]:
    """Return the signal expression for each calibrated rule. Higher values indicate lower quality."""
    n_words = greatest("n_words", lit(1))
    word_chars = greatest("word_chars", lit(1))
    return {
        "symbols": col("n_symbols") / word_chars,
        "duplicate_lines": col("n_dup_lines") / n_words,
        "repeated_words": col("n_repeat_words") / n_words,
        "word_length": F.abs(log(word_chars / n_words / TYPICAL_WORD_LENGTH)),
    }


def _quantized_signals() -> Column:
    """Return a map from rule name to signal value, rounded up to the cutoff grid."""
    quantized = [
        ceil(signal * STEPS_PER_UNIT) / STEPS_PER_UNIT for signal in _signals().values()
    ]
    return map_from_arrays(array(*map(lit, _signals())), array(*quantized))


def _sorted_windows(tokens: Column) -> Column:
    """Return space-joined n-grams suffixed with their start position, sorted so that duplicates are adjacent."""

    def encode_ngram(start: Column) -> Column:
        return concat_ws(
            " ",
            *[tokens[start + offset] for offset in range(REPEAT_WINDOW)],
            start.cast("string")
        )

    return sort_array(
        transform(index_range(size(tokens) - REPEAT_WINDOW + 1), encode_ngram)
    )


def _count_repeated_words(ngrams: Column) -> Column:
    def equals_next(i: Column) -> Column:
        return ngrams[i + 1].startswith(
            concat(substring_index(ngrams[i], " ", REPEAT_WINDOW), lit(" "))
        )

    def get_word_positions(i: Column) -> Column:
        starts = [
            substring_index(ngrams[i + offset], " ", -1).cast("int")
            for offset in (0, 1)
        ]
        return concat(*[sequence(start, start + REPEAT_WINDOW - 1) for start in starts])

    duplicate_indices = F.filter(index_range(size(ngrams) - 1), equals_next)
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )
