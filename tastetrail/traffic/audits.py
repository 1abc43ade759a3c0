"""Data quality checks for log files and for the suffix rules that assign hosts to groups."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tastetrail.functions.logs import parse_file_date, is_within_domain
from tastetrail.functions.text import ascii_lower
from tastetrail.operators.frames import union_all
from tastetrail.operators.joins import join_on_suffix
from tastetrail.session import checkpoint
from tastetrail.traffic.groups import join_groups_by_rank_suffix
from tastetrail.traffic.heatmaps import leader_requests, top_host_domains
from tastetrail.traffic.parsing import parse_lines, request_count

# Maximum number of 64-bit words in the duplicate fingerprint bitmap, which bounds its broadcast size.
DUPLICATE_BITMAP_WORDS = 2**21


def audit_file_quality(
    lines: DataFrame, fingerprint: Callable[..., Column] = xxhash64
) -> DataFrame:
    """Count the lines in each log file that have missing fields, are duplicates, or predate the file's date.

    The first pass finds duplicate fingerprints. The second shuffles the text of candidate duplicates
    for exact comparison. All other lines are counted without shuffling their text.
    """
    parsed = parse_lines(
        _with_duplicate_candidates(lines, fingerprint("log_file", "raw_line"))
    )
    missing_checks = {
        "no_host": col("host") == "",
        "no_time": col("time").isNull(),
        "no_request": col("request") == "",
        "no_status": col("status").isNull(),
        "no_bytes": col("bytes").isNull(),
    }
    counts = {
        "n_lines": F.count("*"),
        **{name: count_if(is_missing) for name, is_missing in missing_checks.items()},
    }
    counts["repeats"] = greatest(F.count("suspect_text") - 1, lit(0))
    grouped = parsed.groupBy(
        "log_file", col("time").cast("date").alias("log_date"), "suspect_text"
    )
    by_date = grouped.agg(*[count.alias(name) for name, count in counts.items()])
    late_count = when(
        col("log_date") < parse_file_date(col("log_file")), col("n_lines")
    ).otherwise(0)
    return by_date.groupBy("log_file").agg(
        *[F.sum(name).alias(name) for name in counts], F.sum(late_count).alias("late")
    )


def find_misclassified_hosts(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Return hosts that cause discrepancies between totals, rankings and heatmaps, each with a ``reason``.

    ``counted_not_ranked`` hosts count toward a group's total but are not ranked. ``wrong_case`` hosts match
    their group only case-insensitively. ``look_alike`` hosts appear in a top host domain's heatmap but
    belong to a different domain.
    """
    hosts = checkpoint(requests.groupBy("host").agg(request_count(requests)))
    host = col("host")
    rank_suffix = col("rank_suffix")
    is_unranked = ~host.endswith(rank_suffix)
    top_domains = top_host_domains(join_groups_by_rank_suffix(hosts, groups))
    findings = {
        "counted_not_ranked": join_on_suffix(
            hosts, host, groups, col("count_suffix")
        ).where(is_unranked),
        "wrong_case": join_on_suffix(
            hosts, ascii_lower(host), groups, ascii_lower(rank_suffix)
        ).where(is_unranked),
        "look_alike": leader_requests(hosts, top_domains).where(
            ~is_within_domain(host, col("domain"))
        ),
    }
    return union_all(
        df.select("grp", "host", lit(reason).alias("reason"), "requests")
        for reason, df in findings.items()
    )


def _with_duplicate_candidates(lines: DataFrame, fingerprint: Column) -> DataFrame:
    """Add ``suspect_text``: the raw line if it is a candidate duplicate, otherwise null.

    A saturated bitmap affects performance but not correctness.
    """
    hashed = lines.withColumn("_print", fingerprint)
    word_index = pmod(shiftright("_print", 6), lit(DUPLICATE_BITMAP_WORDS)).alias(
        "_word"
    )
    bit_mask = expr("shiftleft(1L, int(_print & 63))")
    duplicate_hashes = hashed.groupBy("_print").count().where("count > 1")
    bitmap = checkpoint(
        duplicate_hashes.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    )
    joined = hashed.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_candidate = col("_bits").bitwiseAND(bit_mask) != 0
    return joined.select(
        *lines.columns, when(is_candidate, col("raw_line")).alias("suspect_text")
    )
