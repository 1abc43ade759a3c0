"""Tests that approximate queries stay within their error bounds and their exact columns match the reference SQL."""

from bisect import bisect_left, bisect_right

from tastetrail.plans import ratings, traffic
from tastetrail.plans.sql_views import (
    GENRES,
    GROUP_REQUESTS,
    IS_VALID_TIMESTAMP,
    IS_LIKED,
    PARSED_LOG,
    UTC_DATE,
)
from tests.compare import run_sql


def assert_counts_and_estimates(result_df, exact_rows):
    exact_by_key = {row[:2]: row[2:] for row in exact_rows}
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_by_key)
    for *key, count, estimate in rows:
        expected_count, n_distinct = exact_by_key[tuple(key)]
        assert count == expected_count
        assert estimate >= 1 and abs(estimate - n_distinct) <= max(2, 0.05 * n_distinct)


def assert_near_quantile(value, sorted_values, quantile):
    assert value in sorted_values
    assert (
        bisect_left(sorted_values, value) <= (quantile + 0.001) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, value)
        >= (quantile - 0.001) * len(sorted_values) - 1
    )


def test_approx_distinct_hosts(spark, any_dir):
    exact_sql = f"""
        WITH {GROUP_REQUESTS},
        periods AS (
            SELECT grp, host, unnest([log_date::VARCHAR, left(log_date::VARCHAR, 7), 'all']) AS period
            FROM grouped WHERE time IS NOT NULL
        )
        SELECT grp, period, count(*), count(DISTINCT host) FROM periods GROUP BY ALL
    """
    assert_counts_and_estimates(
        traffic.approx_distinct_hosts(spark, any_dir), run_sql(any_dir, exact_sql)
    )


def test_approx_genre_audience(spark, any_dir):
    exact_sql = f"""
        WITH {GENRES}
        SELECT genre, year({UTC_DATE}), count(*), count(DISTINCT user_id)
        FROM ratings JOIN genres USING (item_id) WHERE {IS_LIKED} AND {IS_VALID_TIMESTAMP} AND user_id IS NOT NULL GROUP BY ALL
    """
    assert_counts_and_estimates(
        ratings.approx_genre_audience(spark, any_dir), run_sql(any_dir, exact_sql)
    )


def test_approx_heavy_hosts(spark, any_dir):
    counts = dict(
        run_sql(
            any_dir,
            f"WITH {PARSED_LOG} SELECT host, count(*) FROM parsed WHERE host <> '' GROUP BY 1",
        )
    )
    total = sum(counts.values())
    rows = traffic.approx_heavy_hosts(spark, any_dir).collect()
    assert {host for host, count in counts.items() if count >= total / 1000} <= {
        row.host for row in rows
    }
    for host, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[host] >= total / 2000 >= abs(estimate - counts[host])


def test_approx_reply_size_quantiles(spark, any_dir):
    exact_sql = f"WITH {PARSED_LOG} SELECT status, list(bytes ORDER BY bytes) FROM parsed WHERE bytes NOT NULL GROUP BY 1"
    sizes = dict(run_sql(any_dir, exact_sql))
    rows = traffic.approx_reply_size_quantiles(spark, any_dir).collect()
    assert {row.status: row.n_replies for row in rows} == {
        status: len(values) for status, values in sizes.items()
    }
    for row in rows:
        assert row.p50 <= row.p90 <= row.p99
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(value, sizes[row.status], quantile)


def test_approx_split_cutoffs(spark, any_dir):
    all_timestamps = [ts for (ts,) in run_sql(any_dir, "SELECT ts FROM ratings")]
    timestamps = sorted(ts for ts in all_timestamps if ts is not None)
    rows = sorted(ratings.approx_split_cutoffs(spark, any_dir).collect())
    assert [row.train_pct for row in rows] == [50, 65, 80]
    for row in rows:
        n_test = sum(ts > row.cutoff_ts for ts in timestamps)
        assert (row.n_timed, row.n_train, row.n_test) == (
            len(timestamps),
            len(all_timestamps) - n_test,
            n_test,
        )
        if timestamps:
            assert_near_quantile(row.cutoff_ts, timestamps, row.train_pct / 100)
        else:
            assert row.cutoff_ts is None
