"""Test queries on a small synthetic dataset against hand-calculated results."""

from datetime import date, datetime
from math import log2, sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tastetrail.models.related import co_liked_movies
from tastetrail.models.segments import rank_by_size
from tastetrail.plans import log_inspection, ratings, recommender, segments, traffic
from tastetrail.sources.catalog import load_table
from tastetrail.traffic.audits import audit_file_quality
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import MAX_LONG, log_line, write_tables

FILE = "access-2024-03-02.gz"
FIRST = date(2024, 3, 1)
SECOND = date(2024, 3, 2)
LOG_LINES = [
    log_line("a.x.edu", "01/Mar/2024:10:00:00", "GET /a?q=1", "200 10"),
    log_line("a.x.edu", "01/Mar/2024:10:00:00", "GET /a?q=1", "200 10"),
    log_line("b.x.edu", "01/Mar/2024:11:00:00", "GET /b", "404 -"),
    log_line("a.x.edu", "02/Mar/2024:11:00:00", "GET /b", "200 5"),
    log_line("c.xx.edu", "02/Mar/2024:12:20:00", "GET /a", "200 1"),
    log_line("c.xx.edu", "02/Mar/2024:12:50:00", "GET /c", "500 2"),
    log_line("D.EDU", "02/Mar/2024:12:00:00", "GET /a", "200 1"),
    log_line("medu", "never", "GET /a", "200 1"),
    "junk",
]
# Sorted by timestamp. The 50%, 65% and 80% splits train on the first 6, 7 and 9 rows.
RATINGS = [
    (None, 1, 4.0, None),
    (1, 1, 5.0, 1),
    (1, 1, 5.0, 1),
    (2, 3, 4.0, 3),
    (9, 2, 1.0, 4),
    (1, 7, 4.0, 5),
    (9, 1, 2.25, 6),
    (1, 1, 2.0, 7),
    (2, None, 3.0, 8),
    (1, 3, 4.0, 9),
    (2, 2, 4.0, 40_000_000),
]
EXPECTED_HOURLY_COUNTS = {
    ("x.edu", FIRST): {10: 2, 11: 1},
    ("x.edu", SECOND): {11: 1},
    ("xx.edu", SECOND): {12: 2},
}
EXPECTED_QUALITY_ISSUE_COUNTS = {
    "null_field": 2,
    "off_scale": 1,
    "unknown_movie": 1,
    "repeated_row": 1,
    "repeated_pair": 2,
}

EXPECTED_RESULTS = {
    traffic.top_domain_lists: [
        (
            "US",
            ["a.x.edu", "c.xx.edu", "b.x.edu"],
            ["x.edu", "xx.edu", "x.edu"],
            [3, 2, 1],
        ),
        ("XX", [], [], []),
    ],
    traffic.top_paths_with_others: [
        *[
            ("US", 1, "/a", 3, 50.0),
            ("US", 2, "/b", 2, 100 / 3),
            ("US", 3, "/c", 1, 100 / 6),
        ],
        *[("US", 10, "Others", 0, 0.0), ("XX", 10, "Others", 0, None)],
    ],
    traffic.institution_calendar_grid: [
        ("US", *domain_day, hour, counts.get(hour, 0))
        for domain_day, counts in EXPECTED_HOURLY_COUNTS.items()
        for hour in range(24)
    ],
    traffic.domain_active_days: [
        ("US", "x.edu", 4, 2, 2, FIRST, SECOND, 10),
        ("US", "xx.edu", 2, 1, 1, SECOND, SECOND, 12),
    ],
    traffic.daily_traffic_summary: [
        ("US", FIRST, 3, 2, 2, 100.0),
        ("US", SECOND, 3, 2, 1, 75.0),
    ],
    traffic.daily_top_hosts: [
        *[("US", FIRST, 1, "a.x.edu", 2, None), ("US", FIRST, 2, "b.x.edu", 1, None)],
        *[("US", SECOND, 1, "c.xx.edu", 2, None), ("US", SECOND, 2, "a.x.edu", 1, 1)],
    ],
    traffic.log_quality_audit: [(FILE, 9, 1, 2, 1, 1, 2, 1, 3)],
    traffic.suffix_rule_audit: [
        ("US", "medu", "counted_not_ranked", 1),
        ("US", "D.EDU", "wrong_case", 1),
        ("US", "c.xx.edu", "look_alike", 2),
    ],
    traffic.log_sql_status_summary: [
        ("US", 200, 4, 2, 26),
        ("US", 404, 1, 1, 0),
        ("US", 500, 1, 1, 2),
    ],
    traffic.visit_navigation: [
        *[
            (None, "/a", 3, 60.0),
            (None, "/b", 2, 40.0),
            ("/b", None, 2, 100.0),
            ("/c", None, 1, 100.0),
        ],
        *[("/a", "/a", 1, 25.0), ("/a", "/c", 1, 25.0), ("/a", None, 2, 50.0)],
    ],
    traffic.failing_paths: [
        ("/b", 2, 1, 1, datetime(2024, 3, 1, 11), datetime(2024, 3, 1, 11), True),
        (
            "/c",
            1,
            1,
            1,
            datetime(2024, 3, 2, 12, 50),
            datetime(2024, 3, 2, 12, 50),
            False,
        ),
    ],
    ratings.ratings_null_audit: [
        (*RATINGS[0], ["user_id", "ts"]),
        (*RATINGS[8], ["item_id"]),
    ],
    ratings.ratings_integrity_report: [
        (issue, count, 100 * count / 11)
        for issue, count in EXPECTED_QUALITY_ISSUE_COUNTS.items()
    ],
    ratings.split_preview: [
        (train_pct, subset, pos, *row)
        for train_pct, n_train in [(50, 6), (65, 7), (80, 9)]
        for subset, rows in [("train", RATINGS[:5]), ("test", RATINGS[n_train:])]
        for pos, row in enumerate(rows, 1)
    ],
    ratings.genre_rating_stats: [
        ("A", 4, 2, 2, 1, 14.25 / 4),
        ("B", 6, 3, 3, 2, 19.25 / 6),
    ],
    ratings.genre_shares_by_year: [
        *[
            (1970, 1, "A", 2, 50.0),
            (1970, 2, "B", 2, 50.0),
            (1970, 6, "Others", 0, 0.0),
        ],
        *[(1971, 1, "B", 1, 100.0), (1971, 6, "Others", 0, 0.0)],
    ],
    ratings.user_favourite_genre: [(1, "A", 2, 50.0), (2, "B", 1, 100.0)],
    # The scored test rows have prediction errors of -2, 3 and 1.
    recommender.regression_metrics: [
        (50, 4, 3, sqrt(14 / 3), 14 / 3, 2.0),
        (65, 3, 3, sqrt(14 / 3), 14 / 3, 2.0),
        (80, 2, 2, sqrt(5), 5.0, 2.0),
    ],
    recommender.errors_by_genre: [
        ("A", 3, 4.0, 4.0, sqrt(2), 4 / 3),
        ("B", 4, 4.0, 3.75, sqrt(7 / 4), 5 / 4),
    ],
    # The relevant movie is recommended at rank 2 for user 1 and at rank 1 for user 2.
    recommender.ranking_metrics: [(2, 0.1, 1.0, (1 / log2(3) + 1) / 2)],
    recommender.similar_movies: [
        *[
            (1, 1, 2, 11 / sqrt(17 * 13)),
            (1, 2, 3, 9 / sqrt(17 * 26)),
            (2, 1, 3, 17 / sqrt(13 * 26)),
        ],
        *[
            (2, 2, 1, 11 / sqrt(17 * 13)),
            (3, 1, 2, 17 / sqrt(13 * 26)),
            (3, 2, 1, 9 / sqrt(17 * 26)),
        ],
    ],
    recommender.co_liked_movies: [
        *[
            (1, 1, 7, 1, 1.0),
            (1, 2, 3, 1, 0.5),
            (7, 1, 1, 1, 1.0),
            (7, 2, 3, 1, 0.5),
            (2, 1, 3, 1, 0.5),
        ],
        *[(3, 1, 1, 1, 0.5), (3, 2, 2, 1, 0.5), (3, 3, 7, 1, 0.5)],
    ],
    segments.cluster_genre_lift: [
        (0, "A", 2, 50.0, 1.25),
        (0, "B", 2, 50.0, 5 / 6),
        (1, "B", 1, 100.0, 5 / 3),
    ],
    segments.largest_cluster_members: [(1, 0, 5, 4), (3, 0, 0, 0)],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory) -> str:
    tables = {
        "access_log": [(line, FILE) for line in LOG_LINES],
        "host_groups": [("US", "edu", ".edu", 2), ("XX", ".xx", ".xx", 2)],
        "ratings": RATINGS,
        "movies": [(1, "One", "A|B"), (2, "Two", "B"), (3, "Three", None)],
        "user_vectors": [(1, [1, 0]), (2, [0, 1]), (3, [2, 0])],
        "movie_vectors": [(1, [4, 1]), (2, [2, 3]), (3, [1, 5]), (4, [0, 0])],
        "segment_centers": [(0, [1, 0]), (1, [0, 1])],
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), tables)


def write_log_tables(data_dir, lines, host_groups=()) -> str:
    return write_tables(
        data_dir,
        {"access_log": [(line, FILE) for line in lines], "host_groups": host_groups},
    )


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tiny_dir, query):
    assert_same_rows(query(spark, tiny_dir), EXPECTED_RESULTS[query])


def test_genre_and_timeline_reports_are_sorted(spark, typical_dir):
    genre_rows = ratings.genres_by_popularity(spark, typical_dir).collect()
    hourly_rows = log_inspection.hourly_timeline(spark, typical_dir).collect()
    assert genre_rows == sorted(genre_rows, key=lambda row: (-row.n_ratings, row.genre))
    assert hourly_rows == sorted(hourly_rows)


@pytest.mark.parametrize(("last", "expected"), [(7, None), (-MAX_LONG, MAX_LONG)])
def test_session_total_bytes_is_exact_when_half_hour_subtotal_overflows(
    spark, tmp_path, last, expected
):
    bytes_by_time = {"10:29": MAX_LONG, "10:28": MAX_LONG, "10:31": last}
    lines = [
        log_line("h", f"05/Mar/2024:{time}:00", reply=f"200 {size}")
        for time, size in bytes_by_time.items()
    ]
    assert traffic.host_sessions(spark, write_log_tables(tmp_path, lines)).select(
        "total_bytes"
    ).collect() == [(expected,)]


def test_surge_spanning_midnight_is_a_single_incident(spark, tmp_path):
    timestamps = [
        f"0{day + (hour == '00')}/Mar/2024:{hour}:30:00"
        for day in (1, 2, 3)
        for hour in ("23", "00")
    ]
    lines = [log_line("usual", ts) for ts in timestamps]
    lines += [
        log_line(host, ts)
        for ts in timestamps[2:4]
        for host in ("", "", "", "b", "b", "a", "a")
    ]
    assert_same_rows(
        traffic.traffic_incidents(spark, write_log_tables(tmp_path, lines)),
        [
            (datetime(2024, 3, 2, 1), "outage", 22, 0, None),
            (datetime(2024, 3, 2, 23), "surge", 2, 16, "a"),
            (datetime(2024, 3, 3, 1), "outage", 22, 0, None),
        ],
    )


def test_top_domain_shorter_than_group_suffix_matches_ungrouped_hosts(spark, tmp_path):
    lines = [
        log_line(host) for host in ("a.cs.x.edu", "b.x.edu", "c.xx.edu", "d.y.edu")
    ]
    data_dir = write_log_tables(tmp_path, lines, [("CS", ".y.edu", ".cs.x.edu", 2)])
    assert traffic.day_hour_counts(spark, data_dir).collect() == [
        ("CS", "x.edu", 5, 10, 3)
    ]


def test_quality_audit_is_exact_when_all_hashes_collide(spark, awkward_dir):
    audit_df = audit_file_quality(
        load_table(spark, awkward_dir, "access_log"), lambda *_: lit(5).cast("bigint")
    )
    assert_matches_sql(audit_df, traffic.LOG_QUALITY_AUDIT_SQL, awkward_dir)


def test_co_liked_movies_are_independent_of_chunk_size(spark, awkward_dir):
    co_liked_df = co_liked_movies(
        load_table(spark, awkward_dir, "ratings"), likes_per_chunk=3
    )
    assert_matches_sql(co_liked_df, recommender.CO_LIKED_MOVIES_SQL, awkward_dir)


def test_rank_by_size_handles_large_segment_count(spark):
    ranked_df = rank_by_size(
        spark.range(100_050).selectExpr("id AS cluster_id", "id % 7 AS n_users")
    )
    assert ranked_df.agg(F.count("*"), F.max("pos")).first() == (100_050, 100_050)
