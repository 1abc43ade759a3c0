"""Test that streaming jobs match batch results regardless of arrival order, restarts and crashes.

All input lines are synthetic.
"""

import random
import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tastetrail.operators.frames import create_local_df
from tastetrail.plans.inputs import Inputs
from tastetrail.plans.segments import CLUSTER_GENRE_LIFT_SQL
from tastetrail.plans.sql_views import (
    HOST_SHARES,
    IS_VALID_TIMESTAMP,
    PARSED_LOG,
    STORED_MODEL,
    IS_VALID_RATING,
    UTC_DATE,
)
from tastetrail.plans.traffic import HOST_SESSIONS_SQL
from tastetrail.sources.catalog import SCHEMAS, stream_table
from tastetrail.sources.text import create_log_source
from tastetrail.streaming.ratings import (
    LatestRatings,
    MonthlyModelErrors,
    SegmentGenres,
    UserVectors,
)
from tastetrail.streaming.traffic import (
    HostLeaderboard,
    HostSessions,
    HourlyGroupRequests,
    LogIngest,
)
from tests import brute_force
from tests.brute_force import USER
from tests.compare import assert_same_rows, run_sql
from tests.made_up import log_line, write_lines, write_parquet
from tests.usage import collect_stage_metrics


@pytest.fixture
def data(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, crash_at_commit):
    """Stream a table in random order as three micro-batches. The second crashes before committing and is replayed."""

    def run_stream(table_name, job_class, *static_tables, crash_in=""):
        def create_job():
            return job_class(spark, tmp_path / "output", *static_tables)

        rows = brute_force.read_rows(awkward_dir, table_name)
        random.Random(0).shuffle(rows)
        assert create_job().result().isEmpty()
        write_parquet(tmp_path / "inbox/0.parquet", table_name, rows[0::3])
        stream_df = stream_table(
            spark, str(tmp_path / "inbox"), table_name, files_per_batch=1
        )
        create_job().catch_up(stream_df)
        assert not create_job().result().isEmpty()

        for file_number in (1, 2):
            write_parquet(
                tmp_path / f"inbox/{file_number}.parquet",
                table_name,
                rows[file_number::3],
            )
        crash_at_commit(crash_in)
        with pytest.raises(StreamingQueryException, match="simulated"):
            create_job().catch_up(stream_df)
        create_job().catch_up(stream_df)
        return create_job().result()

    return run_stream


def test_ingest_stores_or_quarantines_each_line_exactly_once(
    spark, awkward_dir, tmp_path
):
    lines = [line for line, _ in brute_force.read_rows(awkward_dir, "access_log")]
    job = LogIngest(spark, tmp_path / "output")
    assert job.result().isEmpty()
    for file_number in range(2):
        write_lines(tmp_path / f"inbox/{file_number}.gz", lines[file_number::2])
        job.catch_up(create_log_source(spark, tmp_path / "inbox").stream())
    # Delete the last commit log entry so Spark replays that batch, as it would after a crash.
    for name in ("1", ".1.crc"):
        (tmp_path / "output/checkpoint/commits" / name).unlink()
    job.catch_up(create_log_source(spark, tmp_path / "inbox").stream())

    valid_predicate = "host <> '' AND time IS NOT NULL"
    requests_sql = (
        f"SELECT host, time, request, status, bytes FROM parsed WHERE {valid_predicate}"
    )
    quarantine_sql = f"SELECT if(host = '', 'no_host', 'no_time'), raw_line FROM parsed WHERE NOT ({valid_predicate})"
    assert_same_rows(
        job.requests().drop("log_file"),
        run_sql(awkward_dir, f"WITH {PARSED_LOG} {requests_sql}"),
    )
    assert_same_rows(
        job.quarantine().drop("log_file"),
        run_sql(awkward_dir, f"WITH {PARSED_LOG} {quarantine_sql}"),
    )
    line_counts_df = job.result().groupBy("log_file").sum("n_lines")
    assert_same_rows(
        line_counts_df, [("0.gz", len(lines[0::2])), ("1.gz", len(lines[1::2]))]
    )


def test_hourly_group_requests(feed, data):
    expected_sql = f"""
        WITH {PARSED_LOG} SELECT grp, date_trunc('hour', time), count(*)
        FROM parsed JOIN host_groups ON ends_with(host, count_suffix) WHERE time IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(
        feed("access_log", HourlyGroupRequests, data.groups()),
        run_sql(data.data_dir, expected_sql),
    )


def test_leaderboard_recovers_when_counts_are_committed_but_not_published(feed, data):
    expected = run_sql(data.data_dir, f"WITH {HOST_SHARES} SELECT * FROM slices")
    assert_same_rows(
        feed("access_log", HostLeaderboard, data.groups(), crash_in="leaderboard"),
        expected,
    )


def test_host_sessions(feed, data):
    expected = run_sql(
        data.data_dir,
        f"SELECT host, start_time, end_time, requests FROM ({HOST_SESSIONS_SQL})",
    )
    assert_same_rows(feed("access_log", HostSessions), expected)


def test_late_event_merges_sessions_that_end_days_apart(spark, tmp_path):
    def merge(batch_id, timestamps):
        lines = [(log_line("h", ts_text), "made-up.gz") for ts_text in timestamps]
        job.merge_batch(create_local_df(spark, lines, SCHEMAS["access_log"]), batch_id)

    job = HostSessions(spark, tmp_path)
    times_of_day = [
        f"{hour:02d}:{minute}:00" for hour in range(24) for minute in (20, 50)
    ]
    three_day_timestamps = [
        f"0{day}/Mar/2024:{time_of_day}"
        for day in (2, 3, 4)
        for time_of_day in times_of_day
    ]
    merge(0, ["01/Mar/2024:23:40:00", *three_day_timestamps])
    assert job.result().count() == 2
    merge(1, ["02/Mar/2024:00:05:00"])
    merge(1, ["02/Mar/2024:00:05:00"])
    merge(2, ["no time"])
    assert job.result().collect() == [
        ("h", datetime(2024, 3, 1, 23, 40), datetime(2024, 3, 4, 23, 50), 146)
    ]


@pytest.mark.parametrize(("broadcast_limit", "scans"), [("-1", 1), ("10m", 2)])
def test_merge_batch_avoids_extra_scans_of_stored_sessions(
    spark, tmp_path, set_conf, broadcast_limit, scans
):
    def create_batch_df(hosts):
        return create_local_df(
            spark,
            [(log_line(f"h{host}"), "made-up.gz") for host in hosts],
            SCHEMAS["access_log"],
        )

    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    job = HostSessions(spark, tmp_path)
    n_stored = 1000
    job.merge_batch(create_batch_df(range(n_stored)), 0)
    stages = collect_stage_metrics(
        spark, lambda: job.merge_batch(create_batch_df([0, n_stored]), 1)
    )
    assert sum(stage.inputRecords() for stage in stages) < (scans + 0.5) * n_stored
    assert_same_rows(job.result().groupBy("requests").count(), [(1, n_stored), (2, 1)])


def test_sessions_count_duplicate_lines_and_skip_malformed_lines(
    spark, tmp_path, no_broadcast
):
    job = HostSessions(spark, tmp_path)
    malformed_lines = [None, "", log_line(""), log_line("h", "no time")]
    batches = [
        [log_line("h"), log_line("H"), *malformed_lines],
        [],
        malformed_lines,
        [log_line("h")] * 2,
    ]
    for batch_id, lines in enumerate(batches):
        job.merge_batch(
            create_local_df(
                spark, [(line, "made-up.gz") for line in lines], SCHEMAS["access_log"]
            ),
            batch_id,
        )
    event_time = datetime(2024, 3, 5, 10)
    assert_same_rows(
        job.result(),
        [("h", event_time, event_time, 3), ("H", event_time, event_time, 1)],
    )


def test_latest_ratings(feed, data):
    expected_sql = f"""
        SELECT user_id, item_id, first(rating ORDER BY ts DESC NULLS LAST, rating DESC), max(ts), count(*)
        FROM ratings WHERE {IS_VALID_RATING} GROUP BY ALL
    """
    assert_same_rows(
        feed("ratings", LatestRatings), run_sql(data.data_dir, expected_sql)
    )


def test_active_stream_processes_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = LatestRatings(spark, tmp_path / "output")
    query = job.start(
        stream_table(spark, str(tmp_path / "inbox"), "ratings"),
        interval="100 milliseconds",
    )
    try:
        for file_number, (rating, ts) in enumerate([(2.0, 5), (5.0, 4)], 1):
            # Input files must appear atomically, so write outside the source directory and then rename.
            write_parquet(tmp_path / "next.parquet", "ratings", [(1, 1, rating, ts)])
            (tmp_path / "next.parquet").rename(
                tmp_path / f"inbox/{file_number}.parquet"
            )
            deadline = time.monotonic() + 60
            while job.result().collect() != [(1, 1, 2.0, 5, file_number)]:
                assert query.isActive and time.monotonic() < deadline
    finally:
        query.stop()


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_monthly_model_errors(feed, data, set_conf, broadcast_limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    expected_sql = f"""
        WITH {STORED_MODEL},
        errors AS (
            SELECT ts, rating - list_dot_product(u, v) AS e
            FROM ratings LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id) WHERE {IS_VALID_RATING}
        )
        SELECT date_trunc('month', {UTC_DATE})::DATE, count(*), count(e), sqrt(avg(e * e)), avg(abs(e))
        FROM errors WHERE {IS_VALID_TIMESTAMP} GROUP BY ALL
    """
    errors_df = feed(
        "ratings", MonthlyModelErrors, data.stored_model(), crash_in="months"
    )
    assert_same_rows(errors_df, run_sql(data.data_dir, expected_sql))


def test_user_vectors(feed, data):
    ratings, movie_vectors = brute_force.read_ratings_and_movie_vectors(data.data_dir)
    expected = brute_force.vector_rows(
        ratings, USER, brute_force.solve_ridge(ratings, USER, movie_vectors)
    )
    assert_same_rows(
        feed("ratings", UserVectors, data.table("movie_vectors")), expected
    )


def test_segment_genres(feed, data):
    expected_sql = f"""
        SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY n_ratings DESC, genre) AS pos,
               genre, n_ratings
        FROM ({CLUSTER_GENRE_LIFT_SQL}) QUALIFY pos <= 5
    """
    top_genres_df = feed(
        "ratings",
        SegmentGenres,
        data.stored_segments(),
        data.movies(),
        crash_in="lists",
    )
    assert_same_rows(top_genres_df, run_sql(data.data_dir, expected_sql))
