"""Tests for path transition counts and shuffle volume, with and without host skew. All log lines are synthetic."""

from datetime import datetime, timedelta

import pytest

from tastetrail.plans.inputs import Inputs
from tastetrail.plans.traffic import VISIT_NAVIGATION_SQL, visit_navigation
from tastetrail.sources.catalog import SCHEMAS
from tastetrail.traffic.navigation import count_path_transitions
from tastetrail.traffic.parsing import request_count
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import MALFORMED_LOG_LINES, log_line, write_tables
from tests.usage import get_max_task_shuffle_read_records, collect_stage_metrics


def make_request_line(host: str, offset_seconds: int, path: str) -> str:
    timestamp = datetime(2024, 3, 5) + timedelta(seconds=offset_seconds)
    return log_line(host, f"{timestamp:%d/Mar/%Y:%H:%M:%S}", f"GET {path} HTTP/1.0")


def write_log_tables(data_dir, lines) -> str:
    return write_tables(
        data_dir,
        dict.fromkeys(SCHEMAS, ())
        | {"access_log": [(line, "made-up.gz") for line in lines]},
    )


def make_short_sessions(n_hosts: int) -> list[str]:
    offsets = [0, 5, 4000, 4005]
    return [
        make_request_line(f"h{host}", offset, f"/{(host + offset) % 3}")
        for host in range(n_hosts)
        for offset in offsets
    ]


def test_requests_from_unskewed_hosts_are_shuffled_once(spark, tmp_path):
    lines = make_short_sessions(2000)
    data_dir = write_log_tables(tmp_path, lines)
    stages = collect_stage_metrics(
        spark, lambda: visit_navigation(spark, data_dir).collect()
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * len(lines)


@pytest.mark.parametrize(
    "seconds_apart", [0, 30], ids=["one repeated line", "one busy host"]
)
def test_skewed_host_does_not_overload_single_task(
    spark, tmp_path, set_conf, seconds_apart
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_lines = [
        make_request_line("proxy", i * seconds_apart, "/0") for i in range(4000)
    ]
    data_dir = write_log_tables(tmp_path, make_short_sessions(2000) + skewed_lines)
    stages = collect_stage_metrics(
        spark,
        lambda: assert_matches_sql(
            visit_navigation(spark, data_dir), VISIT_NAVIGATION_SQL, data_dir
        ),
    )
    assert get_max_task_shuffle_read_records(spark, stages) < len(skewed_lines) / 2


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_edge_cases_match_sql_for_skewed_and_unskewed_hosts(
    spark, tmp_path, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    # Cover a timestamp tie, a duplicate, an empty path, a gap of exactly 30 minutes, and a gap one second longer.
    events = [
        (7, "/b"),
        (7, "/a"),
        (7, "/a"),
        (9, "?only=query"),
        (1809, "/A"),
        (3610, "/a"),
    ]
    unskewed_lines, skewed_lines = (
        [make_request_line(host, *event) for event in events]
        for host in ("quiet", "busy")
    )
    data_dir = write_log_tables(
        tmp_path,
        [
            *unskewed_lines,
            *skewed_lines * 100,
            make_request_line("", 7, "/a"),
            *MALFORMED_LOG_LINES,
            None,
        ],
    )
    assert_matches_sql(
        visit_navigation(spark, data_dir), VISIT_NAVIGATION_SQL, data_dir
    )


def test_preaggregated_and_raw_requests_produce_same_transitions(spark, tmp_path):
    requests = Inputs(
        spark,
        write_log_tables(tmp_path, make_short_sessions(5) + make_short_sessions(2) * 2),
    ).requests()
    rollup = requests.groupBy("host", "time", "request").agg(request_count(requests))
    assert_same_rows(count_path_transitions(rollup), count_path_transitions(requests))


def test_empty_log_has_no_transitions(spark, tmp_path):
    assert visit_navigation(spark, write_log_tables(tmp_path, [])).isEmpty()
