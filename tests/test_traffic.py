"""Edge-case tests for the traffic reports, using small synthetic access logs."""

import pytest

from tastetrail.functions.measures import format_share_label
from tastetrail.operators.frames import create_local_df
from tastetrail.sources.catalog import load_table
from tastetrail.traffic import groups, heatmaps
from tastetrail.traffic.parsing import parse_lines
from tests.compare import assert_same_rows
from tests.made_up import log_line


@pytest.fixture
def universities(spark):
    return groups.university_groups(spark)


def create_requests_df(spark, lines):
    return parse_lines(create_local_df(spark, zip(lines), "raw_line string"))


def test_default_groups_match_host_groups_table(spark, universities, typical_dir):
    assert_same_rows(universities, load_table(spark, typical_dir, "host_groups"))


def test_suffix_match_without_dot_is_counted_but_not_ranked(spark, universities):
    requests_df = create_requests_df(
        spark, map(log_line, ["www.mac.jp", "a.b.ac.jp", "A.B.AC.JP"])
    )
    assert_same_rows(
        groups.group_totals(requests_df, universities),
        [("JP", 2), ("UK", 0), ("US", 0)],
    )
    assert_same_rows(
        groups.rank_hosts(groups.host_counts(requests_df, universities)),
        [("JP", "a.b.ac.jp", 1, 1)],
    )


def test_hosts_are_ranked_before_truncation_to_domain(spark, universities):
    requests_df = create_requests_df(
        spark, map(log_line, ["a.x.edu"] * 3 + ["b.x.edu"] * 3 + ["a.y.edu"] * 4)
    )
    host_counts_df = groups.host_counts(requests_df, universities)
    us_group_df = universities.where("grp = 'US'")
    by_host_df = groups.top_hosts_with_others(host_counts_df, us_group_df).select(
        "pos", "legend"
    )
    expected_legends = {
        1: "y.edu - 40.00%",
        2: "x.edu - 30.00%",
        3: "x.edu - 30.00%",
        10: "Others - 0.00%",
    }
    assert_same_rows(by_host_df, expected_legends.items())
    by_domain_df = groups.top_institutions_with_others(
        host_counts_df, us_group_df
    ).select("pos", "domain", "hosts", "requests")
    assert_same_rows(
        by_domain_df, [(1, "x.edu", 2, 6), (2, "y.edu", 1, 4), (10, "Others", 0, 0)]
    )
    assert_same_rows(heatmaps.top_host_domains(host_counts_df), [("US", "y.edu")])


def test_share_label_rounds_half_to_even(spark):
    shares_df = create_local_df(
        spark,
        [("a", 3.125), ("b", 3.375), ("c", 100.0), ("d", None)],
        "name string, pct double",
    )
    labels = [
        row[0] for row in shares_df.select(format_share_label("name", "pct")).collect()
    ]
    assert labels == ["a - 3.12%", "b - 3.38%", "c - 100.00%", None]


def test_top_domain_matches_partial_labels_unless_whole_labels_is_set(spark):
    requests_df = create_requests_df(
        spark, map(log_line, ["x.edu", "a.x.edu", "a.xx.edu", "a.y.edu"])
    )
    top_domains_df = create_local_df(
        spark, [("US", "x.edu")], "grp string, domain string"
    )
    assert heatmaps.leader_requests(requests_df, top_domains_df).count() == 3
    strict_matches_df = heatmaps.leader_requests(
        requests_df, top_domains_df, whole_labels=True
    )
    assert_same_rows(strict_matches_df.select("host"), [("x.edu",), ("a.x.edu",)])


def test_heatmap_aggregates_across_months_and_pivots_by_hour_or_day(spark):
    timestamps = [
        "02/Feb/2024:05:00:00",
        "02/Mar/2024:05:59:59",
        "04/Mar/2024:23:00:00",
        "no time",
    ]
    requests_df = heatmaps.with_day_and_hour(
        create_requests_df(spark, [log_line("a.x.edu", ts) for ts in timestamps])
    )
    top_domains_df = create_local_df(
        spark, [("US", "x.edu")], "grp string, domain string"
    )
    grid_df = heatmaps.day_hour_grid(
        heatmaps.leader_requests(requests_df, top_domains_df)
    )

    by_hour_df = heatmaps.day_hour_matrix(grid_df).where("hour = 5")
    assert by_hour_df.select("d1", "d2", "d3", "d4", "d5").collect() == [
        (None, 2, 0, 0, None)
    ]
    by_day_df = heatmaps.day_hour_matrix(grid_df, rows="day")
    assert_same_rows(
        by_day_df.select("day", "h5", "h23"), [(2, 2, 0), (3, 0, 0), (4, 0, 1)]
    )
    with pytest.raises(ValueError, match="week"):
        heatmaps.day_hour_matrix(grid_df, rows="week")
