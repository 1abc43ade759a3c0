"""Properties of the physical plans that decide whether a query holds up on large data."""

import math
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tastetrail.models.recommend import top_movies
from tastetrail.plans import log_inspection, ratings, recommender, traffic
from tastetrail.plans.inputs import Inputs
from tastetrail.traffic.parsing import parse_lines

SINGLE_SCAN_LOG_QUERIES = [
    traffic.requests_by_group,
    traffic.top_domains_with_others,
    traffic.institution_shares,
    traffic.top_paths_with_others,
    traffic.domain_active_days,
    traffic.daily_top_hosts,
    traffic.host_sessions,
    traffic.log_sql_status_summary,
    log_inspection.requests_like,
]
HEATMAP_QUERIES = [
    traffic.day_hour_counts,
    traffic.day_hour_grid,
    traffic.day_hour_matrix,
    log_inspection.leader_active_days,
    log_inspection.leader_day_range,
]


@pytest.fixture
def final_plan(set_conf, capsys):
    set_conf("spark.sql.maxMetadataStringLength", "2000")

    def run(result: DataFrame) -> str:
        result.collect()
        result.explain()
        return re.split(
            r"^\+- == Initial Plan ==", capsys.readouterr().out, flags=re.MULTILINE
        )[0]

    return run


@pytest.mark.parametrize(
    "query", SINGLE_SCAN_LOG_QUERIES, ids=lambda query: query.__name__
)
def test_the_log_is_scanned_once_and_parsed_in_the_jvm(
    spark, typical_dir, final_plan, query
):
    plan = final_plan(query(spark, typical_dir))
    assert plan.count("FileScan parquet [raw_line") == 1
    assert not re.search("Python|NestedLoop|Cartesian", plan)
    assert not re.search(
        r"Filter .*raw_line", plan
    ), "a filter parses the line a second time"


@pytest.mark.parametrize("query", HEATMAP_QUERIES, ids=lambda query: query.__name__)
def test_a_heatmap_reads_each_line_once_over_all_its_jobs(
    spark, awkward_dir, monkeypatch, query
):
    lines = Inputs(spark, awkward_dir).table("access_log")
    n_read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Inputs, "requests", lambda _: parse_lines(lines.mapInArrow(count, lines.schema))
    )
    query(spark, awkward_dir).collect()
    assert n_read.value == lines.count()


def test_the_audit_shuffles_the_text_of_suspect_lines_only(
    spark, typical_dir, final_plan
):
    plan = final_plan(traffic.log_quality_audit(spark, typical_dir))
    assert re.search("Exchange hashpartitioning.*suspect_text", plan)
    assert not re.search("Exchange.*raw_line|SortMergeJoin|Python", plan)


def test_top_hosts_are_trimmed_before_their_group_meets_in_one_task(
    spark, typical_dir, final_plan
):
    assert re.search(
        r"WindowGroupLimit .*, 9, Partial",
        final_plan(traffic.top_domains(spark, typical_dir)),
    )


@pytest.mark.parametrize("query", [traffic.rank_hosts, ratings.ratings_time_rank])
def test_full_rankings_use_neither_one_task_nor_all_pairs(
    spark, typical_dir, final_plan, query
):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian", final_plan(query(spark, typical_dir))
    )


def test_every_tile_of_scores_is_a_task_of_its_own(spark, typical_dir, final_plan):
    data = Inputs(spark, typical_dir)
    lists = top_movies(
        data.stored_model(),
        data.ratings(),
        users_per_tile=math.ceil(data.user_vectors().count() / 9),
    )
    assert not re.search("SinglePartition|NestedLoop|Cartesian", final_plan(lists))
    assert lists.select(spark_partition_id()).distinct().count() == 9


def test_split_cutoffs_reach_the_scan(spark, typical_dir, final_plan):
    cutoff = Inputs(spark, typical_dir).splits().cutoffs[50]
    assert f"GreaterThan(ts,{cutoff})" in final_plan(
        recommender.regression_metrics(spark, typical_dir)
    )


def test_likes_are_filtered_in_a_scan_of_only_the_needed_columns(
    spark, typical_dir, final_plan
):
    plan = final_plan(ratings.user_favourite_genre(spark, typical_dir))
    assert "GreaterThanOrEqual(rating,4.0)" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan
