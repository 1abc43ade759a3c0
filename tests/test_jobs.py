"""End-to-end tests for batch jobs, from input files to output tables. All input lines are synthetic."""

from datetime import date, datetime

import pytest

from tastetrail.jobs.catalog_history import CatalogHistory
from tastetrail.jobs.loading import load_access_log
from tastetrail.jobs.log_report import run_log_report
from tastetrail.jobs.merging import CurrentRatings, DailyHostRequests
from tastetrail.jobs.promotion import load_live_model, retrain_and_promote
from tastetrail.jobs.splitting import read_split, write_splits
from tastetrail.models.als import AlsConfig
from tastetrail.models.factors import FactorModel
from tastetrail.operators.frames import create_local_df
from tastetrail.plans import traffic
from tastetrail.plans.inputs import Inputs
from tastetrail.plans.sql_views import PARSED_LOG, SPLITS
from tastetrail.sources.catalog import SCHEMAS
from tastetrail.sources.tables import read_published
from tastetrail.traffic.activity import field_coverage_by_date
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import log_line, write_lines
from tests.usage import collect_stage_metrics


@pytest.fixture
def gzip_log(awkward_dir, tmp_path) -> str:
    write_lines(
        tmp_path / "inbox/access.gz",
        [line for line, _ in brute_force.read_rows(awkward_dir, "access_log")],
    )
    return str(tmp_path / "inbox")


def test_log_report_publishes_three_tables_and_overwrites_on_rerun(
    spark, awkward_dir, gzip_log, tmp_path
):
    report = run_log_report(
        spark, gzip_log, tmp_path / "report", Inputs(spark, awkward_dir).groups()
    )
    assert_matches_sql(report.totals, traffic.REQUESTS_BY_GROUP_SQL, awkward_dir)
    assert_matches_sql(
        report.shares.drop("host"), traffic.TOP_DOMAINS_WITH_OTHERS_SQL, awkward_dir
    )
    assert_matches_sql(report.grids, traffic.DAY_HOUR_GRID_SQL, awkward_dir)

    write_lines(tmp_path / "one.gz", [log_line("a.b.ac.uk")])
    run_log_report(spark, tmp_path / "one.gz", tmp_path / "report")
    assert_same_rows(
        read_published(spark, tmp_path / "report/totals"),
        [("JP", 0), ("UK", 1), ("US", 0)],
    )
    assert [
        read_published(spark, tmp_path / "report" / name).count()
        for name in ("shares", "grids")
    ] == [4, 24]


def test_load_preserves_all_log_lines_and_partitions_by_date(
    spark, awkward_dir, gzip_log, tmp_path
):
    load_access_log(spark, gzip_log, tmp_path / "requests")
    loaded_df = load_access_log(spark, gzip_log, tmp_path / "requests")
    expected_sql = f"WITH {PARSED_LOG} SELECT host, time, request, status, bytes, time::DATE AS log_date FROM parsed"
    assert_matches_sql(loaded_df, expected_sql, awkward_dir)
    assert any("/log_date=2024-02-29/" in path for path in loaded_df.inputFiles())
    leap_day_df = field_coverage_by_date(loaded_df).where("log_date = '2024-02-29'")
    assert leap_day_df.collect() == [(date(2024, 2, 29), 1, 1, 1, 1, 10)]


def test_load_writes_requests_without_buffering_in_memory(spark, gzip_log, tmp_path):
    stages = collect_stage_metrics(
        spark, lambda: load_access_log(spark, gzip_log, tmp_path / "requests")
    )
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_log_files_are_merged_exactly_once_despite_commit_failure(
    spark, tmp_path, crash_at_commit
):
    def run_merge():
        table = DailyHostRequests(spark, tmp_path / "table")
        table.merge_inbox(tmp_path / "inbox")
        return table

    write_lines(tmp_path / "inbox/1.gz", [log_line("h", "01/Mar/2024:10:00:00")] * 2)
    write_lines(tmp_path / "inbox/junk.gz", ["junk", log_line("h", "no time")])
    rows_before_crash = run_merge().read().collect()

    write_lines(
        tmp_path / "inbox/2.gz",
        [log_line("h", "01/Mar/2024:09:00:00"), log_line("h", "02/Mar/2024:00:00:00")],
    )
    crash_at_commit()
    with pytest.raises(OSError, match="simulated"):
        run_merge()
    assert_same_rows(
        DailyHostRequests(spark, tmp_path / "table").read(), rows_before_crash
    )

    run_merge()
    table = run_merge()
    table.merge_lines(
        create_local_df(spark, [(log_line("h"), "1.gz")], SCHEMAS["access_log"])
    )
    assert_same_rows(table.applied_files(), [("1.gz",), ("2.gz",), ("junk.gz",)])
    assert_same_rows(
        table.read(),
        [
            (
                "h",
                date(2024, 3, 1),
                3,
                datetime(2024, 3, 1, 9),
                datetime(2024, 3, 1, 10),
            ),
            ("h", date(2024, 3, 2), 1, datetime(2024, 3, 2), datetime(2024, 3, 2)),
        ],
    )


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_upsert_keeps_latest_rating_regardless_of_batch_order(spark, tmp_path, order):
    history = [
        (1, 1, 5.0, 10),
        (1, 2, 5.0, 10),
        (1, 3, 2.0, None),
        (1, 3, 3.0, None),
        (1, 9, float("nan"), 1),
    ]
    batches = [
        ["1,1,1.0,9", "1,2,1.0,10", "1,4,4.0,", "1,5,,3"],
        ["1,2,2.0,10", "1,4,0.5,-7", "junk"],
    ]
    table = CurrentRatings(spark, tmp_path)
    table.merge_history(create_local_df(spark, history, SCHEMAS["ratings"]))
    for batch_index in order:
        lines = [(line, "f") for line in batches[batch_index]]
        table.merge_deliveries(create_local_df(spark, lines, SCHEMAS["rating_lines"]))
    unchanged_rows = [(1, 1, 5.0, 10, "stored"), (1, 3, 3.0, None, "stored")]
    assert_same_rows(
        table.read(),
        [*unchanged_rows, (1, 2, 2.0, 10, "delivered"), (1, 4, 0.5, -7, "delivered")],
    )


def test_all_train_test_splits_round_trip_without_duplicating_rows(
    spark, awkward_dir, tmp_path
):
    ratings = Inputs(spark, awkward_dir).ratings()
    write_splits(ratings, tmp_path, percents=[10])
    write_splits(ratings, tmp_path)
    assert read_published(spark, tmp_path).count() == ratings.count()
    for pct in (50, 65, 80):
        for split in ("train", "test"):
            expected_sql = (
                f"WITH {SPLITS} SELECT user_id, item_id, rating, ts FROM sides"
            )
            expected_sql += f" WHERE train_pct = {pct} AND side = '{split}'"
            assert_matches_sql(
                read_split(spark, tmp_path, pct, split), expected_sql, awkward_dir
            )
    with pytest.raises(ValueError, match="10%"):
        read_split(spark, tmp_path, 10, "train")


def test_late_arriving_batch_creates_version_for_previously_unchanged_record(
    spark, tmp_path
):
    history = CatalogHistory(spark, tmp_path)
    history.apply_catalog(create_local_df(spark, [(1, "Old", None)], SCHEMAS["movies"]))
    history.apply_deliveries(
        create_local_df(spark, [("1,Old,", "b"), ("junk", "b")], SCHEMAS["movie_lines"])
    )
    assert history.versions().collect() == [(1, 1, "Old", None, None, None)]
    for _ in range(2):
        history.apply_deliveries(
            create_local_df(
                spark, [("1,New,X", "a"), ("1,New,", "a")], SCHEMAS["movie_lines"]
            )
        )
    versions = [
        (1, 1, "Old", None, None, "a"),
        (1, 2, "New", "X", "a", "b"),
        (1, 3, "Old", None, "b", None),
    ]
    assert_same_rows(history.versions(), versions)
    assert history.as_of("a").collect() == [(1, "New", "X")]


def test_model_is_promoted_only_after_successful_run(spark, tmp_path, crash_at_commit):
    def run_promotion(stored_prediction):
        users = create_local_df(
            spark, [(0, [1.0]), (1, [1.0]), (9, [1.0])], SCHEMAS["user_vectors"]
        )
        movies = create_local_df(
            spark,
            [(item, [stored_prediction]) for item in range(3)],
            SCHEMAS["movie_vectors"],
        )
        return sorted(
            retrain_and_promote(
                history_df, incoming_df, FactorModel.of(users, movies), tmp_path
            ).collect()
        )

    def get_live_prediction():
        return load_live_model(spark, tmp_path).predict(history_df).first().prediction

    history_rows = [
        (user, item, 4.0, 1) for user in range(3) for item in range(8) if user != item
    ]
    history_df = create_local_df(spark, history_rows, SCHEMAS["ratings"])
    incoming_rows = [
        (0, 0, 4.0, 2),
        (1, 1, 4.0, 2),
        (2, 2, 4.0, 2),
        (9, 0, 1.0, 2),
        (8, 8, 1.0, 2),
        (0, 1, 0.5, 2),
    ]
    incoming_df = create_local_df(spark, incoming_rows, SCHEMAS["ratings"])
    assert run_promotion(4.0)[1] == ("stored", 5, 3, 2, 0.0, 0.0, 0.0, True)
    crash_at_commit("comparison")
    with pytest.raises(OSError, match="simulated"):
        run_promotion(-4.0)
    assert get_live_prediction() == 4.0
    retrained, stored = run_promotion(-4.0)
    assert (retrained[:4], retrained.is_live, stored.rmse, stored.is_live) == (
        ("retrained", 5, 3, 2),
        True,
        8.0,
        False,
    )
    assert 3.5 < get_live_prediction() < 4.0
