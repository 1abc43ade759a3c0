"""Tests that CLI commands dispatch to the correct jobs. All input lines are synthetic."""

import pytest

from tastetrail.cli import main
from tastetrail.plans import all_queries
from tastetrail.sources.tables import read_published
from tastetrail.traffic.estimates import estimate_visitors_by_period
from tests.made_up import log_line, write_lines, write_parquet


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_shows_every_query_with_description(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert list(descriptions) == list(all_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_output_option_publishes_query_result(spark, run, typical_dir, tmp_path):
    assert "UK" in run("query", "requests_by_group", typical_dir, "--output", tmp_path)
    assert read_published(spark, tmp_path).count() == 3


def test_save_option_persists_query_artifacts(spark, run, awkward_dir, tmp_path):
    run("query", "approx_distinct_hosts", awkward_dir, "--save", tmp_path)
    assert (
        not estimate_visitors_by_period(read_published(spark, tmp_path))
        .where("period = 'all'")
        .isEmpty()
    )
    with pytest.raises(SystemExit, match="--save"):
        run("query", "rank_hosts", awkward_dir, "--save", tmp_path)


@pytest.mark.parametrize(
    ("words", "printed"),
    [
        (["log-report"], "|x.edu"),
        (["load-log"], "2024-03-05"),
        (["merge-log"], "a.x.edu"),
        (["stream", "log-ingest"], "stored"),
        (["stream", "top-domains"], "a.x.edu"),
    ],
)
def test_log_commands(run, tmp_path, words, printed):
    write_lines(tmp_path / "inbox/a.gz", [log_line("a.x.edu")])
    assert printed in run(*words, tmp_path / "inbox", tmp_path / "output")


@pytest.mark.parametrize("words", [["load-csv", "ratings"], ["merge-ratings"]])
def test_csv_commands(run, tmp_path, words):
    write_lines(tmp_path / "inbox/a.csv", ["1,2,3.5,123456"])
    assert "123456" in run(*words, tmp_path / "inbox", tmp_path / "output")


def test_stream_loads_static_tables_from_data_dir(run, awkward_dir, tmp_path):
    write_parquet(tmp_path / "inbox/a.parquet", "ratings", [(2, 3, 4.0, 0)])
    stdout = run(
        "stream",
        "model-errors",
        tmp_path / "inbox",
        tmp_path / "output",
        "--data-dir",
        awkward_dir,
    )
    assert "1970-01-01" in stdout
    with pytest.raises(SystemExit, match="--data-dir"):
        run("stream", "model-errors", tmp_path / "inbox", tmp_path / "output")
