import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tastetrail.session import create_session
from tastetrail.sources.filesystem import HadoopDirectory
from tests.made_up import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(set_conf) -> None:
    """Disable automatic broadcast joins."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def typical_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def unused_dir(spark, tmp_path_factory) -> str:
    """Write a dataset with only reference data (groups, movies and centers), and no traffic or users."""
    reference_tables = ("host_groups", "movies", "movie_vectors", "segment_centers")
    tables = {
        name: rows if name in reference_tables else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("unused"), tables)


@pytest.fixture(scope="session", params=["typical", "awkward", "unused"])
def any_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def crash_at_commit(monkeypatch):
    """Fail the next commit to a table with the given path suffix, after its data is written."""
    original_create_text = HadoopDirectory.create_text

    def inject_failure(path_suffix: str = "") -> None:
        def fail_once(directory: HadoopDirectory, name: str, text: str) -> None:
            if not directory.path.endswith(path_suffix):
                return original_create_text(directory, name, text)
            monkeypatch.setattr(HadoopDirectory, "create_text", original_create_text)
            raise OSError("simulated crash")

        monkeypatch.setattr(HadoopDirectory, "create_text", fail_once)

    return inject_failure
