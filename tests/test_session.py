from pathlib import Path
from tempfile import gettempdir
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tastetrail.session import (
    CHECKPOINT_SETTING,
    cached,
    checkpoint,
    run_concurrently,
    get_checkpoint_dir,
)


class FakeSparkContext:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        assert self.folder is None
        self.folder = f"{path}/application"


def test_checkpoint_writes_files_to_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
    assert df.count() == 3


def test_checkpoint_dir_uses_session_config():
    session = SimpleNamespace(
        sparkContext=FakeSparkContext("yarn"),
        conf={CHECKPOINT_SETTING: "hdfs://cluster/shared"},
    )
    assert (
        get_checkpoint_dir(session)
        == get_checkpoint_dir(session)
        == "hdfs://cluster/shared/application"
    )


def test_checkpoint_dir_defaults_to_temp_dir_only_in_local_mode():
    assert get_checkpoint_dir(
        SimpleNamespace(sparkContext=FakeSparkContext("local[2]"), conf={})
    ).startswith(gettempdir())
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(
            SimpleNamespace(sparkContext=FakeSparkContext("yarn"), conf={})
        )


def test_nested_cache_is_unpersisted_only_by_owning_context(spark):
    with cached(spark.range(17)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_run_concurrently_keys_results_by_item_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1]) == {
        3: 3,
        1: 1,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
