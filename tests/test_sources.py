"""Test file sources and table storage. All input lines are synthetic."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, lit, xxhash64

from tastetrail.operators.frames import create_local_df
from tastetrail.sources.filesystem import HadoopDirectory
from tastetrail.sources.tables import (
    DatePartitionedTable,
    KeyedTable,
    SnapshotTable,
    publish,
    read_published,
)
from tastetrail.sources.text import create_log_source
from tests.compare import assert_same_rows
from tests.made_up import MALFORMED_LOG_LINES, write_lines

COUNTS_SCHEMA = "key bigint, n bigint"


def test_reads_all_lines_with_file_names_from_plain_and_gzip_files(spark, tmp_path):
    file_names = ["a.gz", "b c+%é.log"]
    for name in file_names:
        write_lines(tmp_path / name, MALFORMED_LOG_LINES)
    lines_df = create_log_source(spark, tmp_path).read()
    assert_same_rows(
        lines_df, [(line, name) for line in MALFORMED_LOG_LINES for name in file_names]
    )


def test_reads_partition_directory_as_single_log_file(spark, tmp_path):
    for name in [
        "log_file=007/part-0.gz",
        "log_file=007/part-1.gz",
        "log_file=8/part-0.gz",
    ]:
        write_lines(tmp_path / name, ["x"])
    source = create_log_source(spark, tmp_path)
    assert_same_rows(source.read(), [("x", "007"), ("x", "007"), ("x", "8")])
    assert_same_rows(
        source.read_except(create_local_df(spark, [("007",)], "log_file string")),
        [("x", "8")],
    )


def test_read_except_does_not_open_processed_files(spark, tmp_path):
    (tmp_path / "old.gz").write_text("not gzip, so reading it would fail")
    write_lines(tmp_path / "new [1].gz", ["x"])
    source = create_log_source(spark, tmp_path)
    assert_same_rows(
        source.read_except(create_local_df(spark, [("old.gz",)], "log_file string")),
        [("x", "new [1].gz")],
    )
    assert source.read_except(
        create_local_df(spark, [("old.gz",), ("new [1].gz",)], "log_file string")
    ).isEmpty()


def test_publish_replaces_all_partitions_and_retains_previous_snapshot(spark, tmp_path):
    publish(create_local_df(spark, [(1, 1), (2, 2)], COUNTS_SCHEMA), tmp_path, ["key"])
    publish(create_local_df(spark, [(2, 5)], COUNTS_SCHEMA), tmp_path, ["key"])
    assert read_published(spark, tmp_path).collect() == [(2, 5)]
    assert spark.read.parquet(f"{tmp_path}/current").select("key", "n").collect() == [
        (2, 5)
    ]
    (previous_snapshot_dir,) = SnapshotTable(spark, tmp_path).superseded_folders()
    assert_same_rows(spark.read.parquet(previous_snapshot_dir), [(1, 1), (2, 2)])


@pytest.mark.parametrize("renames_done", [0, 1])
def test_crash_during_rename_leaves_table_readable(
    spark, tmp_path, monkeypatch, renames_done
):
    def crash(*_):
        raise OSError("simulated crash")

    publish(spark.range(1), tmp_path)
    rename_steps = iter([HadoopDirectory.rename] * renames_done + [crash])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(
            HadoopDirectory, "rename", lambda *args: next(rename_steps)(*args)
        )
        publish(spark.range(2), tmp_path)
    assert read_published(spark, tmp_path).count() == 2
    publish(spark.range(3), tmp_path)
    assert spark.read.parquet(f"{tmp_path}/current").count() == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, tmp_path)
    publish(spark.range(3), tmp_path)
    with pytest.raises(PySparkException):
        publish(spark.range(9).where(assert_true(col("id") < 8).isNull()), tmp_path)
    assert read_published(spark, tmp_path).count() == 3


def test_second_writer_cannot_overwrite_commit_file(spark, tmp_path):
    HadoopDirectory(spark, tmp_path).create_text("commit", "first")
    with pytest.raises(FileExistsError):
        HadoopDirectory(spark, tmp_path).create_text("commit", "second")
    assert HadoopDirectory(spark, tmp_path).read_text("commit") == "first"


def test_keyed_table_compacts_only_after_deltas_accumulate(spark, tmp_path):
    def merge(n_keys, batch_id):
        table = KeyedTable(spark, tmp_path, COUNTS_SCHEMA, ["key"])
        table.merge(
            spark.range(n_keys).select(xxhash64("id").alias("key"), lit(1).alias("n")),
            batch_id,
        )
        return table

    dir_counts = [
        len(merge(n_keys, batch_id).current_folders())
        for batch_id, n_keys in enumerate([9000, 2, 9000, 2, 1])
    ]
    assert dir_counts == [1, 2, 3, 1, 2]
    table = merge(9000, batch_id=4)
    expected = [(5, 1), (4, 1), (2, 8998)]
    assert_same_rows(table.read().groupBy("n").count(), expected)
    with pytest.raises(ValueError, match="pending"):
        read_published(spark, tmp_path)
    table.compact()
    assert_same_rows(read_published(spark, tmp_path).groupBy("n").count(), expected)
    assert table.has_batch(4) and not table.has_batch(5)
    with pytest.raises(ValueError, match="checkpoint"):
        merge(1, batch_id=0)


def test_small_batches_do_not_rewrite_base_and_lookups_prune_buckets(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, COUNTS_SCHEMA, ["key"], bucket_bytes=50_000)
    table.merge(spark.range(200_000).selectExpr("id AS key", "1 AS n"))
    (base_dir,), base_files = table.current_folders(), table.read().inputFiles()
    for batch_id in range(40):
        table.merge(
            create_local_df(spark, [(batch_id % 4, 1)], COUNTS_SCHEMA), batch_id
        )
        assert (
            table.current_folders()[0] == base_dir and len(table.current_folders()) < 10
        )
    matched_df = table.read_keys(
        create_local_df(spark, [(3,), (77,), (-1,)], "key int")
    )
    assert_same_rows(matched_df, [(3, 11), (77, 1)])
    assert (
        len(set(matched_df.inputFiles()) & set(base_files)) <= 3 < len(base_files) / 4
    )
    assert table.read().agg(count("*"), F.sum("n")).first() == (200_000, 200_040)


def test_keyed_table_casts_narrower_types_to_its_schema(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, COUNTS_SCHEMA, ["key"])
    for _ in range(2):
        table.merge(create_local_df(spark, [(1, 7)], "n int, key int"))
    assert table.read().dtypes == [("key", "bigint"), ("n", "bigint")]
    assert table.read().collect() == [(7, 2)]


def test_merge_fails_on_concurrent_commit(spark, tmp_path):
    def combine_with_concurrent_commit(df):
        KeyedTable(spark, tmp_path, COUNTS_SCHEMA, ["key"]).merge(
            create_local_df(spark, [(2, 2)], COUNTS_SCHEMA)
        )
        return df

    table = KeyedTable(
        spark, tmp_path, COUNTS_SCHEMA, ["key"], combine_with_concurrent_commit
    )
    with pytest.raises(FileExistsError):
        table.merge(create_local_df(spark, [(1, 1)], COUNTS_SCHEMA))
    assert table.read().collect() == [(2, 2)]


def test_date_partitioned_table_rewrites_only_affected_partitions(spark, tmp_path):
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    schema = "day date, n bigint"
    table = DatePartitionedTable(
        spark,
        tmp_path,
        schema,
        "day",
        "day",
        lambda df: df.groupBy("day").sum().toDF("day", "n"),
    )
    table.merge(create_local_df(spark, [(first_day, 1), (second_day, 1)], schema))
    first_day_dir = table.current_folders()[0]
    table.merge(create_local_df(spark, [(second_day, 5)], schema))
    assert first_day_dir in table.current_folders()
    assert_same_rows(table.read(), [(first_day, 1), (second_day, 6)])
    assert_same_rows(table.read(since="2024-03-02"), [(second_day, 6)])


def test_date_partitioned_table_leaves_existing_null_key_rows_unmerged(spark, tmp_path):
    day = date(2024, 3, 1)
    schema = "key string, day date, n bigint"
    table = DatePartitionedTable(
        spark,
        tmp_path,
        schema,
        "day",
        "key",
        lambda df: df.groupBy("key", "day").sum().toDF("key", "day", "n"),
    )
    table.merge(
        create_local_df(spark, [(None, day, 1), ("", day, 1), ("a", day, 1)], schema)
    )
    table.merge(
        create_local_df(spark, [(None, day, 5), ("", day, 5), ("", day, 5)], schema)
    )
    assert_same_rows(
        table.read(), [(None, day, 1), (None, day, 5), ("", day, 11), ("a", day, 1)]
    )
