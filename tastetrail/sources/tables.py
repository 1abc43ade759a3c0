"""Parquet tables with atomic commits.

Every write goes to a new directory under ``data/``. It becomes visible when a commit file under
``commits/`` lists the directories that make up the table. A failed run therefore changes nothing,
readers never see a partial update, and no data is overwritten. A table supports one writer at a
time. ``superseded_folders`` lists the directories that a retention job can delete.

Publishing also renames the table's data directory to ``current``, so any Parquet reader can load it.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tastetrail.operators.frames import create_local_df
from tastetrail.operators.joins import broadcast_if_small, fits_broadcast
from tastetrail.session import checkpoint
from tastetrail.sources.filesystem import HadoopDirectory

CombineFn = Callable[[DataFrame], DataFrame]

CURRENT_DIR = "current"
# Marker file in ``current`` that stores the directory's original name, as referenced by commits.
OWN_NAME = "_folder"

MAX_PENDING_FRACTION = 0.25
# A pending directory is compacted with all newer ones once they total this multiple of its size.
COMPACTION_RATIO = 3
BUCKET_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version, including its last micro-batch ID and ingested inputs."""

    number: int = 0
    schema: str | None = None
    folders: list[str] = field(default_factory=list)
    pending: list[str] = field(default_factory=list)
    input_list: list[str] = field(default_factory=list)
    last_batch: int = -1


class SnapshotTable:
    """A table that is fully replaced on each write. Pass ``schema`` to allow reads before the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self._root = HadoopDirectory(spark, path)
        self._known = Commit(schema=schema)

    def read(self) -> DataFrame:
        head = self._head()
        if head.pending:
            raise ValueError(
                f"{self._root.path} has pending updates. Read it through its job, or compact it first."
            )
        return self._scan(head.folders)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> None:
        """Replace the table's contents with ``rows``. Skip the batch if it is already committed."""
        if not self.has_batch(batch_id):
            self._commit(
                self._head(),
                rows,
                batch_id,
                folders=[self._write(rows, partition_by)],
                pending=[],
            )

    def expose(self) -> None:
        """Rename the table's only data directory to ``current``, restoring the previous one's original name.

        Directories resolve under either name, so the table stays readable if a run fails between renames.
        """
        (folder,) = self._head().folders
        self._root.create_text(f"{folder}/{OWN_NAME}", folder)
        if self._root.exists(f"{CURRENT_DIR}/{OWN_NAME}"):
            self._root.rename(
                CURRENT_DIR, self._root.read_text(f"{CURRENT_DIR}/{OWN_NAME}")
            )
        self._root.rename(folder, CURRENT_DIR)

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch is already committed. Only the last one can be replayed after a restart."""
        last_batch = self._head().last_batch
        if batch_id is not None and batch_id < last_batch:
            raise ValueError(
                f"{self._root.path} is at batch {last_batch}; the stream's checkpoint is not its own."
            )
        return batch_id == last_batch

    def current_folders(self) -> list[str]:
        """Return the directories containing the table's current Parquet files."""
        head = self._head()
        return self._paths(head.folders + head.pending)

    def superseded_folders(self) -> list[str]:
        """Return data directories that the latest commit does not reference. Call only while no writer is running."""
        head = self._head()
        referenced = {
            folder.split("/")[1]
            for folder in head.folders + head.pending + head.input_list
        }
        return [
            f"{self._root.path}/data/{name}"
            for name in self._root.names("data")
            if name not in referenced
        ]

    def _head(self) -> Commit:
        """Return the latest commit. Numbers are contiguous, so exponential search avoids a directory listing."""
        head = self._known
        version, step = head.number, 1
        while step:
            if self._root.exists(_commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > head.number:
            head = self._known = Commit(
                **json.loads(self._root.read_text(_commit_file(version)))
            )
        return head

    def _paths(self, folders: Collection[str]) -> list[str]:
        marker = f"{CURRENT_DIR}/{OWN_NAME}"
        published_folder = (
            self._root.read_text(marker) if self._root.exists(marker) else None
        )
        return [
            f"{self._root.path}/{CURRENT_DIR if folder == published_folder else folder}"
            for folder in folders
        ]

    def _scan(self, folders: Collection[str], schema: str | None = None) -> DataFrame:
        schema = schema or self._known.schema
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self._root.path}.")
        if not folders:
            return create_local_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(
            *self._paths(folders), recursiveFileLookup=len(folders) > 1
        )
        return df.select(StructType.fromDDL(schema).names)

    def _write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), suffix: str = ""
    ) -> str:
        folder = f"data/{uuid.uuid4().hex}{suffix}"
        rows.write.parquet(
            f"{self._root.path}/{folder}", partitionBy=list(partition_by)
        )
        return folder

    def _commit(
        self,
        head: Commit,
        rows: DataFrame,
        batch_id: int | None,
        **folder_lists: list[str],
    ) -> None:
        """Write the next commit after ``head``, with the schema of ``rows`` and the given directory lists."""
        commit = replace(
            head,
            number=head.number + 1,
            schema=rows.schema.toNullable().toDDL(),
            last_batch=head.last_batch if batch_id is None else batch_id,
            **folder_lists,
        )
        self._root.create_text(
            _commit_file(commit.number), json.dumps(asdict(commit), indent=1)
        )
        self._known = commit


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per non-null key, for upserts to arbitrary keys.

    ``combine_fn`` reduces rows with the same key to one and must be order-independent; by default it
    sums all non-key columns. An upsert writes only its own rows, which are merged at read time.
    Size-tiered compaction keeps the number of pending directories low. The base data is rewritten
    only when they exceed a quarter of its size, so a batch's cost scales with the batch size.

    Directories larger than ``bucket_bytes`` are bucketed by key hash, so lookups read only matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_columns: Sequence[str],
        combine_fn: CombineFn | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        super().__init__(spark, path, schema)
        self._keys, self._combine, self._bucket_bytes = (
            list(key_columns),
            combine_fn or self._add_up,
            bucket_bytes,
        )
        # Data directories are immutable, so their sizes can be cached.
        self._size = cache(self._root.size)

    def read(self) -> DataFrame:
        head = self._head()
        base_df = self._scan(head.folders)
        if not head.pending:
            return base_df
        pending_df = self._scan(head.pending)
        if self._has_piled_up(head) or not fits_broadcast(
            pending_df.select(self._keys)
        ):
            return self._combine(base_df.unionByName(pending_df))
        # Broadcast the few changed keys so that unchanged rows are read without a shuffle.
        changed_keys = broadcast(pending_df.select(self._keys))
        updated_df = self._combine(
            base_df.join(changed_keys, self._keys, "left_semi").unionByName(pending_df)
        )
        return (
            base_df.join(changed_keys, self._keys, "left_anti")
            .unionByName(updated_df)
            .select(base_df.columns)
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys."""
        head = self._head()
        bucket_counts = {
            folder: _parse_bucket_count(folder)
            for folder in head.folders + head.pending
        }
        folders = [
            folder for folder, n_buckets in bucket_counts.items() if n_buckets == 1
        ]
        if len(folders) < len(bucket_counts):
            # Bucket counts are powers of two, so a key's bucket at the largest count determines it for all others.
            bucket_ids = keys_df.agg(
                collect_set(self._bucket(max(bucket_counts.values())))
            ).first()[0]
            bucket_folders = {
                f"{folder}/bucket={bucket % n_buckets}"
                for folder, n_buckets in bucket_counts.items()
                for bucket in bucket_ids
            }
            folders += filter(self._root.exists, sorted(bucket_folders))
        return self._combine(
            self._scan(folders).join(
                broadcast_if_small(keys_df), self._keys, "left_semi"
            )
        )

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows`` by key. Skip the batch if it is already committed."""
        if self.has_batch(batch_id):
            return
        head = self._head()
        rows = rows.to(StructType.fromDDL(head.schema))
        if not head.folders or self._has_piled_up(head):
            self._commit(
                head,
                rows,
                batch_id,
                folders=[self._fold(head.folders + head.pending, rows)],
                pending=[],
            )
        else:
            sizes = list(map(self._size, head.pending))
            compact_from = next(
                (
                    i
                    for i, size in enumerate(sizes)
                    if COMPACTION_RATIO * size <= sum(sizes[i + 1 :])
                ),
                len(sizes),
            )
            self._commit(
                head,
                rows,
                batch_id,
                pending=[
                    *head.pending[:compact_from],
                    self._fold(head.pending[compact_from:], rows),
                ],
            )

    def compact(self) -> None:
        """Merge pending updates into the base data, leaving plain Parquet files with one row per key."""
        head, empty_df = self._head(), self._scan([])
        if head.pending:
            self._commit(
                head,
                empty_df,
                None,
                folders=[self._fold(head.folders + head.pending, empty_df)],
                pending=[],
            )

    def _fold(self, folders: Sequence[str], rows: DataFrame) -> str:
        """Compact ``folders`` and new rows into one directory. Rebucket it if it is much larger than ``folders``."""
        merged_df = self._combine(self._scan(folders).unionByName(rows))
        folder = self._write_buckets(merged_df, self._buckets_for(folders))
        target_buckets = self._buckets_for([folder])
        return (
            self._write_buckets(self._scan([folder]), target_buckets)
            if target_buckets > 2 * _parse_bucket_count(folder)
            else folder
        )

    def _write_buckets(self, rows: DataFrame, n_buckets: int) -> str:
        if n_buckets == 1:
            return self._write(rows)
        bucketed_df = rows.withColumn("bucket", self._bucket(n_buckets)).hint(
            "rebalance", "bucket"
        )
        return self._write(bucketed_df, ["bucket"], suffix=f"-{n_buckets}")

    def _buckets_for(self, folders: Sequence[str]) -> int:
        return 2 ** math.ceil(
            math.log2(max(1, sum(map(self._size, folders)) / self._bucket_bytes))
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(
            xxhash64(*[col(key).cast("string") for key in self._keys]), lit(n_buckets)
        )

    def _has_piled_up(self, head: Commit) -> bool:
        return sum(map(self._size, head.pending)) > MAX_PENDING_FRACTION * sum(
            map(self._size, head.folders)
        )

    def _add_up(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self._keys).agg(
            *[F.sum(name).alias(name) for name in rows.drop(*self._keys).columns]
        )


class DatePartitionedTable(SnapshotTable):
    """A table partitioned by the date of one column. An update rewrites only the affected partitions.

    ``combine_fn`` receives only rows whose ``key`` appears in the update; all others pass through unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str,
        key: str,
        combine_fn: CombineFn,
    ):
        super().__init__(spark, path, schema)
        self._dated_by = date_column
        self._key = key
        self._combine = combine_fn

    def read(self, since: str = "", without: Collection[str] = ()) -> DataFrame:
        """Read the table, optionally from the ISO date ``since`` onwards and excluding the dates in ``without``."""
        partitions = [
            folder
            for folder in self._head().folders
            if _parse_partition_date(folder) >= since
        ]
        return self._scan(
            [
                folder
                for folder in partitions
                if _parse_partition_date(folder) not in without
            ]
        )

    def dates_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition dates of ``rows`` as ISO strings."""
        return set(rows.agg(collect_set(self._date())).first()[0])

    def inputs(self) -> DataFrame:
        """Return the ``name`` of every input recorded by a merge."""
        return self._scan(self._head().input_list, "name string")

    def merge(
        self,
        rows: DataFrame,
        dates: Collection[str] | None = None,
        batch_id: int | None = None,
        inputs: DataFrame | None = None,
    ) -> None:
        """Merge ``rows`` into the partitions for ``dates``, which must include every date in ``rows``.

        Record the names in ``inputs`` in the same commit. Skip the batch if it is already committed.
        """
        if self.has_batch(batch_id):
            return
        head = self._head()
        dates = self.dates_of(rows) if dates is None else dates
        affected_partitions = [
            folder for folder in head.folders if _parse_partition_date(folder) in dates
        ]
        unchanged_partitions = [
            folder
            for folder in head.folders
            if _parse_partition_date(folder) not in dates
        ]
        existing_df = self._scan(affected_partitions)
        key = col(self._key)
        changed_keys = (
            rows.where(key.isNotNull()).select(key.alias("_changed")).distinct()
        )
        # With no existing rows, Spark optimises away both joins and never computes the keys.
        if affected_partitions:
            changed_keys = broadcast_if_small(checkpoint(changed_keys))
        # Plain equality would add a null filter to only one join, preventing scan and shuffle reuse.
        join_condition = key.eqNullSafe(col("_changed"))
        updated_df = self._combine(
            existing_df.join(changed_keys, join_condition, "left_semi").unionByName(
                rows
            )
        )
        merged_df = updated_df.unionByName(
            existing_df.join(changed_keys, join_condition, "left_anti")
        )
        # Rebalance to avoid small files for low-volume dates and to split skewed dates across tasks.
        folder = self._write(
            merged_df.withColumn("date", self._date()).hint("rebalance", "date"),
            ["date"],
        )
        new_partitions = [f"{folder}/{name}" for name in self._root.names(folder)]
        input_list = (
            head.input_list
            if inputs is None
            else [self._write(self.inputs().union(inputs).hint("rebalance"))]
        )
        self._commit(
            head,
            merged_df,
            batch_id,
            folders=unchanged_partitions + new_partitions,
            input_list=input_list,
        )

    def _date(self) -> Column:
        return col(self._dated_by).cast("date").cast("string")


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``rows`` to ``<path>/current`` and read them back. The result is valid until the next publish."""
    table = SnapshotTable(rows.sparkSession, path)
    table.replace(rows, partition_by)
    table.expose()
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot published at ``path``."""
    return SnapshotTable(spark, path).read()


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"


def _parse_bucket_count(folder: str) -> int:
    return int(folder.partition("-")[2] or 1)


def _parse_partition_date(folder: str) -> str:
    return folder.rpartition("=")[2]
