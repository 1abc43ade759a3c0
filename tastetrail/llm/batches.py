"""Utilities for processing Arrow batches with bounded memory."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Minimum size estimate per row, since even empty strings have memory overhead during processing.
MIN_TEXT_BYTES = 256
ROWS_PER_BATCH = 256


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group rows into contiguous slices of roughly ``target_size`` each. Rows are never split."""
    _, starts = np.unique((np.cumsum(sizes) - sizes) // target_size, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with roughly ``target_bytes`` bytes of ``text`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = np.maximum(pc.binary_length(batch["text"]).to_numpy(), MIN_TEXT_BYTES)
        for row_slice in slice_by_size(sizes, max(1, target_bytes // 8)):
            buffer.append(batch[row_slice])
            buffered_bytes += sizes[row_slice].sum()
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def list_array(lengths: Sequence[int], values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]), pa.int32()), values
    )


def release_memory() -> None:
    """Release unused memory to the OS. Reused Python workers would otherwise hold their peak memory while idle."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates from the same heap as this pool.
    pa.system_memory_pool().release_unused()


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Stream each group through ``func`` as named tuples sorted by ``order``, and return the rows it yields.

    Unlike ``applyInPandas``, this never materializes an entire group and has negligible per-group overhead.
    """
    columns = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", columns)
        sub_batches = (
            batch.slice(offset, ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), ROWS_PER_BATCH)
        )
        records = (
            row
            for sub_batch in sub_batches
            for row in map(record_type, *sub_batch.to_pydict().values())
        )
        results = (
            result
            for _, group in groupby(records, attrgetter(*keys))
            for result in func(group)
        )
        for chunk in batched(results, ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )
