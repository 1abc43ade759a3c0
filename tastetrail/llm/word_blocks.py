"""Look up every word in a corpus by shuffling only its distinct words.

Shuffling one row per occurrence would move several times the corpus size and skew on hot keys such as "the".
Instead, texts are tokenized into words and positions and pre-aggregated in blocks of a few megabytes:

1. Each block keeps its positions, deduplicates its words and groups them into one list per hash bucket.
2. The lists are shuffled by bucket, so each distinct word in the corpus is looked up by exactly one task.
3. The lookup results are joined back to their blocks and mapped to word positions.

The blocks are stored as a bucketed table on shared storage, so the positions are never shuffled.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, monotonically_increasing_id

from tastetrail.llm.batches import list_array, rebatch, release_memory
from tastetrail.llm.words import Words, hash_words
from tastetrail.session import new_scratch_path, get_shuffle_partitions

BLOCK_BYTES = 8 * 2**20
# This byte never occurs in UTF-8.
WORD_SEPARATOR = b"\xff"
LOOKUP_RESULT_SCHEMA = "block bigint, bucket int, answer binary"
# Write one row group per block so that readers load only one block at a time.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "1",
}


class Block(NamedTuple):
    """A batch of texts tokenized into ``words``, with the non-text columns in ``rows``."""

    number: int
    rows: pa.RecordBatch
    words: Words

    def with_columns(self, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [*self.rows.columns, *columns.values()], [*self.rows.schema.names, *columns]
        )


@dataclass(frozen=True)
class WordBlocks:
    """A tokenized corpus whose distinct words are hash-partitioned across ``n_buckets`` tasks."""

    table: DataFrame
    n_buckets: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        tokenize: Callable[[pa.Array], Words],
        block_bytes: int = BLOCK_BYTES,
    ) -> "WordBlocks":
        """Eagerly tokenize the non-null ``text`` column. Other columns are passed through and should be narrow."""
        n_buckets = get_shuffle_partitions(df.sparkSession)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, block_bytes):
                yield _pack_block(
                    batch.drop_columns("text"), tokenize(batch["text"]), n_buckets
                )
                release_memory()

        schema = (
            f"rows array<{df.drop('text').schema.simpleString()}>, lengths binary, slots binary, "
            "word_lists array<struct<bucket: int, words: binary>>"
        )
        blocks = df.mapInArrow(build_blocks, schema).withColumn(
            "block", monotonically_increasing_id()
        )
        return cls(_store_by_block(blocks, n_buckets), n_buckets)

    @property
    def row_schema(self) -> str:
        return self.table.schema["rows"].dataType.elementType.toDDL()

    def word_lists(self) -> DataFrame:
        """Return the distinct ``words`` per ``block`` and ``bucket``. Decode them with ``unpack_words``."""
        return self.table.select("block", inline("word_lists"))

    def map(self, func: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(len(batch)):
                    yield func(_unpack_block(batch, index))
                    release_memory()

        return self.table.mapInArrow(map_partition, schema)

    def join_answers(
        self,
        lookup_results: DataFrame,
        func: Callable[[Block, bytes], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its lookup results: rows of ``block``, ``bucket`` and a packed ``answer``.

        Results are decompressed and concatenated in ascending bucket order, which matches ``words.distinct``.
        """

        def process_block(block: pa.Table, block_results: pa.Table) -> pa.Table:
            payload = b"".join(
                map(unpack, block_results.sort_by("bucket")["answer"].to_pylist())
            )
            result = func(_unpack_block(block, 0), payload)
            release_memory()
            return pa.Table.from_batches([result])

        return (
            self.table.groupBy("block")
            .cogroup(lookup_results.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def assign_buckets(words: Sequence[bytes], n_buckets: int) -> np.ndarray:
    return (hash_words(words) % np.uint64(n_buckets)).astype(np.int32)


def pack(parts: Iterable[bytes], separator: bytes = b"") -> bytes:
    """Concatenate and compress with Zstandard. Spark's default shuffle codec compresses deduplicated lists poorly."""
    return zstandard.compress(separator.join(parts))


def unpack(packed: bytes) -> bytes:
    return zstandard.decompress(packed)


def unpack_words(packed: bytes) -> list[bytes]:
    return unpack(packed).split(WORD_SEPARATOR)


def _pack_block(rows: pa.RecordBatch, words: Words, n_buckets: int) -> pa.RecordBatch:
    buckets = assign_buckets(words.distinct, n_buckets)
    order = np.argsort(buckets, kind="stable")
    sorted_words = [words.distinct[index] for index in order.tolist()]
    bucket_ids, offsets = np.unique(buckets[order], return_index=True)
    packed = [
        pack(sorted_words[start:end], WORD_SEPARATOR)
        for start, end in pairwise([*offsets, len(order)])
    ]
    word_lists = pa.StructArray.from_arrays(
        [bucket_ids, pa.array(packed, pa.binary())], ["bucket", "words"]
    )
    return pa.record_batch(
        {
            "rows": list_array([len(rows)], rows.to_struct_array()),
            "lengths": [words.lengths.astype("<i8").tobytes()],
            "slots": [np.argsort(order).astype("<i4")[words.slots].tobytes()],
            "word_lists": list_array([len(word_lists)], word_lists),
        }
    )


def _unpack_block(blocks: pa.RecordBatch | pa.Table, index: int) -> Block:
    packed = blocks["word_lists"][index].values.field("words").to_pylist()
    words = Words(
        [word for word_list in packed for word in unpack_words(word_list)],
        np.frombuffer(blocks["slots"][index].as_py(), "<i4"),
        np.frombuffer(blocks["lengths"][index].as_py(), "<i8"),
    )
    return Block(
        blocks["block"][index].as_py(),
        pa.RecordBatch.from_struct_array(blocks["rows"][index].values),
        words,
    )


def _store_by_block(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Write a table bucketed by ``block`` and read it back. Bucketing needs a catalog entry, but only temporarily."""
    spark = blocks.sparkSession
    table_name = f"word_blocks_{uuid.uuid4().hex}"
    writer = blocks.write.format("parquet").options(
        path=new_scratch_path(spark, "word-blocks"), **PARQUET_OPTIONS
    )
    writer.bucketBy(n_buckets, "block").saveAsTable(table_name)
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed
