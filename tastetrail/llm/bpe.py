"""Byte-level byte-pair encoding (BPE) with a given vocabulary, encoding each distinct word in the corpus once."""

import base64
import heapq
import re
import struct
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import count, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tastetrail.llm.batches import list_array, map_groups, slice_by_size
from tastetrail.llm.columns import text_or_empty
from tastetrail.llm.word_blocks import (
    LOOKUP_RESULT_SCHEMA,
    BLOCK_BYTES,
    Block,
    WordBlocks,
    pack,
    unpack_words,
)
from tastetrail.llm.words import Words

# The pre-tokenization pattern used by the common 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. The regex module recognises them but tiktoken does not, so
# they are excluded from both character classes.
NEWER_CHARACTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)

END_OF_WORD = -1
IDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token ID), plus the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one Base64 token and its rank per line. The file is only needed on the driver."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def token_bytes(self) -> pa.Array:
        """Return token bytes indexed by ID, with nulls for unused IDs and a trailing null for out-of-range IDs."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row's text and return ``doc_id`` and token ``ids``, without special tokens.

    Texts are exploded into words with positions, the distinct words are shuffled so that each is
    encoded exactly once, and their IDs are joined back and reassembled by position. A task caches the
    distinct words of one bucket at a time. The bucket count is ``spark.sql.shuffle.partitions``.

    Null or empty text yields no IDs. Each input row produces one output row, even with a null or duplicate ``doc_id``.
    """
    blocks, word_ids_df = _merge_distinct_words(docs, vocabulary, block_bytes)
    return blocks.join_answers(
        word_ids_df, _reassemble, f"{blocks.row_schema}, ids array<int>"
    )


def decode(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to bytes.

    IDs are looked up in a broadcast table of token bytes, which preserves their order and avoids a
    shuffle. Returns null if the array is null or contains a null or unknown ID.
    """
    token_bytes = spark.sparkContext.broadcast(vocabulary.token_bytes())

    @arrow_udf("binary")
    def decoded(id_arrays: pa.Array) -> pa.Array:
        return _join_token_bytes(id_arrays, token_bytes.value)

    return decoded(ids)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the output of ``encode`` plus a ``decoded`` column with the IDs decoded back to bytes.

    Each block is reassembled and decoded in the same step, so a task needs one Python worker instead of two.
    """
    token_bytes = docs.sparkSession.sparkContext.broadcast(vocabulary.token_bytes())

    def reassemble_and_decode(block: Block, answer: bytes) -> pa.RecordBatch:
        encoded = _reassemble(block, answer)
        return encoded.append_column(
            "decoded", _join_token_bytes(encoded["ids"], token_bytes.value)
        )

    blocks, word_ids_df = _merge_distinct_words(docs, vocabulary, block_bytes)
    return blocks.join_answers(
        word_ids_df,
        reassemble_and_decode,
        f"{blocks.row_schema}, ids array<int>, decoded binary",
    )


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word as token IDs, starting from bytes and repeatedly merging the lowest-ranked adjacent pair.

    The leftmost pair wins ties. A heap keeps this efficient for long words.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # The token starting at i ends at ends[i] (0 once merged away). The previous token starts at prev_starts[i].
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merges = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(merges)
    while merges:
        _, start, middle, end = heapq.heappop(merges)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if (
            start > 0
            and (rank := ranks.get(word[prev_starts[start] : end])) is not None
        ):
            heapq.heappush(merges, (rank, prev_starts[start], start, end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(merges, (rank, start, end, ends[end]))
    return [ranks[word[start : ends[start]]] for start in range(size) if ends[start]]


def _merge_distinct_words(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int
) -> tuple[WordBlocks, DataFrame]:
    """Split texts into word blocks and return them with the token IDs of each block's distinct words."""
    pattern = vocabulary.pattern
    ranks = docs.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))

    def encode_bucket(word_lists: Iterator[tuple]) -> Iterator[tuple]:
        @cache
        def encode_word(word: bytes) -> bytes:
            ids = merge_bytes(word, ranks.value)
            return struct.pack(f"<{len(ids) + 1}i", *ids, END_OF_WORD)

        return (
            (row.block, row.bucket, pack(map(encode_word, unpack_words(row.words))))
            for row in word_lists
        )

    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    blocks = WordBlocks.of(
        texts_df, lambda batch: _pretokenize(batch, pattern), block_bytes
    )
    return blocks, map_groups(
        blocks.word_lists(), ["bucket"], encode_bucket, LOOKUP_RESULT_SCHEMA
    )


def _pretokenize(texts: pa.Array, pattern: str) -> Words:
    """Split texts into words. Excluding ``NEWER_CHARACTERS`` is slow, so it is done only for blocks containing them."""
    words = _match_words(texts, pattern)
    if re.search(
        f"[{NEWER_CHARACTERS}]",
        b"".join(filterfalse(bytes.isascii, words.distinct)).decode(),
    ):
        return _match_words(
            texts,
            "(?V1)"
            + re.sub(r"\\p\{[LN].?\}", rf"[\g<0>--[{NEWER_CHARACTERS}]]", pattern),
        )
    return words


def _match_words(texts: pa.Array, pattern: str) -> Words:
    find_words = regex.compile(pattern).findall
    word_to_slot = defaultdict(count().__next__)
    slots = [
        np.fromiter(map(word_to_slot.__getitem__, find_words(text)), np.int32)
        for text in texts.to_pylist()
    ]
    return Words(
        [word.encode() for word in word_to_slot],
        np.concatenate(slots),
        np.array([len(row) for row in slots]),
    )


def _reassemble(block: Block, answer: bytes) -> pa.RecordBatch:
    ids = np.frombuffer(answer, "<i4")
    word_ends = np.flatnonzero(ids == END_OF_WORD)
    offsets = np.concatenate([[0], word_ends - np.arange(len(word_ends))]).astype(
        np.int32
    )
    ids_by_position = pa.ListArray.from_arrays(offsets, ids[ids != END_OF_WORD]).take(
        block.words.slots
    )
    text_offsets = ids_by_position.offsets.take(np.cumsum([0, *block.words.lengths]))
    return block.with_columns(
        ids=pa.ListArray.from_arrays(text_offsets, ids_by_position.values)
    )


def _join_token_bytes(id_arrays: pa.Array, token_bytes: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(id_arrays).fill_null(0).to_numpy()
    unknown_id = len(token_bytes) - 1
    texts = [pa.array([], pa.binary())]
    for batch_slice in slice_by_size(lengths, IDS_PER_BATCH):
        ids = id_arrays[batch_slice].flatten().fill_null(-1).to_numpy()
        tokens = token_bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        texts.append(pc.binary_join(list_array(lengths[batch_slice], tokens), b""))
    return pc.if_else(id_arrays.is_valid(), pa.concat_arrays(texts), None)
