"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Texts are tokenized into ASCII-lowercased words followed by an end token, so a null or empty text has
one token. Every row is counted and scored independently, including duplicates and rows with null IDs.
With no training data, every token has probability 1 and every score is 0.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from tastetrail.llm.batches import list_array, map_groups, slice_by_size
from tastetrail.llm.bloom import LogFrequencyCode, group_by_shard, iter_shards, to_keys
from tastetrail.llm.columns import text_or_empty
from tastetrail.llm.word_blocks import (
    LOOKUP_RESULT_SCHEMA,
    BLOCK_BYTES,
    WORD_SEPARATOR,
    Block,
    WordBlocks,
    assign_buckets,
    pack,
    unpack,
    unpack_words,
)
from tastetrail.llm.words import (
    Words,
    hash_words,
    lower_case_words,
    positions_within_text,
    mix64,
    sum_by_text,
)
from tastetrail.operators.frames import union_all
from tastetrail.session import checkpoint

# Additive smoothing constant, applied to every vocabulary token and one unknown token.
PSEUDO_COUNT = 0.5
# Sentinel hash marking the start and end of a text.
BOUNDARY_TOKEN = np.uint64(1)
WORDS_PER_ROW = 2**13
NGRAMS_PER_SHARD = 2**21
# Smoothing uses about 100 bytes per token, so each block is scored in smaller batches.
TOKENS_PER_BATCH = 2**16
MAX_BROADCAST_BYTES = 128 * 2**20


def tokenize(
    docs: DataFrame, training: Column | None = None, block_bytes: int = BLOCK_BYTES
) -> WordBlocks:
    """Tokenize a corpus for fitting and scoring. ``training`` selects the rows to fit on (all by default).

    Scored rows include ``doc_id``, ``training`` and ``serial``, a surrogate key that is unique even if IDs repeat.
    """
    rows = docs.select(
        monotonically_increasing_id().alias("serial"),
        "doc_id",
        (lit(True) if training is None else coalesce(training, lit(False))).alias(
            "training"
        ),
        text_or_empty().alias("text"),
    )
    return WordBlocks.of(rows, lower_case_words, block_bytes)


@dataclass(frozen=True)
class CorpusStats:
    """Counts of texts, tokens and distinct tokens (types) in the training corpus."""

    texts: int
    tokens: int
    types: int

    def probability(self, counts: np.ndarray | int) -> np.ndarray:
        """Return the smoothed unigram probability for each token count."""
        return (np.minimum(counts, self.tokens) + PSEUDO_COUNT) / (
            self.tokens + PSEUDO_COUNT * (self.types + 1)
        )


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model with exact word counts, used as the baseline for the n-gram model.

    Each row of ``counts`` holds a batch of ``words`` from one ``bucket`` and their ``occurrences``. Both are
    packed as binary, since one row per word and block would use too much shuffle space and heap memory.
    """

    counts: DataFrame
    n_buckets: int
    totals: CorpusStats

    @classmethod
    def fit(cls, blocks: WordBlocks) -> "UnigramModel":
        n_buckets = blocks.n_buckets

        def count_words(block: Block) -> pa.RecordBatch:
            word_indices, occurrences = np.unique(
                _training_words(block).slots, return_counts=True
            )
            vocab = [block.words.distinct[i] for i in word_indices.tolist()]
            buckets, starts = np.unique(
                assign_buckets(vocab, n_buckets), return_index=True
            )
            bucket_slices = [
                slice(start, end) for start, end in pairwise([*starts, len(vocab)])
            ]
            packed_words = pa.array(
                [pack(vocab[s], WORD_SEPARATOR) for s in bucket_slices], pa.binary()
            )
            packed_counts = pa.array(
                [_pack_counts(occurrences[s]) for s in bucket_slices], pa.binary()
            )
            return pa.record_batch(
                [buckets, packed_words, packed_counts],
                ["bucket", "words", "occurrences"],
            )

        schema = "bucket int, words binary, occurrences binary"
        partial = blocks.map(count_words, schema)
        counts = checkpoint(
            map_groups(
                partial,
                ["bucket"],
                _sum_word_counts,
                f"{schema}, tokens bigint, types bigint",
            )
        )
        n_words, n_distinct = (
            total or 0 for total in counts.agg(F.sum("tokens"), F.sum("types")).first()
        )
        n_texts = blocks.table.select(inline("rows")).where("training").count()
        return cls(
            counts,
            n_buckets,
            CorpusStats(n_texts, n_words + n_texts, n_distinct + (n_texts > 0)),
        )

    def score(self, blocks: WordBlocks) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (seen in training) and ``base_score`` (log10 probability) per text."""
        if blocks.n_buckets != self.n_buckets:
            raise ValueError(
                "Tokenize both corpora under the same spark.sql.shuffle.partitions."
            )
        totals = self.totals

        def score_block(block: Block, lookup_result: bytes) -> pa.RecordBatch:
            counts, (_, word_indices, lengths) = (
                np.frombuffer(lookup_result, "<i8"),
                block.words,
            )
            word_scores = sum_by_text(
                np.log10(totals.probability(counts))[word_indices], lengths
            )
            return block.with_columns(
                n_tokens=lengths + 1,
                n_known=sum_by_text((counts > 0)[word_indices], lengths).astype(
                    np.int64
                )
                + (totals.texts > 0),
                base_score=word_scores + np.log10(totals.probability(totals.texts)),
            )

        # Count rows have a null block, so they sort before the lookup requests in each bucket.
        combined = union_all([self.counts, blocks.word_lists()])
        lookup_results = map_groups(
            combined, ["bucket"], _look_up_counts, LOOKUP_RESULT_SCHEMA, order=["block"]
        )
        schema = (
            f"{blocks.row_schema}, n_tokens bigint, n_known bigint, base_score double"
        )
        return blocks.join_answers(lookup_results, score_block, schema)


@dataclass(frozen=True)
class NgramConfig:
    """Storage and smoothing settings for n-grams of up to ``order`` tokens.

    Uses Witten-Bell smoothing: ``P(w | h) = (c(h w) + t * P(w | shorter h)) / (c(h) + t)``, where ``t``
    is the number of distinct tokens following ``h``. ``t`` is estimated with Heaps' law as
    ``novelty * c(h) ** novelty_power``, so the filter only needs to store counts.
    """

    order: int = 2
    novelty: float = 6.0
    novelty_power: float = 0.75
    code: LogFrequencyCode = LogFrequencyCode()

    def __post_init__(self):
        if self.order < 1 or self.novelty <= 0:
            raise ValueError("The order and the novelty must be positive.")


@dataclass(frozen=True)
class BloomLanguageModel:
    """Unpruned n-gram model stored in Bloom filter ``shards`` (columns ``shard`` and ``bits``)."""

    shards: DataFrame
    n_shards: int
    totals: CorpusStats
    config: NgramConfig

    @classmethod
    def fit(
        cls,
        blocks: WordBlocks,
        totals: CorpusStats,
        config: NgramConfig = NgramConfig(),
        ngrams_per_shard: int = NGRAMS_PER_SHARD,
    ) -> "BloomLanguageModel":
        """Count n-grams per block, aggregate by shard, and build each shard independently.

        ``totals`` must come from a ``UnigramModel`` fit on the same blocks. More data adds shards of the same size.
        """
        n_shards = max(1, math.ceil(config.order * totals.tokens / ngrams_per_shard))

        def count_ngrams(block: Block) -> pa.RecordBatch:
            ngrams = _ngram_keys(
                _HashedTexts.of(_training_words(block)), config.order, n_shards
            )
            keys, counts = np.unique(
                np.concatenate([keys for _, keys in ngrams]), return_counts=True
            )
            shards, sizes, fingerprints = group_by_shard(keys)
            columns = [
                shards,
                list_array(sizes, fingerprints),
                list_array(sizes, counts.astype(np.int32)),
            ]
            return pa.record_batch(columns, ["shard", "fingerprints", "counts"])

        def build_shard(partial: pa.Table) -> pa.Table:
            fingerprints, inverse = np.unique(
                pc.list_flatten(partial["fingerprints"]).to_numpy(), return_inverse=True
            )
            counts = np.bincount(inverse, pc.list_flatten(partial["counts"]).to_numpy())
            return pa.table(
                {
                    "shard": partial["shard"][:1],
                    "bits": [config.code.build(fingerprints, counts)],
                }
            )

        partial_counts = blocks.map(
            count_ngrams, "shard int, fingerprints array<int>, counts array<int>"
        )
        shards = checkpoint(
            partial_counts.groupBy("shard").applyInArrow(
                build_shard, "shard int, bits binary"
            )
        )
        return cls(shards, n_shards, totals, config)

    def size(self) -> int:
        """Return the size of the Bloom filter in bytes."""
        return self.shards.agg(F.sum(octet_length("bits"))).first()[0] or 0

    def score(
        self, blocks: WordBlocks, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return each text's log10 probability as ``score``.

        The filter is broadcast if it fits within ``max_broadcast_bytes``. Otherwise each block's
        distinct n-grams are shuffled to their shards and probed there. Both strategies give the same scores.
        Broadcasts are destroyed once the scores are checkpointed to shared storage, freeing memory for later jobs.
        """
        config = self.config
        totals = self.totals
        n_shards = self.n_shards
        schema = f"{blocks.row_schema}, score double"

        def score_texts(
            texts: _HashedTexts, block_keys: np.ndarray, levels: np.ndarray
        ) -> np.ndarray:
            ngrams = _ngram_keys(texts, config.order, n_shards)
            counts = (
                (mask, config.code.counts(levels[_find_key_indices(keys, block_keys)]))
                for mask, keys in ngrams
            )
            return sum_by_text(
                np.log10(_smooth(counts, texts.lengths, totals, config)),
                texts.lengths + 1,
            )

        def score_block(
            block: Block, get_levels: Callable[[np.ndarray], np.ndarray]
        ) -> pa.RecordBatch:
            texts = _HashedTexts.of(block.words)
            block_keys = _distinct_keys(texts, config.order, n_shards)
            levels = get_levels(block_keys)
            scores = [score_texts(batch, block_keys, levels) for batch in texts.parts()]
            return block.with_columns(score=np.concatenate(scores))

        if self.size() > max_broadcast_bytes:
            return blocks.join_answers(
                self._probe_at_shards(blocks),
                lambda block, lookup_result: score_block(
                    block, lambda _: np.frombuffer(lookup_result, np.uint8)
                ),
                schema,
            )
        # Broadcast one shard at a time to avoid collecting and copying the whole filter at once.
        sc = self.shards.sparkSession.sparkContext
        broadcasts = {
            shard: sc.broadcast(bits) for shard, bits in self.shards.toLocalIterator()
        }

        def probe(keys: np.ndarray) -> np.ndarray:
            shard_groups = iter_shards(keys)
            return np.concatenate(
                [
                    config.code.probe(
                        broadcasts[i].value if i in broadcasts else b"", fingerprints
                    )
                    for i, fingerprints in shard_groups
                ]
            )

        try:
            return checkpoint(
                blocks.map(lambda block: score_block(block, probe), schema)
            )
        finally:
            for shard in broadcasts.values():
                shard.destroy()

    def _probe_at_shards(self, blocks: WordBlocks) -> DataFrame:
        config, n_shards = self.config, self.n_shards

        def build_requests(block: Block) -> pa.RecordBatch:
            block_keys = _distinct_keys(
                _HashedTexts.of(block.words), config.order, n_shards
            )
            shards, sizes, fingerprints = group_by_shard(block_keys)
            payloads = [
                chunk.tobytes()
                for chunk in np.split(fingerprints, np.cumsum(sizes)[:-1])
            ]
            return pa.record_batch(
                {
                    "shard": shards,
                    "block": np.full(len(shards), block.number),
                    "asked": payloads,
                }
            )

        def probe_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
            bits = b""
            for row in rows:
                if row.block is None:
                    bits = row.bits
                else:
                    yield row.block, row.shard, pack(
                        [config.code.probe(bits, np.frombuffer(row.asked, np.int32))]
                    )

        combined = union_all(
            [
                self.shards,
                blocks.map(build_requests, "shard int, block bigint, asked binary"),
            ]
        )
        return map_groups(
            combined, ["shard"], probe_shard, LOOKUP_RESULT_SCHEMA, order=["block"]
        )


def score_corpus(
    docs: DataFrame, training: Column, config: NgramConfig = NgramConfig()
) -> DataFrame:
    """Fit the unigram and n-gram models on the ``training`` rows, then score all rows.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    """
    blocks = tokenize(docs, training)
    unigrams = UnigramModel.fit(blocks)
    scores = (
        BloomLanguageModel.fit(blocks, unigrams.totals, config)
        .score(blocks)
        .select("serial", "score")
    )
    train_tokens = lit(unigrams.totals.tokens).cast("bigint").alias("train_tokens")
    joined = unigrams.score(blocks).join(scores, "serial")
    return joined.select(
        "doc_id", "training", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _training_words(block: Block) -> Words:
    vocab, word_indices, lengths = block.words
    is_training = block.rows["training"].to_numpy(zero_copy_only=False)
    return Words(
        vocab, word_indices[np.repeat(is_training, lengths)], lengths[is_training]
    )


def _pack_counts(counts: Sequence[int] | np.ndarray) -> bytes:
    return pack([np.asarray(counts, "<i8").tobytes()])


def _unpack_word_counts(row: tuple) -> Iterator[tuple[bytes, int]]:
    return zip(
        unpack_words(row.words),
        np.frombuffer(unpack(row.occurrences), "<i8").tolist(),
        strict=True,
    )


def _sum_word_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
    word_counts = defaultdict(int)
    for row in rows:
        for word, occurrences in _unpack_word_counts(row):
            word_counts[word] += occurrences
    for entries in batched(word_counts.items(), WORDS_PER_ROW):
        words, counts = zip(*entries, strict=True)
        yield row.bucket, pack(words, WORD_SEPARATOR), _pack_counts(counts), sum(
            counts
        ), len(counts)


def _look_up_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
    word_counts = {}
    for row in rows:
        if row.block is None:
            word_counts.update(_unpack_word_counts(row))
        else:
            yield row.block, row.bucket, _pack_counts(
                [word_counts.get(word, 0) for word in unpack_words(row.words)]
            )


class _HashedTexts(NamedTuple):
    """``Words`` with hashes in place of the distinct words."""

    hashes: np.ndarray
    slots: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_HashedTexts":
        return cls(hash_words(words.distinct), words.slots, words.lengths)

    def parts(self) -> Iterator["_HashedTexts"]:
        """Yield the texts in batches, never splitting a text across batches."""
        offsets = np.append(0, np.cumsum(self.lengths))
        for batch in slice_by_size(self.lengths + 1, TOKENS_PER_BATCH):
            yield _HashedTexts(
                self.hashes,
                self.slots[offsets[batch.start] : offsets[batch.stop]],
                self.lengths[batch],
            )


def _ngram_keys(
    texts: _HashedTexts, order: int, n_shards: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``order``, yield a mask of the tokens that end an n-gram and the keys of those n-grams.

    An n-gram may include the start-of-text token, but never extends into the previous text.
    """
    hashes = tokens = np.insert(
        texts.hashes[texts.slots], np.cumsum(texts.lengths), BOUNDARY_TOKEN
    )
    positions = positions_within_text(texts.lengths + 1)
    for n in range(1, order + 1):
        if n > 1:
            hashes = (
                mix64(np.where(positions == 0, BOUNDARY_TOKEN, np.roll(hashes, 1)))
                ^ tokens
            )
        mask = positions >= n - 2
        yield mask, to_keys(mix64(hashes[mask]), n_shards)


def _distinct_keys(texts: _HashedTexts, order: int, n_shards: int) -> np.ndarray:
    """Return the distinct n-gram keys in ascending order. Requires at least one text."""
    return _union_sorted_keys(
        _union_sorted_keys(keys for _, keys in _ngram_keys(batch, order, n_shards))
        for batch in texts.parts()
    )


def _union_sorted_keys(key_arrays: Iterator[np.ndarray]) -> np.ndarray:
    """Concatenate, sort and deduplicate keys, making fewer copies than ``np.unique``."""
    keys = np.concatenate(list(key_arrays))
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _find_key_indices(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``. Keys are searched in order for better CPU cache locality."""
    order = np.argsort(keys)
    indices = np.empty_like(order)
    indices[order] = np.searchsorted(sorted_keys, keys[order])
    return indices


def _smooth(
    ngrams: Iterator[tuple[np.ndarray, np.ndarray]],
    lengths: np.ndarray,
    totals: CorpusStats,
    config: NgramConfig,
) -> np.ndarray:
    """Compute each token's smoothed probability from the counts of the n-grams ending at it, lowest order first."""
    _, counts = next(ngrams)
    probabilities = totals.probability(counts)
    is_first = positions_within_text(lengths + 1) == 0
    for mask, estimated_counts in ngrams:
        context_counts = np.where(is_first, totals.texts, np.roll(counts, 1))[mask]
        # An n-gram's count cannot exceed that of its prefix or suffix. Capping it removes many false positives.
        counts[mask] = np.minimum(
            estimated_counts, np.minimum(context_counts, counts[mask])
        )
        n_successors = (
            config.novelty * np.maximum(context_counts, 1) ** config.novelty_power
        )
        probabilities[mask] = (counts[mask] + n_successors * probabilities[mask]) / (
            context_counts + n_successors
        )
    return probabilities
