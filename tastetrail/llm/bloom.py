"""A log-frequency Bloom filter: approximate counts of hashed items, in under two bytes per item.

Each count is quantised to a level on a logarithmic scale, and the item is inserted once per level up
to that one. A lookup probes successive levels until the first miss. Levels are never underestimated,
and overestimating by ``d`` requires ``d`` consecutive false positives (Talbot and Osborne, 2007).

The filter is partitioned into independently built shards. A key stores the item's shard ID in its
upper 32 bits and its fingerprint in the lower 32.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tastetrail.llm.words import mix64

HALF_BITS = np.uint64(32)
LOWER_HALF_MASK = np.uint64(2**32 - 1)
# Insert in batches: an item's bit positions use about 100 times the memory of the bits themselves.
ITEMS_PER_BATCH = 2**14


def to_keys(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return ((hashes >> HALF_BITS) * np.uint64(n_shards) & ~LOWER_HALF_MASK) | (
        hashes & LOWER_HALF_MASK
    )


def group_by_shard(
    sorted_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shard IDs, the key count per shard, and the fingerprints of all keys."""
    shards, sizes = np.unique(
        (sorted_keys >> HALF_BITS).astype(np.int32), return_counts=True
    )
    return shards, sizes, sorted_keys.astype(np.int32)


def iter_shards(sorted_keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the shard ID and fingerprints of each non-empty shard."""
    shards, sizes, fingerprints = group_by_shard(sorted_keys)
    shard_fingerprints = (
        fingerprints[start:end] for start, end in pairwise(np.cumsum([0, *sizes]))
    )
    return zip(shards.tolist(), shard_fingerprints, strict=True)


@dataclass(frozen=True)
class LogFrequencyCode:
    """Encodes counts as levels spaced by a factor of about ``base``. Ten bits per entry give 0.8% false positives."""

    base: float = 1.5
    bits_per_entry: int = 10

    def __post_init__(self):
        if self.base < 1.2 or self.bits_per_entry < 1:
            raise ValueError(
                "Levels must fit a byte, which takes a base of 1.2 or more, and entries need a bit."
            )

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._least_counts, counts, side="right") - 1

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range. Level 0 maps to a count of 0."""
        return ((self._least_counts[:-1] + self._least_counts[1:] - 1) / 2)[levels]

    def build(self, fingerprints: np.ndarray, counts: np.ndarray) -> bytes:
        """Build a shard's bit array from distinct items, sized to the number of entries."""
        levels = self.levels(counts)
        bits = np.zeros(64 * math.ceil(levels.sum() * self.bits_per_entry / 64), bool)
        for level in range(1, levels.max(initial=0) + 1):
            fingerprints = fingerprints[levels >= level]
            levels = levels[levels >= level]
            for start in range(0, len(fingerprints), ITEMS_PER_BATCH):
                bits[
                    self._positions(
                        fingerprints[start : start + ITEMS_PER_BATCH], level, len(bits)
                    )
                ] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def probe(self, shard: bytes, fingerprints: np.ndarray) -> np.ndarray:
        """Look up each item's level in a shard, as ``uint8``."""
        shard_bytes = np.frombuffer(shard, np.uint8)
        levels = np.zeros(len(fingerprints), np.uint8)
        active = np.arange(len(fingerprints) if shard else 0)
        for level in range(1, len(self._least_counts) - 1):
            if not len(active):
                break
            positions = self._positions(fingerprints[active], level, 8 * len(shard))
            active = active[
                (
                    shard_bytes[positions >> 3] >> (positions & 7).astype(np.uint8) & 1
                ).all(axis=0)
            ]
            levels[active] = level
        return levels

    def _positions(
        self, fingerprints: np.ndarray, level: int, n_bits: int
    ) -> np.ndarray:
        """Compute the bit positions for one level by double hashing, with one column per item."""
        hashes = mix64(fingerprints.astype(np.uint32) | np.uint64(level << 32))
        hash_indices = np.arange(
            max(1, round(self.bits_per_entry * math.log(2))), dtype=np.uint32
        )
        probe_hashes = hashes.astype(np.uint32) + hash_indices[:, None] * (
            hashes >> HALF_BITS
        ).astype(np.uint32)
        return (probe_hashes * np.uint64(n_bits) >> HALF_BITS).view(np.int64)

    @cached_property
    def _least_counts(self) -> np.ndarray:
        lower_bounds = [0]
        while lower_bounds[-1] < 2**56:
            lower_bounds.append(
                max(lower_bounds[-1] + 1, math.floor(lower_bounds[-1] * self.base))
            )
        return np.array(lower_bounds, np.float64)
