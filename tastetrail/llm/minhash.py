"""Compute shingle sets, MinHash signatures, LSH band keys and odd sketches.

An odd sketch flips one bit per MinHash sample. Shared samples cancel out when two sketches are XORed,
so the population count reflects only the samples that differ. This makes the estimate most precise for
highly similar sets (Mitzenmacher, Pagh and Pham, 2014).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastetrail.llm.words import (
    hash_words,
    lower_case_words,
    positions_within_text,
    mix64,
    start_offsets,
)

# Standard deviations between the expected sketch distance at the similarity threshold and the filter cutoff.
SKETCH_MARGIN = 5


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Two sets match if their Jaccard similarity is at least ``percent`` percent.

    Uses the longest bands for which ``max_bands`` bands keep the false negative rate at the threshold
    within ``miss_rate``. The rate is much lower for pairs above the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    samples: int = 512
    sketch_bits: int = 1_024
    max_bands: int = 40
    miss_rate: float = 1e-6
    seed: int = 7

    def __post_init__(self):
        if (
            not 0 < self.percent < 100
            or self.sketch_bits % 64
            or self.shingle_words < 1
        ):
            raise ValueError(
                "Use a percentage from 1 to 99, whole 64-bit words of sketch, and a word per shingle."
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the number of bands and the number of samples per band."""
        for band_size in range(self.samples // self.max_bands, 0, -1):
            n_bands = math.ceil(
                math.log(self.miss_rate)
                / math.log1p(-((self.percent / 100) ** band_size))
            )
            if n_bands <= self.max_bands:
                return n_bands, band_size
        raise ValueError(
            "So low a threshold needs more bands, or more samples for them."
        )

    def max_sketch_distance(self) -> int:
        """Return the largest plausible Hamming distance between the sketches of matching sets."""
        similarity = self.percent / 100
        n_bits = self.sketch_bits
        flips = 2 * self.samples * (1 - similarity)
        slope = math.exp(-2 * flips / n_bits)
        # Variance comes from both bit collisions and the number of differing samples.
        variance = n_bits * (1 - slope**2) / 4 + slope**2 * flips * (2 * similarity - 1)
        return math.ceil(n_bits * (1 - slope) / 2 + SKETCH_MARGIN * math.sqrt(variance))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    vocab, word_indices, lengths = lower_case_words(texts)
    hashes = np.concatenate(
        [hash_words(vocab)[word_indices], np.zeros(width, np.uint64)]
    )
    words_left = np.repeat(lengths, lengths) - positions_within_text(lengths)
    shingles = np.zeros(len(word_indices), np.uint64)
    for offset in range(width):
        shingles = mix64(
            shingles
            ^ hashes[offset : offset + len(word_indices)] * (offset < words_left)
        )
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingles_by_text = (
        np.sort(shingles[start : start + count])
        for start, count in zip(start_offsets(lengths), counts, strict=True)
    )
    return [
        np.delete(values, np.flatnonzero(values[1:] == values[:-1]))
        for values in shingles_by_text
    ]


def min_hashes(sets: list[np.ndarray], config: MinHashConfig) -> np.ndarray:
    """Return one MinHash signature row per set. Multiplying by an odd number permutes the 32-bit hashes."""
    padded = [
        shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
    ]
    values = np.concatenate(padded).astype(np.uint32)
    starts = start_offsets(np.array(list(map(len, padded))))
    factors = np.random.default_rng(config.seed).integers(
        2**32, size=config.samples, dtype=np.uint32
    ) | np.uint32(1)
    minima = np.column_stack(
        [np.minimum.reduceat(values * factor, starts) for factor in factors]
    )
    return mix64(minima | np.arange(config.samples, dtype=np.uint64) << np.uint64(32))


def band_keys(signatures: np.ndarray, config: MinHashConfig) -> np.ndarray:
    """Return one row of LSH band keys per set. Samples are hashed with their positions, so keys differ across bands."""
    n_bands, band_size = config.banding()
    return (
        signatures[:, : n_bands * band_size]
        .reshape(-1, n_bands, band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(signatures: np.ndarray, config: MinHashConfig) -> np.ndarray:
    """Return one bit-packed sketch per signature. A bit is set if an odd number of samples hash to it."""
    n_bits = config.sketch_bits
    bit_indices = (signatures % np.uint64(n_bits)).astype(
        np.int64
    ) + n_bits * np.arange(len(signatures))[:, None]
    parities = np.bincount(bit_indices.ravel(), minlength=n_bits * len(signatures)) & 1
    return np.packbits(parities.reshape(-1, n_bits), axis=1)


def sketch_matrix(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)


def sketch_distances(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.bitwise_count(candidates ^ sketch).sum(axis=1)
