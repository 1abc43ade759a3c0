"""Tokenize batches of text into dictionary-encoded word arrays, and hash the words."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Words(NamedTuple):
    """A dictionary-encoded batch. Word ``i`` is ``distinct[slots[i]]``, and text ``t`` has ``lengths[t]`` words."""

    distinct: Sequence[bytes]
    slots: np.ndarray
    lengths: np.ndarray


def lower_case_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    return Words(
        encoded.dictionary.to_numpy(zero_copy_only=False),
        encoded.indices.to_numpy(),
        lengths,
    )


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, so that every input bit affects all 64 output bits."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def positions_within_text(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each word in a batch relative to the start of its text."""
    return np.arange(lengths.sum()) - np.repeat(start_offsets(lengths), lengths)


def sum_by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the per-position values for each text."""
    return np.bincount(
        np.repeat(np.arange(len(lengths)), lengths), values, len(lengths)
    ).astype(np.float64)
