"""Convert text to sets of 64-bit word shingle hashes."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The odd multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function, so that every output bit depends on all input bits."""
    values = values.astype(np.uint64, copy=False) + _STEP
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of ``shingle_size`` words.

    A shorter text yields one shingle, or none if it has no words. Words are split on ASCII whitespace, and only
    A to Z are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    n_shingles = max(len(word_hashes) - shingle_size + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_size, len(word_hashes))):
        shingles = shingles * _STEP + word_hashes[offset : offset + n_shingles]
    shingles = np.sort(mix64(shingles))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the :func:`shingle_set` of each text."""
    return [
        shingle_set(text, shingle_size)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
