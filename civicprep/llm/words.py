"""Split texts into words that a tokenizer encodes independently, so each distinct word is processed once."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

_IS_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def _get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_ends(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the word boundaries between adjacent bytes.

    A boundary is where whitespace follows a definite non-whitespace character, or a comma or full stop
    follows a letter.
    """
    before, after = utf8[:-1], utf8[1:]
    maybe_space = (
        _IS_SPACE[before]
        | (before >= 0x80) & _IS_MULTIBYTE_SPACE_BYTE[np.roll(before, 1)]
    )
    return _IS_SPACE[after] & ~maybe_space | _IS_LETTER[before] & (
        (after == ord(",")) | (after == ord("."))
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded ``words`` of a batch of texts, with each text's offsets in ``bounds``."""

    words: pa.DictionaryArray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        boundary_fn: Callable[[np.ndarray], np.ndarray] = word_ends,
    ) -> "Words":
        """Split non-null texts where ``boundary_fn`` marks a boundary. Words keep their whitespace, so this is lossless."""
        utf8, offsets = _get_string_buffers(texts)
        is_boundary = np.zeros(len(utf8) + 1, bool)
        is_boundary[1:-1] = boundary_fn(utf8)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(utf8)
        )
        return cls(words.dictionary_encode(), np.searchsorted(word_offsets, offsets))

    @property
    def _distinct(self) -> list[str]:
        return self.words.dictionary.to_numpy(zero_copy_only=False).tolist()

    def joined(
        self, value_fn: Callable[[list[str]], list[bytes]], dtype: str
    ) -> list[np.ndarray]:
        """Concatenate the packed values of each text's words into one ``dtype`` array per text."""
        values = pa.array(value_fn(self._distinct), pa.large_binary())
        packed, offsets = _get_string_buffers(values.take(self.words.indices))
        return [
            packed[start:end].view(dtype)
            for start, end in pairwise(offsets[self.bounds].tolist())
        ]

    def summed(self, value_fn: Callable[[list[str]], list[int]]) -> np.ndarray:
        """Sum the values of each text's words."""
        values = np.array(value_fn(self._distinct), np.int64)
        return np.diff(
            np.append(0, np.cumsum(values[self.words.indices.to_numpy()]))[self.bounds]
        )


class WordCache:
    """Memoize a batched function of words, caching results for up to ``capacity`` short words.

    On overflow the newest quarter is evicted, because the frequent words of a corpus tend to appear early.
    """

    LONGEST_REMEMBERED = 48

    def __init__(self, compute: Callable[[list[str]], Iterable], capacity: int):
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def __len__(self) -> int:
        return len(self._known)

    def __call__(self, words: list[str]) -> list:
        values = list(map(self._known.get, words))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(
            miss_indices, self._compute([words[i] for i in miss_indices]), strict=True
        ):
            values[i] = value
            if len(words[i]) <= self.LONGEST_REMEMBERED:
                self._known[words[i]] = value
        if len(self) > self._capacity:
            for _ in range(len(self) - self._capacity * 3 // 4):
                self._known.popitem()
        return values


def pack_ids_by_word(
    ids: np.ndarray, word_indices: np.ndarray, num_words: int
) -> list[bytes]:
    """Pack ``ids`` into one bytes object per word. ``word_indices`` maps each id to its word and must be ascending."""
    packed = ids.tobytes()
    offsets = np.searchsorted(word_indices, np.arange(num_words + 1)) * ids.itemsize
    return [packed[start:end] for start, end in pairwise(offsets.tolist())]
