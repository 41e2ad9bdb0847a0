"""Words of Arrow text batches as numpy arrays.

The corpus operators look at every word of every text. Splitting and hashing
words one at a time in Python would dominate their cost, so this module does
both for a slice of many texts at once, directly on the UTF-8 bytes that Arrow
holds. A slice is a run of whole texts of about ``SLICE_BYTES``, so memory per
task stays small however long the batches are; one longer text forms a slice
of its own, and its hashes are computed piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_GRAM = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it adds no collisions)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    members = np.zeros(256, dtype=bool)
    for low, high in ranges:
        members[low:high + 1] = True
    return members


# ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Everything but ASCII white space.
NOT_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
# A random-looking 64-bit value for each byte, equal for both cases of A-Z.
_BYTE_VALUE = mix(_LOWER.astype(np.uint64) + np.uint64(1))


class Powers:
    """Powers of the hash base and of its inverse, grown as needed."""

    base = np.ones(1, dtype=np.uint64)
    inverse = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.base) < n:
            for name, factor in (("base", _BASE), ("inverse", _INVERSE)):
                values = np.full(max(n, SLICE_BYTES + 4096), factor, dtype=np.uint64)
                values[0] = 1
                setattr(cls, name, np.multiply.accumulate(values))
        return cls.base, cls.inverse


@dataclass
class TextSlice:
    """Whole texts of a batch: rows ``first`` to ``first + len(self)``."""

    first: int
    data: np.ndarray      # uint8, the bytes of all texts
    offsets: np.ndarray   # int64, len + 1 text borders in ``data``

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in text order. ``borders`` splits them by text."""

    start: np.ndarray     # byte positions in the slice
    end: np.ndarray
    borders: np.ndarray   # words of text i: borders[i] to borders[i + 1]
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.borders)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, A-Z counted as a-z."""
        out = np.empty(len(self.start), dtype=np.uint64)
        i = 0
        while i < len(out):
            low = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, low + SLICE_BYTES, "right")))
            piece = self.data[low:self.end[j - 1]]
            base, inverse = Powers.upto(len(piece) + 1)
            sums = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUE[piece] * base[:len(piece)], out=sums[1:])
            start, end = self.start[i:j] - low, self.end[i:j] - low
            out[i:j] = (sums[end] - sums[start]) * inverse[start]
            i = j
        return mix(out)

    def text_of_word(self) -> np.ndarray:
        """For each word, the index of its text in the slice."""
        return np.repeat(np.arange(len(self.borders) - 1), self.counts)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices; a null text counts as empty."""
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, borders, data = texts.buffers()
    offsets = np.frombuffer(borders, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    values = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        low, high = offsets[first], offsets[last]
        yield TextSlice(first, values[low:high], offsets[first:last + 1] - low)
        first = last


def split_words(part: TextSlice, word_bytes: np.ndarray = ALPHANUMERIC) -> Words:
    """Maximal runs of ``word_bytes``; no word crosses the border of a text."""
    inside = np.zeros(len(part.data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[part.data]
    here = inside[1:-1]
    border = np.zeros(len(part.data) + 1, dtype=bool)
    border[part.offsets] = True
    start = np.flatnonzero(here & (~inside[:-2] | border[:-1]))
    end = np.flatnonzero(here & (~inside[2:] | border[1:])) + 1
    return Words(start, end, np.searchsorted(start, part.offsets), part.data)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words of the slice.

    Runs may cross from one text to the next; see ``gram_fits``.
    """
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * _GRAM + hashes[k:k + n]
    return mix(out + np.uint64(size))


def gram_fits(words: Words, size: int) -> np.ndarray:
    """Which runs of ``size`` words lie within one text."""
    n = max(0, len(words.start) - size + 1)
    left = np.repeat(words.borders[1:], words.counts)[:n] - np.arange(n)
    return left >= size
