"""Words, lines and rolling hashes of many texts at once, as numpy arrays over an Arrow column.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. All hashes are 64-bit polynomials over random byte values; the hash of any range of bytes
or words follows from one running sum, so no Python string is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\v\f\r"
#: Bytes of text handled at a time; a longer single text is handled alone.
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 3


def word_bytes(separators: bytes) -> np.ndarray:
    """For every byte value whether it belongs to words; the separators, ASCII characters, do not."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


_IS_WORD = word_bytes(BLANKS)
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..size-1 of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(size, base, np.uint64)
        factors[:1] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair of bounds; equal ranges hash alike anywhere."""
    up, down = _powers(1 << max(16, int(len(values) + 1).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """The values with every input bit spread over every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """Some neighbouring texts of a column: their bytes, and the words in them.

    `first_word[i]:first_word[i + 1]` are the words of text i; `start` and `end` bound each word
    in `data`.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, is_word: np.ndarray = _IS_WORD):
        self.data, self.offsets, self.count = data, offsets, len(offsets) - 1
        self._values = (_LOWER_BYTES if lower else _BYTES)[data]
        inside = is_word[data]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[cuts] = inside[cuts]
        ends[:-1] &= ~inside[1:]
        ends[cuts - 1] = inside[cuts - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first_word = np.searchsorted(self.start, offsets)
        self.word_counts = np.diff(self.first_word)

    def word_hashes(self) -> np.ndarray:
        return _range_hashes(self._values, self.start, self.end)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.count), self.word_counts)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def word_chars(self) -> np.ndarray:
        """Code points in each word."""
        sums = np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80, dtype=np.int64)))
        return sums[self.end] - sums[self.start]

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text number, hash, first word and end word of each line that holds a word."""
        feeds = np.flatnonzero(self.data == 10)
        start = np.unique(np.concatenate((self.offsets[:-1], feeds + 1)))
        start = start[start < len(self.data)]
        next_feed = np.append(feeds, len(self.data))[np.searchsorted(feeds, start)]
        text = np.searchsorted(self.offsets, start, "right") - 1
        end = np.minimum(next_feed, self.offsets[text + 1])
        word, last = np.searchsorted(self.start, start), np.searchsorted(self.start, end)
        held = last > word
        return text[held], _range_hashes(self._values, start[held], end[held]), word[held], last[held]


def ngram_hashes(words: np.ndarray, texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `size` words that stays inside one text."""
    last = np.repeat(texts.first_word[1:], texts.word_counts)
    at = np.flatnonzero(np.arange(len(words)) + size <= last)
    return at, _range_hashes(words, at, at + size)


def chunks(column: pa.Array, lower: bool = False, is_word: np.ndarray = _IS_WORD) -> Iterator[tuple[int, int, Texts]]:
    """The column in runs of rows of about CHUNK_BYTES: first row, end row, texts. Null is empty.

    `lower` hashes A-Z like a-z; `is_word` tells the bytes of words where they are not the usual ones.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, end, Texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], lower, is_word)
        row = end
