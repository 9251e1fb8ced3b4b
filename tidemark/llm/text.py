"""Words of whole text columns, found on their UTF-8 bytes with numpy.

Word rules that only name ASCII characters can be applied to bytes: every byte
of a multi-byte character is 0x80 or more. Columns are worked through in
blocks of rows, so memory is bounded by the block or by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text in one block; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20

#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Words of ``[^\\x20\\x09-\\x0D]+``.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
#: Words of ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` after lower-casing: digits, a-z and non-ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

_TAIL = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


@dataclass
class Words:
    """Rows ``low`` to ``high`` of a column and the spans of their words.

    Words of row ``low + i`` are numbers ``first[i]`` to ``first[i + 1]``, and
    its bytes lie at ``begin[i]`` to ``begin[i + 1] - 1`` of ``data``.
    """

    low: int
    high: int
    data: np.ndarray
    begin: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def row(self) -> np.ndarray:
        """The row of each word, counted from ``low``."""
        return np.repeat(np.arange(self.high - self.low), np.diff(self.first))

    def keys(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return word_keys(self.data, self.start, self.end)


def as_text(column: pa.Array) -> pa.Array:
    """The column as large strings; null becomes the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def blocks(column: pa.Array, word: np.ndarray, lower: bool = True, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The column's rows in order, in blocks, with the words that the byte class ``word`` forms."""
    column = as_text(column)
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + block_bytes, "right")) - 1)
        yield _spans(low, high, data, offsets[low : high + 1], word, lower)
        low = high


def _spans(low: int, high: int, data: np.ndarray, offsets: np.ndarray, word: np.ndarray, lower: bool) -> Words:
    # One line feed after each text keeps words of neighbouring rows apart.
    begin = offsets - offsets[0] + np.arange(len(offsets))
    room = np.ones(begin[-1] + 8, bool)
    room[begin[1:] - 1] = False
    room[begin[-1] :] = False
    own = np.full(begin[-1] + 8, 10, np.uint8)
    part = data[offsets[0] : offsets[-1]]
    own[room] = LOWER[part] if lower else part
    inside = word[own]
    inside[begin[-1] :] = False
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edge = np.concatenate(([0], edge))
    start, end = edge[::2], edge[1::2]
    return Words(low, high, own, begin, start, end, np.searchsorted(start, begin))


def word_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, which must go on for 8 bytes after the last span."""
    size = end - start
    wide = np.ndarray((max(len(data) - 7, 0),), "<u8", data.tobytes(), strides=(1,))
    key = size.astype(np.uint64) * _MIX
    live, at = np.arange(len(size)), 0
    while len(live):
        part = wide[start[live] + at] & _TAIL[np.minimum(size[live] - at, 8)]
        mixed = (key[live] ^ part) * _MIX
        key[live] = mixed ^ (mixed >> _SHIFT)
        at += 8
        live = live[size[live] > at]
    return key


def key_of(word: str) -> int:
    """The key of a single word given as text."""
    data = np.frombuffer(word.encode() + bytes(8), np.uint8)
    return int(word_keys(data, np.array([0]), np.array([len(data) - 8]))[0])


def phrase_keys(words: str) -> np.ndarray:
    """The keys of space-separated words."""
    return np.array([key_of(x) for x in words.split()], np.uint64)


def free_name(columns: list[str]) -> str:
    """A column name that is longer than all of ``columns``, so that none of them has it."""
    return "_" * (1 + max(map(len, columns), default=0))
