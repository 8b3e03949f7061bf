"""Words and lines of Arrow text columns, found and hashed as spans of UTF-8 bytes with NumPy.

Tasks that only need to compare or count words work on these spans, so no
Python string is made per word. A block of rows is sized by bytes, which bounds
memory whatever the length of single texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
HASH_BYTES = 1 << 20

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LINE_FEED = np.arange(256) == 10

_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


BYTE_VALUES = _byte_values(fold_case=False)
FOLDED_BYTE_VALUES = _byte_values(fold_case=True)


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a text column as ``(first row, end row, bytes, row offsets)``.

    A block holds at most ``max_bytes`` of text, or one row. Null texts are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def split_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, row)`` of every longest run of bytes without a separator, within its row."""
    outside = separators[data]
    filled = offsets[:-1] < offsets[1:]
    begins, ends = ~outside, ~outside
    begins[1:] &= outside[:-1]
    ends[:-1] &= outside[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first] = ~outside[first]
    ends[last] = ~outside[last]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2^64."""

    def series(factor: int) -> np.ndarray:
        out = np.full(length, factor, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_MULTIPLIER), series(pow(_MULTIPLIER, -1, _WORD + 1))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, byte_values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are ascending and don't overlap.

    A polynomial hash: prefix sums over a stretch of bytes give every span's sum
    at once, and the inverse power makes it independent of the span's place.
    """
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        a = int(start[i])
        j = max(i + 1, int(np.searchsorted(end, a + HASH_BYTES, "right")))
        length = int(end[j - 1]) - a
        power, inverse = _powers(max(HASH_BYTES, 1 << (length - 1).bit_length()))
        total = np.zeros(length + 1, np.uint64)
        np.cumsum(byte_values[data[a : a + length]] * power[:length], out=total[1:])
        s, e = start[i:j] - a, end[i:j] - a
        out[i:j] = (total[e] - total[s]) * inverse[s]
        i = j
    return mixed(out)
