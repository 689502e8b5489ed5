"""Words of whole text columns as numpy arrays.

Hashing millions of words one Python string at a time is the slow path. These helpers work
on the bytes of an Arrow string column: they find where words begin and end, and hash all
words of a slice at once. Slices hold a quarter of a megabyte, so memory stays bounded by the
slice size or the single longest text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Separators of `words`: space and the five control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Separators of words without punctuation: every ASCII character but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER_BYTE_VALUES = _BYTE_VALUES[_LOWER]


def spans(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of each span, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + counts, counts)


@dataclass
class Words:
    """Words of consecutive texts; word w belongs to text `text[w]`, and `bounds` delimits
    the words of each text: those of text t are bounds[t] to bounds[t + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, offsets) of about max_bytes each; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def powers(n: int, base: np.uint64 = _BASE, kept: dict[int, np.ndarray] = {}) -> np.ndarray:
    key = int(base)
    if key not in kept or len(kept[key]) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        kept[key] = np.multiply.accumulate(steps)
    return kept[key][:n]


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Locate and hash the words of a slice, with A-Z taken as a-z."""
    n = len(data)
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    bounds = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_LOWER_BYTE_VALUES[data] * powers(n, _BASE), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers(n + 1, _BASE_INVERSE)[start]) if n else sums[:0]
    return Words(data, start, end, text, bounds, hashes)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of `size` words and say which word begins it.

    A text with fewer words has one run, all of its words; a text without words has none.
    """
    counts = np.diff(words.bounds)
    n = len(words.hashes)
    position = np.arange(n) - words.bounds[:-1][words.text]
    left = counts[words.text] - position
    first = np.flatnonzero((left >= size) | (position == 0))
    length = np.minimum(left[first], size)
    out = np.zeros(len(first), dtype=np.uint64)
    for i in range(size):
        word = words.hashes[np.minimum(first + i, n - 1)] if n else words.hashes
        out = np.where(i < length, out * _BASE + word, out)
    return mix(out ^ length.astype(np.uint64)), first
