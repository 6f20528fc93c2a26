"""Vectorised work on the UTF-8 bytes of Arrow text columns: word boundaries, content hashes, shingles.

All functions take the texts of several rows as one byte array plus row offsets, so a few NumPy calls
serve thousands of short documents. Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything that is neither an ASCII letter or digit nor part of a longer UTF-8 sequence.
NO_LETTER = np.array([not (b > 127 or chr(b).isalnum()) for b in range(256)])
#: Each byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: An odd multiplier and its inverse modulo 2**64: range hashes are taken from one running sum.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the offset at which each row starts (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null(b"" if "binary" in str(column.type) else "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text; a longer text stands alone, whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHashes:
    """64-bit hashes of any byte ranges of one array; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.full(n + 1, BASE, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])
        self.inverse = np.full(n + 1, INVERSE, np.uint64)
        self.inverse[0] = 1
        np.cumprod(self.inverse, out=self.inverse)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def rolling(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes, by its start."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n]) if n > 0 else np.empty(0, np.uint64)


def words(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word (one more at the end).

    ``gap`` tells which bytes stand between words.
    """
    space = gap[data]
    after = np.ones(len(data) + 1, bool)
    after[1:] = space
    after[offsets] = True
    starts = np.flatnonzero(~space & after[:-1])
    before = np.ones(len(data) + 1, bool)
    before[:-1] = space
    before[offsets] = True
    ends = np.flatnonzero(~space & before[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lower_words(column: pa.Array, gap: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words with A-Z in lower case, where each starts, and for each row the index of its first one (one more at the end)."""
    data, offsets = flat(column)
    starts, ends, first = words(data, offsets, gap)
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = pa.py_buffer(LOWER[data[~gap[data]]])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), letters), starts, first


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words and their first word's index; a shorter text is one shingle."""
    index = np.arange(len(hashes))
    end = np.repeat(first[1:], np.diff(first))
    begin = np.repeat(first[:-1], np.diff(first))
    keep = (index + width <= end) | ((index == begin) & (end - begin < width))
    index, end = index[keep], end[keep]
    out = np.zeros(len(index), np.uint64)
    for j in range(width):
        at = index + j
        inside = at < end
        out = out * np.uint64(BASE) + np.where(inside, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
    return mix(out), index


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` hashes, the index of its smallest one, the first of equals.

    The choice depends on the window's content alone, so equal content is always marked at the same place.
    """
    step, low = 1 << 23, np.uint64((1 << 24) - 1)
    found = [np.empty(0, np.int64)]
    for start in range(0, len(hashes) - width + 1, step):
        part = hashes[start : start + step + width - 1]
        part = (part & ~low) | np.arange(len(part), dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            part = np.minimum(part[:-span], part[span:])
            span *= 2
        if span < width:
            part = np.minimum(part[: -(width - span)], part[width - span :])
        found.append((part & low).astype(np.int64) + start)
    return np.concatenate(found)
