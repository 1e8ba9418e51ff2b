"""Texts of an Arrow batch as flat byte arrays, and hashed words and shingles.

Everything here works on one slice of a batch at a time, so memory follows the
slice size (or one text, where a single text is longer than a slice).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: White space of the word definition: blank, tab, line feed, VT, FF, CR.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about ``limit``
    bytes. A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _power_table(name: str, factor: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), factor, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= SLICE_BYTES + 1:
            _powers[name] = table
    return table


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h + np.uint64((seed * 0x632BE59BD9B4E019 + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any byte range follows."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(mix_bytes(data) * _power_table("base", _BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def sequence_sums(values: np.ndarray) -> np.ndarray:
    """As ``prefix_hashes``, over 64-bit values in place of bytes."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table("base", _BASE, len(values))[: len(values)], out=sums[1:])
    return sums


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), seed=7)


def mix_bytes(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each pair, independent of where it stands."""
    shift = _power_table("inverse", _INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * shift[starts])


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every maximal run of non-separator bytes of each row.
    ``separators`` is a table of 256 flags."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def separator_table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_WHITE = separator_table(WHITE_SPACE)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words, letters A-Z lower-cased. A row
    with fewer words has its whole word sequence as one; a row without words none."""
    lowered = lower_ascii(data)
    starts, ends, rows = words(lowered, offsets, _WHITE)
    if not len(starts):
        return rows, np.zeros(0, np.uint64)
    hashes = range_hashes(prefix_hashes(lowered), starts, ends)
    count = np.bincount(rows, minlength=len(offsets) - 1)
    begin = np.concatenate([[0], np.cumsum(count)])[:-1]
    at = np.arange(len(rows))
    left = begin[rows] + count[rows] - at
    keep = (left >= size) | (at == begin[rows])
    at, left, rows = at[keep], np.minimum(left[keep], size), rows[keep]
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        more = left > k
        total[more] = mix(total[more] + hashes[at[more] + k], seed=k + 1)
    return rows, total
