"""Words and word n-grams of whole Arrow columns, hashed with numpy.

The functions work on the UTF-8 bytes that Arrow already holds, so no Python
string is made per text or word. A word is a run of bytes outside space and
``\\t``-``\\r``; UTF-8 uses those bytes for nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # a few copies of this, as 64-bit numbers, are held at once
SLICE_ROWS = 1024
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array(
    [0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
    dtype=np.uint64,
)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of at most ``SLICE_ROWS`` rows and about ``SLICE_BYTES``.

    Row ``k`` of a slice is ``bytes[offsets[k]:offsets[k + 1]]``. Null texts
    are empty. A single longer text makes a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), row + SLICE_ROWS, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's first word (one more entry at the end)."""
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data) + 1)[starts])


def sequence_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the words, themselves hashes, from each start to its end."""
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers_of(_BASE, len(words)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(words) + 1)[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each row's first word (one more entry at the end)."""
    if lower:
        data = _LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    return run_hashes(data, starts, ends), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a row, and each row's first run.

    A row with fewer words gives its whole sequence as one run; a row without
    words gives none.
    """
    counts = np.diff(rows)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(rows[:-1] - begin[:-1], runs)
    stop = np.repeat(rows[1:], runs)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        step = _STEPS[k % len(_STEPS)] * np.uint64(2 * (k // len(_STEPS)) + 1)
        total += np.where(at + k < stop, padded[at + k], np.uint64(0)) * step
    return mix(total), begin


def distinct_per_row(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of every row, and each row's first value."""
    parts = [np.unique(values[a:b]) for a, b in zip(rows[:-1], rows[1:])]
    return (
        np.concatenate(parts) if parts else values[:0],
        np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64),
    )
