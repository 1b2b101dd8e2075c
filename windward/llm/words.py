"""Word hashing over Arrow string columns, shared by the text operators.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Those separators are single bytes in
UTF-8, so whole batches are cut and hashed with numpy and no per-word Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SEPARATORS = (9, 10, 11, 12, 13, 32)
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20


def _byte_table(lower: bool) -> np.ndarray:
    """Hash value of each byte; separators are 0, ``A``-``Z`` may count as ``a``-``z``."""
    table = np.arange(1, 257, dtype=np.uint64)
    if lower:
        table[65:91] += np.uint64(32)
    table[list(SEPARATORS)] = 0
    return table


_TABLES = {lower: _byte_table(lower) for lower in (False, True)}


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so equality is kept)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column; a null reads as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut every text into words.

    Returns ``(hashes, first, starts, ends)``: 64-bit word hashes in order,
    the index of each text's first word (one entry more than texts), and each
    word's byte range within the column's bytes.
    """
    data, offsets = string_bytes(column)
    table = _TABLES[lower]
    inside = table[data] != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # pieces of bounded size, cut between words
        begin = starts[at]
        to = max(int(np.searchsorted(ends, begin + _PIECE, "right")), at + 1)
        size = int(ends[to - 1] - begin)
        up, down = _powers(max(_PIECE, 1 << (size - 1).bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[begin : begin + size]] * up[:size], out=total[1:])
        a, b = starts[at:to] - begin, ends[at:to] - begin
        hashes[at:to] = (total[b] - total[a]) * down[a]
        at = to
    return mixed(hashes), np.searchsorted(starts, offsets), starts, ends


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive words, by their first word.

    Built by doubling, so a window of 50 words takes a dozen vector steps.
    Windows that run across two texts are for the caller to leave out.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, step, done, out = hashes, 1, 0, np.zeros(n, np.uint64)
    while done < width:
        if width & step:
            out = mixed(out * np.uint64(_BASE) + power[done : done + n])
            done += step
        if done < width:
            power = mixed(power[:-step] * np.uint64(_BASE) + power[step:])
            step *= 2
    return out


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = string_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1, at + 1)
            yield batch.slice(at, to - at)
            at = to
