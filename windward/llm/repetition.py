"""Find runs of repeated words in a text, and shorten each to one turn.

A run with period *q* repeats *q* words four times or more.  Squares, that is two turns in
a row, are caught while the text grows.  Each completed block of a power of two words
sets a catcher for the window of two blocks that starts there.  Every later word ends a
window too, and a catcher compares those that start one to two blocks behind its own: an
equal one at distance *q* makes a square of period *q*.  A window is at least as long as
the periods it looks for, so the nearest equal one gives the run's own period.
Squares of successive catchers merge into a run, whose ends then lie less than a block
away.  Each word takes one comparison for every size of blocks, whatever the text, and
numpy makes the comparisons of one size for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.llm.words import hash_words, mixed, slices

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _agreement(x: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words ``a, a + step, ...`` equal ``b, b + step, ...`` before the first that differs."""
    total, size = 0, 16
    while True:
        most = min(size, len(x) - b) if step > 0 else min(size, a + 1)
        same = x[a : a + most] == x[b : b + most] if step > 0 else (x[a - most + 1 : a + 1] == x[b - most + 1 : b + 1])[::-1]
        if not same.all() or most < size:
            return total + (int(same.argmin()) if not same.all() else most)
        total, a, b, size = total + most, a + step * most, b + step * most, 2 * size


def squares(x: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """Merged squares ``(first, last, period)`` of successive catchers, smaller blocks first.

    ``first`` and ``last`` are where the first catcher's window starts and the last one's ends.
    """
    alike = np.flatnonzero(x[1:] == x[:-1])  # period 1: blocks of one word
    yield from _merged(alike, np.ones(len(alike), np.int64), 1, 1)
    block, windows = 1, mixed(x[:-1] * _BASE + x[1:])
    while 4 * (block + 1) <= longest:
        catchers = -(-(len(windows) - block - 1) // block)
        later = np.zeros(catchers * block, np.uint64)
        later[: len(windows) - block - 1] = windows[block + 1 :]
        same = later.reshape(catchers, block) == windows[: catchers * block : block, None]
        caught = np.flatnonzero(same.any(axis=1))
        yield from _merged(caught, same[caught].argmax(axis=1) + block + 1, block, 2 * block)
        block, windows = 2 * block, mixed(windows[: -2 * block] * _BASE + windows[2 * block :])


def _merged(caught: np.ndarray, periods: np.ndarray, block: int, window: int) -> Iterator[tuple[int, int, int]]:
    cuts = np.flatnonzero((np.diff(caught) > 1) | (np.diff(periods) != 0)) + 1
    heads, tails = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(caught)]]) - 1
    if len(caught):
        first, last, period = block * caught[heads], block * caught[tails] + window, periods[heads]
        able = last - first + period + 2 * block >= np.maximum(4 * period, 6)
        yield from zip(first[able].tolist(), last[able].tolist(), period[able].tolist())


def repeated_runs(hashes: np.ndarray, first: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Per text its runs ``(start, length, period)``: all that no neighbouring word extends, four turns and six words long.

    ``hashes`` holds the words of all texts, ``first`` where each text starts, and the end.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in first[1:]]
    if not len(hashes):
        return found
    walls = np.arange(len(first))  # a value of its own before every text and at the end, which ends any run
    x = np.insert(hashes, first, mixed(walls.astype(np.uint64) + np.uint64(1 << 63)))
    begins, known = first + walls, set()
    for start, end, period in squares(x, int(np.diff(first).max())):
        start -= _agreement(x, start - 1, start - 1 + period, -1)
        end += period + _agreement(x, end, end + period, 1)
        if end - start >= max(6, 4 * period) and (start, end) not in known:  # else a multiple of the run's period
            known.add((start, end))
            text = int(np.searchsorted(begins, start, "right")) - 1
            found[text].append((start - int(begins[text]) - 1, end - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse_repetition(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``runs`` and ``kept_text``.

    ``runs`` lists ``(start, length, period)`` in words, by start and then period.  A word is
    dropped if a run holds it after the run's first turn; the others are joined by single
    spaces.  Runs are found in whole texts of any length.  Null, empty and blank texts have no
    runs and an empty ``kept_text``; rows that repeat are treated alike, and an empty table
    gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            hashes, first, _, _ = hash_words(batch.column("text"))
            found, kept = repeated_runs(hashes, first), []
            for text, runs in zip(batch.column("text").to_pylist(), found):
                words = (text or "").encode().split()  # bytes are split at exactly the six separators
                if runs:
                    marks = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in runs:
                        marks[start + period] += 1
                        marks[start + length] -= 1
                    words = [w for w, covered in zip(words, np.cumsum(marks).tolist()) if not covered]
                kept.append(b" ".join(words).decode())
            runs = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in found]
            values = [batch.column("doc"), pa.array(runs, pa.list_(_RUN)), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(values, names=["doc", "runs", "kept_text"])

    rows = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"))
    added = T.StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, kept_text string")
    return rows.mapInArrow(run, T.StructType([*rows.select("doc").schema, *added]))
