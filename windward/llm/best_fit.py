"""Pack documents into few training sequences by vector best-fit.

A sequence has room for so many tokens, so many documents, and so much attention, whose
cost grows with the square of each piece's length.  Pieces are placed from the longest
to the shortest.  Of the sequences with room under every limit, a piece goes to the one
that it leaves with the smallest weighted norm of what is still free, so sequences are
filled up evenly in all three and tokens are not wasted on one that is otherwise full.

Texts are tokenized where they are read, and written once.  Placing needs only lengths:
they are dealt to tasks of bounded size, each with thousands of sequences of its own, so
the room lost between tasks is far below a thousandth.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from windward.llm.tables import saved
from windward.llm.tokens import text_encoder
from windward.llm.words import slices

#: Pieces that one task places.
DEALT = 10_000
_PIECE = ["row", "doc_id", "piece", "start", "length", "doc_tokens", "ids_crc32"]
_PIECES = "row long, doc_id long, piece int, start long, length long, doc_tokens long, ids_crc32 long"


def cuts(tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document start and end: all are full but the first, which takes the rest."""
    return [0, *range(tokens % capacity or capacity, tokens + 1, capacity)] if tokens else [0]


def best_fit(lengths: np.ndarray, limits: tuple[int, int, int], weights: tuple[float, float, float]) -> np.ndarray:
    """The sequence, from 0, of each piece; ``limits`` are tokens, documents and attention of a sequence.

    A piece that is over a limit on its own gets a sequence of its own.
    """
    placed, opened, n_open = np.zeros(len(lengths), np.int64), 0, 0
    free, names = np.zeros((3, len(lengths)), np.int64), np.zeros(len(lengths), np.int64)
    scale = np.sqrt(np.array(weights))[:, None] / np.array(limits, np.float64)[:, None]
    least = int(lengths.min()) if len(lengths) else 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        need = np.array([[lengths[at]], [1], [lengths[at] ** 2]])
        rest = free[:, :n_open] - need
        able = np.flatnonzero((rest >= 0).all(axis=0))
        if len(able):
            best = able[np.square(rest[:, able] * scale).sum(axis=0).argmin()]
        else:
            best, n_open = n_open, n_open + 1
            free[:, best], names[best], opened = limits, opened, opened + 1
        free[:, best] -= need[:, 0]
        placed[at] = names[best]
        if free[0, best] < least or free[1, best] < 1 or free[2, best] < least**2:  # full: the last one takes its place
            n_open -= 1
            free[:, best], names[best] = free[:, n_open], names[n_open]
    return placed


def _tokenized(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of all documents with their ids, each under a number of its own, ``row``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            found = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), found):
                ids += end
                at = cuts(len(ids) // 4, capacity)
                for piece, (a, b) in enumerate(zip(at, at[1:])):
                    part = ids[4 * a : 4 * b]
                    rows.append((row + len(rows), doc_id, piece, a, b - a, len(ids) // 4, crc32(part), part))
            row += len(rows)
            types = [pa.int32() if name == "piece" else pa.int64() for name in _PIECE] + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[*_PIECE, "ids"])

    return saved(docs.select("doc_id", "text").mapInArrow(run, f"{_PIECES}, ids binary"), "token-pieces")


def _placed(pieces: DataFrame, limits: tuple[int, int, int], weights: tuple[float, float, float]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([("length", "descending"), ("row", "ascending")])
        lengths = table["length"].to_numpy()
        placed = best_fit(lengths, limits, weights)
        order = np.argsort(placed, kind="stable")
        ends = np.cumsum(lengths[order])
        heads = np.flatnonzero(np.diff(placed[order], prepend=-1))
        before = np.repeat(ends[heads] - lengths[order][heads], np.diff(heads, append=len(order)))
        table = table.take(pa.array(order)).append_column(
            "sequence_id", pa.array(placed[order] + (TaskContext.get().partitionId() << 40))
        )
        yield from table.append_column("offset", pa.array(ends - lengths[order] - before)).to_batches(DEALT)

    tasks = -(-pieces.count() // DEALT) or 1
    return pieces.select(*_PIECE).repartition(tasks).mapInArrow(run, f"{_PIECES}, sequence_id long, offset long")


def pack_best_fit(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    most_documents: int | None = None,
    most_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
    end_id: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Tokenize ``text`` and pack it; returns ``(places, pieces)``, which share the column ``row``.

    ``places`` has one row per piece: ``doc_id, piece, start, length, doc_tokens, ids_crc32,
    sequence_id, offset``.  ``pieces`` has the piece's ``ids`` as little-endian 32-bit bytes.
    Join them to write the sequences.  Only documents over ``capacity`` are cut.  Without
    ``most_documents`` and ``most_attention``, tokens alone decide what fits.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.  ``end_id``
    closes each document, so null and empty texts still take one token.  Rows that repeat are
    packed each on its own, a null ``doc_id`` stays null, other columns are ignored, texts of
    any length are packed whole, and an empty table gives no pieces.
    """
    pieces = _tokenized(docs, tokenizer, capacity, end_id)
    limits = (capacity, most_documents or capacity, most_attention or capacity**2)
    return saved(_placed(pieces, limits, weights), "packed-places"), pieces
