"""Pack documents into training sequences by harmonic classes.

A sequence holds 2048 tokens.  What a document has beyond full sequences belongs to
class *k* if *k* such lengths fit into a sequence, but not one more.  A bin of class
*k* takes *k* documents whole.  The space left is then shorter than any document of
the class, so the start of the next one fills it, and the rest of that document is
classed anew.  Thus no bin needs padding, and each causes at most one cut.

Every task fills bins of its own, and no rows move between tasks.  At its end, the open
bins' pieces are joined into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from windward.llm.tokens import text_encoder
from windward.llm.words import slices

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ARROW = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.binary())]
)


class Piece(NamedTuple):
    """Tokens of one document from ``start`` on; ``doc_tokens`` counts all that it has."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head, rest = self.ids[: 4 * length], self.ids[4 * length :]
        return self._replace(ids=head), self._replace(start=self.start + length, ids=rest)


class SequenceFiller:
    """Fills the bins of one task; memory is bounded by one open bin per class."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[Piece]] = {}
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        rest = Piece(doc_id, 0, len(ids) // 4, ids)
        while rest.length >= self.capacity:
            full, rest = rest.cut(self.capacity)
            self._close([full])
        while rest.length:
            count = self.capacity // rest.length
            waiting = self.open.setdefault(count, [])
            if len(waiting) < count:
                waiting.append(rest)
                return
            head, rest = rest.cut(self.capacity - sum(p.length for p in waiting))
            self._close(self.open.pop(count) + [head] * (head.length > 0))

    def finish(self) -> None:
        """Join what is left, longest pieces first, into sequences whose lengths are powers of two."""
        rest = [p for count in sorted(self.open) for p in self.open[count]]
        left, self.open = sum(p.length for p in rest), {}
        rest.reverse()
        while left:
            space, sequence = min(self.capacity, 1 << (left.bit_length() - 1)), []
            left -= space
            while space:
                piece = rest.pop()
                if piece.length > space:
                    piece, after = piece.cut(space)
                    rest.append(after)
                sequence.append(piece)
                space -= piece.length
            self._close(sequence)

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((piece.doc_id, piece.start, piece.length, piece.doc_tokens, self.next_id, offset, piece.ids))
            offset += piece.length
        self.next_id += 1

    def take(self) -> pa.RecordBatch:
        done, self.done = self.done, []
        columns = zip(*done) if done else [[] for _ in _ARROW]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize ``text`` and pack it: one row per piece, with its ids as little-endian 32-bit bytes.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    ``end_id`` closes each document, so null and empty texts still take one token.
    Rows that repeat are packed each on its own, a null ``doc_id`` stays null, and
    other columns are ignored.  Texts longer than a sequence are cut into several, and
    an empty table gives no rows.  ``sequence_id`` is unique but not gapless.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        filler = SequenceFiller(capacity, TaskContext.get().partitionId() << 40)
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                filler.add(doc_id, ids + end)
            yield filler.take()
        filler.finish()
        yield filler.take()

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
