"""Token files: ids in patched frame-of-reference blocks.

A token table holds, per row, a run of whole documents in ascending ``doc_id``
order.  Their ids are cut into blocks.  A block stores its smallest id, the
differences to it packed at the width that most of them fit, and an exception
list for the few that need more bits.  ``block_starts`` indexes the blocks, so a
reader can decode one document without the rest of the row.  Rows are written and
committed by Spark, so files are complete on any store and after lost executors.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windward.llm.tokens import ID_TYPE, text_encoder
from windward.llm.words import slices

BLOCK = 4096
PERCENTILE = 0.98
_HEAD = struct.Struct("<IIHB")  # smallest id, values, exceptions, width

_ROWS = pa.schema(
    [
        ("part", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())), ("block_starts", pa.list_(pa.int64())), ("data", pa.binary()),
    ]
)
_ROWS_SQL = (
    "part long, first long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "block_starts array<long>, data binary"
)
_DOCS = pa.schema([("doc_id", pa.int64()), ("part", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def pack_block(ids: np.ndarray) -> bytes:
    """One block of up to ``BLOCK`` ids."""
    low = int(ids.min())
    over = (ids - np.uint32(low)).astype(ID_TYPE)
    rank = min(int(PERCENTILE * len(over)), len(over) - 1)
    width = int(np.partition(over, rank)[rank]).bit_length()
    odd = np.flatnonzero(over >> np.uint64(width))
    bits = np.unpackbits(over.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little") if width else over[:0]
    packed = np.packbits(bits, bitorder="little").tobytes() if width else b""
    head = _HEAD.pack(low, len(ids), len(odd), width)
    return head + odd.astype("<u2").tobytes() + over[odd].tobytes() + packed


def unpack_block(data: bytes, at: int) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    low, n, n_odd, width = _HEAD.unpack_from(data, at)
    at += _HEAD.size
    odd = np.frombuffer(data, "<u2", n_odd, at)
    values = np.frombuffer(data, np.uint8, 4 * n_odd, at + 2 * n_odd).view(ID_TYPE)
    bits = np.zeros((n, 32), np.uint8)
    if width:
        packed = np.frombuffer(data, np.uint8, (n * width + 7) // 8, at + 6 * n_odd)
        bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    over = np.packbits(bits, axis=1, bitorder="little").reshape(-1).view(ID_TYPE).copy()
    over[odd] = values
    return over + np.uint32(low)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Tokenize ``text`` and write the ids of all documents in ascending ``doc_id`` order.

    ``end_id`` closes each document; a null text is empty.  Null ids come first,
    and rows that share an id are ordered by a hash of their text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        part, first = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            found = [ids + end for ids in encoder.encode([t or "" for t in batch.column("text").to_pylist()])]
            ids = np.frombuffer(b"".join(found), ID_TYPE)
            blocks = [pack_block(ids[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]
            starts = np.cumsum([0, *map(len, blocks[:-1])])
            values = [part, first, len(ids), batch.column("doc_id").to_pylist(), [len(x) // 4 for x in found], starts, b"".join(blocks)]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _ROWS)], schema=_ROWS)
            first += len(ids)

    ordered = docs.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, _ROWS_SQL).write.parquet(f"{path}/tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = docs.sparkSession.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    index = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    index.write.parquet(f"{path}/parts")  # one row per written partition


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token table: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            blocks = [unpack_block(row["data"], at) for at in row["block_starts"]]
            ids, lengths = np.concatenate(blocks).tobytes(), np.array(row["doc_tokens"], np.int64)
            starts = np.cumsum(lengths) - lengths
            columns = [
                row["doc_ids"], [row["part"]] * len(starts), row["first"] + starts, lengths,
                [ids[4 * a : 4 * (a + n)] for a, n in zip(starts.tolist(), lengths.tolist())],
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _DOCS)], schema=_DOCS)

    rows = spark.read.schema(_ROWS_SQL).parquet(f"{path}/tokens")
    docs = rows.mapInArrow(run, "doc_id long, part long, first long, n_tokens long, ids binary")
    parts = spark.read.parquet(f"{path}/parts")
    return docs.join(parts, "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")
