"""Decoding of leaderboard workbooks (.xlsx) on the executors.

A workbook is a zip archive of XML parts.  The first worksheet listed by
the workbook is read cell by cell; each cell is placed by its reference,
so omitted empty cells and blank rows keep their positions.  Decoding runs
inside ``mapInPandas``: Spark spreads the archives over tasks, and each
archive is opened exactly once.  An unreadable archive yields one row with
``error`` set instead of failing the batch.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.functions.keys import object_name, race_of

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Text of a shared or inline string, rich-text runs joined."""
    plain = node.find(f"{_MAIN}t")
    if plain is not None:
        return plain.text or ""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _number(v: str) -> str:
    try:
        x = float(v)
    except ValueError:
        return v
    if x.is_integer() and abs(x) < 1e16:
        return str(int(x))
    return v


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    if sheet is None:
        raise ValueError("workbook lists no worksheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first worksheet has no relationship")


def decode_workbook(content: bytes) -> list[list[str | None]]:
    """The first worksheet of one archive as a rectangular grid of strings."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{_MAIN}si")]
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    cells: dict[tuple[int, int], str] = {}
    data = sheet.find(f"{_MAIN}sheetData")
    next_row = 0
    for row in data.iter(f"{_MAIN}row") if data is not None else []:
        r_attr = row.get("r")
        r = int(r_attr) - 1 if r_attr else next_row
        next_row = r + 1
        next_col = 0
        for c in row.iter(f"{_MAIN}c"):
            ref = c.get("r")
            m = _REF.match(ref) if ref else None
            col = _column_index(m.group(1)) if m else next_col
            next_col = col + 1
            kind = c.get("t")
            v = c.find(f"{_MAIN}v")
            if kind == "inlineStr":
                node = c.find(f"{_MAIN}is")
                value = _text(node) if node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = "True" if v.text.strip() == "1" else "False"
            else:
                value = _number(v.text)
            if value is not None:
                cells[(r, col)] = value
    if not cells:
        return []
    height = max(r for r, _ in cells) + 1
    width = max(c for _, c in cells) + 1
    grid: list[list[str | None]] = [[None] * width for _ in range(height)]
    for (r, c), value in cells.items():
        grid[r][c] = value
    return grid


def _decode_batches(batches):
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            out = {"file_name": [], "row_idx": [], "cells": [], "error": []}
            try:
                grid = decode_workbook(content)
            except Exception as e:  # a corrupt archive is reported, not fatal
                out["file_name"].append(name)
                out["row_idx"].append(None)
                out["cells"].append(None)
                out["error"].append(f"{type(e).__name__}: {e}"[:500])
                yield pd.DataFrame(out)
                continue
            for i, row in enumerate(grid) if grid else [(None, None)]:  # an empty sheet still says that it opens
                out["file_name"].append(name)
                out["row_idx"].append(i)
                out["cells"].append(row)
                out["error"].append(None)
            yield pd.DataFrame(out)


def decode_all(workbooks: DataFrame) -> DataFrame:
    """Decode ``(file_name, content)`` rows: grid rows plus one row per failure."""
    return workbooks.select("file_name", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)


def staged_workbooks(listing: DataFrame) -> DataFrame:
    """Workbooks the converter takes from a staging listing ``(path, content)``.

    Only names ending in ``.xlsx`` (case-sensitive) qualify; ``file_name``
    is the last path segment.
    """
    return listing.where(F.col("path").endswith(".xlsx")).select(
        object_name("path").alias("file_name"), "content"
    )


def decode_workbooks(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode staged workbooks once; return ``(sheet_rows, unreadable)``.

    Cache or persist the decoded result before using both outputs if the
    archives are expensive to re-read.
    """
    decoded = decode_all(staged_workbooks(listing))
    rows = decoded.where(F.col("error").isNull() & F.col("row_idx").isNotNull()).select(
        "file_name", race_of("file_name").alias("race"), "row_idx", "cells"
    )
    bad = decoded.where(F.col("error").isNotNull()).select("file_name", "error")
    return rows, bad


def _inspect_batches(batches):
    for batch in batches:
        readable = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                readable.append(path.endswith(".xlsx") and decode_workbook(content) is not None)
            except Exception:  # a corrupt archive is reported, not fatal
                readable.append(False)
        digests = [hashlib.sha256(content).hexdigest() for content in batch["content"]]
        yield pd.DataFrame({"path": batch["path"], "length": batch["length"], "digest": digests, "readable": readable})


def inspect_files(listing: DataFrame) -> DataFrame:
    """``(path, length, digest, readable)`` of every staged file, reading each body once.

    ``readable`` is true for ``.xlsx`` workbooks whose first worksheet opens, an empty one included.
    """
    schema = "path string, length long, digest string, readable boolean"
    return listing.select("path", "length", "content").mapInPandas(_inspect_batches, schema)
