"""XLSX workbooks as tables of cells."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

ROWS_PER_BATCH = 10_000
# A character that XML cannot hold stands as _xHHHH_ in a workbook's texts. Halves of surrogate pairs never do.
ESCAPED = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


def _local(tag: str) -> str:
    return tag.rpartition("}")[2]


def _related(book: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """The parts that a part of the file refers to: kind and path by reference id."""
    folder, name = posixpath.split(part)
    links = ElementTree.fromstring(book.read(posixpath.join(folder, "_rels", f"{name}.rels")))
    return {r.get("Id"): (r.get("Type").rpartition("/")[2], posixpath.normpath(posixpath.join("/", folder, r.get("Target"))).lstrip("/"))
            for r in links}


def _unescaped(text: str | None) -> str:
    return ESCAPED.sub(lambda m: chr(int(m[1], 16)), text or "")


def _text(node: ElementTree.Element) -> str:
    """A plain text or the runs of a formatted one, without pronunciation marks."""
    return "".join(_unescaped(t.text) for path in ("{*}t", "{*}r/{*}t") for t in node.iterfind(path))


def _number(text: str) -> str:
    """A number in its shortest form, whole ones without a decimal point."""
    value = float(text)
    return str(int(value)) if value.is_integer() else repr(value)


def _cell(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind, value = cell.get("t", "n"), cell.findtext("{*}v")
    if kind == "inlineStr":
        text = cell.find("{*}is")
        return None if text is None else _text(text)
    if value is None:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "n":
        return _number(value) if value.strip() else None
    return {"0": "FALSE", "1": "TRUE"}.get(value, value) if kind == "b" else _unescaped(value)


def _column(reference: str) -> int:
    """The position of a cell such as B7, from 0."""
    at = 0
    for letter in reference.rstrip("0123456789").upper():
        at = 26 * at + ord(letter) - ord("A") + 1
    return at - 1


def first_sheet(content: bytes, width: int) -> Iterator[tuple]:
    """The rows of a workbook's first sheet: the row's number from 0 and its first ``width`` cells as text."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        main = next(path for kind, path in _related(book, "").values() if kind == "officeDocument")
        parts = _related(book, main)
        sheet = ElementTree.fromstring(book.read(main)).find("{*}sheets/{*}sheet")
        reference = next(v for k, v in sheet.attrib.items() if k.startswith("{") and _local(k) == "id")
        texts = next((path for kind, path in parts.values() if kind == "sharedStrings"), None)
        shared = [_text(t) for t in ElementTree.fromstring(book.read(texts)).iterfind("{*}si")] if texts else []
        row_no = -1
        with book.open(parts[reference][1]) as file:
            for _, row in ElementTree.iterparse(file):
                if _local(row.tag) != "row":
                    continue
                row_no = int(row.get("r")) - 1 if row.get("r") else row_no + 1
                cells, at = [None] * width, -1
                for cell in row.iterfind("{*}c"):
                    at = _column(cell.get("r")) if cell.get("r") else at + 1
                    if at < width:
                        cells[at] = _cell(cell, shared)
                yield row_no, *cells
                row.clear()


def read_first_sheet(spark: SparkSession, path: str, width: int = 10) -> DataFrame:
    """The first sheet of an XLSX file: ``row_no`` from 0 and the cells ``col_0``, ``col_1`` ... as text.

    A missing cell is NULL, an empty text stays empty. Rows that the file leaves out give no row and shift none; cells
    beyond ``width`` are ignored. One task reads the file: a sheet has at most 1,048,576 rows.
    """
    columns = ["row_no", *[f"col_{i}" for i in range(width)]]

    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for row in first_sheet(content, width):
                    rows.append(row)
                    if len(rows) == ROWS_PER_BATCH:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)
    literal = re.sub(r"([\\{},*?\[\]])", r"\\\1", path)
    return spark.read.format("binaryFile").load(literal).select("content").mapInPandas(
        read, ", ".join(["row_no long", *[f"{c} string" for c in columns[1:]]]))
