"""Roster workbooks (XLSX) in, one table per folder.

Each workbook is a zip of XML parts. Files are listed and read by Spark's
``binaryFile`` source and decoded inside the tasks, one Arrow batch of files
at a time, with ``zipfile`` and ``xml.etree`` from the standard library:
shared strings, inline strings, numbers and sparse rows are all handled.
The decoded cells are bound to roster columns by position (header text is
ignored). ``roster_pos`` is rebuilt from file order and sheet row: a small
table of per-file row spans gives each file its offset.
"""

from __future__ import annotations

import io
import re
import zipfile
from functools import partial
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from backshelf.schemas import WORKBOOK_ROSTER, WORKBOOK_ROSTER_COLUMNS
from backshelf.session import shared_dir

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

# Columns of a roster sheet, in the order the sheet holds them.
SHEET_COLUMNS = WORKBOOK_ROSTER_COLUMNS


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


# Spreadsheets store characters XML cannot hold as '_xHHHH_' (and a literal
# '_x' sequence as '_x005F_x...').
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _text_of(node) -> str:
    """Concatenated text of the <t> runs below a string item, unescaped."""
    raw = "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), raw) if "_x" in raw else raw


def _number_text(raw: str) -> str:
    """A number cell as a spreadsheet shows it: whole numbers without '.0'."""
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return raw


def _first_sheet(archive: zipfile.ZipFile) -> str:
    """Path of the workbook's first sheet, following the workbook relationships."""
    names = set(archive.namelist())
    try:
        book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        sheet = book.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_REL_NS}}}id")
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    except (KeyError, AttributeError, ElementTree.ParseError):
        pass
    sheets = sorted(n for n in names if n.startswith("xl/worksheets/sheet"))
    return sheets[0]


def sheet_rows(content: bytes, width: int):
    """(1-based row number, list of ``width`` cell texts or None) for each sheet row."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in archive.namelist():
        root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in root.findall("m:si", _NS)]
    sheet = ElementTree.fromstring(archive.read(_first_sheet(archive)))
    next_row = 1
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        number = int(row.get("r") or next_row)
        next_row = number + 1
        cells: list[str | None] = [None] * width
        next_col = 0
        for c in row.findall("m:c", _NS):
            ref = c.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else next_col
            next_col = col + 1
            if col >= width:
                continue
            kind = c.get("t")
            value = c.find("m:v", _NS)
            if kind == "inlineStr":
                item = c.find("m:is", _NS)
                cells[col] = _text_of(item) if item is not None else None
            elif value is None or value.text is None:
                cells[col] = None
            elif kind == "s":
                cells[col] = shared[int(value.text)]
            elif kind in ("str", "e"):
                cells[col] = value.text
            elif kind == "b":
                cells[col] = "TRUE" if value.text == "1" else "FALSE"
            else:
                cells[col] = _number_text(value.text)
        yield number, cells


_DECODED = pa.schema(
    [("file", pa.string()), ("sheet_row", pa.int32())]
    + [(c, pa.string()) for c in SHEET_COLUMNS]
)


def _decode_batches(batches, skip_rows: int):
    width = len(SHEET_COLUMNS)
    for batch in batches:
        # One file at a time: the rows of all files in a batch need not be in memory together.
        for path, content in zip(batch["path"], batch["content"]):
            out = {name: [] for name in _DECODED.names}
            for number, cells in sheet_rows(content.as_py(), width):
                if number <= skip_rows:
                    continue
                out["file"].append(path.as_py())
                out["sheet_row"].append(number)
                for name, value in zip(SHEET_COLUMNS, cells):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=_DECODED)


def decode_workbooks(files: DataFrame, skip_rows: int = 1) -> DataFrame:
    """Rows of ``binaryFile`` records (path, content) decoded to (file, sheet_row, cells...)."""
    schema = StructType(
        [StructField("file", StringType()), StructField("sheet_row", IntegerType())]
        + [StructField(c, StringType()) for c in SHEET_COLUMNS]
    )
    return files.select("path", "content").mapInArrow(
        partial(_decode_batches, skip_rows=skip_rows), schema
    )


def scan_workbooks(spark: SparkSession, path: str, skip_rows: int = 1) -> DataFrame:
    """Every ``*.xlsx`` under ``path`` as one roster, in file-name then row order.

    ``roster_pos`` counts data rows across files in file-name order, from 0.
    A file's rows span up to its last sheet row, so empty rows still count.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    shared_dir(spark)
    # Decoded once: the per-file spans and the rows both read the checkpoint.
    rows = decode_workbooks(files, skip_rows).checkpoint()
    # One row per file: the last data row it holds, and the rows of earlier files.
    per_file = rows.groupBy("file").agg((F.max("sheet_row") - F.lit(skip_rows)).alias("__span"))
    # The window runs over the small table of files, not over rows.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "file", F.coalesce(F.sum("__span").over(earlier), F.lit(0)).alias("__offset")
    )
    position = F.col("__offset") + F.col("sheet_row") - F.lit(skip_rows + 1)
    return rows.join(offsets, "file").select(
        position.cast("long").alias("roster_pos"),
        *[f.name for f in WORKBOOK_ROSTER.fields if f.name != "roster_pos"],
    )
