"""Spreadsheet workbooks (.xlsx) in and out, parsed and written on executors.

Spark has no workbook source, and the format is a zip of XML parts, so a
small codec here handles the subset a coefficient sheet or a published list
needs: the first worksheet, a header row, text (shared or inline strings),
numbers and booleans, and sparse cells.

* ``read_workbooks`` lists files with the ``binaryFile`` source and parses
  them in ``mapInPandas``: many workbooks are read in parallel and no file
  passes through the driver.
* ``write_workbooks`` cuts a list into parts of at most ``max_rows`` rows per
  group (positions come from a distributed range sort), and writes each part
  as one workbook through the Arrow file system layer (local folders, HDFS or
  object stores).  Rows go into the file as they arrive, so a task holds one
  batch of them, however large the group.
"""

from __future__ import annotations

import io
import itertools
import math
import operator
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Rows of one worksheet, header included, in the .xlsx format.
SHEET_ROW_LIMIT = 1_048_576

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_NS = {"m": _MAIN, "r": _REL, "p": _PKG_REL}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


# ---------------------------------------------------------------- codec

def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _column_letters(index: int) -> str:
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _text(node) -> str:
    """All text of a string item, rich-text runs included."""
    return "".join(t.text or "" for t in node.iter(f"{{{_MAIN}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    if sheet is None:
        raise ValueError("workbook has no worksheet")
    rel_id = sheet.get(f"{{{_REL}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError(f"worksheet relation {rel_id!r} not found")


def parse_first_sheet(content: bytes) -> list[list[object]]:
    """Rows of the first worksheet as lists of cell values (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows: list[list[object]] = []
    for row in sheet.iter(f"{{{_MAIN}}}row"):
        number = int(row.get("r")) - 1 if row.get("r") else len(rows)
        while len(rows) < number:
            rows.append([])
        values: list[object] = []
        for cell in row.findall("m:c", _NS):
            ref = cell.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else len(values)
            while len(values) < col:
                values.append(None)
            kind = cell.get("t", "n")
            v = cell.find("m:v", _NS)
            if kind == "inlineStr":
                node = cell.find("m:is", _NS)
                value = _text(node) if node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = v.text.strip() == "1"
            else:
                value = float(v.text)
            values.append(value)
        rows.append(values)
    return rows


# Control characters that XML cannot hold are left out of text cells.
_FORBIDDEN = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")


def _cell_xml(ref: str, value: object) -> str:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if isinstance(value, float) and math.isinf(value):
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{ref}"><v>{repr(value) if isinstance(value, float) else value}</v></c>'
    text = escape(_FORBIDDEN.sub("", str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def write_workbook(out: BinaryIO, header: list[str], rows: Iterable[Sequence[object]], sheet_name: str = "Sheet1") -> int:
    """Writes a one-sheet workbook with a header row to ``out`` and returns its number of rows.

    ``rows`` are read one by one; text cells are inline strings.
    """
    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            "</Types>"
        ),
        "_rels/.rels": (
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_PKG_REL}">'
            '<Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
            'Target="xl/workbook.xml"/></Relationships>'
        ),
        "xl/workbook.xml": (
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
            f'<sheet name="{escape(sheet_name[:31])}" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_PKG_REL}">'
            '<Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            'Target="worksheets/sheet1.xml"/></Relationships>'
        ),
    }
    letters = [_column_letters(c) for c in range(len(header))]
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, xml in parts.items():
            z.writestr(name, xml)
        with z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            sheet.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_MAIN}"><sheetData>'.encode())
            for r, values in enumerate(itertools.chain([header], rows), start=1):
                if r > SHEET_ROW_LIMIT:
                    raise ValueError(f"the rows do not fit one worksheet ({SHEET_ROW_LIMIT - 1} at most)")
                cells = "".join(_cell_xml(f"{c}{r}", v) for c, v in zip(letters, values))
                sheet.write(f'<row r="{r}">{cells}</row>'.encode())
            sheet.write(b"</sheetData></worksheet>")
    return r - 1


def build_workbook(header: list[str], rows: Iterable[Sequence[object]], sheet_name: str = "Sheet1") -> bytes:
    """The workbook as bytes."""
    buffer = io.BytesIO()
    write_workbook(buffer, header, rows, sheet_name)
    return buffer.getvalue()


# ---------------------------------------------------------------- typed values

def _as_text(value: object) -> str | None:
    """A cell as text; a whole number typed into a cell reads as '19', never '19.0'.
    A text cell keeps its text exactly (an empty text stays ''); only a
    missing cell is NULL."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer() and abs(value) < 2**63:
            return str(int(value))
        return repr(value)
    return str(value)


def _as_number(value: object) -> float | None:
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    try:
        return float(str(value).strip())
    except ValueError:
        return None


def _convert(value: object, dtype) -> object:
    if isinstance(dtype, StringType):
        return _as_text(value)
    number = _as_number(value)
    if isinstance(dtype, (LongType, IntegerType)):
        return None if number is None or not number.is_integer() else int(number)
    if isinstance(dtype, BooleanType):
        return value if isinstance(value, bool) else None
    return number


def sheet_records(content: bytes, schema: StructType) -> list[tuple]:
    """Typed records of the first sheet; columns are matched to the header by name
    (blanks around names ignored), and a column missing from the sheet is NULL."""
    rows = parse_first_sheet(content)
    if not rows:
        return []
    header = [(_as_text(h) or "").strip() for h in rows[0]]
    where = {name: i for i, name in enumerate(header) if name}
    out = []
    for values in rows[1:]:
        if all(v is None for v in values):
            continue
        record = []
        for field in schema.fields:
            i = where.get(field.name)
            raw = values[i] if i is not None and i < len(values) else None
            record.append(_convert(raw, field.dataType))
        out.append(tuple(record))
    return out


# ---------------------------------------------------------------- Spark jobs

def read_workbooks(spark: SparkSession, path_glob: str, schema: StructType, source_column: str | None = "SourceFile") -> DataFrame:
    """Rows of the first sheet of every workbook matching ``path_glob``, typed by
    ``schema`` (matched to the header row by column name).

    With ``source_column`` the file path of each row is added.
    """
    out_schema = StructType(list(schema.fields) + ([StructField(source_column, StringType())] if source_column else []))
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")

    def parse(batches):
        for batch in batches:
            records = []
            for path, content in zip(batch["path"], batch["content"]):
                for record in sheet_records(bytes(content), schema):
                    records.append(record + ((path,) if source_column else ()))
            yield pd.DataFrame.from_records(records, columns=out_schema.names)

    # binaryFile packs whole files into partitions of at most
    # spark.sql.files.maxPartitionBytes, which bounds the bytes a task holds.
    return files.mapInPandas(parse, out_schema)


def _file_system(path: str):
    """Arrow file system and path inside it for a local path or a URI."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _qualified(df: DataFrame, folder: str) -> str:
    """``folder`` on the file system where Spark itself would write it."""
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString()


def _require_new_folder(folder: str) -> None:
    """The export writes only into a folder of its own: an existing, non-empty
    folder is an error rather than something to overwrite."""
    from pyarrow import fs as pafs

    filesystem, target = _file_system(folder)
    info = filesystem.get_file_info(target)
    if info.type == pafs.FileType.File:
        raise FileExistsError(f"{folder} is a file")
    if info.type == pafs.FileType.Directory and filesystem.get_file_info(pafs.FileSelector(target)):
        raise FileExistsError(f"{folder} already holds files; export into a new folder")


MANIFEST_SCHEMA = StructType(
    [
        StructField("Group", StringType()),
        StructField("Part", IntegerType()),
        StructField("Path", StringType()),
        StructField("Rows", LongType()),
    ]
)


def _safe_name(value: object) -> str:
    """A path name of its own for every value: other characters become ``_<hex>_``."""
    if value is None:
        return "_null_"
    return re.sub(r"[^A-Za-z0-9.-]", lambda c: f"_{ord(c[0]):X}_", str(value)) or "_"


def write_workbooks(
    df: DataFrame,
    folder: str,
    by: str,
    order_by: list,
    max_rows: int = SHEET_ROW_LIMIT - 1,
) -> DataFrame:
    """Write ``df`` as one workbook per value of ``by`` (more than one when a group
    exceeds ``max_rows``), rows in ``order_by`` order, and return the manifest
    (group, part, path, rows).  Array columns are written as JSON text.

    Paths are ``<folder>/<by>=<value>/part-<n>.xlsx``; the folder must be new
    or empty and may be on any file system the Arrow layer reaches (a local
    or mounted path, hdfs://, s3://...).  A retried task rewrites its own
    part file.
    """
    from roadrisk.operators.ranking import ordered_positions

    if max_rows >= SHEET_ROW_LIMIT:
        raise ValueError(f"max_rows must be below the sheet limit of {SHEET_ROW_LIMIT} rows")
    folder = _qualified(df, folder)
    _require_new_folder(folder)
    arrays = [f.name for f in df.schema.fields if f.dataType.typeName() in ("array", "map", "struct")]
    flat = df.withColumns({c: F.to_json(F.col(c)) for c in arrays}) if arrays else df
    columns = flat.columns
    positioned = ordered_positions(flat, list(order_by), [by], "_pos")
    parts = positioned.select(F.col(by).cast("string").alias("_group"), ((F.col("_pos") - 1) / F.lit(max_rows)).cast("int").alias("_part"), "_pos", *columns)
    root = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for (group, part), own in itertools.groupby(rows, key=operator.itemgetter(0, 1)):
            path = f"{root}/{_safe_name(by)}={_safe_name(group)}/part-{part:05d}.xlsx"
            filesystem, target = _file_system(path)
            filesystem.create_dir(posixpath.dirname(target), recursive=True)
            with filesystem.open_output_stream(target) as out:
                written = write_workbook(out, columns, (row[3:] for row in own), sheet_name=_safe_name(group))
            yield pa.RecordBatch.from_pylist([{"Group": group, "Part": part, "Path": path, "Rows": written}], to_arrow_schema(MANIFEST_SCHEMA))

    # A part's rows meet in one task, in order, and pass through it.
    placed = parts.repartition("_group", "_part").sortWithinPartitions("_group", "_part", "_pos")
    return placed.mapInArrow(write, MANIFEST_SCHEMA)
