"""Readers for landing files: delimited text, JSON arrays, XML, workbooks, zip archives.

Formats Spark reads natively (JSON arrays, XML) use its readers.  Files that it
cannot split or decode (banner lines to skip, a non-UTF-8 encoding, archive members,
workbook XML) are listed by Spark and read as streams on the executors, one task per
file: a task holds a piece of a file and the record that it cuts, never the file.
Parsing of the records themselves is left to Spark's CSV parser (``from_csv``) so
typing, quoting and NULL handling match the native reader.
"""

from __future__ import annotations

import posixpath
import re
import xml.etree.ElementTree as ET
from codecs import getincrementaldecoder
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote as quote_url
from zipfile import ZipFile

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.sources.lake import listed_together

# Marks a quoted empty field while parsing, so it stays '' rather than NULL.
_EMPTY_MARK = "\u0001"
# Files are read in pieces of this size and leave the task in frames of this many rows.
PIECE_BYTES, FRAME_ROWS = 1 << 20, 10_000


def _complete_records(text: str, quote: str, escape: str | None) -> tuple[list[str], str]:
    """The records that end in ``text`` with a newline outside quotes, and the rest."""
    outside = re.compile(f"{re.escape(quote)}|\n")
    inside = re.compile((f"{re.escape(escape)}.|" if escape and escape != quote else "") + re.escape(quote), re.DOTALL)
    records, start, mark = [], 0, outside.search(text)
    while mark:
        if mark[0] == "\n":
            records.append(text[start:mark.start()].removesuffix("\r"))
            start = mark.end()
        else:  # a quoted part: go on behind its closing quote
            mark = inside.search(text, mark.end())
            while mark and mark[0] != quote:
                mark = inside.search(text, mark.end())
            if not mark:
                break
        mark = outside.search(text, mark.end())
    return records, text[start:]


def stream_records(pieces: Iterable[str], quote: str = '"', escape: str | None = "\\") -> Iterator[str]:
    """The records of delimited text that arrives in pieces, cut anywhere.

    Newlines inside quoted fields are kept.  Blank lines are records; the text after
    the last newline is one if it is not empty.
    """
    rest: list[str] = []
    for piece in pieces:
        rest.append(piece)
        if "\n" in piece:
            records, left = _complete_records("".join(rest), quote, escape)
            yield from records
            rest = [left]
    last = "".join(rest)
    if last:
        yield last.removesuffix("\r")


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The store of the file at ``path``, as Spark names it, and its name there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(quote_url(path, safe=":/@"))


@contextmanager
def opened(path: str) -> Iterator[BinaryIO]:
    """A seekable stream of the file at ``path``, as Spark names it."""
    store, name = located(path)
    with store.open_input_file(name) as stream:
        yield stream


def _texts(stream: BinaryIO, encoding: str) -> Iterator[str]:
    """The decoded text of a stream, in pieces."""
    decoder = getincrementaldecoder(encoding)()
    while piece := stream.read(PIECE_BYTES):
        yield decoder.decode(piece)
    yield decoder.decode(b"", final=True)


def in_frames(rows: Iterable[tuple], columns: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Rows as frames of bounded length."""
    rows = iter(rows)
    while some := list(islice(rows, FRAME_ROWS)):
        yield pd.DataFrame(some, columns=list(columns))


def listed(spark: SparkSession, path: str, path_glob: str | None) -> DataFrame:
    """The paths of the files under ``path``; none is read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    with listed_together(spark):
        return reader.load(path).select("path")


def _csv_options(sep: str, quote: str, escape: str | None, extra: dict | None = None) -> dict:
    opts = {"sep": sep, "quote": quote, "emptyValue": _EMPTY_MARK,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if escape:
        opts["escape"] = escape
    opts.update(extra or {})
    return opts


def parse_records(records: DataFrame, record_col: str, schema: T.StructType, sep: str = ",",
                  quote: str = '"', escape: str | None = "\\",
                  extra_options: dict | None = None) -> list[Column]:
    """Columns of ``schema`` parsed from one CSV record per row with ``from_csv``."""
    parsed = F.from_csv(F.col(record_col), schema.simpleString(),
                        _csv_options(sep, quote, escape, extra_options))
    cols = []
    for f in schema.fields:
        c = parsed[f.name]
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return cols


def _records_of_files(encoding: str, skip_rows: int, header: bool, quote: str,
                      escape: str | None):
    def records(path: str) -> Iterator[tuple]:
        with opened(path) as stream:
            found = stream_records(_texts(stream, encoding), quote, escape)
            yield from ((path, record) for record in islice(found, skip_rows + header, None))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path in pdf["path"]:
                yield from in_frames(records(path), ["path", "record"])
    return run


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",",
                   quote: str = '"', escape: str | None = "\\", encoding: str = "utf-8",
                   skip_rows: int = 0, header: bool = True,
                   path_glob: str | None = None) -> DataFrame:
    """Text columns from delimited files, skipping ``skip_rows`` banner lines per file.

    Adds ``file_path``.  Unquoted empty fields are NULL; quoted empty fields
    are ``''``.
    """
    records = listed(spark, path, path_glob).mapInPandas(
        _records_of_files(encoding, skip_rows, header, quote, escape), "path string, record string")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return records.select(*parse_records(records, "record", schema, sep, quote, escape),
                          F.col("path").alias("file_path"))


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per element of files that each hold one JSON array of records."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: T.StructType) -> DataFrame:
    """One row per ``row_tag`` element; nested elements become structs."""
    return (spark.read.format("xml").option("rowTag", row_tag)
            .option("ignoreSurroundingSpaces", False).schema(schema).load(path))


# --- zip archives --------------------------------------------------------------

def _zip_members(pattern: str, encoding: str, header: bool, quote: str, escape: str | None):
    regex = re.compile(pattern)

    def records(path: str) -> Iterator[tuple]:
        with opened(path) as stream, ZipFile(stream) as archive:
            for name in archive.namelist():
                if regex.fullmatch(name.rsplit("/", 1)[-1]):
                    with archive.open(name) as member:
                        found = stream_records(_texts(member, encoding), quote, escape)
                        yield from ((path, name, record) for record in islice(found, int(header), None))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path in pdf["path"]:
                yield from in_frames(records(path), ["archive", "member", "record"])
    return run


def read_zip_members(spark: SparkSession, path: str, pattern: str, schema: T.StructType,
                     sep: str = ",", quote: str = '"', escape: str | None = "\\",
                     encoding: str = "utf-8", header: bool = True,
                     options: dict | None = None, with_archive: bool = False) -> DataFrame:
    """Typed rows from the archive members whose names fully match ``pattern``.

    ``with_archive`` adds ``file_path``, the archive each row came from.
    """
    records = listed(spark, path, "*.zip").mapInPandas(
        _zip_members(pattern, encoding, header, quote, escape), "archive string, member string, record string")
    extra = [F.col("archive").alias("file_path")] if with_archive else []
    return records.select(*parse_records(records, "record", schema, sep, quote, escape, options),
                          *extra)


# --- xlsx workbooks --------------------------------------------------------------

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"


def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _sheet_part(archive: ZipFile, sheet: str) -> str | None:
    """The archive member that holds the worksheet of this name."""
    ids = {s.get("name"): s.get(f"{_REL_NS}id") for s in ET.fromstring(archive.read("xl/workbook.xml")).iter(f"{_NS}sheet")}
    if sheet not in ids:
        return None
    targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))}
    target = targets[ids[sheet]].lstrip("/")
    return target if target.startswith("xl/") else posixpath.join("xl", target)


def _elements(archive: ZipFile, name: str, tag: str) -> Iterator[ET.Element]:
    """Elements of one kind as they are read; each is emptied afterwards."""
    with archive.open(name) as stream:
        events = ET.iterparse(stream, ("start", "end"))
        _, root = next(events)
        for event, element in events:
            if event == "end" and element.tag == f"{_NS}{tag}":
                yield element
                element.clear()
                parent = root if tag == "si" else root.find(f"{_NS}sheetData")
                if parent is not None:
                    parent.clear()


def xlsx_sheet_rows(stream: BinaryIO, sheet: str) -> Iterator[list[str | None]]:
    """Cell texts of one worksheet, row by row (missing cells are None).

    Rows are read one at a time; only the workbook's shared texts are held.
    """
    with ZipFile(stream) as archive:
        part = _sheet_part(archive, sheet)
        if part is None:
            return
        shared = ["".join(t.text or "" for t in item.iter(f"{_NS}t"))
                  for item in _elements(archive, "xl/sharedStrings.xml", "si")] \
            if "xl/sharedStrings.xml" in archive.namelist() else []
        for row in _elements(archive, part, "row"):
            cells: dict[int, str | None] = {}
            for c in row.iter(f"{_NS}c"):
                kind, v = c.get("t"), c.find(f"{_NS}v")
                text = None if v is None else v.text
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{_NS}t"))
                elif v is not None and kind in ("s", "b"):
                    text = shared[int(v.text)] if kind == "s" else "true" if v.text == "1" else "false"
                cells[_col_index(c.get("r"))] = text
            yield [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]


def _workbook_rows(sheet: str, skip_rows: int, columns: Sequence[str]):
    def records(path: str) -> Iterator[tuple]:
        with opened(path) as stream:
            rows = islice(xlsx_sheet_rows(stream, sheet), skip_rows, None)
            head = [h.strip() if isinstance(h, str) else h for h in next(rows, [])]
            at = [head.index(c) if c in head else None for c in columns]
            for row in rows:
                yield *(row[i] or None if i is not None and i < len(row) else None for i in at), path

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path in pdf["path"]:
                yield from in_frames(records(path), [*columns, "file_path"])
    return run


def read_excel(spark: SparkSession, path: str, sheet: str, skip_rows: int,
               schema: T.StructType, with_file: bool = False) -> DataFrame:
    """Rows of ``sheet`` across many ``.xlsx`` workbooks, chosen columns typed.

    ``skip_rows`` banner rows precede the header row; columns are found by
    header name, so extra columns are ignored.  Numbers stored in cells are
    cast by Spark (decimals round to the declared scale); empty cells are NULL.
    """
    names = schema.fieldNames()
    text_schema = ", ".join(f"`{c}` string" for c in names) + ", file_path string"
    rows = listed(spark, path, "*.xlsx").mapInPandas(_workbook_rows(sheet, skip_rows, names), text_schema)
    typed = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            c = c.try_cast("decimal(38,10)").try_cast(f.dataType)
        elif not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        typed.append(c.alias(f.name))
    if with_file:
        typed.append(F.col("file_path"))
    return rows.select(*typed)
