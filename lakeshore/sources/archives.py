"""CSV members of zip archives, as text lines, read in parallel per archive.

Archives arrive as rows of Spark's ``binaryFile`` source (``path``,
``modificationTime``, ``length``, ``content``).  A zip does not split, so
each archive is unpacked by one Python task (``mapInArrow``), member by
member, streaming lines or records out in bounded Arrow batches; binding
cells to the header by name, typing and filtering are native Spark.
"""

from __future__ import annotations

import csv
import io
import itertools
import re
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.shipping import ship_by_value

ship_by_value(__name__)

LINE_SCHEMA = "path string, member string, line_number bigint, line string, header string"
_ARROW_SCHEMA = pa.schema([("path", pa.string()), ("member", pa.string()), ("line_number", pa.int64()),
                           ("line", pa.string()), ("header", pa.string())])
_ROWS_SCHEMA = pa.schema([("path", pa.string()), ("member", pa.string()), ("names", pa.list_(pa.string())),
                          ("cells", pa.list_(pa.string()))])
BATCH_LINES = 8192


def read_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Zip archives matching a path glob, one row per archive."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(pattern)


def _strip_ending(line: str) -> str:
    if line.endswith("\r\n"):
        return line[:-2]
    if line.endswith("\n") or line.endswith("\r"):
        return line[:-1]
    return line


def _member_lines(path: str, content: bytes, wanted: re.Pattern | None) -> Iterator[pa.RecordBatch]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for info in archive.infolist():
            name = info.filename
            base = name.rsplit("/", 1)[-1]
            if info.is_dir() or (wanted is not None and not wanted.fullmatch(base)):
                continue
            with archive.open(info) as raw:
                # utf-8-sig drops a byte-order mark before the header, if any.
                text = io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="")
                header = None
                lines: list[str] = []
                numbers: list[int] = []
                n = 0
                for line in text:
                    if header is None:
                        header = _strip_ending(line)
                        continue
                    n += 1
                    lines.append(_strip_ending(line))
                    numbers.append(n)
                    if len(lines) >= BATCH_LINES:
                        yield _batch(path, name, numbers, lines, header)
                        lines, numbers = [], []
                if lines:
                    yield _batch(path, name, numbers, lines, header)


def _batch(path, member, numbers, lines, header) -> pa.RecordBatch:
    size = len(lines)
    return pa.RecordBatch.from_arrays(
        [pa.array([path] * size, pa.string()), pa.array([member] * size, pa.string()),
         pa.array(numbers, pa.int64()), pa.array(lines, pa.string()), pa.array([header] * size, pa.string())],
        schema=_ARROW_SCHEMA)


def _extractor(member_pattern: str | None):
    wanted = re.compile(member_pattern) if member_pattern else None

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                yield from _member_lines(path, contents[i].as_py(), wanted)
    return extract


def member_pattern(names: list[str] | None) -> str | None:
    """A full-match pattern for a list of member names (None selects every member)."""
    if names is None:
        return None
    return "|".join(re.escape(n) for n in names) or "(?!)"


def archive_lines(archives: DataFrame, members: list[str] | None = None,
                  pattern: str | None = None) -> DataFrame:
    """One row per data line of each selected member of each archive:
    ``path``, ``member``, ``line_number`` (1 for the first line after the
    header), ``line`` (without its ending) and the member's ``header`` line.

    Select members by exact names (``members``) or by a regular expression
    on the file name (``pattern``).  An archive without a selected member
    contributes nothing.
    """
    pat = pattern if pattern is not None else member_pattern(members)
    return archives.select("path", "content").mapInArrow(_extractor(pat), LINE_SCHEMA)


def _member_rows(path: str, content: bytes, wanted: re.Pattern, landed: frozenset, sep: str,
                 name_empty: bool) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for info in archive.infolist():
            if info.is_dir() or info.filename in landed or not wanted.fullmatch(info.filename.rsplit("/", 1)[-1]):
                continue
            with archive.open(info) as raw:
                rows = csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline=""), delimiter=sep)
                names = next(rows, [])
                # Where a header names a column twice, the first one counts.
                names = ["" if name in names[:i] else name for i, name in enumerate(names)]
                cells = list(itertools.islice(rows, BATCH_LINES)) or [None] * name_empty
                while cells:
                    yield pa.RecordBatch.from_pydict({"path": [path] * len(cells), "member": [info.filename] * len(cells),
                                                      "names": [names] * len(cells), "cells": cells}, schema=_ROWS_SCHEMA)
                    cells = list(itertools.islice(rows, BATCH_LINES))


def archive_rows(archives: DataFrame, pattern: str = ".*", sep: str = ";", name_empty: bool = False) -> DataFrame:
    """One row per record of each selected member: ``path``, ``member``, the
    header's ``names`` and the record's ``cells``.

    Quoted cells may hold separators, doubled quotes and line breaks.
    ``pattern`` selects members by file name; members that an archive lists
    in a ``landed`` column, if there is one, are not decompressed.  With
    ``name_empty``, a member without records gives one row whose cells are null.
    """
    wanted = re.compile(pattern)
    if "landed" not in archives.columns:
        archives = archives.withColumn("landed", F.lit(None).cast("array<string>"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, landed in zip(*(batch.column(c) for c in ("path", "content", "landed"))):
                yield from _member_rows(path.as_py(), content.as_py(), wanted, frozenset(landed.as_py() or ()), sep, name_empty)

    return archives.select("path", "content", "landed").mapInArrow(
        extract, "path string, member string, names array<string>, cells array<string>")


def _named_cells() -> Column:
    """(name, cell) pairs of a record for every non-empty name in its header, by position."""
    pairs = F.transform("names", lambda name, i: F.struct(name.alias("k"), F.get("cells", i).alias("v")))
    return F.filter(pairs, lambda pair: pair["k"] != F.lit(""))


def row_complete() -> Column:
    """True when every column named in the record's header has a non-empty cell."""
    return F.forall(_named_cells(), lambda pair: F.coalesce(pair["v"], F.lit("")) != F.lit(""))


def bind_by_header(rows: DataFrame, text_columns: list[str], number_columns: list[str]) -> DataFrame:
    """Bind each record's cells to columns by the names in its member's own header.

    Adds ``complete`` (every column the header names has a non-empty cell),
    the text columns as strings (empty cell -> null) and the number columns
    as doubles; columns a member lacks are null.
    """
    def cell(name: str) -> Column:
        return F.nullif(F.try_element_at(F.col("_cells"), F.lit(name)), F.lit(""))

    staged = rows.withColumn("_cells", F.map_from_entries(_named_cells())).withColumn("complete", row_complete())
    typed = ([cell(c).alias(c) for c in text_columns]
             + [cell(c).try_cast("double").alias(c) for c in number_columns])
    return staged.select(*(c for c in rows.columns if c not in ("names", "cells")), "complete", *typed)
