"""Raw trip exports: every column as text, plus the export file's name.

Exports are monthly files named ``yellow_YYYY-MM.csv``.  A job selects the
files of a month range by their exact names; rows whose file name is anything
else are never selected.  Selection is an ``isin`` filter on ``source_file``,
which Spark pushes into the scan, so unselected row groups (or files, for CSV
input) are skipped rather than filtered after reading.
"""

from __future__ import annotations

import csv
from contextlib import closing
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.sources.tables import text_lines

FILE_PREFIX = "yellow_"
FILE_SUFFIX = ".csv"


def month_range(first: str, last: str) -> list[str]:
    """Months ``YYYY-MM`` from ``first`` to ``last`` inclusive."""
    y, m = (int(p) for p in first.split("-"))
    ly, lm = (int(p) for p in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def file_name(month: str) -> str:
    """Export file name of a month."""
    return f"{FILE_PREFIX}{month}{FILE_SUFFIX}"


def month_file_names(first: str, last: str) -> list[str]:
    """Export file names of the months ``first``..``last``."""
    return [file_name(m) for m in month_range(first, last)]


def layout_file_names(layout: str) -> list[str]:
    """Export files a layout's load reads."""
    first, last = schemas.LAYOUT_MONTHS[layout]
    return month_file_names(first, last)


def file_month(source_file: Column | str = "source_file") -> Column:
    """``YYYY-MM`` of an export file named ``yellow_YYYY-MM.csv``, else null."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    m = F.regexp_extract(c, r"^yellow_([0-9]{4}-[0-9]{2})\.csv$", 1)
    return F.when(m != "", m)


def layout_for_month(month: str) -> str:
    """The layout whose exports cover ``month``."""
    for layout, (first, last) in schemas.LAYOUT_MONTHS.items():
        if first <= month <= last:
            return layout
    raise ValueError(f"no trip layout covers month {month}")


def select_months(raw: DataFrame, first: str, last: str) -> DataFrame:
    """Rows of the export files for months ``first``..``last``."""
    return raw.where(F.col("source_file").isin(month_file_names(first, last)))


def select_layout_files(raw: DataFrame, layout: str) -> DataFrame:
    """Rows of the files a layout's load reads."""
    return raw.where(F.col("source_file").isin(layout_file_names(layout)))


def raw_columns(layout: str) -> list[str]:
    """A layout's raw column names in stored order."""
    return {
        "A": schemas.LEGACY_COLUMNS,
        "B": schemas.POSITIONAL_COLUMNS,
        "C": schemas.ZONED_COLUMNS,
    }[layout]


def _file_paths(spark: SparkSession, paths: str | list[str], **options) -> list[str]:
    """The files behind ``paths``; their contents are not read.  Exports are monthly, so these are few."""
    return sorted(r["path"] for r in spark.read.format("binaryFile").options(**options).load(paths).select("path").collect())


#: Cells with commas, quotes or line breaks are quoted and inner quotes doubled; a backslash is an ordinary character.
CSV_CELLS = {"header": True, "quote": '"', "escape": '"', "multiLine": True}

#: Some programs write it before a file's first line.
BYTE_ORDER_MARK = "\ufeff"


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in a CSV file's first record, in lower case.

    The record is read here, as a Spark job per file would take much longer than reading these few bytes.
    """
    with closing(text_lines(spark, path)) as lines:
        records = csv.reader(f"{line.removeprefix(BYTE_ORDER_MARK)}\n" for line in lines)
        names = next(filter(None, records), [])
    return tuple(name.strip().lower() for name in names)


def _text_csv(spark: SparkSession, paths: str | list[str], columns: list[str]) -> DataFrame:
    """CSV files below their header line, columns named by position; an empty cell is null."""
    rows = spark.read.schema(schemas.text_schema(columns)).options(**CSV_CELLS, enforceSchema=True).csv(paths)
    return rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns], F.col("_metadata.file_name").alias("source_file"))


def read_raw_csv(spark: SparkSession, paths: str | list[str], layout: str) -> DataFrame:
    """Read header CSV exports of one layout with every column as text.

    Layout B binds by position, since its header names vary, and must have exactly its number of columns.  The other
    layouts bind by header name, whatever its case and the order of the columns; files with equal headers share a scan.
    A file that lacks a column is an error, further columns are ignored.  The export's file name becomes
    ``source_file``.  As cells may hold line breaks, a file is read by one task.
    """
    return _read_files(spark, _file_paths(spark, paths), layout)


def _read_files(spark: SparkSession, paths: list[str], layout: str) -> DataFrame:
    names = raw_columns(layout)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        header = _header(spark, path)
        if layout == "B" and len(header) != len(names):
            raise ValueError(f"{path} has {len(header)} columns instead of {len(names)}")
        by_header.setdefault(tuple(n.lower() for n in names) if layout == "B" else header, []).append(path)
    scans = []
    for header, files in by_header.items():
        missing = [n for n in names if n.lower() not in header]
        if missing:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(missing)}")
        rows = _text_csv(spark, files, [f"column{i}" for i in range(len(header))])
        scans.append(rows.select(*[F.col(f"column{header.index(n.lower())}").alias(n) for n in names], "source_file"))
    return reduce(DataFrame.unionAll, scans)


def read_raw_csv_months(spark: SparkSession, folder: str, layout: str, first: str, last: str) -> DataFrame:
    """Read one layout's CSV exports for a month range from a folder; files of other months are not opened."""
    wanted = month_file_names(first, last)
    files = [p for p in _file_paths(spark, folder, pathGlobFilter=f"{FILE_PREFIX}*{FILE_SUFFIX}") if p.rsplit("/", 1)[-1] in wanted]
    if not files:
        return spark.createDataFrame([], schemas.text_schema([*raw_columns(layout), "source_file"]))
    return _read_files(spark, files, layout)
