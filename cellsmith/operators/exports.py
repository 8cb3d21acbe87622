"""Exports of table views: CSV folders and one workbook per group.

The exported view is the whole filtered, sorted table (no row cap). CSV is
written by Spark's parallel writer. Workbooks are written one per group by
tasks that receive their group's rows already sorted and stream them into the
file a batch at a time, so no group is ever held in memory whole.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.functions.records import flat_value
from cellsmith.operators.conditions import qcol
from cellsmith.operators.views import with_positions
from cellsmith.sources.files import write_delimited
from cellsmith.sources.workbooks import WorkbookWriter

_TITLE_DROP = re.compile(r"[^\w\s-]")
MAX_TITLE = 100


def file_title(title: str | None) -> str:
    """A file name stem from a title: only letters, digits, '_', white space
    and '-' are kept, trimmed and cut to 100 characters; a random UUID when
    nothing is left."""
    cleaned = _TITLE_DROP.sub("", title or "").strip()[:MAX_TITLE]
    return cleaned or str(uuid.uuid4())


def iso_utc_text(c: Column) -> Column:
    """A time as ISO-8601 text with its UTC offset."""
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def export_csv(df: DataFrame, folder: str, title: str, order: list[Column]) -> str:
    """Write a sorted view as a CSV folder named from the title (header,
    quoted fields, null as an empty field, '' quoted). Times are written as
    ISO-8601 UTC text. Returns the folder path."""
    name = file_title(title) + ".csv"
    path = f"{folder.rstrip('/')}/{name}"
    cols = []
    for f in df.schema.fields:
        c = qcol(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(iso_utc_text(c).alias(f.name))
        else:
            cols.append(flat_value(c, f.dataType).cast("string").alias(f.name))
    write_delimited(df.orderBy(*order).select(*cols), path)
    return path


MANIFEST = pa.schema([("group_key", pa.string()), ("file_name", pa.string()), ("data_rows", pa.int64())])
#: A sheet holds 1,048,576 rows, one of them the header.
SHEET_ROWS = 1_048_575


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given as a path or a URI, and the folder's path in it."""
    scheme, colon, path = folder.partition(":")
    if colon and scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    if colon and scheme in ("s3a", "s3n"):
        return fs.FileSystem.from_uri(f"s3:{path}")
    return fs.FileSystem.from_uri(folder) if colon else (fs.LocalFileSystem(), folder)


def workbook_name(title: str, number: int = 0) -> str:
    """The file name of a titled workbook; ``number`` counts the further files of a long one.

    A title that had to be cleaned gets a digest of its full text, so that two titles never share a file."""
    stem = file_title(title)
    if stem != title:
        stem += "-" + hashlib.sha256(title.encode()).hexdigest()[:12]
    return f"{stem} ({number + 1}).xlsx" if number else f"{stem}.xlsx"


def export_workbooks(df: DataFrame, folder: str, group: str, order: list[str],
                     title: str = "{key}", sheet: str = "Sheet1", sheet_rows: int = SHEET_ROWS) -> DataFrame:
    """Write one workbook per value of ``group`` into ``folder`` and return a manifest (group_key,
    file_name, data_rows). A group of more than ``sheet_rows`` rows continues in further files, each
    written by its own task. ``folder`` is on any store that all executors reach. Times are written
    without zone, nested values as text.
    """
    placed = with_positions(df, [qcol(group).asc_nulls_first(), *[qcol(c).asc_nulls_first() for c in order]], "__row")
    starts = placed.groupBy(qcol(group).alias("__key")).agg(F.min("__row").alias("__first"))
    columns = []
    for field in df.schema.fields:
        flat = flat_value(qcol(field.name), field.dataType)
        as_text = isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))
        columns.append((flat.cast("string") if as_text else flat).alias(field.name))
    number = F.floor((F.col("__row") - F.col("__first")) / sheet_rows).cast("int")
    numbered = placed.join(starts, qcol(group).eqNullSafe(F.col("__key"))).withColumn("__file", number)
    arranged = numbered.repartition("__key", "__file").sortWithinPartitions("__key", "__file", "__row").select(
        F.col("__key").cast("string").alias("__key"), "__file", *columns)
    header = df.columns

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder.rstrip("/"))
        store.create_dir(base, recursive=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for (key, file_number), own in groupby(rows, key=lambda row: row[:2]):
            name, written = workbook_name(title.format(key=key), file_number), 0
            # The file gets its name once it is whole, so a lost task leaves no broken workbook under it.
            unfinished = f"{base}/_{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished) as out:
                writer = WorkbookWriter(out, [sheet])
                writer.start_sheet()
                writer.write_row(header)
                for row in own:
                    writer.write_row(row[2:])
                    written += 1
                writer.close()
            store.move(unfinished, f"{base}/{name}")
            yield pa.RecordBatch.from_pylist([{"group_key": key, "file_name": name, "data_rows": written}], MANIFEST)

    return arranged.mapInArrow(write, "group_key string, file_name string, data_rows long")
