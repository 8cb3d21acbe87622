"""Folders of mixed uploads, loaded in one job whatever their files hold.

Each file is parsed by one task, with the parser that its content asks for: workbooks
and Parquet files are known by their first bytes, JSON by its first letter (an array, or
an object per line), and other text is delimited by the mark that its header has most. Any of
them may be gzip-compressed. A file that no parser can read is listed with the reason, and
stops nothing.
"""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.session import stable
from cellsmith.sources.files import file_extension
from cellsmith.sources.workbooks import _relative, sheet_names, sheet_rows

#: Rows handed on at a time.
BATCH_ROWS = 5_000
DELIMITERS = ("\t", ",", ";", "|")
Rows = Iterator[tuple[str | None, dict[str, str | None]]]


class Unreadable(ValueError):
    """A file that isn't what it seems to be."""


def _as_text(value) -> str | None:
    """A parsed value as the text of a cell."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bytes):
        return value.decode("utf-8", "replace")
    return json.dumps(value, ensure_ascii=False, default=str)


def _table_rows(batches) -> Rows:
    for batch in batches:
        for row in batch.to_pylist():
            yield None, {name: _as_text(value) for name, value in row.items()}


def _delimited(content: bytes) -> Rows:
    header = content[:content.find(b"\n") if b"\n" in content else len(content)].decode("utf-8-sig")
    delimiter = max(DELIMITERS, key=header.count)
    names = pyarrow.csv.read_csv(io.BytesIO(header.encode() + b"\n"), parse_options=pyarrow.csv.ParseOptions(delimiter=delimiter)).column_names
    reader = pyarrow.csv.open_csv(
        io.BytesIO(content), parse_options=pyarrow.csv.ParseOptions(delimiter=delimiter, newlines_in_values=True),
        # An empty cell is null, a quoted empty one is ''.
        convert_options=pyarrow.csv.ConvertOptions(column_types={name: pa.string() for name in names}, null_values=[""],
                                                   strings_can_be_null=True, quoted_strings_can_be_null=False))
    return _table_rows(reader)


def _json(content: bytes) -> Rows:
    text = content.decode("utf-8-sig")
    records = json.loads(text) if text.lstrip().startswith("[") else map(json.loads, filter(str.strip, text.split("\n")))
    for record in records:
        if not isinstance(record, dict):
            raise Unreadable("a JSON record is no object")
        yield None, {name: _as_text(value) for name, value in record.items()}


def _workbook(content: bytes) -> Rows:
    sheets = sheet_names(content)
    if not sheets:
        raise Unreadable("no workbook")
    for sheet in sheets:
        rows = sheet_rows(content, sheet)
        header = next(rows, [])
        for row in rows:
            yield sheet, {name: value for name, value in zip(header, row + [None] * len(header), strict=False) if name is not None}


def parse_upload(name: str, content: bytes) -> Rows:
    """The rows of one file as (sheet, cells by column), every cell as text.

    Raises ``Unreadable`` or the parser's error. An empty file has no rows."""
    if content[:2] == b"\x1f\x8b":
        content, name = gzip.decompress(content), name[:-3] if name.lower().endswith(".gz") else name
    kind = file_extension(name)
    if content[:4] == b"PK\x03\x04":
        return _workbook(content)
    if content[:4] == b"PAR1":
        return _table_rows(pyarrow.parquet.ParquetFile(io.BytesIO(content)).iter_batches())
    if kind in ("xlsx", "parquet") or b"\0" in content[:4096]:
        raise Unreadable(f"the content is no {kind or 'text'}")
    start = content[:4096].lstrip(b"\xef\xbb\xbf \t\r\n")[:1]
    if kind == "json" or kind not in ("csv", "tsv", "txt") and start in (b"[", b"{"):
        return _json(content)
    return _delimited(content) if start else iter(())


def _parsed(files: DataFrame, base: str, names: list[str]) -> DataFrame:
    """All cells as text, with a row per unreadable file that has a reason instead of cells."""
    kinds = [("source_file", pa.string()), ("source_sheet", pa.string()), ("reason", pa.string()),
             ("cells", pa.list_(pa.string()))]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows, strict=True), kinds, strict=True)],
                                              [name for name, _ in kinds])

        for batch in batches:
            for at in range(len(batch)):
                name = _relative(batch.column(0)[at].as_py(), base)
                rows = []
                try:
                    for sheet, cells in parse_upload(name, batch.column(1)[at].as_py()):
                        rows.append((name, sheet, None, [cells.get(column) for column in names]))
                        if len(rows) >= BATCH_ROWS:
                            yield batch_of(rows)
                            rows = []
                # What damaged files of any kind can raise in the parsers: none may end the job.
                except (ValueError, KeyError, IndexError, OSError, EOFError, SyntaxError, zlib.error, RuntimeError, pa.ArrowException) as error:
                    rows.append((name, None, f"{type(error).__name__}: {error}"[:500], None))
                if rows:
                    yield batch_of(rows)

    return files.mapInArrow(parse, "source_file string, source_sheet string, reason string, cells array<string>")


def load_upload_folder(spark: SparkSession, path: str, schema: T.StructType | str) -> tuple[DataFrame, DataFrame]:
    """The rows of all files under ``path``, and the files that couldn't be read.

    Rows have source_file, source_sheet (null outside workbooks) and the columns of ``schema``, found by
    name; a column that a file lacks is null, and so is a value that doesn't convert to its column's
    type. Rejected files have source_file and reason; none of their rows are loaded, not even those
    before the damage. Files are read once: both results come from one stored pass.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    # One file a batch, so that a task holds the content of one file at a time.
    spark_limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(spark_limit)
    spark.conf.set(spark_limit, "1")
    try:
        parsed = stable(_parsed(files.select("path", "content"), path, schema.names), "uploads")
        parsed.count()  # without a shared folder for stored rows, they are only computed now
    finally:
        spark.conf.set(spark_limit, before)
    rejected = parsed.where("reason IS NOT NULL").select("source_file", "reason")
    rows = parsed.where("reason IS NULL").join(rejected.select("source_file"), "source_file", "left_anti")
    columns = [F.col("cells")[at] for at in range(len(schema))]
    return rows.select("source_file", "source_sheet", *[
        (column if isinstance(field.dataType, T.StringType) else column.try_cast(field.dataType)).alias(field.name)
        for column, field in zip(columns, schema.fields, strict=True)]), rejected
