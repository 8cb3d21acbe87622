"""File sources chosen by extension, and the matching text writers.

A path's lower-cased last extension picks the reader; anything outside the
supported set is rejected before Spark touches storage. Object-store URIs go
through the same readers. Text formats are read with explicit schemas where
the caller has one, so that no inference pass scans the data twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# File extensions a source may carry, compared lower-cased.
SUPPORTED_EXTENSIONS = ("csv", "tsv", "gz", "json", "parquet", "xlsx")

# Options that make quoted text survive a write and a read unchanged: doubled
# quotes inside quoted fields, no trimming, null as an empty unquoted field and
# '' as a quoted empty field, records spanning lines. On read, the null marker
# is a NUL character, which text cells never hold: the parser already returns
# null for an empty unquoted field, and a quoted "" then stays ''.
_TEXT_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}
_TEXT_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def file_extension(path: str) -> str:
    """Lower-cased last extension of a path ('' when there is none)."""
    base = posixpath.basename(path.rstrip("/"))
    if "." not in base:
        return ""
    return base.rsplit(".", 1)[1].lower()


def check_extension(path: str) -> str:
    ext = file_extension(path)
    if ext not in SUPPORTED_EXTENSIONS:
        raise ValueError(
            f"Unsupported file extension {ext!r} for {path!r}; "
            f"expected one of {', '.join(SUPPORTED_EXTENSIONS)}")
    return ext


def scan_file(spark: SparkSession, path: str, limit: int | None = None,
              schema: StructType | str | None = None, sheet: str | None = None,
              extension: str | None = None) -> DataFrame:
    """Read a file source, picking the reader from the path's extension.

    ``.gz`` files are read as tab-separated text (the codec comes from the
    suffix); ``.xlsx`` reads one sheet of every workbook under the path.
    ``limit`` keeps any ``limit`` rows; without it every stored row is read.
    ``extension`` overrides the dispatch for folders whose name has none.
    """
    ext = extension.lower() if extension else check_extension(path)
    if ext not in SUPPORTED_EXTENSIONS:
        raise ValueError(f"Unsupported file extension {ext!r}")
    if ext == "parquet":
        df = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    elif ext == "csv":
        df = read_delimited(spark, path, ",", schema)
    elif ext in ("tsv", "gz"):
        df = read_delimited(spark, path, "\t", schema)
    elif ext == "json":
        df = read_json(spark, path, schema)
    else:
        from cellsmith.sources.workbooks import read_workbooks
        df = read_workbooks(spark, path, sheet=sheet, schema=schema)
    return df.limit(limit) if limit is not None else df


def read_delimited(spark: SparkSession, path: str, sep: str,
                   schema: StructType | str | None = None, recursive: bool = False,
                   multi_line: bool = True) -> DataFrame:
    """Read delimited text with a header. Without a schema every column is
    text; with one, values are parsed to its types. ``recursive`` reads files
    in nested folders (without deriving columns from folder names).

    Cells may hold line breaks unless ``multi_line`` is false. Without them a large
    file is split over many tasks; with them one task reads each file."""
    reader = spark.read.options(**_TEXT_READ_OPTIONS).options(sep=sep, multiLine=multi_line)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",",
                    compression: str | None = None, mode: str = "errorifexists") -> None:
    """Write delimited text that :func:`read_delimited` reads back unchanged."""
    writer = df.write.mode(mode).options(**_TEXT_WRITE_OPTIONS).option("sep", sep)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_json(spark: SparkSession, path: str,
              schema: StructType | str | None = None, layout: str = "lines",
              timestamp_format: str | None = None) -> DataFrame:
    """Read JSON files in one of two layouts: ``lines`` (one object per line,
    split freely across tasks) or ``array`` (each file holds one top-level
    array of objects and is parsed whole by one task)."""
    if layout not in ("lines", "array"):
        raise ValueError(f"Unknown JSON layout {layout!r}")
    reader = spark.read.option("mode", "PERMISSIVE").option(
        "multiLine", "true" if layout == "array" else "false")
    if schema is not None:
        reader = reader.schema(schema)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.json(path)
