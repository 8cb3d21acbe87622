"""Rows as JSON records and as flat, spreadsheet-friendly values.

Both are schema-driven expressions built once on the driver: non-finite
numbers become null at any depth (inside arrays, structs and maps), times
carry their UTC offset, bytes are base64 without line breaks, and null
members are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.operators.conditions import qcol

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def finite_only(c: Column, dtype: T.DataType) -> Column:
    """The value with NaN and infinities replaced by null, recursively."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)
    if isinstance(dtype, T.ArrayType):
        if not _has_float(dtype.elementType):
            return c
        return F.transform(c, lambda x: finite_only(x, dtype.elementType))
    if isinstance(dtype, T.MapType):
        if not _has_float(dtype.valueType):
            return c
        return F.transform_values(c, lambda _, v: finite_only(v, dtype.valueType))
    if isinstance(dtype, T.StructType):
        if not _has_float(dtype):
            return c
        fields = [finite_only(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    return c


def _has_float(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_float(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _has_float(dtype.valueType)
    if isinstance(dtype, T.StructType):
        return any(_has_float(f.dataType) for f in dtype.fields)
    return False


def _binary_text(c: Column) -> Column:
    return F.regexp_replace(F.base64(c), r"[\r\n]", "")


def json_record(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row with a member per column."""
    names = columns or df.columns
    fields = []
    for name in names:
        dtype = df.schema[name].dataType
        c = qcol(name)
        value = _binary_text(c) if isinstance(dtype, T.BinaryType) else finite_only(c, dtype)
        fields.append(value.alias(name))
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def flat_value(c: Column, dtype: T.DataType) -> Column:
    """A value fit for a spreadsheet cell: nested values as JSON text (nulls
    kept, never the text 'None'), zoned times as UTC wall-clock times."""
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.when(c.isNotNull(), F.to_json(finite_only(c, dtype), JSON_OPTIONS))
    if isinstance(dtype, T.TimestampType):
        # Wall-clock in the session zone, moved to UTC wall-clock.
        return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
    if isinstance(dtype, T.BinaryType):
        return _binary_text(c)
    return c


def flatten(df: DataFrame) -> DataFrame:
    """Every column as a flat value (see :func:`flat_value`)."""
    return df.select(*[flat_value(qcol(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
