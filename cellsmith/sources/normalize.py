"""Normalising the column types of a source result.

One schema-driven ``select``: structured values (structs, arrays, maps) and
all-null columns become text (JSON with nulls kept), integers widen to 64
bit, and decimals become doubles. Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.functions.records import JSON_OPTIONS
from cellsmith.operators.conditions import qcol


def normalized(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.NullType):
        return F.lit(None).cast("string")
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.when(c.isNotNull(), F.to_json(c, JSON_OPTIONS))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("bigint")
    if isinstance(dtype, T.DecimalType):
        return c.cast("double")
    return c


def normalize_types(df: DataFrame) -> DataFrame:
    return df.select(*[normalized(qcol(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
