"""Chart selections (brushes and point picks) applied before aggregation.

A brush keeps or removes an inclusive range on the chart's category axis:
numbers compare numerically, times by whole UTC days, text by code points.
Rows whose axis value is null are dropped either way. A point pick keeps or
removes the row at a 0-based position of an explicit total order; it is a
top-k probe read back as a scalar subquery, so no join or global window runs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.functions.parsing import parse_bound_instant, parse_number_literal
from cellsmith.operators.conditions import qcol

KEEP, REMOVE = "keep", "remove"


def _apply(df: DataFrame, c: Column, inside: Column, action: str) -> DataFrame:
    rows = df.where(c.isNotNull())
    return rows.where(inside) if action == KEEP else rows.where(~inside)


def brush_number(df: DataFrame, column: str, values, action: str = KEEP) -> DataFrame:
    """Inclusive numeric range; more than two values collapse to min and max."""
    numbers = [v for v in (parse_number_literal(x) for x in values) if v is not None]
    if not numbers:
        return df
    lo, hi = min(numbers), max(numbers)
    c = qcol(column)
    integral = isinstance(df.schema[column].dataType,
                          (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if integral and lo == int(lo) and hi == int(hi):
        inside = c.between(F.lit(int(lo)), F.lit(int(hi)))
    else:
        inside = c.cast("double").between(F.lit(lo), F.lit(hi))
    return _apply(df, c, inside, action)


def brush_date(df: DataFrame, column: str, lower, upper, action: str = KEEP) -> DataFrame:
    """Inclusive whole-day range in UTC; bounds are date text or epoch
    milliseconds (numbers above 10^12)."""
    lo, hi = parse_bound_instant(lower), parse_bound_instant(upper)
    if lo is None or hi is None:
        return df
    if lo > hi:
        lo, hi = hi, lo
    start = lo.replace(hour=0, minute=0, second=0, microsecond=0)
    end = hi.replace(hour=0, minute=0, second=0, microsecond=0) + timedelta(days=1)
    c = qcol(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        inside = (c >= F.lit(start.date())) & (c < F.lit(end.date()))
    elif isinstance(dtype, T.TimestampNTZType):
        inside = (c >= F.lit(start.replace(tzinfo=None))) & (c < F.lit(end.replace(tzinfo=None)))
    else:
        inside = (c >= F.lit(start)) & (c < F.lit(end))
    return _apply(df, c, inside, action)


def brush_string(df: DataFrame, column: str, lower: str, upper: str,
                 action: str = KEEP) -> DataFrame:
    """Inclusive lexicographic range by Unicode code points."""
    c = qcol(column)
    inside = (c >= F.lit(lower)) & (c <= F.lit(upper))  # text is ordered by its UTF-8 bytes, as code points are
    return _apply(df, c, inside, action)


def brush(df: DataFrame, column: str, values, action: str = KEEP) -> DataFrame:
    """A brush on any axis, by the axis column's type."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.NumericType):
        return brush_number(df, column, values, action)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return brush_date(df, column, min(values), max(values), action) if len(values) > 2 \
            else brush_date(df, column, values[0], values[-1], action)
    ordered = sorted((str(v) for v in values), key=lambda s: s.encode("utf-8"))
    return brush_string(df, column, ordered[0], ordered[-1], action)


def select_point(df: DataFrame, order: list[Column], key: str, position: int,
                 action: str = KEEP) -> DataFrame:
    """Keep or remove the row at a 0-based position of ``order``; ``key``
    must identify rows. A position at or past the end changes nothing."""
    if position < 0:
        return df
    probe = df.orderBy(*order).offset(position).limit(1) if position else \
        df.orderBy(*order).limit(1)
    picked = probe.select(qcol(key)).scalar()
    c = qcol(key)
    if action == KEEP:
        return df.where(picked.isNull() | (c == picked))
    return df.where(picked.isNull() | (c != picked))


def apply_selections(df: DataFrame, chart_type: str, x: str | None, y: str | None,
                     selections: list[dict]) -> DataFrame:
    """Apply saved selections in order to the category axis: x for 'main'
    charts, y for 'swapped_main'. Each is ``{values, action}`` (a brush) or
    ``{row_index, action, order, key}`` (a point pick)."""
    axis = y if chart_type == "swapped_main" else x
    for sel in selections:
        action = sel.get("action", KEEP)
        if "row_index" in sel:
            order = [qcol(c).asc_nulls_first() for c in sel.get("order", [sel["key"]])]
            df = select_point(df, order, sel["key"], int(sel["row_index"]), action)
        elif axis is not None and axis in df.columns:
            df = brush(df, axis, list(sel.get("values", [])), action)
    return df
