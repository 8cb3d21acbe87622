"""Column profiling: logical content types and date-holding text columns.

Types come from *all* values of a column, computed as one aggregation with
``bool_and`` / ``bool_or`` flags per column (and per group when asked), then
unpivoted to one row per column. Only the one-row (or one-row-per-group)
profile leaves the executors.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.functions.parsing import layout_date_sql, looks_like_date, number_text_sql
from cellsmith.operators.conditions import qcol

NUMBER, DATE, STRING = "NUMBER", "DATE", "STRING"


def _type_expr(df: DataFrame, name: str, check_dates: bool = True) -> Column:
    """Aggregate expression giving one column's content type."""
    c = qcol(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return F.when(F.count(c) > 0, F.lit(NUMBER)).otherwise(F.lit(STRING))
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.when(F.count(c) > 0, F.lit(DATE)).otherwise(F.lit(STRING))
    if not isinstance(dtype, T.StringType):
        return F.lit(STRING)
    ref = "`" + name.replace("`", "``") + "`"
    is_value = f"({ref} IS NOT NULL AND {ref} <> '')"
    dates = (f"WHEN bool_and(CASE WHEN {is_value} THEN ({layout_date_sql(ref)}) IS NOT NULL END) "
             f"THEN '{DATE}' " if check_dates else "")
    return F.expr(
        f"CASE WHEN count_if({is_value}) = 0 THEN '{STRING}' "
        f"WHEN bool_and(CASE WHEN {is_value} THEN {number_text_sql(ref)} END) THEN '{NUMBER}' "
        f"{dates}ELSE '{STRING}' END")


def content_types(df: DataFrame, columns: Iterable[str] | None = None,
                  group_by: Iterable[str] = (), check_dates: bool = True) -> DataFrame:
    """One row per (group, column): NUMBER if every non-empty value is a
    number, else DATE if every one is a date in a known layout, else STRING
    (also when a column has no values)."""
    group_by = list(group_by)
    names = [c for c in (columns or df.columns) if c not in group_by]
    aggs = [_type_expr(df, n, check_dates).alias(f"__t{i}") for i, n in enumerate(names)]
    groups = [qcol(g) for g in group_by]
    wide = df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)
    stacked = F.stack(F.lit(len(names)), *[v for i, n in enumerate(names)
                                           for v in (F.lit(n), F.col(f"__t{i}"))])
    return wide.select(*groups, stacked.alias("column_name", "logical_type"))


def detect_date_columns(df: DataFrame, columns: Iterable[str] | None = None,
                        group_by: Iterable[str] = ()) -> DataFrame:
    """One row per (group, column): filter_type 'date' when some value of the
    text column begins like a date, else 'string'."""
    group_by = list(group_by)
    names = [c for c in (columns or df.columns) if c not in group_by]
    aggs = []
    for i, n in enumerate(names):
        c = qcol(n)
        if isinstance(df.schema[n].dataType, T.StringType):
            flag = F.coalesce(F.bool_or(looks_like_date(c)), F.lit(False))
        else:
            flag = F.lit(False)
        aggs.append(F.when(flag, F.lit("date")).otherwise(F.lit("string")).alias(f"__t{i}"))
    groups = [qcol(g) for g in group_by]
    wide = df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)
    stacked = F.stack(F.lit(len(names)), *[v for i, n in enumerate(names)
                                           for v in (F.lit(n), F.col(f"__t{i}"))])
    return wide.select(*groups, stacked.alias("column_name", "filter_type"))


def date_text_columns(df: DataFrame) -> list[str]:
    """Names of text columns holding dates (a one-row profile)."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text:
        return []
    rows = detect_date_columns(df, text).collect()
    return [r["column_name"] for r in rows if r["filter_type"] == "date"]


def _not_id(name: str) -> bool:
    return not name.lower().endswith("id")


def pick_measure(df: DataFrame, exclude: Iterable[str] = ()) -> str | None:
    """The automatic y field: the first NUMBER column (table order) whose
    name does not end in 'id', else such a STRING, then DATE column; failing
    all, the first column of the preferred type regardless of name.

    Number checks run first as one aggregation; dates are only profiled when
    no number column qualifies."""
    names = [c for c in df.columns if c not in set(exclude)]
    types = {r["column_name"]: r["logical_type"]
             for r in content_types(df, names, check_dates=False).collect()}
    for n in names:
        if types[n] == NUMBER and _not_id(n):
            return n
    types = {r["column_name"]: r["logical_type"] for r in content_types(df, names).collect()}
    for wanted in (STRING, DATE):
        for n in names:
            if types[n] == wanted and _not_id(n):
                return n
    for wanted in (NUMBER, STRING, DATE):
        for n in names:
            if types[n] == wanted:
                return n
    return None
