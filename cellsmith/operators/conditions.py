"""Table-view filter conditions compiled to Spark predicates.

A condition is ``{column, operator, value, conjunction}``. Conditions fold
left to right with no precedence: a condition's conjunction links it to the
*next* valid condition, so ``a OR b AND c`` means ``(a OR b) AND c``. A
condition naming an unknown column, using an operator that does not fit the
column's kind, or carrying a value that does not parse is skipped together
with its conjunction; it never raises. The whole chain becomes one predicate
that Catalyst pushes into the scan where it can.

Column kinds come from the schema: numbers, dates (date and timestamp
columns, plus text columns the caller names as holding dates), booleans and
text.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import Any, Iterable

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.functions.parsing import (is_true_word, layout_date,
                                         parse_number_literal, parse_spec_date)

NUMBER, DATE, BOOLEAN, STRING, OTHER = "number", "date", "boolean", "string", "other"

ANY_OPERATORS = ("null", "notNull", "empty", "notEmpty")
OPERATORS_BY_KIND = {
    NUMBER: ("eq", "gt", "lt", "gte", "lte"),
    STRING: ("eq", "startsWith", "endsWith", "contains"),
    DATE: ("before", "after", "eq"),
    BOOLEAN: ("true", "false", "eq"),
}
UNIQUE = "unique"
DEFAULT_STYLE_COLOR = "#FFFFFF"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def qcol(name: str) -> Column:
    """A column by its exact name, which may hold dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


@dataclass
class Condition:
    column: str | None
    operator: str
    value: Any = None
    conjunction: str = "and"

    @classmethod
    def from_spec(cls, spec: dict, default_column: str | None = None) -> "Condition":
        return cls(column=spec.get("column", default_column),
                   operator=str(spec.get("operator", "")),
                   value=spec.get("value"),
                   conjunction=str(spec.get("conjunction") or "and").strip().lower())


@dataclass
class StyleRule:
    rule_id: str
    conditions: list[Condition]
    color: str = DEFAULT_STYLE_COLOR

    @classmethod
    def from_spec(cls, spec: dict) -> "StyleRule":
        default_column = spec.get("column")
        conditions = [Condition.from_spec(c, default_column) for c in spec.get("conditions") or []]
        return cls(rule_id=str(spec.get("rule_id", spec.get("id"))),
                   conditions=conditions,
                   color=spec.get("color") or DEFAULT_STYLE_COLOR)


def parse_conditions(spec: str | Iterable[dict | Condition] | None) -> list[Condition]:
    """Conditions from a JSON text, a list of dicts, or Condition objects."""
    if spec is None:
        return []
    if isinstance(spec, str):
        spec = json.loads(spec)
    return [c if isinstance(c, Condition) else Condition.from_spec(c) for c in spec]


def column_kinds(df: DataFrame, date_columns: Iterable[str] = ()) -> dict[str, str]:
    """Filter kind of every column: number, date, boolean, string or other."""
    dated = set(date_columns)
    kinds = {}
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, T.NumericType):
            kinds[f.name] = NUMBER
        elif isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            kinds[f.name] = DATE
        elif isinstance(t, T.BooleanType):
            kinds[f.name] = BOOLEAN
        elif isinstance(t, T.StringType):
            kinds[f.name] = DATE if f.name in dated else STRING
        else:
            kinds[f.name] = OTHER
    return kinds


def regex_is_valid(pattern: str) -> bool:
    """Whether Spark, which does the matching, accepts a contains-pattern; an invalid one matches nothing."""
    try:
        SparkSession.active().sql("SELECT '' RLIKE :pattern", args={"pattern": pattern}).collect()
    except PySparkException:
        return False
    return True


def _number_predicate(c: Column, dtype: T.DataType, op: str, v: float) -> Column:
    if isinstance(dtype, _INTEGRAL) and math.isfinite(v) and _LONG_MIN <= v <= _LONG_MAX:
        # Keep the column uncast so the comparison pushes into the scan.
        if v == int(v):
            lit = F.lit(int(v))
            return {"eq": c == lit, "gt": c > lit, "lt": c < lit,
                    "gte": c >= lit, "lte": c <= lit}[op]
        lo, hi = F.lit(math.floor(v)), F.lit(math.ceil(v))
        return {"eq": c.isNotNull() & F.lit(False), "gt": c > lo, "lt": c < hi,
                "gte": c >= hi, "lte": c <= lo}[op]
    lit = F.lit(v)
    target = c if isinstance(dtype, (T.FloatType, T.DoubleType)) else c.cast("double")
    return {"eq": target == lit, "gt": target > lit, "lt": target < lit,
            "gte": target >= lit, "lte": target <= lit}[op]


def _day_start(day) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def _date_predicate(c: Column, dtype: T.DataType, op: str, day) -> Column:
    start = _day_start(day)
    end = start + timedelta(days=1)
    if isinstance(dtype, T.DateType):
        value = F.lit(day)
        return {"eq": c == value, "before": c < value, "after": c > value}[op]
    if isinstance(dtype, T.StringType):
        parsed = layout_date(c)
        value = F.lit(day)
        return {"eq": parsed == value, "before": parsed < value, "after": parsed > value}[op]
    if isinstance(dtype, T.TimestampNTZType):
        start, end = start.replace(tzinfo=None), end.replace(tzinfo=None)
    lo, hi = F.lit(start), F.lit(end)
    return {"eq": (c >= lo) & (c < hi), "before": c < lo, "after": c >= hi}[op]


def compile_condition(cond: Condition, df: DataFrame, kinds: dict[str, str]) -> Column | None:
    """The predicate of one condition, or None when it is skipped."""
    name, op, value = cond.column, cond.operator, cond.value
    if name is None or name not in kinds or op == UNIQUE:
        return None
    kind = kinds[name]
    c = qcol(name)
    dtype = df.schema[name].dataType
    if op == "null":
        return c.isNull()
    if op == "notNull":
        return c.isNotNull()
    if op in ("empty", "notEmpty"):
        empty = c.isNull() | (c == F.lit("")) if isinstance(dtype, T.StringType) else c.isNull()
        return empty if op == "empty" else ~empty
    if op not in OPERATORS_BY_KIND.get(kind, ()):
        return None
    if kind == NUMBER:
        v = parse_number_literal(value)
        return None if v is None else _number_predicate(c, dtype, op, v)
    if kind == DATE:
        day = parse_spec_date(value)
        return None if day is None else _date_predicate(c, dtype, op, day)
    if kind == BOOLEAN:
        if op == "true":
            return c == F.lit(True)
        if op == "false":
            return c == F.lit(False)
        return c == F.lit(is_true_word(value))
    if value is None:
        return None
    text = str(value)
    if op == "eq":
        return c == F.lit(text)
    if op == "startsWith":
        return c.startswith(text)
    if op == "endsWith":
        return c.endswith(text)
    return c.rlike(text) if regex_is_valid(text) else c.isNotNull() & F.lit(False)


def fold(parts: list[tuple[Column, str]]) -> Column | None:
    """Left fold of (predicate, conjunction) pairs without precedence."""
    if not parts:
        return None
    acc, link = parts[0]
    for pred, conj in parts[1:]:
        acc = (acc | pred) if link == "or" else (acc & pred)
        link = conj
    return acc


def chain_predicate(df: DataFrame, conditions, date_columns: Iterable[str] = ()) -> Column | None:
    """The folded predicate of all applicable conditions, or None."""
    kinds = column_kinds(df, date_columns)
    parts = []
    for cond in parse_conditions(conditions):
        pred = compile_condition(cond, df, kinds)
        if pred is not None:
            parts.append((pred, cond.conjunction))
    return fold(parts)


def unique_columns(df: DataFrame, conditions) -> list[str]:
    """Columns of the unique conditions that name a known column, in order."""
    return [c.column for c in parse_conditions(conditions)
            if c.operator == UNIQUE and c.column in df.columns]


def keep_unique(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows whose value occurs exactly once, column after column.

    Counting is a partial aggregation (map-side combine), and the semi join
    lets AQE split a hot value's rows across tasks. Null values never join,
    so their rows drop."""
    for name in columns:
        once = (df.groupBy(qcol(name).alias("__value")).count()
                .where(F.col("count") == 1).select("__value"))
        df = df.join(once, qcol(name) == once["__value"], "left_semi")
    return df


def apply_filters(df: DataFrame, conditions, date_columns: Iterable[str] = ()) -> DataFrame:
    """The chain as one where-clause, then the unique conditions."""
    pred = chain_predicate(df, conditions, date_columns)
    out = df.where(pred) if pred is not None else df
    return keep_unique(out, unique_columns(df, conditions))


STYLE_TYPE = T.ArrayType(T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("color", T.StringType()),
]))


def style_tags(df: DataFrame, rules: Iterable[dict | StyleRule],
               date_columns: Iterable[str] = ()) -> Column:
    """The list of {rule_id, color} of every rule a row matches, in rule order.

    Conditions inside a rule fold like a filter chain; a rule with no
    applicable conditions is ignored. The tags are a column, so they travel
    with the row through later filters and sorts."""
    kinds = column_kinds(df, date_columns)
    tags = []
    for rule in rules:
        rule = rule if isinstance(rule, StyleRule) else StyleRule.from_spec(rule)
        parts = [(p, c.conjunction) for c in rule.conditions
                 if (p := compile_condition(c, df, kinds)) is not None]
        pred = fold(parts)
        if pred is None:
            continue
        tag = F.struct(F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.color).alias("color"))
        tags.append(F.when(pred, tag))
    if not tags:
        return F.array().cast(STYLE_TYPE)
    return F.array_compact(F.array(*tags)).cast(STYLE_TYPE)
