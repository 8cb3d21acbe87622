"""SQL cells: templated Spark SQL over named tables and earlier cells.

A placeholder ``{{ name }}`` becomes either a reference to an earlier cell's
result (registered as a temporary view, so a chain of cells stays one lazy
plan) or a named parameter marker bound to the context value. Values are
never pasted into the SQL text, so a value cannot change the query. A name
found in neither raises before anything runs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

PLACEHOLDER = re.compile(r"\{\{\s*([A-Za-z_][A-Za-z0-9_]*)\s*\}\}")
STRING_LITERAL = re.compile(r"'(?:[^'\\]|''|\\.)*'")


class UndefinedName(KeyError):
    """A placeholder names neither an earlier cell nor a context value."""


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Make frames queryable by name in their session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def render(template: str, context: Mapping[str, object] | None = None,
           cells: Mapping[str, str] | None = None) -> tuple[str, dict]:
    """SQL text with placeholders replaced by view names or parameter
    markers, and the parameters to bind."""
    context = context or {}
    cells = cells or {}
    args: dict[str, object] = {}

    def substitute(m: re.Match) -> str:
        name = m.group(1)
        if name in cells:
            return "`" + cells[name] + "`"
        if name in context:
            args[name] = context[name]
            return f":{name}"
        raise UndefinedName(f"No cell or context value named {name!r}")

    def unquote(m: re.Match) -> str:
        literal = m.group(0)
        if PLACEHOLDER.fullmatch(literal[1:-1]):
            return literal[1:-1]  # the value is bound as a literal anyway
        if PLACEHOLDER.search(literal):
            raise ValueError(f"A placeholder can't be part of a longer text: {literal}")
        return literal

    return PLACEHOLDER.sub(substitute, STRING_LITERAL.sub(unquote, template)), args


def run_sql(spark: SparkSession, template: str, context: Mapping[str, object] | None = None,
            tables: Mapping[str, DataFrame] | None = None,
            cells: Mapping[str, str] | None = None) -> DataFrame:
    """Run one templated statement; ``tables`` are registered by name first."""
    if tables:
        register_tables(tables)
    text, args = render(template, context, cells)
    return spark.sql(text, args=args) if args else spark.sql(text)


def run_cells(spark: SparkSession, cells: list[tuple[str, str]],
              context: Mapping[str, object] | None = None,
              tables: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Run cells in order; a cell may refer to any earlier cell by name.

    Each result is registered under a private view name and nothing is
    executed, so the last cell's frame is one plan over the source tables."""
    if tables:
        register_tables(tables)
    views: dict[str, str] = {}
    results: dict[str, DataFrame] = {}
    for name, template in cells:
        df = run_sql(spark, template, context, cells=views)
        view = f"cell_{name}_{uuid.uuid4().hex[:12]}"
        df.createOrReplaceTempView(view)
        views[name] = view
        results[name] = df
    return results
