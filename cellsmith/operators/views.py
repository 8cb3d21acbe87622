"""Sorted, positioned and paged table views.

Spark frames are unordered, so every order here ends in caller-given
tie-break keys that make it total. Pages are top-k plans (``TakeOrdered``)
bounded by ``offset + limit``. Whole-table positions are computed without
funnelling rows into one task: a range-partitioned sort tags each row with
(partition index, index inside the partition), per-partition counts (one row
per partition) give each partition's first position, and a broadcast join of
that small table adds the offset.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsmith.operators.conditions import (apply_filters, chain_predicate,
                                            keep_unique, qcol, style_tags,
                                            unique_columns)
from cellsmith.session import stable

_PART_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sort_keys(df: DataFrame, sort: dict | None, tie_break: Iterable[str] = ()) -> list[Column]:
    """Order columns for a one-column sort with nulls first in both
    directions, followed by ascending tie-break columns. A sort on a column
    the frame does not have is ignored."""
    keys: list[Column] = []
    if sort and sort.get("column") in df.columns:
        c = qcol(sort["column"])
        desc = str(sort.get("direction", "asc")).lower() == "desc"
        keys.append(c.desc_nulls_first() if desc else c.asc_nulls_first())
    keys.extend(qcol(name).asc_nulls_first() for name in tie_break)
    return keys


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of every row in a total order, distributed.

    The sorted, tagged rows are materialised once (see ``session.stable``) so
    that the per-partition counts and the rows they offset agree."""
    tagged = stable(df.orderBy(*order).withColumn("__rid", F.monotonically_increasing_id()),
                    "positions")
    part = F.shiftright(F.col("__rid"), _PART_BITS)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per sorted partition: a bounded table, safe to window and broadcast.
    starts = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__start"))
    local = F.col("__rid").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    joined = tagged.join(F.broadcast(starts), part == F.col("__part"))
    return joined.select(
        (F.col("__start") + local + F.lit(1)).alias(name),
        *[qcol(c) for c in df.columns])


def page(df: DataFrame, order: list[Column], offset: int = 0, limit: int = 10,
         position: str = "position", total: str | None = "total_rows") -> DataFrame:
    """Rows ``offset`` to ``offset + limit`` of an ordered frame, with their
    1-based position and (optionally) the number of rows of the whole frame.

    The page is a top-k plan; the total is a scalar subquery over all rows."""
    rows = df.orderBy(*order).offset(offset).limit(limit) if offset else \
        df.orderBy(*order).limit(limit)
    # The page has at most `limit` rows, so a global window over it is bounded.
    ranked = rows.withColumn(position, (F.row_number().over(Window.orderBy(*order)) + offset)
                             .cast("int"))
    cols = [F.col(position)] + [qcol(c) for c in df.columns]
    if total:
        cols.append(df.select(F.count(F.lit(1))).scalar().alias(total))
    return ranked.select(*cols)


def table_view(df: DataFrame, filters=None, styles=None, sort: dict | None = None,
               tie_break: Iterable[str] = (), date_columns: Iterable[str] = (),
               position: str | None = "position", styles_column: str = "styles") -> DataFrame:
    """The whole table view, unpaged: filter chain, style tags, unique
    filter, then sort. Styles are computed on the rows as filtered and carried
    with them. With ``position`` set, every row gets its 1-based place."""
    filters = filters or []
    pred = chain_predicate(df, filters, date_columns)
    out = df.where(pred) if pred is not None else df
    if styles is not None:
        out = out.withColumn(styles_column, style_tags(df, styles, date_columns))
    out = keep_unique(out, unique_columns(df, filters))
    order = sort_keys(out, sort, tie_break)
    if position and order:
        return with_positions(out, order, position)
    return out.orderBy(*order) if order else out


__all__ = ["sort_keys", "with_positions", "page", "table_view", "apply_filters"]
