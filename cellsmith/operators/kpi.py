"""Single-value (KPI) cards: a main value against a base value, per group.

Values and bases are grouped aggregates over two windows of the same table,
computed in one pass with conditional aggregates; the comparison and its
display text are column expressions, so a card per group costs no more than
one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsmith.functions.formatting import amount_text, change_text

COMPARE_VALUE, ABSOLUTE_CHANGE, COMPARE_PERCENT = "compare_value", "absolute_change", "compare_percent"
COMPARE_TYPES = (COMPARE_VALUE, ABSOLUTE_CHANGE, COMPARE_PERCENT)


def direction(main: Column, base: Column) -> Column:
    return (F.when(main > base, F.lit("up")).when(main < base, F.lit("down"))
            .otherwise(F.lit("none")))


def compare(main: Column, base: Column, compare_type: str,
            fixed_decimals: int | None = None) -> Column:
    """struct(value, formatted, direction) of one comparison.

    compare_value shows the base, absolute_change main - base, and
    compare_percent (main - base) / base as a percentage; a zero base in
    percent mode gives 0, 'N/A', 'none'. A missing main or base gives 0,
    'Error', 'none'."""
    m, b = main.cast("double"), base.cast("double")
    if compare_type == COMPARE_VALUE:
        value, text = b, amount_text(b, fixed_decimals)
    elif compare_type == ABSOLUTE_CHANGE:
        value, text = m - b, amount_text(m - b, fixed_decimals)
    elif compare_type == COMPARE_PERCENT:
        ratio = (m - b) / F.when(b != 0, b)
        value = F.when(b == 0, F.lit(0.0)).otherwise(ratio)
        text = F.when(b == 0, F.lit("N/A")).otherwise(change_text(ratio, fixed_decimals))
    else:
        value, text = F.lit(0.0), F.lit("0")
    dir_ = direction(m, b)
    if compare_type == COMPARE_PERCENT:
        dir_ = F.when(b == 0, F.lit("none")).otherwise(dir_)
    missing = m.isNull() | b.isNull()
    return F.struct(
        F.when(missing, F.lit(0.0)).otherwise(value).alias("value"),
        F.when(missing, F.lit("Error")).otherwise(text).alias("formatted"),
        F.when(missing, F.lit("none")).otherwise(dir_).alias("direction"))


def compare_all(df: DataFrame, keys: list[str], main: str, base: str,
                fixed_decimals: int | None = None) -> DataFrame:
    """One row per key and compare type with value, formatted and direction."""
    cards = F.array(*[F.struct(F.lit(t).alias("compare_type"),
                               compare(F.col(main), F.col(base), t, fixed_decimals).alias("c"))
                      for t in COMPARE_TYPES])
    exploded = df.select(*keys, F.explode(cards).alias("card"))
    return exploded.select(*keys, F.col("card.compare_type").alias("compare_type"),
                           F.col("card.c.value").alias("value"),
                           F.col("card.c.formatted").alias("formatted"),
                           F.col("card.c.direction").alias("direction"))


def in_window(ts: Column, start, end) -> Column:
    """start <= ts < end."""
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def card(df: DataFrame, value: str, group_by: list[str] | None = None, aggregate: str = "sum",
         format_type: str = "plain", fixed_decimals: int | None = None,
         compare_to: str | None = None, compare_type: str = COMPARE_PERCENT,
         label: str | None = None) -> DataFrame:
    """Single-value cards per group: the aggregated value formatted, an
    optional comparison with another measure, and a label. Comparing a
    measure with itself is an error."""
    from cellsmith.functions.formatting import format_value
    from cellsmith.operators.charts import aggregate as chart_aggregate
    if compare_to is not None and compare_to == value:
        raise ValueError("A value cannot be compared with itself")
    groups = [F.col(g) for g in group_by or []]
    aggs = [chart_aggregate(aggregate, F.col(value)).cast("double").alias("value")]
    if compare_to is not None:
        aggs.append(chart_aggregate(aggregate, F.col(compare_to)).cast("double").alias("base"))
    out = df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)
    cols = [*groups, F.col("value"),
            format_value(F.col("value"), format_type, fixed_decimals).alias("value_text")]
    if compare_to is not None:
        c = compare(F.col("value"), F.col("base"), compare_type, fixed_decimals)
        cols += [F.col("base"), c["value"].alias("change"), c["formatted"].alias("change_text"),
                 c["direction"].alias("direction")]
    cols.append(F.lit(label).cast("string").alias("label"))
    return out.select(*cols)
