"""Chart datasets: the tables a chart draws, computed over all input rows.

Each function takes the cell's (already selected) rows and returns the
aggregated table behind a chart type: series, grouped or stacked bars, pies,
histograms, facets, pivots and colour domains. Aggregation is a ``groupBy``
with map-side partial aggregation, so a hot category costs one combined row
per task before the shuffle. Windows (stacking, shares) run on aggregated
rows only, whose partitions are one x value's colour keys.
"""

from __future__ import annotations

import math
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsmith.operators.conditions import qcol
from cellsmith.operators.views import with_positions

# Chart colour palette, in slot order.
PALETTE = ("#713E5A", "#D57A66", "#6564A6", "#CBD20F",
           "#F1BB4F", "#22577A", "#63A375", "#E46B62")
UNNAMED = "Unnamed"
CELL_BUDGET = 50_000

# Label formats of time buckets (Spark datetime patterns), by unit.
TIME_LABEL_FORMATS = {
    "year": "yyyy",
    "quarter": "yyyy 'Q'q",
    "month": "MMM yyyy",
    "week": "MMM dd, yyyy",
    "day": "MMM dd, yyyy",
    "hour": "MMM dd, yyyy hh:mm a",
    "minute": "MMM dd, yyyy hh:mm a",
    "second": "MMM dd, yyyy hh:mm:ss a",
}
_DATE_UNITS = ("year", "quarter", "month", "week", "day")


# --- aggregates --------------------------------------------------------------

def aggregate(name: str, c: Column) -> Column:
    """A chart aggregate of a measure column, by its chart name. Statistics
    ignore nulls; ``sum`` of no values is 0; ``count`` counts rows."""
    name = (name or "sum").lower()
    if name == "count":
        return F.count(F.lit(1))
    if name == "valid":
        return F.count(c)
    if name == "missing":
        return F.count_if(c.isNull())
    if name == "distinct":
        return F.count_distinct(c)
    if name == "sum":
        return F.coalesce(F.sum(c), F.lit(0))
    if name in ("mean", "average"):
        return F.avg(c)
    if name == "median":
        return F.median(c)
    if name == "q1":
        return F.percentile(c, 0.25)
    if name == "q3":
        return F.percentile(c, 0.75)
    if name == "min":
        return F.min(c)
    if name == "max":
        return F.max(c)
    if name == "variance":
        return F.var_samp(c)
    if name == "stdev":
        return F.stddev_samp(c)
    raise ValueError(f"Unknown chart aggregate {name!r}")


# Aggregates computed as exact quantiles ranked across tasks.
QUANTILE_AGGREGATES = {"median": 0.5, "q1": 0.25, "q3": 0.75}


def measure_by(df: DataFrame, keys: list[tuple[Column, str]], field: str | None,
               aggregate_name: str, alias: str = "value") -> DataFrame:
    """One chart measure per key combination. Quantile aggregates are ranked
    across tasks (see ``summaries.exact_quantiles``); the rest are one grouped
    aggregate. A count needs no field."""
    name = (aggregate_name or "sum").lower()
    names = [n for _, n in keys]
    framed = df.select(*[c.alias(n) for c, n in keys],
                       (qcol(field) if field else F.lit(None)).alias("__m"))
    if field and name in QUANTILE_AGGREGATES:
        from cellsmith.operators.summaries import exact_quantiles
        return exact_quantiles(framed, names, "__m", {alias: QUANTILE_AGGREGATES[name]})
    measure = F.count(F.lit(1)) if field is None or name == "count" else aggregate(name, F.col("__m"))
    return framed.groupBy(*names).agg(measure.alias(alias))


def sum_or_zero(c: Column) -> Column:
    """Sum of non-null values, 0 (widened to the sum's type) when none."""
    return F.coalesce(F.sum(c), F.lit(0))


def aggregate_table(df: DataFrame, x: str, field: str) -> DataFrame:
    """Every statistic a chart series may use, per x value. Quartiles come
    from the distributed exact quantiles, so a hot x value's measures are
    never merged in one task."""
    from cellsmith.operators.summaries import exact_quantiles

    c = qcol(field)
    stats = df.groupBy(qcol(x)).agg(
        F.count(F.lit(1)).alias("count"),
        F.count(c).alias("valid"),
        F.count_if(c.isNull()).alias("missing"),
        F.count_distinct(c).alias("distinct"),
        sum_or_zero(c).alias("sum"),
        F.avg(c).alias("mean"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
        F.var_samp(c).alias("variance"),
        F.stddev_samp(c).alias("stdev"),
    )
    quartiles = exact_quantiles(df, [x], field, {"median": 0.5, "q1": 0.25, "q3": 0.75}) \
        .withColumnRenamed(x, "__x")
    joined = stats.join(quartiles, stats[x].eqNullSafe(quartiles["__x"]), "left")
    return joined.select(qcol(x), "count", "valid", "missing", "distinct", "sum", "mean",
                         "median", "q1", "q3", "min", "max", "variance", "stdev")


# --- time buckets -------------------------------------------------------------

def time_bucket(c: Column, unit: str = "day") -> Column:
    """A time truncated to a calendar unit in the session zone (UTC). Units of
    a day or longer come back as dates; weeks start on Monday."""
    unit = (unit or "day").lower()
    truncated = F.date_trunc(unit, c)
    return F.to_date(truncated) if unit in _DATE_UNITS else truncated


def bucket_label(c: Column, unit: str = "day") -> Column:
    """Axis label of a time bucket, e.g. 'Mar 05, 2026 02:00 PM' for hours."""
    return F.date_format(c, TIME_LABEL_FORMATS[(unit or "day").lower()])


# --- series ---------------------------------------------------------------------

def series(df: DataFrame, x: str, y: str | None, aggregate_name: str = "sum",
           value: str = "value") -> DataFrame:
    """Aggregate y by x; rows with a null x are dropped."""
    rows = df.where(qcol(x).isNotNull())
    return measure_by(rows, [(qcol(x), x)], y, "count" if y is None else aggregate_name, value)


def _agg_for(df: DataFrame, name: str, field: str) -> Column:
    if (name or "sum").lower() == "sum":
        return sum_or_zero(qcol(field))
    return aggregate(name, qcol(field))


def grouped(df: DataFrame, x: Column | str, color: str, y: str | None,
            aggregate_name: str = "count", value: str = "value",
            x_name: str | None = None) -> DataFrame:
    """A series split by a colour field: one row per x and colour with rows."""
    x_col = qcol(x) if isinstance(x, str) else x
    x_name = x_name or (x if isinstance(x, str) else "x")
    rows = df.where(x_col.isNotNull())
    return measure_by(rows, [(x_col, x_name), (qcol(color), color)], y,
                      "count" if y is None else aggregate_name, value)


def color_measure(df: DataFrame, x: str, y: str, y_aggregate: str,
                  color: str, color_aggregate: str) -> DataFrame:
    """Colour as a second aggregated measure, not a key."""
    rows = df.where(qcol(x).isNotNull())
    quantile = {(y_aggregate or "").lower(), (color_aggregate or "").lower()} & set(QUANTILE_AGGREGATES)
    if not quantile:
        return rows.groupBy(qcol(x)).agg(
            _agg_for(df, y_aggregate, y).alias("y_value"),
            _agg_for(df, color_aggregate, color).alias("color_value"))
    ys = measure_by(rows, [(qcol(x), x)], y, y_aggregate, "y_value")
    cs = measure_by(rows, [(qcol(x), "__x")], color, color_aggregate, "color_value")
    return ys.join(cs, ys[x].eqNullSafe(cs["__x"]), "left").select(qcol(x), "y_value", "color_value")


def multi_series(df: DataFrame, x: Column, x_name: str, layers: list[dict],
                 mark: str = "line") -> DataFrame:
    """Several y series on one x, in long form (x, series, value).

    Each layer is ``{field, aggregate, name}``; an unnamed layer is called
    '<mark> layer <n>' (1-based). Plain aggregates share one pass; quantile
    layers are ranked across tasks and added as their own rows."""
    rows = df.where(x.isNotNull())
    names, measures, spread = [], [], []
    for i, layer in enumerate(layers, start=1):
        name = layer.get("name") or f"{mark} layer {i}"
        field = layer.get("field")
        agg_name = (layer.get("aggregate") or "sum").lower()
        if field is not None and agg_name in QUANTILE_AGGREGATES:
            spread.append((name, field, agg_name))
            continue
        measure = F.count(F.lit(1)) if field is None or agg_name == "count" \
            else aggregate(agg_name, qcol(field))
        names.append(name)
        measures.append(measure.cast("double").alias(f"__s{len(names)}"))
    parts = []
    if measures:
        wide = rows.groupBy(x.alias(x_name)).agg(*measures)
        stacked = F.stack(F.lit(len(names)), *[v for i, n in enumerate(names, start=1)
                                                for v in (F.lit(n), F.col(f"__s{i}"))])
        parts.append(wide.select(F.col(x_name), stacked.alias("series", "value")))
    for name, field, agg_name in spread:
        q = measure_by(rows, [(x, x_name)], field, agg_name, "value")
        parts.append(q.select(F.col(x_name), F.lit(name).alias("series"),
                              F.col("value").cast("double").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def points(df: DataFrame, x: str, y: str, extra: Iterable[str] = ()) -> DataFrame:
    """Aggregate none: every row whose x and y are both present, with the
    listed columns (x, y and optional colour and opacity fields)."""
    return df.where(qcol(x).isNotNull() & qcol(y).isNotNull()).select(*[qcol(c) for c in extra])


# --- colour keys, stacking, shares ------------------------------------------------

def color_key(c: Column) -> Column:
    """Colour group key: null and '' become 'Unnamed', others kept exactly."""
    return F.when(c.isNull() | (c.cast("string") == ""), F.lit(UNNAMED)).otherwise(c.cast("string"))


def stacked(values: DataFrame, x: str, key: str = "color_key", value: str = "value") -> DataFrame:
    """Start and end of each segment: within x, segments in key order, with
    non-negative values stacking up from 0 and negative ones down from 0."""
    sign = F.when(F.col(value) < 0, F.lit(-1)).otherwise(F.lit(1))
    w = (Window.partitionBy(qcol(x), sign).orderBy(F.col(key))
         .rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(F.sum(F.col(value)).over(w), F.lit(0))
    out = values.withColumn("stack_start", start)
    return out.withColumn("stack_end", F.col("stack_start") + F.col(value))


def full_stacked(values: DataFrame, x: str, key: str = "color_key", value: str = "value") -> DataFrame:
    """Stacked segments scaled so each x spans 0..1 by its absolute total;
    null when that total is 0."""
    seg = stacked(values, x, key, value)
    total = F.sum(F.abs(F.col(value))).over(Window.partitionBy(qcol(x)))
    scale = F.when(total != 0, total)
    return seg.select(*[c for c in values.columns],
                      (F.col("stack_start") / scale).alias("stack_start"),
                      (F.col("stack_end") / scale).alias("stack_end"))


def stack_labels(values: DataFrame, x: str, key: str = "color_key", value: str = "value") -> DataFrame:
    """Segment labels at each segment's middle, and each x's total."""
    seg = stacked(values, x, key, value)
    segments = seg.select(
        F.lit("segment").alias("kind"), qcol(x), F.col(key).alias("color_key"),
        F.col(value).alias("label_value"),
        ((F.col("stack_start") + F.col("stack_end")) / 2).alias("label_pos"))
    totals = values.groupBy(qcol(x)).agg(F.sum(F.col(value)).alias("label_value"))
    totals = totals.select(F.lit("total").alias("kind"), qcol(x),
                           F.lit(None).cast("string").alias("color_key"),
                           F.col("label_value"), F.col("label_value").alias("label_pos"))
    return segments.unionByName(totals)


def horizontal_bars(values: DataFrame, category: str, mark: Column, keys: Iterable[str] = (),
                    descending: Column | None = None, color: str = "color_key", value: str = "value") -> DataFrame:
    """Start and end on the x axis of each bar or segment, with the category on y.

    ``mark`` is 'stacked_bar', 'full_stacked_bar' (each category spans its absolute total, null when
    that is 0) or anything else for bars that all start at 0. ``keys`` tell several charts in one
    frame apart. Segments follow each other by colour key, reversed where ``descending`` is true."""
    reverse = F.coalesce(descending, F.lit(False)) if descending is not None else F.lit(False)
    bar = [*[qcol(k) for k in keys], qcol(category)]
    side = Window.partitionBy(*bar, F.col(value) < 0).orderBy(
        F.when(~reverse, qcol(color)), F.when(reverse, qcol(color)).desc())
    before = F.coalesce(F.sum(value).over(side.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum(F.abs(F.col(value))).over(Window.partitionBy(*bar))
    is_stacked = F.coalesce(mark.isin("stacked_bar", "full_stacked_bar"), F.lit(False))
    scale = F.when(mark == "full_stacked_bar", F.when(total != 0, total)).otherwise(F.lit(1))
    start = F.when(is_stacked, before).otherwise(F.lit(0))
    return values.select("*", (start / scale).cast("double").alias("x_start"),
                         ((start + F.col(value)) / scale).cast("double").alias("x_end"))


def share_of_total(values: DataFrame, value: str = "value", within: Iterable[str] = (),
                   share: str = "share", absolute: bool = False) -> DataFrame:
    """Each row's value divided by the total over ``within`` (all rows when
    empty); null when the total is 0. Runs on aggregated rows only."""
    base = F.abs(F.col(value)) if absolute else F.col(value)
    # Over all rows the total is a scalar, so that the rows themselves never meet in one task.
    total = F.sum(base).over(Window.partitionBy(*[qcol(c) for c in within])) if within else \
        values.agg(F.sum(base)).scalar()
    return values.withColumn(share, F.try_divide(F.col(value).cast("double"),
                                                 F.when(total != 0, total).cast("double")))


def pie(df: DataFrame, category: str, mode: str = "count", measure: str | None = None,
        value: str = "value") -> DataFrame:
    """Slice size per category: 'count' of rows or 'sum' of a measure; mode
    'none' passes rows through."""
    mode = (mode or "count").lower()
    if mode == "none":
        return df.select(qcol(category), qcol(measure).alias(value))
    if mode == "sum":
        return df.groupBy(qcol(category)).agg(
            sum_or_zero(qcol(measure)).alias(value))
    return df.groupBy(qcol(category)).agg(F.count(F.lit(1)).alias(value))


def wants_percent(show_as: str | None) -> bool:
    """Both spellings of the percentage display select shares."""
    return (show_as or "").lower() in ("percent", "percentage")


def pivot(df: DataFrame, x: Column, x_name: str, color: str, values: list[str],
          y: str) -> DataFrame:
    """One row per x, one summed column per listed colour value (null when
    that value has no measure). The value list bounds the output width."""
    return (df.where(x.isNotNull()).groupBy(x.alias(x_name))
            .pivot(color, values).agg(F.sum(qcol(y))))


def color_domain(df: DataFrame, color: str, series_index: int = 0,
                 palette: tuple[str, ...] = PALETTE,
                 overrides: dict[str, str] | None = None) -> DataFrame:
    """Distinct colour keys sorted by code points, with position, palette slot
    and colour (a user's colour for a key wins over its slot). Positions are
    counted across tasks, as a free-text column can have any number of keys."""
    keys = df.select(color_key(qcol(color)).alias("color_key")).distinct()
    colors = F.array(*[F.lit(p) for p in palette])
    placed = with_positions(keys, [F.col("color_key")])
    out = placed.select("color_key", (F.col("position") - 1).cast("int").alias("position"))
    out = out.withColumn("slot", ((F.lit(series_index) + F.col("position")) % len(palette)).cast("int"))
    color_col = F.element_at(colors, F.col("slot") + 1)
    if overrides:
        chosen = F.create_map(*[F.lit(x) for kv in overrides.items() for x in kv])
        color_col = F.coalesce(F.try_element_at(chosen, F.col("color_key")), color_col)
    return out.withColumn("color", color_col)


# --- histograms ---------------------------------------------------------------------

def _pow10(e: Column) -> Column:
    return F.pow(F.lit(10.0), e.cast("double"))


def _scaled(m: Column, mult: Column, exp: Column) -> Column:
    """m x mult x 10^exp, exact for decimal steps (divide by 10^-exp)."""
    return F.when(exp >= 0, m * mult * _pow10(exp)).otherwise(m * mult / _pow10(-exp))


def _index(v: Column, step: Column) -> Column:
    q = v / step
    r = F.round(q)
    return F.when(F.abs(q - r) < F.lit(1e-9), r).otherwise(F.floor(q)).cast("bigint")


def nice_step(span: float, max_bins: int) -> tuple[float, int]:
    """(mult, exp) of the smallest step mult x 10^exp, mult in 1, 2, 5, with
    span / step <= max_bins."""
    k0 = math.floor(math.log10(span / max_bins))
    for k in range(k0 - 1, k0 + 3):
        for mult in (1, 2, 5):
            if span <= max_bins * _step_value(mult, k) * (1 + 1e-9):
                return float(mult), k
    return 10.0, k0 + 2


def _step_value(mult: float, exp: int) -> float:
    return mult * 10.0 ** exp if exp >= 0 else mult / 10.0 ** (-exp)


def bin_columns(v: Column, lo: float | None, hi: float | None,
                max_bins: int) -> tuple[Column, Column]:
    """bin_start and bin_end of value v for data spanning lo..hi: bins are
    [m x step, (m + 1) x step); the maximum falls in the last bin, closed at
    its end when it is a multiple of the step; lo == hi gives [lo, lo]."""
    if lo is None or hi is None or hi == lo:
        return v, v
    mult, exp = nice_step(hi - lo, max_bins)
    width = F.lit(_step_value(mult, exp))
    m = _index(v, width)
    q = hi / _step_value(mult, exp)
    if abs(q - round(q)) < 1e-9:
        m = F.when(m == F.lit(int(round(q))), m - 1).otherwise(m)
    return (_scaled(m, F.lit(mult), F.lit(exp)),
            _scaled(m + 1, F.lit(mult), F.lit(exp)))


def value_range(df: DataFrame, v: Column) -> tuple[float | None, float | None]:
    """min and max of a column: a one-row profile read on the driver."""
    row = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    return row["lo"], row["hi"]


def histogram(df: DataFrame, field: str, max_bins: int | None = 10,
              step: float | None = None, count: str = "count") -> DataFrame:
    """Counts per bin, nulls excluded, empty bins absent.

    With ``step`` the bins are [m x step, (m + 1) x step). Otherwise the step
    is the smallest 1, 2 or 5 x 10^k with (max - min) / step <= max_bins
    (see :func:`bin_columns`). Only the one-row min/max profile reaches the
    driver; counting is a grouped aggregate on the executors."""
    v = qcol(field).cast("double")
    rows = df.where(qcol(field).isNotNull()).select(v.alias("__v"))
    if step is not None:
        idx = F.floor(F.col("__v") / F.lit(float(step))).cast("bigint")
        binned = rows.groupBy(idx.alias("__m")).agg(F.count(F.lit(1)).alias(count))
        return binned.select(
            (F.col("__m") * F.lit(float(step))).alias("bin_start"),
            ((F.col("__m") + 1) * F.lit(float(step))).alias("bin_end"),
            F.col(count))
    lo, hi = value_range(rows, F.col("__v"))
    start, end = bin_columns(F.col("__v"), lo, hi, max_bins or 10)
    return rows.groupBy(start.alias("bin_start"), end.alias("bin_end")) \
        .agg(F.count(F.lit(1)).alias(count))


def number_text(c: Column) -> Column:
    """A double in shortest decimal form: whole numbers without a fraction
    ('5000'), others without trailing zeros ('0.25')."""
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    decimal = F.regexp_replace(F.regexp_replace(c.try_cast("decimal(38,12)").cast("string"),
                                                r"0+$", ""), r"\.$", "")
    return F.when(whole, c.cast("bigint").cast("string")).otherwise(
        F.coalesce(decimal, c.cast("string")))


def bin_label(start: Column, end: Column) -> Column:
    return F.concat(F.lit("["), number_text(start), F.lit(", "), number_text(end), F.lit(")"))


def facet_bins(df: DataFrame, field: str, max_bins: int = 5) -> DataFrame:
    """Rows with their field binned as in :func:`histogram`, as bin_start and
    bin_end columns; rows with a null field are dropped."""
    v = qcol(field).cast("double")
    rows = df.where(qcol(field).isNotNull())
    lo, hi = value_range(rows, v)
    start, end = bin_columns(v, lo, hi, max_bins)
    return rows.withColumn("bin_start", start).withColumn("bin_end", end)


# --- output budget --------------------------------------------------------------------

def with_budget_status(df: DataFrame, n_columns: int, budget: int = CELL_BUDGET,
                       status: str = "chart_status") -> DataFrame:
    """Every row, flagged 'OVERLOADED' when rows x columns exceed ``budget``, else 'SUCCESS'.

    The flag tells a viewer that the chart is too dense to draw; no row is dropped.
    The row count is a scalar subquery."""
    n = df.select(F.count(F.lit(1))).scalar()
    over = n * F.lit(n_columns) > F.lit(budget)
    return df.withColumn(status, F.when(over, F.lit("OVERLOADED")).otherwise(F.lit("SUCCESS")))
