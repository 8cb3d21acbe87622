"""Scheduled refresh of a notebook's table, chart and single-value cells.

Every cell of the notebook is refreshed from its latest saved spec: a table
cell becomes its filtered, styled, sorted view plus its column summaries, a
chart cell becomes its chart dataset (capped at the output cell budget), and
a single-value cell becomes its formatted value with the comparison. Each
result is a Spark job over the whole source table and is stored as Parquet;
the job returns one manifest row per cell. A spec naming fields its source
lacks, or that is not valid JSON, is reported with status ERROR.
"""

from __future__ import annotations

import json

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.functions.formatting import format_value
from cellsmith.operators import charts, kpi, profiling, summaries
from cellsmith.operators.conditions import qcol
from cellsmith.operators.views import table_view
from cellsmith.session import output_location, use_utc
from cellsmith.sources.files import read_table

# Row keys that make a source's sort order total.
ROW_KEYS = {"cell_runs": ["run_id"], "upload_rows": ["row_id"], "orders": ["o_orderkey"],
            "events": ["event_id"]}
TIME_FIELDS = {"cell_runs": "started_at", "events": "ts", "orders": "o_orderdate"}

MANIFEST_SCHEMA = T.StructType([
    T.StructField("notebook_id", T.LongType()),
    T.StructField("cell_id", T.StringType()),
    T.StructField("cell_type", T.StringType()),
    T.StructField("spec_id", T.LongType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("message", T.StringType()),
])


class SpecError(ValueError):
    """A saved spec that cannot be applied to its source."""


def _need(df: DataFrame, *fields) -> None:
    missing = [f for f in fields if f is not None and f not in df.columns]
    if missing:
        raise SpecError(f"unknown fields: {', '.join(missing)}")


def table_result(df: DataFrame, spec: dict, keys: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """The view (all rows, positioned) and its column summaries. Text columns
    that hold dates take date filters, as in the cell's own view."""
    filters = spec.get("filters") or []
    dated = {c.get("column") for c in filters if isinstance(c, dict)
             and c.get("operator") in ("before", "after")}
    text_cols = [c for c in dated if c in df.columns and isinstance(df.schema[c].dataType, T.StringType)]
    date_columns = profiling.date_text_columns(df.select(*text_cols)) if text_cols else []
    view = table_view(df, filters, spec.get("styles"), spec.get("sort"),
                      tie_break=[k for k in keys if k in df.columns] or df.columns[:1],
                      date_columns=date_columns)
    calcs = [(c.get("column"), c.get("calculation_type")) for c in spec.get("calculations") or []
             if isinstance(c, dict) and c.get("column") in df.columns]
    sums = summaries.summarize(view, calcs) if calcs else None
    return view, sums


def chart_result(df: DataFrame, spec: dict) -> DataFrame:
    """The chart dataset of a main, swapped, pie or histogram chart."""
    kind = spec.get("chart_type", "main")
    x_axis = spec.get("xAxis") or {}
    x = x_axis.get("field")
    layers = (spec.get("yAxis") or {}).get("primary") or []
    color = spec.get("color_by")
    _need(df, x, color, *[layer.get("field") for layer in layers])
    if kind == "histogram":
        return charts.histogram(df, x, max_bins=int((spec.get("binBy") or {}).get("value", 10)))
    temporal = x is not None and isinstance(df.schema[x].dataType,
                                            (T.TimestampType, T.TimestampNTZType, T.DateType))
    x_col = charts.time_bucket(qcol(x), x_axis.get("temporalFormat", "day")) if temporal else qcol(x)
    if kind == "pie":
        layer = layers[0] if layers else {"aggregate": "count"}
        category = color or x
        rows = df.where(qcol(category).isNotNull())
        return charts.measure_by(rows, [(qcol(category), category)], layer.get("field"),
                                 layer.get("aggregate", "count"))
    mark = spec.get("mark", "bar")
    if color and len(layers) <= 1:
        layer = layers[0] if layers else {"aggregate": "count"}
        out = charts.measure_by(df.where(x_col.isNotNull()),
                                [(x_col, "x"), (charts.color_key(qcol(color)), "color_key")],
                                layer.get("field"), layer.get("aggregate", "sum"))
        out = out.withColumn("value", F.col("value").cast("double"))
        if "full_stacked" in mark:
            return charts.full_stacked(out, "x")
        if "stacked" in mark:
            return charts.stacked(out, "x")
        return out
    return charts.multi_series(df, x_col, "x", layers or [{"aggregate": "count"}], mark=mark)


def single_value_result(df: DataFrame, spec: dict, time_field: str | None) -> DataFrame:
    """One row: the formatted value and, with a time field, the comparison of
    the last period against the one before (periods end at the latest time)."""
    value = spec.get("value") or {}
    field, agg = value.get("field"), value.get("aggregate", "sum")
    _need(df, field)
    measure = charts.aggregate(agg, qcol(field)) if field else F.count(F.lit(1))
    compare = spec.get("compare") or {}
    if time_field is None or time_field not in df.columns or not compare.get("type"):
        out = df.agg(measure.cast("double").alias("main"))
        return out.select("main", format_value(F.col("main"), spec.get("format", "plain")).alias("text"))
    days = int(compare.get("period_days", 7))
    latest = df.agg(F.max(qcol(time_field))).scalar()
    ts = qcol(time_field)
    in_a = (ts > latest - F.expr(f"INTERVAL {days} DAYS")) & (ts <= latest)
    in_b = (ts > latest - F.expr(f"INTERVAL {2 * days} DAYS")) & (ts <= latest - F.expr(f"INTERVAL {days} DAYS"))
    windows = df.agg(*[_windowed(agg, field, w).cast("double").alias(n)
                       for n, w in (("main", in_a), ("base", in_b))])
    card = kpi.compare(F.col("main"), F.col("base"), compare["type"])
    return windows.select("main", "base", format_value(F.col("main"), spec.get("format", "plain")).alias("text"),
                          card["value"].alias("change"), card["formatted"].alias("change_text"),
                          card["direction"].alias("direction"))


def _windowed(agg: str, field: str | None, window):
    if field is None or agg == "count":
        return F.count_if(window)
    return charts.aggregate(agg, F.when(window, qcol(field)))


def refresh_notebook(spark: SparkSession, root: str, specs: DataFrame, notebook_id: int,
                     store: str) -> DataFrame:
    """Refresh every cell of one notebook from its latest valid spec."""
    latest = specs.where(F.col("notebook_id") == notebook_id).groupBy("cell_id").agg(
        F.max_by(F.struct("spec_id", "cell_type", "source_table", "spec"),
                 F.struct("updated_at", "spec_id")).alias("v"))
    # One row per cell of one notebook: a bounded list.
    cells = latest.select("cell_id", "v.*").orderBy("cell_id").collect()
    manifest = []
    sources: dict[str, DataFrame] = {}
    for cell in cells:
        location = f"{store.rstrip('/')}/{cell['cell_id']}"
        base = (notebook_id, cell["cell_id"], cell["cell_type"], cell["spec_id"], cell["source_table"])
        try:
            spec = json.loads(cell["spec"])
            if not isinstance(spec, dict):
                raise SpecError("spec is not an object")
            name = cell["source_table"]
            if name not in sources:
                sources[name] = read_table(spark, root, name)
            df = sources[name]
            status = "SUCCESS"
            if cell["cell_type"] == "table":
                result, sums = table_result(df, spec, ROW_KEYS.get(name, []))
                if sums is not None:
                    sums.write.mode("overwrite").parquet(f"{location}/summaries")
            elif cell["cell_type"] == "chart":
                dataset = chart_result(df, spec)
                result = charts.with_budget_status(dataset, len(dataset.columns))
            else:
                result = single_value_result(df, spec, TIME_FIELDS.get(name))
            result.write.mode("overwrite").parquet(f"{location}/result")
            stored = spark.read.parquet(f"{location}/result")
            rows = stored.count()
            if cell["cell_type"] == "chart" and rows:
                status = stored.select("chart_status").first()[0]
            manifest.append((*base, "EMPTY" if rows == 0 else status, rows, location, None))
        except (SpecError, KeyError, TypeError, ValueError, PySparkException) as err:
            manifest.append((*base, "ERROR", None, None, str(err)))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def refresh_notebook_cells(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the notebook with the most saved cells (ties: lowest id)."""
    use_utc(spark)
    specs = read_table(spark, root, "view_specs")
    counts = specs.groupBy("notebook_id").agg(F.count_distinct("cell_id").alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("notebook_id")).first()
    if top is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return refresh_notebook(spark, root, specs, top["notebook_id"], output_location(spark, "refresh"))

