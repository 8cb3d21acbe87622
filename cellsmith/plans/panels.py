"""Charts of saved dashboard panels, each computed over its whole source table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.operators.charts import color_key, horizontal_bars
from cellsmith.operators.conditions import qcol
from cellsmith.operators.specs import is_json_object
from cellsmith.session import use_utc
from cellsmith.sources.files import read_table

SOURCES = ("cell_runs", "orders", "events")
SWAPPED_SPEC = ("struct<chart_type: string, xAxis: struct<field: string, aggregate: string, "
                "color_by: struct<field: string, sort: string>>, yAxis: struct<field: string, mark: string>>")
SETTINGS = ("category_field", "color_field", "value_field", "aggregate")


def bar_values(source: DataFrame, settings: list[tuple]) -> DataFrame:
    """The value per category and colour key for each of the ``settings`` (tuples of SETTINGS).

    All settings share one scan: every row gives one entry per setting, which is
    summed within its task before anything is shuffled. Settings that name a
    column the source lacks give no rows."""
    types = {f.name: f.dataType for f in source.schema.fields}
    entries = []
    for number, (category, color, value, aggregate) in enumerate(settings):
        if category is None or any(name is not None and name not in types for name in (category, color, value)):
            continue
        exact = isinstance(types.get(value), (T.IntegralType, T.DecimalType))
        measure = F.lit(1) if aggregate == "count" or value is None else qcol(value)
        exact = exact or aggregate == "count" or value is None
        entries.append(F.struct(
            F.lit(number).alias("setting"), qcol(category).cast("string").alias("category"),
            (color_key(qcol(color)) if color else F.lit(None).cast("string")).alias("color_key"),
            (measure if exact else F.lit(None)).cast("decimal(28,6)").alias("exact"),
            (F.lit(None) if exact else measure.try_cast("double")).cast("double").alias("real")))
    names = source.sparkSession.createDataFrame(
        [(n, *setting) for n, setting in enumerate(settings)],
        "setting int, " + ", ".join(f"{name} string" for name in SETTINGS))
    if not entries:
        return names.where("false").select(*SETTINGS, F.lit("").alias("category"), F.lit("").alias("color_key"),
                                           F.lit(0.0).alias("value"))
    sums = source.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where("category IS NOT NULL").groupBy(
        "setting", "category", "color_key").agg(
        F.coalesce(F.sum("exact").cast("double"), F.sum("real"), F.lit(0.0)).alias("value"))
    return sums.join(names, "setting").drop("setting")


def chart_swapped_stacked(spark: SparkSession, root: str) -> DataFrame:
    """Horizontal bars of every saved chart that has its category on y."""
    use_utc(spark)
    panels = read_table(spark, root, "panel_specs").where(is_json_object(F.col("spec"))).select(
        "spec_id", "source_table", F.from_json("spec", SWAPPED_SPEC).alias("s")).where("s.chart_type = 'swapped_main'")
    charts = panels.select(
        "spec_id", "source_table", F.col("s.yAxis.mark").alias("mark"), F.col("s.yAxis.field").alias("category_field"),
        F.col("s.xAxis.color_by.field").alias("color_field"), F.col("s.xAxis.field").alias("value_field"),
        F.coalesce("s.xAxis.aggregate", F.lit("sum")).alias("aggregate"),
        (F.col("s.xAxis.color_by.sort") == "descending").alias("descending"))
    # However many charts are saved, their distinct settings are bounded by the columns of the sources.
    wanted = charts.select("source_table", *SETTINGS).distinct().collect()
    values = reduce(DataFrame.unionByName, [
        bar_values(read_table(spark, root, name), [tuple(row)[1:] for row in wanted if row.source_table == name])
        .withColumn("source_table", F.lit(name)) for name in SOURCES])
    same = [charts[name].eqNullSafe(values[name]) for name in ("source_table", *SETTINGS)]
    rows = charts.join(values, same).select("spec_id", "mark", "descending", "category", "color_key", "value")
    return horizontal_bars(rows, "category", F.col("mark"), ["spec_id"], F.col("descending")).select(
        "spec_id", "mark", "category", "color_key", "value", "x_start", "x_end")
