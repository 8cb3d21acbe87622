"""Saved dashboards and table cells, refreshed together over whole sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.operators.dashboards import chart_settings, draw_charts
from cellsmith.operators.specs import is_json_object
from cellsmith.operators.table_cells import summarize_views
from cellsmith.plans.metadata import RUN_LOG_KINDS
from cellsmith.session import stable, use_utc
from cellsmith.sources.files import read_table

CALCULATIONS = "struct<calculations: array<struct<column: string, calculation_type: string>>>"
CHART_SOURCES = ("cell_runs", "orders", "events")


def latest_specs(specs: DataFrame) -> DataFrame:
    """Each cell's latest saved version, where it is one JSON object: cell_id, spec_id, cell_type, source_table, spec."""
    latest = F.max_by(F.struct("spec_id", "cell_type", "source_table", "spec"), F.struct("updated_at", "spec_id"))
    return specs.groupBy("cell_id").agg(latest.alias("v")).select("cell_id", "v.*").where(is_json_object(F.col("spec")))


def saved_chart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The data of every saved dashboard chart, from its latest settings: its groups, slices or bins with their values."""
    use_utc(spark)
    # Stored once: the settings are small, and parsing them anew for each use would take longer than the charts.
    charts = stable(chart_settings(latest_specs(read_table(spark, root, "panel_specs"))), "charts")
    drawn = [draw_charts(read_table(spark, root, name), charts.where(F.col("source_table") == name)) for name in CHART_SOURCES]
    return reduce(DataFrame.unionByName, drawn).select(
        "cell_id", "spec_id", "chart_type", "facet", "category", "color_key", "bin_start", "value")


def saved_table_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The column summaries under every saved table of run logs, each over the rows that the table's latest filters keep."""
    use_utc(spark)
    tables = latest_specs(read_table(spark, root, "view_specs")).where("cell_type = 'table' AND source_table = 'cell_runs'")
    parsed = tables.select("cell_id", "spec_id", F.coalesce(F.get_json_object("spec", "$.filters"), F.lit("[]")).alias("filters"),
                           F.from_json("spec", CALCULATIONS)["calculations"].alias("calculations"))
    parsed = stable(parsed.where(F.size("calculations") > 0), "table-cells")
    # Filters come to the driver to be compiled: one text for each distinct chain that is saved.
    chains = [row[0] for row in parsed.select("filters").distinct().orderBy("filters").collect()]
    numbers = spark.createDataFrame(list(enumerate(chains)), "view int, filters string")
    wanted = parsed.join(numbers, "filters").select("view", "cell_id", "spec_id", F.posexplode("calculations").alias("calc_index", "c")).select(
        "view", "cell_id", "spec_id", "calc_index", F.col("c.column").alias("column_name"), "c.calculation_type")
    return summarize_views(read_table(spark, root, "cell_runs"), chains, wanted, RUN_LOG_KINDS).drop("view").select(
        "cell_id", "spec_id", "calc_index", "column_name", "calculation_type", "kept_rows", "number", "text")
