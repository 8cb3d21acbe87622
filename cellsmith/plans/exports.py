"""Export and snapshot jobs over the run log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.operators import exports, snapshot
from cellsmith.operators.conditions import apply_filters
from cellsmith.operators.sqlcells import run_sql
from cellsmith.plans.run_logs import SQL_AGGREGATES, runs
from cellsmith.session import output_location
from cellsmith.sources.files import read_delimited, table_path

ERROR_VIEW = [{"column": "status", "operator": "eq", "value": "ERROR"}]
ERROR_TITLE = "Errors: Q2/2026 <all>!"


def export_view_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the unpaged error view of the run log as a CSV folder named
    from its title, and read the folder back as text."""
    view = apply_filters(runs(spark, root), ERROR_VIEW) \
        .select("run_id", "notebook_id", "started_at", "error_message")
    folder = output_location(spark, "exports")
    path = exports.export_csv(view, folder, ERROR_TITLE, [F.col("started_at"), F.col("run_id")])
    back = read_delimited(spark, path, ",")
    return back.select(F.lit(os.path.basename(path)).alias("file_name"), *back.columns)


def export_view_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """One workbook of scheduled runs per notebook, with a manifest."""
    view = runs(spark, root).where(F.col("run_context") == "scheduled_runs")
    folder = output_location(spark, "workbooks")
    manifest = exports.export_workbooks(view, folder, "notebook_id", ["started_at", "run_id"],
                                        title="Runs {key}")
    # Writing the manifest runs the export exactly once; later reads reuse it.
    manifest.write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest").select(
        F.col("group_key").cast("bigint").alias("notebook_id"), "file_name", "data_rows")


def snapshot_result(spark: SparkSession, root: str) -> DataFrame:
    """The rollup report over the run log through a snapshot: the first run
    stores it, the second reads it back; rows carry the second status."""
    source = table_path(root, "cell_runs")
    store = output_location(spark, "snapshots")

    def compute() -> DataFrame:
        return run_sql(spark, SQL_AGGREGATES, tables={"cell_runs": runs(spark, root)})

    _, first = snapshot.materialize(spark, store, SQL_AGGREGATES, source, compute)
    result, second = snapshot.materialize(spark, store, SQL_AGGREGATES, source, compute)
    return result.withColumn("first_status", F.lit(first)).withColumn("cache_status", F.lit(second))
