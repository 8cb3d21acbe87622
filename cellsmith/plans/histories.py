"""What happened over time: runs that a cache would have served, and what changed settings did to runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsmith.functions.text import render_row_template
from cellsmith.operators.summaries import exact_quantiles
from cellsmith.operators.timelines import as_of, replay_cache
from cellsmith.session import stable, use_utc
from cellsmith.sources.files import read_table

CACHED_SOURCES = ("database", "database_table", "file")


def result_cache_replay(spark: SparkSession, root: str) -> DataFrame:
    """Runs over databases and files that a shared cache of an hour would have served, and from which earlier run."""
    use_utc(spark)
    log = read_table(spark, root, "cell_runs").where(F.col("source_type").isin(*CACHED_SOURCES))
    rendered = render_row_template(F.col("query_text"), F.col("params"))
    # As JSON with its nulls, no two different keys have the same text.
    parts = F.to_json(F.struct(rendered.alias("query"), "source_type", "connector_id"), {"ignoreNullFields": "false"})
    runs = log.select(F.sha2(parts, 256).alias("key"), F.col("run_id").alias("id"), F.col("started_at").alias("time"),
                      F.coalesce(F.col("rows_returned") > 0, F.lit(False)).alias("stores")).distinct()
    return replay_cache(runs).select(F.col("id").alias("run_id"), "outcome", "served_by")


def spec_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Runs, errors and the typical duration under each saved version of a cell's settings, beside the version before."""
    use_utc(spark)
    numbered = Window.partitionBy("cell_id").orderBy("updated_at", "spec_id")
    specs = stable(read_table(spark, root, "view_specs").select(
        "spec_id", "cell_id", "updated_at", F.row_number().over(numbered).alias("version")), "spec-versions")
    runs = read_table(spark, root, "cell_runs").select("run_id", "cell_id", "started_at", "status", "duration_ms").distinct()
    under = stable(as_of(runs.join(specs, "cell_id", "left_semi"), specs, "cell_id", "started_at", "updated_at", ["spec_id"],
                         F.col("spec_id"), "spec_id").where("spec_id IS NOT NULL"), "runs-by-version")
    counts = under.groupBy("spec_id").agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "ERROR").alias("errors"))
    medians = exact_quantiles(under, ["spec_id"], "duration_ms", {"median_ms": 0.5})
    found = specs.join(counts, "spec_id", "left").join(medians, "spec_id", "left")
    before = found.select("cell_id", (F.col("version") + 1).alias("version"), F.col("median_ms").alias("prev_median_ms"))
    return found.join(before, ["cell_id", "version"], "left").select(
        "spec_id", "cell_id", "version", F.coalesce("runs", F.lit(0)).alias("runs"), F.coalesce("errors", F.lit(0)).alias("errors"),
        "median_ms", "prev_median_ms")


SPEC_CHANGE_IMPACT_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY updated_at, spec_id)::INT AS version FROM view_specs),
r AS (SELECT DISTINCT run_id, cell_id, started_at, status, duration_ms FROM cell_runs),
u AS (SELECT r.*, (SELECT max(version) FROM v WHERE v.cell_id = r.cell_id AND v.updated_at <= r.started_at) AS version FROM r),
s AS (SELECT v.spec_id, v.cell_id, v.version, count(u.run_id) AS runs, count(*) FILTER (WHERE u.status = 'ERROR') AS errors,
  median(u.duration_ms)::DOUBLE AS median_ms FROM v LEFT JOIN u ON u.cell_id = v.cell_id AND u.version = v.version GROUP BY ALL)
SELECT *, lag(median_ms) OVER (PARTITION BY cell_id ORDER BY version) AS prev_median_ms FROM s
"""
