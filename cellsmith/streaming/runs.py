"""Streaming monitor of notebook runs: hourly run counts by status.

Log rows arrive in ``logged_at`` order, up to 14 days after the run started,
and a row can be delivered twice. The stream keeps each run once (stateful
de-duplication on run_id bounded by a watermark on ``started_at``), counts
runs per UTC hour of start and status, and emits updated counts every micro
batch. Each batch's updates are written to their own folder, so a batch
replayed after a restart overwrites itself instead of adding rows; the
current result is the latest update of every (hour, status).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LATE_AFTER = "1 hour"
# Rows may arrive up to 14 days after they start; one more day of slack keeps
# the latest allowed rows above the watermark.
WATERMARK_DELAY = "15 days"


def hourly_status_counts(runs: DataFrame, watermark_delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming (or batch) frame of hour, status, runs and late_runs, with
    every run counted once."""
    once = (runs.select("run_id", "status", "started_at", "logged_at")
            .withWatermark("started_at", watermark_delay)
            .dropDuplicates(["run_id", "started_at"]))
    late = F.col("logged_at") > F.col("started_at") + F.expr(f"INTERVAL {LATE_AFTER}")
    counts = once.groupBy(F.window("started_at", "1 hour").alias("w"), F.col("status")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(late).alias("late_runs"))
    return counts.select(F.col("w.start").alias("hour"), "status", "runs", "late_runs")


def start_monitor(runs: DataFrame, table: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run the monitor, writing each micro batch's updated counts to
    ``<table>/batch_id=<n>`` (idempotent on replay)."""
    updates = hourly_status_counts(runs)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_counts(spark: SparkSession, table: str) -> DataFrame:
    """The latest count of every (hour, status) over all written batches."""
    updates = spark.read.parquet(table)
    latest = F.row_number().over(Window.partitionBy("hour", "status").orderBy(F.col("batch_id").desc()))
    return updates.withColumn("__n", latest).where(F.col("__n") == 1) \
        .select("hour", "status", "runs", "late_runs")
