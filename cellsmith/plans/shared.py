"""Jobs over the shared document and event tables: the same notebook
operators applied to free text and to an event stream's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.functions.text import redact_secrets
from cellsmith.operators import charts
from cellsmith.session import use_utc
from cellsmith.sources.files import read_table


def redact_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document text and page body with URI credentials, key=value
    secrets, JSON secrets and key blocks scrubbed, and whether it changed."""
    use_utc(spark)
    docs = read_table(spark, root, "documents").select(
        F.lit("documents").alias("source"), F.col("doc_id").alias("id"), F.col("text").alias("raw"))
    pages = read_table(spark, root, "pages").select(
        F.lit("pages").alias("source"), F.col("page_id").alias("id"), F.col("html").alias("raw"))
    both = docs.unionByName(pages)
    scrubbed = redact_secrets(F.col("raw"))
    return both.select("source", "id", scrubbed.alias("redacted"),
                       (scrubbed != F.coalesce(F.col("raw"), F.lit(""))).alias("changed"))


def events_weekly_stacked(spark: SparkSession, root: str) -> DataFrame:
    """Weekly event value totals stacked by event type (Monday weeks, UTC),
    with each segment's start and end and the week label."""
    use_utc(spark)
    events = read_table(spark, root, "events")
    week = charts.time_bucket(F.col("ts"), "week")
    values = (events.where(F.col("ts").isNotNull())
              .groupBy(week.alias("week"), charts.color_key(F.col("event_type")).alias("color_key"))
              .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")))
    out = charts.stacked(values, "week")
    return out.select("week", charts.bucket_label(F.col("week"), "week").alias("week_label"),
                      "color_key", "value", "stack_start", "stack_end")


EVENTS_WEEKLY_STACKED_SQL = """
WITH v AS (
  SELECT CAST(date_trunc('week', ts) AS DATE) AS week,
         CASE WHEN event_type IS NULL OR event_type = '' THEN 'Unnamed' ELSE event_type END AS color_key,
         COALESCE(SUM(value), 0.0) AS value
  FROM events WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT week, strftime(week, '%b %d, %Y') AS week_label, color_key, value,
  COALESCE(SUM(value) OVER (PARTITION BY week, value < 0 ORDER BY color_key
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stack_start,
  COALESCE(SUM(value) OVER (PARTITION BY week, value < 0 ORDER BY color_key
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + value AS stack_end
FROM v
"""
