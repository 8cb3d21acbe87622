"""In-memory frames as named SQL sources.

A frame registered under a name is queried through the session's SQL engine.
Registration replaces an earlier frame of the same name, and results are
never served from a cache, so a changed frame is always read afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_frame(df: DataFrame, name: str) -> None:
    df.createOrReplaceTempView(name)


def query_frame(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as ``name`` and run ``sql`` against it."""
    register_frame(df, name)
    return spark.sql(sql)
