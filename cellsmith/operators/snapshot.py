"""Result snapshots: reuse a query's result while it is fresh.

A result is stored as Parquet under ``<root>/<sha256(source + query)>``, each
version in its own folder, with a one-row marker naming the current version
and when it was written; a refresh never rewrites a version someone may read. A later run with the same source
and query reads the snapshot back while it is younger than the time to live
(default 3,600 s) and recomputes it otherwise. Results over in-memory frames
are never snapshotted, since their content is not identified by the query.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_TTL_SECONDS = 3600


def snapshot_key(query: str, source: str) -> str:
    return hashlib.sha256(f"{source}\n{query}".encode("utf-8")).hexdigest()


def _current(spark: SparkSession, marker: str) -> tuple[datetime, str] | None:
    try:
        row = spark.read.json(marker).first()
    except AnalysisException:
        return None
    if row is None:
        return None
    return datetime.fromisoformat(row["written_at"]), row["location"]


def materialize(spark: SparkSession, root: str, query: str, source: str,
                compute: Callable[[], DataFrame], ttl_seconds: int = DEFAULT_TTL_SECONDS,
                now: datetime | None = None, source_kind: str = "file") -> tuple[DataFrame, str]:
    """The query's result and 'hit' (read from a fresh snapshot), 'miss'
    (computed and stored) or 'bypass' (frame sources)."""
    if source_kind == "dataframe":
        return compute(), "bypass"
    now = now or datetime.now(timezone.utc)
    base = f"{root.rstrip('/')}/{snapshot_key(query, source)}"
    current = _current(spark, f"{base}/marker")
    if current is not None and (now - current[0]).total_seconds() < ttl_seconds:
        return spark.read.parquet(current[1]), "hit"
    location = f"{base}/data-{uuid.uuid4().hex}"
    compute().write.parquet(location)
    spark.createDataFrame([(now.isoformat(), location, source, query)],
                          "written_at string, location string, source string, query string") \
        .coalesce(1).write.mode("overwrite").json(f"{base}/marker")
    return spark.read.parquet(location), "miss"
