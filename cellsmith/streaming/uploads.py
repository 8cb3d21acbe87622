"""Streaming ingestion of uploaded rows into a raw table.

Upload files land in a folder in any order. A file stream appends every new
file's rows, unchanged, to the ``uploads_raw`` Parquet table. The file sink
commits each micro batch in its metadata log together with the checkpoint,
so a job stopped at any point and restarted from its checkpoint neither loses
nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def start_ingest(spark: SparkSession, source: str, schema: StructType | str, table: str,
                 checkpoint: str, files_per_batch: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Append the rows of every file arriving under ``source`` to ``table``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    rows = reader.parquet(source)
    writer = rows.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint).option("path", table)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The table as committed by the stream (the sink's log decides which
    files belong to it)."""
    return spark.read.parquet(table)
