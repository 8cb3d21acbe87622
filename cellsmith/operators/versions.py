"""Tables that are saved in whole versions: readers see the old rows until the new ones are complete.

Each save writes its rows to a folder of its own. When all of them are there, one small
row is added to the table's log of commits; it names the folders that make up the new
version. A save that breaks off leaves no commit, and so changes nothing. A task that Spark
runs again replaces its own output, because a folder's files are only moved into place once.
Nothing is ever deleted here: ``unused_folders`` lists what no version needs any more.

One save at a time: of two that start from the same version, the later commit wins.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.operators.conditions import qcol

COMMIT = "version long, saved_at timestamp, mode string, schema string, parts array<string>, receipts string"


def _commits(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(COMMIT).parquet(f"{location.rstrip('/')}/commits")


def _commit(spark: SparkSession, location: str, *values) -> None:
    row = spark.createDataFrame([(values[0], datetime.now(timezone.utc), *values[1:])], COMMIT)
    # One row in one file: it is there as a whole or not at all.
    row.coalesce(1).write.mode("append").parquet(f"{location.rstrip('/')}/commits")


def current(spark: SparkSession, location: str) -> Row | None:
    """The latest commit, or None where there is no table."""
    try:
        return _commits(spark, location).orderBy(F.col("version").desc(), F.col("saved_at").desc()).first()
    except AnalysisException:
        return None


def create(spark: SparkSession, location: str, schema: T.StructType) -> None:
    """Create an empty table with a schema that all later saves keep."""
    if current(spark, location) is not None:
        raise FileExistsError(location)
    _commit(spark, location, 0, "create", schema.json(), [], None)


def _existing(spark: SparkSession, location: str) -> tuple[Row, T.StructType]:
    commit = current(spark, location)
    if commit is None:
        raise LookupError(f"no table at {location}")
    return commit, T.StructType.fromJson(json.loads(commit.schema))


def read(spark: SparkSession, location: str) -> DataFrame:
    """The rows of the latest version. Later saves don't change what this frame reads."""
    commit, schema = _existing(spark, location)
    return spark.read.schema(schema).parquet(*commit.parts) if commit.parts else spark.createDataFrame([], schema)


def save(df: DataFrame, location: str, mode: str, receipts: DataFrame | None = None) -> None:
    """Append ``df`` or put it in place of all rows, cast to the table's columns; ``receipts`` are kept with the version."""
    spark = df.sparkSession
    commit, schema = _existing(spark, location)
    part = f"{location.rstrip('/')}/parts/{uuid.uuid4().hex}"
    df.select(*[qcol(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(part)
    told = None
    if receipts is not None:
        told = f"{location.rstrip('/')}/receipts/{uuid.uuid4().hex}"
        receipts.write.parquet(told)
    parts = [*commit.parts, part] if mode == "append" else [part]
    _commit(spark, location, commit.version + 1, mode, commit.schema, parts, told)


def read_receipts(spark: SparkSession, location: str) -> DataFrame | None:
    """The receipts of the latest save, if it kept any."""
    told = _existing(spark, location)[0].receipts
    return None if told is None else spark.read.parquet(told)


def unused_folders(spark: SparkSession, location: str) -> DataFrame:
    """Folders of rows that earlier versions had and the latest one doesn't read."""
    parts = _commits(spark, location).select(F.explode("parts").alias("folder")).distinct()
    return parts.where(~F.col("folder").isin(current(spark, location).parts))
