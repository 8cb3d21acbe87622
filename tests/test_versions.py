"""Tables that are saved in whole versions."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from cellsmith.operators import versions

SCHEMA = "batch_id long, write_mode string, key string, amount string"


@pytest.fixture()
def table(spark, scratch):
    location = f"{scratch}/table"
    versions.create(spark, location, spark.createDataFrame([], "key string, amount int").schema)
    return location


def keys(df):
    return sorted(row.key for row in df.collect())


def test_versions(spark, table):
    first = spark.createDataFrame([("a", 1), ("b", 2)], "key string, amount long")
    assert versions.read(spark, table).dtypes == [("key", "string"), ("amount", "int")]
    versions.save(first, table, "append")
    versions.save(first, table, "append")
    before = versions.read(spark, table)
    assert keys(before) == ["a", "a", "b", "b"] and versions.unused_folders(spark, table).count() == 0
    versions.save(first.where("key = 'b'"), table, "overwrite")
    assert keys(versions.read(spark, table)) == ["b"] and keys(before) == ["a", "a", "b", "b"]
    assert versions.unused_folders(spark, table).count() == 2
    versions.save(first.limit(0), table, "overwrite")
    assert versions.read(spark, table).count() == 0 and versions.read(spark, table).columns == ["key", "amount"]


def test_a_broken_save_changes_nothing(spark, table):
    rows = spark.range(1000).selectExpr("cast(id AS string) AS key", "id AS amount")
    versions.save(rows, table, "append")

    def break_off(batches):
        yield from batches
        raise RuntimeError("made up for the test")

    for mode in ("append", "overwrite"):
        with pytest.raises(PySparkException, match="made up for the test"):
            versions.save(rows.mapInArrow(break_off, rows.schema), table, mode)
        assert versions.read(spark, table).count() == 1000
    versions.save(rows, table, "overwrite")
    assert keys(versions.read(spark, table)) == keys(rows)


def test_missing_and_existing_tables(spark, table):
    with pytest.raises(LookupError):
        versions.read(spark, f"{table}-absent")
    with pytest.raises(FileExistsError):
        versions.create(spark, table, spark.range(1).schema)
