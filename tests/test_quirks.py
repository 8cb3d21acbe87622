"""Behaviours chosen deliberately where the notebook product was inconsistent."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellsmith.functions.records import flatten
from cellsmith.operators import catalog, charts, summaries
from cellsmith.operators.conditions import apply_filters
from cellsmith.operators.sqlcells import UndefinedName, run_cells, run_sql
from cellsmith.streaming import uploads as upload_ingest


def test_numeric_filters_apply_to_decimals(spark):
    df = spark.createDataFrame([(1, Decimal("1.50")), (2, Decimal("2.25"))], "id int, amount decimal(10,2)")
    assert [r["id"] for r in apply_filters(df, [{"column": "amount", "operator": "gt", "value": "2"}]).collect()] == [2]


def test_both_percent_spellings_select_shares():
    assert charts.wants_percent("percent") and charts.wants_percent("percentage")
    assert not charts.wants_percent("value")


def test_nested_values_export_as_json_with_nulls(spark):
    df = spark.createDataFrame([(["a", None], {"k": None}, datetime(2026, 1, 2, 3, 4, tzinfo=timezone.utc)),
                                (None, None, None)],
                               "tags array<string>, meta map<string,string>, at timestamp")
    rows = flatten(df).collect()
    assert json.loads(rows[0]["tags"]) == ["a", None] and json.loads(rows[0]["meta"]) == {"k": None}
    assert rows[0]["at"] == datetime(2026, 1, 2, 3, 4) and rows[1]["tags"] is None


def test_weeks_start_on_monday(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 8, 23, 0, tzinfo=timezone.utc),)], "ts timestamp")  # a Sunday
    assert df.select(charts.time_bucket(F.col("ts"), "week")).first()[0] == date(2026, 3, 2)


@pytest.mark.parametrize("name,want", [
    ("interval", "STRING"), ("point", "STRING"), ("Nullable(Int64)", "NUMBER"),
    ("LowCardinality(Nullable(String))", "STRING"), ("TIMESTAMP_NTZ(9)", "DATE"),
    ("numeric(12,2)", "NUMBER"), ("double precision", "NUMBER"), ("bool", "BOOLEAN"),
    ("ARRAY<STRING>", "STRING"), ("DateTime64(3)", "DATE"),
])
def test_type_names_match_whole_words(spark, name, want):
    df = spark.createDataFrame([(name,)], "t string")
    assert df.select(catalog.logical_type(F.col("t"))).first()[0] == want


def test_template_values_are_bound_not_pasted(spark):
    df = spark.createDataFrame([("a",), ("x' OR '1'='1",)], "ctx string")
    got = run_sql(spark, "SELECT count(*) AS n FROM t WHERE ctx = {{ ctx }}",
                  {"ctx": "x' OR '1'='1"}, tables={"t": df}).first()["n"]
    assert got == 1
    with pytest.raises(UndefinedName):
        run_sql(spark, "SELECT * FROM t WHERE ctx = {{ missing }}", {}, tables={"t": df})
    with pytest.raises(UndefinedName):
        run_cells(spark, [("b", "SELECT * FROM {{ a }}"), ("a", "SELECT 1 AS x")])


def test_two_calculations_on_one_column_both_survive(spark):
    df = spark.createDataFrame([("1",), ("3",), (None,)], "v string")
    got = {r["calculation"]: r["value"] for r in summaries.summarize(
        df, [("v", summaries.SUM), ("v", summaries.MEAN), ("v", "Not a calculation")]).collect()}
    assert got == {"Sum": "4.0", "Mean": "2.0", "Not a calculation": None}


def test_ingest_survives_a_restart_without_loss_or_repeats(spark, tmp_path):
    schema = "row_id bigint, note string"
    inbox = tmp_path / "inbox"
    table, checkpoint = str(tmp_path / "raw"), str(tmp_path / "cp")
    for i in range(4):
        rows = [(i * 10 + k, f"n{k}") for k in range(10)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        os.makedirs(inbox, exist_ok=True)
        for name in os.listdir(tmp_path / f"stage{i}"):
            if name.endswith(".parquet"):
                os.rename(tmp_path / f"stage{i}" / name, inbox / f"file{i}.parquet")
        if i in (1, 3):
            upload_ingest.start_ingest(spark, str(inbox), schema, table, checkpoint,
                                       files_per_batch=1).awaitTermination()
    got = sorted(r["row_id"] for r in upload_ingest.read_ingested(spark, table).collect())
    assert got == list(range(40))
