"""Horizontal charts of saved panels, workbooks on any folder, warehouse saves, and patterns judged by the matching engine."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.operators.catalog import search
from cellsmith.operators.charts import color_domain, horizontal_bars
from cellsmith.operators.conditions import apply_filters
from cellsmith.operators.exports import export_workbooks, workbook_name
from cellsmith.plans import panels
from cellsmith.sources.workbooks import sheet_rows


def bars(spark, mark, descending=False):
    values = spark.createDataFrame([("x", "a", 3.0), ("x", "b", -2.0), ("x", "c", 5.0), ("y", None, 0.0)],
                                   "category string, color_key string, value double")
    rows = horizontal_bars(values, "category", F.lit(mark), descending=F.lit(descending)).collect()
    return {(r["category"], r["color_key"]): (r["x_start"], r["x_end"]) for r in rows}


def test_horizontal_bars(spark):
    assert bars(spark, "grouped_bar") == {
        ("x", "a"): (0, 3), ("x", "b"): (0, -2), ("x", "c"): (0, 5), ("y", None): (0, 0)}
    assert bars(spark, "stacked_bar") == {
        ("x", "a"): (0, 3), ("x", "b"): (0, -2), ("x", "c"): (3, 8), ("y", None): (0, 0)}
    assert bars(spark, "stacked_bar", descending=True) == {
        ("x", "a"): (5, 8), ("x", "b"): (0, -2), ("x", "c"): (0, 5), ("y", None): (0, 0)}
    assert bars(spark, "full_stacked_bar") == {
        ("x", "a"): (0, 0.3), ("x", "b"): (0, -0.2), ("x", "c"): (0.3, 0.8), ("y", None): (None, None)}


def test_every_saved_swapped_chart_is_drawn(spark, sf001):
    drawn = {}
    for r in panels.chart_swapped_stacked(spark, sf001).collect():
        drawn.setdefault(r["spec_id"], {})[r["category"], r["color_key"]] = r["value"]
    want = {}
    for r in spark.read.parquet(f"{sf001}/panel_specs.parquet").collect():
        try:
            spec = json.loads(r["spec"])
        except ValueError:
            continue
        if spec.get("chart_type") != "swapped_main":
            continue
        source = spark.read.parquet(f"{sf001}/{r['source_table']}.parquet")
        x, y = spec["xAxis"], spec["yAxis"]["field"]
        color = (x.get("color_by") or {}).get("field")
        if not {x["field"], y, color or y} <= set(source.columns):
            continue
        own = want[r["spec_id"]] = {}
        for row in source.select(F.col(y).alias("y"), F.col(color or y).alias("c"), F.col(x["field"]).alias("v")).collect():
            if row["y"] is not None:
                key = row["y"], (row["c"] or "Unnamed") if color else None
                own[key] = own.get(key, 0) + (1 if x.get("aggregate") == "count" else float(row["v"] or 0))
    assert drawn.keys() == want.keys() and want
    for spec_id, values in want.items():
        assert drawn[spec_id].keys() == values.keys()
        assert all(abs(drawn[spec_id][k] - v) <= 1e-9 * max(1, abs(v)) for k, v in values.items())


def test_workbooks_reach_a_folder_given_as_uri_and_split_long_groups(spark, tmp_path):
    rows = [(n, "a/b" if n % 4 else "ab", 9_100_000_000_000_000_001 if n % 2 else None) for n in range(20)]
    df = spark.createDataFrame(rows, "n int, team string, big bigint")
    manifest = export_workbooks(df, f"file:{tmp_path}/books", "team", ["n"], sheet_rows=10).collect()
    assert sorted((r["group_key"], r["data_rows"]) for r in manifest) == [("a/b", 5), ("a/b", 10), ("ab", 5)]
    assert sorted(os.listdir(tmp_path / "books")) == sorted(r["file_name"] for r in manifest)
    found = []
    for r in manifest:
        header, *body = sheet_rows((tmp_path / "books" / r["file_name"]).read_bytes(), "Sheet1")
        assert header == ["n", "team", "big"] and len(body) == r["data_rows"]
        found += [(int(n), team, int(big) if big else None) for n, team, big in (row + [None] * (3 - len(row)) for row in body)]
    assert sorted(found) == sorted(rows)


def test_workbook_names_differ_where_cleaned_titles_meet():
    assert workbook_name("Runs 7") == "Runs 7.xlsx" and workbook_name("Runs 7", 1) == "Runs 7 (2).xlsx"
    assert len({workbook_name(t) for t in ("ab", "a/b", "a:b", "x" * 101, "x" * 102)}) == 5


def test_patterns_are_judged_by_the_engine_that_matches(spark):
    df = spark.createDataFrame([("é1",), ("22",)], "t string")

    def kept(pattern):
        return [r["t"] for r in apply_filters(df, [{"column": "t", "operator": "contains", "value": pattern}]).collect()]

    assert kept(r"\p{L}") == ["é1"] and kept("(?P<x>1)") == [] and kept("(") == []


def test_catalog_search_takes_text_literally(spark):
    nodes = spark.createDataFrame([(["ops"], "ops"), (["ops", "a.b"], "a.b")], "path array<string>, name string")
    assert [r["depth"] for r in search(nodes, "A.").collect()] == [2] and search(nodes, "a?b").count() == 0
    assert search(nodes, " * ").count() == 2 and search(nodes, None, max_depth=1).count() == 1


def test_color_positions_follow_code_points(spark):
    df = spark.createDataFrame([("b",), ("Z",), (None,), ("é",), ("b",)], "c string")
    assert [r["color_key"] for r in color_domain(df, "c").orderBy("position").collect()] == ["Unnamed", "Z", "b", "é"]
