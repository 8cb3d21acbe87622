"""Filters, styles, unique, sorts, pages and selections on small built rows."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cellsmith.operators import selections
from cellsmith.operators.conditions import apply_filters, style_tags
from cellsmith.operators.views import page, sort_keys, table_view, with_positions


def ids(df, col="id"):
    return sorted(r[col] for r in df.select(col).collect())


@pytest.fixture()
def port_calls(spark):
    return spark.createDataFrame(
        [(11, "tanker", 410), (12, "ferry", 35), (13, "ferry", 120), (14, "barge", None), (15, "tanker", 90),
         (16, None, 35)], "id bigint, ship string, tonnes bigint")


def test_conditions_as_objects_or_text(spark):
    ports = spark.createDataFrame([(7, "Oslo"), (8, "Bergen"), (9, "oslo"), (10, "Oslo")], "id bigint, port string")
    conditions = [{"column": "port", "operator": "eq", "value": "Oslo"}]
    for given in (conditions, json.dumps(conditions)):
        assert ids(apply_filters(ports, given)) == [7, 10]


def where(column, operator, value, conjunction="and"):
    return {"column": column, "operator": operator, "value": value, "conjunction": conjunction}


def test_conditions_fold_from_left_to_right(port_calls):
    # The tonnage binds both kinds of ship; with SQL's precedence, the heavy ferry would stay.
    light = [where("ship", "eq", "ferry", "or"), where("ship", "eq", "tanker"), where("tonnes", "lt", "100")]
    assert ids(apply_filters(port_calls, light)) == [12, 15]


@pytest.mark.parametrize("skipped", [
    where("berth", "eq", "4"), where("tonnes", "gt", "many"), where("ship", "gt", "3")])
def test_a_skipped_condition_takes_its_conjunction_along(port_calls, skipped):
    assert ids(apply_filters(port_calls, [where("ship", "startsWith", "f", "or"), skipped,
                                          where("ship", "eq", "barge")])) == [12, 13, 14]


@pytest.mark.parametrize(("operator", "value", "kept"), [
    ("gte", "89.5", [11, 13, 15]), ("lt", "35.5", [12, 16]), ("eq", "35.5", []), ("eq", " 1.2e2 ", [13])])
def test_fractions_compare_with_whole_numbers(port_calls, operator, value, kept):
    assert ids(apply_filters(port_calls, [where("tonnes", operator, value)])) == kept


def test_whole_number_filters_reach_the_scan(spark, tmp_path, port_calls):
    port_calls.write.parquet(f"{tmp_path}/calls")
    heavy = apply_filters(spark.read.parquet(f"{tmp_path}/calls"), [where("tonnes", "gte", "100")])
    assert "GreaterThanOrEqual(tonnes,100)" in heavy._jdf.queryExecution().executedPlan().toString()
    assert ids(heavy) == [11, 13]


def test_empty_null_and_blank(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "x")], "id bigint, s string")
    assert ids(apply_filters(df, [{"column": "s", "operator": "empty"}])) == [1, 2]
    assert ids(apply_filters(df, [{"column": "s", "operator": "notEmpty"}])) == [3, 4]
    assert ids(apply_filters(df, [{"column": "s", "operator": "null"}])) == [1]
    assert ids(apply_filters(df, [{"column": "s", "operator": "notNull"}])) == [2, 3, 4]


def test_regex_contains_and_invalid_pattern(spark):
    df = spark.createDataFrame([(1, "urgent"), (2, "Urgent"), (3, "café"), (4, None), (5, "a.b")],
                               "id bigint, note string")
    assert ids(apply_filters(df, [{"column": "note", "operator": "contains", "value": "urgent|caf[eé]"}])) == [1, 3]
    assert ids(apply_filters(df, [{"column": "note", "operator": "contains", "value": "[unclosed"}])) == []
    assert ids(apply_filters(df, [{"column": "note", "operator": "contains", "value": "a.b"}])) == [5]


def test_boolean_words(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id bigint, b boolean")
    for word, want in (("Y", [1]), ("yes", [1]), ("1", [1]), ("T", [1]), ("no", [2]), ("maybe", [2])):
        assert ids(apply_filters(df, [{"column": "b", "operator": "eq", "value": word}])) == want
    assert ids(apply_filters(df, [{"column": "b", "operator": "true"}])) == [1]
    assert ids(apply_filters(df, [{"column": "b", "operator": "false"}])) == [2]


def test_date_filters_use_whole_utc_days(spark):
    utc = timezone.utc
    df = spark.createDataFrame(
        [(1, datetime(2026, 3, 14, 23, 59, 59, tzinfo=utc)), (2, datetime(2026, 3, 15, 0, 0, tzinfo=utc)),
         (3, datetime(2026, 3, 15, 23, 59, 59, tzinfo=utc)), (4, datetime(2026, 3, 16, tzinfo=utc)),
         (5, None)], "id bigint, ts timestamp")
    assert ids(apply_filters(df, [{"column": "ts", "operator": "eq", "value": "2026-03-15"}])) == [2, 3]
    assert ids(apply_filters(df, [{"column": "ts", "operator": "before", "value": "03/15/2026"}])) == [1]
    assert ids(apply_filters(df, [{"column": "ts", "operator": "after", "value": "2026-03-15"}])) == [4]
    assert ids(apply_filters(df, [{"column": "ts", "operator": "after", "value": "2026-02-30"}])) == [1, 2, 3, 4, 5]


def test_unique_keeps_values_seen_once(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None), (5, None), (6, "c")],
                               "id bigint, code string")
    assert ids(apply_filters(df, [{"column": "code", "operator": "unique", "conjunction": "or"}])) == [1, 6]


def test_styles_travel_with_rows(spark):
    df = spark.createDataFrame([(1, "EMEA", None), (2, "NA", "5"), (3, "LATAM", ""), (4, "x", "1")],
                               "id bigint, region string, amount string")
    rules = [{"rule_id": "r1", "color": "#FFCC00", "conditions": [{"column": "region", "operator": "eq", "value": "EMEA"}]},
             {"rule_id": "r2", "conditions": [{"column": "amount", "operator": "empty"}]},
             {"rule_id": "r3", "conditions": []},
             {"rule_id": "r4", "color": "#00AA00", "column": "region",
              "conditions": [{"operator": "startsWith", "value": "N", "conjunction": "or"},
                             {"operator": "startsWith", "value": "L"}]}]
    got = {r["id"]: [(s["rule_id"], s["color"]) for s in r["styles"]]
           for r in df.select("id", style_tags(df, rules).alias("styles")).collect()}
    assert got == {1: [("r1", "#FFCC00"), ("r2", "#FFFFFF")], 2: [("r4", "#00AA00")],
                   3: [("r2", "#FFFFFF"), ("r4", "#00AA00")], 4: []}


def test_sort_nulls_first_both_ways_and_unknown_column(spark):
    df = spark.createDataFrame([(1, "c"), (2, None), (3, "a"), (4, "b")], "id bigint, v string")
    asc = with_positions(df, sort_keys(df, {"column": "v", "direction": "asc"}, ["id"]))
    desc = with_positions(df, sort_keys(df, {"column": "v", "direction": "desc"}, ["id"]))
    unknown = with_positions(df, sort_keys(df, {"column": "nope", "direction": "desc"}, ["id"]))

    def order(d):
        return [r["id"] for r in d.orderBy("position").collect()]

    assert order(asc) == [2, 3, 4, 1]
    assert order(desc) == [2, 1, 4, 3]
    assert order(unknown) == [1, 2, 3, 4]


def test_positions_match_a_single_task_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    got = with_positions(df.repartition(7), [F.col("k").desc(), F.col("id").asc()])
    want = df.selectExpr("row_number() over (order by k desc, id) as position", "k", "id")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_page_with_total(spark):
    df = spark.range(0, 500).select(F.col("id").alias("x"))
    rows = page(df, [F.col("x").desc()], offset=20, limit=10).orderBy("position").collect()
    assert [r["x"] for r in rows] == list(range(479, 469, -1))
    assert [r["position"] for r in rows] == list(range(21, 31))
    assert {r["total_rows"] for r in rows} == {500}


def test_filter_then_sort_view(spark):
    df = spark.createDataFrame([("X", 50), ("Y", 60), ("X", 30), ("Y", 80), ("X", 10)], "grp string, score bigint")
    view = table_view(df, [{"column": "grp", "operator": "eq", "value": "X"}],
                      sort={"column": "score", "direction": "asc"}, tie_break=["score"])
    assert [r["score"] for r in view.orderBy("position").collect()] == [10, 30, 50]


def test_brushes(spark):
    df = spark.createDataFrame([(1, 100), (2, 2000), (3, 5000), (4, 5001), (5, None)], "id bigint, d bigint")
    assert ids(selections.brush_number(df, "d", [5000, 100, 2000], "keep")) == [1, 2, 3]
    assert ids(selections.brush_number(df, "d", [5000, 100], "remove")) == [4]
    text = spark.createDataFrame([(1, "APAC"), (2, "EMEA"), (3, "LATAM"), (4, "NA"), (5, " EMEA "),
                                  (6, "emea"), (7, ""), (8, None)], "id bigint, r string")
    assert ids(selections.brush_string(text, "r", "APAC", "LATAM")) == [1, 2, 3]


def test_brush_dates_with_epoch_bounds(spark):
    utc = timezone.utc
    df = spark.createDataFrame([(1, datetime(2026, 1, 31, 23, 0, tzinfo=utc)), (2, datetime(2026, 2, 1, tzinfo=utc)),
                                (3, datetime(2026, 3, 1, 23, 59, tzinfo=utc)), (4, datetime(2026, 3, 2, tzinfo=utc))],
                               "id bigint, ts timestamp")
    assert ids(selections.brush_date(df, "ts", "2026-02-01", 1772323200000)) == [2, 3]


def test_point_selection(spark):
    df = spark.createDataFrame([(i,) for i in (5, 3, 9)], "id bigint")
    order = [F.col("id").asc()]
    assert ids(selections.select_point(df, order, "id", 0, "remove")) == [5, 9]
    assert ids(selections.select_point(df, order, "id", 1, "keep")) == [5]
    assert ids(selections.select_point(df, order, "id", 3, "keep")) == [3, 5, 9]
    assert ids(selections.select_point(df, order, "id", 3, "remove")) == [3, 5, 9]


def test_set_operators_through_sql_entry_point(spark, sf001):
    from cellsmith.operators.sqlcells import run_sql
    from cellsmith.plans import run_logs
    tables = {"cell_runs": run_logs.runs(spark, sf001)}
    fast = run_sql(spark, run_logs.SQL_SET_OPS, tables=tables)
    operators = run_sql(spark, run_logs.SQL_SET_OPS_WITH_OPERATORS, tables=tables)
    assert fast.exceptAll(operators).count() == 0 and operators.exceptAll(fast).count() == 0
