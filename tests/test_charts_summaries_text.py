"""Chart datasets, summaries, KPI text, redaction, templates and profiling."""

from __future__ import annotations

import re
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cellsmith.functions import parsing
from cellsmith.functions.formatting import format_value
from cellsmith.operators import charts, kpi, profiling, summaries
from cellsmith.operators.summaries import exact_decimal_sums
from cellsmith.plans import run_logs, uploads


def test_stack_with_mixed_signs_and_zero_total(spark):
    values = spark.createDataFrame(
        [("x", "a", 5.0), ("x", "b", -3.0), ("x", "c", 2.0), ("x", "d", -1.0), ("z", "a", 0.0)],
        "x string, color_key string, value double")
    got = {(r["x"], r["color_key"]): (r["stack_start"], r["stack_end"])
           for r in charts.stacked(values, "x").collect()}
    assert got[("x", "a")] == (0.0, 5.0) and got[("x", "c")] == (5.0, 7.0)
    assert got[("x", "b")] == (0.0, -3.0) and got[("x", "d")] == (-3.0, -4.0)
    full = {(r["x"], r["color_key"]): (r["stack_start"], r["stack_end"])
            for r in charts.full_stacked(values, "x").collect()}
    assert full[("x", "c")] == (5 / 11, 7 / 11)
    assert full[("z", "a")] == (None, None)


@pytest.mark.parametrize("values,want", [
    ([0, 37, 100], {(0, 10): 1, (30, 40): 1, (90, 100): 1}),  # max on an edge closes the last bin
    ([3, 103], {(0, 10): 1, (100, 110): 1}),                    # 11 bins when edges align
    ([7, 7, 7], {(7, 7): 3}),                                   # constant column
    ([0.1, 0.3, 0.35], {(0.1, 0.15): 1, (0.3, 0.35): 2}),      # step 0.05; max closes [0.3, 0.35]
])
def test_histogram_round_bins(spark, values, want):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = {(round(r["bin_start"], 9), round(r["bin_end"], 9)): r["count"]
           for r in charts.histogram(df, "v", max_bins=10).collect()}
    assert got == {(round(a, 9), round(b, 9)): n for (a, b), n in want.items()}


def test_bin_labels_are_shortest_decimals(spark):
    df = spark.createDataFrame([(0.0, 5000.0), (0.25, 0.5), (-1.5, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(charts.bin_label(F.col("a"), F.col("b"))).collect()] == \
        ["[0, 5000)", "[0.25, 0.5)", "[-1.5, 2)"]


def test_color_domain_slots(spark):
    df = spark.createDataFrame([(None,), ("",), ("b",), ("B",), (" b",), ("b",)], "c string")
    rows = {r["color_key"]: (r["position"], r["slot"], r["color"])
            for r in charts.color_domain(df, "c", series_index=7).collect()}
    assert list(sorted(rows, key=lambda k: rows[k][0])) == [" b", "B", "Unnamed", "b"]
    assert rows[" b"] == (0, 7, charts.PALETTE[7]) and rows["B"] == (1, 0, charts.PALETTE[0])


def test_budget_flags_and_keeps_every_row(spark):
    df = spark.range(0, 20001).select(F.col("id"), F.col("id").alias("y"), F.lit("s").alias("c"))
    out = charts.with_budget_status(df, 3)
    rows = out.collect()
    assert len(rows) == 20001 and {r["chart_status"] for r in rows} == {"OVERLOADED"}
    small = charts.with_budget_status(df.limit(10), 3).collect()
    assert len(small) == 10 and {r["chart_status"] for r in small} == {"SUCCESS"}


def test_summaries_tied_mode_even_median_and_nulls(spark):
    df = spark.createDataFrame([("g", 1), ("g", 2), ("g", 2), ("g", 1), ("g", 9), ("g", 10),
                                ("h", None)], "g string, v bigint")
    modes = {r["g"]: r["mode"] for r in df.groupBy("g").agg(
        F.mode("v", deterministic=True).alias("mode")).collect()}
    assert modes == {"g": 1, "h": None}
    medians = {r["g"]: r["m"] for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert medians == {"g": 2.0, "h": None}


def test_summary_texts_and_empty_table(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("x",)], "s string")
    got = {(r["column_name"], r["calculation"]): r["value"] for r in summaries.summarize(
        df, [("s", summaries.PERCENT_EMPTY), ("s", summaries.PERCENT_NOT_EMPTY),
             ("s", summaries.COUNT_UNIQUE), ("s", summaries.COUNT_EMPTY)]).collect()}
    assert got[("s", "Percent empty")] == "25.00%" and got[("s", "Percent not empty")] == "75.00%"
    assert got[("s", "Count unique values")] == "4" and got[("s", "Count empty")] == "1"
    empty = spark.createDataFrame([], "s string")
    got = {r["calculation"]: r["value"] for r in summaries.summarize(
        empty, [("s", summaries.PERCENT_EMPTY), ("s", summaries.SUM), ("s", summaries.MEAN)]).collect()}
    assert got == {"Percent empty": "0.00%", "Sum": "0.0", "Mean": None}


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(v,) for v in ["1,234.50", "1e3", "n/a", "", " ", "-2.5", "+7", ".5"]], "a string")
    got = [r[0] for r in df.select(parsing.lenient_double(F.col("a"))).collect()]
    assert got == [None, 1000.0, None, None, None, -2.5, 7.0, None]


@pytest.mark.parametrize("value,fmt,decimals,want", [
    (1234.0, "plain", None, "1234.0"), (1234.5, "number", None, "1,234.50"), (1234.0, "number", None, "1,234"),
    (0.125, "number", None, "0.12"), (2.675, "number", None, "2.67"), (0.125, "percent", None, "12.50%"),
    (12.0, "percent", None, "1200%"), (1234.56, "number", 1, "1,234.6"), (None, "number", None, "None"),
])
def test_kpi_format(spark, value, fmt, decimals, want):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(format_value(F.col("v"), fmt, decimals)).first()[0] == want


@pytest.mark.parametrize("main,base,ctype,want", [
    (150.0, 100.0, "compare_percent", (0.5, "50%", "up")),
    (100.0, 0.0, "compare_percent", (0.0, "N/A", "none")),
    (50.0, -100.0, "compare_percent", (-1.5, "150%", "up")),
    (100.0, 112.5, "compare_percent", (-12.5 / 112.5, "11.1%", "down")),
    (100.0, 98.5, "absolute_change", (1.5, "1.50", "up")),
    (100.0, 98.5, "compare_value", (98.5, "98.50", "up")),
    (None, 1.0, "compare_value", (0.0, "Error", "none")),
])
def test_kpi_compare(spark, main, base, ctype, want):
    df = spark.createDataFrame([(main, base)], "m double, b double")
    r = df.select(kpi.compare(F.col("m"), F.col("b"), ctype).alias("c")).first()["c"]
    assert (pytest.approx(r["value"]), r["formatted"], r["direction"]) == (pytest.approx(want[0]), want[1], want[2])


# Made-up credentials, and what is left of each message.
REDACTED = [
    ("open postgres://bob:pw1@db:5432/x failed", "open postgres://***:***@db:5432/x failed"),
    ("http://host/path has no login", "http://host/path has no login"),
    ("PASSWORD=upper, Api-Key: k1 xapikey=stays", "PASSWORD=***, Api-Key: *** xapikey=stays"),
    ('{"db_password": "p q", "user": "u"}', '{"db_password": "***", "user": "u"}'),
    ("a -----BEGIN RSA PRIVATE KEY-----\nMIIE\n-----END RSA PRIVATE KEY----- b", "a -----REDACTED PRIVATE KEY----- b"),
    (None, ""), ("", ""), ("a" * 80_000, "a" * 80_000),
    ("see a://b/c://u:p q@h, 1+x://u:p@ and 12://u:p@", "see a://b/c://***:***@h, 1+x://***:***@ and 12://u:p@"),
    ("mail@x.org then a://b:c", "mail@x.org then a://b:c"),
    ('"my token": "a", "token" "b", "x":"token"', '"my token": "***", "token" "b", "x":"token"'),
    ("-----BEGIN A-----x-----END A-----y-----begin b-----", "-----REDACTED PRIVATE KEY-----y-----begin b-----"),
]
# Made-up texts that ask for a closing mark again and again, and never have it.
ENDLESS = ["a://b:", "-----BEGIN A-----", '"token token ', "token ", "x://", "token: , ", "a.", '"token":']


def test_long_decimals_count_in_full(spark):
    rows = [("a", "12345678901234567890123456789012345"), ("a", "0.00000000000000000001"), ("b", "1000000000000000000"), ("b", "-999999999999999999.5"),
            ("c", "1e3"), ("c", None), ("d", "-" + "9" * 60), ("d", "+" + "9" * 60), ("e", "-0.25"), ("e", "1"), (None, "007.50")]
    found = exact_decimal_sums(spark.createDataFrame(rows, "k string, amount string"), ["k"], "amount").collect()
    assert {row.k: row.value for row in found} == {"a": 12345678901234567890123456789012345.0, "b": 0.5, "d": 0.0, "e": 0.75, None: 7.5}


DATE_TEXTS = ["2026-03-15", "2026-3-5", "2026-02-30", "2026-03-15T10:11:12.123456+0000", "03/15/2026",
              "15/03/2026", "13/13/2026", "2026/03/15", "March 15, 2026", "march 5, 2026", "Mar 15, 2026",
              "15 Mar 2026", "15 March 2026", "2026-03-15 10:11:12", "2026-03-15 10:11:12.5",
              "2026/03/15 1:2:3", "03/15/2026 23:59:59", "15/03/2026 24:00:00", " 1/2/2026", "x", ""]
FORMATS = [fmt for fmt, _, _ in parsing.DATE_LAYOUTS]


def python_is_date(text):
    for fmt in FORMATS:
        try:
            datetime.strptime(text, fmt)
            return True
        except ValueError:
            continue
    return False


def test_date_layouts_match_strptime(spark):
    df = spark.createDataFrame([(t,) for t in DATE_TEXTS], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", parsing.is_date_text(F.col("t")).alias("d")).collect()}
    assert got == {t: python_is_date(t) for t in DATE_TEXTS}


def python_type(values):
    values = [v for v in values if v is not None and v != ""]
    if not values:
        return "STRING"
    def num(v):
        try:
            float(v)
            return "_" not in v
        except ValueError:
            return False
    if all(num(v) for v in values):
        return "NUMBER"
    if all(python_is_date(v) for v in values):
        return "DATE"
    return "STRING"


def test_upload_profile_matches_brute_force(spark, sf001):
    got = {(r["file_path"], r["sheet"], r["column_name"]): r["logical_type"]
           for r in uploads.upload_profile(spark, sf001).collect()}
    groups = {}
    for r in uploads.uploads(spark, sf001).collect():
        groups.setdefault((r["file_path"], r["sheet"]), []).append(r)
    want = {(path, sheet, col): python_type([r[col] for r in rows])
            for (path, sheet), rows in groups.items() for col in uploads.CELL_COLUMNS}
    assert got == want


def test_measure_pick_prefers_numbers_not_ids(spark):
    df = spark.createDataFrame([(1, "5", "a", 2.0)], "run_id bigint, code string, name string, size double")
    assert profiling.pick_measure(df) == "code"
    df2 = spark.createDataFrame([(1, "a")], "row_id bigint, name string")
    assert profiling.pick_measure(df2) == "name"


def test_kpi_card_and_self_comparison(spark):
    df = spark.createDataFrame([("a", 10.0, 5.0), ("a", 20.0, 5.0), ("b", 1.0, 0.0)], "g string, v double, w double")
    cards = {r["g"]: r for r in kpi.card(df, "v", ["g"], "sum", "number", compare_to="w",
                                         label="Total").collect()}
    assert cards["a"]["value_text"] == "30" and cards["a"]["change_text"] == "200%"
    assert cards["b"]["change_text"] == "N/A" and cards["a"]["label"] == "Total"
    with pytest.raises(ValueError):
        kpi.card(df, "v", compare_to="v")


def test_color_overrides(spark):
    df = spark.createDataFrame([("a",), ("b",)], "c string")
    got = {r["color_key"]: r["color"] for r in charts.color_domain(df, "c", overrides={"b": "#000000"}).collect()}
    assert got == {"a": charts.PALETTE[0], "b": "#000000"}


def test_exact_quantiles_with_a_hot_group(spark):
    # One group holds most rows, spread over many partitions; nulls and a
    # group without values are included.
    base = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string")))
        .alias("g"), F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise((F.col("id") * 7919) % 1009).alias("v"))
    empty = spark.createDataFrame([("none", None)], "g string, v bigint")
    df = base.unionByName(empty).repartition(9)
    got = {r["g"]: (r["m"], r["q"]) for r in summaries.exact_quantiles(df, ["g"], "v", {"m": 0.5, "q": 0.9}).collect()}
    want = {r["g"]: (r["m"], r["q"]) for r in df.groupBy("g").agg(
        F.median("v").alias("m"), F.percentile("v", 0.9).alias("q")).collect()}
    assert got.keys() == want.keys() and got["none"] == (None, None)
    for k in want:
        if want[k][0] is not None:
            assert got[k] == (pytest.approx(want[k][0]), pytest.approx(want[k][1]))


def test_quantile_series_layers_match_percentile(spark, sf001):
    df = run_logs.runs(spark, sf001)
    day = charts.time_bucket(F.col("started_at"), "day")
    got = {(r["day"], r["series"]): r["value"] for r in charts.multi_series(
        df, day, "day", [{"aggregate": "count"}, {"field": "duration_ms", "aggregate": "q3", "name": "p75"}]).collect()}
    want = {r["day"]: r["q"] for r in df.groupBy(day.alias("day")).agg(
        F.percentile("duration_ms", 0.75).alias("q")).collect()}
    assert {d: v for (d, s), v in got.items() if s == "p75"} == pytest.approx(want)
    assert sum(v for (d, s), v in got.items() if s == "line layer 1") == df.count()


def test_color_measure_with_quantiles(spark, sf001):
    df = run_logs.runs(spark, sf001)
    got = {r["cell_type"]: (r["y_value"], r["color_value"]) for r in charts.color_measure(
        df, "cell_type", "duration_ms", "median", "rows_returned", "q1").collect()}
    want = {r["cell_type"]: (r["m"], r["q"]) for r in df.groupBy("cell_type").agg(
        F.median("duration_ms").alias("m"), F.percentile("rows_returned", 0.25).alias("q")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == (pytest.approx(want[k][0]), pytest.approx(want[k][1]))
