"""Saved charts and table cells, refreshed together, against one plain Python pass per cell."""

from __future__ import annotations

import json
import math
import os
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellsmith.operators.dashboards import chart_settings, draw_charts
from cellsmith.operators.table_cells import compile_views, summarize_views
from cellsmith.plans import dashboards


def rows_of(spark, folder, table):
    return [row.asDict() for row in spark.read.parquet(f"{folder}/{table}.parquet").collect()]


def latest(rows):
    """Each cell's latest version with its settings, where they are a JSON object."""
    cells = {}
    for row in sorted(rows, key=lambda row: (row["updated_at"], row["spec_id"])):
        cells[row["cell_id"]] = row
    found = []
    for row in cells.values():
        try:
            row["spec"] = json.loads(row["spec"])
        except ValueError:
            continue
        if isinstance(row["spec"], dict):
            found.append(row)
    return found


def measured(rows, field, aggregate):
    return float(len(rows)) if aggregate == "count" else math.fsum(float(row[field]) for row in rows if row[field] is not None)


def bin_starts(values, kind, size):
    """The bin start of each value, from whole numbers of steps."""
    if kind == "step_size":
        return [math.floor(value / size) * size for value in values]
    low, high = min(values), max(values)
    if low == high:
        return values
    step = next(mult * 10.0 ** power for power in range(-9, 15) for mult in (1, 2, 5) if (high - low) / (mult * 10.0 ** power) <= size)
    ends_on_step = high / step == round(high / step)
    return [(math.floor(value / step) - (value == high and ends_on_step)) * step for value in values]


def draw(spec, source):
    """A chart's rows by (facet, category, colour key, bin start)."""
    kind, groups = spec["chart_type"], defaultdict(list)
    if kind == "histogram":
        if spec["field"] not in source[0]:
            return {}
        values = [float(row[spec["field"]]) for row in source if row[spec["field"]] is not None]
        for start in bin_starts(values, spec["binBy"]["type"], spec["binBy"]["value"]):
            groups[None, None, None, start].append(1)
        share = len(values) if spec.get("format") == "percentage" else 1
        return {key: len(found) / share for key, found in groups.items()}
    measure = spec["size_by"] if kind == "pie" else spec["yAxis"]["primary"][0]
    category = None if kind == "pie" else spec["xAxis"]["field"]
    color = (spec.get("color_by") or {}).get("field")
    facet = ((spec.get("subplots") or {}).get("horizontal") or {}).get("field")
    if any(name is not None and name not in source[0] for name in (measure["field"], category, color, facet)):
        return {}
    for row in source:
        if category is not None:
            if row[category] is None:
                continue
            if any((min(pick["range"]) <= row[category] <= max(pick["range"])) == (pick["action"] == "remove")
                   for pick in spec.get("selections") or []):
                continue
        groups[row[facet] if facet else None, row[category] if category else None, (row[color] or "Unnamed") if color else None, None].append(row)
    values = {key: measured(rows, measure["field"], measure.get("aggregate")) for key, rows in groups.items()}
    if kind == "pie" and spec.get("show_as") == "percentage":
        whole = measured(source, measure["field"], measure.get("aggregate"))
        return {key: value / whole if whole else None for key, value in values.items()}
    return values


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_saved_chart_is_drawn(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(root):
        pytest.skip("this folder of tables isn't there")
    drawn = defaultdict(dict)
    for row in dashboards.saved_chart_refresh(spark, root).collect():
        key = row.facet, row.category, row.color_key, row.bin_start
        assert key not in drawn[row.cell_id]
        drawn[row.cell_id][key] = row.value
    sources = {name: rows_of(spark, root, name) for name in dashboards.CHART_SOURCES}
    charts = [row for row in latest(rows_of(spark, root, "panel_specs")) if row["spec"].get("chart_type") in ("main", "pie", "histogram")]
    expected = {row["cell_id"]: draw(row["spec"], sources[row["source_table"]]) for row in charts}
    assert drawn.keys() == {cell for cell, rows in expected.items() if rows}
    for cell, rows in drawn.items():
        assert rows == pytest.approx(expected[cell], rel=1e-9)


def charts_of(spark, *specs):
    return chart_settings(spark.createDataFrame([(str(at), json.dumps(spec)) for at, spec in enumerate(specs)], "cell_id string, spec string"))


def test_chart_corner_cases(spark):
    source = spark.createDataFrame([("a", None, 5, 0.0), ("a", "", 7, 0.0), (None, "x", 1, None)], "k string, c string, n long, z double")
    charts = charts_of(
        spark, {"chart_type": "pie", "color_by": {"field": "c"}, "size_by": {"field": "z"}, "show_as": "percentage"},
        {"chart_type": "pie", "size_by": {"field": "n", "aggregate": "count"}}, {"chart_type": "histogram", "field": "z"},
        {"chart_type": "main", "xAxis": {}, "yAxis": {"primary": []}}, {"chart_type": "main", "xAxis": {"field": "K"}},
        {"chart_type": "main", "xAxis": {"field": "k"}, "yAxis": {"primary": []}, "selections": [{"action": "remove"}]},
        {"chart_type": "histogram", "field": "n", "binBy": {"type": "step_size", "value": 0}}, {"chart_type": "map"})
    texts = [F.coalesce(F.col(name).cast("string"), F.lit("-")) for name in ("category", "color_key", "bin_start", "value")]
    found = sorted(tuple(row) for row in draw_charts(source, charts).select("cell_id", *texts).collect())
    assert found == [("0", "-", "Unnamed", "-", "-"), ("0", "-", "x", "-", "-"), ("1", "-", "-", "-", "3.0"), ("2", "-", "-", "0.0", "2.0"),
                     ("5", "a", "-", "-", "2.0")]
    assert draw_charts(source.where("n > 9"), charts).count() == 0
    assert draw_charts(source, charts.where("false")).count() == 0


KINDS = {"duration_ms": "number", "rows_returned": "number", "started_at": "date"}


def summary(rows, name, calculation):
    """(number, text) of one calculation."""
    cells, timed = [row[name] for row in rows], name == "started_at"
    there = [cell for cell in cells if cell is not None]
    counts = {"Count all": len(cells), "Count values": len(there), "Count empty": len(cells) - len(there), "Count unique values": len(set(cells))}
    if calculation in counts:
        return counts[calculation], None
    if calculation.startswith("Percent"):
        share = (len(there) if "not" in calculation else len(cells) - len(there)) / max(len(cells), 1)
        return None, f"{100 * share:.2f}%"
    if timed:
        days = sorted(str(cell.date()) for cell in there)
        texts = {"Earliest date": days[:1], "Latest date": days[-1:], "Date range": [f"{days[0]} - {days[-1]}"] if days else []}
        return None, next(iter(texts.get(calculation, [])), None)
    numbers = [float(cell) for cell in there if not isinstance(cell, str) or re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", cell)]
    if calculation == "Sum":
        return round(math.fsum(numbers), 2), None
    if not numbers or calculation not in ("Mean", "Median", "Mode"):
        return None, None
    often = Counter(numbers)
    found = {"Mean": math.fsum(numbers) / len(numbers), "Median": statistics.median(numbers), "Mode": min(often, key=lambda n: (-often[n], n))}
    return round(found[calculation], 2), None


def test_views_that_keep_single_values(spark):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("b", 3, "y"), ("c", 3, "z"), (None, 4, "w"), ("d", 5, "z")]
    table = spark.createDataFrame(rows, "k string, n long, t string")
    once = [{"column": name, "operator": "unique"} for name in ("k", "n")]
    views = [[], once[:1], once, once[::-1], [{"column": "n", "operator": "gt", "value": "9"}], *[[]] * 70, once[:1]]
    calls = [(view, name, calculation) for view in (*range(5), 75) for name, calculation in (("n", "Sum"), ("t", "Count unique values"), ("t", "Count all"))]
    wanted = spark.createDataFrame([*calls, (0, "gone", "Sum")], "view int, column_name string, calculation_type string")
    found = {(row.view, row.column_name, row.calculation_type): row.number for row in summarize_views(table, views, wanted, table.columns).collect()}
    results = {0: (18, 4, 6), 1: (11, 2, 3), 2: (5, 1, 1), 3: (5, 1, 1), 4: (0, 0, 0), 75: (11, 2, 3)}
    assert found == {call: results[call[0]][at % 3] for at, call in enumerate(calls)}


def test_views_that_combine_the_same_conditions(spark):
    rows = [(at, at * 7 % 50, "abc"[at % 3] if at % 5 else None) for at in range(200)]
    table = spark.createDataFrame(rows, "k long, n long, t string")
    conditions = [{"column": "n", "operator": operator, "value": str(value)} for operator in ("gt", "lt") for value in range(0, 50, 5)]
    conditions += [{"column": "t", "operator": "eq", "value": value} for value in "abc"]
    views = [[{**a, "conjunction": link}, {**b, "conjunction": "and"}, c] for a in conditions for b in conditions for link in ("and", "or") for c in conditions[::4]]
    # The plan holds each distinct condition once, however many views combine them.
    predicates, chains, _ = compile_views(table, views)
    assert (len(views), len(chains), len(predicates)) == (6348, 6348, 23)

    def meets(row, condition):
        if condition["column"] == "t":
            return row[2] == condition["value"]
        return row[1] > int(condition["value"]) if condition["operator"] == "gt" else row[1] < int(condition["value"])

    met = [[meets(row, condition) for row in rows] for condition in conditions]
    at = {json.dumps(condition): place for place, condition in enumerate(conditions)}
    expected = {}
    for view, (a, b, c) in enumerate(views):
        link = a["conjunction"]
        first, second, third = (met[at[json.dumps({k: v for k, v in x.items() if k != "conjunction"})]] for x in (a, b, c))
        kept = [row[1] for row, x, y, z in zip(rows, first, second, third) if ((x or y) if link == "or" else (x and y)) and z]
        expected[view] = (len(kept), sum(kept), statistics.median(kept) if kept else None)
    wanted = spark.createDataFrame([(view, "n", calculation) for view in range(len(views)) for calculation in ("Sum", "Median")],
                                   "view int, column_name string, calculation_type string")
    found = {(row.view, row.calculation_type): (row.kept_rows, row.number) for row in summarize_views(table, views, wanted, table.columns).collect()}
    assert found == {(view, name): (n, number) for view, (n, total, median) in expected.items() for name, number in (("Sum", total), ("Median", median))}
