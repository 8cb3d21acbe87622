"""Jobs without reference SQL, checked against plain Python over the same rows."""

from __future__ import annotations

import json
import re
import uuid
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from cellsmith.plans import ledger, run_logs
from test_charts_summaries_text import python_type


def test_kpi_texts(spark):
    from cellsmith.functions.formatting import format_value

    cases = [(1234567.0, "number", None, "1,234,567"), (1234.5, "number", None, "1,234.50"),
             (12.34, "number", 1, "12.3"), (0.25, "percent", None, "25%"), (0.1234, "percent", None, "12.34%")]
    for value, kind, decimals, expected in cases:
        assert spark.range(1).select(format_value(F.lit(value), kind, decimals)).first()[0] == expected


# Main and base values with what a card shows for its base value, the change and the change in percent.
COMPARED = [
    (12.0, 10.0, (10.0, "10", "up"), (2.0, "2", "up"), (0.2, "20%", "up")),
    (7.5, 10.0, (10.0, "10", "down"), (-2.5, "2.50", "down"), (-0.25, "25%", "down")),
    (9.0, 8.0, (8.0, "8", "up"), (1.0, "1", "up"), (0.125, "12.5%", "up")),
    (3.25, 3.25, (3.25, "3.25", "none"), (0.0, "0", "none"), (0.0, "0%", "none")),
    (4.0, 0.0, (0.0, "0", "up"), (4.0, "4", "up"), (0.0, "N/A", "none")),
    (None, 1.0, *[(0.0, "Error", "none")] * 3), (1.0, None, *[(0.0, "Error", "none")] * 3),
]


def test_kpi_compare(spark):
    from cellsmith.operators.kpi import compare_all

    given = spark.createDataFrame([(at, *row[:2]) for at, row in enumerate(COMPARED)], "id int, main double, base double")
    found = {(row.id, row.compare_type): (row.value, row.formatted, row.direction) for row in compare_all(given, ["id"], "main", "base").collect()}
    assert found == {(at, kind): shown for at, row in enumerate(COMPARED)
                     for kind, shown in zip(("compare_value", "absolute_change", "compare_percent"), row[2:], strict=True)}


def test_kpi_weeks(spark, sf001):
    means = {}
    for week, first in (("main", 24), ("base", 17)):
        start = datetime(2026, 6, first, tzinfo=timezone.utc)
        inside = (F.col("started_at") >= F.lit(start)) & (F.col("started_at") < F.lit(start + timedelta(days=7)))
        for row in run_logs.runs(spark, sf001).where(inside).groupBy("notebook_id").agg(F.avg("duration_ms").alias("mean")).collect():
            means.setdefault(row.notebook_id, {})[week] = row.mean
    rows = run_logs.kpi_compare(spark, sf001).collect()
    assert len(rows) == 3 * len(means)
    for row in rows:
        main, base = (means[row.notebook_id].get(week) for week in ("main", "base"))
        if row.compare_type == "absolute_change":
            assert row.value == pytest.approx(0 if None in (main, base) else main - base)


ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|z|[+-]\d{2}(:?\d{2})?)?$")


def py_iso(text):
    if text is None:
        return None
    m = ISO.match(text.strip())
    if not m:
        return None
    frac = (m.group(3) or ".")[1:7].ljust(6, "0")
    zone = m.group(4) or "Z"
    if zone in ("Z", "z"):
        offset = timedelta(0)
    else:
        digits = zone[1:].replace(":", "")
        offset = timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        offset = offset if zone[0] == "+" else -offset
    try:
        local = datetime.strptime(f"{m.group(1)} {m.group(2)}.{frac}", "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None
    return (local - offset).replace(tzinfo=None)


def py_amount(text):
    if text is None or not re.match(r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$", text):
        return None
    try:
        d = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("1e12") else None


def py_bool(text):
    word = (text or "").strip().lower()
    return True if word in ("true", "t", "yes", "y", "1") else False if word in ("false", "f", "no", "n", "0") else None


def test_align_to_schema_matches_python(spark, sf001):
    got = sorted(((r["batch_id"], r["entry_key"], r["account"], r["amount"], r["currency"], r["status"],
                   r["booked_at"], r["memo"], r["is_manual"], r["line_count"])
                  for r in ledger.align_to_schema(spark, sf001).collect()), key=repr)
    want = sorted(((r["batch_id"], r["entry_key"], r["account"], py_amount(r["amount"]), r["currency"],
                    r["status"], py_iso(r["booked_at"]), r["memo"], py_bool(r["is_manual"]),
                    r["line_count"] if r["line_count"] is None or abs(r["line_count"]) < 2 ** 31 else None)
                   for r in ledger.staged(spark, sf001).collect()), key=repr)
    assert got == want


def test_staged_column_types_match_python(spark, sf001):
    got = {(r["batch_id"], r["column_name"]): r["logical_type"]
           for r in ledger.infer_column_types(spark, sf001).collect()}
    batches = {}
    for r in ledger.staged(spark, sf001).collect():
        batches.setdefault(r["batch_id"], []).append(r)
    for (batch, col), kind in got.items():
        values = [r[col] for r in batches[batch]]
        if col == "line_count":
            assert kind == ("NUMBER" if any(v is not None for v in values) else "STRING")
        else:
            assert kind == python_type(values), (batch, col)


def apply_batches(rows, allowed, keep_batch=lambda mode: True):
    table = []
    for batch in sorted({r["batch_id"] for r in rows}):
        part = [r for r in rows if r["batch_id"] == batch]
        if part[0]["run_context"] not in allowed or not keep_batch(part[0]["write_mode"]):
            continue
        if part[0]["write_mode"] == "overwrite":
            table = []
        table.extend(part)
    return table


def as_multiset(rows, names):
    from collections import Counter
    return Counter(tuple(r[n] for n in names) for r in rows)


def receipt_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%dT%H:%M:%S")
        return text + (f".{value.microsecond:06d}" if value.microsecond else "") + "+00:00"
    return str(value)


PLACEHOLDER = re.compile(r"\{\{\s*([A-Za-z0-9_]+)\s*\}\}")


def test_templates_match_python(spark, sf001):
    got = {}
    for r in run_logs.render_text_template(spark, sf001).collect():
        got.setdefault(r["run_id"], []).append((r["rendered"], r["system_prompt"], r["user_prompt"]))
    for r in run_logs.runs(spark, sf001).where("cell_type in ('text', 'prompt')").collect():
        try:
            params = json.loads(r["params"]) if r["params"] else {}
        except json.JSONDecodeError:
            params = {}
        params = params if isinstance(params, dict) else {}

        def fill(m):
            v = params.get(m.group(1))
            return "" if v is None else v if isinstance(v, str) else json.dumps(v)

        rendered = PLACEHOLDER.sub(fill, r["query_text"])
        system = user = None
        if r["cell_type"] == "prompt":
            m = re.match(r"(?s)^SYSTEM: (.*?)\r?\nUSER: (.*)$", rendered)
            if m:
                system, user = m.group(1), m.group(2)
        assert (rendered, system, user) in got[r["run_id"]]
