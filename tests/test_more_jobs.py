"""Approximate accuracy, defaults, search, exports, snapshots and refreshes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from cellsmith.operators import snapshot
from cellsmith.plans import exports, ledger, notebooks, run_logs


def test_approximate_median_and_distinct_counts_within_error(spark, sf001):
    values, cells, days = {}, {}, {}
    for r in run_logs.runs(spark, sf001).select("notebook_id", "duration_ms", "cell_id", "started_at").collect():
        nb = r["notebook_id"]
        if r["duration_ms"] is not None:
            values.setdefault(nb, []).append(r["duration_ms"])
        cells.setdefault(nb, set()).add(r["cell_id"])
        days.setdefault(nb, set()).add(r["started_at"].date())
    for r in run_logs.summary_median_approx(spark, sf001).collect():
        v = sorted(values.get(r["notebook_id"], []))
        assert r["n"] == len(v)
        if not v:
            assert r["approx_median_ms"] is None
            continue
        ranks = [i + 1 for i, x in enumerate(v) if x == r["approx_median_ms"]]
        assert any(abs(k - len(v) / 2) <= max(1, 0.01 * len(v)) for k in ranks)
    for r in run_logs.distinct_count_approx(spark, sf001).collect():
        assert abs(r["approx_cells"] - len(cells[r["notebook_id"]])) <= 0.1 * len(cells[r["notebook_id"]])
        assert abs(r["approx_days"] - len(days[r["notebook_id"]])) <= 0.1 * len(days[r["notebook_id"]])


def test_required_defaults(spark, sf001):
    got = ledger.fill_required_defaults(spark, sf001)
    assert got.columns == ["batch_id", "entry_key", "account", "amount", "currency", "booked_at", "is_manual"]
    aligned = ledger.align_to_schema(spark, sf001)
    assert got.count() == aligned.count()
    assert got.where("entry_key IS NULL OR account IS NULL OR amount IS NULL OR currency IS NULL "
                     "OR booked_at IS NULL OR is_manual IS NULL").count() == 0
    filled = aligned.where("booked_at IS NULL").count()
    assert got.where(F.col("booked_at") == F.lit(datetime(2026, 7, 1))).count() >= filled
    bad = aligned.where("currency IS NULL").count()
    assert got.where("currency = 'EUR'").count() >= bad


def test_error_export_round_trips(spark, sf001):
    got = exports.export_view_csv(spark, sf001)
    assert {r["file_name"] for r in got.select("file_name").distinct().collect()} == {"Errors Q22026 all.csv"}
    source = run_logs.runs(spark, sf001).where("status = 'ERROR'").select(
        F.col("run_id").cast("string"), F.col("notebook_id").cast("string"), "started_at", "error_message")
    back = got.select("run_id", "notebook_id", F.to_timestamp("started_at").alias("started_at"), "error_message")
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_workbook_manifest_counts_rows(spark, sf001):
    manifest = {r["notebook_id"]: r for r in exports.export_view_workbooks(spark, sf001).collect()}
    counts = {r["notebook_id"]: r["count"] for r in run_logs.runs(spark, sf001)
              .where("run_context = 'scheduled_runs'").groupBy("notebook_id").count().collect()}
    assert {k: v["data_rows"] for k, v in manifest.items()} == counts
    assert all(v["file_name"] == f"Runs {k}.xlsx" for k, v in manifest.items())


def test_snapshot_hits_while_fresh(spark, sf001, scratch):
    calls = []

    def compute():
        calls.append(1)
        return spark.range(3)

    first, s1 = snapshot.materialize(spark, scratch, "q", "src", compute)
    second, s2 = snapshot.materialize(spark, scratch, "q", "src", compute)
    later, s3 = snapshot.materialize(spark, scratch, "q", "src", compute,
                                     now=datetime(2999, 1, 1).astimezone())
    frame, s4 = snapshot.materialize(spark, scratch, "q", "src", compute, source_kind="dataframe")
    assert (s1, s2, s3, s4) == ("miss", "hit", "miss", "bypass") and len(calls) == 3
    assert second.count() == 3
    rows = exports.snapshot_result(spark, sf001).select("first_status", "cache_status").distinct().collect()
    assert [(r[0], r[1]) for r in rows] == [("miss", "hit")]


def test_notebook_refresh_reports_every_cell(spark, sf001):
    manifest = notebooks.refresh_notebook_cells(spark, sf001).collect()
    specs = spark.read.parquet(f"{sf001}/view_specs.parquet")
    top = specs.groupBy("notebook_id").agg(F.countDistinct("cell_id").alias("n")) \
        .orderBy(F.col("n").desc(), "notebook_id").first()
    assert len(manifest) == top["n"]
    assert {r["status"] for r in manifest} <= {"SUCCESS", "EMPTY", "OVERLOADED", "ERROR"}
    for r in manifest:
        if r["status"] in ("SUCCESS", "OVERLOADED"):
            assert spark.read.parquet(f"{r['location']}/result").count() == r["rows"]
