"""Physical plan checks: pushdown, join strategies and where Python runs."""

from __future__ import annotations

import pytest

from cellsmith.plans import orders, run_logs, uploads

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,pushed", [
    (run_logs.filter_number, "GreaterThanOrEqual(duration_ms,1500)"),
    (run_logs.brush_number, "GreaterThanOrEqual(duration_ms,100)"),
    (run_logs.filter_date, "LessThan(started_at,"),
    (uploads.filter_string, "StringStartsWith(region,E)"),
    (uploads.filter_empty, "Or(IsNull(amount),EqualTo(amount,))"),
    (orders.urgent_revenue_share, "GreaterThan(o_totalprice,100000"),
])
def test_filters_reach_the_scan(spark, sf0001, job, pushed):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = plan_text(job(spark, sf0001))
    assert "PushedFilters" in plan and pushed in plan, plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(run_logs.chart_grouped(spark, sf0001))
    assert "ReadSchema: struct<cell_type:string,started_at:timestamp>" in plan, plan


def test_group_quantiles_avoid_single_task_percentiles(spark, sf0001):
    for job in (run_logs.summary_median, run_logs.chart_aggregate_ops):
        assert "percentile" not in plan_text(job(spark, sf0001)).lower()
