"""Jobs over the notebook run log (``cell_runs``).

Each job reads the whole log (or the columns it needs; Catalyst prunes the
rest at the Parquet scan) and returns a lazy DataFrame. Log rows that arrive
twice are exact copies; jobs count them as rows unless they say otherwise.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.functions.formatting import change_text, format_value
from cellsmith.functions.text import redact_secrets, render_row_template, split_prompt
from cellsmith.operators import charts, kpi, selections, summaries
from cellsmith.operators.conditions import apply_filters, qcol
from cellsmith.operators.specs import is_json_object
from cellsmith.operators.sqlcells import run_cells, run_sql
from cellsmith.operators.views import page, sort_keys
from cellsmith.operators.timelines import carry_last, count_recent
from cellsmith.session import use_utc
from cellsmith.sources.files import read_table, scan_file, table_path


def runs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "cell_runs")


def _utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


# --- filters and selections -----------------------------------------------------

def filter_date(spark: SparkSession, root: str) -> DataFrame:
    """Runs started on 2026-03-15 (a whole UTC day)."""
    cond = [{"column": "started_at", "operator": "eq", "value": "2026-03-15"}]
    return apply_filters(runs(spark, root), cond).select("run_id", "started_at")


FILTER_DATE_SQL = """
SELECT run_id, started_at FROM cell_runs
WHERE started_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00' AND started_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'
"""


def filter_number(spark: SparkSession, root: str) -> DataFrame:
    """Runs lasting at least 1.5e3 ms (the value is parsed from text)."""
    cond = [{"column": "duration_ms", "operator": "gte", "value": " 1.5e3 "}]
    return apply_filters(runs(spark, root), cond).select("run_id", "duration_ms")


FILTER_NUMBER_SQL = "SELECT run_id, duration_ms FROM cell_runs WHERE duration_ms >= 1500"


def brush_number(spark: SparkSession, root: str) -> DataFrame:
    """A duration brush over [5000, 100, 2000], collapsed to 100..5000."""
    df = selections.brush_number(runs(spark, root), "duration_ms", [5000, 100, 2000], "keep")
    return df.select("run_id", "duration_ms")


BRUSH_NUMBER_SQL = "SELECT run_id, duration_ms FROM cell_runs WHERE duration_ms BETWEEN 100 AND 5000"


def brush_date(spark: SparkSession, root: str) -> DataFrame:
    """A start-time brush from '2026-02-01' to epoch ms 1772323200000, whole days."""
    df = selections.brush_date(runs(spark, root), "started_at", "2026-02-01", 1772323200000, "keep")
    return df.select("run_id", "started_at")


BRUSH_DATE_SQL = """
SELECT run_id, started_at FROM cell_runs
WHERE started_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2026-03-02 00:00:00+00'
"""


def selection_chain(spark: SparkSession, root: str) -> DataFrame:
    """Saved selections on a main chart's x axis (cell_type), in order."""
    saved = [{"values": ["chart", "table"], "action": "keep"},
             {"values": ["single_value", "sql"], "action": "remove"}]
    df = selections.apply_selections(runs(spark, root), "main", "cell_type", None, saved)
    return df.select("run_id", "cell_type")


SELECTION_CHAIN_SQL = """
SELECT run_id, cell_type FROM cell_runs
WHERE cell_type BETWEEN 'chart' AND 'table' AND NOT (cell_type BETWEEN 'single_value' AND 'sql')
"""


REPORT_FILTERS = [
    {"column": "cell_type", "operator": "eq", "value": "sql", "conjunction": "or"},
    {"column": "status", "operator": "eq", "value": "ERROR", "conjunction": "and"},
    {"column": "duration_ms", "operator": "gt", "value": "1000"},
]
REPORT_COLUMNS = ["run_id", "notebook_id", "cell_id", "cell_type", "status", "duration_ms", "started_at"]


def table_cell_report(spark: SparkSession, root: str) -> DataFrame:
    """Page 3 (rows 21-30) of slow sql-or-error runs, slowest first, with
    the filtered total."""
    df = runs(spark, root).select(*REPORT_COLUMNS)
    kept = apply_filters(df, REPORT_FILTERS)
    order = sort_keys(kept, {"column": "duration_ms", "direction": "desc"}, ["run_id"])
    return page(kept, order, offset=20, limit=10)


TABLE_CELL_REPORT_SQL = """
WITH kept AS (
  SELECT run_id, notebook_id, cell_id, cell_type, status, duration_ms, started_at FROM cell_runs
  WHERE (cell_type = 'sql' OR status = 'ERROR') AND duration_ms > 1000
), numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY duration_ms DESC NULLS FIRST, run_id) AS INT) AS position,
         count(*) OVER () AS total_rows FROM kept
)
SELECT position, run_id, notebook_id, cell_id, cell_type, status, duration_ms, started_at, total_rows
FROM numbered WHERE position BETWEEN 21 AND 30
"""


# --- chart datasets ---------------------------------------------------------------

def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Total duration per source type (sum is the default aggregate)."""
    return charts.series(runs(spark, root), "source_type", "duration_ms", "sum")


CHART_SERIES_SQL = """
SELECT source_type, COALESCE(SUM(duration_ms), 0) AS value FROM cell_runs
WHERE source_type IS NOT NULL GROUP BY source_type
"""


def chart_grouped(spark: SparkSession, root: str) -> DataFrame:
    """Monthly run counts split by cell type."""
    month = charts.time_bucket(F.col("started_at"), "month")
    return charts.grouped(runs(spark, root), month, "cell_type", None, "count", "runs", "month")


CHART_GROUPED_SQL = """
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, cell_type, count(*) AS runs
FROM cell_runs GROUP BY 1, 2
"""


def chart_color_measure(spark: SparkSession, root: str) -> DataFrame:
    """Summed duration per cell type, coloured by mean rows returned."""
    return charts.color_measure(runs(spark, root), "cell_type", "duration_ms", "sum",
                                "rows_returned", "mean")


CHART_COLOR_MEASURE_SQL = """
SELECT cell_type, COALESCE(SUM(duration_ms), 0) AS y_value, AVG(rows_returned) AS color_value
FROM cell_runs GROUP BY cell_type
"""


def chart_multi_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily run count, mean duration and peak rows as three line series."""
    day = charts.time_bucket(F.col("started_at"), "day")
    layers = [{"aggregate": "count"},
              {"field": "duration_ms", "aggregate": "mean"},
              {"field": "rows_returned", "aggregate": "max", "name": "Peak rows"}]
    return charts.multi_series(runs(spark, root), day, "day", layers, mark="line")


CHART_MULTI_SERIES_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('day', started_at) AS DATE) AS day, count(*) AS c,
         avg(duration_ms) AS m, max(rows_returned) AS p FROM cell_runs GROUP BY 1
)
SELECT day, 'line layer 1' AS series, CAST(c AS DOUBLE) AS value FROM d
UNION ALL SELECT day, 'line layer 2', m FROM d
UNION ALL SELECT day, 'Peak rows', CAST(p AS DOUBLE) FROM d
"""


def busiest_notebook_runs(df: DataFrame) -> DataFrame:
    """Rows of the notebook with the most rows (ties: lowest id). The pick
    is an aggregate read back as a scalar subquery."""
    counts = df.groupBy("notebook_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("notebook_id").alias("id")))
                     .alias("best")).select(F.col("best.id")).scalar()
    return df.where(F.col("notebook_id") == top)


def chart_time_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Hourly run counts of the busiest notebook with hour labels."""
    rows = busiest_notebook_runs(runs(spark, root))
    hour = charts.time_bucket(F.col("started_at"), "hour")
    out = rows.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("runs"))
    return out.select("hour", charts.bucket_label(F.col("hour"), "hour").alias("label"), "runs")


CHART_TIME_BUCKET_SQL = """
WITH top AS (
  SELECT notebook_id FROM cell_runs GROUP BY notebook_id ORDER BY count(*) DESC, notebook_id LIMIT 1
)
SELECT date_trunc('hour', started_at) AS hour,
       strftime(date_trunc('hour', started_at), '%b %d, %Y %I:%M %p') AS label, count(*) AS runs
FROM cell_runs WHERE notebook_id = (SELECT notebook_id FROM top) GROUP BY 1, 2
"""


def chart_points(spark: SparkSession, root: str) -> DataFrame:
    """Unaggregated points: start time by rows returned, coloured by status."""
    return charts.points(runs(spark, root), "started_at", "rows_returned",
                         ["run_id", "started_at", "rows_returned", "status", "duration_ms"])


CHART_POINTS_SQL = """
SELECT run_id, started_at, rows_returned, status, duration_ms FROM cell_runs
WHERE started_at IS NOT NULL AND rows_returned IS NOT NULL
"""


def chart_horizontal(spark: SparkSession, root: str) -> DataFrame:
    """Horizontal grouped bars: mean duration per source type and context."""
    df = runs(spark, root).where(F.col("source_type").isNotNull())
    return df.groupBy("source_type", "run_context").agg(F.avg("duration_ms").alias("mean_ms"))


CHART_HORIZONTAL_SQL = """
SELECT source_type, run_context, AVG(duration_ms) AS mean_ms FROM cell_runs
WHERE source_type IS NOT NULL GROUP BY 1, 2
"""


def chart_facets(spark: SparkSession, root: str) -> DataFrame:
    """Run counts per cell type, faceted by context (rows) and binned rows
    returned (columns, at most five bins)."""
    binned = charts.facet_bins(runs(spark, root), "rows_returned", 5)
    return binned.groupBy("run_context", "bin_start", "bin_end", "cell_type") \
        .agg(F.count(F.lit(1)).alias("runs"))


def chart_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Monthly summed duration with one column per status."""
    month = charts.time_bucket(F.col("started_at"), "month")
    return charts.pivot(runs(spark, root), month, "month", "status",
                        ["SUCCESS", "EMPTY", "OVERLOADED", "ERROR"], "duration_ms")


CHART_PIVOT_SQL = """
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month,
  SUM(duration_ms) FILTER (WHERE status = 'SUCCESS') AS "SUCCESS",
  SUM(duration_ms) FILTER (WHERE status = 'EMPTY') AS "EMPTY",
  SUM(duration_ms) FILTER (WHERE status = 'OVERLOADED') AS "OVERLOADED",
  SUM(duration_ms) FILTER (WHERE status = 'ERROR') AS "ERROR"
FROM cell_runs GROUP BY 1
"""


def chart_aggregate_ops(spark: SparkSession, root: str) -> DataFrame:
    """Every chart aggregate of duration per cell type."""
    return charts.aggregate_table(runs(spark, root), "cell_type", "duration_ms")


CHART_AGGREGATE_OPS_SQL = """
SELECT cell_type, count(*) AS count, count(duration_ms) AS valid,
  count(*) - count(duration_ms) AS missing, count(DISTINCT duration_ms) AS distinct,
  COALESCE(SUM(duration_ms), 0) AS sum, AVG(duration_ms) AS mean,
  quantile_cont(duration_ms, 0.5) AS median, quantile_cont(duration_ms, 0.25) AS q1,
  quantile_cont(duration_ms, 0.75) AS q3, MIN(duration_ms) AS min, MAX(duration_ms) AS max,
  var_samp(duration_ms) AS variance, stddev_samp(duration_ms) AS stdev
FROM cell_runs GROUP BY cell_type
"""


def chart_pie(spark: SparkSession, root: str) -> DataFrame:
    """Pie slices: runs per run context."""
    return charts.pie(runs(spark, root), "run_context", "count")


CHART_PIE_SQL = "SELECT run_context, count(*) AS value FROM cell_runs GROUP BY run_context"


def chart_pie_percent(spark: SparkSession, root: str, show_as: str = "percentage") -> DataFrame:
    """Pie of summed duration per cell type, with each slice's share."""
    slices = charts.pie(runs(spark, root), "cell_type", "sum", "duration_ms")
    if not charts.wants_percent(show_as):
        return slices
    return charts.share_of_total(slices, "value")


CHART_PIE_PERCENT_SQL = """
WITH s AS (SELECT cell_type, COALESCE(SUM(duration_ms), 0) AS value FROM cell_runs GROUP BY cell_type)
SELECT cell_type, value, CASE WHEN SUM(value) OVER () = 0 THEN NULL
       ELSE value / SUM(value) OVER () END AS share FROM s
"""


def histogram_max_bins(spark: SparkSession, root: str) -> DataFrame:
    """Rows returned in at most 10 round-number bins."""
    bins = charts.histogram(runs(spark, root), "rows_returned", max_bins=10)
    return bins.select("bin_start", "bin_end",
                       charts.bin_label(F.col("bin_start"), F.col("bin_end")).alias("label"), "count")


def _bins_sql(field: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT *, CAST({field} AS DOUBLE) AS __v FROM cell_runs WHERE {field} IS NOT NULL),
s AS (SELECT min(__v) AS lo, max(__v) AS hi, max(__v) - min(__v) AS span FROM v),
c AS (SELECT lo, hi, span, CASE WHEN k >= 0 THEN mult * power(10, k) ELSE mult / power(10, -k) END AS step
      FROM s, (VALUES (1.0), (2.0), (5.0)) m(mult), range(-12, 20) r(k)),
st AS (SELECT any_value(lo) AS lo, any_value(hi) AS hi, any_value(span) AS span, min(step) AS step
       FROM c WHERE span <= {bins} * step * (1 + 1e-9)),
b AS (SELECT v.*, st.span, CASE WHEN st.span = 0 THEN NULL
        WHEN hi / step = round(hi / step) AND floor(__v / step) = round(hi / step) THEN floor(__v / step) - 1
        ELSE floor(__v / step) END AS m, st.step FROM v, st)
SELECT *, CASE WHEN span = 0 THEN __v ELSE m * step END AS bin_start,
          CASE WHEN span = 0 THEN __v ELSE (m + 1) * step END AS bin_end FROM b
"""


HISTOGRAM_MAX_BINS_SQL = f"""
WITH b AS ({_bins_sql("rows_returned", 10)})
SELECT bin_start, bin_end, '[' || CAST(CAST(bin_start AS BIGINT) AS VARCHAR) || ', '
       || CAST(CAST(bin_end AS BIGINT) AS VARCHAR) || ')' AS label, count(*) AS count
FROM b GROUP BY 1, 2
"""

CHART_FACETS_SQL = f"""
WITH b AS ({_bins_sql("rows_returned", 5)})
SELECT run_context, bin_start, bin_end, cell_type, count(*) AS runs FROM b GROUP BY 1, 2, 3, 4
"""


def histogram_step(spark: SparkSession, root: str) -> DataFrame:
    """Durations in bins 1000 ms wide."""
    bins = charts.histogram(runs(spark, root), "duration_ms", step=1000)
    return bins.select("bin_start", "bin_end",
                       charts.bin_label(F.col("bin_start"), F.col("bin_end")).alias("label"), "count")


HISTOGRAM_STEP_SQL = """
SELECT floor(duration_ms / 1000.0) * 1000.0 AS bin_start, (floor(duration_ms / 1000.0) + 1) * 1000.0 AS bin_end,
  '[' || CAST(CAST(floor(duration_ms / 1000.0) * 1000 AS BIGINT) AS VARCHAR) || ', '
      || CAST(CAST((floor(duration_ms / 1000.0) + 1) * 1000 AS BIGINT) AS VARCHAR) || ')' AS label,
  count(*) AS count
FROM cell_runs WHERE duration_ms IS NOT NULL GROUP BY 1, 2, 3
"""


def histogram_percent(spark: SparkSession, root: str) -> DataFrame:
    """1000 ms duration bins with each bin's share of counted rows."""
    bins = charts.histogram(runs(spark, root), "duration_ms", step=1000)
    return charts.share_of_total(bins.select("bin_start", "count"), "count")


HISTOGRAM_PERCENT_SQL = """
SELECT floor(duration_ms / 1000.0) * 1000.0 AS bin_start, count(*) AS count,
  count(*) / SUM(count(*)) OVER () AS share
FROM cell_runs WHERE duration_ms IS NOT NULL GROUP BY 1
"""


def chart_auto_measure(spark: SparkSession, root: str) -> DataFrame:
    """A chart with no y: the measure is picked from content types."""
    from cellsmith.operators.profiling import pick_measure
    df = runs(spark, root)
    y = pick_measure(df, exclude=["started_at"])
    return df.select("run_id", "started_at", F.lit(y).alias("y_field"), qcol(y).alias("y"))


CHART_AUTO_MEASURE_SQL = "SELECT run_id, started_at, 'duration_ms' AS y_field, duration_ms AS y FROM cell_runs"


def chart_point_budget(spark: SparkSession, root: str) -> DataFrame:
    """A point chart of chart-cell runs, flagged when it has over 50,000 cells."""
    df = runs(spark, root).where(F.col("cell_type") == "chart")
    pts = df.where(F.col("started_at").isNotNull() & F.col("duration_ms").isNotNull()) \
        .select("run_id", "started_at", "duration_ms", "status")
    return charts.with_budget_status(pts, 3)


CHART_POINT_BUDGET_SQL = """
WITH p AS (SELECT run_id, started_at, duration_ms, status FROM cell_runs
           WHERE cell_type = 'chart' AND started_at IS NOT NULL AND duration_ms IS NOT NULL),
n AS (SELECT count(*) AS n FROM p)
SELECT p.*, CASE WHEN n * 3 > 50000 THEN 'OVERLOADED' ELSE 'SUCCESS' END AS chart_status
FROM p, n
"""


def chart_cell_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Weekly run counts of chart cells by status, with the chart status."""
    df = runs(spark, root).where(F.col("cell_type") == "chart")
    week = charts.time_bucket(F.col("started_at"), "week")
    weekly = df.groupBy(week.alias("week"), F.col("status")).agg(F.count(F.lit(1)).alias("runs"))
    weekly = weekly.select("week", F.date_format("week", "yyyy-MM-dd").alias("week_label"),
                           "status", "runs")
    return charts.with_budget_status(weekly, 5)


CHART_CELL_DATASET_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('week', started_at) AS DATE) AS week, status, count(*) AS runs
  FROM cell_runs WHERE cell_type = 'chart' GROUP BY 1, 2
)
SELECT week, strftime(week, '%Y-%m-%d') AS week_label, status, runs,
  CASE WHEN (SELECT count(*) FROM w) * 5 > 50000 THEN 'OVERLOADED' ELSE 'SUCCESS' END AS chart_status
FROM w
"""


# --- summaries ----------------------------------------------------------------------

def summary_dates(spark: SparkSession, root: str) -> DataFrame:
    """Earliest, latest and range of start dates per cell type."""
    calcs = [("started_at", summaries.EARLIEST), ("started_at", summaries.LATEST),
             ("started_at", summaries.DATE_RANGE)]
    out = summaries.summarize(runs(spark, root), calcs, group_by=["cell_type"])
    return out.select("cell_type", "calculation", "value")


SUMMARY_DATES_SQL = """
SELECT cell_type, 'Earliest date' AS calculation, strftime(min(started_at), '%Y-%m-%d') AS value FROM cell_runs GROUP BY 1
UNION ALL SELECT cell_type, 'Latest date', strftime(max(started_at), '%Y-%m-%d') FROM cell_runs GROUP BY 1
UNION ALL SELECT cell_type, 'Date range', strftime(min(started_at), '%Y-%m-%d') || ' - ' || strftime(max(started_at), '%Y-%m-%d') FROM cell_runs GROUP BY 1
"""


def summary_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated median duration per cell type, ranked across tasks
    so a busy type's durations never meet in one task."""
    medians = summaries.exact_quantiles(runs(spark, root), ["cell_type"], "duration_ms", {"median": 0.5})
    return medians.select("cell_type", F.round("median", 2).alias("median"))


SUMMARY_MEDIAN_SQL = "SELECT cell_type, round(median(duration_ms), 2) AS median FROM cell_runs GROUP BY 1"


def summary_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent duration per cell type, lowest on ties. Values are
    counted per (type, duration) first, so no type's values meet in one task."""
    modes = summaries.mode_of(runs(spark, root), ["cell_type"], "duration_ms")
    return modes.select("cell_type", F.round(F.col("mode").cast("double"), 2).alias("mode"))


SUMMARY_MODE_SQL = """
WITH c AS (SELECT cell_type, duration_ms, count(*) AS n FROM cell_runs WHERE duration_ms IS NOT NULL GROUP BY 1, 2),
b AS (SELECT cell_type, arg_min(duration_ms, (-n, duration_ms)) AS mode FROM c GROUP BY 1)
SELECT t.cell_type, CAST(b.mode AS DOUBLE) AS mode FROM (SELECT DISTINCT cell_type FROM cell_runs) t
LEFT JOIN b ON t.cell_type IS NOT DISTINCT FROM b.cell_type
"""


def summary_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median duration per notebook from a fixed-size sketch."""
    out = summaries.approx_median(runs(spark, root), ["notebook_id"], "duration_ms", 1000)
    return out.select("notebook_id", "n", F.col("approx_median").alias("approx_median_ms"))


def distinct_count_approx(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct cells and active days per notebook."""
    return runs(spark, root).groupBy("notebook_id").agg(
        F.approx_count_distinct("cell_id", 0.02).cast("double").alias("approx_cells"),
        F.approx_count_distinct(F.to_date("started_at"), 0.02).cast("double").alias("approx_days"))


# --- single-value cards ---------------------------------------------------------------

WEEK_A = (_utc(2026, 6, 24), _utc(2026, 7, 1))
WEEK_B = (_utc(2026, 6, 17), _utc(2026, 6, 24))


def kpi_format(spark: SparkSession, root: str) -> DataFrame:
    """Per cell type: run count, mean seconds and error share, formatted."""
    stats = runs(spark, root).groupBy("cell_type").agg(
        F.count(F.lit(1)).alias("runs"),
        (F.avg("duration_ms") / 1000).alias("avg_s"),
        (F.count_if(F.col("status") == "ERROR") / F.count(F.lit(1))).alias("error_ratio"))
    return stats.select(
        "cell_type",
        format_value(F.col("runs"), "plain").alias("runs_plain"),
        format_value(F.col("avg_s"), "number").alias("avg_s_number"),
        format_value(F.col("avg_s"), "number", fixed_decimals=1).alias("avg_s_fixed"),
        format_value(F.col("error_ratio"), "percent").alias("error_pct"))


def _two_weeks(df: DataFrame, measure) -> DataFrame:
    ts = F.col("started_at")
    in_a, in_b = kpi.in_window(ts, *WEEK_A), kpi.in_window(ts, *WEEK_B)
    rows = df.where(in_a | in_b)
    return rows.groupBy("notebook_id").agg(measure(in_a).alias("main"), measure(in_b).alias("base"))


def kpi_compare(spark: SparkSession, root: str) -> DataFrame:
    """Mean duration of the last week against the week before, per notebook,
    in all three comparison modes."""
    windows = _two_weeks(runs(spark, root), lambda w: F.avg(F.when(w, F.col("duration_ms"))))
    return kpi.compare_all(windows, ["notebook_id"], "main", "base")


def kpi_card_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs in the last seven days against the seven before, per notebook."""
    windows = _two_weeks(runs(spark, root), lambda w: F.count_if(w))
    value, base = F.col("main"), F.col("base")
    change = F.when(base == 0, F.lit(0.0)).otherwise((value - base) / base)
    card = kpi.compare(value, base, kpi.COMPARE_PERCENT)
    return windows.select(
        "notebook_id", value.alias("value"), base.alias("base"),
        F.format_number(value.cast("double"), 0).alias("value_text"),
        change.alias("change"),
        F.when(base == 0, F.lit("N/A")).otherwise(
            change_text(change, whole=((value - base) * 100) % base == 0)).alias("change_text"),
        card["direction"].alias("direction"),
        F.lit("Runs, last 7 days").alias("label"))


KPI_CARD_REPORT_SQL = """
WITH w AS (
  SELECT notebook_id,
    count(*) FILTER (WHERE started_at >= TIMESTAMPTZ '2026-06-24 00:00:00+00' AND started_at < TIMESTAMPTZ '2026-07-01 00:00:00+00') AS value,
    count(*) FILTER (WHERE started_at >= TIMESTAMPTZ '2026-06-17 00:00:00+00' AND started_at < TIMESTAMPTZ '2026-06-24 00:00:00+00') AS base
  FROM cell_runs
  WHERE started_at >= TIMESTAMPTZ '2026-06-17 00:00:00+00' AND started_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  GROUP BY notebook_id
)
SELECT notebook_id, value, base,
  format('{:,}', value) AS value_text,
  CASE WHEN base = 0 THEN 0.0 ELSE (value - base) / base END AS change,
  CASE WHEN base = 0 THEN 'N/A'
       WHEN ((value - base) * 100.0 / base) = floor((value - base) * 100.0 / base)
         THEN CAST(CAST(abs((value - base) * 100.0 / base) AS BIGINT) AS VARCHAR) || '%'
       ELSE printf('%.1f', abs((value - base) / base * 100.0)) || '%' END AS change_text,
  CASE WHEN base = 0 THEN 'none' WHEN value > base THEN 'up' WHEN value < base THEN 'down' ELSE 'none' END AS direction,
  'Runs, last 7 days' AS label
FROM w
"""


# --- SQL cells --------------------------------------------------------------------------

SQL_TEMPLATED = ("SELECT cell_type, count(*) AS runs FROM cell_runs "
                 "WHERE run_context = {{ ctx }} AND started_at >= {{since}} GROUP BY cell_type")


def sql_templated(spark: SparkSession, root: str) -> DataFrame:
    """A templated cell with its context values bound as parameters."""
    context = {"ctx": "scheduled_runs", "since": _utc(2026, 4, 1)}
    return run_sql(spark, SQL_TEMPLATED, context, tables={"cell_runs": runs(spark, root)})


SQL_TEMPLATED_SQL = """
SELECT cell_type, count(*) AS runs FROM cell_runs
WHERE run_context = 'scheduled_runs' AND started_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY cell_type
"""

CHAINED_CELLS = [
    ("failed", "SELECT notebook_id, cell_id, duration_ms FROM cell_runs WHERE status = 'ERROR'"),
    ("by_notebook", "SELECT notebook_id, count(*) AS errors, count(DISTINCT cell_id) AS cells, "
                    "max(duration_ms) AS worst_ms FROM {{ failed }} GROUP BY notebook_id"),
]


def sql_chained(spark: SparkSession, root: str) -> DataFrame:
    """A cell reading an earlier cell's result by name, as one plan."""
    results = run_cells(spark, CHAINED_CELLS, tables={"cell_runs": runs(spark, root)})
    return results["by_notebook"]


SQL_CHAINED_SQL = """
SELECT notebook_id, count(*) AS errors, count(DISTINCT cell_id) AS cells, max(duration_ms) AS worst_ms
FROM cell_runs WHERE status = 'ERROR' GROUP BY notebook_id
"""

SQL_PROJECT_FILTER = """
SELECT DISTINCT cell_id, cell_type,
  CASE WHEN duration_ms >= 60000 THEN 'slow' WHEN duration_ms IS NULL THEN 'unknown' ELSE 'fast' END AS speed
FROM cell_runs WHERE status <> 'SUCCESS' ORDER BY cell_id
"""


def sql_project_filter(spark: SparkSession, root: str) -> DataFrame:
    """Projection, predicate, CASE and DISTINCT through the SQL entry point."""
    return run_sql(spark, SQL_PROJECT_FILTER, tables={"cell_runs": runs(spark, root)})


SQL_AGGREGATES = """
SELECT CAST(grouping(cell_type) + grouping(status) AS INT) AS grouping_level, cell_type, status,
  count(*) AS runs, sum(duration_ms) AS total_ms, avg(duration_ms) AS avg_ms,
  count(DISTINCT notebook_id) AS notebooks
FROM cell_runs GROUP BY ROLLUP(cell_type, status) HAVING count(*) >= 5
"""


def sql_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Rollup subtotals of runs, durations and notebooks by type and status."""
    return run_sql(spark, SQL_AGGREGATES, tables={"cell_runs": runs(spark, root)})


# Duration ranks come from per-(notebook, duration) counts and a running sum over them,
# so a busy notebook's rows are never sorted in one task; only its distinct
# durations are.
SQL_WINDOWS = """
WITH counts AS (SELECT notebook_id, duration_ms, count(*) AS n FROM r GROUP BY notebook_id, duration_ms),
ranks AS (
  SELECT notebook_id, duration_ms,
    CAST(1 + coalesce(sum(n) OVER (PARTITION BY notebook_id ORDER BY duration_ms DESC NULLS LAST
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INT) AS duration_rank
  FROM counts
)
SELECT h.run_id, h.cell_id, h.notebook_id, h.started_at, h.prev.run_id AS prev_run_id,
  (unix_micros(h.started_at) - unix_micros(h.prev.started_at)) / 1e6 AS gap_seconds, h.runs_prev_24h, k.duration_rank
FROM h JOIN ranks k ON h.notebook_id = k.notebook_id AND h.duration_ms <=> k.duration_ms
"""


def sql_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per-cell run history and duration rank within the notebook. A busy cell's history is cut into days."""
    # Log copies are exact, so de-duplicating the columns used equals
    # collapsing whole rows, without shuffling the large text columns.
    logged = runs(spark, root).select("run_id", "cell_id", "notebook_id", "started_at", "duration_ms").distinct()
    before = carry_last(logged, "cell_id", "started_at", ["run_id"], F.struct("run_id", "started_at"), "prev")
    return run_sql(spark, SQL_WINDOWS, tables={"r": logged, "h": count_recent(before, "cell_id", "started_at", "runs_prev_24h")})


SQL_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM cell_runs)
SELECT run_id, cell_id, notebook_id, started_at,
  lag(run_id) OVER (PARTITION BY cell_id ORDER BY started_at, run_id) AS prev_run_id,
  epoch_us(started_at - lag(started_at) OVER (PARTITION BY cell_id ORDER BY started_at, run_id))::DOUBLE / 1e6 AS gap_seconds,
  count(*) OVER (PARTITION BY cell_id ORDER BY started_at RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS runs_prev_24h,
  CAST(rank() OVER (PARTITION BY notebook_id ORDER BY duration_ms DESC NULLS LAST) AS INT) AS duration_rank
FROM r
"""

# Multiset operations between A (scheduled runs) and B (edit-mode runs) of
# each cell follow from its multiplicities a and b, computed in one pass:
# union 1 if a + b > 0, intersect 1 if both > 0, except 1 if a > 0 = b,
# union all a + b, intersect all min(a, b), except all a - b (when positive).
# The same answers come from UNION / INTERSECT / EXCEPT [ALL] (see
# SQL_SET_OPS_WITH_OPERATORS), which re-scan the log once per operator.
SQL_SET_OPS = """
WITH c AS (
  SELECT cell_id, count_if(run_context = 'scheduled_runs') AS a, count_if(run_context = 'edit_mode') AS b
  FROM cell_runs WHERE run_context IN ('scheduled_runs', 'edit_mode') GROUP BY cell_id
)
SELECT op, cell_id, copies FROM (
  SELECT cell_id, stack(6,
    'union', CAST(IF(a + b > 0, 1, 0) AS BIGINT),
    'intersect', CAST(IF(a > 0 AND b > 0, 1, 0) AS BIGINT),
    'except', CAST(IF(a > 0 AND b = 0, 1, 0) AS BIGINT),
    'union_all', a + b,
    'intersect_all', least(a, b),
    'except_all', greatest(a - b, 0)) AS (op, copies)
  FROM c
) WHERE copies > 0
"""

SQL_SET_OPS_WITH_OPERATORS = """
WITH a AS (SELECT cell_id FROM cell_runs WHERE run_context = 'scheduled_runs'),
     b AS (SELECT cell_id FROM cell_runs WHERE run_context = 'edit_mode')
SELECT 'union' AS op, cell_id, CAST(1 AS BIGINT) AS copies FROM (SELECT cell_id FROM a UNION SELECT cell_id FROM b)
UNION ALL SELECT 'intersect', cell_id, CAST(1 AS BIGINT) FROM (SELECT cell_id FROM a INTERSECT SELECT cell_id FROM b)
UNION ALL SELECT 'except', cell_id, CAST(1 AS BIGINT) FROM (SELECT cell_id FROM a EXCEPT SELECT cell_id FROM b)
UNION ALL SELECT 'union_all', cell_id, count(*) FROM (SELECT cell_id FROM a UNION ALL SELECT cell_id FROM b) GROUP BY cell_id
UNION ALL SELECT 'intersect_all', cell_id, count(*) FROM (SELECT cell_id FROM a INTERSECT ALL SELECT cell_id FROM b) GROUP BY cell_id
UNION ALL SELECT 'except_all', cell_id, count(*) FROM (SELECT cell_id FROM a EXCEPT ALL SELECT cell_id FROM b) GROUP BY cell_id
"""


def sql_set_ops(spark: SparkSession, root: str) -> DataFrame:
    """Set operations between scheduled and edit-mode cell runs."""
    return run_sql(spark, SQL_SET_OPS, tables={"cell_runs": runs(spark, root)})


SQL_SET_OPS_SQL = SQL_SET_OPS_WITH_OPERATORS

SQL_SUBQUERIES = """
SELECT r.cell_id, max(r.notebook_id) AS notebook_id, count(*) AS runs,
  count_if(r.duration_ms > (SELECT avg(duration_ms) FROM cell_runs)) AS slow_runs
FROM cell_runs r
WHERE EXISTS (SELECT 1 FROM cell_runs e WHERE e.cell_id = r.cell_id AND e.status = 'ERROR')
  AND NOT EXISTS (SELECT 1 FROM cell_runs s WHERE s.cell_id = r.cell_id AND s.status = 'SUCCESS')
GROUP BY r.cell_id
"""


def sql_subqueries(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose runs all failed, with their slower-than-average runs."""
    return run_sql(spark, SQL_SUBQUERIES, tables={"cell_runs": runs(spark, root)})


SQL_SCALAR_FUNCTIONS = """
SELECT run_id, to_date(started_at) AS day, hour(started_at) AS hour,
  weekday(started_at) + 1 AS iso_weekday,
  (unix_micros(logged_at) - unix_micros(started_at)) / 1e6 AS arrival_lag_s,
  char_length(query_text) AS query_chars,
  CAST((char_length(query_text) - char_length(replace(query_text, '{{', ''))) / 2 AS INT) AS placeholders,
  lower(regexp_extract(query_text, '^\\\\s*(\\\\S+)', 1)) AS first_word,
  CASE WHEN params_valid THEN from_json(params, 'map<string,string>')['region'] END AS param_region
FROM cell_runs
"""


def sql_scalar_functions(spark: SparkSession, root: str) -> DataFrame:
    """String, date, arithmetic and JSON functions over every run row."""
    log = runs(spark, root).withColumn("params_valid", is_json_object(F.col("params")))
    return run_sql(spark, SQL_SCALAR_FUNCTIONS, tables={"cell_runs": log})


SQL_SCALAR_FUNCTIONS_SQL = """
SELECT run_id, CAST(started_at AS DATE) AS day, hour(started_at) AS hour, isodow(started_at) AS iso_weekday,
  epoch_us(logged_at - started_at)::DOUBLE / 1e6 AS arrival_lag_s,
  length(query_text) AS query_chars,
  CAST((length(query_text) - length(replace(query_text, '{{', ''))) / 2 AS INT) AS placeholders,
  lower(regexp_extract(query_text, '^\\s*(\\S+)', 1)) AS first_word,
  CASE WHEN json_valid(params) THEN json_extract_string(params, '$.region') END AS param_region
FROM cell_runs
"""


# --- text -------------------------------------------------------------------------------

def redact_run_errors(spark: SparkSession, root: str) -> DataFrame:
    """Run error messages with credentials, secrets and key blocks scrubbed."""
    df = runs(spark, root)
    return df.select("run_id", redact_secrets(F.col("error_message")).alias("redacted"))


def render_text_template(spark: SparkSession, root: str) -> DataFrame:
    """Text and prompt cells filled with their run's variables; prompts split
    into system and user parts."""
    df = runs(spark, root).where(F.col("cell_type").isin("text", "prompt"))
    rendered = render_row_template(F.col("query_text"), F.col("params"))
    out = df.select("run_id", "cell_type", rendered.alias("rendered"))
    system, user = split_prompt(F.col("rendered"))
    is_prompt = F.col("cell_type") == "prompt"
    return out.select("run_id", "cell_type", "rendered",
                      F.when(is_prompt, system).alias("system_prompt"),
                      F.when(is_prompt, user).alias("user_prompt"))


# --- sources ------------------------------------------------------------------------------

def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The run log read through the extension-dispatching file source."""
    use_utc(spark)
    return scan_file(spark, table_path(root, "cell_runs"))


SCAN_PARQUET_SQL = "SELECT * FROM cell_runs"


def scan_dataframe(spark: SparkSession, root: str) -> DataFrame:
    """SQL over a frame registered under a name (never served from a cache)."""
    from cellsmith.sources.frames import query_frame
    return query_frame(spark, runs(spark, root), "runs_frame",
                       "SELECT cell_type, count(*) AS runs FROM runs_frame GROUP BY cell_type")


SCAN_DATAFRAME_SQL = "SELECT cell_type, count(*) AS runs FROM cell_runs GROUP BY cell_type"
