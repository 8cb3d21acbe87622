"""Jobs over frames staged for write-back into the ``ledger_entries`` table.

Staged values are text as the notebook produced them; the target's schema
comes from ``target_columns``. Save jobs write real tables (Parquet folders
under the cluster's shared checkpoint folder or the session warehouse) and
return what the table holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.operators import charts, loads, profiling, summaries
from cellsmith.session import output_location, use_utc
from cellsmith.sources.files import read_table

TARGET = "ledger_entries"
CLOCK = loads.utc_clock(2026, 7, 1)
STAGED_COLUMNS = ["entry_key", "account", "amount", "currency", "status", "booked_at", "memo",
                  "is_manual", "line_count", "source_sheet"]


def staged(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "staged_rows")


def target(spark: SparkSession, root: str) -> list[loads.TargetColumn]:
    return loads.read_target(read_table(spark, root, "target_columns"), TARGET)


# --- stacked charts of staged amounts ------------------------------------------------

def amount_segments(df: DataFrame) -> DataFrame:
    """Exact summed amount per currency and status key, nulls dropped."""
    rows = df.where(F.col("currency").isNotNull()).select("currency", charts.color_key(F.col("status")).alias("color_key"), "amount")
    return summaries.exact_decimal_sums(rows, ["currency", "color_key"], "amount")


def chart_stacked(spark: SparkSession, root: str) -> DataFrame:
    """Stacked segments of summed amounts per currency, signs apart."""
    return charts.stacked(amount_segments(staged(spark, root)), "currency") \
        .select("currency", "color_key", "value", "stack_start", "stack_end")


def chart_full_stacked(spark: SparkSession, root: str) -> DataFrame:
    """The stacked segments scaled so each currency spans 0..1."""
    return charts.full_stacked(amount_segments(staged(spark, root)), "currency")


def chart_stack_labels(spark: SparkSession, root: str) -> DataFrame:
    """Segment labels at segment middles and a total per currency."""
    return charts.stack_labels(amount_segments(staged(spark, root)), "currency")


_SEGMENTS_SQL = """
WITH s AS (
  SELECT currency, CASE WHEN status IS NULL OR status = '' THEN 'Unnamed' ELSE status END AS color_key,
         CAST(SUM(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS value
  FROM staged_rows WHERE regexp_full_match(amount, '[+-]?[0-9]+([.][0-9]+)?') AND currency IS NOT NULL
  GROUP BY 1, 2
), st AS (
  SELECT *, COALESCE(SUM(value) OVER (PARTITION BY currency, value < 0 ORDER BY color_key
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stack_start FROM s
)
"""
CHART_STACKED_SQL = _SEGMENTS_SQL + """
SELECT currency, color_key, value, stack_start, stack_start + value AS stack_end FROM st
"""
CHART_FULL_STACKED_SQL = _SEGMENTS_SQL + """
, tot AS (SELECT currency, SUM(abs(value)) AS t FROM s GROUP BY 1)
SELECT st.currency, color_key, value, CASE WHEN t = 0 THEN NULL ELSE stack_start / t END AS stack_start,
       CASE WHEN t = 0 THEN NULL ELSE (stack_start + value) / t END AS stack_end
FROM st JOIN tot USING (currency)
"""
CHART_STACK_LABELS_SQL = _SEGMENTS_SQL + """
SELECT 'segment' AS kind, currency, color_key, value AS label_value, stack_start + value / 2 AS label_pos FROM st
UNION ALL SELECT 'total', currency, NULL, SUM(value), SUM(value) FROM s GROUP BY currency
"""


# --- profiling ---------------------------------------------------------------------------

def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Content type of every staged column, per batch."""
    return profiling.content_types(staged(spark, root), STAGED_COLUMNS, ["batch_id"])


# --- alignment -----------------------------------------------------------------------------

def align_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows aligned to the target schema with lenient casts."""
    return loads.align(staged(spark, root), target(spark, root), keep=["batch_id"])


def fill_required_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Aligned rows with required nulls replaced by typed defaults."""
    cols = target(spark, root)
    aligned = loads.align(staged(spark, root), cols, keep=["batch_id"])
    filled = loads.fill_defaults(aligned, cols, CLOCK)
    return filled.select("batch_id", *[c.name for c in cols if not c.nullable])


def coerce_enum(spark: SparkSession, root: str) -> DataFrame:
    """Enum columns forced into their label lists."""
    cols = target(spark, root)
    df = staged(spark, root)
    enums = [c for c in cols if c.enum_labels is not None]
    out = df.select("batch_id", *[F.col(c.name).alias(f"{c.name}_in") for c in enums],
                    *[F.col(c.name) for c in enums])
    out = loads.coerce_enums(out, enums)
    ordered = ["batch_id"] + [n for c in enums for n in (f"{c.name}_in", c.name)]
    return out.select(*ordered)


COERCE_ENUM_SQL = """
SELECT batch_id, currency AS currency_in,
  CASE WHEN currency IN ('EUR', 'GBP', 'JPY', 'USD') THEN currency ELSE 'EUR' END AS currency,
  status AS status_in, CASE WHEN status IN ('pending', 'posted', 'void') THEN status END AS status
FROM staged_rows
"""


# --- saves ---------------------------------------------------------------------------------------

def save_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Apply staged batches from edit and scheduled runs to ledger_entries."""
    cols = target(spark, root)
    location = output_location(spark, TARGET)
    return loads.save_batches(spark, staged(spark, root), cols, location, CLOCK,
                              allowed_contexts=["edit_mode", "scheduled_runs"])


def save_append(spark: SparkSession, root: str) -> DataFrame:
    """Append batches from scheduled and webhook runs to a new ledger table."""
    cols = target(spark, root)
    appends = staged(spark, root).where(F.col("write_mode") == "append")
    location = output_location(spark, TARGET)
    return loads.save_batches(spark, appends, cols, location, CLOCK,
                              allowed_contexts=["scheduled_runs", "webhook_runs"])


def save_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Load the first append batch, then overwrite with the last overwrite batch."""
    cols = target(spark, root)
    df = staged(spark, root)
    first_append = df.where(F.col("write_mode") == "append").agg(F.min("batch_id")).scalar()
    last_overwrite = df.where(F.col("write_mode") == "overwrite").agg(F.max("batch_id")).scalar()
    location = output_location(spark, TARGET)
    loads.save_batches(spark, df.where(F.col("batch_id") == first_append), cols, location, CLOCK)
    return loads.save_batches(spark, df.where(F.col("batch_id") == last_overwrite), cols, location, CLOCK,
                              mode="overwrite")


def save_receipt(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch write receipts for edit and scheduled runs."""
    cols = target(spark, root)
    df = staged(spark, root).where(F.col("run_context").isin("edit_mode", "scheduled_runs"))
    return loads.receipts(loads.prepare(df, cols, CLOCK, keep=["batch_id"]), cols)


def currency_totals(entries: DataFrame) -> DataFrame:
    """Entries and their exact total per currency."""
    return entries.groupBy("currency").agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast("decimal(24,2)").alias("amount"))


def save_create(spark: SparkSession, root: str) -> DataFrame:
    """Create ledger_import from the staged frame's columns and load it."""
    location = output_location(spark, "ledger_import")
    return loads.create_from_frame(spark, staged(spark, root), location, table_is_new=True)
