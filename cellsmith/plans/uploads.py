"""Jobs over uploaded sheet rows (``upload_rows``), where every cell is text.

Row ids are unique, so they make every sort order total. Jobs that profile
or summarise per sheet group by (file_path, sheet), a null sheet being its
own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.operators import charts, profiling, selections, summaries
from cellsmith.operators.conditions import apply_filters, style_tags
from cellsmith.operators.views import page, sort_keys, table_view, with_positions
from cellsmith.session import use_utc
from cellsmith.sources.files import read_table

SHEET_KEYS = ["file_path", "sheet"]
CELL_COLUMNS = ["region", "amount", "order_date", "is_active", "code", "qty", "note"]


def uploads(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "upload_rows")


# --- filters -------------------------------------------------------------------------

def filter_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose region is null ('' and ' ' are values)."""
    cond = [{"column": "region", "operator": "null"}]
    return apply_filters(uploads(spark, root), cond).select("row_id", "region")


FILTER_NULL_SQL = "SELECT row_id, region FROM upload_rows WHERE region IS NULL"


def filter_empty(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose amount is null or exactly ''."""
    cond = [{"column": "amount", "operator": "empty"}]
    return apply_filters(uploads(spark, root), cond).select("row_id", "amount")


FILTER_EMPTY_SQL = "SELECT row_id, amount FROM upload_rows WHERE amount IS NULL OR amount = ''"


def filter_string(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose region starts with 'E' (case and spaces count)."""
    cond = [{"column": "region", "operator": "startsWith", "value": "E"}]
    return apply_filters(uploads(spark, root), cond).select("row_id", "region")


FILTER_STRING_SQL = "SELECT row_id, region FROM upload_rows WHERE starts_with(region, 'E')"


def filter_regex(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose note matches the unanchored pattern 'urgent|caf[eé]'."""
    cond = [{"column": "note", "operator": "contains", "value": "urgent|caf[eé]"}]
    return apply_filters(uploads(spark, root), cond).select("row_id", "note")


FILTER_REGEX_SQL = "SELECT row_id, note FROM upload_rows WHERE regexp_matches(note, 'urgent|caf[eé]')"

CHAIN_FILTERS = [
    {"column": "region", "operator": "eq", "value": "EMEA", "conjunction": "OR"},
    {"column": "region", "operator": "eq", "value": "APAC", "conjunction": "AND"},
    {"column": "Region", "operator": "eq", "value": "x", "conjunction": "or"},
    {"column": "region", "operator": "gt", "value": "5", "conjunction": "or"},
    {"column": "amount", "operator": "notEmpty"},
]


def filter_chain(spark: SparkSession, root: str) -> DataFrame:
    """A left-folded chain with two skipped conditions."""
    return apply_filters(uploads(spark, root), CHAIN_FILTERS).select("row_id", "region", "amount")


FILTER_CHAIN_SQL = """
SELECT row_id, region, amount FROM upload_rows
WHERE (region = 'EMEA' OR region = 'APAC') AND NOT (amount IS NULL OR amount = '')
"""


def filter_unique(spark: SparkSession, root: str) -> DataFrame:
    """Rows of '.csv' files whose code occurs exactly once among them."""
    cond = [{"column": "file_path", "operator": "endsWith", "value": ".csv", "conjunction": "and"},
            {"column": "code", "operator": "unique", "conjunction": "or"}]
    return apply_filters(uploads(spark, root), cond).select("row_id", "code")


FILTER_UNIQUE_SQL = """
WITH kept AS (SELECT * FROM upload_rows WHERE ends_with(file_path, '.csv')),
once AS (SELECT code FROM kept WHERE code IS NOT NULL GROUP BY code HAVING count(*) = 1)
SELECT row_id, code FROM kept WHERE code IN (SELECT code FROM once)
"""

STYLE_RULES = [
    {"rule_id": "r1", "color": "#FFCC00",
     "conditions": [{"column": "region", "operator": "eq", "value": "EMEA"}]},
    {"rule_id": "r2", "conditions": [{"column": "amount", "operator": "empty"}]},
    {"rule_id": "r3", "color": "#123456", "conditions": []},
    {"rule_id": "r4", "color": "#00AA00",
     "conditions": [{"column": "region", "operator": "startsWith", "value": "N", "conjunction": "or"},
                    {"column": "region", "operator": "startsWith", "value": "L"}]},
]


def style_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every row tagged with the colour rules it matches, in rule order."""
    df = uploads(spark, root)
    return df.select("row_id", style_tags(df, STYLE_RULES).alias("styles"))


STYLE_RULES_SQL = """
SELECT row_id, list_filter([
  CASE WHEN region = 'EMEA' THEN {'rule_id': 'r1', 'color': '#FFCC00'} END,
  CASE WHEN amount IS NULL OR amount = '' THEN {'rule_id': 'r2', 'color': '#FFFFFF'} END,
  CASE WHEN starts_with(region, 'N') OR starts_with(region, 'L') THEN {'rule_id': 'r4', 'color': '#00AA00'} END
], lambda x: x IS NOT NULL) AS styles FROM upload_rows
"""


# --- selections, sorts, pages ---------------------------------------------------------

def brush_string(spark: SparkSession, root: str) -> DataFrame:
    """Regions from 'APAC' to 'LATAM' inclusive, by code points."""
    df = selections.brush_string(uploads(spark, root), "region", "APAC", "LATAM", "keep")
    return df.select("row_id", "region")


BRUSH_STRING_SQL = "SELECT row_id, region FROM upload_rows WHERE region >= 'APAC' AND region <= 'LATAM'"


def select_point(spark: SparkSession, root: str) -> DataFrame:
    """Every row but the first by row_id (point 0, action remove)."""
    df = uploads(spark, root)
    return selections.select_point(df, [F.col("row_id").asc()], "row_id", 0, "remove") \
        .select("row_id")


SELECT_POINT_SQL = "SELECT row_id FROM upload_rows WHERE row_id <> (SELECT min(row_id) FROM upload_rows)"


def table_sort(spark: SparkSession, root: str) -> DataFrame:
    """Every row positioned by amount descending (text order, nulls first)."""
    df = uploads(spark, root).select("row_id", "amount")
    order = sort_keys(df, {"column": "amount", "direction": "desc"}, ["row_id"])
    return with_positions(df, order)


TABLE_SORT_SQL = """
SELECT row_number() OVER (ORDER BY amount DESC NULLS FIRST, row_id) AS position, row_id, amount
FROM upload_rows
"""


def table_page(spark: SparkSession, root: str) -> DataFrame:
    """The first page of 10 rows by row_num descending, with the row total."""
    df = uploads(spark, root).select("row_id", "file_path", "row_num")
    order = [F.col("row_num").desc(), F.col("row_id").asc()]
    return page(df, order, offset=0, limit=10)


TABLE_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_num DESC, row_id) AS INT) AS position, row_id, file_path, row_num,
       (SELECT count(*) FROM upload_rows) AS total_rows
FROM upload_rows ORDER BY row_num DESC, row_id LIMIT 10
"""

VIEW_FILTERS = [
    {"column": "is_active", "operator": "eq", "value": "true", "conjunction": "and"},
    {"column": "amount", "operator": "notEmpty", "conjunction": "and"},
    {"column": "code", "operator": "unique"},
]
VIEW_STYLES = [{"rule_id": "r1", "color": "#FFCC00",
                "conditions": [{"column": "region", "operator": "eq", "value": "EMEA"}]}]


def table_view_job(spark: SparkSession, root: str) -> DataFrame:
    """Filter chain, style tags, unique codes and a text sort, unpaged."""
    df = uploads(spark, root)
    view = table_view(df, VIEW_FILTERS, VIEW_STYLES, {"column": "amount", "direction": "asc"},
                      tie_break=["row_id"])
    return view.select("position", "row_id", "code", "amount", "styles")


TABLE_VIEW_SQL = """
WITH kept AS (SELECT * FROM upload_rows WHERE is_active = 'true' AND NOT (amount IS NULL OR amount = '')),
once AS (SELECT code FROM kept WHERE code IS NOT NULL GROUP BY code HAVING count(*) = 1),
u AS (SELECT * FROM kept WHERE code IN (SELECT code FROM once))
SELECT row_number() OVER (ORDER BY amount NULLS FIRST, row_id) AS position, row_id, code, amount,
  list_filter([CASE WHEN region = 'EMEA' THEN {'rule_id': 'r1', 'color': '#FFCC00'} END], lambda x: x IS NOT NULL) AS styles
FROM u
"""


# --- summaries ----------------------------------------------------------------------------

def summary_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count all, Count values and Count empty of region, amount and note."""
    calcs = [(c, k) for c in ("region", "amount", "note")
             for k in (summaries.COUNT_ALL, summaries.COUNT_VALUES, summaries.COUNT_EMPTY)]
    return summaries.summarize(uploads(spark, root), calcs, value_type="bigint")


SUMMARY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 'Count all' AS calculation, count(*) AS value FROM upload_rows "
    f"UNION ALL SELECT '{c}', 'Count values', count({c}) FROM upload_rows "
    f"UNION ALL SELECT '{c}', 'Count empty', count(*) - count({c}) FROM upload_rows"
    for c in ("region", "amount", "note"))


def summary_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of region, code and is_active, null counted once."""
    calcs = [(c, summaries.COUNT_UNIQUE) for c in ("region", "code", "is_active")]
    return summaries.summarize(uploads(spark, root), calcs, value_type="bigint")


SUMMARY_DISTINCT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 'Count unique values' AS calculation, "
    f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS value FROM upload_rows"
    for c in ("region", "code", "is_active"))


def summary_percent(spark: SparkSession, root: str) -> DataFrame:
    """Percent empty and not empty of region, amount and note."""
    calcs = [(c, k) for c in ("region", "amount", "note")
             for k in (summaries.PERCENT_EMPTY, summaries.PERCENT_NOT_EMPTY)]
    return summaries.summarize(uploads(spark, root), calcs)


SUMMARY_PERCENT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 'Percent empty' AS calculation, "
    f"printf('%.2f', (count(*) - count({c})) * 100.0 / count(*)) || '%' AS value FROM upload_rows "
    f"UNION ALL SELECT '{c}', 'Percent not empty', printf('%.2f', count({c}) * 100.0 / count(*)) || '%' FROM upload_rows"
    for c in ("region", "amount", "note"))


def _per_sheet(df: DataFrame, calcs: list[tuple[str, str]], names: list[str]) -> DataFrame:
    aggs = [summaries.calculation(df, col, calc).alias(name)
            for (col, calc), name in zip(calcs, names)]
    return df.groupBy(*SHEET_KEYS).agg(*aggs)


def summary_sum_mean(spark: SparkSession, root: str) -> DataFrame:
    """Sum and mean of leniently read amounts per uploaded sheet."""
    return _per_sheet(uploads(spark, root), [("amount", summaries.SUM), ("amount", summaries.MEAN)],
                      ["sum", "mean"])


_STRICT = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"
SUMMARY_SUM_MEAN_SQL = f"""
SELECT file_path, sheet,
  round(COALESCE(SUM(CASE WHEN regexp_full_match(amount, '{_STRICT}') THEN CAST(amount AS DOUBLE) END), 0), 2) AS sum,
  round(AVG(CASE WHEN regexp_full_match(amount, '{_STRICT}') THEN CAST(amount AS DOUBLE) END), 2) AS mean
FROM upload_rows GROUP BY file_path, sheet
"""


def summary_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Min, max and range of leniently read amounts per uploaded sheet."""
    return _per_sheet(uploads(spark, root),
                      [("amount", summaries.MIN), ("amount", summaries.MAX),
                       ("amount", summaries.RANGE)], ["min", "max", "range"])


SUMMARY_EXTREMES_SQL = f"""
WITH v AS (SELECT file_path, sheet, CASE WHEN regexp_full_match(amount, '{_STRICT}') THEN CAST(amount AS DOUBLE) END AS a
           FROM upload_rows)
SELECT file_path, sheet, round(min(a), 2) AS min, round(max(a), 2) AS max, round(max(a) - min(a), 2) AS range
FROM v GROUP BY file_path, sheet
"""


def chart_color_domain(spark: SparkSession, root: str) -> DataFrame:
    """Colour domain of the region field for series 0."""
    return charts.color_domain(uploads(spark, root), "region", 0)


CHART_COLOR_DOMAIN_SQL = """
WITH k AS (SELECT DISTINCT CASE WHEN region IS NULL OR region = '' THEN 'Unnamed' ELSE region END AS color_key
           FROM upload_rows),
p AS (SELECT color_key, CAST(row_number() OVER (ORDER BY color_key) - 1 AS INT) AS position FROM k)
SELECT color_key, position, CAST(position % 8 AS INT) AS slot,
  ['#713E5A', '#D57A66', '#6564A6', '#CBD20F', '#F1BB4F', '#22577A', '#63A375', '#E46B62'][position % 8 + 1] AS color
FROM p
"""


# --- profiling ---------------------------------------------------------------------------

def detect_date_strings(spark: SparkSession, root: str) -> DataFrame:
    """Text columns of each sheet that hold dates, for date filters."""
    return profiling.detect_date_columns(uploads(spark, root), CELL_COLUMNS, SHEET_KEYS)


DETECT_DATE_STRINGS_SQL = " UNION ALL ".join(
    f"SELECT file_path, sheet, '{c}' AS column_name, CASE WHEN bool_or("
    f"regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') OR regexp_matches({c}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
    f"OR regexp_matches({c}, '^\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}') OR regexp_matches({c}, '^[A-Za-z]{{3,9}} \\d{{1,2}},? \\d{{4}}')) "
    f"THEN 'date' ELSE 'string' END AS filter_type FROM upload_rows GROUP BY file_path, sheet"
    for c in CELL_COLUMNS)


def upload_profile(spark: SparkSession, root: str) -> DataFrame:
    """Content type of every text column of every uploaded sheet."""
    return profiling.content_types(uploads(spark, root), CELL_COLUMNS, SHEET_KEYS)
