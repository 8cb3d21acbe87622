"""Order analytics built from the table-view and chart operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.operators import charts
from cellsmith.operators.conditions import chain_predicate
from cellsmith.session import use_utc
from cellsmith.sources.files import read_table

# Urgent or high-priority orders above 100,000. The conjunctions fold left to
# right without precedence: (1-URGENT OR 2-HIGH) AND price > 100000.
URGENT_FILTERS = [
    {"column": "o_orderpriority", "operator": "eq", "value": "1-URGENT", "conjunction": "or"},
    {"column": "o_orderpriority", "operator": "eq", "value": "2-HIGH", "conjunction": "and"},
    {"column": "o_totalprice", "operator": "gt", "value": "100000"},
]

URGENT_REVENUE_SHARE_SQL = """
WITH kept AS (
  SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, o_orderstatus, o_totalprice
  FROM orders
  WHERE (o_orderpriority = '1-URGENT' OR o_orderpriority = '2-HIGH')
    AND o_totalprice > 100000 AND o_orderdate IS NOT NULL
), agg AS (
  SELECT month, o_orderstatus, SUM(o_totalprice) AS revenue FROM kept GROUP BY month, o_orderstatus
)
SELECT month, o_orderstatus, revenue,
       revenue / SUM(ABS(revenue)) OVER (PARTITION BY month) AS share
FROM agg
"""


def urgent_revenue_share_from(orders: DataFrame) -> DataFrame:
    """Monthly revenue by order status among urgent or high-priority orders
    above 100,000, with each status's share of its month."""
    pred = chain_predicate(orders, URGENT_FILTERS)
    kept = orders.where(pred & F.col("o_orderdate").isNotNull())
    month = charts.time_bucket(F.col("o_orderdate"), "month")
    revenue = (kept.groupBy(month.alias("month"), F.col("o_orderstatus"))
               .agg(F.sum("o_totalprice").alias("revenue")))
    return charts.share_of_total(revenue, "revenue", within=["month"], share="share",
                                 absolute=True)


def urgent_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return urgent_revenue_share_from(read_table(spark, root, "orders"))
