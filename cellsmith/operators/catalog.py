"""Catalog trees from information-schema shaped column metadata.

Each crawled column row expands to its ancestors (database, schema, table or
view, column), and a distinct on (connector, path) leaves one node per
catalog object. The expansion is bounded by the path depth (four), and the
distinct is a hash aggregate spread over the full path, so a connector with
a huge catalog spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-cased type names (wrappers and parameters removed) read as numbers,
# dates and booleans; every other type is text.
NUMBER_TYPES = ("smallint", "int", "integer", "int2", "int4", "int8", "int32", "int64",
                "bigint", "uint64", "ubigint", "hugeint", "serial", "bigserial", "numeric",
                "decimal", "bignumeric", "number", "real", "float", "float4", "float8",
                "float64", "double", "double precision")
DATE_TYPES = ("date", "time", "timetz", "datetime", "datetime64")
BOOLEAN_TYPES = ("bool", "boolean")


def base_type(data_type: Column) -> Column:
    """A type name lower-cased, without Nullable(...) / LowCardinality(...)
    wrappers and without parenthesised parameters."""
    t = F.lower(F.trim(data_type))
    for _ in range(2):
        t = F.regexp_replace(t, r"^(nullable|lowcardinality)\((.*)\)$", "$2")
    return F.trim(F.regexp_replace(t, r"\(.*\)", ""))


def logical_type(data_type: Column) -> Column:
    """NUMBER, DATE, BOOLEAN or STRING by whole type name (not substring)."""
    t = base_type(data_type)
    return (F.when(t.isin(*NUMBER_TYPES), F.lit("NUMBER"))
            .when(t.isin(*DATE_TYPES) | t.startswith("timestamp"), F.lit("DATE"))
            .when(t.isin(*BOOLEAN_TYPES), F.lit("BOOLEAN"))
            .otherwise(F.lit("STRING")))


def catalog_tree(columns: DataFrame) -> DataFrame:
    """Database, schema, table (or view) and column nodes with path, parent
    path, 0-based level, name and, for columns, data and logical types."""
    # Re-crawled copies collapse in the distinct on (connector, path) below,
    # whose partial aggregation also merges the many column rows of a table.
    rows = columns
    has_db = F.col("database_name").isNotNull()
    path = F.when(has_db, F.array("database_name", "schema_name", "table_name", "column_name")) \
        .otherwise(F.array("schema_name", "table_name", "column_name"))
    table_role = F.when(F.col("table_type") == "VIEW", F.lit("VIEW")).otherwise(F.lit("TABLE"))
    roles = F.when(has_db, F.array(F.lit("DATABASE"), F.lit("SCHEMA"), table_role, F.lit("COLUMN"))) \
        .otherwise(F.array(F.lit("SCHEMA"), table_role, F.lit("COLUMN")))
    expanded = rows.select(
        "connector_id", "data_type", path.alias("full"), roles.alias("roles"),
        F.explode(F.sequence(F.lit(1), F.size(path))).alias("k"))
    is_column = F.col("k") == F.size("full")
    nodes = expanded.select(
        "connector_id",
        F.slice("full", 1, F.col("k")).alias("path"),
        F.when(F.col("k") > 1, F.slice("full", 1, F.col("k") - 1)).alias("parent_path"),
        (F.col("k") - 1).cast("int").alias("level"),
        F.element_at("roles", F.col("k")).alias("node_type"),
        F.element_at("full", F.col("k")).alias("name"),
        F.when(is_column, F.col("data_type")).alias("data_type"),
        F.when(is_column, logical_type(F.col("data_type"))).alias("logical_type"))
    return nodes.dropDuplicates(["connector_id", "path"])


def search(nodes: DataFrame, text: str | None, max_depth: int | None = None) -> DataFrame:
    """Nodes whose own name contains the text, ignoring case, with the number of elements in their path.

    '*' or no text finds every node, and no character of the text is special."""
    out = nodes.withColumn("depth", F.size("path"))
    if max_depth is not None:
        out = out.where(F.col("depth") <= max_depth)
    wanted = text or ""
    if wanted.strip() in ("", "*"):
        return out
    return out.where(F.lower("name").contains(F.lower(F.lit(wanted))))
