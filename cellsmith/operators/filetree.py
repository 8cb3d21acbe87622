"""File trees over object-store listings.

A listing has explicit keys only; folders mostly exist as key prefixes. Each
key expands to itself and its proper prefixes (bounded by path depth), and a
grouped aggregate merges a listed folder with the same implied folder. Folder
roll-ups send each node to each of its ancestors and aggregate there, with
map-side combining, so the root of a huge store costs one partial row per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsmith.functions.ids import uuid5

# MIME types of files by lower-cased last extension ('.tsv.gz' counts as tsv).
MIME_TYPES = {
    "csv": "text/csv",
    "tsv": "text/tab-separated-values",
    "json": "application/json",
    "txt": "text/plain",
    "png": "image/png",
    "pdf": "application/pdf",
    "xls": "application/vnd.ms-excel",
    "xlsx": "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "parquet": "application/vnd.apache.parquet",
}


def mime_type(name: Column) -> Column:
    lowered = F.lower(name)
    ext = F.when(lowered.endswith(".tsv.gz"), F.lit("tsv")) \
        .otherwise(F.regexp_extract(lowered, r"\.([^./]+)$", 1))
    mapping = F.create_map(*[F.lit(x) for kv in MIME_TYPES.items() for x in kv])
    return F.try_element_at(mapping, ext)


def file_nodes(listing: DataFrame) -> DataFrame:
    """Every listed key and every implied folder of each connector as a node.

    Object stores allow a file and a folder of the same path; these are two nodes."""
    key = F.col("path")
    is_folder_key = key.endswith("/")
    trimmed = F.regexp_replace(key, "/+$", "")
    segs = F.split(trimmed, "/")
    expanded = listing.where(trimmed != "").select(
        "connector_id", segs.alias("segs"), is_folder_key.alias("folder_key"),
        "size_bytes", "modified_at",
        F.explode(F.sequence(F.lit(1), F.size(segs))).alias("k"))
    listed = F.col("k") == F.size("segs")
    nodes = expanded.select(
        "connector_id",
        F.array_join(F.slice("segs", 1, F.col("k")), "/").alias("path"),
        F.col("k").cast("int").alias("depth"),
        (listed & ~F.col("folder_key")).alias("is_file"),
        F.when(listed, F.col("size_bytes")).alias("size_bytes"),
        F.when(listed, F.col("modified_at")).alias("modified_at"))
    merged = nodes.groupBy("connector_id", "path", "is_file").agg(
        F.max("depth").alias("depth"),
        F.max("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"))
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    parent = F.when(F.col("depth") > 1, F.regexp_replace(F.col("path"), r"/[^/]*$", ""))
    return merged.select(
        "connector_id", "path", name.alias("name"), parent.alias("parent_path"), "depth",
        F.when(F.col("is_file"), F.lit("file")).otherwise(F.lit("directory")).alias("node_type"),
        uuid5(F.col("path")).alias("node_id"),
        "size_bytes", "modified_at",
        F.when(F.col("is_file"), mime_type(name)).alias("mime_type"))


def search(nodes: DataFrame, query: str | None, max_depth: int | None = None) -> DataFrame:
    """Nodes whose name contains the query, ignoring case; '*' or no query
    lists everything; optionally only down to a depth."""
    out = nodes
    if max_depth is not None:
        out = out.where(F.col("depth") <= max_depth)
    q = (query or "").strip()
    if q and q != "*":
        out = out.where(F.lower(F.col("name")).contains(q.lower()))
    return out


def folder_rollup(nodes: DataFrame) -> DataFrame:
    """Per folder: files, bytes and subfolders anywhere below it, and the
    largest depth of any node below it."""
    segs = F.split(F.col("path"), "/")
    below = nodes.where(F.col("depth") > 1).select(
        "connector_id", "depth", "node_type", "size_bytes", segs.alias("segs"),
        F.explode(F.sequence(F.lit(1), F.col("depth") - 1)).alias("k"))
    is_file = F.col("node_type") == "file"
    sums = below.groupBy("connector_id",
                         F.array_join(F.slice("segs", 1, F.col("k")), "/").alias("folder_path")) \
        .agg(F.count_if(is_file).alias("files"),
             F.coalesce(F.sum(F.when(is_file, F.coalesce(F.col("size_bytes"), F.lit(0)))),
                        F.lit(0)).cast("bigint").alias("bytes"),
             F.count_if(~is_file).alias("subfolders"),
             F.max("depth").cast("int").alias("max_depth"))
    folders = nodes.where(F.col("node_type") == "directory") \
        .select("connector_id", F.col("path").alias("folder_path"))
    out = folders.join(sums, ["connector_id", "folder_path"], "left")
    return out.select("connector_id", "folder_path",
                      F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                      F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
                      F.coalesce("subfolders", F.lit(0)).cast("bigint").alias("subfolders"),
                      "max_depth")
