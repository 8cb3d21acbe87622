"""Helpers shared by the conversation operators: order of turns, and digests of ordered texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.operators.views import with_positions

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet")


def in_order(turns: DataFrame, ties: list[str]) -> DataFrame:
    """``turns`` stored in order of conv_id, turn (null first) and ``ties``, numbered from 1 in ``place``.

    The sort deals out ranges of rows, so one long conversation spreads over tasks.
    """
    rows = turns.withColumn("copy", F.monotonically_increasing_id())
    keys = ["conv_id", "turn", *ties, "copy"]
    return with_positions(rows, [F.col(key).asc_nulls_first() for key in keys], "place").drop("copy")


def turn_digest(role: Column, text: Column) -> Column:
    """16 bytes that stand for a turn's role and text; null counts as empty."""
    role = F.coalesce(role, F.lit(""))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce(text, F.lit("")))))


def ordered_sha256(parts: DataFrame, key: str, order: str, *texts: str, between: str = "", sums: tuple[str, ...] = ()) -> DataFrame:
    """SHA-256 (lowercase hex) and length in code points of each key's texts, joined in order with ``between``.

    Returns the key, <text>_sha256 and <text>_chars for each text column, and the sums of the columns in
    ``sums``. A digest can only be computed from first to last, so the rows of a key pass through one task.
    They pass as a sorted stream: the task holds one batch at a time, and Spark spills the sort.
    """
    kinds = [(f"{text}_{end}", kind) for text in texts for end, kind in (("sha256", "string"), ("chars", "long"))]
    kinds = [(key, parts.schema[key].dataType.simpleString()), *kinds, *((name, "long") for name in sums)]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, totals = None, None, []
        done: list[tuple] = []

        def close() -> None:
            if state is not None:
                done.append((current, *(value for sha, chars in state for value in (sha.hexdigest(), chars)), *totals))

        def flush(key_type: pa.DataType) -> pa.RecordBatch:
            types = [key_type, *(pa.string() if kind == "string" else pa.int64() for _, kind in kinds[1:])]
            columns = [pa.array([row[at] for row in done], kind) for at, kind in enumerate(types)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, [name for name, _ in kinds])

        key_type = None
        for batch in batches:
            key_type = batch.column(0).type
            keys, *columns = (column.to_pylist() for column in batch.columns)
            edges = [0, *(at for at in range(1, len(keys)) if keys[at] != keys[at - 1]), len(keys)]
            for start, end in zip(edges, edges[1:], strict=False):
                if end == start:
                    continue
                goes_on = state is not None and keys[start] == current
                if not goes_on:
                    close()
                    current, state, totals = keys[start], [[hashlib.sha256(), 0] for _ in texts], [0] * len(sums)
                for each, column in zip(state, columns, strict=False):
                    joined = between * goes_on + between.join(text or "" for text in column[start:end])
                    each[0].update(joined.encode("utf-8", "replace"))
                    each[1] += len(joined)
                totals = [total + sum(column[start:end]) for total, column in zip(totals, columns[len(texts):], strict=True)]
            if done:
                yield flush(key_type)
        close()
        if done:
            yield flush(key_type)

    stream = parts.repartition(key).sortWithinPartitions(key, order).select(key, *texts, *sums)
    return stream.mapInArrow(digest, ", ".join(" ".join(kind) for kind in kinds))
