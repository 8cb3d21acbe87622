"""Helpers shared by the corpus operators: table access, row keys, white space."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.session import stable

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
#: Compression of stored texts, which pile up from step to step.
TEXT_CODEC = "zstd"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keyed(docs: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``docs`` stored once with a unique number per row, and that column's name.

    Document ids can repeat or be null, so decisions about single rows are
    joined back on this number. Storing the rows fixes the numbers: a retried
    task or a second scan can't deal them out differently.
    """
    row = free_name(docs, "row_key")
    return stable(docs.withColumn(row, F.monotonically_increasing_id()), purpose, TEXT_CODEC), row


def word_count(text: Column) -> Column:
    """Number of words, split at runs of ASCII white space."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, BLANK_RUN))).cast("long")


def released(result=None):
    """``result``, once memory that nothing uses any more has gone back to the system.

    Python workers live on between tasks, and what each of them keeps for later adds up on an executor.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
    return result


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task`` over batches, which gives its memory back at the end."""
    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        released()
    return run


def text_parts(texts: list[str | None], chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists that each hold about ``chars`` code points, so that a task works on little at a time."""
    start = size = 0
    for at, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= chars or at == len(texts):
            yield texts[start:at]
            start, size = at, 0
