"""Exact duplicates by merging sorted digest runs across partitions.

Every partition sorts the digests of its rows into a run. The runs then meet in
binomial rounds: in each round, up to ``FAN`` neighbouring runs exchange digest
ranges, so that one task merges the same range of all of them. A merge keeps,
for each digest, the smallest document id and the number of rows. After
log(runs) rounds each range is complete, and no task has held more than one
range. A group of copies of any size is one entry per run from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.llm.tables import BLANK_RUN, documents, keyed, whole_text
from cellsmith.session import stable

#: Runs that meet in one merge; digests are cut into as many ranges each round.
FAN = 16
FAN_BITS = 4
#: Rows that one partition sorts at a time; more rows give more runs.
RUN_ROWS = 1_000_000
SLICES = "range long, node long, digests binary, entries binary"
NO_ID = np.iinfo(np.int64).max


def _reduce(digests: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by digest, id and row; keep the first entry of each digest and the summed count.

    digests: n x 4 unsigned words, high word first; entries: n x 3 (id, row, count).
    """
    order = np.lexsort((entries[:, 1], entries[:, 0], *digests.T[::-1]))
    digests, entries = digests[order], entries[order]
    first = np.flatnonzero(np.r_[True, (digests[1:] != digests[:-1]).any(axis=1)])
    merged = entries[first]
    merged[:, 2] = np.add.reduceat(entries[:, 2], first)
    return digests[first], merged


def _slices(digests: np.ndarray, entries: np.ndarray, level: int, base: int, node: int) -> pd.DataFrame:
    """Cut a sorted run into FAN ranges by the digest's bits of this level."""
    digit = (digests[:, 0] >> np.uint64(64 - FAN_BITS * (level + 1))) & np.uint64(FAN - 1)
    edges = np.searchsorted(digit, np.arange(FAN + 1))
    rows = [(base * FAN + d, node, digests[a:b].tobytes(), entries[a:b].tobytes())
            for d, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
    return pd.DataFrame(rows, columns=["range", "node", "digests", "entries"])


def _build_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []

    def run() -> pd.DataFrame:
        rows = pd.concat(held)
        digests = np.frombuffer(b"".join(rows["digest"]), ">u8").reshape(-1, 4).astype(np.uint64)
        ids = rows["doc_id"].to_numpy(np.int64)
        entries = np.column_stack([ids, rows["row_key"].to_numpy(np.int64), np.ones(len(rows), np.int64)])
        return _slices(*_reduce(digests, entries), 0, 0, int(rows["run"].iloc[0]))

    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= RUN_ROWS:
            yield run()
            held.clear()
    if held:
        yield run()


def _merge(level: int):
    def merge(key: tuple, slices: pd.DataFrame) -> pd.DataFrame:
        digests = np.frombuffer(b"".join(slices["digests"]), np.uint64).reshape(-1, 4)
        entries = np.frombuffer(b"".join(slices["entries"]), np.int64).reshape(-1, 3)
        return _slices(*_reduce(digests, entries), level, int(key[0]), int(key[1]))
    return merge


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for digests, entries in zip(batch["digests"], batch["entries"], strict=True):
            table = np.frombuffer(entries, np.int64).reshape(-1, 3)
            copied = np.flatnonzero(table[:, 2] > 1)
            words = np.frombuffer(digests, np.uint64).reshape(-1, 4)[copied].astype(">u8")
            yield pd.DataFrame({"digest": [w.tobytes() for w in words], "keep_id": table[copied, 0],
                                "keep_row": table[copied, 1], "group_size": table[copied, 2]})


def copied_digests(digests: DataFrame) -> DataFrame:
    """The digests that more than one row has: digest, keep_id, keep_row, group_size.

    digests: doc_id, row_key, digest (32 bytes) and run (the partition of the row).
    keep_id is the largest long where every copy's id is null.
    """
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    slices = digests.select(
        F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "row_key", "digest", "run").mapInPandas(_build_runs, SLICES)
    level = 0
    while FAN ** level < runs:
        level += 1
        slices = (slices.withColumn("node", F.floor(F.col("node") / FAN))
                  .groupBy("range", "node").applyInPandas(_merge(level), SLICES))
    # The last exchange: what is left of a range meets, also where one partition built several runs.
    level += 1
    slices = slices.groupBy("range", F.lit(0).alias("node")).applyInPandas(_merge(level), SLICES)
    return slices.mapInPandas(_unpack, "digest binary, keep_id long, keep_row long, group_size long")


def mark_copies(docs: DataFrame, row: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, row_key, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of ASCII white space
    becomes one space; a null text counts as empty. Of equal texts the row with
    the smallest doc_id stays; null ids come last, and of rows that repeat an id
    the first one stays. ``row`` names a column of unique numbers; without it the
    rows are numbered here. An empty table gives no rows.
    """
    text = F.regexp_replace(whole_text(), BLANK_RUN, " ")
    digests = stable(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row_key"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.spark_partition_id().cast("long").alias("run")), "digests")
    copies = copied_digests(digests)
    # Only copies meet here. The join is one that adaptive execution splits at a hot digest.
    return digests.join(copies, "digest", "left").select(
        "doc_id", "row_key",
        F.when(F.col("keep_id") != int(NO_ID), F.col("keep_id")).when(
            F.col("keep_id").isNull(), F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_row") == F.col("row_key"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that copy the text of a row that stays."""
    stored, row = keyed(docs, "exact-dedup")
    # Stored, their size is known: where few rows go, Spark sends these to the texts and doesn't shuffle the texts.
    dropped = stable(mark_copies(stored, row).where(~F.col("kept")).select(F.col("row_key").alias(row)), "dropped")
    return stored.join(dropped, row, "left_anti").select(*[stored[c] for c in docs.columns])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of the copy that stays, the size of its group and its digest."""
    return mark_copies(documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
