"""Remove long passages that a corpus holds more than once, with suffix arrays.

Sorting every suffix of a corpus is needless, as most text is unique. So each
stretch of text has an anchor, chosen by its content alone: equal passages choose
equal anchors. Anchors that occur once are out. Stretches that are equal as a
whole are repeats throughout. What is left are stretches that share an anchor but
differ somewhere, at the edges of repeats. Shards of bounded size sort the suffixes
of these, and common prefixes of LENGTH bytes show which positions repeat. Where
an anchor's stretches fill several shards, sorted runs of their positions' hashes
are merged by binary search. Equal stretches count once, so a passage of any
frequency is small work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.llm.bytehash import StretchHash, mixed
from cellsmith.llm.near_dedup import text_groups
from cellsmith.llm.tables import documents, whole_text
from cellsmith.session import stable

#: A passage of so many bytes is a repeat when it also starts anywhere else.
LENGTH = 400
#: Bytes of an anchor; each passage holds SPAN candidates for it.
ANCHOR = 200
SPAN = LENGTH - ANCHOR + 1
PLACE_BITS = np.uint64(24)
#: Stretches (of some 500 bytes) that one shard sorts.
SHARD_STRETCHES = 4096
STRETCHES = "key binary, first long, last long, anchor long, content long"


def stretches(data: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of passage starts with one anchor: text, first and last start, anchor and content hashes.

    data holds the texts of ``sizes`` bytes one after another; starts count from the array's begin.
    """
    if len(data) < LENGTH:
        return {name: np.zeros(0, np.int64) for name in ("text", "first", "last", "anchor", "content")}
    hashes = StretchHash(data)
    anchors = mixed(hashes.windows(ANCHOR))
    place = np.arange(len(anchors), dtype=np.uint64) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))
    keys = np.full(-(-len(anchors) // SPAN) * SPAN, np.iinfo(np.uint64).max)
    keys[:len(anchors)] = (anchors >> PLACE_BITS << PLACE_BITS) | place
    table = keys.reshape(-1, SPAN)
    count = len(data) - LENGTH + 1
    ahead = np.minimum.accumulate(table, axis=1).ravel()[SPAN - 1:SPAN - 1 + count]
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
    start = np.arange(count)
    least = np.minimum(ahead, behind) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))
    at = start + ((least.astype(np.int64) - start) & ((1 << int(PLACE_BITS)) - 1))
    ends = np.cumsum(sizes)
    text = np.searchsorted(ends, start, side="right")
    inside = np.flatnonzero(start + LENGTH <= ends[text])
    if not len(inside):
        return stretches(data[:0], sizes)
    new = np.flatnonzero(np.r_[True, (np.diff(at[inside]) != 0) | (np.diff(text[inside]) != 0)])
    first, last = inside[new], inside[np.r_[new[1:], len(inside)] - 1]
    return {"text": text[first], "first": first, "last": last, "anchor": anchors[at[first]].view(np.int64),
            "content": mixed(hashes.of(first, last + LENGTH) + (at[first] - first).astype(np.uint64)).view(np.int64)}


def suffix_array(values: np.ndarray) -> np.ndarray:
    """All suffixes in order, by doubling sorted prefixes.

    Each round sorts only the groups of suffixes that are still equal.
    """
    rank = np.searchsorted(np.sort(values), values) + 1
    order, open_, reach = np.argsort(rank, kind="stable"), np.arange(len(values)), 1
    while len(open_):
        suffixes = order[open_]
        beyond = suffixes + reach
        following = np.where(beyond < len(rank), rank[np.minimum(beyond, len(rank) - 1)], 0)
        group = rank[suffixes]
        sort = np.lexsort((following, group))
        suffixes, group, following = suffixes[sort], group[sort], following[sort]
        order[open_] = suffixes
        new = np.r_[True, (group[1:] != group[:-1]) | (following[1:] != following[:-1])]
        heads = np.flatnonzero(new)
        sizes = np.diff(np.r_[heads, len(new)])
        # A suffix's rank is the place of its group's first suffix, counted from 1.
        rank[suffixes] = np.repeat(open_[heads] + 1, sizes)
        open_ = open_[np.repeat(sizes > 1, sizes)]
        reach *= 2
    return order


def common_prefixes(values: np.ndarray, order: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Length of the prefix, up to LENGTH, that each suffix shares with the one sorted before it.

    The stretches [starts, ends) are walked side by side. From one suffix to the
    next, the common prefix loses one value at most, so each walk is linear.
    """
    before = np.full(len(values), -1)
    before[order[1:]] = order[:-1]
    found = np.zeros(len(values), np.int32)
    padded = np.r_[values, np.full(LENGTH + 1, -1, values.dtype)]
    at, ends, length = starts.copy(), ends.copy(), np.zeros(len(starts), np.int64)
    while len(at):
        other = before[at]
        more = (other >= 0) & (length < LENGTH)
        more &= padded[at + length] == padded[other + length]
        found[at[~more]] = length[~more]
        length = np.where(more, length + 1, np.maximum(length - 1, 0))
        at = at + ~more
        left = at < ends
        if not left.all():
            at, ends, length = at[left], ends[left], length[left]
    return found


def repeated_starts(contents: list[bytes]) -> list[np.ndarray]:
    """For each stretch, whether each passage start in it also occurs elsewhere in the shard."""
    sizes = np.array([len(each) for each in contents])
    # Bytes count from 1, and 0 parts the stretches; no passage that fits a stretch holds a 0.
    values = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8).astype(np.int16) + 1
    ends = np.cumsum(sizes + 1) - 1
    values[ends] = 0
    order = suffix_array(values)
    shared = common_prefixes(values, order, ends - sizes, ends) >= LENGTH
    repeats = shared.copy()
    repeats[order[:-1][shared[order[1:]]]] = True
    return [repeats[end - size:end - LENGTH + 1] for end, size in zip(ends, sizes, strict=True)]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_groups(batches):
        encoded = [text.encode("utf-8", "replace") for text in texts]
        sizes = np.array([len(each) for each in encoded])
        found = stretches(np.frombuffer(b"".join(encoded), np.uint8), sizes)
        begin = (np.cumsum(sizes) - sizes)[found["text"]]
        yield pa.RecordBatch.from_pydict({
            "key": rows.column(0).take(pa.array(found["text"])), "first": found["first"] - begin,
            "last": found["last"] - begin, "anchor": found["anchor"], "content": found["content"]})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The wanted stretches of each text; a task cuts equal texts once."""
    seen: set[bytes] = set()
    for batch in batches:
        batch = batch[~batch["key"].duplicated() & [key not in seen for key in batch["key"]]]
        seen.update(batch["key"])
        rows = [(shard, split, anchor, content, text[first:last + LENGTH])
                for text, wanted in zip((t.encode("utf-8", "replace") for t in batch["text"]), batch["wanted"], strict=True)
                for first, last, anchor, content, shard, split in map(dict.values, wanted)]
        yield pd.DataFrame(rows, columns=["shard", "split", "anchor", "content", "bytes"])


def _sort_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Repeated starts of each stretch as runs; those of split anchors also get hashes of all their starts."""
    found = []
    for anchor, content, split, data, flags in zip(shard["anchor"], shard["content"], shard["split"], shard["bytes"],
                                                   repeated_starts(list(shard["bytes"])), strict=True):
        a, b = _runs(flags)
        hashes = mixed(StretchHash(np.frombuffer(data, np.uint8)).windows(LENGTH)).tobytes() if split else None
        found.append((anchor, content, a.tolist(), b.tolist(), hashes))
    return pd.DataFrame(found, columns=["anchor", "content", "froms", "tos", "hashes"])


def _merge_runs(part: pd.DataFrame) -> pd.DataFrame:
    """Starts whose hash also occurs in another stretch, by binary search in the sorted hashes of all."""
    hashes = part["hash"].to_numpy()
    ordered = np.sort(hashes)
    times = np.searchsorted(ordered, hashes, side="right") - np.searchsorted(ordered, hashes)
    return part.loc[times > 1, ["anchor", "content", "start"]]


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Repeated bytes of each text: key and an array of spans (from, to), which may overlap.

    texts: key (equal for equal texts) and text, one row per document.
    """
    found = stable(texts.mapInArrow(_find_stretches, STRETCHES), "stretches")
    kinds = found.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(
        F.struct("key", "first", "last")).alias("one"))
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    repeated = stable(kinds.join(anchors, "anchor"), "anchors")
    whole = found.join(repeated.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select(
        "key", F.col("first").alias("from"), (F.col("last") + LENGTH).alias("to"))

    edges = repeated.where("kinds > 1")
    shards = -(-edges.count() // SHARD_STRETCHES) * 2 or 1
    pieces = F.ceil(F.col("kinds") / SHARD_STRETCHES)
    dealt = edges.select("one.*", "anchor", "content", F.pmod(F.xxhash64(
        "anchor", F.pmod("content", pieces)), F.lit(shards)).alias("shard"), (pieces > 1).alias("split"))
    wanted = dealt.groupBy("key").agg(F.collect_list(F.struct(
        "first", "last", "anchor", "content", "shard", "split")).alias("wanted"))
    # Tasks that hold copies of one text cut the same stretches; Spark drops these before a shard is in memory.
    cut = texts.join(wanted, "key").select("key", "text", "wanted").mapInPandas(
        _cut, "shard long, split boolean, anchor long, content long, bytes binary").repartition("shard").dropDuplicates(
        ["shard", "anchor", "content"])
    sorted_ = stable(cut.groupBy("shard").applyInPandas(
        _sort_shard,
        "anchor long, content long, froms array<long>, tos array<long>, hashes binary"), "suffixes")
    within = sorted_.select("anchor", "content", F.explode(F.arrays_zip("froms", "tos")).alias("run")).select(
        "anchor", "content", F.col("run.froms").alias("a"), F.col("run.tos").alias("b"))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchor, content, data in zip(batch["anchor"], batch["content"], batch["hashes"], strict=True):
                hashes = np.frombuffer(data, np.int64)
                yield pd.DataFrame({"anchor": anchor, "content": content, "start": np.arange(len(hashes)), "hash": hashes})

    starts = sorted_.where("hashes is not null").select("anchor", "content", "hashes").mapInPandas(
        listed, "anchor long, content long, start long, hash long")
    # Each range of hashes is merged alone, so the positions of a frequent anchor spread over many tasks.
    ranges = F.pmod(F.shiftright("hash", 20), F.lit(shards * 16))
    across = starts.groupBy("anchor", ranges.alias("range")).applyInPandas(
        _merge_runs, "anchor long, content long, start long").select(
        "anchor", "content", F.col("start").alias("a"), (F.col("start") + 1).alias("b"))
    partly = found.join(within.union(across), ["anchor", "content"]).select(
        "key", (F.col("first") + F.col("a")).alias("from"), (F.col("first") + F.col("b") - 1 + LENGTH).alias("to"))
    return whole.union(partly).distinct().groupBy("key").agg(F.collect_list(F.struct("from", "to")).alias("spans"))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data = text.encode("utf-8", "replace")
            kept, at, runs = [], 0, []
            for begin, end in sorted(map(tuple, map(dict.values, () if spans is None else spans))):
                if runs and begin <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([begin, end])
            for begin, end in runs:
                kept.append(data[at:begin])
                at = end
            rest = b"".join([*kept, data[at:]])
            found.append((len(data), len(data) - len(rest), len(runs), hashlib.sha256(rest).hexdigest(), rest))
        yield pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept_bytes.

    Every byte goes that lies in a passage of LENGTH bytes which also starts anywhere
    else, in the same text or another. Passages never cross texts, and they are judged
    on the texts as given. Null texts count as empty. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.unhex(F.md5(whole_text())).alias("key"), whole_text().alias("text"))
    spans = repeated_spans(texts.select("key", "text"))
    joined = texts.join(spans, "key", "left")

    def removed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        return _remove(pd.DataFrame({"text": text, "spans": found}) for text, found in batches)

    result = F.pandas_udf(removed, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary",
                          F.PandasUDFType.SCALAR_ITER).asNondeterministic()
    return joined.select("doc_id", result("text", "spans").alias("found")).select("doc_id", "found.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, what repeats take out of it, and a digest of what is left."""
    return remove_repeats(documents(spark, folder)).drop("kept_bytes")
