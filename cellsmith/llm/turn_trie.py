"""What conversations share: a trie of their turns, with the members and savings of every node.

A node stands for a sequence of turns with which at least one conversation starts. Tries are
built as double arrays: the turns of a shard get dense ids, and a child lies at
BASE[parent] + id, where CHECK names its parent. Shards are ranges of sequences in sorted
order, so a common start spreads over as many shards as it needs; the few nodes that
shards have in common are merged by Spark.

Sequences are cut into bands of BAND turns. A band hangs from the node at which the one
before it ended, so a very long conversation spreads over shards as well.

Sums over subtrees take a second pass through the tries. The nodes of which a conversation is
the smallest member are the end of its path. Their sums are added up along that path first,
and then carried to the nodes above it: no loop over the depth of the trie is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsmith.llm.turns import EMPTY_SHA256, in_order, ordered_sha256, turn_digest
from cellsmith.session import stable

#: Turns of a band.
BAND = 64
#: The node of the empty sequence.
ROOT = "root"
FREE = -1
NODES = "node string, parent string, depth long, conv_id long, chars long, first_sum long, second_sum long"


def pack(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BASE and CHECK of the trie of all rows of ``codes``: dense ids, with -1 after a row's end.

    State 0 is the root. A node with one child puts it into the first free place; the children of
    others go behind what is taken, which leaves free places between them.
    """
    size = int(codes.max(initial=0)) + 2
    base, check = np.zeros(1, np.int64), np.zeros(1, np.int64)
    states = np.zeros(len(codes), np.int64)
    for column in codes.T:
        live = column >= 0
        pairs = np.unique(states[live] * size + column[live])
        parents, children = np.divmod(pairs, size)
        first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]]) if len(parents) else np.zeros(0, np.int64)
        width = np.diff(np.r_[first, len(parents)])
        end = len(check)
        # The children of one parent keep the distances that their ids have.
        spans = np.where(width > 1, children[first + width - 1] - children[first] + 1, 0)
        starts = end + np.cumsum(spans) - spans
        check = np.r_[check, np.full(spans.sum(), FREE)]
        base = np.r_[base, np.zeros(spans.sum(), np.int64)]
        many = width > 1
        base[parents[first[many]]] = starts[many] - children[first[many]]
        for_many = np.repeat(many, width)
        check[base[parents[for_many]] + children[for_many]] = parents[for_many]
        free = np.flatnonzero(check == FREE)[:(~many).sum()]
        missing = (~many).sum() - len(free)
        free = np.r_[free, len(check) + np.arange(missing)]
        check, base = np.r_[check, np.full(missing, FREE)], np.r_[base, np.zeros(missing, np.int64)]
        alone = first[~many]
        base[parents[alone]] = free - children[alone]
        check[free] = parents[alone]
        states[live] = base[states[live]] + column[live]
    return base, check


def _turn_codes(paths: list[list[str]]) -> np.ndarray:
    """Dense ids of all turns, dealt out level by level, so that siblings have neighbouring ids."""
    lengths = np.fromiter(map(len, paths), np.int64, len(paths))
    codes = np.full((len(paths), int(lengths.max(initial=0))), -1, np.int64)
    levels = [[path[depth] for path in paths if len(path) > depth] for depth in range(codes.shape[1])]
    ids = pd.factorize(np.array([turn for level in levels for turn in level], dtype=object))[0]
    codes.T[(lengths > np.arange(codes.shape[1])[:, None])] = ids
    return codes


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard's trie, with the smallest conversation and the sums of the paths through them."""
    for batch in batches:
        rows = batch.to_pydict()
        if not rows["prefix"]:
            continue
        # A band's first turn hangs from the node before it, which is a turn of its own here.
        paths = [[prefix, *path] for prefix, path in zip(rows["prefix"], rows["path"], strict=True)]
        codes = _turn_codes(paths)
        base, check = pack(codes)
        smallest = np.full(len(check), np.iinfo(np.int64).max)
        sums = np.zeros((2, len(check)), np.int64)
        values = np.array([rows["first_sum"], rows["second_sum"]], np.int64)
        owners = np.array(rows["conv_id"], np.int64)
        states = np.zeros(len(paths), np.int64)
        names: dict[int, tuple] = {}
        out = []
        for level, column in enumerate(codes.T):
            live = np.flatnonzero(column >= 0)
            before = states[live]
            after = base[before] + column[live]
            if (check[after] != before).any():
                raise ValueError("a path left the trie")
            states[live] = after
            np.minimum.at(smallest, after, owners[live])
            for total, value in zip(sums, values, strict=True):
                np.add.at(total, after, value[live])
            nodes, first = np.unique(after, return_index=True)
            for node, row, parent in zip(nodes.tolist(), live[first].tolist(), before[first].tolist(), strict=True):
                prefix = rows["prefix"][row]
                if level == 0:
                    names[node] = (prefix, hashlib.md5())
                    if prefix != ROOT:
                        continue
                    name, above, chars = ROOT, None, 0
                else:
                    above, digest = names[parent]
                    digest = digest.copy()
                    digest.update(paths[row][level].encode())
                    name = hashlib.md5((prefix + digest.hexdigest()).encode()).hexdigest()
                    names[node] = (name, digest)
                    chars = rows["chars"][row][level - 1]
                out.append((name, above, rows["band"][row] * BAND + level, smallest[node], chars, *sums[:, node]))
        fields = [part.split() for part in NODES.split(", ")]
        yield pa.RecordBatch.from_arrays([
            pa.array([row[at] for row in out], pa.string() if kind == "string" else pa.int64())
            for at, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def _trie(segments: DataFrame) -> DataFrame:
    """All nodes of the trie of ``segments``: band, prefix, path, chars, conv_id, first_sum, second_sum."""
    distinct = segments.groupBy("prefix", "path").agg(
        F.min("conv_id").alias("conv_id"), F.sum("first_sum").alias("first_sum"), F.sum("second_sum").alias("second_sum"),
        F.min("band").alias("band"), F.min("chars").alias("chars"))
    shards = distinct.repartitionByRange("prefix", "path").sortWithinPartitions("prefix", "path")
    return shards.mapInArrow(_shard_nodes, NODES).groupBy("node").agg(
        *(F.min(name).alias(name) for name in ("parent", "depth", "conv_id", "chars")),
        *(F.sum(name).alias(name) for name in ("first_sum", "second_sum")))


def _prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The node from which each band of a conversation hangs."""
    for batch in batches:
        rows = []
        for conv_id, digests in zip(batch["conv_id"], batch["digests"], strict=True):
            node = ROOT
            for band, digest in enumerate(digests):
                rows.append((conv_id, band, node))
                node = hashlib.md5((node + digest).encode()).hexdigest()
        yield pd.DataFrame(rows, columns=["conv_id", "band", "prefix"])


def _segments(turns: DataFrame, expected: DataFrame | None) -> DataFrame:
    """The bands of all conversations: conv_id, band, prefix, path (turns), chars (of each turn), and the node at its end."""
    rows = in_order(turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.hex(turn_digest(F.col("role"), F.col("text"))).alias("id"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars")), ["role", "id"])
    first = rows.groupBy("conv_id").agg(F.min("place").alias("first"))
    bands = rows.join(first, "conv_id").groupBy("conv_id", F.floor((F.col("place") - F.col("first")) / BAND).alias("band")).agg(
        F.sort_array(F.collect_list(F.struct("place", "id", "chars"))).alias("turns")).select(
            "conv_id", "band", F.col("turns.id").alias("path"), F.col("turns.chars").alias("chars"))
    if expected is not None:
        silent = expected.select("conv_id").distinct().join(turns, "conv_id", "left_anti")
        nothing = F.array().cast("array<string>"), F.array().cast("array<long>")
        bands = bands.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("band"), nothing[0].alias("path"),
                                                nothing[1].alias("chars")))
    bands = stable(bands.withColumn("digest", F.md5(F.array_join("path", ""))), "turn-bands")
    longer = bands.where("band > 0").select("conv_id").distinct()
    prefixes = (bands.join(longer, "conv_id", "left_semi").groupBy("conv_id")
                .agg(F.sort_array(F.collect_list(F.struct("band", "digest")))["digest"].alias("digests"))
                .mapInPandas(_prefixes, "conv_id long, band long, prefix string"))
    found = bands.join(prefixes, ["conv_id", "band"], "left").withColumn("prefix", F.coalesce("prefix", F.lit(ROOT)))
    end = F.when(F.size("path") == 0, F.col("prefix")).otherwise(F.md5(F.concat("prefix", "digest")))
    return stable(found.withColumn("end", end).drop("digest"), "turn-segments")


def _along_paths(nodes: DataFrame) -> DataFrame:
    """``nodes`` with own_saved and own_leaves: sums over the nodes of the same smallest member from here on down."""
    blocks = nodes.withColumn("block", F.floor(F.col("depth") / BAND))
    sums = blocks.groupBy("conv_id", "block").agg(F.sum("saved").alias("saved_below"), F.sum("leaf").alias("leaves_below"))
    deeper = Window.partitionBy("conv_id").orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    below = sums.select("conv_id", "block", *(F.coalesce(F.sum(name).over(deeper), F.lit(0)).alias(name)
                                              for name in ("saved_below", "leaves_below")))
    inside = Window.partitionBy("conv_id", "block").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return blocks.join(below, ["conv_id", "block"]).withColumns({
        "own_saved": F.sum("saved").over(inside) + F.col("saved_below"),
        "own_leaves": F.sum("leaf").over(inside) + F.col("leaves_below")}).drop("block", "saved_below", "leaves_below")


def shared_starts(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    turns has conv_id, turn, role and text; further columns are ignored. A conversation's turns are
    taken by turn, null first, then by role and a digest of the text. Null roles and texts count as empty.
    ``expected`` may name (in conv_id) conversations without turns; they are members of the root alone.

    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id, null for the root),
    n_convs (members), n_children, n_leaves (childless nodes in the subtree, itself included), saved_tokens
    (over the subtree, what each node's last text saves when its members share it, in code points) and
    ends_sha256 (digest of the ids of the members that end here). Without any conversation there are no nodes.
    """
    segments = _segments(turns, expected)
    nodes = stable(_trie(segments.withColumns({"first_sum": F.lit(1).cast("long"), "second_sum": F.lit(0).cast("long")})), "turn-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").select(
        "node", "parent", "depth", "conv_id", F.col("first_sum").alias("n_convs"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("first_sum") - 1) * F.col("chars")).alias("saved"), F.col("n_children").isNull().cast("long").alias("leaf"))
    nodes = stable(_along_paths(nodes), "turn-sums")

    # Each conversation that is the smallest member of some node hands its sums to the nodes above the first of them.
    tops = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("own_saved").alias("first_sum"), F.sum("leaf").alias("second_sum"))
    above = F.col("top") - 1 - F.col("band") * BAND
    carried = segments.join(tops, "conv_id").where((above > 0) | ((above == 0) & (F.col("band") == 0))).withColumns({
        name: F.slice(name, F.lit(1), above.cast("int")) for name in ("path", "chars")})
    received = _trie(carried).select("node", F.col("first_sum").alias("more_saved"), F.col("second_sum").alias("more_leaves"))

    followed = segments.where("band > 0").select("conv_id", (F.col("band") - 1).alias("band"))
    ends = segments.join(followed, ["conv_id", "band"], "left_anti")
    digests = ordered_sha256(ends.select(F.col("end").alias("node"), "conv_id", F.col("conv_id").cast("string").alias("ends")),
                             "node", "conv_id", "ends", between=",")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(received, "node", "left").join(digests, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("own_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")))
