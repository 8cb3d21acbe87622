"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. Golden-ratio points, mapped through the cumulative
target shares, name each slot's source, so that every stretch of the mix holds
the sources in their target proportions. Slots are ranked within their source,
and the n-th slot of a source takes the n-th block of that source's shuffled
documents. All blocks of a source hold equally many words (the last may be
shorter); a source whose target exceeds its size is read again from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsmith.llm.tables import documents, keyed, whole_text, word_count
from cellsmith.session import stable

#: Words of a slot before the blocks of a source are evened out.
BLOCK_WORDS = 256
#: A source is read at most so often.
MAX_READS = 3
#: Weights go to the sources in order, again and again.
WEIGHTS = (1, 2, 3)
GOLDEN = 0.6180339887498949
#: Parts of the unit interval in which slots look up their source.
CELLS = 4096
#: Slots that are ranked, and shares of a source's documents that are laid end to end, in one task.
SLOT_CHUNK = 65536
SHUFFLE_PARTS = 4096


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: source_key, source, source_size, weight, target, share_from, share_to.

    The sources share the words of the whole corpus by weight. A target stops at
    MAX_READS times its source's size; what exceeds it is shared again by weight
    among the others. The windows below run over one row per source.
    """
    by_code_point = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "source_key", F.row_number().over(by_code_point))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_key") - 1) % len(WEIGHTS) + 1)
    everything = Window.partitionBy()
    by_limit = Window.orderBy("limit", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    limits = sources.withColumn("weight", weight.cast("double")).withColumn(
        "limit", F.col("source_size") * MAX_READS / F.col("weight"))
    # Words per unit of weight if all sources before this one stopped at their limit.
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum(F.col("source_size") * MAX_READS).over(by_limit), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0))))
    levels = limits.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("limit"), F.struct("limit", "source_key", "level"))
    shared = F.coalesce(F.min(fits).over(everything)["level"], F.lit(0.0))
    targets = levels.withColumn("target", F.least(shared * F.col("weight"),
                                                  (F.col("source_size") * MAX_READS).cast("double")))
    so_far = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0)
    total = F.greatest(F.sum("target").over(everything), F.lit(1.0))
    share_to = F.sum("target").over(so_far) / total
    return targets.select("source_key", "source", "source_size", "weight", "target",
                          (share_to - F.col("target") / total).alias("share_from"), share_to.alias("share_to"))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """The mix's slots: position, source_key and rank (from 0) within the source.

    Every source with a target opens the mix with one slot, so that none misses it.
    """
    spark = targets.sparkSession
    opening = targets.where("target >= 1").select(
        (-F.col("source_key")).cast("long").alias("position"), "source_key", F.lit(0).cast("long").alias("rank"))
    points = spark.range(slots).select(
        F.col("id").alias("position"), F.expr(f"pmod((id + 0.5D) * {GOLDEN}D, 1D)").alias("point"))
    cells = targets.where("target >= 1").withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("share_from") * CELLS), F.floor(F.col("share_to") * CELLS))))
    named = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(
        cells.select("cell", "source_key", "share_from", "share_to"), "cell").where(
        "point >= share_from and point < share_to").select(
        "position", "source_key", F.expr(f"position div {SLOT_CHUNK}").alias("chunk"))
    earlier = Window.partitionBy("source_key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = named.groupBy("source_key", "chunk").count().select(
        "source_key", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source_key", "chunk").orderBy("position")
    ranked = named.withColumn("nth", F.row_number().over(within)).join(offsets, ["source_key", "chunk"])
    return opening.unionByName(ranked.select("position", "source_key", (F.col("before") + F.col("nth")).alias("rank")))


def shuffled_starts(sizes: DataFrame, seed: int) -> DataFrame:
    """``sizes`` with ``start``: the words of its source that stand before it in a seeded shuffle."""
    mixed = sizes.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "size")).withColumn(
        "part", F.pmod(F.shiftright("order", 52), F.lit(SHUFFLE_PARTS)))
    earlier = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = mixed.groupBy("source_key", "part").agg(F.sum("size").alias("words")).select(
        "source_key", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source_key", "part").orderBy("order", "doc_id", "row_key").rowsBetween(
        Window.unboundedPreceding, 0)
    return mixed.withColumn("through", F.sum("size").over(within)).join(offsets, ["source_key", "part"]).withColumn(
        "start", F.col("before") + F.col("through") - F.col("size")).drop("order", "part", "through", "before")


def mix(sizes: DataFrame, seed: int = 17, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix's pieces in order of position, and the targets by source.

    sizes: row_key (unique), doc_id, source, size in words. A piece is a stretch
    of one document: position, source_key, row_key, doc_id, from_word, to_word.
    Documents without words have no piece. The same rows give the same mix.
    """
    targets = stable(source_targets(sizes), "mix-targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    slots = stable(schedule(targets, -(-total // block_words)), "mix-slots")
    blocks = targets.join(slots.groupBy("source_key").agg(F.count("*").alias("slots")), "source_key").select(
        "source", "source_key", "source_size", F.round("target").cast("long").alias("words"),
        F.greatest(F.ceil(F.round("target") / F.col("slots")), F.lit(1)).alias("block"))
    placed = shuffled_starts(sizes.where("size > 0").join(
        blocks, sizes["source"].eqNullSafe(blocks["source"])).drop("source"), seed)
    first_word: Column = F.col("read") * F.col("source_size") + F.col("start")
    taken = placed.withColumn("read", F.explode(F.sequence(F.lit(0), F.lit(MAX_READS - 1)))).withColumn(
        "first", first_word).where("first < words").withColumn("last", F.least(F.col("first") + F.col("size"), "words"))
    pieces = taken.withColumn("rank", F.explode(F.expr("sequence(first div block, (last - 1) div block)")))
    return pieces.join(slots, ["source_key", "rank"]).select(
        "position", "source_key", "row_key", "doc_id",
        (F.greatest("first", F.col("rank") * F.col("block")) - F.col("first")).alias("from_word"),
        (F.least("last", (F.col("rank") + 1) * F.col("block")) - F.col("first")).alias("to_word")), targets


def _sizes(docs: DataFrame, row: Column) -> DataFrame:
    return stable(docs.select(row.alias("row_key"), F.col("doc_id"), F.col("source"),
                              word_count(whole_text()).alias("size")), "mix-sizes")


def taken_words(docs: DataFrame, row: str | None = None, seed: int = 17) -> DataFrame:
    """One row per row of ``docs``: row_key, doc_id, size, source_size, target, taken.

    ``taken`` counts the words that the mix takes of the document, repeats included.
    Null and empty texts have size 0 and are never taken; a null source is a source
    of its own. An empty table gives no rows.
    """
    sizes = _sizes(docs, F.col(row) if row else F.monotonically_increasing_id())
    pieces, targets = mix(sizes, seed)
    taken = pieces.groupBy("row_key").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return sizes.join(taken, "row_key", "left").join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "row_key", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: whole documents, each as often as its taken words come to, rounded."""
    stored, row = keyed(docs, "mix")
    reads = taken_words(stored, row, seed).where("taken > 0").select(
        F.col("row_key").alias(row), F.round(F.col("taken") / F.col("size")).cast("int").alias("reads")).where("reads > 0")
    return stored.join(reads, row).select(
        F.struct(*[stored[c] for c in docs.columns]).alias("document"),
        F.explode(F.sequence(F.lit(1), "reads")).alias("read")).select("document.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes of it."""
    return taken_words(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")
