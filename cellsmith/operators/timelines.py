"""Histories by key, cut into stretches of time, so that a busy key is never ordered in one task.

What happens within a stretch is ordered there. What a stretch needs from before is one row
per key and earlier stretch, which is small, and is carried over the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsmith.operators.conditions import qcol
from cellsmith.session import stable

HOUR = 3600
DAY = 24 * HOUR


def stretch(time: Column, seconds: int) -> Column:
    """The number of the stretch of time in which an instant lies."""
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000))


def carry_last(rows: DataFrame, key: str, time: str, order: list[str], value: Column, name: str, seconds: int = DAY) -> DataFrame:
    """Adds ``name``: the last ``value`` that isn't null among the rows before each row, in order of time and ``order``."""
    cut = rows.withColumns({"__value": value, "__stretch": stretch(qcol(time), seconds)})
    ordered = [qcol(c) for c in (time, *order)]
    before = Window.partitionBy(qcol(key), "__stretch").orderBy(*ordered).rowsBetween(Window.unboundedPreceding, -1)
    ends = cut.groupBy(qcol(key).alias("__key"), F.col("__stretch").alias("__at")).agg(
        F.max_by("__value", F.when(F.col("__value").isNotNull(), F.struct(*ordered))).alias("__end"))
    earlier = Window.partitionBy("__key").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("__key", "__at", F.last("__end", ignorenulls=True).over(earlier).alias("__carried"))
    found = cut.withColumn("__inside", F.last("__value", ignorenulls=True).over(before)).join(
        carried, qcol(key).eqNullSafe(F.col("__key")) & (F.col("__stretch") == F.col("__at")))
    return found.select(*[qcol(c) for c in rows.columns], F.coalesce("__inside", "__carried").alias(name))


def as_of(events: DataFrame, states: DataFrame, key: str, time: str, state_time: str, order: list[str],
          value: Column, name: str, seconds: int = DAY) -> DataFrame:
    """Adds to each event the ``value`` of its key's latest state at that time, null where there is none yet.

    A state counts from its very instant on. Of states at one instant, the last in ``order`` is in force."""
    kinds = {field.name: field.dataType for field in events.schema.fields}
    changes = states.select(qcol(key).alias(key), qcol(state_time).alias(time), F.struct(value.alias("value")).alias("__state"),
                            F.struct(*[qcol(c) for c in order]).alias("__order"),
                            *[F.lit(None).cast(kind).alias(c) for c, kind in kinds.items() if c not in (key, time)])
    # A state comes before the events of its instant.
    both = changes.withColumn("__event", F.lit(False)).unionByName(events.withColumn("__event", F.lit(True)), allowMissingColumns=True)
    found = carry_last(both, key, time, ["__event", "__order"], F.col("__state"), "__found", seconds)
    return found.where("__event").select(*[qcol(c) for c in events.columns], F.col("__found.value").alias(name))


def count_recent(rows: DataFrame, key: str, time: str, name: str, seconds: int = DAY) -> DataFrame:
    """Adds ``name``: the rows of the same key in the ``seconds`` up to each row, both ends included."""
    at = stretch(qcol(time), seconds)
    # Rows also stand in the next stretch, for the counts that reach back over the cut.
    shown = rows.select("*", F.posexplode(F.array(at, at + 1)).alias("__copy", "__stretch"), F.unix_micros(qcol(time)).alias("__micros"))
    recent = Window.partitionBy(qcol(key), "__stretch").orderBy("__micros").rangeBetween(-seconds * 1_000_000, 0)
    return shown.withColumn(name, F.count(F.lit(1)).over(recent)).where("__copy = 0").select(*[qcol(c) for c in rows.columns], name)


def next_after_expiry(entries: DataFrame, seconds: int) -> DataFrame:
    """Links each entry (key, id, time) to the first one of its key more than ``seconds`` later: id, next_id.

    That entry lies in the next stretch of ``seconds``, at a later place in it, or else it is the first one of
    the stretches after that."""
    micros = F.unix_micros("time")
    cut = entries.select("key", "id", stretch(F.col("time"), seconds).alias("at"), F.struct(micros.alias("micros"), "id").alias("entry"))
    firsts = cut.groupBy("key", "at").agg(F.min("entry").alias("first"))
    along = Window.partitionBy("key").orderBy("at")
    later = firsts.select("key", "at", F.when(F.lead("at").over(along) == F.col("at") + 1, F.lead("first", 2).over(along))
                          .otherwise(F.lead("first").over(along)).alias("later"))
    # Each entry also stands in the stretch before its own, as a goal, moved back by the time to live.
    goals = cut.select("key", "id", (F.col("at") - 1).alias("at"), (F.col("entry.micros") - seconds * 1_000_000).alias("place"), F.col("entry").alias("goal"))
    sources = cut.select("key", "id", "at", F.col("entry.micros").alias("place"), F.lit(None).cast(cut.schema["entry"].dataType).alias("goal"))
    ahead = Window.partitionBy("key", "at").orderBy(F.col("place").desc()).rangeBetween(Window.unboundedPreceding, -1)
    soon = sources.unionByName(goals).withColumn("soon", F.min("goal").over(ahead)).where("goal IS NULL")
    return soon.join(later, ["key", "at"]).select("id", F.coalesce("soon", "later")["id"].alias("next_id")).where("next_id IS NOT NULL")


def follow_links(starts: DataFrame, links: DataFrame) -> DataFrame:
    """All ids that are reached from ``starts`` (id) over ``links`` (id, next_id), starts included.

    Each round doubles the links' reach, so a chain of n links takes log2(n) rounds."""
    reached, links = starts.select("id"), stable(links, "links")
    while not links.isEmpty():
        reached = stable(reached.unionByName(reached.join(links, "id").select(F.col("next_id").alias("id"))), "reached")
        further = links.select(F.col("id").alias("next_id"), F.col("next_id").alias("last_id"))
        links = stable(links.join(further, "next_id").select("id", F.col("last_id").alias("next_id")), "links")
    return reached


def replay_cache(runs: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Which runs a result cache would have served: id, outcome ('hit' or 'miss') and served_by (the id of the run that stored it).

    runs has key, id (unique), time and stores (whether the run would store a result if it missed). A stored
    result serves runs of its key up to ``seconds`` later; the next run after that which stores takes its place.
    """
    runs = stable(runs.select("key", "id", "time", "stores"), "cache-runs")
    entries = runs.where("stores")
    starts = entries.groupBy("key").agg(F.min(F.struct("time", "id"))["id"].alias("id"))
    stored = entries.join(follow_links(starts, next_after_expiry(entries, seconds)), "id").select(
        "key", F.struct("time", "id").alias("store"), stretch(F.col("time"), seconds).alias("at"))
    # A key stores at most once in a stretch, so a run meets at most two results.
    near = stored.select("key", "store", F.explode(F.array("at", F.col("at") + 1)).alias("at"))
    age = F.unix_micros("time") - F.unix_micros("store.time")
    serves = (F.col("store") < F.struct("time", "id")) & (age <= seconds * 1_000_000)
    served = runs.withColumn("at", stretch(F.col("time"), seconds)).join(near, ["key", "at"]).where(serves).groupBy("id").agg(
        F.max("store")["id"].alias("served_by"))
    return runs.join(served, "id", "left").select("id", F.when(F.col("served_by").isNull(), "miss").otherwise("hit").alias("outcome"), "served_by")
