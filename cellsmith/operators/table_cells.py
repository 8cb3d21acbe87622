"""Column summaries of many saved table views over one table, from shared passes over it.

Saved views repeat their conditions in ever new combinations. So each distinct condition is
checked once a row, and the row is tagged with the conditions it meets, one bit each. Rows are
then counted by tag, column and value. Which views a tag passes is worked out inside the tasks,
on the few distinct tags of a batch: neither the plan nor the rows grow with the number of views.

Counts, sums and extremes add up over tags. For distinct counts, medians and modes, the counts
are dealt out by value, so that one task sees all tags of a value, and only its totals leave it.

Views that keep only values that occur once need their rows' other columns too. Of a value that
occurs once there is one row, so such rows are few. They go on as rows of their own, tagged with
the views that keep them.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import reduce
from typing import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.functions.formatting import percent_text
from cellsmith.operators import summaries as S
from cellsmith.operators.conditions import ANY_OPERATORS, UNIQUE, column_kinds, compile_condition, parse_conditions, qcol
from cellsmith.session import stable

#: Conditions tagged in one long: seven bytes, so that the sign bit stays free.
WORD_BITS = 56
#: Rows that a task works on at a time.
CHUNK_ROWS = 100_000
#: Calculations that need a view's distinct values.
BY_VALUE = (S.COUNT_UNIQUE, S.MEDIAN, S.MODE)
COUNTS = (S.COUNT_ALL, S.COUNT_VALUES, S.COUNT_EMPTY, S.COUNT_UNIQUE)
TEXTS = (S.PERCENT_EMPTY, S.PERCENT_NOT_EMPTY, S.EARLIEST, S.LATEST, S.DATE_RANGE)

#: A view's conditions: each one's bit in the tags, and its link to the next ("and", "or").
Chain = list[tuple[int, str]]
ADDED = ("rows", "values", "sum", "numbers")
LEAST, MOST = ("low", "first"), ("high", "last")


def half_even(value: Column, decimals: int = 2) -> Column:
    """Rounded on the binary value, halves to even."""
    return F.regexp_replace(F.format_number(value, decimals), ",", "").cast("double")


def compile_views(known: DataFrame, views: list) -> tuple[list[Column], list[Chain], dict[int, list[str]]]:
    """The distinct conditions of all views, each view's chain of them, and the columns whose values a view keeps if they occur once."""
    kinds = column_kinds(known)
    predicates: list[Column] = []
    bits: dict[tuple, int | None] = {}
    chains, uniques = [], {}
    for view, filters in enumerate(views):
        chain, single = [], []
        for condition in parse_conditions(filters):
            if condition.column not in kinds:
                continue
            if condition.operator == UNIQUE:
                single.append(condition.column)
                continue
            value = None if condition.operator in ANY_OPERATORS else json.dumps(condition.value)
            key = (condition.column, condition.operator, value)
            if key not in bits:
                predicate = compile_condition(condition, known, kinds)
                bits[key] = None if predicate is None else len(predicates)
                predicates += [] if predicate is None else [predicate]
            if bits[key] is not None:
                chain.append((bits[key], condition.conjunction))
        chains.append(chain)
        if single:
            uniques[view] = single
    return predicates, chains, uniques


def condition_tags(predicates: list[Column]) -> Column:
    """The conditions that a row meets as bytes: condition i is bit i % 8 of byte i // 8."""
    words = []
    for start in range(0, max(len(predicates), 1), WORD_BITS):
        bits = [F.when(met, F.lit(1 << (WORD_BITS - 8 - at // 8 * 8 + at % 8)).cast("long")).otherwise(F.lit(0).cast("long"))
                for at, met in enumerate(predicates[start:start + WORD_BITS])]
        word = reduce(Column.bitwiseOR, bits, F.lit(0).cast("long"))
        words.append(F.lpad(F.hex(word), WORD_BITS // 4, "0"))
    return F.unhex(F.concat(*words))


class Tags:
    """The tags of a chunk of rows, looked at once for each distinct one."""

    def __init__(self, tags: pa.ChunkedArray):
        self.codes, kinds = pd.factorize(tags.to_pandas())
        self.bytes = np.frombuffer(b"".join(kinds), np.uint8).reshape(len(kinds), -1).T.copy()

    def passing(self, chain: Chain) -> np.ndarray:
        """Which distinct tags pass a chain, folded from left to right.

        A condition that is neither true nor false counts as not met: without negation, that leads to the same rows.
        """
        passed, link = np.ones(self.bytes.shape[1], bool), "and"
        for bit, following in chain:
            met = (self.bytes[bit // 8] >> (bit % 8) & 1).astype(bool)
            passed = passed | met if link == "or" else passed & met
            link = following
        return passed


def _starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """The places of rows that differ in a key from the row before. Nulls are equal."""
    new = np.zeros(len(rows), bool)
    new[0] = True
    for key in keys:
        codes = pd.factorize(rows[key].to_pandas())[0]
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def _chunks(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """A task's rows in large chunks; neighbours that are equal in the keys stay together."""
    held, size, enough = [], 0, CHUNK_ROWS
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        size += batch.num_rows
        if size >= enough:
            rows = pa.concat_tables(held)
            last = int(_starts(rows, keys)[-1])
            if last:
                yield rows.slice(0, last)
            held, size = [rows.slice(last)], size - last
            enough = max(CHUNK_ROWS, 2 * size)
    if size:
        yield pa.concat_tables(held)


def _by_column(rows: pa.Table) -> Iterator[tuple[int, slice]]:
    """Each column's rows in a chunk that is sorted by column."""
    column = rows["column"].to_numpy()
    starts = np.flatnonzero(np.r_[True, column[1:] != column[:-1]])
    for start, end in zip(starts, [*starts[1:], len(column)]):
        yield int(column[start]), slice(start, end)


def _batches(found: list[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*found), kinds)], names)


def _totals(counted: DataFrame, chains: dict[int, Chain], asked: dict[int, list[int]]) -> DataFrame:
    """What adds up, for each view and column that it asks for (``asked`` has the views by column)."""
    there, numbered = F.col("value").isNotNull(), F.col("number").isNotNull()
    by_tag = counted.groupBy("tags", "column").agg(
        F.sum("n").alias("rows"), F.sum(F.when(there, F.col("n")).otherwise(0)).alias("values"),
        F.coalesce(F.sum(F.col("number") * F.col("n")), F.lit(0.0)).alias("sum"), F.sum(F.when(numbered, F.col("n")).otherwise(0)).alias("numbers"),
        F.min("number").alias("low"), F.min(F.unix_date("day")).alias("first"), F.max("number").alias("high"), F.max(F.unix_date("day")).alias("last"))
    names = [*ADDED, *LEAST, *MOST]

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches, ["tags", "column"]):
            rows = rows.sort_by("column")
            tags = Tags(rows["tags"])
            figures = np.array([rows[name].to_pandas().to_numpy(float, na_value=np.nan) for name in names])
            found = []
            for column, part in _by_column(rows):
                codes, own = tags.codes[part], figures[:, part]
                for view in asked.get(column, ()):
                    kept = own[:, tags.passing(chains[view])[codes]]
                    if kept.shape[1]:
                        found.append((view, column, *kept[:4].sum(axis=1), *np.fmin.reduce(kept[4:6], axis=1), *np.fmax.reduce(kept[6:], axis=1)))
            yield from _batches(found, ["view", "column", *names], [pa.int32(), pa.int32(), *[pa.float64()] * len(names)])

    found = by_tag.select("tags", "column", *[F.col(name).cast("double") for name in names]).mapInArrow(
        total, "view int, column int, " + ", ".join(f"`{name}` double" for name in names))
    least, most = ([fold(F.when(~F.isnan(name), F.col(name))).alias(name) for name in of] for fold, of in ((F.min, LEAST), (F.max, MOST)))
    return found.groupBy("view", "column").agg(*[F.sum(name).alias(name) for name in ADDED], *least, *most)


def _by_value(counted: DataFrame, chains: dict[int, Chain], asked: dict[str, dict[int, list[int]]]) -> DataFrame:
    """Distinct values, mode and median of each view and column that it asks for (``asked`` has the views by calculation and column)."""
    columns = sorted({column for views in asked.values() for column in views})
    # Equal numbers may be written differently, so a number's texts stay together; other values are dealt out by themselves.
    dealt = (counted.where(F.col("column").isin(columns)).withColumn("other", F.when(F.col("number").isNull(), F.col("value")))
             .repartitionByRange("column", "number", "other")
             .select("tags", "column", "number", "value", "n", F.spark_partition_id().alias("part")))
    dealt = stable(dealt, "view-values-dealt")
    order = ["part", "column", "number", "value"]
    schema, kinds = "view int, column int, part int, calculation string, n long, number double", [
        pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.float64()]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _parts(batches):
            tags = Tags(rows["tags"])
            times, numbers = rows["n"].to_numpy(), rows["number"].to_pandas().to_numpy(float)
            found = []
            for column, own in _by_column(rows):
                codes, n, number = tags.codes[own], times[own], numbers[own]
                values = _starts(rows.slice(own.start, own.stop - own.start), ["number", "value"])
                for view in asked[S.COUNT_UNIQUE].get(column, ()):
                    kept = tags.passing(chains[view])[codes]
                    found.append((view, column, part, S.COUNT_UNIQUE, int(np.logical_or.reduceat(kept, values).sum()), None))
                numbered = ~np.isnan(number)
                codes, n, number = codes[numbered], n[numbered], number[numbered]
                if not len(n):
                    continue
                starts = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
                for view in asked[S.MODE].get(column, ()):
                    often = np.add.reduceat(n * tags.passing(chains[view])[codes], starts)
                    most = int(often.argmax())
                    if often[most]:
                        found.append((view, column, part, S.MODE, int(often[most]), float(number[starts[most]])))
                for view in asked[S.MEDIAN].get(column, ()):
                    found.append((view, column, part, S.MEDIAN, int(n[tags.passing(chains[view])[codes]].sum()), None))
            yield from _batches(found, ["view", "column", "part", "calculation", "n", "number"], kinds)

    together = dealt.repartition("part").sortWithinPartitions(*order)
    found = stable(together.mapInArrow(count, schema), "view-value-counts")
    calculation = F.col("calculation")
    figures = found.groupBy("view", "column").agg(
        F.sum(F.when(calculation == S.COUNT_UNIQUE, F.col("n"))).alias("distinct"),
        F.min(F.when(calculation == S.MODE, F.struct((-F.col("n")).alias("n"), "number")))["number"].alias("mode"))

    # A median is one or two values at known places: each is looked up in the part of the values that holds it.
    sizes = found.where(calculation == S.MEDIAN).groupBy("view", "column", "part").agg(F.sum("n").alias("n"))
    of_view = Window.partitionBy("view", "column")
    sizes = sizes.select("*", F.sum("n").over(of_view).alias("all"), (F.sum("n").over(of_view.orderBy("part")) - F.col("n")).alias("before"))
    middle = F.explode(F.array_distinct(F.array(F.floor((F.col("all") - 1) / 2), F.floor(F.col("all") / 2))))
    places = sizes.where("all > 0").select("*", middle.alias("at")).where("at >= before AND at < before + n")
    sought: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    for row in places.select("view", "column", "part", (F.col("at") - F.col("before")).alias("at")).collect():
        sought[row.part, row.column].append((row.view, row.at))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed: dict[tuple[int, int, int], int] = defaultdict(int)
        for part, rows in _parts(batches):
            tags = Tags(rows["tags"])
            times, numbers = rows["n"].to_numpy(), rows["number"].to_numpy()
            found = []
            for column, own in _by_column(rows):
                before = {}
                for view, at in sought.get((part, column), ()):
                    if view not in before:
                        upto = np.cumsum(times[own] * tags.passing(chains[view])[tags.codes[own]])
                        before = {view: (passed[part, column, view], upto)}
                        passed[part, column, view] += int(upto[-1])
                    start, upto = before[view]
                    if start <= at < start + upto[-1]:
                        found.append((view, column, float(numbers[own][np.searchsorted(upto, at - start, "right")])))
            yield from _batches(found, ["view", "column", "number"], [pa.int32(), pa.int32(), pa.float64()])

    held = sorted({column for _, column in sought})
    medians = (dealt.where(F.col("column").isin(held) & F.col("number").isNotNull()).repartition("part").sortWithinPartitions(*order)
               .mapInArrow(look_up, "view int, column int, number double")
               .groupBy("view", "column").agg(((F.min("number") + F.max("number")) / 2).alias("median")))
    return figures.join(medians, ["view", "column"], "left")


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Chunks of one part each, from rows sorted by part, column, number and value."""
    for rows in _chunks(batches, ["part", "column", "number"]):
        starts = [*_starts(rows, ["part"]), len(rows)]
        for start, end in zip(starts, starts[1:]):
            yield rows["part"][int(start)].as_py(), rows.slice(start, end - start)


def _once(rows: DataFrame, chains: dict[int, Chain], columns: dict[int, int]) -> tuple[DataFrame, dict[int, Chain]]:
    """The rows whose value in the view's column occurs once among the rows that the view keeps, and chains for their new tags."""
    views: dict[int, list[int]] = defaultdict(list)
    for view, column in columns.items():
        views[column].append(view)
    bits = {view: bit for bit, view in enumerate(view for listed in views.values() for view in listed)}
    width = -(-len(bits) // 8)
    checks = F.array(*[F.struct(F.lit(column).alias("column"), F.col("entries")[column]["value"].alias("value")) for column in views])
    counted = (rows.select("tags", "entries", F.explode(checks).alias("c")).where("c.value IS NOT NULL")
               .groupBy("tags", "c.column", "c.value").agg(F.count(F.lit(1)).alias("n"), F.max("entries").alias("entries")))

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, ["column", "value"]):
            tags, times = Tags(chunk["tags"]), chunk["n"].to_numpy()
            for column, own in _by_column(chunk):
                part = chunk.slice(own.start, own.stop - own.start)
                starts = _starts(part, ["value"])
                lengths = np.diff(np.r_[starts, len(part)])
                marks = np.zeros((width, len(part)), np.uint8)
                for view in views[column]:
                    kept = tags.passing(chains[view])[tags.codes[own]]
                    single = np.add.reduceat(times[own] * kept, starts) == 1
                    marks[bits[view] // 8] |= (kept & np.repeat(single, lengths)).astype(np.uint8) << (bits[view] % 8)
                some = np.flatnonzero(marks.any(axis=0))
                if len(some):
                    marked = pa.array([mark.tobytes() for mark in marks.T[some]], pa.binary())
                    yield from pa.table({"tags": marked, "entries": part["entries"].take(pa.array(some))}).to_batches(10_000)

    dealt = counted.repartition("column", "value").sortWithinPartitions("column", "value")
    single = dealt.mapInArrow(pick, T.StructType([T.StructField("tags", T.BinaryType()), rows.schema["entries"]]))
    return stable(single, "view-singles"), {view: [(bit, "and")] for view, bit in bits.items()}


def _entry(df: DataFrame, number: int, name: str) -> Column:
    """One column's value as what summaries need: an exact key, a number and a day."""
    kind = df.schema[name].dataType
    text = isinstance(kind, T.StringType)
    timed = isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType))
    key = F.md5(qcol(name)) if text else qcol(name).cast("string")
    nothing = F.lit(None)
    return F.struct(F.lit(number).alias("column"), key.alias("value"), (nothing if timed else S.numeric(df, name)).cast("double").alias("number"),
                    (F.to_date(qcol(name)) if timed else nothing).cast("date").alias("day"))


def summarize_views(df: DataFrame, views: list, wanted: DataFrame, filtered: Iterable[str]) -> DataFrame:
    """The ``wanted`` summaries (view, column_name, calculation_type and any other columns) of all ``views``.

    A view is a filter chain; wanted.view is its place in ``views``. Adds kept_rows, number (counts, Sum, Mean,
    Median, Mode, Min, Max and Range, rounded to two decimals) and text (percentages and dates). Calculations that
    don't suit their column leave both null. Calculations of columns that ``df`` lacks give no row.
    """
    wanted = wanted.where(F.col("column_name").isin(*df.columns))
    pairs = wanted.select("view", "column_name", "calculation_type").distinct().collect()
    names = sorted({pair.column_name for pair in pairs})
    place = {name: at for at, name in enumerate(names)}
    can_filter = set(filtered)
    predicates, chains, uniques = compile_views(df.select(*[qcol(name) for name in df.columns if name in can_filter]), views)
    checked = sorted({name for columns in uniques.values() for name in columns} - set(names))
    place |= {name: at for at, name in enumerate(checked, len(names))}
    entries = F.array(*[_entry(df, at, name) for name, at in place.items()])
    rows = df.select(condition_tags(predicates).alias("tags"), entries.alias("entries"))

    # The entry without a column counts a view's rows.
    no_column = F.array(F.struct(F.lit(-1).alias("column"), *[F.lit(None).cast(kind).alias(name) for name, kind in (
        ("value", "string"), ("number", "double"), ("day", "date"))]))
    shown = F.concat(no_column, F.slice("entries", 1, len(names)))
    key = [F.col(f"e.{name}").alias(name) for name in ("column", "value", "number", "day")]
    totals, by_value = [], []

    def summarize(rows: DataFrame, chains: dict[int, Chain]) -> None:
        """Adds the figures of the views in ``chains``."""
        asked: dict[int, set[int]] = defaultdict(set)
        valued: dict[str, dict[int, list[int]]] = {calculation: defaultdict(list) for calculation in BY_VALUE}
        for pair in pairs:
            if pair.view in chains:
                asked[-1].add(pair.view)
                asked[place[pair.column_name]].add(pair.view)
                if pair.calculation_type in BY_VALUE:
                    valued[pair.calculation_type][place[pair.column_name]].append(pair.view)
        counted = stable(rows.select("tags", F.explode(shown).alias("e")).groupBy("tags", *key).agg(F.count(F.lit(1)).alias("n")), "view-values")
        totals.append(_totals(counted, chains, {column: sorted(found) for column, found in asked.items()}))
        by_value.append(_by_value(counted, chains, valued))

    summarize(rows, {view: chain for view, chain in enumerate(chains) if view not in uniques})
    left, step = {view: chains[view] for view in uniques}, 0
    while left:
        rows, left = _once(rows, left, {view: place[uniques[view][step]] for view in left})
        step += 1
        summarize(rows, {view: chain for view, chain in left.items() if len(uniques[view]) == step})
        left = {view: chain for view, chain in left.items() if len(uniques[view]) > step}

    spark = df.sparkSession
    columns = spark.createDataFrame([(name, at, isinstance(df.schema[name].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)))
                                     for name, at in place.items() if at < len(names)], "column_name string, column int, timed boolean")
    added, valued = (stable(reduce(DataFrame.unionByName, parts), purpose) for parts, purpose in ((totals, "view-totals"), (by_value, "view-figures")))
    kept = added.where("column = -1").select("view", F.col("rows").cast("long").alias("kept_rows"))
    both = ["view", "column"]
    joined = (wanted.join(F.broadcast(columns), "column_name").join(kept, "view", "left").join(added.where("column >= 0"), both, "left")
              .join(valued, both, "left"))
    calc, timed = F.col("calculation_type"), F.col("timed")
    total = {name: F.coalesce(F.col(name).cast("long"), F.lit(0)) for name in ("kept_rows", "values", "distinct")}
    empty = total["kept_rows"] - total["values"]
    number = F.when(calc == S.COUNT_ALL, total["kept_rows"]).when(calc == S.COUNT_VALUES, total["values"]).when(
        calc == S.COUNT_EMPTY, empty).when(calc == S.COUNT_UNIQUE, total["distinct"]).cast("double")
    for name, value in ((S.SUM, F.coalesce("sum", F.lit(0.0))), (S.MEAN, F.try_divide("sum", "numbers")), (S.MEDIAN, F.col("median")),
                        (S.MODE, F.col("mode")), (S.MIN, F.col("low")), (S.MAX, F.col("high")), (S.RANGE, F.col("high") - F.col("low"))):
        number = F.when((calc == name) & ~timed, half_even(value)).otherwise(number)
    first, last = (F.date_format(F.date_from_unix_date(F.col(name).cast("int")), "yyyy-MM-dd") for name in ("first", "last"))
    text = F.when(calc == S.PERCENT_EMPTY, percent_text(empty, total["kept_rows"])).when(
        calc == S.PERCENT_NOT_EMPTY, percent_text(total["values"], total["kept_rows"])).when(calc == S.EARLIEST, first).when(
        calc == S.LATEST, last).when(calc == S.DATE_RANGE, F.concat(first, F.lit(" - "), last))
    return joined.select(*wanted.columns, total["kept_rows"].alias("kept_rows"), number.alias("number"), text.alias("text"))
