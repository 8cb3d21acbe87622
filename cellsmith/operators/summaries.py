"""Column summaries of a whole (filtered) table.

All requested calculations compile into one aggregation pass and come back
in long form: one row per column and calculation (a second calculation on the
same column never overwrites the first). Numeric calculations read text
leniently. Table-wide medians use Spark's percentile aggregate, whose buffer
holds one count per distinct value; per-group exact quantiles
(``exact_quantiles``) rank counted values across tasks instead, and
``approx_median`` bounds memory with a sketch.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.functions.formatting import percent_text
from cellsmith.functions.parsing import PLAIN_DECIMAL_RE, layout_date, lenient_double
from cellsmith.operators.conditions import qcol

COUNT_ALL = "Count all"
COUNT_VALUES = "Count values"
COUNT_EMPTY = "Count empty"
COUNT_UNIQUE = "Count unique values"
PERCENT_EMPTY = "Percent empty"
PERCENT_NOT_EMPTY = "Percent not empty"
EARLIEST = "Earliest date"
LATEST = "Latest date"
DATE_RANGE = "Date range"
SUM, MEAN, MEDIAN, MODE = "Sum", "Mean", "Median", "Mode"
MIN, MAX, RANGE = "Min", "Max", "Range"
# Every known calculation; any other type (or none) summarises to null.
CALCULATIONS = (COUNT_ALL, COUNT_VALUES, COUNT_EMPTY, COUNT_UNIQUE, PERCENT_EMPTY, PERCENT_NOT_EMPTY,
                EARLIEST, LATEST, DATE_RANGE, SUM, MEAN, MEDIAN, MODE, MIN, MAX, RANGE)


def numeric(df: DataFrame, column: str) -> Column:
    """A column as double: numbers as they are, text read leniently."""
    c = qcol(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return lenient_double(c)
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return c.cast("double")
    return F.lit(None).cast("double")


def _day_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def day_of(df: DataFrame, column: str) -> Column:
    """A column's calendar date: times by their date, text read in the known
    date layouts, anything else null."""
    c = qcol(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    if isinstance(dtype, T.StringType):
        return layout_date(c)
    return F.lit(None).cast("date")


def calculation(df: DataFrame, column: str, name: str) -> Column:
    """One calculation of one column as an aggregate expression."""
    c = qcol(column)
    if name == COUNT_ALL:
        return F.count(F.lit(1))
    if name == COUNT_VALUES:
        return F.count(c)
    if name == COUNT_EMPTY:
        return F.count_if(c.isNull())
    if name == COUNT_UNIQUE:
        return F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))
    if name == PERCENT_EMPTY:
        return percent_text(F.count_if(c.isNull()), F.count(F.lit(1)))
    if name == PERCENT_NOT_EMPTY:
        return percent_text(F.count(c), F.count(F.lit(1)))
    if name in (EARLIEST, LATEST, DATE_RANGE):
        day = day_of(df, column)
        if name == EARLIEST:
            return _day_text(F.min(day))
        if name == LATEST:
            return _day_text(F.max(day))
        return F.concat(_day_text(F.min(day)), F.lit(" - "), _day_text(F.max(day)))
    v = numeric(df, column)
    if name == SUM:
        return F.round(F.coalesce(F.sum(v), F.lit(0.0)), 2)
    if name == MEAN:
        return F.round(F.avg(v), 2)
    if name == MEDIAN:
        return F.round(F.median(v), 2)
    if name == MODE:
        return F.round(F.mode(v, deterministic=True), 2)
    if name == MIN:
        return F.round(F.min(v), 2)
    if name == MAX:
        return F.round(F.max(v), 2)
    if name == RANGE:
        return F.round(F.max(v) - F.min(v), 2)
    raise ValueError(f"Unknown calculation {name!r}")


def summarize(df: DataFrame, calculations: Iterable[tuple[str, str]],
              group_by: Iterable[str] = (), value_type: str = "string") -> DataFrame:
    """Long-form summaries: (group columns..., column_name, calculation,
    value) for every (column, calculation) pair. Most calculations share one
    aggregation; medians and modes are ranked or counted across tasks."""
    group_by = list(group_by)
    pairs = [(col, calc) for col, calc in calculations if col in df.columns]
    spread = [(col, calc) for col, calc in pairs if calc in (MEDIAN, MODE)]
    simple = [(col, calc) for col, calc in pairs if calc not in (MEDIAN, MODE)]
    parts = []
    if simple or not spread:
        parts.append(_one_pass(df, simple, group_by, value_type))
    for col, calc in spread:
        numbers = df.select(*[qcol(g) for g in group_by], numeric(df, col).alias("__num"))
        if calc == MEDIAN:
            values = exact_quantiles(numbers, group_by, "__num", {"__value": 0.5})
        else:
            values = mode_of(numbers, group_by, "__num").withColumnRenamed("mode", "__value")
        parts.append(values.select(*[qcol(g) for g in group_by], F.lit(col).alias("column_name"),
                                   F.lit(calc).alias("calculation"),
                                   F.round(F.col("__value").cast("double"), 2).cast(value_type).alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _one_pass(df: DataFrame, pairs: list[tuple[str, str]], group_by: list[str],
              value_type: str) -> DataFrame:
    groups = [qcol(g) for g in group_by]
    aggs = [(calculation(df, col, calc) if calc in CALCULATIONS else F.lit(None))
            .cast(value_type).alias(f"__c{i}") for i, (col, calc) in enumerate(pairs)]
    if not aggs:
        aggs = [F.lit(None).alias("__none")]
    wide = df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)
    if not pairs:
        return wide.select(*groups, F.lit(None).cast("string").alias("column_name"),
                           F.lit(None).cast("string").alias("calculation"),
                           F.lit(None).cast(value_type).alias("value")).where(F.lit(False))
    stacked = F.stack(F.lit(len(pairs)), *[v for i, (col, calc) in enumerate(pairs)
                                           for v in (F.lit(col), F.lit(calc), F.col(f"__c{i}"))])
    return wide.select(*groups, stacked.alias("column_name", "calculation", "value"))


def mode_of(df: DataFrame, group_by: list[str], column: str) -> DataFrame:
    """Most frequent non-null value per group, the lowest winning ties.

    Values are counted per (group, value) first with map-side combining, then
    one row per group is kept by a min over (-count, value), so no group's
    rows ever meet in one task."""
    counted = (df.where(qcol(column).isNotNull())
               .groupBy(*[qcol(g) for g in group_by], qcol(column).alias("__v"))
               .agg(F.count(F.lit(1)).alias("__n")))
    best = F.min(F.struct((-F.col("__n")).alias("neg"), F.col("__v").alias("v")))
    if not group_by:
        return counted.agg(best["v"].alias("mode"))
    modes = counted.groupBy(*[qcol(g) for g in group_by]).agg(best["v"].alias("mode"))
    groups = df.select(*[qcol(g) for g in group_by]).distinct()
    return groups.join(modes, [groups[g].eqNullSafe(modes[g]) for g in group_by], "left") \
        .select(*[groups[g] for g in group_by], "mode")


#: Digits of the parts in which long decimals are summed.
PART_DIGITS = 18


def _joined_parts(sums: Column, low: Column, high: Column) -> Column:
    """The double nearest to the number that sums of decimal parts (by place, from ``low`` to ``high``) make up."""
    whole, state = F.lit(10 ** PART_DIGITS).cast("decimal(38,0)"), "struct<carry: decimal(38,0), text: string>"

    def digits(sign: int) -> Column:
        def add(held: Column, place: Column) -> Column:
            total = (F.coalesce(F.try_element_at(sums, place), F.lit(0)) * sign + held["carry"]).cast("decimal(38,0)")
            part = F.pmod(total, whole).cast("decimal(38,0)")
            text = F.concat(F.lpad(part.cast("string"), PART_DIGITS, "0"), F.when(place == 0, ".").otherwise(""), held["text"])
            return F.struct(((total - part) / whole).alias("carry"), text.alias("text")).cast(state)

        return F.aggregate(F.sequence(F.least(low, F.lit(0)), F.greatest(high, F.lit(0))),
                           F.struct(F.lit(0).alias("carry"), F.lit("").alias("text")).cast(state), add)

    # What is carried out of the highest place has the number's sign. As text, a number of any length is rounded once.
    positive, negative = (F.concat(found["carry"].cast("string"), found["text"]).cast("double") for found in (digits(1), digits(-1)))
    return F.when(digits(1)["carry"] >= 0, positive).otherwise(-negative)


def exact_decimal_sums(df: DataFrame, group_by: list[str], text: str, name: str = "value") -> DataFrame:
    """Exact sum per group of plain decimals given as text, of any length. Groups without a decimal give no row.

    Each number is cut into parts of PART_DIGITS digits, counted from its decimal point, and the
    parts are summed by place. A group comes down to one sum per place."""
    number = df.where(qcol(text).rlike(PLAIN_DECIMAL_RE)).select(
        *[qcol(key) for key in group_by], F.when(qcol(text).startswith("-"), -1).otherwise(1).alias("__sign"),
        F.split(F.regexp_replace(qcol(text), "^[+-]", ""), "[.]").alias("__digits"))
    whole, part = F.col("__digits")[0], F.coalesce(F.try_element_at("__digits", F.lit(2)), F.lit(""))

    def parts(digits: Column, before_point: bool) -> Column:
        count = F.ceil(F.length(digits) / PART_DIGITS).cast("int")
        padded = (F.lpad if before_point else F.rpad)(digits, count * PART_DIGITS, F.lit("0"))
        return F.transform(F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>")), lambda at: F.struct(
            (count - 1 - at if before_point else -1 - at).alias("place"),
            F.substring(padded, at * PART_DIGITS + 1, F.lit(PART_DIGITS)).cast("decimal(18,0)").alias("part")))

    keys = [qcol(key) for key in group_by]
    summed = (number.select(*keys, "__sign", F.explode(F.concat(parts(whole, True), parts(part, False))).alias("__p"))
              .groupBy(*keys, F.col("__p.place").alias("__place")).agg(F.sum(F.col("__p.part") * F.col("__sign")).alias("__sum")))
    sums = F.map_from_entries(F.collect_list(F.struct("__place", "__sum")))
    both = summed.groupBy(*keys).agg(sums.alias("__sums"), F.min("__place").alias("__low"), F.max("__place").alias("__high"))
    return both.select(*keys, _joined_parts(F.col("__sums"), F.col("__low"), F.col("__high")).alias(name))


def approx_median(df: DataFrame, group_by: list[str], column: str,
                  accuracy: int = 1000) -> DataFrame:
    """Per group: exact n and an actual value whose rank is within n/accuracy
    of the middle (a fixed-size sketch per group)."""
    c = qcol(column)
    return df.groupBy(*[qcol(g) for g in group_by]).agg(
        F.count(c).alias("n"),
        F.percentile_approx(c, 0.5, accuracy).cast("double").alias("approx_median"))


def exact_quantiles(df: DataFrame, group_by: list[str], column: str,
                    probs: dict[str, float], times: str | None = None) -> DataFrame:
    """Exact quantiles per group with linear interpolation at 0-based position
    p x (n - 1) over the non-null values, one column per name in ``probs``;
    groups without values get nulls. ``times`` names a column that says how
    often a row's value occurs; without it, each row counts once.

    No group's values meet in one task: values are counted per (group, value),
    the counts are range-sorted across tasks, and each count learns its rank
    from per-partition sums (one row per partition and group) offset by a
    running sum. Only the few counts that hold a wanted rank are aggregated."""
    from cellsmith.session import stable

    keys = list(group_by)
    v = qcol(column)
    counts = (df.where(v.isNotNull())
              .groupBy(*[qcol(g) for g in keys], v.alias("__v"))
              .agg((F.sum(qcol(times)) if times else F.count(F.lit(1))).alias("__c")))
    order = [*[qcol(g).asc_nulls_first() for g in keys], F.col("__v").asc()]
    tagged = stable(counts.orderBy(*order).withColumn("__p", F.spark_partition_id()), "quantiles")
    sums = tagged.groupBy("__p", *[qcol(g) for g in keys]).agg(F.sum("__c").alias("__s"))
    earlier = Window.partitionBy(*[qcol(g) for g in keys]).orderBy("__p") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("__p").alias("__q"), *[qcol(g).alias(f"__k{i}") for i, g in enumerate(keys)],
        F.coalesce(F.sum("__s").over(earlier), F.lit(0)).alias("__off"),
        F.sum("__s").over(Window.partitionBy(*[qcol(g) for g in keys])).alias("__n"))
    cond = [F.col("__p") == F.col("__q")] + [qcol(g).eqNullSafe(F.col(f"__k{i}")) for i, g in enumerate(keys)]
    joined = tagged.join(offsets, cond)
    within = Window.partitionBy("__p", *[qcol(g) for g in keys]).orderBy("__v") \
        .rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("__off") + F.coalesce(F.sum("__c").over(within), F.lit(0))
    ranked = joined.withColumn("__lo", first).withColumn("__hi", F.col("__lo") + F.col("__c") - 1)
    aggs, wanted = [F.first("__n").alias("__n")], []
    for i, (name, p) in enumerate(probs.items()):
        pos = F.lit(float(p)) * (F.col("__n") - 1)
        for side, rank in (("a", F.floor(pos)), ("b", F.ceil(pos))):
            covers = (F.col("__lo") <= rank) & (rank <= F.col("__hi"))
            wanted.append(covers)
            aggs.append(F.max(F.when(covers, F.col("__v"))).alias(f"__{side}{i}"))
    hits = ranked.where(_any_of(wanted))
    picked = hits.groupBy(*[qcol(g) for g in keys]).agg(*aggs) if keys else hits.agg(*aggs)
    cols = []
    for i, (name, p) in enumerate(probs.items()):
        pos = F.lit(float(p)) * (F.col("__n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        a, b = F.col(f"__a{i}").cast("double"), F.col(f"__b{i}").cast("double")
        cols.append(F.when(lo == hi, a).otherwise((hi - pos) * a + (pos - lo) * b).alias(name))
    result = picked.select(*[qcol(g) for g in keys], *cols)
    if not keys:
        return result
    groups = df.select(*[qcol(g) for g in keys]).distinct()
    return groups.join(result, [groups[g].eqNullSafe(result[g]) for g in keys], "left") \
        .select(*[groups[g] for g in keys], *[result[n] for n in probs])


def _any_of(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
