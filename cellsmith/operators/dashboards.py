"""All charts of a dashboard at once: a few passes over each source, however many charts are saved.

The first pass profiles the columns that charts measure or bin: extremes, sums and
counts, one row in all. It fixes every histogram's bins and every percentage's whole.
The second sums the source by all columns that any chart groups by, and the third
counts the values of all binned columns. Both combine rows within their tasks before
anything is shuffled. Charts then take their groups, selections, bins and measures
from these sums, which are small beside the source.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsmith.operators.charts import _index, _scaled, _step_value, color_key, nice_step
from cellsmith.operators.conditions import qcol

CHART_SPEC = (
    "struct<chart_type: string, xAxis: struct<field: string>, "
    "yAxis: struct<primary: array<struct<field: string, aggregate: string>>>, color_by: struct<field: string>, "
    "selections: array<struct<action: string, range: array<string>>>, subplots: struct<horizontal: struct<field: string>>, "
    "size_by: struct<field: string, aggregate: string>, show_as: string, "
    "field: string, format: string, binBy: struct<type: string, value: string>>")
#: What a chart groups by; charts that agree in these share their groups.
GROUPING = ("category_field", "color_field", "facet_field", "bin_field", "bin_type", "bin_value")
DEFAULT_BINS = 10
KEY_TYPE = "struct<number: int, category: string, color_key: string, facet: string>"
BIN = "struct<number: int, mult: double, exp: int, width: double, last: long, fixed: boolean>"


def chart_settings(specs: DataFrame) -> DataFrame:
    """The settings of saved charts in columns. ``spec`` holds one JSON object; other columns stay."""
    s = F.from_json("spec", CHART_SPEC)
    kind = F.col("s.chart_type")
    measure = F.when(kind == "main", F.try_element_at("s.yAxis.primary", F.lit(1))).when(
        kind == "pie", F.struct(F.col("s.size_by.field"), F.col("s.size_by.aggregate")))
    parsed = specs.withColumn("s", s).where(kind.isin("main", "pie", "histogram")).withColumn("m", measure)
    main, histogram = kind == "main", kind == "histogram"
    return parsed.select(
        *[qcol(c) for c in specs.columns if c != "spec"], kind.alias("chart_type"),
        F.when(main, F.col("s.xAxis.field")).alias("category_field"),
        F.when(~histogram, F.col("s.color_by.field")).alias("color_field"),
        F.when(main, F.col("s.subplots.horizontal.field")).alias("facet_field"),
        F.when(histogram, F.col("s.field")).alias("bin_field"),
        F.when(histogram, F.coalesce("s.binBy.type", F.lit("max_bins"))).alias("bin_type"),
        F.when(histogram, F.col("s.binBy.value").try_cast("double")).alias("bin_value"),
        F.col("m.field").alias("value_field"),
        F.when(histogram, "count").otherwise(F.coalesce("m.aggregate", F.lit("sum"))).alias("aggregate"),
        F.when(main, F.col("s.selections")).alias("selections"),
        F.coalesce(F.when(histogram, F.col("s.format")).when(kind == "pie", F.col("s.show_as")) == "percentage",
                   F.lit(False)).alias("percentage"))


def _number(df: DataFrame, name: str) -> Column:
    """A measured column: exact decimals for whole and decimal numbers, doubles for the rest."""
    kind = df.schema[name].dataType
    if isinstance(kind, T.IntegralType):
        return qcol(name).cast("decimal(20,0)")
    return qcol(name) if isinstance(kind, T.DecimalType) else qcol(name).try_cast("double")


def _bins(number: int, kind: str, value: float | None, low: float, high: float) -> dict | None:
    """How one histogram bins values between ``low`` and ``high``; None when its settings make no bins."""
    if kind == "step_size":
        return {"number": number, "mult": value, "exp": 0, "width": value, "last": None, "fixed": True} if value and value > 0 else None
    if low == high:
        return {"number": number}
    count = int(value or DEFAULT_BINS)
    if count < 1:
        return None
    mult, exp = nice_step(high - low, count)
    width = _step_value(mult, exp)
    steps = high / width
    # The bin that would start at the maximum is closed into the one before it.
    last = round(steps) if abs(steps - round(steps)) < 1e-9 else None
    return {"number": number, "mult": mult, "exp": exp, "width": width, "last": last, "fixed": False}


def _bin_start(value: Column, bins: Column) -> Column:
    place = F.when(bins["fixed"], F.floor(value / bins["width"])).otherwise(_index(value, bins["width"]))
    place = F.when(place == bins["last"], place - 1).otherwise(place)
    return F.when(bins["mult"].isNull(), value).otherwise(_scaled(place, bins["mult"], bins["exp"]))


KEY = ("number", "category", "color_key", "facet")


def _group_sums(source: DataFrame, groupings: list[tuple[int, Row]], measured: list[str]) -> DataFrame:
    """Rows and sums of the measured columns per key of each grouping."""
    grouped = sorted({name for _, row in groupings for name in row[:3] if name is not None})
    places = {name: at for at, name in enumerate(grouped)}
    finest = source.groupBy(*[qcol(name).cast("string").alias(f"g{at}") for at, name in enumerate(grouped)]).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(_number(source, name)).alias(f"m{at}") for at, name in enumerate(measured)])
    named = finest.select("*", *[color_key(F.col(f"g{at}")).alias(f"c{at}") for at in range(len(grouped))])
    # As SQL text, because a column object per part of hundreds of keys takes seconds to build.
    keys = []
    for number, row in groupings:
        parts = ["CAST(NULL AS string)" if name is None else f"{kind}{places[name]}" for kind, name in zip("gcg", row[:3], strict=True)]
        keys.append(f"named_struct('number', {number}, {', '.join(f'{name!r}, {part}' for name, part in zip(KEY[1:], parts, strict=True))})")
    sums = [F.coalesce(F.sum(f"m{at}").cast("double"), F.lit(0.0)).alias(f"s{at}") for at in range(len(measured))]
    return (named.withColumn("key", F.explode(F.expr(f"CAST(array({', '.join(keys)}) AS array<{KEY_TYPE}>)")))
            .groupBy(*[F.col(f"key.{name}").alias(name) for name in KEY]).agg(F.sum("rows").cast("double").alias("rows"), *sums))


def _bin_counts(source: DataFrame, histograms: dict[str, list[dict]]) -> DataFrame:
    """Rows per bin of each histogram; ``histograms`` has the bins by column."""
    fields = list(histograms)
    values = F.array(*[F.struct(F.lit(at).alias("field"), qcol(name).try_cast("double").alias("value")) for at, name in enumerate(fields)])
    counted = (source.select(F.explode(values).alias("v")).select("v.*").where("value IS NOT NULL")
               .groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows")))
    # One literal holds all bins, so the plan doesn't grow with the histograms.
    all_bins = F.from_json(F.lit(json.dumps([histograms[name] for name in fields])), f"array<array<{BIN}>>")
    bins = counted.select(F.explode(all_bins[F.col("field")]).alias("bins"), "value", "rows")
    return (bins.groupBy("bins.number", _bin_start(F.col("value"), F.col("bins")).alias("bin_start"))
            .agg(F.sum("rows").cast("double").alias("rows")))


def _selected(category: Column, selections: Column) -> Column:
    """Whether a category passes all selections; one without a range changes nothing."""
    def passes(selection: Column) -> Column:
        inside = category.between(F.array_min(selection["range"]), F.array_max(selection["range"]))
        return F.coalesce(F.when(selection["action"] == "remove", ~inside).otherwise(inside), F.lit(True))

    return F.coalesce(F.forall(selections, passes), F.lit(True))


def draw_charts(source: DataFrame, charts: DataFrame) -> DataFrame:
    """The rows behind all ``charts`` (from ``chart_settings``) of one source, computed over all its rows.

    Adds facet, category, color_key, bin_start and value to the columns of ``charts``. A 'main' chart
    has a row per category, colour key and facet, without the null category; a 'pie' one per colour
    key; a 'histogram' one per bin that isn't empty. Percentages are shares of the chart's whole,
    null where that is 0. Charts that name a column the source lacks (case counts) give no rows.
    """
    known = F.array(*[F.lit(c) for c in source.columns])
    named = F.array_compact(F.array("category_field", "color_field", "facet_field", "bin_field", "value_field"))
    needed = F.when(F.col("chart_type") == "main", F.col("category_field")).when(
        F.col("chart_type") == "histogram", F.col("bin_field")).otherwise(F.lit(""))
    charts = charts.where(F.forall(named, lambda name: F.array_contains(known, name)) & needed.isNotNull())
    # Settings, not data, come to the driver: the distinct groupings and the measured columns.
    groupings = charts.select(*GROUPING).distinct().collect()
    measured = sorted(row[0] for row in charts.select("value_field").where("value_field IS NOT NULL").distinct().collect())
    binned = sorted({row.bin_field for row in groupings if row.bin_field is not None})
    added = "facet string, category string, color_key string, bin_start double, value double"
    if not groupings:
        return charts.withColumns({part.split()[0]: F.lit(None).cast(part.split()[1]) for part in added.split(", ")})

    profile = source.agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(_number(source, name)).cast("double").alias(f"sum {name}") for name in measured],
        *[how(qcol(name).try_cast("double")).alias(f"{label} {name}") for name in binned
          for label, how in (("low", F.min), ("high", F.max), ("values", F.count))]).first()
    histograms: dict[str, list[dict]] = {}
    for number, row in enumerate(groupings):
        if row.bin_field is not None and profile[f"low {row.bin_field}"] is not None:
            bins = _bins(number, row.bin_type, row.bin_value, profile[f"low {row.bin_field}"], profile[f"high {row.bin_field}"])
            if bins:
                histograms.setdefault(row.bin_field, []).append(bins)
    sums = _group_sums(source, [(number, row) for number, row in enumerate(groupings) if row.bin_field is None], measured)
    bins = _bin_counts(source, histograms) if histograms else source.sparkSession.createDataFrame([], "number int, bin_start double")
    sums = sums.unionByName(bins, allowMissingColumns=True)

    spark = source.sparkSession
    kinds = [charts.schema[name].dataType.simpleString() for name in GROUPING]
    names = spark.createDataFrame([(at, *row) for at, row in enumerate(groupings)],
                                  "number int, " + ", ".join(map(" ".join, zip(GROUPING, kinds, strict=True))))
    numbered = charts.join(names, [charts[name].eqNullSafe(names[name]) for name in GROUPING]).select(*[charts[c] for c in charts.columns], "number")
    by_count = (F.col("aggregate") == "count") | F.col("value_field").isNull()
    value, whole = F.when(by_count, F.col("rows")), F.when(F.col("bin_field").isNull() & by_count, float(profile["rows"]))
    for at, name in enumerate(measured):
        value = value.when(F.col("value_field") == name, F.col(f"s{at}"))
        whole = whole.when(F.col("value_field") == name, profile[f"sum {name}"])
    for name in binned:
        whole = whole.when(F.col("bin_field") == name, float(profile[f"values {name}"]))
    rows = numbered.join(sums, "number").where(
        (F.col("chart_type") != "main") | F.col("category").isNotNull() & _selected(F.col("category"), F.col("selections")))
    shown = F.when(F.col("percentage"), F.try_divide(value, whole)).otherwise(value)
    return rows.select(*charts.columns, "facet", "category", "color_key", "bin_start", shown.alias("value"))
