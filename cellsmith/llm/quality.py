"""Text quality by positive-unlabelled learning.

Trusted good texts are the positives; unlabelled texts are a mixture of good and
bad. With the share of good texts in that mixture (the class prior), the risk of
a classifier follows from these two sets alone. Its part for bad texts can't be
negative, so training stops lowering it at zero, which keeps the classifier from
overfitting the positives. The model is a logistic one over binned measures of
the whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.llm.tables import documents

#: At most so many positives, and so many unlabelled texts, serve for training.
TRAINING_ROWS = 10_000
BINS = 12
STEPS = 400
LEARNING_RATE = 0.05
SHRINKAGE = 1e-4
#: Scores from here on count as good.
GOOD_SCORE = 0.3
SYMBOLS = re.compile(r"[#*$%&|<>]")
END_MARK = re.compile(r"[.!?…:;][\"'”’»)\]]*\s*$")
DIGITS = re.compile(r"\d")
MEASURES = ("words", "word length", "distinct words", "commonest word", "word repeats the last", "symbols", "bars",
            "digits", "lines", "words per line", "lines with an end mark", "distinct lines")


def measures(text: str | None) -> list[float]:
    """The MEASURES of a whole text; a null or empty text gives zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(MEASURES)
    n, size = len(words), len(text)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    return [np.log(n), sum(map(len, words)) / n, len(counts) / n ** 0.8, max(counts.values()) / n,
            sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
            len(SYMBOLS.findall(text)) / size, text.count("|") / size, len(DIGITS.findall(text)) / size,
            np.log(len(lines)), n / len(lines), sum(bool(END_MARK.search(line)) for line in lines) / len(lines),
            len(set(lines)) / len(lines)]


def _measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([measures(text) for text in batch])


class QualityModel(NamedTuple):
    edges: np.ndarray
    weights: np.ndarray
    bias: float


def binned(edges: np.ndarray, table: np.ndarray) -> np.ndarray:
    """One indicator per measure and bin; equal edges leave their bins empty."""
    bins = np.column_stack([np.searchsorted(edge, column, side="right") for edge, column in zip(edges, table.T, strict=True)])
    hot = np.zeros((len(table), edges.shape[0] * (BINS + 1)), np.float32)
    hot[np.arange(len(table))[:, None], bins + np.arange(edges.shape[0]) * (BINS + 1)] = 1
    return hot


def fit_risk(positives: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk with sigmoid loss, by Adam over all rows.

    The loss is bounded, so that single far-off rows can't outweigh the rest.
    """
    edges = np.quantile(np.vstack([positives, unlabelled]), np.linspace(0, 1, BINS + 2)[1:-1], axis=0).T
    p, u = binned(edges, positives), binned(edges, unlabelled)
    weights, moment, square = (np.zeros(p.shape[1] + 1) for _ in range(3))

    def chance(rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(rows @ weights[:-1] + weights[-1])))

    def slope(rows: np.ndarray, errors: np.ndarray) -> np.ndarray:
        return np.r_[rows.T @ errors, errors.sum()] / len(rows)

    for step in range(1, STEPS + 1):
        at_p, at_u = chance(p), chance(u)
        steep_p, steep_u = at_p * (1 - at_p), at_u * (1 - at_u)
        bad_risk = at_u.mean() - prior * at_p.mean()
        bad_slope = slope(u, steep_u) - prior * slope(p, steep_p)
        # Below zero the bad texts' risk can only come from overfitting: climb back instead.
        gradient = -prior * slope(p, steep_p) + bad_slope if bad_risk >= 0 else -bad_slope
        gradient[:-1] += SHRINKAGE * weights[:-1]
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        weights -= LEARNING_RATE * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(edges, weights[:-1], float(weights[-1]))


def _some(rows: DataFrame) -> DataFrame:
    """A repeatable choice of at most TRAINING_ROWS document ids."""
    return rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit from documents and their labels (doc_id, quality).

    Labels 1 are the trusted positives. Documents without a label are the
    mixture; where all have one, all documents are. The prior is the share of
    label 1 among the labels. Without positives every text scores 0.5.
    """
    known = labels.where("quality is not null")
    prior = known.agg(F.avg("quality")).first()[0]
    # Ids are chosen first, so that only the chosen texts are measured.
    good = _some(docs.select("doc_id").join(known.where("quality = 1"), "doc_id", "left_semi"))
    unlabelled = docs.select("doc_id").where("doc_id is not null").join(known, "doc_id", "left_anti")
    mixture = _some(docs.where("doc_id is not null") if unlabelled.isEmpty() else unlabelled)
    chosen = good.withColumn("good", F.lit(True)).unionByName(mixture.withColumn("good", F.lit(False)))
    measure = F.pandas_udf(_measured, "array<double>", F.PandasUDFType.SCALAR_ITER)
    # The chosen ids are bounded by TRAINING_ROWS, so they can go to every task.
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "good", measure("text").alias("measures")).orderBy("doc_id").toPandas()
    rows = np.array(table["measures"].tolist(), float).reshape(-1, len(MEASURES))
    is_good = table["good"].to_numpy(bool)
    if not is_good.any():
        return QualityModel(np.zeros((len(MEASURES), BINS)), np.zeros(len(MEASURES) * (BINS + 1)), 0.0)
    return fit_risk(rows[is_good], rows[~is_good] if (~is_good).any() else rows, float(prior))


def scored(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The chance from 0 to 1 that a text is good; null and empty texts get one too."""
    # Plain arrays: executors without this package can read them.
    shared = spark.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        edges, weights, bias = shared.value
        for batch in batches:
            table = np.array([measures(text) for text in batch], float).reshape(-1, len(MEASURES))
            yield pd.Series(1 / (1 + np.exp(-(binned(edges, table) @ weights + bias))))

    return F.pandas_udf(score, "double", F.PandasUDFType.SCALAR_ITER).asNondeterministic()(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents never serves for training."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit(docs.where(~held_out), labels.where(~held_out))
    result = docs.select("doc_id", held_out.alias("held_out"), scored(spark, model, F.col("text")).alias("score"))
    return result.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
