"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit, one binary classifier over
hashed byte trigrams says which half of the languages a text belongs to. Its
weights come from trigram counts over all labelled texts, so training is one
distributed count of fixed width. Decoding picks the codeword with the smallest
loss, weighted by how well each bit separates its halves, so that single wrong
bits are outvoted. A small lead over the second codeword marks a text as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.llm.tables import documents, free_name, releasing, text_parts

#: Hashed trigrams; the model holds one weight for each of them and each bit.
BUCKETS = 1 << 16
#: Most bits of a codeword. Up to five languages use every possible split of them.
MAX_BITS = 31
#: Trigrams after which more text adds little certainty.
ENOUGH = 64.0
#: A lead in probability below this marks a text as ambiguous.
CLEAR_LEAD = 0.2
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
PREDICTION = "lang_pred string, score double, ambiguous boolean"


def _folding() -> np.ndarray:
    """Bytes as they count in trigrams: ASCII letters and bytes of other scripts stay, the rest is space."""
    table = np.full(256, 32, np.uint32)
    for byte in range(256):
        if byte >= 128 or chr(byte).isalpha():
            table[byte] = byte
    return table


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram buckets of all texts in one array, and where each text starts (plus the end)."""
    encoded = [b"  " + text.lower().encode("utf-8", "replace") + b" " for text in texts]
    starts = np.cumsum([0, *map(len, encoded)])
    data = _folding()[np.frombuffer(b"".join(encoded) + b"  ", np.uint8)]
    mixed = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
    return (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1), starts


@releasing
def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for part in text_parts(texts.tolist()):
                buckets, _ = trigrams(part)
                counts[lang] = counts.get(lang, 0) + np.bincount(buckets, minlength=BUCKETS)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})


class LanguageModel(NamedTuple):
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray


def codewords(count: int) -> np.ndarray:
    """``count`` rows of +1 and -1: all different splits of the languages, or MAX_BITS seeded ones."""
    if count < 2:
        return np.ones((count, 1), np.int8)
    if 2 ** (count - 1) - 1 <= MAX_BITS:
        splits = range(1, 2 ** (count - 1))
        return np.array([[1 if split >> row & 1 else -1 for split in splits] for row in range(count)], np.int8)
    choice = np.random.default_rng(0)
    tries = [choice.choice(np.array([-1, 1], np.int8), (count, MAX_BITS)) for _ in range(50)]
    return max(tries, key=lambda code: (MAX_BITS - code.astype(int) @ code.T + np.eye(count) * 4 * MAX_BITS).min())


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit from ``text`` and ``lang``; rows where either is null are left out.

    What reaches the driver is one count per language and trigram bucket.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInPandas(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[[languages.index(x) for x in counts["lang"]], counts["bucket"]] = counts["n"]
    shares = (table + 0.01) / (table + 0.01).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((code.shape[1], BUCKETS), np.float32)
    separation = np.ones(code.shape[1])
    for bit, column in enumerate(code.T):
        if len(set(column)) == 2:
            one, other = shares[column > 0].mean(axis=0), shares[column < 0].mean(axis=0)
            weights[bit] = np.log(one / other)
            separation[bit] = ((one - other) * weights[bit]).sum()
    return LanguageModel(languages, code, weights, separation / separation.sum())


def classify(model: LanguageModel, texts: list[str | None]) -> pd.DataFrame:
    """Language, probability and ambiguity of each text."""
    known = np.array([bool(text and LETTER.search(text)) for text in texts])
    result = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "ambiguous": ~known}, index=range(len(texts)))
    if not known.any() or not model.languages:
        return result
    buckets, starts = trigrams([text for text, ok in zip(texts, known, strict=True) if ok])
    lengths = np.diff(starts)
    margins = np.column_stack([np.add.reduceat(row[buckets], starts[:-1]) for row in model.weights])
    margins /= (1 + lengths / ENOUGH)[:, None]
    losses = np.stack([np.logaddexp(0, -margins * word) @ model.bit_weights for word in model.code], axis=1)
    odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
    chances = odds / odds.sum(axis=1, keepdims=True)
    best = chances.argmax(axis=1)
    ordered = np.sort(chances, axis=1)
    lead = ordered[:, -1] - (ordered[:, -2] if chances.shape[1] > 1 else 0)
    result.loc[known, "lang_pred"] = np.array(model.languages, dtype=object)[best]
    result.loc[known, "score"] = chances.max(axis=1)
    result.loc[known, "ambiguous"] = lead < CLEAR_LEAD
    return result


def predicted(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct column with lang_pred, score and ambiguous.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    # Plain arrays: executors without this package can read them.
    shared = spark.sparkContext.broadcast(tuple(model))

    @releasing
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = LanguageModel(*shared.value)
        for batch in batches:
            yield pd.concat([classify(known, part) for part in text_parts(batch.tolist())], ignore_index=True)

    return F.pandas_udf(predict, PREDICTION, F.PandasUDFType.SCALAR_ITER).asNondeterministic()(text)


def known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that are in no language; fitted on their own ``lang`` labels.

    Texts without a letter go, and those that the model can't tell between two
    languages. Where no text has a label, all texts with a letter stay.
    """
    column = free_name(docs, "predicted")
    model = fit(docs)
    marked = docs.withColumn(column, predicted(docs.sparkSession, model, F.col("text")))
    return marked.where(~F.col(column)["ambiguous"]).drop(column)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a third of the documents never serves for training."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs.where(~F.coalesce(held_out, F.lit(False))))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       predicted(spark, model, F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")
