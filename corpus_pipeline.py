"""Prepare a text corpus for training: from raw documents to token ids.

Each stage takes the rows that the one before it kept, written as Parquet and
read again, so a lost executor never sends the work back to the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.llm import exact_dedup, language, near_dedup, source_mix, word_table
from cellsmith.llm.tables import TEXT_CODEC, documents
from cellsmith.llm.tokens import tokenizer_file
from cellsmith.session import stable


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without texts that are in no language."""
    return language.known_language(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicate texts."""
    return near_dedup.drop_near_copies(docs)


def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, with digests of the ids and of the text they decode to."""
    encoded = word_table.encode(docs, tokenizer_file())
    return encoded.select("doc_id", "n_tokens", "token_ids", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", target_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stable(stage(spark, docs, sf_dir), name.replace(" ", "-"), TEXT_CODEC)
    return STAGES[-1][1](spark, docs, sf_dir)
