"""Token ids in compact binary files, in order of document id.

``write`` sorts documents by id across tasks, encodes them, and stores chunks of
whole documents as rows of a Parquet folder: the documents' ids and lengths, and
their token ids as range-coded, checksummed blocks. ``read`` decodes the chunks and
gives every document's place in the whole sequence. Spark writes and reads the
folder, so it can lie on any store, and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsmith.llm.id_coder import MODEL_PARTS, decode_ids, encode_ids
from cellsmith.llm.tables import documents
from cellsmith.llm.tokens import (WordEncoder, distinct_words, document_groups, gather, tokenizer_definition,
                                  tokenizer_file)
from cellsmith.session import output_location

#: Follows every document.
END_ID = 1
#: A chunk takes whole documents until they have so many characters.
CHUNK_CHARS = 12_000_000
#: Distinct words whose ids a Python worker keeps from one chunk to the next.
KEPT_WORDS = 500_000
CODED = pa.struct([("n_ids", pa.int64()), ("by_frequency", pa.binary()),
                   ("model", pa.struct([(name, pa.binary()) for name in MODEL_PARTS])),
                   ("blocks", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64()))])
CHUNK = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                   ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("coded", CODED)])
CHUNK_SQL = ("part int, chunk int, doc_ids array<long>, lengths array<long>, n_ids long, coded struct<n_ids: long, "
             f"by_frequency: binary, model: struct<{', '.join(f'{name}: binary' for name in MODEL_PARTS)}>, "
             "blocks: array<binary>, checksums: array<long>>")


class _KnownWords:
    """Words that have been encoded, with their ids, so that later chunks needn't encode them again."""

    def __init__(self, encoder: WordEncoder):
        self.encoder = encoder
        self.words = pa.array([], pa.large_string())
        self.ids, self.counts = encoder.encode(self.words)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and their numbers for a table of words, and the place of each of ``words`` in that table."""
        place = pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)
        new = place < 0
        place[new] = len(self.words) + np.arange(new.sum())
        fresh = words.filter(pa.array(new))
        found, numbers = self.encoder.encode(fresh)
        ids, counts = np.concatenate([self.ids, found]), np.concatenate([self.counts, numbers])
        if len(counts) <= KEPT_WORDS:
            self.words, self.ids, self.counts = pa.concat_arrays([self.words, fresh]), ids, counts
        return ids, counts, place


def _ids_with_ends(known: _KnownWords, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each closed by END_ID, and their numbers."""
    codes, words, lengths = distinct_words(texts)
    ids, counts, place = known.look_up(words)
    flat, word_ids = gather(ids, counts, place[codes])
    through = np.r_[0, np.cumsum(word_ids)][np.cumsum(lengths)]
    return np.insert(flat, through, END_ID), np.diff(through, prepend=0) + 1


def write(docs: DataFrame, folder: str, tokenizer_path: str) -> None:
    """Write the ids of every row of ``docs`` to ``folder``, in ascending order of doc_id.

    Null ids come first, and rows that share an id keep one order. A null or empty
    text has the end id alone. An empty table gives an empty folder.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_definition(tokenizer_path)})

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker holds its copy of the broadcast until the job ends, so its next task finds the known words there.
        if "known" not in shared.value:
            shared.value["known"] = _KnownWords(WordEncoder(shared.value["definition"]))
        known = shared.value["known"]
        for number, (doc_ids, texts, part) in enumerate(document_groups(batches, CHUNK_CHARS)):
            ids, lengths = _ids_with_ends(known, texts)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "chunk": number, "doc_ids": doc_ids.to_pylist(), "lengths": lengths.tolist(), "n_ids": len(ids),
                "coded": encode_ids(ids)}], CHUNK)

    # The row number splits ids that repeat, so that no id is too frequent for one task.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    ordered.select("doc_id", "text", F.spark_partition_id()).mapInArrow(chunks, CHUNK_SQL).write.parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in the files: doc_id, start, n_tokens and token_ids.

    start counts the ids of all documents before it; token_ids holds little-endian
    unsigned 32-bit ids. A damaged block fails the read.
    """
    stored = spark.read.parquet(folder)
    # One row per chunk of some millions of ids.
    earlier = Window.orderBy("part", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("part", "chunk", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"))

    def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                ids, lengths = decode_ids(chunk["coded"]), np.array(chunk["lengths"])
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([chunk["part"]] * len(lengths), pa.int32()),
                    "chunk": pa.array([chunk["chunk"]] * len(lengths), pa.int32()),
                    "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                    "before": pa.array(ends - lengths, pa.int64()), "n_tokens": pa.array(lengths, pa.int64()),
                    "token_ids": pa.array([own.tobytes() for own in np.split(ids, ends[:-1])], pa.binary())})

    decoded = stored.select("part", "chunk", "doc_ids", "lengths", "coded").mapInArrow(
        documents_of, "part int, chunk int, doc_id long, before long, n_tokens long, token_ids binary")
    # The few starts go to the chunks, so that the ids aren't shuffled.
    return decoded.join(F.broadcast(starts), ["part", "chunk"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "token_ids")


def document_token_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's ids to files, read them back, and give each one's place, length and checksum."""
    target = output_location(spark, "token-files")
    write(documents(spark, folder), target, tokenizer_path or tokenizer_file())
    return read(spark, target).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
