"""Encode and decode texts through a table of distinct words.

A tokenizer spends its time on words, and most words of a corpus are repeats.
So texts are split in shards of bounded size, which keep each word as a code.
The shards' distinct words are dealt out by their hash; there each word is
encoded once for the whole corpus, however many shards hold it. The ids go back
to the shards and are put in place by code. Decoding looks up each id's piece in
the vocabulary, once per distinct word.

Texts and words are dealt out in one shuffle, which both later steps read, so
that the corpus is stored once on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.llm.tables import documents, released, releasing
from cellsmith.llm.tokens import (WordEncoder, distinct_words, document_groups, gather, spaced,
                                  tokenizer_definition, tokenizer_file)

#: A shard takes whole texts until it has so many characters.
SHARD_CHARS = 8_000_000
#: Shards are numbered from the number of their partition times this.
SHARDS_PER_PARTITION = 1 << 24
#: A row goes to its ``place``: a bucket of words counts from 0 up, a shard's texts from -1 down.
SHARDS = "place long, shard long, order long, doc_ids array<long>, lengths binary, codes binary, words binary"
ENCODED = "doc_id long, n_tokens long, token_ids binary, decoded string"
WORD_IDS = pa.schema([("place", pa.int64()), ("order", pa.int64()), ("codes", pa.binary()), ("ids", pa.binary()),
                      ("counts", pa.binary())])
TOKENS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.binary()), ("decoded", pa.string())])


def _pack(array: np.ndarray) -> bytes:
    """Compressed bytes of 32-bit numbers, lowest bytes of all first."""
    return zstandard.compress(array.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _shard(number: int, ids: pa.Array, texts: pa.Array, buckets: int) -> Iterator[dict]:
    """One row with the texts as codes, and one for each bucket with some of the distinct words."""
    codes, words, lengths = distinct_words(texts)
    words = np.array(words.to_pylist(), dtype=object)
    # Frequent words get small codes, which pack better.
    by_frequency = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")
    place = np.empty(len(words), np.int64)
    place[by_frequency] = np.arange(len(words))
    codes, words = place[codes], words[by_frequency]
    hashed = pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)
    shard = {"shard": number, "order": crc32(hashed.tobytes())}
    yield {**shard, "place": -1 - number, "doc_ids": ids.to_pylist(), "lengths": _pack(lengths), "codes": _pack(codes), "words": None}
    hashed %= np.uint64(buckets)
    order = np.argsort(hashed, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(hashed[order])) + 1):
        if len(part):
            text = "\n".join(words[part]).encode("utf-8", "surrogatepass")
            yield {**shard, "place": int(hashed[part[0]]), "doc_ids": None, "lengths": None,
                   "codes": _pack(np.diff(part, prepend=0)), "words": zstandard.compress(text, 3)}


def _split(buckets: int):
    schema = pa.schema([("place", pa.int64()), ("shard", pa.int64()), ("order", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.binary()), ("codes", pa.binary()), ("words", pa.binary())])

    @releasing
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = None
        for ids, texts, partition in document_groups(batches, SHARD_CHARS):
            number = partition * SHARDS_PER_PARTITION if number is None else number + 1
            yield pa.RecordBatch.from_pylist(list(_shard(number, ids, texts, buckets)), schema)
    return split


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, token_ids and decoded.

    token_ids holds little-endian unsigned 32-bit ids; decoded is what the
    tokenizer's own decoding gives for them. Null and empty texts have no ids and
    decode to the empty text. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_definition(tokenizer_path))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id()).mapInArrow(
        _split(buckets), SHARDS).repartition("place")

    def encode_words(rows: pa.Table) -> pa.Table:
        if rows["place"][0].as_py() < 0:
            # Texts wait for their words' ids. A filter would be moved before the shuffle, which then ran twice.
            return WORD_IDS.empty_table()
        lists = pa.array([zstandard.decompress(words) for words in rows["words"].to_pylist()], pa.large_binary())
        codes, words, lengths = distinct_words(lists)
        ids, counts = WordEncoder(shared.value).encode(words)
        placed = [gather(ids, counts, part) for part in np.split(codes, np.cumsum(lengths)[:-1])]
        return pa.table({"place": pc.subtract(-1, rows["shard"]), "order": rows["order"], "codes": rows["codes"],
                         "ids": [_pack(i) for i, _ in placed], "counts": [_pack(n) for _, n in placed]}, WORD_IDS)

    def put_in_place(texts: pa.Table, words: pa.Table) -> pa.Table:
        if texts["place"][0].as_py() >= 0:
            return TOKENS.empty_table()
        if set(words["order"].to_pylist()) - {texts["order"][0].as_py()}:
            raise ValueError("the documents came in another order when a lost part was read again; store them first")
        # Words arrive in parts; a stable sort by code brings their ids into the shard's order.
        steps = map(_unpack, words["codes"].to_pylist())
        codes = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(each, dtype=np.int64) for each in steps)])
        ids = np.concatenate([np.zeros(0, np.uint32), *map(_unpack, words["ids"].to_pylist())])
        counts = np.concatenate([np.zeros(0, np.uint32), *map(_unpack, words["counts"].to_pylist())])
        ids, counts = gather(ids, counts, np.argsort(codes))
        decoded = spaced(WordEncoder(shared.value).pieces().take(pa.array(ids)), counts)
        # Words without ids leave no space behind.
        heard = pc.binary_length(decoded).to_numpy() > 0
        found = []
        for doc_ids, lengths, sequence in zip(*(texts[name].to_pylist() for name in ("doc_ids", "lengths", "codes")), strict=True):
            sequence, ends = _unpack(sequence), np.cumsum(np.r_[0, _unpack(lengths)], dtype=np.int64)
            token_ids, numbers = gather(ids, counts, sequence)
            starts = np.r_[0, np.cumsum(numbers)][ends]
            audible = heard[sequence]
            spoken = np.diff(np.r_[0, np.cumsum(audible)][ends])
            found.append(pa.table({
                "doc_id": doc_ids, "n_tokens": np.diff(starts),
                "token_ids": pa.Array.from_buffers(pa.large_binary(), len(doc_ids), [
                    None, pa.py_buffer(starts * 4), pa.py_buffer(token_ids.astype("<u4", copy=False))]).cast(pa.binary()),
                "decoded": spaced(decoded.take(pa.array(sequence[audible])), spoken)}, TOKENS))
        return pa.concat_tables(found)

    encoded = shards.groupBy("place").applyInArrow(
        lambda rows: released(encode_words(rows)), "place long, order long, codes binary, ids binary, counts binary")
    return shards.groupBy("place").cogroup(encoded.groupBy("place")).applyInArrow(
        lambda texts, words: released(put_in_place(texts, words)), ENCODED)


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of their decoded text."""
    return token_digests(encode(documents(spark, folder), tokenizer_path or tokenizer_file()))


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
