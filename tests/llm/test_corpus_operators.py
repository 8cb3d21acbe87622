"""The corpus operators against brute force over small tables that the tests build."""

from __future__ import annotations

import hashlib
import os
import re
import subprocess
import sys
import time
import tracemalloc
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellsmith.llm import exact_dedup, id_coder, language, line_rules, quality, repeats, source_mix
from cellsmith.llm import page_text, tables, token_files, tokens, word_table
from cellsmith.llm.tokens import tokenizer_file

from .texts import made_up_text


def pairs(df):
    return [(row.doc_id, row.text) for row in df.select("doc_id", "text").collect()]


def by_text(rows):
    return sorted(map(tuple, rows), key=repr)


def test_exact_copies(odd_docs, no_docs):
    groups = defaultdict(list)
    for doc_id, text in pairs(odd_docs):
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(doc_id)
    expected = [(i, min((x for x in ids if x is not None), default=None), len(ids), digest)
                for digest, ids in groups.items() for i in ids]
    marked = exact_dedup.mark_copies(odd_docs)
    assert by_text(marked.select("doc_id", "keep_id", "group_size", "text_sha256").collect()) == by_text(expected)
    assert marked.where("kept").count() == len(groups)
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)
    assert exact_dedup.mark_copies(no_docs).count() == 0


def test_repeated_passages(odd_docs, no_docs):
    texts = [(i, (text or "").encode()) for i, text in pairs(odd_docs)]
    seen = Counter(text[at:at + 400] for _, text in texts for at in range(len(text) - 399))
    expected = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 399):
            if seen[text[at:at + 400]] > 1:
                gone[at:at + 400] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        expected.append((doc_id, len(text), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeats(odd_docs).select("doc_id", "n_bytes", "n_removed", "kept_sha256")
    assert by_text(found.collect()) == by_text(expected)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_suffix_array_and_common_prefixes():
    values = np.frombuffer(b"banana bandana", np.uint8).astype(np.int16)
    order = repeats.suffix_array(values)
    assert order.tolist() == sorted(range(len(values)), key=lambda at: values[at:].tolist())
    shared = repeats.common_prefixes(values, order, np.array([0]), np.array([len(values)]))
    text = values.tolist()
    for one, two in zip(order, order[1:], strict=False):
        length = 0
        while two + length < len(text) and one + length < len(text) and text[one + length] == text[two + length]:
            length += 1
        assert shared[two] == length


def test_line_measures(odd_docs, no_docs):
    found = {row.doc_id: row for row in line_rules.clean_lines(odd_docs).collect()}
    for doc_id, text in pairs(odd_docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = defaultdict(list)
        for at in range(len(words) - 7):
            windows[tuple(words[at:at + 8])].append(at)
        covered = {at + i for starts in windows.values() if len(starts) > 1 for at in starts for i in range(8)}
        row = found[doc_id]
        if doc_id is not None:
            assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
            assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert found[0].kept and not found[12].kept and not found[6].kept
    assert line_rules.clean_lines(no_docs).count() == 0


def test_lines_that_go(spark):
    prose = "A sentence of words that ends as it should."
    text = "\n".join([prose] * 1 + ["Home", "News | Sport | Weather", "We use cookies on this site.", "no end mark"] + [
        made_up_text(8, 30)])
    row = line_rules.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.clean_text == f"{prose}\n{made_up_text(8, 30)}" and row.kept


def test_source_mix(odd_docs, no_docs):
    rows = source_mix.taken_words(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    total, by_source = sum(row.size for row in rows), defaultdict(int)
    assert abs(sum(row.taken for row in rows) - total) <= 3
    for row in rows:
        assert row.taken <= 3 * row.size
        by_source[row.source_size, row.target] += row.taken
    assert all(abs(taken - target) <= 1 for (_, target), taken in by_source.items())
    again = source_mix.taken_words(odd_docs)
    assert by_text((r.doc_id, r.taken) for r in again.collect()) == by_text((r.doc_id, r.taken) for r in rows)
    assert source_mix.mixed_documents(odd_docs).columns == odd_docs.columns
    assert source_mix.taken_words(no_docs).count() == 0


@pytest.fixture(scope="module")
def expected_ids(odd_docs):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = [(i, tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text in pairs(odd_docs)]
    return [(i, own, tokenizer.decode(own, skip_special_tokens=False)) for i, own in ids]


def test_word_table(odd_docs, no_docs, expected_ids):
    found = word_table.encode(odd_docs, tokenizer_file()).collect()
    got = [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in found]
    assert by_text(got) == by_text(expected_ids)
    assert word_table.encode(no_docs, tokenizer_file()).count() == 0


@pytest.mark.skipif(sys.platform != "linux", reason="reads the size of the process from /proc")
def test_tasks_give_their_memory_back():
    def megabytes():
        with open("/proc/self/statm", encoding="ascii") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    held, last = [], []

    def task(batches):
        held.extend(bytes(1000) for _ in range(300_000))
        # What is still in use behind the freed memory keeps the system from taking it back by itself.
        last.append(bytes(1000))
        yield from batches
        held.clear()

    before = megabytes()
    assert list(tables.releasing(task)(iter([1, 2]))) == [1, 2]
    assert megabytes() - before < 100


def test_distinct_words():
    texts = [None, "", " a\tb  a\r\n", "É\u00a0x\x0b\x0c b", "\x1f \x08", "a", "\n"]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    whole = pa.array(["before", *texts, "after"])
    for given in (whole[1:-1], whole[1:-1].cast(pa.large_string())):
        codes, words, counts = tokens.distinct_words(given)
        assert [words[code].as_py() for code in codes] == [word for own in expected for word in own]
        assert counts.tolist() == [len(own) for own in expected]
        assert len(set(words.to_pylist())) == len(words)
    assert [len(part) for part in tokens.distinct_words(pa.array([], pa.string()))] == [0, 0, 0]


def test_splitting_takes_little_memory():
    text = "some words that come back " * 40
    batch = pa.RecordBatch.from_arrays([pa.array(range(6000)), pa.array([text] * 6000), pa.array([0] * 6000, pa.int32())], "itp")
    tracemalloc.start()
    try:
        assert sum(map(len, word_table._split(4)(iter([batch])))) > 0
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()


def test_word_table_deals_texts_out_once(odd_docs):
    encoded = word_table.encode(odd_docs, tokenizer_file())
    encoded.collect()
    final = encoded._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("MapInArrow") == 1
    assert final.count("ReusedExchange") == 1


def test_token_files(spark, odd_docs, no_docs, expected_ids, scratch):
    token_files.write(odd_docs, f"{scratch}/ids", tokenizer_file())
    found = token_files.read(spark, f"{scratch}/ids").orderBy("start").collect()
    ids = [row.doc_id for row in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert [row.start for row in found] == np.cumsum([0, *(row.n_tokens for row in found)]).tolist()[:-1]
    got = [(row.doc_id, crc32(row.token_ids)) for row in found]
    assert by_text(got) == by_text((i, crc32(np.array([*own, 1], "<u4").tobytes())) for i, own, _ in expected_ids)
    token_files.write(no_docs, f"{scratch}/none", tokenizer_file())
    assert token_files.read(spark, f"{scratch}/none").count() == 0


def test_reading_token_files_does_not_shuffle_ids(spark, odd_docs, scratch):
    token_files.write(odd_docs, f"{scratch}/unshuffled", tokenizer_file())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with files too large to be sent around.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = token_files.read(spark, f"{scratch}/unshuffled")
        assert found.count() == odd_docs.count()
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_id_coder_round_trip_and_damage():
    ids = np.random.default_rng(1).zipf(1.3, 5000).astype(np.uint32) % 49_000
    chunk = id_coder.encode_ids(ids)
    assert (id_coder.decode_ids(chunk) == ids).all()
    assert sum(map(len, chunk["blocks"])) < 2 * len(ids)
    chunk["checksums"][1] ^= 1
    with pytest.raises(ValueError, match="block 1"):
        id_coder.decode_ids(chunk)


def test_id_coder_uses_what_follows_one_and_two_ids():
    rng = np.random.default_rng(3)
    phrase = rng.integers(0, 49_000, 400).astype(np.uint32)
    # After 7, the next id depends on the id before it.
    pairs = np.array([[1, 7, 2], [3, 7, 4], [5, 7, 6]], np.uint32)[rng.integers(0, 3, 40_000)].ravel()
    for ids, most in ((np.tile(phrase, 100), 0.1), (pairs, 0.15)):
        chunk = id_coder.encode_ids(ids)
        assert (id_coder.decode_ids(chunk) == ids).all()
        assert sum(map(len, chunk["blocks"])) < most * len(ids)


def test_id_coder_takes_any_number_of_different_ids():
    ids = np.random.default_rng(4).permutation(400_000).astype(np.uint32)
    ids = np.concatenate([ids, ids[::-1], ids[:1]])
    assert (id_coder.decode_ids(id_coder.encode_ids(ids)) == ids).all()
    assert len(id_coder.decode_ids(id_coder.encode_ids(ids[:0]))) == 0


def test_id_coder_notices_damaged_bytes():
    ids = np.random.default_rng(5).zipf(1.3, 5000).astype(np.uint32) % 49_000
    for at in range(4):
        chunk = id_coder.encode_ids(ids)
        block = chunk["blocks"][at]
        # Damaged for the test.
        chunk["blocks"][at] = block[:40] + bytes(byte ^ 0xFF for byte in block[40:])
        with pytest.raises(ValueError, match=f"block {at}"):
            id_coder.decode_ids(chunk)


def test_words_cut_into_pieces_have_the_ids_of_whole_words():
    rng = np.random.default_rng(6)
    # Made up for the test, with letters, signs and marks that normalising or splitting may treat in a special way.
    signs = list("abzAZ019'_-<>/w|.ßéÉÿ×÷ñª²中İſ") + ["\u0301", "\x1c", "\xa0", "\x85", "\U0001f600"]
    words = ["".join(rng.choice(signs, rng.integers(1, 9))) for _ in range(5000)]
    words += ["don't", "'s", "a<|endoftext|>b", "<|ENDOFTEXT|>", "</w>", "Stra\xdfe12ab", "\xc0\xde\xdf", "plain"]
    encoder = tokens.WordEncoder(tokens.tokenizer_definition(tokenizer_file()))
    assert encoder.cuts_pieces
    ids, counts = encoder.encode(pa.array(words))
    own = [encoder.tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert ids.tolist() == [i for word in own for i in word]
    assert counts.tolist() == list(map(len, own))


def test_repeated_runs_of_letters_are_encoded_once():
    encoder, seen = tokens.WordEncoder(tokens.tokenizer_definition(tokenizer_file())), []

    class Recording:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

        def encode(self, words, **options):
            seen.extend(words)
            return self.tokenizer.encode(words, **options)

    encoder.tokenizer, encoder.piece_tokenizer = Recording(encoder.tokenizer), Recording(encoder.piece_tokenizer)
    encoder.encode(pa.array([f"{word}{end}" for word in ("Letters", "letters") for end in ("", ".", "!", "...", "12")]))
    assert " ".join(seen).count("etters") == 1


def test_id_coder_lists_ids_alike_with_and_without_sorting():
    ids = np.random.default_rng(2).zipf(1.3, 5000).astype(np.uint32) % 9000
    small, large = id_coder.encode_ids(ids), id_coder.encode_ids(ids + np.uint32(1 << 31))
    assert small["blocks"] == large["blocks"]
    assert (id_coder.decode_ids(large) - np.uint32(1 << 31) == ids).all()


def test_language_held_out(spark, sf001, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    model = language.fit(docs)
    assert language.classify(model, [None, "", "12 %"])["lang_pred"].tolist() == ["und"] * 3
    assert language.known_language(no_docs).count() == 0
    assert len({tuple(word) for word in language.codewords(40)}) == 40


def test_quality_held_out(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").where("quality is not null")
    assert found.where("predicted = quality").count() >= 0.9 * found.count()
    assert len(quality.measures(None)) == len(quality.measures("a b. c")) == len(quality.MEASURES)


def test_page_text(spark):
    menu = '<div class="x"><span>Company words</span> &amp; more</div>'
    pages = [(i, f"http://Site.example.com/{i}", f"<html><body>{menu}<div><p>Story {i}&nbsp; goes\n on<br>here<p>Second {i}"
              f"<script>var a='</p>'</script></div><form>Send</form></body>") for i in range(6)]
    pages += [(9, None, None), (10, "http://b.example.com", "<article><h1>Top</h1><p>A &lt;b> c</article><p>Outside")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {row.page_id: row.text for row in page_text.extract(frame).collect()}
    assert found == {**{i: f"Story {i} goes on here\nSecond {i}" for i in range(6)}, 9: "", 10: "Top\nA <b> c"}


def test_page_text_drops_what_recurs_inside_articles(spark):
    # Made-up pages: six stories with one hint each, five copies of one story, and a story beside teasers.
    hint = "<div><p>Our editors pick a story every day.</div>"
    pages = [(i, f"http://a.example.com/{i}", f"<article><p>{made_up_text(i, 20)}</p>{hint}</article>") for i in range(6)]
    pages += [(i, f"http://b.example.com/{i}", f"<script>page({i})</script><article><p>{made_up_text(20, 9)}<p>"
               f"{made_up_text(21, 9)}<p>{made_up_text(22, 9)}</article>") for i in range(10, 15)]
    pages += [(20, "http://c.example.com", f"<div><p>{made_up_text(30, 50)}</div><article>Read this</article>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {row.page_id: row.text for row in page_text.extract(frame).collect()}
    copied = "\n".join(made_up_text(seed, 9) for seed in (20, 21, 22))
    assert found == {**{i: made_up_text(i, 20) for i in range(6)}, **{i: copied for i in range(10, 15)},
                     20: f"{made_up_text(30, 50)}\nRead this"}


def test_each_stretch_is_sorted_once(odd_docs, monkeypatch):
    sort_shard = repeats._sort_shard

    def sort_once(shard):
        assert not shard.duplicated(["anchor", "content"]).any()
        return sort_shard(shard)

    monkeypatch.setattr(repeats, "_sort_shard", sort_once)
    assert repeats.remove_repeats(odd_docs.union(odd_docs)).where("n_removed > 0").count() > 0


def test_texts_stay_without_language_labels(spark):
    rows = [(1, "A clean text in plain words.", None), (2, "12 %", None), (3, None, None), (4, "Ein sauberer Text.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(row.doc_id for row in language.known_language(docs).collect()) == [1, 4]


def test_headings_that_recur_inside_articles_stay(spark):
    # Made-up recipes: the headings are the same on every page, and so is the closing line.
    pages = [(i, f"http://r.example.com/{i}", f"<article><h1>{made_up_text(i, 3)}</h1><h2>Ingredients</h2><p>{made_up_text(i + 50, 30)}</p>"
              f"<h2>Method</h2><p>{made_up_text(i + 90, 30)}</p><p>Print this page</p></article>") for i in range(8)]
    found = page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {
        i: "\n".join([made_up_text(i, 3), "Ingredients", made_up_text(i + 50, 30), "Method", made_up_text(i + 90, 30)]) for i in range(8)}


def test_unclosed_and_stray_tags_take_linear_time():
    start = time.perf_counter()
    assert page_text.main_text("<b>" * 50_000 + "</i>" * 50_000 + "word") == "word"
    assert time.perf_counter() - start < 10


def test_quality_where_all_texts_are_labelled(spark):
    docs = spark.createDataFrame([(i, made_up_text(i, 60) if i % 2 else "BUY | NOW | $$$ " * 20) for i in range(80)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    scores = docs.select("doc_id", quality.scored(spark, quality.fit(docs, labels), F.col("text")).alias("score")).collect()
    assert min(row.score for row in scores if row.doc_id % 2) > max(row.score for row in scores if not row.doc_id % 2)


def test_executors_need_no_copy_of_the_package(sf001, tmp_path):
    """All jobs that send a model or a tokenizer to tasks, from a folder without the package."""
    package = os.path.dirname(os.path.dirname(os.path.dirname(language.__file__)))
    (tmp_path / "job.py").write_text(f"""
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
    "spark.sql.warehouse.dir", {str(tmp_path / "warehouse")!r}).config("spark.sql.shuffle.partitions", "2").getOrCreate()
sys.path.insert(0, {package!r})
from cellsmith.llm import language, quality, token_files, word_table
docs = {os.path.join(os.path.dirname(sf001), "sf0.001")!r}
for job in (language.document_languages, quality.document_quality, word_table.document_tokens, token_files.document_token_files):
    assert job(spark, docs).collect()
""")
    plain = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "job.py"], cwd=tmp_path, env=plain, capture_output=True, text=True, check=False)
    assert done.returncode == 0, done.stderr[-2000:]
