"""Line-first cleaning: rules remove lines, then documents that lost too much go.

Each line meets rules on punctuation, navigation and boilerplate. What fails is
removed, and a document stays if enough of its text is left. Measures of the
whole text (short texts, repeated passages) can fail a document beforehand.
Everything is built-in column functions within one row, so a job over these
rules has no shuffle, and a document of any length costs n log n at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.llm.tables import BLANK_RUN, BLANKS, documents, whole_text, word_count

SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated when the text holds it twice.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A document goes when its removed lines held more than this share of its characters.
MAX_LOST = 0.5
#: A line goes when symbols are more than this share of its characters.
MAX_SYMBOL_SHARE = 0.1
#: Lines of fewer words need an end mark; longer ones are prose even without it.
PROSE_WORDS = 12

#: A sentence's end, with closing quotes and brackets after it.
END_MARK = r"[.!?…:;。！？][\"'”’»)\]]*\s*$"
#: Two or more separators between short entries.
SEPARATED = r"\|[^|]*\|"
#: A lone menu word.
MENU_WORD = (r"(?im)^\s*(?:home|menu|log ?in|sign in|sign up|search|next|previous|back to top|share|contact us)\s*$")
#: Notices that sites put on every page.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|accept (?:all )?cookies|we use cookies|enable javascript"
               r"|terms of (?:use|service)|privacy policy|subscribe to our newsletter|lorem ipsum)\b")


def good_line(line: Column, has_symbols: Column, has_notices: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules.

    The two flags say whether the document has any symbol or site phrase; without
    them, the rules that look for those can't fail and are skipped.
    """
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    prose = line.rlike(END_MARK) | (word_count(line) >= PROSE_WORDS)
    return prose & (~has_symbols | ((symbols <= MAX_SYMBOL_SHARE * F.length(line)) & ~line.rlike(SEPARATED))) & (
        ~has_notices | ~(line.rlike(MENU_WORD) | line.rlike(BOILERPLATE)))


def _repeated_words(measured: DataFrame) -> DataFrame:
    """Replace ``hashes`` (one per word) by n_repeat_words: words in a window that the text holds twice."""
    windows = F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])))
    hashed = measured.withColumn("windows", windows).drop("hashes")
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    # Texts without a repeated window, which are most, skip the sort.
    ordered = hashed.withColumn("ordered", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.get("ordered", a)["h"] == F.get("ordered", b)["h"], F.lit(False))

    starts = ordered.withColumn("starts", F.when(F.col("ordered").isNotNull(), F.sort_array(F.transform(
        F.filter(F.sequence(F.lit(0), F.size("ordered") - 1),
                 lambda j: same(j, j - 1) | same(j, j + 1)),
        lambda j: F.get("ordered", j)["i"])))).drop("ordered")
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda seen, start: F.struct((seen["words"] + F.least(F.lit(WINDOW), start - seen["last"])).alias("words"),
                                     start.alias("last")))["words"]
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def clean_lines(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its measures, base_failed, lost_share, kept and clean_text.

    clean_text is the text without the lines that failed; kept is false for
    documents that fail the base measures or lost more than MAX_LOST of their
    characters. Null and empty texts have no words, so they fail. An empty table
    gives no rows.
    """
    text = F.col("text")
    trimmed = F.btrim("text", F.lit(BLANKS))
    with_words = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    measured = docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id", "text", F.when(trimmed != "", F.split(trimmed, BLANK_RUN)).alias("words"), with_words.alias("lines"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (text.rlike(MENU_WORD) | text.rlike(BOILERPLATE)).alias("has_notices"))
    counted = measured.select(
        "doc_id", "lines", "n_symbols", "has_notices", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
        F.coalesce(F.length(F.array_join("words", "")), F.lit(0)).cast("long").alias("word_chars"),
        F.when(F.col("words").isNull(), F.lit(0)).otherwise(F.size("words")).cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    good = F.filter("lines", lambda line: good_line(line, F.col("n_symbols") > 0, F.col("has_notices")))
    clean = _repeated_words(counted).withColumn("clean_text", F.array_join(good, "\n")).drop("lines", "has_notices")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = 1 - F.length(F.regexp_replace("clean_text", BLANK_RUN, "")) / F.greatest("word_chars", F.lit(1))
    return clean.withColumn("base_failed", failed).withColumn("lost_share", lost).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measures and whether it stays."""
    return clean_lines(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_share")
