"""Write-back, file and database sources, workbooks, file trees, specs and streams."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cellsmith.functions.ids import FILE_NODE_NAMESPACE
from cellsmith.operators import exports, filetree
from cellsmith.plans import ledger
from cellsmith.sources import files
from cellsmith.sources.workbooks import WorkbookWriter, list_sheets, read_workbooks
from cellsmith.streaming import runs as run_monitor

CLOCK = datetime(2026, 7, 1, tzinfo=timezone.utc)


@pytest.fixture()
def staged(spark):
    return spark.createDataFrame([
        ("k1", "1.005", "USD", "open", "2026-01-02T03:04:05Z", " Yes ", "extra"),
        ("k2", "-2.5", "usd", "Open", "2026-01-02 03:04:05.5+0200", "0", "x"),
        (None, "n/a", None, None, "bad time", "maybe", None),
    ], "key string, amount string, currency string, status string, at string, flag string, other string")


def test_receipts_have_type_line_and_first_rows(spark, sf001):
    rec = ledger.save_receipt(spark, sf001)
    lines = rec.groupBy("batch_id").agg(F.max("line").alias("top"), F.min("line").alias("low"),
                                        F.countDistinct("rows_written").alias("n")).collect()
    assert all(r["low"] == 0 and r["top"] <= 19 and r["n"] == 1 for r in lines)
    header = rec.where("line = 0").first()
    assert header["amount"] == "numeric(14,2)" and header["currency"] == "currency_code"


def test_csv_quoting_round_trip(spark, tmp_path):
    # Made up for the test: awkward text cells.
    texts = ['say "hi"', "a,b", "line1\nline2", "", None, "  padded  ", "naïve café — ü"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, text string")
    path = str(tmp_path / "out.csv")
    files.write_delimited(df, path)
    back = files.read_delimited(spark, path, ",", "id bigint, text string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_extension_dispatch(spark, tmp_path):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "a bigint, b string")
    path = str(tmp_path / "t.PARQUET")
    df.write.parquet(path)
    assert files.scan_file(spark, path).count() == 3
    assert files.scan_file(spark, path, limit=2).count() == 2
    with pytest.raises(ValueError):
        files.scan_file(spark, str(tmp_path / "data.sqlite"))


def test_json_layouts(spark, tmp_path):
    lines = tmp_path / "l.json"
    lines.write_text('{"a": 1, "s": "q\\"x"}\n{"a": 2, "s": "é"}\n')
    array = tmp_path / "a.json"
    array.write_text('[\n {"a": 1, "s": "q\\"x"},\n {"a": 2, "s": "é"}\n]')
    one = files.read_json(spark, str(lines), "a bigint, s string", "lines").collect()
    two = files.read_json(spark, str(array), "a bigint, s string", "array").collect()
    assert sorted(one) == sorted(two) and len(one) == 2


def test_workbooks_write_read_and_skip_broken(spark, tmp_path):
    folder = tmp_path / "books"
    os.makedirs(folder / "sub")
    writer = WorkbookWriter(str(folder / "sub" / "a.XLSX"), ["First", "Second"])
    writer.start_sheet()
    writer.write_row(["id", "amount", "note"])
    writer.write_row([1, "12.5", "x & <y>"])
    writer.write_row([2, "bad", None])
    writer.start_sheet()
    writer.write_row(["id"])
    writer.close()
    (folder / "broken.xlsx").write_bytes(b"made up for the test: not a workbook")
    sheets = list_sheets(spark, str(folder), relative_to=str(folder)).collect()
    assert sorted((r["file_path"], r["sheet"], r["sheet_index"], r["layer"]) for r in sheets) == [
        ("sub/a.XLSX", "First", 0, "sub/a.XLSX::First"), ("sub/a.XLSX", "Second", 1, "sub/a.XLSX::Second")]
    rows = read_workbooks(spark, str(folder), schema="id bigint, amount double, note string").collect()
    assert [(r["id"], r["amount"], r["note"]) for r in rows] == [(1, 12.5, "x & <y>"), (2, None, None)]


def test_file_tree_paths_and_ids(spark):
    listing = spark.createDataFrame([("file.txt", 1, 5), ("folder/file.txt", 1, 7), ("folder/", 1, None),
                                     ("a/b/c.tsv.gz", 1, 3)], "path string, connector_id bigint, size_bytes bigint") \
        .withColumn("modified_at", F.lit(None).cast("timestamp"))
    nodes = {r["path"]: r for r in filetree.file_nodes(listing).collect()}
    assert {p: nodes[p]["parent_path"] for p in ("file.txt", "folder/file.txt", "folder")} == \
        {"file.txt": None, "folder/file.txt": "folder", "folder": None}
    assert nodes["folder"]["node_type"] == "directory" and nodes["a/b"]["depth"] == 2
    assert nodes["a/b/c.tsv.gz"]["mime_type"] == "text/tab-separated-values"
    assert nodes["folder/file.txt"]["node_id"] == str(uuid.uuid5(FILE_NODE_NAMESPACE, "folder/file.txt"))
    roll = {r["folder_path"]: r for r in filetree.folder_rollup(filetree.file_nodes(listing)).collect()}
    assert (roll["a"]["files"], roll["a"]["subfolders"], roll["a"]["bytes"], roll["a"]["max_depth"]) == (1, 1, 3, 3)
    assert (roll["folder"]["files"], roll["folder"]["bytes"]) == (1, 7)


def test_file_and_folder_of_the_same_name_are_both_kept(spark):
    listing = spark.createDataFrame([("a", 1, 5), ("a/b.csv", 1, 7)], "path string, connector_id bigint, size_bytes bigint") \
        .withColumn("modified_at", F.lit(None).cast("timestamp"))
    nodes = filetree.file_nodes(listing)
    assert sorted((r["path"], r["node_type"], r["size_bytes"]) for r in nodes.collect()) == \
        [("a", "directory", None), ("a", "file", 5), ("a/b.csv", "file", 7)]
    assert [tuple(r) for r in filetree.folder_rollup(nodes).collect()] == [(1, "a", 1, 7, 0, 2)]


def test_title_sanitising():
    assert exports.file_title("Q1/Q2 <Sales> Report!@#") == "Q1Q2 Sales Report"
    assert len(exports.file_title("!!!")) == 36


def test_stream_counts_duplicates_once_and_late_rows(spark, tmp_path):
    utc = timezone.utc
    rows = [(1, "OK", datetime(2026, 1, 1, 10, 5, tzinfo=utc), datetime(2026, 1, 1, 10, 6, tzinfo=utc)),
            (1, "OK", datetime(2026, 1, 1, 10, 5, tzinfo=utc), datetime(2026, 1, 1, 10, 6, tzinfo=utc)),
            (2, "OK", datetime(2026, 1, 1, 10, 30, tzinfo=utc), datetime(2026, 1, 10, 0, 0, tzinfo=utc)),
            (3, "ERR", datetime(2026, 1, 12, 0, 0, tzinfo=utc), datetime(2026, 1, 12, 0, 1, tzinfo=utc))]
    schema = "run_id bigint, status string, started_at timestamp, logged_at timestamp"
    inbox = tmp_path / "inbox"
    table, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")
    for i, part in enumerate((rows[:2], rows[2:])):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(str(inbox / f"a{i}"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(inbox))
        run_monitor.start_monitor(stream, table, checkpoint).awaitTermination()
    got = {(r["hour"], r["status"]): (r["runs"], r["late_runs"])
           for r in run_monitor.current_counts(spark, table).collect()}
    assert got == {(datetime(2026, 1, 1, 10, 0), "OK"): (2, 1), (datetime(2026, 1, 12, 0, 0), "ERR"): (1, 0)}
