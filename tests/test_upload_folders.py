"""Folders of mixed uploads, good and damaged ones. All files are made up for the tests."""

from __future__ import annotations

import gzip
import zipfile

import pyarrow as pa
import pyarrow.parquet
import pytest

from cellsmith.sources.files import read_delimited
from cellsmith.sources.upload_folders import load_upload_folder, parse_upload
from cellsmith.sources.workbooks import WorkbookWriter, read_workbooks

SCHEMA = "id int, name string"


@pytest.fixture()
def uploads(tmp_path):
    def write(name, content):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        return path

    write("a/plain.CSV", 'name,id,more\n"x, ""y""\n",1,z\n,2,\n"",3,\n')
    write("a/semicolons.csv", "\ufeffid;name\n4; padded \n")
    write("tabs.tsv.gz", gzip.compress(b"id\tname\n05\t007\n"))
    write("lines.json", '{"id": 6, "name": {"a": [1, null]}}\n\n{"name": "\\u00e9"}\n')
    write("array.json.gz", gzip.compress(b' [{"id": "7", "name": true}]'))
    pa.parquet.write_table(pa.table({"id": [8], "name": ["eight"]}), tmp_path / "table.parquet")
    writer = WorkbookWriter(tmp_path / "book.xlsx", ["one", "two"])
    for number in (9, 10):
        writer.start_sheet()
        writer.write_row(["id", "name"])
        writer.write_row([number, ""])
    writer.close()
    write("empty.csv", "")
    write("broken.xlsx", "no workbook")
    write("half.json", '{"id": 11}\n{"id": ')
    write("half.tsv.gz", gzip.compress(b"id\tname\n" * 99)[:-9])
    write("ragged.csv", "id,name\n1,2,3\n")
    write("notes.docx", b"PK\x03\x04 and more")
    with zipfile.ZipFile(tmp_path / "book.xlsx") as good, zipfile.ZipFile(tmp_path / "damaged.xlsx", "w") as bad:
        for name in good.namelist():
            bad.writestr(name, b"<worksheet" if name.endswith("sheet1.xml") else good.read(name))
    return str(tmp_path)


def test_mixed_folder(spark, uploads):
    rows, rejected = load_upload_folder(spark, uploads, SCHEMA)
    found = sorted(tuple(row) for row in rows.fillna("-", ["source_sheet"]).fillna(-1, ["id"]).collect() if row.name is not None)
    assert found == [
        ("a/plain.CSV", "-", 1, 'x, "y"\n'), ("a/plain.CSV", "-", 3, ""), ("a/semicolons.csv", "-", 4, " padded "),
        ("array.json.gz", "-", 7, "true"), ("book.xlsx", "one", 9, ""), ("book.xlsx", "two", 10, ""), ("lines.json", "-", -1, "é"),
        ("lines.json", "-", 6, '{"a": [1, null]}'), ("table.parquet", "-", 8, "eight"), ("tabs.tsv.gz", "-", 5, "007")]
    assert [row.id for row in rows.where("name IS NULL").collect()] == [2]
    reasons = {row.source_file: row.reason for row in rejected.collect()}
    assert reasons.keys() == {"broken.xlsx", "half.json", "half.tsv.gz", "ragged.csv", "notes.docx", "damaged.xlsx"}
    assert all(reasons.values())


def test_a_damaged_sheet_yields_no_rows(spark, uploads):
    assert {row.file_path for row in read_workbooks(spark, uploads, schema=SCHEMA, relative_to=uploads).collect()} == {"book.xlsx"}


def test_zip_without_sheets_is_refused():
    with pytest.raises(ValueError, match="no workbook"):
        list(parse_upload("x.xlsx", b"PK\x03\x04"))


def test_large_files_are_split_unless_cells_hold_line_breaks(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text("id,name\n" + "".join(f"{number},some name\n" for number in range(20_000)))
    limit = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "64k")
    try:
        whole, split = (read_delimited(spark, str(path), ",", SCHEMA, multi_line=lines) for lines in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 3
        assert split.count() == whole.count() == 20_000
    finally:
        spark.conf.set(limit, before)
