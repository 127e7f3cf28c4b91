"""Round trips through the file readers and the report writer, in fresh scratch folders."""

from __future__ import annotations

import csv
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

import brute
from vigil.sources import documents as docs
from vigil.sources.logs import read_tsv_log
from vigil.sources.sinks import write_report_csv


def test_tsv_log_round_trip(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "honeypot_log.parquet")).to_pandas()
    rows = rows.drop(columns=["line_no"]).astype(object)
    folder = tempfile.mkdtemp(prefix="vigil-tsv-")
    for i, part in enumerate((rows.iloc[: len(rows) // 2], rows.iloc[len(rows) // 2:])):
        part.to_csv(os.path.join(folder, f"part-{i}.tsv"), sep="\t", index=False,
                    quoting=csv.QUOTE_MINIMAL, doublequote=True)
    got = read_tsv_log(spark, folder, multiline=True)
    assert got.columns == list(rows.columns)
    exp = sorted((tuple(brute.null_map(r).values()) for r in rows.to_dict("records")), key=str)
    assert sorted(map(tuple, got.collect()), key=str) == exp


def test_report_csv_keeps_nested_columns_as_json(spark):
    folder = tempfile.mkdtemp(prefix="vigil-csv-")
    # a made-up report row with a comma, quotes and nested values
    df = spark.createDataFrame([(1, "a, \"b\"", ["x", "y"], {"k": 1.5})],
                               "id long, s string, arr array<string>, m map<string,double>")
    write_report_csv(df, f"{folder}/out")
    back = spark.read.option("header", True).option("escape", '"').csv(f"{folder}/out").first()
    assert back.s == 'a, "b"'
    assert json.loads(back.arr) == ["x", "y"] and json.loads(back.m) == {"k": 1.5}


def test_text_files_decode_like_python_replace(spark):
    from pyspark.sql import functions as F

    from vigil.sources.documents import decode_utf8

    # made-up byte strings with invalid, overlong, surrogate and truncated UTF-8 sequences
    cases = [b"a\xff\xfeb\xe2\x82", b"\xe2\x82\xac ok", b"\xc3", b"x\xed\xa0\x80y", b"\xf0\x9f\x98",
             b"\xf4\x90\x80\x80", b"\xc0\xaf", b""]
    df = spark.createDataFrame([(c,) for c in cases], "b binary")
    got = [r.t for r in df.select(decode_utf8(F.col("b")).alias("t")).collect()]
    assert got == [c.decode("utf-8", "replace") for c in cases]


def test_folder_of_files_is_discovered_like_the_table(spark):
    import io
    import zipfile

    # made-up stored files: a text file, a Word file, a PDF, and one that is not a document
    folder = tempfile.mkdtemp(prefix="vigil-files-")
    os.makedirs(f"{folder}/sub")
    with open(f"{folder}/sub/quiet_harbor_report.TXT", "wb") as f:
        f.write("Quiet Harbor Report\nBody line.\n".encode())
    body = ('<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main">'
            "<w:body><w:p><w:r><w:t>First</w:t></w:r></w:p><w:p><w:r><w:t>Second &amp; last</w:t>"
            "</w:r></w:p></w:body></w:document>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", body)
    with open(f"{folder}/a_b.docx", "wb") as f:
        f.write(buf.getvalue())
    pdf = (b"%PDF-1.4\n1 0 obj\n<< /Type /Pages /Kids [3 0 R 2 0 R] /Count 2 >>\nendobj\n"
           b"2 0 obj\n<< /Type /Page /Contents 5 0 R >>\nendobj\n"
           b"3 0 obj\n<< /Type /Page /Contents 4 0 R >>\nendobj\n"
           b"4 0 obj\n<< /Length 20 >>\nstream\nBT (one) ' (two) ' ET\nendstream\nendobj\n"
           b"5 0 obj\n<< /Length 20 >>\nstream\nBT (three\\051) Tj ET\nendstream\nendobj\n%%EOF\n")
    with open(f"{folder}/c.pdf", "wb") as f:
        f.write(pdf)
    with open(f"{folder}/notes.md", "wb") as f:
        f.write(b"# not a document\n")
    files = docs.read_binary_files(spark, folder)
    found = {r.file_name: (r.ext, r.title) for r in docs.discover(files).collect()}
    assert found == {"quiet_harbor_report.TXT": ("txt", "Quiet Harbor Report.Txt"),
                     "a_b.docx": ("docx", "A B"), "c.pdf": ("pdf", "C.Pdf")}
    contents = {r.path.rsplit("/", 1)[-1]: bytes(r.content) for r in files.collect()}
    assert docs.docx_text(contents["a_b.docx"]) == "First\nSecond & last"
    assert docs.pdf_text(contents["c.pdf"]) == "one\ntwothree)"


def pdf_of(content: bytes, head: bytes = b"") -> bytes:
    """A made-up PDF with one page whose content comes in two parts."""
    return (b"%PDF-1.4\n1 0 obj\n<< /Type /Pages /Kids [2 0 R] /Count 1 >>\nendobj\n"
            b"2 0 obj\n<< /Type /Page /Contents [3 0 R 4 0 R] >>\nendobj\n"
            b"3 0 obj\n<< /Length 9 " + head + b">>\nstream\n" + content + b"\nendstream\nendobj\n"
            b"4 0 obj\n<< /Length 9 >>\nstream\n(end) Tj\nendstream\nendobj\n")


@pytest.mark.parametrize("content, text", [
    (b"BT /F1 12 Tf <48656C 6C6F> Tj ET", "Hello"), (b"(a (b) c) Tj", "a (b) c"),
    (b"[(x]y) -20 <7A> (\\(w)] TJ", "x]yz(w"), (b"(50% off) Tj % (no) Tj", "50% off"),
    (b"[] TJ", ""), (b"(two \\\nparts) '", "two parts")])
def test_pdf_text_operators(content, text):
    assert docs.pdf_text(pdf_of(content)) == text + "\nend"


@pytest.mark.parametrize("content, head", [
    (b"(never closed Tj", b""), (b"12 Tj", b""), (b"(x) Tj", b"/Filter /LZWDecode ")])
def test_unreadable_pdf_text_is_an_error(content, head):
    with pytest.raises(ValueError):
        docs.pdf_text(pdf_of(content, head))
