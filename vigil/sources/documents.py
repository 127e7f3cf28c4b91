"""Stored document files: discovery, titles, and text extraction per format.

Files arrive as rows ``(doc_id, path, modification_time, length, content)`` - the shape of
Spark's ``binaryFile`` source, so :func:`read_binary_files` and a stored table feed the same
jobs. Discovery and plain-text decoding are column expressions. Word and PDF files need a
per-file parser; that runs inside ``mapInPandas`` (one Arrow batch of files per call), and
a file that cannot be read yields a null text and an error message instead of failing the
job.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import unquote
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import title_case
from vigil.session import written

DOCUMENT_EXTENSIONS = ["doc", "docx", "pdf", "txt"]


def read_binary_files(spark: SparkSession, paths: str | list[str], glob: str = "*", *,
                      nested: bool = True) -> DataFrame:
    """Read folders of files as ``(doc_id, path, modification_time, length, content)``.

    ``doc_id`` is a stable 64-bit hash of the path, so re-reading gives the same ids. With
    ``nested=False`` only files that lie directly in one of ``paths`` are read, none of sub-folders.
    The files are read once and written as a table. Spark's scan passes over empty files. They are added
    from the list of files that the driver holds for the scan, without a modification time.
    """
    df = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
          .option("recursiveFileLookup", nested).load(paths))
    listed = spark.createDataFrame([(re.sub(r"^file:/+", "file:/", unquote(file)),) for file in df.inputFiles()],
                                   "path string")
    read = written(df.select("path", "modificationTime", "length", "content"), "binary-files")
    # paths compress so well that Spark would send those of very many files through the driver
    empty = listed.join(read.select("path").hint("merge"), "path", "left_anti").select(
        "path", F.lit(None).cast("timestamp"), F.lit(0).cast("long"), F.lit(b""))
    return read.union(empty).select(
        F.xxhash64("path").alias("doc_id"), "path", F.col("modificationTime").alias("modification_time"),
        "length", "content")


def file_name(path: Column) -> Column:
    """The part of a path after the last ``/``."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def folder_of(path: Column) -> Column:
    """The part of a path before the last ``/``."""
    return F.regexp_extract(path, r"^(.*)/", 1)


def title_from_file_name(name: Column) -> Column:
    """``a_b.pdf`` -> ``A B.Pdf``: underscores to spaces, ``.docx`` removed, title case."""
    return title_case(F.replace(F.replace(name, F.lit("_"), F.lit(" ")), F.lit(".docx"), F.lit("")))


def discover(files: DataFrame, extensions: list[str] | None = None, *keep: str) -> DataFrame:
    """Keep document files by extension (any case): ``doc_id, file_name, ext, title, length``.

    Columns named in ``keep``, such as ``content``, follow.
    """
    exts = extensions or DOCUMENT_EXTENSIONS
    name = file_name(F.col("path"))
    ext = F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
    return (files.select("doc_id", name.alias("file_name"), ext.alias("ext"), "length", *keep)
                 .where(F.col("ext").isin(exts) & F.col("file_name").contains("."))
                 .withColumn("title", title_from_file_name(F.col("file_name")))
                 .select("doc_id", "file_name", "ext", "title", "length", *keep))


def decode_utf8(content: Column) -> Column:
    """Bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


# ---------------------------------------------------------------------------------------
# Word (OOXML) files
# ---------------------------------------------------------------------------------------

_W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def docx_text(data: bytes) -> str:
    """Body paragraphs of a Word file joined by ``\\n``; tables are not read.

    Only paragraphs that are direct children of the body count; a paragraph's text is
    the concatenation of its text elements.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        xml = archive.read("word/document.xml")
    body = ElementTree.fromstring(xml).find(f"{_W}body")
    if body is None:
        raise ValueError("word/document.xml has no body")
    paragraphs = body.findall(f"{_W}p")
    return "\n".join("".join(t.text or "" for t in p.iter(f"{_W}t")) for p in paragraphs)


# ---------------------------------------------------------------------------------------
# PDF files
# ---------------------------------------------------------------------------------------

_OBJ = re.compile(rb"(\d+)\s+0\s+obj(.*?)endobj", re.S)
_STREAM = re.compile(rb"stream\r?\n(.*?)\r?\nendstream", re.S)
_REFERENCE = re.compile(rb"(\d+)\s+0\s+R")
# Comment, start of a literal string, hex string, dictionary or array mark, or any other word.
_TOKEN = re.compile(rb"%[^\r\n]*|\(|<[0-9A-Fa-f\s]*>|<<|>>|[\[\]]|[^\s()<>\[\]%]+")
_BRACKET = re.compile(rb"\\.|[()]", re.S)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f",
            b"(": b"(", b")": b")", b"\\": b"\\", b"\n": b""}


def _unescape_literal(raw: bytes) -> str:
    out = bytearray()
    i = 1
    while i < len(raw) - 1:
        c = raw[i:i + 1]
        if c == b"\\":
            nxt = raw[i + 1:i + 2]
            octal = re.match(rb"[0-7]{1,3}", raw[i + 1:i + 4])
            if octal:
                out.append(int(octal.group(), 8) & 0xFF)
                i += 1 + len(octal.group())
                continue
            out += _ESCAPES.get(nxt, nxt)
            i += 2
            continue
        out += c
        i += 1
    return out.decode("latin-1")


def _literal_end(stream: bytes, start: int) -> int:
    """Where the literal string that opens at ``start`` ends, with the brackets inside it."""
    depth = 0
    for mark in _BRACKET.finditer(stream, start):
        depth += {b"(": 1, b")": -1}.get(mark.group(), 0)
        if not depth:
            return mark.end()
    raise ValueError("text string without an end")


def _shown_lines(stream: bytes) -> list[str]:
    """The text of each text-showing operator (``Tj``, ``TJ``, ``'`` and ``"``) of a page."""
    lines, strings, at = [], [], 0
    while token := _TOKEN.search(stream, at):
        word, at = token.group(), token.end()
        if word == b"(":
            at = _literal_end(stream, token.start())
            strings.append(_unescape_literal(stream[token.start():at]))
        elif word[:1] == b"<" and word != b"<<":
            digits = b"".join(word[1:-1].split())
            strings.append(bytes.fromhex((digits + b"0" * (len(digits) % 2)).decode()).decode("latin-1"))
        elif word in (b"Tj", b"TJ", b"'", b'"'):
            if not strings and word != b"TJ":
                raise ValueError("text operator without a string")
            lines.append("".join(strings))
            strings = []
        elif word[:1].isalpha():
            strings = []
    return lines


def simple_pdf_pages(data: bytes) -> list[str]:
    """Page texts of a PDF with one-byte fonts and plain or Flate-compressed pages.

    Each text-showing operator gives one line. Pages follow the order of the page tree
    (``/Kids``), falling back to file order. Raises on files without pages and
    on pages that cannot be read whole.
    """
    if not data.startswith(b"%PDF"):
        raise ValueError("not a PDF file")
    if re.search(rb"/Encoding\s*/Identity-[HV]", data):
        raise ValueError("fonts with glyph numbers in place of characters")
    objects = {int(m.group(1)): m.group(2) for m in _OBJ.finditer(data)}

    def stream_of(num: int) -> bytes:
        body = objects.get(num, b"")
        m = _STREAM.search(body)
        if not m:
            raise ValueError(f"page content {num} is missing")
        head = body[:m.start()]
        if b"/Filter" not in head:
            return m.group(1)
        if re.findall(rb"/\w+Decode\b", head) != [b"/FlateDecode"]:
            raise ValueError(f"page content {num} has an unknown compression")
        return zlib.decompress(m.group(1))

    def page_order() -> list[int]:
        pages = [n for n, b in objects.items() if re.search(rb"/Type\s*/Pages\b", b)]
        order: list[int] = []
        for n in pages:
            kids = re.search(rb"/Kids\s*\[([^\]]*)\]", objects[n])
            if kids:
                order += [int(k) for k in re.findall(rb"(\d+)\s+0\s+R", kids.group(1))]
        leaves = [n for n in order if re.search(rb"/Type\s*/Page\b", objects.get(n, b""))]
        return leaves or sorted(n for n, b in objects.items() if re.search(rb"/Type\s*/Page\b", b))

    texts = []
    for page in page_order():
        contents = re.search(rb"/Contents\s*(\[[^\]]*\]|\d+\s+0\s+R)", objects[page])
        parts = _REFERENCE.findall(contents.group(1)) if contents else []
        texts.append("\n".join(_shown_lines(b"\n".join(stream_of(int(part)) for part in parts))))
    if not texts:
        raise ValueError("no pages found")
    return texts


# ---------------------------------------------------------------------------------------
# Per-file extraction as a distributed step
# ---------------------------------------------------------------------------------------

EXTRACTED_SCHEMA = "doc_id long, file_name string, title string, text string, error string"


def extract_with(files: DataFrame, extract: Callable[[bytes], str]) -> DataFrame:
    """Run ``extract`` on every file's bytes: ``(doc_id, file_name, title, text, error)``.

    The files are spread over tasks as they come (one Arrow batch per call); a failure
    on one file is recorded in ``error`` and its text is null.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, errors = [], []
            for data in batch["content"]:
                try:
                    texts.append(extract(bytes(data)))
                    errors.append(None)
                except Exception as exc:  # any unreadable file becomes an error row
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield batch.drop(columns="content").assign(text=texts, error=errors)

    return files.select("doc_id", "file_name", "title", "content").mapInPandas(run, EXTRACTED_SCHEMA)


def pdf_text(data: bytes, pages: Callable[[bytes], list[str]] = simple_pdf_pages) -> str:
    """Page texts in page order joined with no separator."""
    return "".join(pages(data))
