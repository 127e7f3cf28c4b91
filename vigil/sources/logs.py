"""Readers for request logs, honeypot capture logs and web-server access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.regex import DIGIT, PY, WORD
from vigil.functions.text import null_if_token
from vigil.session import small_side


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def map_null_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn null-like text (``None``, ``NA``, ``''`` ...) into real nulls.

    Only string columns are touched; names, types and column order are kept.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    targets = [c for c in (columns or df.columns) if c in string_cols]
    return df.withColumns({c: null_if_token(F.col(c)) for c in targets})


def read_tsv_log(spark: SparkSession, path: str, *, multiline: bool = False) -> DataFrame:
    """Read UTF-8 tab-separated log files with a header line, every column as text.

    Doubled quotes inside quoted fields are unescaped. ``multiline`` allows quoted line
    breaks but stops Spark from splitting files, so it is off by default. Null-like text
    (including empty fields) becomes null; every other value is kept as text.
    """
    df = (spark.read.option("sep", "\t").option("header", True).option("escape", '"')
          .option("inferSchema", False).option("multiLine", multiline).csv(path))
    return map_null_tokens(df)


def load_request_log(df: DataFrame) -> DataFrame:
    """The request log as loaded for detection: null-like tokens become nulls."""
    return map_null_tokens(df)


def drop_file_trailer(df: DataFrame, file_col: str = "log_file",
                      line_col: str = "line_no") -> DataFrame:
    """Drop the last line of every file, whatever it holds.

    The last lines (one row per file) are computed first and removed with an anti join on
    ``(file, line)``, so the log itself is not shuffled. With very many files it is, and as the
    key includes the line number, a single huge file does not land in one task.
    """
    last = small_side(df.groupBy(file_col).agg(F.max(line_col).alias(line_col)), "last-lines")
    return df.join(last, [file_col, line_col], "left_anti")


# Apache access-log line, in Python terms: IP, ' - - [', date, '] "', method, ' ', path,
# ' ', protocol, '" ', three-digit status, ' ', size. Searched anywhere in the line.
ACCESS_LOG_PATTERN = (
    PY + rf"({DIGIT}{{1,3}}(?:\.{DIGIT}{{1,3}}){{3}}) - - \[(.*?)\] \"({WORD}+) (.*?) (.*?)\" "
    rf"({DIGIT}{{3}}) ({DIGIT}+)"
)
ACCESS_LOG_FIELDS = ["ip", "date", "method", "path", "protocol", "status", "size"]


def parse_access_log(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse access-log lines into string columns; lines that do not parse give no row."""
    line = F.col(line_col)
    fields = {name: F.regexp_extract(line, ACCESS_LOG_PATTERN, i + 1)
              for i, name in enumerate(ACCESS_LOG_FIELDS)}
    return df.where(line.rlike(ACCESS_LOG_PATTERN)).withColumns(fields).drop(line_col)
