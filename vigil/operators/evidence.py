"""SQL injection evidence in user-controlled request fields.

For each field (by default the uploaded file name and the raw request) the value is
lower-cased and sanitized, then five kinds of evidence are listed as arrays on the same
row: URL-encoded spans (decoded), hex literals, tautology operands, SQL keywords, and SQL
keywords inside the decoded spans. Verdicts and reports are projections of those arrays,
and the evidence table is an explode of them, so nothing here shuffles except the
per-rule distinct counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.regex import BOUNDARY, PY, PY_I, whole_words
from vigil.functions.tautology import tautology_operands
from vigil.functions.text import percent_decode, sanitize

# SQL keywords and clauses (the common SQL keyword reference), followed by three
# conversion words that are also used to smuggle queries. Matched as whole words in any
# case; alternatives are tried in this order, so a clause listed after a keyword it starts
# with (e.g. "union all" after "union") is found as separate words.
EVIDENCE_KEYWORDS = [
    "ADD", "ADD CONSTRAINT", "ALL", "ALTER", "ALTER COLUMN", "ALTER TABLE", "AND",
    "ANY", "AS", "ASC", "BACKUP DATABASE", "BETWEEN", "CASE", "CHECK", "COLUMN",
    "CONSTRAINT", "CREATE", "CREATE DATABASE", "CREATE INDEX", "CREATE OR REPLACE VIEW",
    "CREATE TABLE", "CREATE PROCEDURE", "CREATE UNIQUE INDEX", "CREATE VIEW", "DATABASE",
    "DEFAULT", "DELETE", "DESC", "DISTINCT", "DROP", "DROP COLUMN", "DROP CONSTRAINT",
    "DROP DATABASE", "DROP DEFAULT", "DROP INDEX", "DROP TABLE", "DROP VIEW", "EXEC",
    "EXISTS", "FOREIGN KEY", "FROM", "FULL OUTER JOIN", "GROUP BY", "HAVING", "IN",
    "INDEX", "INNER JOIN", "INSERT INTO", "INSERT INTO SELECT", "IS NULL", "IS NOT NULL",
    "JOIN", "LEFT JOIN", "LIKE", "LIMIT", "NOT", "NOT NULL", "OR", "ORDER BY",
    "OUTER JOIN", "PRIMARY KEY", "PROCEDURE", "RIGHT JOIN", "ROWNUM", "SELECT",
    "SELECT DISTINCT", "SELECT INTO", "SELECT TOP", "SET", "TABLE", "TOP",
    "TRUNCATE TABLE", "UNION", "UNION ALL", "UNIQUE", "UPDATE", "VALUES", "VIEW",
    "WHERE",
    "CONVERT", "CHAR", "INT",
]

# Evidence patterns, in Python terms:
#   encoded  /.*%[a-fA-F0-9]{2}.*?\b   a path with a percent escape, up to a word boundary
#   hex      0x[a-fA-F0-9]+
#   keyword  \b(?:ADD|ADD CONSTRAINT|...)\b   (ignore case)
ENCODED_SPAN = PY + rf"/.*%[a-fA-F0-9]{{2}}.*?{BOUNDARY}"
HEX_LITERAL = PY + r"0x[a-fA-F0-9]+"
KEYWORD = PY_I + whole_words(EVIDENCE_KEYWORDS)

EVIDENCE_FIELDS = ["filename", "request_raw"]
EVIDENCE_KINDS = ["encoded", "hex", "tautology", "keyword", "encoded_keyword"]

# Attack type of each rule, and the label a request's report line gives it.
RULE_TYPES = [
    ("hex", "Alternative Encoding SQL Injection (Hexadecimal)"),
    ("tautology", "Tautology-Based SQL Injection"),
    ("keyword", "Union-Based / Error-Based / In-Band SQL Injection"),
    ("encoded", "Alternative Encoding SQL Injection (URL Encoded)"),
]
REPORT_LABELS = {
    "hex": "Alternative Encoding (Hex)",
    "tautology": "Tautology Injection",
    "keyword": "SQL Keyword Injection",
    "encoded_keyword": "Encoded SQL Keywords",
}

def _empty() -> Column:
    return F.array().cast("array<string>")


def _all(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0), _empty())


def encoded_spans(text: Column) -> Column:
    """Matches of ``ENCODED_SPAN``, found line by line.

    The greedy ``.*`` runs to the last escape of a line, so a line holds at most one match
    and it starts at the line's first ``/`` before that escape. Searching each line that
    has an escape once gives the same matches as a find-all over the text, without
    retrying from every ``/`` of lines that have none.
    """
    lines = F.split(text, "\n", -1)
    found = F.transform(lines, lambda ln: F.when(ln.rlike("%[a-fA-F0-9]{2}"),
                                                 F.regexp_extract(ln, ENCODED_SPAN, 0)))
    return F.coalesce(F.filter(found, lambda m: F.coalesce(m != "", F.lit(False))), _empty())


def field_evidence(value: Column) -> Column:
    """Struct of the five evidence arrays of one field value (all empty for null)."""
    text = sanitize(F.lower(value))
    encoded = F.transform(encoded_spans(text), percent_decode)
    return F.struct(
        encoded.alias("encoded"),
        _all(text, HEX_LITERAL).alias("hex"),
        F.coalesce(tautology_operands(text), _empty()).alias("tautology"),
        _all(text, KEYWORD).alias("keyword"),
        F.flatten(F.transform(encoded, lambda e: _all(e, KEYWORD))).alias("encoded_keyword"),
    )


def with_evidence(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Add one evidence struct column ``_ev_<field>`` per field."""
    return df.withColumns({f"_ev_{f}": field_evidence(F.col(f)) for f in fields or EVIDENCE_FIELDS})


def _any(fields: list[str], kind: str) -> Column:
    cond = F.lit(False)
    for f in fields:
        cond = cond | (F.size(F.col(f"_ev_{f}")[kind]) > 0)
    return cond


def evidence_items(df: DataFrame, key_col: str = "ident",
                   fields: list[str] | None = None) -> DataFrame:
    """``(key, field, kind, ordinal, value)``: one row per piece of evidence."""
    fields = fields or EVIDENCE_FIELDS
    ev = with_evidence(df.select(key_col, *fields), fields)
    groups = F.array(*[
        F.struct(F.lit(f).alias("field"), F.lit(k).alias("kind"), F.col(f"_ev_{f}")[k].alias("values"))
        for f in fields for k in EVIDENCE_KINDS])
    return (ev.select(key_col, F.inline(groups))
              .select(key_col, "field", "kind",
                      F.posexplode("values").alias("ordinal", "value")))


def verdict(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Add ``sql_injection``: any hex, tautology, keyword or encoded-keyword evidence."""
    fields = fields or EVIDENCE_FIELDS
    ev = with_evidence(df, fields)
    flag = (_any(fields, "hex") | _any(fields, "tautology") | _any(fields, "keyword")
            | _any(fields, "encoded_keyword"))
    return ev.withColumn("sql_injection", flag).drop(*[f"_ev_{f}" for f in fields])


def flag_sources(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Add ``sqli_flag_source``: the attack types found, joined by ``', '`` (null if none).

    Encoded keywords only count when a plain keyword is also present.
    """
    fields = fields or EVIDENCE_FIELDS
    ev = with_evidence(df, fields)
    kw = _any(fields, "keyword")
    parts = [
        F.when(_any(fields, "hex"), F.lit(REPORT_LABELS["hex"])),
        F.when(_any(fields, "tautology"), F.lit(REPORT_LABELS["tautology"])),
        F.when(kw, F.lit(REPORT_LABELS["keyword"])),
        F.when(_any(fields, "encoded_keyword") & kw, F.lit(REPORT_LABELS["encoded_keyword"])),
    ]
    return (ev.withColumn("sqli_flag_source", F.nullif(F.concat_ws(", ", *parts), F.lit("")))
              .drop(*[f"_ev_{f}" for f in fields]))


def rule_counts(items: DataFrame, key_col: str = "ident") -> DataFrame:
    """Distinct requests matched per rule, with the rule's attack type; every rule appears.

    The legend has four rows and is joined after the aggregation, so the join input on the
    evidence side is at most four rows too.
    """
    spark = items.sparkSession
    legend = spark.createDataFrame(RULE_TYPES, "rule string, injection_type string")
    counts = (items.where(F.col("kind").isin([r for r, _ in RULE_TYPES]))
                   .groupBy(F.col("kind").alias("rule"))
                   .agg(F.count_distinct(key_col).alias("requests")))
    return (legend.join(F.broadcast(counts), "rule", "left")
                  .select("rule", "injection_type",
                          F.coalesce("requests", F.lit(0)).cast("long").alias("requests")))
