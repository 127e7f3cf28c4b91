"""Threat labels from detector flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.detect import EXPLOIT_RULES, SQLI_RULES, TRAVERSAL_RULES, XSS_RULES

SQLI_FLAGS = list(SQLI_RULES) + ["kw_enc"]
XSS_FLAGS = list(XSS_RULES)
TRAVERSAL_FLAGS = list(TRAVERSAL_RULES)
EXPLOIT_FLAGS = list(EXPLOIT_RULES)

# Label -> flags that raise it.
LABEL_RULES = {
    "CSRF": ["csrf_suspected"],
    "DDOS": ["ddos_flag"],
    "FB": ["forceful_browsing"],
    "SQLi": SQLI_FLAGS,
    "XSS": XSS_FLAGS,
}
EXTENDED_LABEL_RULES = {
    **LABEL_RULES,
    "TRAVERSAL": TRAVERSAL_FLAGS,
    "EXPLOIT": EXPLOIT_FLAGS,
}


def label_array(label_rules: dict[str, list[str]], column_of=F.col) -> Column:
    """Distinct labels whose flags are set, sorted by code point."""
    parts = []
    for label, flags in label_rules.items():
        cond = None
        for f in flags:
            c = F.coalesce(column_of(f), F.lit(False))
            cond = c if cond is None else (cond | c)
        parts.append(F.when(cond, F.lit(label)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*parts))))


def with_labels(df: DataFrame, label_rules: dict[str, list[str]] | None = None,
                column_of=F.col) -> DataFrame:
    """Add ``threats_detected_label`` (labels joined by `` | `` or null) and
    ``threats_detected`` (1 when any label, else 0)."""
    labels = label_array(label_rules or LABEL_RULES, column_of)
    df = df.withColumn("_labels", labels)
    return (df.withColumn("threats_detected_label",
                          F.when(F.size("_labels") > 0, F.array_join("_labels", " | ")))
              .withColumn("threats_detected",
                          F.when(F.size("_labels") > 0, F.lit(1)).otherwise(F.lit(0)))
              .drop("_labels"))


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Only the rows where ``condition``, on costly computed columns, holds.

    Written as an explode of a zero-or-one-element array rather than a ``where``: a plain
    filter is pushed below the projections that compute its columns, which copies every
    detector expression into the filter and evaluates each twice per row. A generator's
    output cannot be pushed down, so the detectors run once.
    """
    keep = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.select("*", F.explode(keep).alias("_keep")).drop("_keep")


def keep_labelled(df: DataFrame) -> DataFrame:
    """Only the requests with a label."""
    return keep_where(df, F.col("threats_detected") == 1)


def explode_labels(df: DataFrame) -> DataFrame:
    """One row per (request, distinct label) for labelled requests."""
    labels = F.when(F.col("threats_detected") == 1, F.array_distinct(
        F.split(F.col("threats_detected_label"), r" \| "))).otherwise(F.array().cast("array<string>"))
    return df.withColumn("label", F.explode(labels))
