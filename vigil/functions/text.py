"""Column expressions for cleaning and decoding request and document text."""

from __future__ import annotations

import html
import re
from html.entities import html5

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from vigil.functions.regex import NON_WS, WS

# Text that a pandas CSV reader turns into a missing value by default. A cell equal to
# one of these, as a whole and case-sensitively, is treated as null by the log loaders.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Characters and sequences removed before detection, tried in this order at each
# position of a single left-to-right pass: ' " ; * /* -- # , //
# The single characters, the two that start with '/', and '--' can never match at the
# same position, so a character class plus two alternatives deletes exactly the same text.
SANITIZE_PATTERN = r"['\";*#,]|/[*/]|--"


def null_if_token(c: Column) -> Column:
    """Null when the whole value is one of NULL_TOKENS, else the value unchanged."""
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def sanitize(c: Column) -> Column:
    """Delete quote, comment and separator tokens in one left-to-right pass.

    Java's ``replaceAll`` resumes after each deletion without rescanning, so ``/**/``
    becomes ``/`` exactly as a single Python ``re.sub`` over the same alternation does.
    """
    return F.regexp_replace(c, SANITIZE_PATTERN, "")


def percent_decode(c: Column) -> Column:
    """Percent-decode once, keeping ``+`` and stray ``%`` as they are.

    ``url_decode`` turns ``+`` into a space and fails on a ``%`` without two hex digits,
    so both are escaped first. Runs of ``%XX`` are decoded as UTF-8 and malformed byte
    sequences become U+FFFD. Values without ``%`` skip the decoder entirely.
    """
    escaped = F.regexp_replace(
        F.replace(c, F.lit("+"), F.lit("%2B")), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.when(c.contains("%"), F.url_decode(escaped)).otherwise(c)


@pandas_udf(StringType())
def _html_unescape(s: pd.Series) -> pd.Series:
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


# Text that HTML5 decoding can change: a numeric reference, a name followed by ';', or
# one of the legacy names that are decoded even without ';' (taken from the standard
# library's HTML5 entity table, longest first).
_LEGACY_NAMES = sorted((k for k in html5 if not k.endswith(";")), key=len, reverse=True)
ENTITY_START = "&(?:#|[A-Za-z0-9]+;|" + "|".join(map(re.escape, _LEGACY_NAMES)) + ")"


def html_unescape(c: Column) -> Column:
    """Decode HTML5 character references (named, decimal and hex).

    Spark has no built-in for the HTML5 entity table, so this is an Arrow-batched pandas
    UDF. Only values with something decoding could change (see ``ENTITY_START``) are
    shipped to Python; a query string full of ``&name=value`` pairs stays on the JVM.
    """
    may_change = c.contains("&") & c.rlike(ENTITY_START)
    return F.when(may_change, _html_unescape(F.when(may_change, c))).otherwise(c)


def py_strip(c: Column) -> Column:
    """Python ``str.strip()``: remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def py_split(c: Column) -> Column:
    """Python ``str.split()`` with no argument: the runs of non-white-space."""
    return F.regexp_extract_all(c, F.lit(f"{NON_WS}+"), 0)


def title_case(c: Column) -> Column:
    """Python ``str.title()``: upper-case the first letter of every run of letters.

    ``initcap`` only breaks words at spaces, so the value is split into alternating
    letter and non-letter runs and each letter run is capitalised.
    """
    runs = F.regexp_extract_all(c, F.lit(r"\p{L}+|[^\p{L}]+"), 0)
    cap = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.isNotNull(), F.array_join(cap, ""))


def null_if_token_sql(column: str) -> str:
    """SQL text of :func:`null_if_token` for one column (for reference queries)."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f'CASE WHEN "{column}" IN ({tokens}) THEN NULL ELSE "{column}" END AS "{column}"'
