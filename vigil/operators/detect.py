"""Per-request threat detectors as boolean Column expressions.

Every detector is a set of named rules evaluated with ``rlike`` on the JVM, so a whole
detector stays inside one whole-stage-codegen projection and needs no shuffle. Rules are
plain data (name -> Java pattern with Python meaning); callers can pass their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.regex import NON_WS, PY, PY_I, PY_IS, WORD, WS, whole_words
from vigil.functions.tautology import has_tautology
from vigil.functions.text import html_unescape, percent_decode, sanitize

# SQL keywords that mark an injection attempt in a URL (whole words, any case).
SQLI_KEYWORDS = [
    "alter", "and", "by", "create", "delete", "drop", "from", "group", "having", "insert",
    "join", "like", "not", "or", "order", "select", "table", "union", "update", "where",
]

_S = WS  # Python \s

SQLI_RULES = {
    "hex": PY + r"0x[a-fA-F0-9]",
    # text before an '=' repeats right after it (e.g. 1=1, id=d); evaluated by
    # vigil.functions.tautology rather than by this backtracking pattern
    "taut": PY + r"(.+)=(?=\1)",
    "kw": PY_I + whole_words(SQLI_KEYWORDS),
}
# A percent escape after a '/': gate for checking keywords in the decoded URL.
SQLI_ENCODED_GATE = PY + r"/.*%[a-fA-F0-9]{2}"

XSS_RULES = {
    "script_tag": PY_IS + rf"<{_S}*script.*?>.*?<{_S}*/{_S}*script{_S}*>",
    "on_event": PY_I + rf"on{WORD}+{_S}*=",
    "javascript_scheme": PY_I + rf"javascript{_S}*:",
    "img_src_js": PY_I + rf"<{_S}*img[^>]*{_S}+src{_S}*={_S}*[\"']?javascript:",
    "iframe_tag": PY_I + rf"<{_S}*iframe.*?>",
    "alert_func": PY_I + rf"alert{_S}*\(",
    "eval_func": PY_I + rf"eval{_S}*\(",
    "document_cookie": PY_I + r"document\.cookie",
}

TRAVERSAL_RULES = {
    "dotdot": PY + r"\.\./|\.\.\\",
    "encoded_dotdot": PY_I + r"%2e%2e(?:%2f|%5c)",
    "double_slash": PY + r"//|\\\\",
    "null_byte": PY_I + r"%00",
}

EXPLOIT_RULES = {
    "etc_passwd": PY_I + r"/etc/passwd",
    "bash_history": PY_I + r"\.bash_history",
    "env_file": PY_I + r"\.env",
    "command_injection": PY + r"\||;|&&|\$\(",
    "exec_call": PY_I + rf"(?:eval|exec|system|popen){_S}*\(",
    "cve_path": PY_I + r"/(?:wp-admin|cgi-bin|solr|shell\.php|\.git)",
    "base64_payload": PY_I + r"base64_decode|[A-Za-z0-9+/]{20,}",
}

FORCED_BROWSING_RULES = {
    "forceful_browsing": PY_I + r"/(?:admin|config|debug|hidden|private|backup|\.git|\.env"
                                r"|\.DS_Store|web-inf|\.htaccess)",
}

STATE_CHANGING_METHODS = ["POST", "PUT", "DELETE", "PATCH"]
CSRF_TOKEN_HEADERS = ["x-csrf-token", "csrf-token", "x-xsrf-token"]


def _flags(rules: dict[str, str], text: Column) -> dict[str, Column]:
    return {name: F.coalesce(text.rlike(p), F.lit(False)) for name, p in rules.items()}


def sqli_flags(url: Column, decoded: Column | None = None) -> dict[str, Column]:
    """SQL injection flags ``hex, taut, kw, kw_enc`` for a URL column.

    ``taut`` uses the pruned, backtracking-free check of :mod:`vigil.functions.tautology`.
    ``kw_enc`` needs the percent-decoded URL; pass it if already computed.
    """
    decoded = percent_decode(url) if decoded is None else decoded
    kw = SQLI_RULES["kw"]
    return {
        "hex": F.coalesce(url.rlike(SQLI_RULES["hex"]), F.lit(False)),
        "taut": has_tautology(url),
        "kw": F.coalesce(url.rlike(kw), F.lit(False)),
        "kw_enc": F.coalesce(url.contains("%") & url.rlike(SQLI_ENCODED_GATE) & decoded.rlike(kw),
                             F.lit(False)),
    }


def xss_flags(unescaped: Column) -> dict[str, Column]:
    """Cross-site scripting flags over the percent- and entity-decoded URL."""
    return _flags(XSS_RULES, unescaped)


def traversal_flags(decoded: Column) -> dict[str, Column]:
    """Directory traversal flags over the percent-decoded URL."""
    return _flags(TRAVERSAL_RULES, decoded)


def exploit_flags(decoded: Column) -> dict[str, Column]:
    """Exploit-probe flags over the percent-decoded URL."""
    return _flags(EXPLOIT_RULES, decoded)


def forced_browsing_flags(decoded: Column) -> dict[str, Column]:
    """Sensitive-path flag over the percent-decoded URL."""
    return _flags(FORCED_BROWSING_RULES, decoded)


def request_forms(df: DataFrame, url_col: str = "request_url", *, clean: bool = False,
                  prefix: str = "") -> DataFrame:
    """Add the URL forms the detectors read: decoded once, then entity-decoded too.

    With ``clean=True`` the URL is sanitized first (quote/comment/separator removal).
    Columns added: ``{prefix}url_form``, ``{prefix}url_decoded``, ``{prefix}url_unescaped``.
    """
    url = sanitize(F.col(url_col)) if clean else F.col(url_col)
    df = df.withColumn(f"{prefix}url_form", url)
    df = df.withColumn(f"{prefix}url_decoded", percent_decode(F.col(f"{prefix}url_form")))
    return df.withColumn(f"{prefix}url_unescaped",
                         html_unescape(F.col(f"{prefix}url_decoded")))


# ---------------------------------------------------------------------------------------
# Raw request parsing and cross-site request forgery
# ---------------------------------------------------------------------------------------

def request_tokens(raw: Column) -> Column:
    """The white-space separated tokens of a raw request line (empty for null)."""
    return F.coalesce(F.regexp_extract_all(raw, F.lit(f"{NON_WS}+"), 0),
                      F.array().cast("array<string>"))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (lambda arguments are materialized)."""
    return F.get(F.transform(F.array(value), body), 0)


def header_map(tokens: Column) -> Column:
    """Header map from request tokens: from the 3rd to the second-last token, a token
    holding ':' names a header (trailing colons cut, lower-cased) whose value is the next
    token. A later duplicate name replaces an earlier one.

    The candidate headers are sorted by (name, position), so the last occurrence of a
    name is the entry whose successor has another name: O(h log h) for h headers. The
    token array is bound once, so lambdas never re-evaluate the expression behind it.
    """
    return _let(tokens, _header_map_of)


def _header_map_of(tokens: Column) -> Column:
    n = F.size(tokens)
    idx = F.when(n >= 4, F.sequence(F.lit(2), n - 2)).otherwise(F.array().cast("array<int>"))
    headers = F.array_sort(F.transform(
        F.filter(idx, lambda i: F.get(tokens, i).contains(":")),
        lambda i: F.struct(
            F.lower(F.regexp_replace(F.get(tokens, i), r":+$", "")).alias("name"),
            i.alias("pos"),
            F.get(tokens, i + 1).alias("value"))))

    def last_wins(hs: Column) -> Column:
        kept = F.filter(hs, lambda h, i: F.coalesce(F.get(hs, i + 1)["name"] != h["name"],
                                                    F.lit(True)))
        return F.map_from_entries(F.transform(kept, lambda h: F.struct(h["name"], h["value"])))

    return _let(headers, last_wins)


def parse_request_line(raw: Column) -> Column:
    """Struct of ``method``, ``url`` and ``headers`` of a raw request line."""
    return _let(request_tokens(raw), lambda t: F.struct(
        F.get(t, 0).alias("method"), F.get(t, 1).alias("url"),
        _header_map_of(t).alias("headers")))


def csrf_flags(method: Column, headers: Column, n_tokens: Column) -> dict[str, Column]:
    """Forgery flags from the parsed request line.

    A request with fewer than two tokens has every flag false.
    """
    state = F.coalesce((n_tokens >= 2) & method.isin(STATE_CHANGING_METHODS), F.lit(False))

    def has(h: str) -> Column:
        return F.map_contains_key(headers, h)

    no_token = ~(has(CSRF_TOKEN_HEADERS[0]) | has(CSRF_TOKEN_HEADERS[1]) | has(CSRF_TOKEN_HEADERS[2]))
    no_origin = ~has("origin") & ~has("referer")
    ref_host = F.regexp_extract(F.try_element_at(headers, F.lit("referer")),
                                r"https?://([^/]+)", 1)
    host = F.try_element_at(headers, F.lit("host"))
    mismatch = has("host") & has("referer") & (ref_host != "") & (F.lower(ref_host) != F.lower(host))
    missing_token = state & no_token
    missing_origin = state & no_origin
    referer_mismatch = F.coalesce(state & mismatch, F.lit(False))
    return {
        "state_changing": state,
        "missing_csrf_token": missing_token,
        "missing_origin_or_referer": missing_origin,
        "referer_mismatch": referer_mismatch,
        "csrf_suspected": missing_token | missing_origin | referer_mismatch,
    }


def with_csrf(df: DataFrame, raw_col: str = "request_raw", *, clean: bool = True) -> DataFrame:
    """Add the five forgery flags and ``url`` (token 2 of the raw request)."""
    raw = sanitize(F.col(raw_col)) if clean else F.col(raw_col)
    df = df.withColumn("_raw", raw)
    # the first two tokens come from anchored patterns; every flag but state_changing needs
    # a state-changing method, so only those requests (few in a log) are fully tokenized
    method = F.nullif(F.regexp_extract("_raw", rf"^{WS}*({NON_WS}+)", 1), F.lit(""))
    url = F.nullif(F.regexp_extract("_raw", rf"^{WS}*{NON_WS}+{WS}+({NON_WS}+)", 1), F.lit(""))
    df = df.withColumns({"_method": method, "url": url})
    state = F.col("url").isNotNull() & F.col("_method").isin(STATE_CHANGING_METHODS)
    df = df.withColumn("_headers", F.when(state, header_map(request_tokens(F.col("_raw")))))
    flags = csrf_flags(F.col("_method"), F.col("_headers"),
                       F.when(F.col("url").isNotNull(), F.lit(2)).otherwise(F.lit(0)))
    return df.withColumns(flags).drop("_raw", "_method", "_headers")
