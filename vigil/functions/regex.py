"""Java-regex building blocks that behave like Python's ``re`` on ``str`` patterns.

Spark evaluates ``rlike`` / ``regexp_*`` with ``java.util.regex``. The detection rules
in this library are specified with Python semantics, which differ from Java's defaults:

* Python's ``\\w`` is any Unicode letter or number plus ``_``; Java's is ASCII.
* Python's ``\\s`` is ``str.isspace()``, which also covers U+001C..U+001F.
* Python's ``.`` stops only at ``\\n``; Java's also stops at ``\\r``, U+0085, U+2028, U+2029
  unless UNIX_LINES (``(?d)``) is on. ``(?d)`` also makes ``$`` behave like Python's.
* Python's ``re.I`` folds Unicode case; Java needs ``(?iu)``.

Patterns are assembled from the constants below so the JVM does the matching while
the meaning stays the Python one.
"""

from __future__ import annotations

# A Python word character: Unicode letters, Unicode numbers and underscore.
WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"

# Python str.isspace() characters, as a Java class body (no brackets).
_WS_BODY = r"\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WS = "[" + _WS_BODY + "]"
NON_WS = "[^" + _WS_BODY + "]"

# Python's \b for str patterns.
BOUNDARY = rf"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"

# Python's \d for str patterns.
DIGIT = r"\p{Nd}"

# Flag prefixes.
PY = "(?d)"            # Python line semantics for '.', '^', '$'
PY_I = "(?diu)"        # ... plus Unicode-aware ignore-case
PY_IS = "(?disu)"      # ... plus dot-all


def py_pattern(body: str, *, ignore_case: bool = False, dotall: bool = False,
               multiline: bool = False) -> str:
    """Prefix a pattern body with the flags that give it Python ``re`` meaning."""
    flags = "d"
    if ignore_case:
        flags += "iu"
    if dotall:
        flags += "s"
    if multiline:
        flags += "m"
    return f"(?{flags}){body}"


def whole_words(words: list[str]) -> str:
    """Alternation of literal words, each bounded by Python word boundaries.

    Alternatives are tried in the given order, as Python's alternation does, so an entry
    listed before a longer entry that starts with it shadows the longer one. Entries are
    grouped by first letter, keeping their order inside a group: entries with different
    first letters never match at the same place, so the result is the same, and the
    engine tests one group per position instead of every entry.
    """
    groups: dict[str, list[str]] = {}
    for w in words:
        groups.setdefault(w[:1].lower(), []).append(w)
    alts = "|".join(
        _quote(ws[0][:1]) + "(?:" + "|".join(_quote(w[1:]) for w in ws) + ")"
        for ws in groups.values())
    return f"(?<!{WORD})(?:{alts})(?!{WORD})"


def _quote(literal: str) -> str:
    """Escape a literal for a Java regex without \\Q..\\E (keeps patterns readable)."""
    out = []
    for ch in literal:
        if ch.isalnum() or ch == "_":
            out.append(ch)
        elif ch == " ":
            out.append(" ")
        else:
            out.append("\\" + ch)
    return "".join(out)
