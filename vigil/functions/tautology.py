"""Tautology detection (``x=x``-style comparisons) without regex backtracking.

The rule is: text before an ``=`` repeats right after it. As a Python regex it is
``(.+)=(?=\\1)``, which backtracks over the whole line from every start position; on a
10 kB URL that is about 10^8 steps per row. Here the same semantics are computed with
higher-order array functions on the JVM:

* each line is split into code points (``.`` never crosses ``\\n``, so a match never does);
* only ``=`` positions are candidates, and a candidate length ``k`` is compared slice by
  slice only after two O(1) character tests (first and last characters) pass.

A line of ``n`` characters with ``e`` equals signs costs O(n * e) cheap tests instead of
O(n^2) backtracking steps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lines_as_chars(text: Column) -> Column:
    return F.transform(F.split(text, "\n", -1), lambda ln: F.split(ln, "", -1))


def _equals_positions(cs: Column) -> Column:
    n = F.size(cs)
    return F.when(n >= 3, F.filter(F.sequence(F.lit(1), n - 2),
                                   lambda p: F.get(cs, p) == "=")
                  ).otherwise(F.array().cast("array<int>"))


def _repeats_at(cs: Column, p: Column, k: Column) -> Column:
    """The k code points before index p equal the k after it (0-based p)."""
    return ((F.get(cs, p - k) == F.get(cs, p + 1))
            & (F.get(cs, p - 1) == F.get(cs, p + k))
            & (F.slice(cs, p - k + 1, k) == F.slice(cs, p + 2, k)))


def has_tautology(text: Column) -> Column:
    """True when some ``=`` has ``k >= 1`` equal code points on both sides (same line)."""
    def line_has(cs: Column) -> Column:
        n = F.size(cs)
        return F.exists(
            _equals_positions(cs),
            lambda p: F.exists(F.sequence(F.lit(1), F.least(p, n - 1 - p)),
                               lambda k: _repeats_at(cs, p, k)))

    found = F.exists(_lines_as_chars(text), line_has)
    return F.coalesce(text.contains("=") & found, F.lit(False))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (lambda arguments are materialized)."""
    return F.get(F.transform(F.array(value), body), 0)


def tautology_operands(text: Column) -> Column:
    """The captured groups of Python's ``re.findall(r'(.+)=(?=\\1)', text)``.

    Scanning left to right, a match starts at the leftmost position ``i`` that has some
    ``=`` at ``p > i`` with ``text[i:p] == text[p+1:2p-i+1]``; the greedy group takes the
    largest such ``p``, and the next search starts at ``p + 1`` (the lookahead consumes
    nothing). Null text gives null; text without a match gives an empty array. Only text
    that passes :func:`has_tautology` is scanned.
    """
    empty = F.array().cast("array<string>")

    def line_matches(cs: Column) -> Column:
        n = F.size(cs)

        def scan(eqs: Column) -> Column:
            def best_end(i: Column) -> Column:
                return F.array_max(F.filter(
                    eqs, lambda p: (p > i) & (2 * p - i <= n - 1) & _repeats_at(cs, p, p - i)))

            init = F.struct(F.lit(0).alias("next"), empty.alias("out"))

            def step(acc: Column, i: Column) -> Column:
                return F.when(i < acc["next"], acc).otherwise(_let(best_end(i), lambda p: F.when(
                    p.isNull(), acc).otherwise(F.struct(
                        (p + 1).alias("next"),
                        F.array_append(acc["out"], F.array_join(F.slice(cs, i + 1, p - i), ""))
                        .alias("out")))))

            return F.aggregate(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), init, step,
                               lambda acc: acc["out"])

        return _let(_equals_positions(cs), lambda eqs: F.when(F.size(eqs) == 0, empty)
                    .otherwise(scan(eqs)))

    per_line = F.transform(_lines_as_chars(text), line_matches)
    return F.when(text.isNotNull(),
                  F.when(has_tautology(text), F.flatten(per_line)).otherwise(empty))
