"""Search many texts for many fixed strings at once.

A string can only occur in a text that holds each of its pieces of ``PIECE`` bytes. So every string is
filed under its rarest piece, texts are reduced to the pieces that some string is filed under, and the two
meet by equality. What meets is then tested in full. One pass reads the texts, however many strings
there are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from vigil.session import small_side, written

PIECE = 8


def _at_every_byte(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The next ``PIECE`` bytes from each byte on as a number, and where each text begins.

    Zeros follow every text, so the last pieces run into them and not into the next text.
    """
    parts = [text.encode() if text else b"" for text in texts]
    together = b"".join(part + bytes(PIECE) for part in parts)
    starts = np.cumsum([0] + [len(part) + PIECE for part in parts])
    size = max(0, len(together) - PIECE + 1)
    return np.ndarray(size, "<u8", together, strides=(1,)).copy() if size else np.empty(0, "<u8"), starts


def _short(values: np.ndarray, length: int) -> np.ndarray:
    """Pieces of a shorter ``length``, which stands in the last byte to keep them apart."""
    return values & np.uint64((1 << 8 * length) - 1) | np.uint64(length << 56)


def _own_pieces(strings: pd.Series) -> pd.Series:
    """All pieces of each string; one that is shorter than a piece is a piece by itself."""
    values, starts = _at_every_byte(strings)
    found = []
    for start, stop in zip(starts[:-1], starts[1:]):
        length = int(stop - start) - PIECE
        own = values[start : start + length - PIECE + 1] if length >= PIECE else _short(values[start : start + 1], length)
        found.append(np.unique(own).view(np.int64))
    return pd.Series(found)


def _known_pieces(known: np.ndarray | None, lengths: list[int]) -> Callable[[pd.Series], pd.Series]:
    """Which of the ``known`` pieces each text holds; without them, all pieces of these short ``lengths`` and the full one."""
    def pieces(texts: pd.Series) -> pd.Series:
        values, starts = _at_every_byte(texts)
        owner = np.searchsorted(starts, np.arange(len(values)), side="right") - 1
        held = [(owner, values)] + [(owner, _short(values, length)) for length in lengths]
        if known is not None:
            marks = np.zeros(1 << 22, bool)  # most pieces are ruled out here
            marks[_mark(known)] = True
            held = [(who[likely], what[likely]) for who, what in held for likely in [marks[_mark(what)]]]
            held = [(who[real], what[real]) for who, what in held
                    for real in [known[np.minimum(np.searchsorted(known, what), len(known) - 1)] == what]]
        who, what = (np.concatenate(column) for column in zip(*held))
        order = np.argsort(who, kind="stable")
        cuts = np.searchsorted(who[order], np.arange(len(texts) + 1))
        what = what[order]
        return pd.Series([np.unique(what[a:b]).view(np.int64) for a, b in zip(cuts[:-1], cuts[1:])])
    return pieces


def _mark(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


def find_strings(texts: DataFrame, text_col: str, strings: DataFrame, string_col: str,
                 most_known: int = 4_000_000) -> DataFrame:
    """One row for each row of ``texts`` and each of the distinct ``strings`` that its text holds.

    Strings occur character for character: case and spaces matter and no character is special. A missing
    or empty string is never found, nor is anything in a missing text. Returns the columns of ``texts``
    with ``string_col``. Up to ``most_known`` pieces are sent to all tasks, so that only texts with a known
    piece go on; beyond that, all pieces of the texts are shuffled.
    """
    split = F.pandas_udf(_own_pieces, ArrayType(LongType()))
    wanted = strings.select(string_col).where(F.length(string_col) > 0).distinct()
    pieces = written(wanted.select(string_col, F.explode(split(string_col)).alias("piece")), "string-pieces")
    rarity = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("strings"))
    filed = small_side(pieces.join(rarity, "piece").groupBy(string_col)
                       .agg(F.min_by("piece", F.struct("strings", "piece")).alias("piece")), "filed-strings")
    short = F.octet_length(string_col)
    lengths = [row[0] for row in filed.where(short < PIECE).select(short).distinct().collect()]
    used = filed.select("piece").distinct()
    known = None
    if used.count() <= most_known:
        known = np.sort(used.toPandas()["piece"].to_numpy(np.int64).view(np.uint64))
    if known is not None and not len(known):
        return texts.select("*", F.lit("").alias(string_col)).limit(0)
    held = F.pandas_udf(_known_pieces(known, lengths), ArrayType(LongType()))
    row = F.struct(*[c for c in texts.columns if c != string_col])
    return (texts.select(row.alias("row"), F.col(text_col).alias("text"), F.explode(held(text_col)).alias("piece"))
            .join(filed, "piece").where(F.contains("text", string_col)).select("row.*", string_col))
