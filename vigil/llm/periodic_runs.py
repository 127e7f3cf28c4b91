"""Find stretches of a text that repeat the same words over and over, and take the repeats out.

A run is a stretch of words with a smallest period: words that many places apart are equal, and no
neighbouring word continues that. It counts if it is at least ``LEAST_WORDS`` long and holds its period
at least ``REPEATS`` times.

Periods are grouped into octaves, each at most twice as long as the shortest in it. For every octave a
text is cut into overlapping tiles, a few periods long, around evenly spaced boundaries. A run of the
octave must cross some boundary at which the next ``ANCHOR`` words stand again one period later, so only
tiles that show this become rows. Tiles are dealt over all tasks and solved on their own: the Z-function
of what follows the boundary, and that of what precedes it read backwards, tell for all periods at once
how far each reaches. The pieces then meet by text and period, where those that overlap by a period or
more are one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vigil.session import written

LEAST_WORDS = 24
REPEATS = 3
ANCHOR = 8
FLUSH_BYTES = 4 << 20
MOST_KEYS = 4_000_000  # texts with runs whose 8-byte keys are broadcast
TILES = "text_id string, first int, boundary int, offset int, words binary"
PIECES = "text_id string, period int, start int, stop int"


class WordNumbers(dict):
    """Word -> number, the same for equal words until :meth:`clear`."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def of(self, text: str | None) -> np.ndarray:
        """Numbers of the words of ``text``. May forget earlier texts' words, never this one's."""
        if len(self) > 500_000:
            self.clear()
        words = (text or "").encode().split()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def octaves(words: int) -> Iterator[tuple[int, int]]:
    """First period and distance of boundaries of every octave that a text of this length may need."""
    first = 1
    while REPEATS * first <= words:
        yield first, max(first, ANCHOR)
        first = max(2 * first, ANCHOR)


def end_of_octave(first: int) -> int:
    return max(2 * first, ANCHOR)


def tiles(numbers: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """First period, boundary, offset and words of each tile in which a run may cross the boundary."""
    if len(numbers) < LEAST_WORDS:
        return
    ahead = numbers.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4):
        ahead = ahead[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + (ahead[step:] ^ (ahead[step:] >> np.uint64(29)))
    for first, apart in octaves(len(numbers)):
        blocks = np.append(ahead, np.zeros(-len(ahead) % apart, np.uint64)).reshape(-1, apart)
        again = blocks[:, first:] == blocks[:, :1] if first < apart else blocks[1:] == blocks[:-1, :1]
        for boundary in np.flatnonzero(again.any(axis=1)) * apart:
            offset = max(0, boundary - apart)
            yield first, boundary, offset, numbers[offset : boundary + apart + end_of_octave(first) + ANCHOR]


def z_function(words: list[int]) -> np.ndarray:
    """For every place but the first, how many words from there on equal those at the start."""
    size, left, right = len(words), 0, 0
    same = [0] * size
    for place in range(1, size):
        length = 0
        if place < right:
            length = same[place - left]
            if length < right - place:
                same[place] = length
                continue
            length = right - place
        while place + length < size and words[length] == words[place + length]:
            length += 1
        same[place] = length
        if length:
            left, right = place, place + length
    return np.array(same)


def solve(words: list[int], boundary: int, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Periods, starts and stops of the repeating stretches around a boundary of a tile.

    Leaves out multiples of a shorter period, and stretches that end within the tile and are too short.
    """
    after = z_function(words[boundary:])
    last = min(end_of_octave(first), len(after))
    periods = np.arange(first, last)
    periods = periods[after[first:last] >= ANCHOR]
    covered = np.maximum.accumulate((after + np.arange(len(after)))[1:])
    shortest = np.searchsorted(covered, periods) + 1
    periods = periods[(shortest == periods) | (periods % shortest != 0)]
    if not len(periods):
        return periods, periods, periods
    reversed_words = words[: boundary + last][::-1]
    before = z_function(words[:boundary][::-1] + [-1] + reversed_words)
    back = before[1 + len(reversed_words) - periods]
    starts, stops = boundary - back, boundary + periods + after[periods]
    may_go_on = (back == boundary) & (boundary > 0) | (stops == len(words))
    keep = may_go_on | (stops - starts >= np.maximum(LEAST_WORDS, REPEATS * periods))
    return periods[keep], starts[keep], stops[keep]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers, kinds = WordNumbers(), (pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.binary())

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                          names=["text_id", "first", "boundary", "offset", "words"])

    for batch in batches:
        rows, size = [], 0
        for text_id, text in zip(batch.column("text_id"), batch.column("text")):
            for first, boundary, offset, words in tiles(numbers.of(text.as_py())):
                rows.append((text_id.as_py(), first, int(boundary), int(offset), words.tobytes()))
                size += words.nbytes + 100
                if size > FLUSH_BYTES:
                    yield packed(rows)
                    rows, size = [], 0
        if rows:
            yield packed(rows)


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(batch["text_id"].iloc[:0], *[np.empty(0, np.int32)] * 3)]
        for tile in batch.itertuples():
            words = np.frombuffer(tile.words, np.int32).tolist()
            periods, starts, stops = solve(words, tile.boundary - tile.offset, tile.first)
            if len(periods):
                found.append(([tile.text_id] * len(periods), periods, starts + tile.offset, stops + tile.offset))
        yield pd.DataFrame({name: np.concatenate(column) for name, column in
                            zip(("text_id", "period", "start", "stop"), zip(*found))})


def _stitched(pieces: DataFrame) -> DataFrame:
    """Runs from pieces of them: one row per text with its runs by start, then period."""
    in_order = Window.partitionBy("text_id", "period").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (pieces.distinct()
            .withColumn("opens", F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(in_order))
            .groupBy("text_id", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .withColumn("length", F.col("stop") - F.col("start"))
            .where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= REPEATS * F.col("period"))))
    run = F.struct(*[F.col(name).cast("long").alias(name) for name in ("start", "period", "length")])
    return runs.groupBy("text_id").agg(F.array_sort(F.collect_list(run)).alias("runs"))


def with_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs``, an array of (``start``, ``period``, ``length``) in words, to ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; a column ``runs`` is replaced. A missing text, or one without
    runs, gets an empty array. Rows that repeat ``doc_id`` and ``text`` get the same runs, rows that
    repeat only one of them don't mix, and an empty table gives an empty result. Only texts with runs are
    shuffled to meet them; all others stay in their task, told apart by the keys of those with runs. If
    more than ``MOST_KEYS`` texts have runs, every text is shuffled.
    """
    digest = F.md5(F.concat_ws(" ", F.col("doc_id").cast("string"), "text"))
    text_id = F.left(F.base64(F.unhex(digest)), F.lit(22))  # goes with every tile and text, so it is kept short
    cut = docs.select(text_id.alias("text_id"), "text").mapInArrow(_cut, TILES)
    pieces = cut.repartition("text_id", "first", "boundary").mapInPandas(_solve, PIECES)
    runs = written(_stitched(pieces), "periodic-runs")
    kept = F.struct(*[name for name in docs.columns if name != "runs"])
    rows = docs.select(kept.alias("row"), text_id.alias("text_id"))
    none = F.array().cast(runs.schema["runs"].dataType)

    def joined(rows: DataFrame) -> DataFrame:
        return rows.join(runs.hint("merge"), "text_id", "left").select("row.*", F.coalesce("runs", none).alias("runs"))

    if runs.count() > MOST_KEYS:
        return joined(rows)
    keys, same = F.broadcast(runs.select(F.xxhash64("text_id").alias("key"))), F.xxhash64("text_id") == F.col("key")
    return joined(rows.join(keys, same, "left_semi")).union(
        rows.join(keys, same, "left_anti").select("row.*", none.alias("runs")))


@F.pandas_udf(StringType())
def _without_spans(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    def kept(text: str | None, first: np.ndarray, last: np.ndarray) -> str:
        words = (text or "").encode().split()
        if len(first):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, last, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
        return b" ".join(words).decode()

    return pd.Series([kept(*row) for row in zip(texts, starts, stops)], dtype=object)


def collapsed(text: Column, runs: Column) -> Column:
    """``text`` with one space between words, keeping of every run only its first period.

    A word goes if any run holds it after that run's first period. A missing text gives an empty one.
    """
    return _without_spans(text, F.transform(runs, lambda run: run["start"] + run["period"]),
                          F.transform(runs, lambda run: run["start"] + run["length"]))


def strongest(runs: Column) -> Column:
    """The run that holds its period most often, the first of equals; null if there is none."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its strongest run, and digests of all runs and of what is left."""
    found = with_runs(docs.select("doc_id", "text")).withColumn("best", strongest(F.col("runs")))
    line = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", *[run[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2(collapsed(F.col("text"), F.col("runs")), 256).alias("collapsed_sha256"))
