"""Remove lines that repeat an earlier line of the corpus, up to one changed word.

Equal lines are found by their hash. For lines that differ in one word (replaced, added or left
out), every line is spelled in all ways with one word deleted. Two lines are one edit apart
exactly when they give the same words after deleting at the same place, or when one gives the
other itself. Grouping by the 127-bit hash of what is left, and by the place, therefore verifies the
edit distance without comparing pairs: the earliest line of a group stays and the others go,
however many they are.

An edit leaves three quarters of a line as they were. So only lines that share three quarters with
another line are spelled out, and only in the quarter that may differ. What is found is small beside the
corpus; while it is, it goes to the texts and lines, which are then not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.shared import lookup
from vigil.session import small_side, written

_PRIME, _BASE = 2**127 - 1, 0x5851F42D4C957F2D14057B7EF767814F


def line_words(line: str) -> list[bytes]:
    """The words by which lines are compared: A-Z lower-cased, without white space."""
    return line.encode("utf-8", "surrogatepass").lower().split()


def quarter(words: int, number: int) -> tuple[int, int]:
    """Where a quarter (0 to 3) of a line of that many words begins and ends."""
    return number * words // 4, (number + 1) * words // 4


def outside_keys(words: list[bytes]) -> list[int]:
    """Hashes of all but one quarter, for a partner of at most the same length (4) and for a longer one (4)."""
    keys = []
    for longer in (len(words), len(words) + 1):
        for number in range(4):
            begin, end = quarter(longer, number)
            rest = words[:begin] + words[len(words) - (longer - end) :]
            keys.append(xxhash.xxh3_64_intdigest(b" ".join(rest), 4 * longer + number) - 2**63)
    return keys


def deletions(words: list[bytes], places: list[int]) -> list[tuple[int, bytes]]:
    """(-1, hash of the line), then (place, hash of the line without that word) for each of the places."""
    sums, powers = [0], [1]
    for word in words:
        sums.append((sums[-1] * _BASE + xxhash.xxh3_64_intdigest(word) + 1) % _PRIME)
        powers.append(powers[-1] * _BASE % _PRIME)
    whole, size = sums[-1], len(words)
    left = [(i, (whole - (sums[i + 1] - sums[i]) * powers[size - 1 - i]) % _PRIME) for i in places]
    return [(i, x.to_bytes(16, "little")) for i, x in [(-1, whole), *left]]


def _keys(least_words: int):
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                rows = []
                for doc_id, text in batch.iloc[start : start + 1024][["doc_id", "text"]].itertuples(index=False):
                    for number, line in enumerate((text or "").split("\n")):
                        words = line_words(line)
                        if words:
                            key = xxhash.xxh3_128_digest(b" ".join(words))
                            rows.append((doc_id, number, key, outside_keys(words) if len(words) >= least_words else []))
                yield pd.DataFrame(rows, columns=["doc_id", "line", "key", "outside"])
    return keys


def _spellings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            rows = []
            for doc_id, text, wanted in batch.iloc[start : start + 256].itertuples(index=False):
                lines = text.split("\n")
                for number, quarters in map(dict.values, wanted):
                    words = line_words(lines[number])
                    places = [i for q in quarters if q < 4 for i in range(*quarter(len(words), q))]
                    rows += [(doc_id, number, place, left) for place, left in deletions(words, places)]
            yield pd.DataFrame(rows, columns=["doc_id", "line", "place", "left"])


def repeated_lines(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of all lines that repeat an earlier one.

    Earlier means a smaller ``doc_id``, or a smaller line number in the same document. Lines with
    fewer than ``least_words`` words repeat only an equal line: short ones come within one word of
    each other by chance. Lines without words never repeat. ``docs`` needs ``text`` and a ``doc_id``
    that is set and unique; rows without an id are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        "doc_id IS NOT NULL AND text IS NOT NULL")
    lines = written(docs.mapInPandas(
        _keys(least_words), "doc_id bigint, line int, key binary, outside array<bigint>"), "line-keys")
    firsts = written(lines.groupBy("key").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies"),
        F.first("outside").alias("outside")), "line-firsts")
    outside = firsts.select("first", F.posexplode("outside").alias("quarter", "rest"))
    shared = small_side(outside.groupBy("rest").agg(F.count("*").alias("lines")).where("lines > 1"), "line-likenesses")
    similar = (outside.join(shared, "rest").groupBy("first").agg(F.collect_set("quarter").alias("quarters"))
               .groupBy("first.doc_id").agg(F.collect_list(F.struct("first.line", "quarters")).alias("wanted")))
    spelled = written(docs.join(lookup(written(similar, "line-candidates"), "wanted"), "doc_id")
                      .select("doc_id", "text", "wanted")
                      .mapInPandas(_spellings, "doc_id bigint, line int, place int, left binary"),
                      "line-spellings").select("left", "place", F.struct("doc_id", "line").alias("first"))
    groups = (spelled.where("place >= 0").groupBy("left", "place")
              .agg(F.min("first").alias("earliest"), F.count("*").alias("lines")).where("lines > 1"))
    replaced = spelled.join(groups, ["left", "place"]).where("first > earliest").select("first")
    whole = spelled.where("place < 0").select("left", F.col("first").alias("other"))
    longer = spelled.where("place >= 0").join(whole, "left").select(F.greatest("first", "other"))
    near = replaced.union(longer).distinct().withColumn("near", F.lit(True))
    drop = small_side(firsts.join(near, "first", "left").where("copies > 1 OR near")
                      .select("key", "first", "near"), "line-repeats")
    return (lines.join(drop, "key")
            .where("near OR doc_id <> first.doc_id OR line <> first.line").select("doc_id", "line"))


def without_repeated_lines(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``dropped_lines``, how many went.

    Other lines stay as they are and in order. Rows that share a ``doc_id`` lose the same lines. A column
    ``dropped_lines`` is replaced.
    """
    repeats = written(repeated_lines(docs, least_words).groupBy(F.col("doc_id").alias("id"))
                      .agg(F.collect_set("line").alias("lines")), "line-drops")
    kept = F.filter(F.split("row.text", "\n", -1), lambda line, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "dropped_lines"]).alias("row"),
                       F.col("doc_id").cast("bigint").alias("id"))
    return rows.join(lookup(repeats, "lines"), "id", "left").select(
        F.col("row").withField("text", text).alias("row"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("dropped_lines")).select("row.*", "dropped_lines")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` with the lines that no earlier document or line has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)
