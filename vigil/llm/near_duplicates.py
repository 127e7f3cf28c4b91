"""Near-duplicate documents by MinHash signatures and an inverted join of their coordinates.

1. Every document becomes the set of its word shingles and a signature of the least hashes of
   that set. Documents with equal sets form a class, represented by its smallest id.
2. Each class is posted under every (coordinate, value) of its signature. Two sets of the wanted
   similarity agree in at least ``matches`` coordinates with near certainty, so they must share
   a list even if each keeps only its ``coordinates - matches + 1`` rarest ones. Frequent
   values, which long shared passages and common words cause, are skipped this way.
3. The members of a list count their equal coordinates inside one task. Only as many links leave the
   task as connect the classes that agree in ``matches`` coordinates or more, so rows grow with the
   members of a group and not with its pairs. Connected classes form a candidate group.
4. The full sets of a candidate group are compared in the same way, which gives exact links. The
   components of these links are the groups of near duplicates.

Groups beyond the size of a task are dealt over several, see :func:`links_within`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.shingles import WordHashes, shingle_set
from vigil.operators.components import connected_components
from vigil.session import written

COORDINATES = 64
SHORT_LIST = 32
LIST_ROOM = 8_192  # classes of one list that a task compares
SET_ROOM = 2_000_000  # shingles of one candidate group that a task compares
HUBS = 16
_FACTORS = np.random.default_rng(7).integers(1, 2**63, COORDINATES, dtype=np.uint64) * 2 + 1


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least 32-bit hash of a set under each of the hash functions."""
    least = np.full(COORDINATES, 2**32 - 1, np.uint64)
    for start in range(0, len(shingles), 1024):
        part = (shingles[start : start + 1024, None] * _FACTORS) >> np.uint64(32)
        least = np.minimum(least, part.min(axis=0))
    return least.astype(np.uint32).view(np.int32)


def _sketches(width: int):
    """``value`` holds the last byte of every coordinate: enough to count equal ones, never too few."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(hashes.of(text), width) for text in batch["text"]]
            signatures = [signature(x) if len(x) else None for x in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(x) for x in sets],
                "set_hash": [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets],
                "signature": signatures,
                "value": [None if x is None else x.astype(np.uint8).tobytes() for x in signatures]})
    return sketch


def _with_sets(width: int):
    """Replace ``text`` by its shingle set as bytes, ``value``."""
    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                yield part.drop(columns="text").assign(
                    value=[shingle_set(hashes.of(text), width).tobytes() for text in part["text"]])
    return shingles


def least_matches(coordinates: int, percent: int) -> int:
    """Equal coordinates of two sets of that similarity, less five standard deviations."""
    share = percent / 100
    return max(1, int(coordinates * share - 5 * (coordinates * share * (1 - share)) ** 0.5))


def rare_postings(classes: DataFrame, matches: int) -> DataFrame:
    """``group``, ``doc_id`` and ``members``: each class in the lists of its rarest coordinates.

    Classes that agree in at least ``matches`` coordinates share a list. ``members`` is the number of
    classes with the coordinate, of which some may have left the list. Spark takes an array for one value,
    so it believes that the exploded postings and their counts are small; the hint keeps both from being
    broadcast through the driver.
    """
    postings = classes.select("doc_id", F.posexplode("signature").alias("place", "least")).select(
        "doc_id", F.expr("shiftleft(CAST(place AS BIGINT), 32) | (least & 4294967295)").alias("group"))
    lengths = postings.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    own = Window.partitionBy("doc_id")
    return (postings.join(lengths.hint("merge"), "group")
            .withColumn("alone", COORDINATES - F.count("*").over(own))
            .withColumn("rank", F.row_number().over(own.orderBy("members", "group")))
            .where(F.col("alone") + F.col("rank") <= COORDINATES - matches + 1)
            .select("group", "doc_id", "members"))


def links_by_row(size: int, alike: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever pairs of alike rows connect; ``alike(i)`` marks the rows like row ``i``.

    The first row that is like a quarter of all becomes the hub. Rows already connected to it are not
    compared again: a pair of them needs no link, and other pairs are found from their other end.
    """
    label, hub, links = np.arange(size), None, []
    for i in range(size):
        if hub is not None and label[i] == label[hub]:
            continue
        near = np.flatnonzero(alike(i))
        if hub is None and 4 * len(near) > size:
            hub = i
        others, first = np.unique(label[near], return_index=True)
        links += [(i, j) for j in near[first] if label[j] != label[i]]
        label[np.isin(label, others)] = label[i] if hub is None or label[hub] not in others else label[hub]
    return links


def connecting_links(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """At most one link ``a``, ``b`` for each of ``ids``, connecting what the links between places connect."""
    nodes, place = np.unique(ids, return_inverse=True)
    a, b, label = place[a], place[b], np.arange(len(nodes))
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        for ends in (label[a], label[b]):
            np.minimum.at(label, ends, low)
        while (label[label] != label).any():
            label = label[label]
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[label[linked]]})


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts, and its length."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return starts, np.diff(np.r_[starts, len(keys)])


def _agreeing(matches: int):
    """Connect the members of each list that agree in at least ``matches`` coordinates."""
    def alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        equal = np.packbits(x == y, axis=1).view(np.uint64)
        return np.bitwise_count(equal).sum(axis=1) >= matches

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        signs = np.frombuffer(b"".join(rows["value"]), np.uint8).reshape(len(rows), COORDINATES)
        starts, sizes = _groups(rows["key"].to_numpy())
        end, short = np.repeat(starts + sizes, sizes), np.repeat(sizes <= SHORT_LIST, sizes)
        left, right, near = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.flatnonzero(short)
        for step in range(1, SHORT_LIST):  # each member with the one ``step`` places on, in all short lists
            near = near[near + step < end[near]]
            same = near[alike(signs[near], signs[near + step])]
            left.append(same)
            right.append(same + step)
        for start, size in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST]):
            own = signs[start : start + size]
            links = np.array(links_by_row(size, lambda i: alike(own, own[i])), np.int64).reshape(-1, 2)
            left.append(start + links[:, 0])
            right.append(start + links[:, 1])
        return connecting_links(rows["doc_id"].to_numpy(), np.concatenate(left), np.concatenate(right))
    return connect


def _similar(percent: int):
    """Connect the members of each group whose full sets have ``100 * common >= percent * union``."""
    def links_of(values: list[bytes]) -> list[tuple[int, int]]:
        sizes = np.array([len(value) // 8 for value in values])
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        shingles, place = np.unique(np.frombuffer(b"".join(values), np.uint64), return_inverse=True)
        held = np.zeros(len(shingles), np.int32)

        def alike(i: int) -> np.ndarray:
            own = place[starts[i] : starts[i] + sizes[i]]
            held[own] = 1
            common = np.add.reduceat(held[place], starts)
            held[own] = 0
            return 100 * common.astype(np.int64) >= percent * (sizes + sizes[i] - common)
        return links_by_row(len(values), alike)

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        values, links = rows["value"].to_list(), []
        for start, size in zip(*_groups(rows["key"].to_numpy())):
            links += [(start + i, start + j) for i, j in links_of(values[start : start + size])]
        places = np.array(links, np.int64).reshape(-1, 2)
        return connecting_links(rows["doc_id"].to_numpy(), places[:, 0], places[:, 1])
    return connect


def links_within(members: DataFrame, connect: Callable, tasks: int, job: str) -> DataFrame:
    """Links ``a``, ``b`` that connect what the alike pairs within each group connect.

    ``members`` is a written table of ``group``, ``doc_id``, ``value``, the number of ``members`` of the
    group, and the ``parts`` it is to be cut into, 1 for all but very large groups. ``connect`` gets whole parts.

    Of a group in several parts, a few members go to every part, so that a group around one text is
    connected after the first pass. Where it is not, all members outside its largest component meet all
    members of the group, part by part.
    """
    def connected(rows: DataFrame, job: str) -> DataFrame:
        rows = rows.withColumn("key", F.xxhash64("group", "part", "other")).select("key", "doc_id", "value")
        return written(rows.groupBy(F.pmod("key", F.lit(tasks)).alias("task"))
                       .applyInPandas(connect, "a bigint, b bigint"), job)

    def dealt(parts: str, seed: int):
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col(parts)).cast("bigint")

    def each(parts: str):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(parts) - 1))

    large = members.where("parts > 1")
    hubs = large.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), "members") < HUBS)
    rows = members.withColumn("part", dealt("parts", 1)).union(hubs.withColumn("part", each("parts")))
    links = connected(rows.withColumn("other", F.lit(0)), job)
    if large.isEmpty():
        return links
    labelled = written(large.join(connected_components(links), F.expr("doc_id = node"), "left").select(
        "group", "doc_id", "value", "parts", F.coalesce("component", "doc_id").alias("label")), f"{job}-large")
    open_groups = (labelled.groupBy("group", "label").agg(F.count("*").alias("n"), F.first("parts").alias("most"))
                   .groupBy("group").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.expr(
                       "CAST(ceil(first(most) * (sum(n) - max(n)) / sum(n)) AS BIGINT)").alias("others"))
                   .where("others > 0"))
    mixed = labelled.join(open_groups, "group")
    outside = mixed.where("label <> largest")
    pairs = (mixed.withColumn("part", dealt("parts", 1)).withColumn("other", each("others"))
             .union(outside.withColumn("part", each("parts")).withColumn("other", dealt("others", 2))))
    return links.union(connected(pairs, f"{job}-further"))


def _tasks(spark: SparkSession, size: int, room: int) -> int:
    """How many tasks to deal groups of that total size to."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // room))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` hundredths or more. ``component_id`` is the smallest ``doc_id`` that links lead
    to, and only that document is ``kept``. Documents without words have an empty set and no
    links. Rows without ``doc_id`` are kept and have no component. Repeated rows share one.
    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = written(docs.mapInPandas(_sketches(width), (
        "doc_id bigint, n_shingles bigint, set_hash binary, signature array<int>, value binary")),
        "near-duplicates-sketches")
    classes = written(sketches.where("doc_id IS NOT NULL AND set_hash IS NOT NULL").groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "signature", "value")]),
        "near-duplicates-classes")
    matches = least_matches(COORDINATES, percent)
    lists = written(rare_postings(classes, matches).join(classes.select("doc_id", "value"), "doc_id").select(
        "group", "doc_id", "value", "members", F.ceil(F.col("members") / LIST_ROOM).alias("parts")),
        "near-duplicates-lists")
    candidates = connected_components(links_within(
        lists, _agreeing(matches), _tasks(spark, lists.count(), 100_000), "near-duplicates-candidates"))

    placed = classes.join(candidates, F.expr("doc_id = node")).select(
        "doc_id", "n_shingles", F.col("component").alias("group"))
    sizes = written(placed.groupBy("group").agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("size")), "near-duplicates-sizes")
    placed = written(placed.join(sizes, "group").select(
        "doc_id", "group", "members", F.ceil(F.col("size") / SET_ROOM).alias("parts")), "near-duplicates-groups")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    sets = written(docs.join(placed, "doc_id").select("group", "doc_id", "members", "parts", "text").mapInPandas(
        _with_sets(width), "group bigint, doc_id bigint, members bigint, parts bigint, value binary")
        .dropDuplicates(["doc_id"]).select("group", "doc_id", "value", "members", "parts"), "near-duplicates-sets")
    links = connected_components(links_within(
        sets, _similar(percent), _tasks(spark, total, SET_ROOM), "near-duplicates-links"))

    members = (classes.select("set_hash", F.col("doc_id").alias("class"))
               .join(links, F.expr("class = node"), "left")
               .select("set_hash", F.coalesce("component", "class").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    members = written(members, "near-duplicates-members")  # grows with the documents, so it is not broadcast
    return (sketches.join(members.hint("merge"), "set_hash", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every group of near duplicates, columns unchanged."""
    copies = written(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "near-duplicates-copies")
    return docs.alias("docs").join(copies.alias("copies"), F.expr("docs.doc_id = copies.doc_id"), "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 85)
