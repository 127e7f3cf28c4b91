"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors get one more component that makes them all equally long; then the largest inner product is
the smallest distance. A random rotation spreads each distance evenly over the dimensions, which
are read in blocks of columns. After each block, a test compares the part of the distance seen so
far with what a vector among the best could have, and drops the others, so most candidates are
given up after a few dimensions. Candidates come from the lists (cells of a k-means partition) that
lie nearest to the query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.shared import share, shared
from vigil.session import written

COLUMNS = 16
CERTAINTY = 2.1
FOUND = "query_id bigint, vec_id bigint, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` without missing, zero or non-finite vectors.

    Of vectors of several lengths, those of the most frequent length are used.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    good = vectors.select(F.col("vec_id").cast("bigint"), x.cast("array<double>").alias("vector")).where(
        x.isNotNull() & ~bad & F.exists(x, lambda v: v != 0))
    size = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size("vector") == (size["size"] if size else 0))


class Partition:
    """Lists around centres, in rotated coordinates."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int, passes: int = 12):
        random = np.random.default_rng(11)
        self.longest = longest
        self.rotation = np.linalg.qr(random.standard_normal((sample.shape[1] + 1,) * 2))[0]
        points = self.rotated(sample)
        self.centres = points[random.choice(len(points), min(lists, len(points)), replace=False)]
        for _ in range(passes):
            nearest = self.nearest(points, 1)[:, 0]
            order = np.argsort(nearest, kind="stable")
            used, starts = np.unique(nearest[order], return_index=True)
            sizes = np.diff(np.r_[starts, len(order)])
            self.centres[used] = np.add.reduceat(points[order], starts) / sizes[:, None]

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with the component that evens out their length (0 for queries), rotated."""
        rest = np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1)) * (not query)
        return (np.c_[vectors, np.sqrt(rest)] @ self.rotation).astype(np.float32)

    def nearest(self, points: np.ndarray, count: int) -> np.ndarray:
        """The nearest ``count`` lists of each point."""
        far = (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :count]

    def probes(self, sample: np.ndarray, wanted: int, share: float) -> int:
        """How many lists hold ``share`` of the true neighbours of queries within the sample."""
        asked, size = sample[:256], min(wanted + 1, len(sample))
        near = np.argpartition(-asked @ sample.T, size - 1, axis=1)[:, :size]
        own = self.nearest(self.rotated(sample), 1)[:, 0]
        far = (self.centres**2).sum(axis=1) - 2 * self.rotated(asked, True) @ self.centres.T
        rank = np.argsort(np.argsort(far, axis=1), axis=1)
        needed = np.sort(np.take_along_axis(rank, own[near], axis=1).ravel())
        return int(needed[min(len(needed) - 1, int(share * len(needed)))]) + 1


def _lists_of_vectors(partition):
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = shared(partition)
        for batch in batches:
            if len(batch):
                yield batch.assign(list=tool.nearest(tool.rotated(np.stack(batch["vector"])), 1)[:, 0])
    return place


def _lists_of_queries(partition, sizes: np.ndarray, probes: int, wanted: int):
    """Lists to search for each query, nearest first: a few at first, and the others later.

    The first ones hold ``wanted`` other vectors at least, unless all lists together do not.
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = shared(partition)
        for batch in batches:
            if len(batch):
                order = tool.nearest(tool.rotated(np.stack(batch["vector"]), True), len(sizes))
                enough = (np.cumsum(sizes[order], axis=1) <= wanted).sum(axis=1) + 1
                first = np.maximum(enough, math.isqrt(probes))
                yield batch.assign(first=[row[:n] for row, n in zip(order, first)],
                                   later=[row[n:probes] for row, n in zip(order, first)])
    return place


def close_pairs(queries: np.ndarray, points: np.ndarray, bound: np.ndarray, wanted: int,
                error: float) -> tuple[np.ndarray, np.ndarray]:
    """Queries and points that may be among the ``wanted`` nearest to each other, as two lists of places.

    ``bound`` is the squared distance within which a query's neighbours are known to lie. The first points
    are measured in full and may lower it. From then on, a pair stays only while its distance over
    the columns read, scaled to all columns, is within the test's bound. ``error`` allows for rounding.
    """
    def distances(some: np.ndarray, columns: slice) -> np.ndarray:
        a, b = queries[:, columns], some[:, columns]
        return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T

    size = points.shape[1]
    if len(points) >= wanted:
        full = distances(points[: 4 * wanted], np.s_[:])
        bound = np.minimum(bound, np.partition(full, wanted - 1, axis=1)[:, wanted - 1])

    def limit(read: int) -> np.ndarray:
        slack = 1 + CERTAINTY / np.sqrt(read) if read < size else 1
        return bound * slack**2 * read / size + error

    seen = distances(points, np.s_[:COLUMNS])
    query, point = np.nonzero(seen <= limit(min(size, COLUMNS))[:, None])
    seen = seen[query, point]
    for start in range(COLUMNS, size, COLUMNS):
        block = np.s_[start : start + COLUMNS]
        seen = seen + ((points[point, block] - queries[query, block]) ** 2).sum(axis=1)
        stay = seen <= limit(min(size, start + COLUMNS))[query]
        query, point, seen = query[stay], point[stay], seen[stay]
    return query, point


def _search(partition, wanted: int, at_once: int = 256):
    """Candidates of one list for the queries that search it, none below a query's ``least`` score."""
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(candidates) and len(queries):
            tool, vectors = shared(partition), np.stack(candidates["vector"])
            ids, points = candidates["vec_id"].to_numpy(), tool.rotated(vectors)
            for start in range(0, len(queries), at_once):
                some = queries.iloc[start : start + at_once]
                asked, least = np.stack(some["vector"]), some["least"].fillna(-np.inf).to_numpy()
                far = tool.longest**2 + (asked**2).sum(axis=1) - 2 * least
                own, rotated = some["vec_id"].to_numpy(), tool.rotated(asked, True)
                query, point = close_pairs(rotated, points, far, wanted + 1, 1e-5 * tool.longest**2)
                scores = np.einsum("ij,ij->i", vectors[point], asked[query])
                good = (ids[point] != own[query]) & (scores >= least[query])
                query, point, scores = query[good], point[good], scores[good]
                order = np.lexsort((ids[point], -scores, query))
                query, point, scores = query[order], point[order], scores[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < wanted
                found.append(pd.DataFrame({"query_id": own[query[best]], "vec_id": ids[point[best]], "score": scores[best]}))
        return pd.concat(found)
    return search


def nearest_vectors(vectors: DataFrame, queries, wanted: int = 20, sample: int = 20_000,
                    list_size: int | None = None, recall: float = 0.97, block: int = 16_384) -> DataFrame:
    """The ``wanted`` vectors with the largest inner product for each query, without itself.

    ``queries`` is a condition on ``vec_id`` that picks the queries among ``vectors``. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double precision;
    ties go to the smaller ``vec_id``. A query has fewer neighbours only if there are fewer vectors. See
    :func:`usable` for vectors that take no part; rows without id take none either.

    The lists are fitted to at most ``sample`` vectors, and every vector is in one. They hold ``list_size``
    vectors each on average; by default both the number of lists and their size grow with the square root of
    the rows. Each query searches as many lists as hold ``recall`` of the true neighbours within the sample:
    few where vectors form clusters, many where they do not. It searches the nearest of them first. The last score
    that it keeps there goes with it to the others, which return only what is as good. So candidates grow with
    the queries and not with the lists. Large lists are searched in blocks.
    """
    spark = vectors.sparkSession
    good = written(usable(vectors).where("vec_id IS NOT NULL"), "vectors")
    size = good.agg(F.count("*").alias("rows"), F.sqrt(F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, v: total + v * v))).alias("longest")).first()
    if not size["rows"]:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    some = _sample(good, sample, size["rows"])
    list_size = list_size or max(1000, 10 * math.isqrt(size["rows"]))
    lists = Partition(some, size["longest"], min(size["rows"] // list_size, len(some) // 10) or 1)
    partition, probes = share(spark, lists), lists.probes(some, wanted, recall)
    listed = written(good.mapInPandas(_lists_of_vectors(partition), "vec_id bigint, vector array<double>, list int"),
                     "vector-lists")
    counts = dict(listed.groupBy("list").count().collect())
    sizes = np.array([counts.get(i, 0) for i in range(len(lists.centres))])
    blocks = F.array(*[F.lit(int(-(-count // block))) for count in sizes])
    candidates = listed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.get(blocks, "list")).cast("int"))
    asked = written(good.where(queries).mapInPandas(
        _lists_of_queries(partition, sizes, probes, wanted),
        "vec_id bigint, vector array<double>, first array<int>, later array<int>"), "queries")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best_in(searched: DataFrame, near: str) -> DataFrame:
        """The best candidates of the lists ``near`` each query; ``least`` is the score to reach."""
        parts = (searched.select("vec_id", "vector", "least", F.explode(near).alias("near"))
                 .where(F.get(blocks, "near") > 0)
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.get(blocks, "near") - 1))))
        return (candidates.groupBy("list", "block").cogroup(parts.groupBy("near", "part"))
                .applyInPandas(_search(partition, wanted), FOUND))

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= wanted)

    home = written(ranked(best_in(asked.withColumn("least", F.lit(None).cast("double")), "first")), "first-neighbours")
    least = home.where(F.col("rank") == wanted).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    further = best_in(asked.where(F.size("later") > 0).join(least, "vec_id", "left"), "later")
    return ranked(home.drop("rank").union(further)).select("query_id", "rank", "vec_id", "score")


def _sample(vectors: DataFrame, size: int, rows: int) -> np.ndarray:
    """About ``size`` vectors by a hash of their id, all if there are fewer; the same ones in every run."""
    if rows > size:
        vectors = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * size // rows)
    return np.stack(vectors.orderBy("vec_id").toPandas()["vector"])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every one whose ``vec_id`` is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
