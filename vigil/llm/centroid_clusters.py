"""k-means clusters of whole-number vectors, exact, with a bounded search for the nearest centroid.

Every vector keeps its nearest and second-nearest centroid, an upper bound on its distance to the
first and a lower bound on that to all others. When centroids move, the bounds move along, and a
vector whose bounds still part looks at no centroid at all. Any other vector starts from the closer
one of its two remembered centroids and walks through that one's neighbours by distance. By the
triangle inequality only neighbours within a ball can be closer than the second-nearest found so far,
so the ball shrinks with every better one. Distances that decide are compared as integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.shared import share, shared
from vigil.session import written

LARGEST = 2**27
ROUNDING = 1e-9
STATE = "vec_id bigint, vector array<int>, near int, second int, upper double, lower double"


def whole_numbers(embeddings: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each component ``x`` of the embedding as the integer floor(scale * x).

    Vectors that are missing, have another length than ``size`` or hold a missing or non-finite
    component are left out. So are those with a component beyond 2^27 after scaling, because a
    squared distance to them need not fit into 64 bits.
    """
    x = F.col("embedding").cast("array<double>")
    fits = F.forall(x, lambda v: F.coalesce(F.abs(v) <= LARGEST / scale, F.lit(False)))
    return (embeddings.where((F.size("embedding") == size) & fits)
            .select(F.col("vec_id").cast("bigint"),
                    F.transform(x, lambda v: F.floor(v * scale).cast("int")).alias("vector")))


class Centroids:
    """Centroids with the distances between them, and how far each moved in the last round."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points = points
        self.gaps = np.sqrt([((points - point) ** 2).sum(axis=1) for point in points])
        self.by_gap = np.argsort(self.gaps, axis=1, kind="stable")
        apart = self.gaps + np.diag(np.full(len(points), np.inf))
        self.half = apart.min(axis=1) / 2
        self.moved = np.sqrt(((points - (points if before is None else before)) ** 2).sum(axis=1))
        farthest = np.argsort(self.moved)
        self.others_moved = np.full(len(points), self.moved[farthest[-1]])
        self.others_moved[farthest[-1]] = self.moved[farthest[-2]] if len(points) > 1 else 0

    def squared(self, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Exact squared distance of each vector to its centroid."""
        return ((vectors - self.points[centroids]) ** 2).sum(axis=1)

    def assign(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray,
               lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """The nearest centroid of each vector (ties: the smaller number) and its new bounds."""
        upper, lower = upper + self.moved[near], lower - self.others_moved[near]
        near, second = near.copy(), second.copy()
        apart = np.maximum(lower, self.half[near]) * (1 - ROUNDING)
        rows = np.flatnonzero(upper >= apart)
        upper[rows] = np.sqrt(self.squared(vectors[rows], near[rows]))
        rows = rows[upper[rows] >= apart[rows]]
        if len(rows):
            near[rows], second[rows], upper[rows], lower[rows] = self._search(vectors[rows], near[rows], second[rows])
        return near, second, upper, lower

    def _search(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        best, next_best = self.squared(vectors, near), self.squared(vectors, second)
        swap = (next_best < best) | (next_best == best) & (second < near)
        near, second = np.where(swap, second, near), np.where(swap, near, second)
        best, next_best = np.where(swap, next_best, best), np.where(swap, best, next_best)
        if len(self.points) == 1:
            return near, second, np.sqrt(best), np.full(len(near), np.inf)
        start, known, reach = near.copy(), second.copy(), np.sqrt(best)
        open_rows = np.arange(len(near))
        for step in range(len(self.points)):
            centroid = self.by_gap[start[open_rows], step]
            ball = (reach[open_rows] + np.sqrt(next_best[open_rows])) * (1 + ROUNDING)
            inside = self.gaps[start[open_rows], centroid] <= ball
            open_rows, centroid = open_rows[inside], centroid[inside]
            if not len(open_rows):
                break
            new = (centroid != start[open_rows]) & (centroid != known[open_rows])
            rows, centroid = open_rows[new], centroid[new]
            found = self.squared(vectors[rows], centroid)
            first = (found < best[rows]) | (found == best[rows]) & (centroid < near[rows])
            later = ~first & (found < next_best[rows])
            ahead, behind = rows[first], rows[later]
            second[ahead], next_best[ahead] = near[ahead], best[ahead]
            near[ahead], best[ahead] = centroid[first], found[first]
            second[behind], next_best[behind] = centroid[later], found[later]
        return near, second, np.sqrt(best), np.sqrt(next_best)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1).astype(np.int64)


def _assign(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                state = [batch.column(name).to_numpy() for name in ("near", "second", "upper", "lower")]
                found = shared(sent).assign(_matrix(batch), *state)
                kinds = (pa.int32(), pa.int32(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), *map(pa.array, found, kinds)],
                    names=["vec_id", "vector", "near", "second", "upper", "lower"])
    return assign


def _measure(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distance = shared(sent).squared(_matrix(batch), batch.column("near").to_numpy())
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("near"), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])
    return measure


def cluster_vectors(vectors: DataFrame, first: Column, clusters: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` (``vec_id``, and ``vector`` as whole numbers, all of one length).

    The first centroids are the ``clusters`` vectors with the smallest value of ``first``, numbered in
    that order; fewer vectors give fewer centroids. Each of ``rounds`` rounds assigns all vectors and
    moves every centroid that has any to the floor of their mean. Returns ``vec_id``, ``cluster`` and
    ``distance`` (squared) after one more assignment, and the centroids. An empty table gives no rows
    and no centroids; rows with a missing or repeated ``vec_id`` are rows like any other.

    Vectors and bounds stay cached between rounds. If an executor is lost, Spark derives its part again
    from the table. Only the sums of each cluster come to the driver, and the centroids with their
    distances from each other go to every task, so ``clusters`` should stay within some thousands.
    """
    spark = vectors.sparkSession
    starts = vectors.orderBy(first, "vector").limit(clusters).collect()
    if not starts:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), np.empty((0, 0), np.int64)
    points, before = np.array([row["vector"] for row in starts], np.int64), None
    size = points.shape[1]
    state = vectors.select("vec_id", "vector", F.lit(0).alias("near"), F.lit(min(1, len(points) - 1)).alias("second"),
                           F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    cached = None
    for _ in range(rounds):
        state = state.mapInArrow(_assign(share(spark, Centroids(points, before))), STATE).persist(
            StorageLevel.MEMORY_AND_DISK)
        sums = state.groupBy("near").agg(F.count("*"), *[F.sum(F.get("vector", F.lit(i))) for i in range(size)])
        before, points = points, points.copy()
        for cluster, count, *total in sums.collect():
            points[cluster] = [component // count for component in total]
        if cached is not None:
            cached.unpersist()
        cached = state
    last = share(spark, Centroids(points, before))
    found = written(state.mapInArrow(_assign(last), STATE).mapInArrow(
        _measure(last), "vec_id bigint, cluster int, distance bigint"), "clusters")
    if cached is not None:
        cached.unpersist()
    return found, points


def embedding_clusters(spark: SparkSession, data_dir: str, clusters: int = 8, rounds: int = 10) -> DataFrame:
    """The cluster of each of the ``embeddings`` with 64 usable components, and how tight the clusters are."""
    vectors = whole_numbers(spark.read.parquet(f"{data_dir}/embeddings.parquet"), size=64, scale=1024)
    chance = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    found, centroids = cluster_vectors(vectors, chance, clusters, rounds)
    digests = [(number, hashlib.sha256(",".join(map(str, point)).encode()).hexdigest())
               for number, point in enumerate(centroids.tolist())]
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = sum(row["cluster_inertia"] for row in totals)
    tightness = spark.createDataFrame(
        [(row["cluster"], row["cluster_inertia"], inertia, digests[row["cluster"]][1]) for row in totals],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(tightness), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
