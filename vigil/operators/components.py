"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import written


def _towards_least(edges: DataFrame, upwards: bool) -> DataFrame:
    """Hang the neighbours of every node on the least node near it.

    ``upwards``: of both directions of the edges, keep for each node its larger neighbours.
    Otherwise each node looks only at its smaller neighbours and hangs itself on them too. The
    least neighbour is an aggregate that joins back, so a node with very many edges is
    pre-aggregated and its rows can be split over tasks.
    """
    if upwards:
        edges = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    near = edges.join(least, "a")
    moved = near.where("b > a" if upwards else "b <> least").select(F.col("b").alias("a"), "least")
    if not upwards:
        moved = moved.union(least)
    return moved.where("a <> least").toDF("a", "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it can reach, for every node with an edge.

    ``edges`` has two columns of one orderable type. Null ends and loops are ignored; direction
    and repeats do not matter. Two steps alternate until the edges stop changing: every node
    hangs its larger neighbours on the least node around it, then its smaller ones. The number of
    passes grows with the logarithm of the longest path. Every pass is written to the shared
    checkpoint folder, so a lost executor repeats one pass at most.
    """
    a, b = edges.columns
    edges = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    edges, before = written(edges, "components"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = written(_towards_least(_towards_least(edges, True), False), "components")
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.toDF("node", "component").union(roots)
