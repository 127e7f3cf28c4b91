"""Mix sources to target weights.

Every document gets a random key from its hash. Within its source, documents are sorted by
that key, prefix sums of their sizes are taken, and the source is cut where the sum reaches its
budget. Only keys, sizes and sources are shuffled: the cut comes back as one key per source,
so choosing the documents themselves is a projection.

The sort is distributed: the upper bits of the key split each source into ranges of about equal
size, each range is sorted and summed by itself, and the totals of the ranges before it are
added. A source that holds most of the rows spreads over all ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.words import word_count
from vigil.session import written

RANGE_BITS = 10


def source_targets(sources: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, the missing one last, take ``weights`` in turn. Together the
    targets are ``share`` times all sizes. No target exceeds ``most`` times its source's size;
    what is above goes to the other sources by weight.

    A target is the smaller of the source's limit and ``level * weight``. For every set of
    sources held at their limits, the rest would need a certain level; the true level is the
    largest of these, and it is found among the sets that are ordered by limit per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sources
              .withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)))
              .withColumn("limit", most * F.col("source_size")))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    lower = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    need = ((share * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("limit").over(lower), F.lit(0.0))) / F.sum("weight").over(rest))
    return (ranked.withColumn("need", need)
            .withColumn("target", F.least("limit", F.max("need").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def source_cuts(rows: DataFrame, weights: Sequence[float], share: float,
                most: float) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``epochs``, ``last_key``.

    ``rows`` has ``source``, ``size`` and ``key``. The mix takes the whole source ``epochs``
    times, and once more the documents with keys up to ``last_key`` (null: none of them). The
    document at the cut is taken if at least half of it lies within the budget, so a source
    misses its target by half a document at most. Rows with equal keys go together.
    """
    rows = rows.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    budgets = (source_targets(sources, weights, share, most)
               .withColumn("epochs", F.when(F.col("source_size") > 0,
                                            F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(0))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    offsets = (ranges.alias("r").join(budgets.alias("b"), F.expr("r.source <=> b.source"))
               .select("r.source", "r.range", "before", "rest"))
    in_range = Window.partitionBy("d.source", "d.range").orderBy("key")
    middle = F.col("before") + F.sum("size").over(in_range) - F.col("size") / 2
    cuts = (rows.alias("d")
            .join(offsets.alias("o"), F.expr("d.source <=> o.source AND d.range = o.range"))
            .select("d.source", "key", (middle <= F.col("rest")).alias("within"))
            .where("within").groupBy("source").agg(F.max("key").alias("last_key")))
    return (budgets.alias("b").join(cuts.alias("c"), F.expr("b.source <=> c.source"), "left")
            .select("b.source", "source_size", "target", "epochs", "last_key"))


def random_key(*columns: Column) -> Column:
    """A repeatable random 64-bit key from the given columns."""
    return F.xxhash64(*columns)


def mix_sources(docs: DataFrame, source: str, size: str, key: str,
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every document.

    ``size`` is a count of tokens or words, ``key`` a random key (see :func:`random_key`).
    ``copies`` says how often the mix holds the document: 0 leaves it out. A missing source is a
    source of its own, a missing size counts as 0, and an empty table gives an empty result.
    Columns of ``docs`` that bear the names of the added columns are replaced.
    """
    rows = docs.select(F.col(source).alias("source"), F.col(key).alias("key"),
                       F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))
    cuts = written(source_cuts(rows, weights, share, most), "mixing-cuts").select(
        F.col("source").alias("_cut_source"), F.col("source_size").alias("_cut_size"),
        F.col("target").alias("_cut_target"), F.col("epochs").alias("_cut_epochs"),
        F.col("last_key").alias("_cut_key"))
    once_more = F.coalesce(docs[key] <= F.col("_cut_key"), F.lit(False)).cast("int")
    return (docs.join(cuts, docs[source].eqNullSafe(F.col("_cut_source")))
            .withColumns({"source_size": F.col("_cut_size"), "target": F.col("_cut_target"),
                          "copies": (F.col("_cut_epochs") + once_more).cast("int")})
            .drop("_cut_source", "_cut_size", "_cut_target", "_cut_epochs", "_cut_key"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as the mix takes it, columns unchanged."""
    keyed = docs.withColumns({"_size": word_count(F.col("text")),
                              "_key": random_key(F.col("doc_id"), F.col("text"))})
    mixed = mix_sources(keyed, "source", "_size", "_key")
    return (mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
            .select(*[mixed[c] for c in docs.columns]))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                random_key(F.col("doc_id"), F.col("text")).alias("key")),
                    "mixing-sizes")
    return mix_sources(sizes, "source", "size", "key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")
