"""Addresses and the IPv4 networks that hold them: covering, assigning, and finding the busy ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.ipv4 import ip_number, network_text, prefix_length
from vigil.session import small_side, written


def _aligned_blocks(numbers: DataFrame) -> DataFrame:
    """Largest blocks of up to 2^16 consecutive numbers: ``first`` number and ``bits`` of size.

    ``numbers`` has distinct values in ``number``. They are put in order within groups of 2^16,
    so no task holds more than that at once. A run from a to b holds the block number n of size
    2^k when n * 2^k >= a and (n + 1) * 2^k <= b + 1. Of these blocks, only an odd one at the run's
    start or an even one at its end is not part of a larger one.
    """
    group = F.shiftright("number", 16)
    place = F.row_number().over(Window.partitionBy(group).orderBy("number"))
    runs = (numbers.select("number", group.alias("group"), (F.col("number") - place).alias("run"))
            .groupBy("group", "run").agg(F.min("number").alias("a"), F.max("number").alias("b")))
    ends = (runs.select("a", "b", F.explode(F.sequence(F.lit(0), F.lit(16))).alias("bits"))
            .select("bits", F.expr("shiftright(a + shiftleft(1L, bits) - 1, bits)").alias("low"),
                    F.expr("shiftright(b + 1, bits)").alias("high")).where("low < high"))
    blocks = F.array_compact(F.array(
        F.when((F.col("bits") == 16) | (F.col("low") % 2 == 1), F.col("low")),
        F.when((F.col("bits") < 16) & (F.col("high") % 2 == 1), F.col("high") - 1)))
    return ends.select("bits", F.explode(blocks).alias("block")).select(
        F.expr("shiftleft(block, bits)").alias("first"), "bits")


def covering_networks(df: DataFrame, number_col: str) -> DataFrame:
    """``network`` (``a.b.c.d/n``) and ``addresses`` of the fewest networks that cover ``df``.

    ``number_col`` holds addresses as 32-bit numbers; repeats and nulls do not matter.
    """
    numbers = df.select(F.col(number_col).cast("bigint").alias("number")).where("number IS NOT NULL")
    small = written(_aligned_blocks(numbers.distinct()), "address-blocks")
    full = small.where("bits = 16").select(F.shiftright("first", 16).alias("number"))
    large = _aligned_blocks(full).select(F.shiftleft("first", 16), F.col("bits") + 16)
    return small.where("bits < 16").union(large).select(
        network_text(F.col("first"), 32 - F.col("bits")).alias("network"),
        F.expr("shiftleft(1L, bits)").alias("addresses"))


def most_specific(numbers: DataFrame, number_col: str, networks: DataFrame,
                  network_col: str = "network") -> DataFrame:
    """The smallest of the ``networks`` that holds each address, as a struct column ``held``.

    Returns the distinct non-null values of ``number_col`` that lie in a network; ``held`` has all columns
    of ``networks``, with ``network_col`` in its normal form. Networks may overlap. Of equal ones the
    least row counts, and text that is no network is ignored.

    An address lies in a network of length n if the first n bits of both are equal. So each address
    asks for its prefix of every length in the list (33 at most), and finds its networks by equality.
    """
    length = prefix_length(F.col(network_col))
    prefix = F.expr("shiftright(number, 32 - length)")
    listed = (networks.withColumns({"length": length, "number": ip_number(F.substring_index(network_col, "/", 1))})
              .where("length IS NOT NULL").withColumn("prefix", prefix))
    normal = network_text(F.expr("shiftleft(prefix, 32 - length)"), F.col("length")).alias(network_col)
    known = small_side(listed.groupBy("length", "prefix").agg(F.min(F.struct(
        *[normal if c == network_col else F.col(c) for c in networks.columns])).alias("held")), "networks")
    lengths = [F.lit(row["length"]) for row in known.select("length").distinct().collect()]
    asked = (numbers.select(F.col(number_col).cast("bigint").alias("number")).where("number IS NOT NULL").distinct()
             .withColumn("length", F.explode(F.array(*lengths).cast("array<int>"))).withColumn("prefix", prefix))
    return (asked.join(known, ["length", "prefix"]).groupBy(F.col("number").alias(number_col))
            .agg(F.max_by("held", "length").alias("held")))


def heavy_networks(counts: DataFrame, parts: int = 500, shortest: int = 8) -> DataFrame:
    """Networks that hold at least one in ``parts`` of all events, beyond what smaller ones explain.

    ``counts`` has one row per address with its ``number`` and ``events``. Prefix lengths from 32 down to
    ``shortest`` are judged in turn; a network is reported if that share of events comes from addresses in
    no smaller reported network. Returns ``network``, ``connections`` (all its events) and ``own_connections``.

    Only networks with that share of events in total can qualify, ``parts`` of each length at most, so
    these few are judged by the driver. Networks of up to 16 bits are summed first, and only addresses
    in the busy ones of them are summed for every longer prefix.
    """
    spark = counts.sparkSession
    counts = written(counts.select(F.col("number").cast("bigint"), "events"), "address-counts")
    wide = counts.groupBy(F.shiftright("number", 16).alias("block")).agg(F.sum("events").alias("events"))
    wide = written(wide, "block-counts")
    everything = wide.agg(F.sum("events")).first()[0] or 0

    def busy(rows: DataFrame, bits: int, lengths: range) -> list:
        """Prefixes of the given lengths with enough events, from numbers of ``bits`` bits."""
        length = F.explode(F.array(*map(F.lit, lengths)))
        return (rows.toDF("value", "events").withColumn("length", length)
                .groupBy("length", F.expr(f"shiftright(value, {bits} - length)").alias("prefix"))
                .agg(F.sum("events").alias("events")).where(F.col("events") * parts >= everything).collect())

    upper = busy(wide, 16, range(shortest, 17))
    blocks = spark.createDataFrame([(row["prefix"],) for row in upper if row["length"] == 16], "block bigint")
    inside = counts.join(F.broadcast(blocks), F.shiftright("number", 16) == F.col("block"), "left_semi")
    explained, found = {}, []
    for row in sorted(upper + busy(inside, 32, range(17, 33)), key=lambda row: -row["length"]):
        length, prefix, events = row["length"], row["prefix"], row["events"]
        below = explained.get((length, prefix), 0)
        if (events - below) * parts >= everything:
            found.append((prefix << 32 - length, length, events, events - below))
            below = events
        parent = length - 1, prefix >> 1
        explained[parent] = explained.get(parent, 0) + below
    return spark.createDataFrame(found, "first bigint, length int, connections bigint, own_connections bigint").select(
        network_text(F.col("first"), F.col("length")).alias("network"), "connections", "own_connections")
