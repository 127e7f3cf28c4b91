"""Deal rows to weighted shards by rendezvous hashing.

Every shard draws a random waiting time for every record key, shorter on average for a heavier
shard, and the row goes to the shard that waits least. The draw depends on the key and the number
of the shard alone. So a further shard takes rows from all others and moves none between them, and
a shard that is taken away leaves the rows of the others where they are.

Rows are numbered within their shard without passing a shard through one task: a hash of the row
splits each shard into ranges, each range is sorted and numbered by itself, and starts at the number
of rows in the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import written


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that a text key belongs to; null for a missing key.

    ``weights`` holds the weight of each shard, numbered from 0. A shard that weighs nothing gets
    no rows. At least one shard must weigh something.
    """
    shards = F.array(*[F.struct(F.lit(number).alias("number"), F.lit(float(weight)).alias("weight"))
                       for number, weight in enumerate(weights) if weight > 0])

    def draw(shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.concat_ws("/", shard["number"].cast("string"), key)), 11)
        return F.struct((-F.ln((bits + F.lit(0.5)) / F.lit(2.0**53)) / shard["weight"]).alias("wait"),
                        shard["number"].alias("number"))

    return F.when(key.isNotNull(), F.array_min(F.transform(shards, draw))["number"])


def deal_rows(rows: DataFrame, key: str, weights: Sequence[float], ranges: int = 1024) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's number within its shard, gapless from 0.

    The order of slots is random but the same in every run. Rows with equal keys share a shard. A row
    without key goes where the hash of its other columns sends it, so such rows spread over all
    shards. Columns of ``rows`` named ``shard`` or ``slot`` are replaced, and an empty table gives an
    empty result. Only rows that are equal in every column must be numbered in one task.
    """
    hashed = F.xxhash64(*[name for name, kind in rows.dtypes if "map<" not in kind])
    text_key = F.coalesce(F.col(key).cast("string"), F.concat(F.lit("no key "), hashed.cast("string")))
    kept = [name for name in rows.columns if name not in ("shard", "slot")]
    placed = rows.select(F.struct(*kept).alias("row"), shard_of(text_key, weights).alias("shard"),
                         hashed.alias("place")).withColumn("range", F.pmod("place", F.lit(ranges)))
    up_to = Window.partitionBy("shard").orderBy("range")
    starts = (placed.groupBy("shard", "range").agg(F.count("*").alias("rows"))
              .select("shard", "range", (F.sum("rows").over(up_to) - F.col("rows")).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "range").orderBy("place"))
    return (placed.withColumn("number", within).join(starts, ["shard", "range"])
            .select("row.*", "shard", (F.col("start") + F.col("number") - 1).alias("slot")))


def write_shards(rows: DataFrame, key: str, weights: Sequence[float], folder: str) -> None:
    """Write ``rows`` as Parquet, one folder ``shard=N`` per shard, with the slot of every row."""
    deal_rows(rows, key, weights).write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every row of ``documents``, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = written(spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "sharding")
    grown = shard_of(F.col("doc_id").cast("string"), [1] * (shards + 1))
    return deal_rows(docs, "doc_id", [1] * shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))
