"""Tables that a stream adds to batch by batch, exact however late rows arrive.

Each micro-batch writes a summary of its own rows alone, the parts, and readers combine the parts of all
batches. Nothing is held in memory between batches, so there is no state to outgrow it and no row too late
to count. A batch that is redone after a stop writes its parts again beside the first attempt; both hold the
same rows, of which readers take one each.

Parts add up over time. :func:`compact` combines those so far into one snapshot; readers then read that and the
later batches only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def part_writer(table: str, summarize: Callable[[DataFrame, int], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A function for ``foreachBatch``. ``summarize`` must give no two equal rows, and the same ones when redone."""
    def write(batch: DataFrame, batch_id: int) -> None:
        summarize(batch, batch_id).write.parquet(f"{table}/batches/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    return write


def read_parts(spark: SparkSession, table: str) -> DataFrame:
    """Parts of all batches, each once: the newest snapshot and the batches after it.

    A table that no batch has been written to yet is an error, as for any missing file.
    """
    parts = spark.read.parquet(f"{table}/batches")
    columns = [c for c in parts.columns if c not in ("batch_id", "attempt")]
    try:
        snapshots = spark.read.parquet(f"{table}/snapshots")
    except AnalysisException:
        return parts.drop("attempt").distinct().select(*columns)
    last = snapshots.agg(F.max("last_batch")).first()[0]
    later = parts.where(F.col("batch_id") > last).drop("attempt").distinct().select(*columns)
    return snapshots.where(F.col("last_batch") == last).select(*columns).union(later)


def compact(spark: SparkSession, table: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Write a snapshot of all parts so far; ``combine`` merges parts and keeps their columns.

    Call it between runs of the stream. Folders that the snapshot stands for can then be removed by whoever
    keeps the storage.
    """
    last = spark.read.parquet(f"{table}/batches").agg(F.max("batch_id")).first()[0]
    combine(read_parts(spark, table)).write.parquet(f"{table}/snapshots/last_batch={last}")
