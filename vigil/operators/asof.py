"""For each row, the latest earlier row of another table with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, key_col: str, time_col: str, out_col: str,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Add ``out_col``: the last of ``events`` at or before each row's time, with the row's key.

    Both tables have ``key_col`` and the timestamp ``time_col``. ``out_col`` is a struct of all other columns
    of ``events`` behind ``time_col``; of events at one instant the greatest struct counts. It is null
    where no event comes before, or where the row's key or time is missing. Every row stays once.

    No pairs are made: rows and events are put in one order and the greatest event so far is carried
    along. That happens within (key, time bucket), so a busy key spreads over tasks; what earlier
    buckets leave behind is one event each, and is added at the end.
    """
    event = F.struct(time_col, *[c for c in events.columns if c not in (key_col, time_col)])
    micros = F.unix_micros(time_col)
    row = F.struct(*[c for c in rows.columns if c != out_col])
    both = (events.where(F.col(key_col).isNotNull() & F.col(time_col).isNotNull())
            .select(F.col(key_col).alias("key"), micros.alias("time"), event.alias("event"))
            .unionByName(rows.select(F.col(key_col).alias("key"), micros.alias("time"), row.alias("row")),
                         allowMissingColumns=True)
            .withColumn("bucket", F.floor(F.col("time") / F.lit(bucket_seconds * 1_000_000))))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    left = (both.groupBy("key", "bucket").agg(F.max("event").alias("last"))
            .select("key", "bucket", F.max("last").over(earlier).alias("before")))
    so_far = Window.partitionBy("key", "bucket").orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("within", F.max("event").over(so_far)).where("row IS NOT NULL")
    return (placed.join(left.where("before IS NOT NULL"), ["key", "bucket"], "left")
            .select("row.*", F.coalesce("within", "before").alias(out_col)))
