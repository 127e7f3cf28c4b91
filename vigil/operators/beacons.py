"""Find sources that return at a regular interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import small_side, written


def regular_intervals(events: DataFrame, key_col: str, seconds_col: str, *, least_events: int = 20,
                      shortest: float = 60, longest: float = 86_400, share: float = 0.9,
                      slack: float = 0.1) -> DataFrame:
    """Keys whose events come at a regular interval: ``connections`` and ``interval_seconds``.

    ``seconds_col`` holds times in seconds; rows without key or time are left out. Missed beats make a gap
    two or more intervals long, so a key is regular if at least ``share`` of the gaps between its events lie
    within ``slack`` intervals of a whole number of them. Candidates for the interval are low and middle
    quantiles of the key's own gaps, and the result is the mean over all beats, missed ones included. Events
    at the same moment are one beat, but all count as connections.

    Gaps are taken within (key, day), each day knowing the last event before it, so a busy key spreads
    over tasks. Only keys with a possible interval are looked at twice.
    """
    beats = (events.select(F.col(key_col).alias("key"), F.col(seconds_col).cast("double").alias("time"))
             .where("key IS NOT NULL AND time IS NOT NULL").groupBy("key", "time").agg(F.count(F.lit(1)).alias("events"))
             .withColumn("day", F.floor(F.col("time") / 86_400)))
    last = beats.groupBy("key", "day").agg(F.max("time").alias("last"))
    before = last.select("key", "day", F.lag("last").over(Window.partitionBy("key").orderBy("day")).alias("before"))
    previous = F.coalesce(F.lag("time").over(Window.partitionBy("key", "day").orderBy("time")), "before")
    gaps = written(beats.join(before, ["key", "day"]).select(
        "key", "events", (F.col("time") - previous).alias("gap")), "event-gaps")

    guesses = F.percentile_approx("gap", F.array(F.lit(0.1), F.lit(0.25), F.lit(0.5)), F.lit(1000))
    likely = (gaps.groupBy("key").agg(F.sum("events").alias("connections"), guesses.alias("guesses"))
              .where(F.col("connections") >= least_events)
              .select("key", "connections", F.explode(F.array_distinct("guesses")).alias("guess"))
              .where(F.col("guess").between(shortest * (1 - slack), longest * (1 + slack))))
    count = F.round(F.col("gap") / F.col("guess"))
    fits = (count >= 1) & (F.abs(F.col("gap") - count * F.col("guess")) <= slack * F.col("guess"))
    tested = (gaps.where("gap IS NOT NULL").join(small_side(likely, "likely-intervals"), "key")
              .groupBy("key", "connections", "guess")
              .agg(F.avg(fits.cast("int")).alias("fitting"),
                   (F.sum(F.when(fits, F.col("gap"))) / F.sum(F.when(fits, count))).alias("interval")))
    best = F.max_by("interval", F.struct("fitting", "interval"))
    possible = F.col("interval").between(0.99 * shortest, 1.01 * longest)  # late beats blur the mean
    return (tested.where((F.col("fitting") >= share) & possible)
            .groupBy(F.col("key").alias(key_col), "connections").agg(best.alias("interval_seconds")))
