"""Structured Streaming jobs over the request log and the honeypot capture log.

Each job reads its table as a file stream, keeps its state in a checkpoint folder under
the session's shared checkpoint folder, and writes an output table beside it. A stopped
job started again with the same folders resumes from its checkpoint: finished batches
are not redone, and a batch cut short is redone into the same place, so rows are
neither lost nor counted twice.

* ``threat_labels`` appends labelled rows (stateless detectors, no flood rule).
* ``rate_per_minute`` writes the counts of each batch and adds them up on reading.
* ``port_counts`` keeps running counts in state and upserts them:
  every batch writes its changed keys into a fresh folder under its batch number (a batch
  redone after a stop writes the same values again beside the first attempt), and the
  table's current value for a key is the one from its latest batch.
* ``ddos_offenders`` keeps, per client, the event times of its last window and emits the client
  once when it first reaches the threshold. The times go once the event-time watermark has passed them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vigil.functions.dates import parse_event_time, trunc_seconds
from vigil.operators import bursts, labels
from vigil.sources.logs import map_null_tokens
from vigil.streaming.parts import part_writer, read_parts

DEFAULT_WATERMARK = "24 hours"
STREAM_LABEL_RULES = {k: v for k, v in labels.LABEL_RULES.items() if k != "DDOS"}


def read_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or a single file) as a stream.

    The schema is the stored one. A file stream watches a folder, so a table stored as a
    single file is read as its folder filtered to that file name.
    """
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    parent, name = path.rsplit("/", 1)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_available(writer, checkpoint: str, out: str | None = None) -> None:
    """Process everything available now, then stop."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(out) if out else writer.start()
    query.awaitTermination()


# ---------------------------------------------------------------------------------------
# stateless labels
# ---------------------------------------------------------------------------------------

def label_stream(requests: DataFrame) -> DataFrame:
    """Per-request labels of a (streaming) request log, without the flood rule."""
    from vigil.plans.web import request_flags

    loaded = map_null_tokens(requests).where(F.col("request_url").isNotNull())
    return (labels.with_labels(request_flags(loaded), STREAM_LABEL_RULES)
            .select("ident", "threats_detected_label", "threats_detected"))


def run_threat_labels(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Append labelled requests to a Parquet table; returns the table."""
    stream = label_stream(read_stream(spark, source))
    run_available(stream.writeStream.format("parquet").outputMode("append"), checkpoint, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------------------
# running counts with upserts
# ---------------------------------------------------------------------------------------

def _upsert_batches(out: str):
    """Write each micro-batch attempt into a fresh folder under its batch number.

    A batch redone after a stop recomputes the same values from the same state, so
    attempts of one batch agree and nothing written earlier needs to be removed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(
            f"{out}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    return write


def read_upserts(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Current value per key of an upsert table: a row from the key's latest batch."""
    df = spark.read.parquet(out)
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"), F.asc("attempt"))
    return (df.withColumn("_r", F.row_number().over(latest)).where("_r = 1")
              .drop("_r", "batch_id", "attempt"))


def run_port_counts(spark: SparkSession, source: str, out: str, checkpoint: str, *,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Running connections per destination port, upserted per batch."""
    lines = (map_null_tokens(read_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
             .where(F.col("destination_port").isNotNull()))
    counts = lines.groupBy("destination_port").agg(F.count(F.lit(1)).alias("connections"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(_upsert_batches(out)), checkpoint)
    return read_upserts(spark, out, ["destination_port"])


def timed_requests(requests: DataFrame) -> DataFrame:
    """Loaded requests with a URL, a client and a parseable event time."""
    loaded = map_null_tokens(requests).where(F.col("request_url").isNotNull())
    return (loaded.withColumn("event_time", parse_event_time(F.col("timestamp")))
                  .where(F.col("actual_ip").isNotNull() & F.col("event_time").isNotNull()))


def run_rate_per_minute(spark: SparkSession, source: str, table: str, checkpoint: str, *,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests per client and event-time minute.

    Each batch writes the counts of its own rows, which are added up on reading. So every row counts in its
    minute however late it comes, and no counts are held in memory.
    """
    def per_minute(rows: DataFrame, count) -> DataFrame:
        return rows.groupBy("actual_ip", "minute").agg(count.alias("requests"))

    rows = (timed_requests(read_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
            .select("actual_ip", trunc_seconds(F.col("event_time"), 60).alias("minute")))
    write = part_writer(table, lambda batch, batch_id: per_minute(batch, F.count(F.lit(1))))
    run_available(rows.writeStream.foreachBatch(write), checkpoint)
    return per_minute(read_parts(spark, table), F.sum("requests"))


# ---------------------------------------------------------------------------------------
# flood offenders with per-client state
# ---------------------------------------------------------------------------------------

OFFENDER_SCHEMA = "actual_ip string"
OFFENDER_STATE = "emitted boolean, times binary"


def _offender_fn(window_seconds: int, threshold: int):
    w_us = int(window_seconds * 1_000_000)

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        emitted, times = False, np.empty(0, dtype=np.int64)
        if state.exists:
            emitted, raw = state.get
            times = np.frombuffer(raw, dtype=np.int64) if raw else times
        if emitted:
            for _ in batches:
                pass
            return
        new = [b["t"].to_numpy(dtype=np.int64) for b in batches]
        times = np.sort(np.concatenate([times, *new]))
        hit = len(times) >= threshold and bool(
            np.any(times[threshold - 1:] - times[:len(times) - threshold + 1] < w_us))
        if hit:
            state.update((True, b""))
            yield pd.DataFrame({"actual_ip": [key[0]]})
            return
        # rows older than the watermark can no longer arrive, so only the last window of
        # times before it can still combine with new rows
        watermark_us = state.getCurrentWatermarkMs() * 1000
        keep = times[times > watermark_us - w_us]
        if len(keep):
            state.update((False, keep.tobytes()))
            state.setTimeoutTimestamp(int(keep[-1] + w_us) // 1000 + 1)
        else:
            state.remove()

    return fn


def offender_stream(requests: DataFrame, *, window_seconds: int = bursts.DEFAULT_WINDOW_SECONDS,
                    threshold: int = bursts.DEFAULT_THRESHOLD,
                    watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Clients that reach ``threshold`` requests within ``window_seconds``, each once."""
    rows = (timed_requests(requests).withWatermark("event_time", watermark)
            .select("actual_ip", "event_time", F.unix_micros("event_time").alias("t")))
    return rows.groupBy("actual_ip").applyInPandasWithState(
        _offender_fn(window_seconds, threshold), OFFENDER_SCHEMA, OFFENDER_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)


def run_ddos_offenders(spark: SparkSession, source: str, out: str, checkpoint: str, *,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each flooding client once to a Parquet table; returns the table."""
    stream = offender_stream(read_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    run_available(stream.writeStream.format("parquet").outputMode("append"), checkpoint, out)
    return spark.read.parquet(out)
