"""Streaming jobs that follow attacks: incidents per client, and web requests after honeypot contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.ipv4 import ip_number
from vigil.operators import bursts, labels
from vigil.plans.honeypot import epoch_micros
from vigil.sources.logs import map_null_tokens
from vigil.streaming.parts import part_writer, read_parts
from vigil.streaming.requests import STREAM_LABEL_RULES, read_stream, run_available, timed_requests

GAP_SECONDS = 1800
FOLLOW_SECONDS = 600


# ---------------------------------------------------------------------------------------
# incidents
# ---------------------------------------------------------------------------------------

def attack_stream(requests: DataFrame) -> DataFrame:
    """``actual_ip``, ``start`` (microseconds) and ``label`` of labelled requests, without the flood rule."""
    from vigil.plans.web import request_flags

    flagged = labels.with_labels(request_flags(timed_requests(requests)), STREAM_LABEL_RULES)
    return labels.keep_labelled(flagged.select(
        "actual_ip", F.unix_micros("event_time").alias("start"), F.col("threats_detected_label").alias("label"),
        "threats_detected")).drop("threats_detected")


def merge_incidents(parts: DataFrame) -> DataFrame:
    """Join stretches of a client that lie less than the gap apart; same columns in and out."""
    values = {"requests": F.sum("requests"), "labels": F.array_sort(F.array_distinct(F.flatten(F.collect_list("labels"))))}
    return bursts.merged_stretches(parts, "actual_ip", values, values).select(*parts.columns)


def run_attack_incidents(spark: SparkSession, source: str, table: str, checkpoint: str, *,
                         gap_seconds: int = GAP_SECONDS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Attack incidents per client from the streamed request log; see :func:`attack_incidents`.

    A batch writes the stretches that its own attacks form. They meet those of other batches on reading, so late
    attacks extend or join incidents, and no open incident is held in memory. :func:`vigil.streaming.parts.compact`
    with :func:`merge_incidents` combines the stretches written so far.
    """
    def stretches(batch: DataFrame, batch_id: int) -> DataFrame:
        return merge_incidents(batch.select(
            "actual_ip", "start", (F.col("start") + gap_seconds * 1_000_000 - 1).alias("reach"),
            F.lit(1).cast("long").alias("requests"), F.split("label", r" \| ").alias("labels")))

    attacks = attack_stream(read_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    run_available(attacks.writeStream.foreachBatch(part_writer(table, stretches)), checkpoint)
    return attack_incidents(spark, table, gap_seconds)


def attack_incidents(spark: SparkSession, table: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The incidents as they stand: ``actual_ip, incident_start, incident_end, requests, labels``."""
    last = F.col("reach") - gap_seconds * 1_000_000 + 1
    return merge_incidents(read_parts(spark, table)).select(
        "actual_ip", F.timestamp_micros("start").alias("incident_start"), F.timestamp_micros(last).alias("incident_end"),
        "requests", "labels")


# ---------------------------------------------------------------------------------------
# web requests after honeypot contacts
# ---------------------------------------------------------------------------------------

CONTACT = ["log_file", "line_no", "source_ip"]


def contact_and_request_stream(connections: DataFrame, requests: DataFrame) -> DataFrame:
    """Events of both logs: /16 ``block``, ``time`` in microseconds, and ``contact`` (null for a request)."""
    loaded = map_null_tokens(connections)
    contacts = loaded.select(F.shiftright(ip_number(F.trim("source_ip")), 16).alias("block"),
                             epoch_micros(F.col("ts")).alias("time"), F.struct(*CONTACT).alias("contact"))
    asked = timed_requests(requests).select(
        F.shiftright(ip_number(F.trim("actual_ip")), 16).alias("block"), F.unix_micros("event_time").alias("time"),
        F.lit(None).cast(contacts.schema["contact"].dataType).alias("contact"))
    return contacts.union(asked).where("block IS NOT NULL AND time IS NOT NULL")


def new_followups(events: DataFrame, follow_seconds: int) -> DataFrame:
    """Per contact, the requests up to ``follow_seconds`` after it, of which one side or both are ``new``.

    ``events`` has ``block, time, contact, events`` (their number) and ``new``. Each contact counts the requests in
    the time frame after it, so no pairs are made. Time is cut into pieces of that length; a request also
    stands in the piece before its own, so that every contact finds all its requests there.
    """
    width = follow_seconds * 1_000_000
    piece, request = F.floor(F.col("time") / F.lit(width)), F.col("contact").isNull()
    pieces = F.when(request, F.array(piece - 1, piece)).otherwise(F.array(piece))
    after = Window.partitionBy("block", "piece").orderBy("time").rangeBetween(0, width)
    found = {"any": request, "fresh": request & F.col("new")}
    counted = events.withColumn("piece", F.explode(pieces)).withColumns({
        name: F.struct(F.sum(F.when(which, F.col("events"))).over(after).alias("requests"),
                       F.min(F.when(which, F.col("time"))).over(after).alias("first_request"))
        for name, which in found.items()})
    return (counted.where(~request)
            .select("contact.*", "time", F.when(F.col("new"), F.col("any")).otherwise(F.col("fresh")).alias("found"))
            .select(*CONTACT, "time", "found.*").where("requests > 0"))


def run_followups(spark: SparkSession, connections: str, requests: str, table: str, checkpoint: str, *,
                  follow_seconds: int = FOLLOW_SECONDS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Honeypot contacts whose /16 network sends web requests soon after; see :func:`followups`.

    Both logs are one stream. A batch stores its events, summed by block and moment. It then compares new
    contacts with all requests stored so far, and earlier contacts with its new requests; so each
    contact and request meet in the later batch of the two, whichever log is late. Only the days around those
    of the new events are read again.
    """
    def store(batch: DataFrame, batch_id: int) -> DataFrame:
        day = F.floor(F.col("time") / F.lit(86_400_000_000)).alias("day")
        return batch.groupBy(day, "block", "time", "contact").agg(F.count(F.lit(1)).alias("events"))

    def compare(batch: DataFrame, batch_id: int) -> DataFrame:
        stored = spark.read.parquet(f"{table}/events/batches").where(F.col("batch_id") <= batch_id)
        days = stored.where(F.col("batch_id") == batch_id).select("day").distinct().collect()
        around = sorted({row["day"] + step for row in days for step in (-1, 0, 1)})
        near = stored.where(F.col("day").isin(around)).drop("attempt", "day").distinct()
        return new_followups(near.withColumn("new", F.col("batch_id") == batch_id), follow_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        part_writer(f"{table}/events", store)(batch, batch_id)
        part_writer(f"{table}/followups", compare)(batch, batch_id)

    events = contact_and_request_stream(read_stream(spark, connections, max_files_per_trigger=max_files_per_trigger),
                                        read_stream(spark, requests, max_files_per_trigger=max_files_per_trigger))
    run_available(events.writeStream.foreachBatch(write), checkpoint)
    return followups(spark, table)


def followups(spark: SparkSession, table: str) -> DataFrame:
    """``log_file, line_no, source_ip, contact_time, requests, first_request`` of each contact with requests."""
    return read_parts(spark, f"{table}/followups").groupBy(*CONTACT, "time").agg(
        F.sum("requests").alias("requests"), F.min("first_request").alias("first")).select(
        *CONTACT, F.timestamp_micros("time").alias("contact_time"), "requests",
        F.timestamp_micros("first").alias("first_request"))
