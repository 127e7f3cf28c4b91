"""Jobs that bring the request, honeypot and access logs of a data folder together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.dates import parse_access_time, parse_event_time
from vigil.functions.ipv4 import ip_number
from vigil.operators import bursts, labels
from vigil.operators.addresses import with_ip_profile
from vigil.operators.asof import latest_before
from vigil.operators.networks import covering_networks, most_specific
from vigil.plans import addresses, honeypot, web
from vigil.session import written


def attacker_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest networks that hold exactly the honeypot's sources and the flooding clients.

    Invalid and RFC 1918 addresses are left out.
    """
    found = (honeypot.connection_log_trim(spark, data_dir).select("source_ip")
             .union(web.ddos_offender_ips(spark, data_dir).select("actual_ip")))
    outside = (with_ip_profile(found.select(F.trim("source_ip").alias("ip")))
               .where("valid = 'Y' AND is_rfc1918 = 'N'"))
    return covering_networks(outside.select("ip_number"), "ip_number")


def activity(connections: DataFrame, requests: DataFrame, access: DataFrame) -> DataFrame:
    """Events of three logs as ``ip``, ``start`` (microseconds), ``kind`` and ``threats``.

    ``connections`` is a trimmed capture log, ``requests`` the labelled request log and
    ``access`` the parsed access log. Events without address or time are left out.
    """
    none = F.lit(None).cast("string")
    return (connections.select(F.col("source_ip").alias("ip"), honeypot.epoch_micros(F.col("ts")).alias("start"),
                               F.lit("connection").alias("kind"), none.alias("threats"))
            .union(requests.select("actual_ip", F.unix_micros(parse_event_time(F.col("timestamp"))),
                                   F.lit("request"), "threats_detected_label"))
            .union(access.select("ip", F.unix_micros(parse_access_time(F.col("date"))), F.lit("access"), none))
            .where("ip IS NOT NULL AND start IS NOT NULL"))


def incidents(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Stretches of activity of an address that hold a connection or a labelled request.

    An event ``gap_seconds`` or more after the one before it, in whatever log, begins a new stretch.
    """
    counts = {"connections": F.count_if(F.col("kind") == "connection"),
              "requests": F.count_if(F.col("kind") == "request"),
              "threat_requests": F.count("threats"),
              "access_lines": F.count_if(F.col("kind") == "access")}
    stretches = bursts.merged_stretches(
        events.withColumn("reach", F.col("start") + F.lit(gap_seconds * 1_000_000 - 1)), "ip",
        {"last": F.max("start"), **counts, "labels": F.collect_set("threats")},
        {"last": F.max("last"), **{name: F.sum(name) for name in counts},
         "labels": F.array_distinct(F.flatten(F.collect_list("labels")))})
    single = F.flatten(F.transform("labels", lambda joined: F.split(joined, r" \| ")))
    return stretches.where("connections > 0 OR threat_requests > 0").select(
        "ip", F.timestamp_micros("start").alias("incident_start"),
        F.timestamp_micros("last").alias("incident_end"), *counts,
        F.array_sort(F.array_distinct(single)).alias("labels")).select(
        "ip", "incident_start", "incident_end", "connections", "requests", "threat_requests",
        "access_lines", "labels")


def cross_log_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's attacks with all that it did around them, over the three logs."""
    return incidents(activity(honeypot.connection_log_trim(spark, data_dir),
                              web.labelled_requests(spark, data_dir),
                              addresses.access_log_ingest(spark, data_dir)))


def network_abuse(spark: SparkSession, data_dir: str, networks: DataFrame) -> DataFrame:
    """Attacks of both logs by the caller's networks: ``network, owner, addresses, connections, threat_requests``.

    ``networks`` has ``network`` (``a.b.c.d/n``) and ``owner``. An attacker is a source of the honeypot or a
    client with labelled requests, and counts for the smallest network that holds its address. Attackers
    outside all networks share a row without network. Attacks are summed by address before networks are
    looked up, so a busy attacker is one row.
    """
    threats = labels.keep_labelled(web.labelled_requests(spark, data_dir)).select("actual_ip")
    attackers = (honeypot.connection_log_trim(spark, data_dir).select("source_ip", F.lit(1).alias("connection"))
                 .union(threats.select("actual_ip", F.lit(0)))
                 .groupBy(ip_number(F.trim("source_ip")).alias("number")).agg(
                     F.sum("connection").alias("connections"), F.sum(1 - F.col("connection")).alias("threat_requests"))
                 .where("number IS NOT NULL"))
    attackers = written(attackers, "attackers")
    return (attackers.join(most_specific(attackers, "number", networks), "number", "left")
            .groupBy("held.network", "held.owner").agg(
                F.count(F.lit(1)).alias("addresses"), F.sum("connections").alias("connections"),
                F.sum("threat_requests").alias("threat_requests")))


def honeypot_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each labelled request, the latest honeypot contact from its client's /16 network before it."""
    contacts = (honeypot.connection_log_trim(spark, data_dir)
                .select(F.shiftright(ip_number(F.trim("source_ip")), 16).alias("block"),
                        F.timestamp_micros(honeypot.epoch_micros(F.col("ts"))).alias("event_time")))
    attacks = labels.keep_labelled(web.labelled_requests(spark, data_dir)).select(
        "ident", "actual_ip", parse_event_time(F.col("timestamp")).alias("event_time"),
        F.shiftright(ip_number(F.trim("actual_ip")), 16).alias("block")).where(
        "block IS NOT NULL AND event_time IS NOT NULL")
    found = latest_before(attacks, contacts, "block", "event_time", "contact")
    wait = F.unix_micros("event_time") - F.unix_micros("contact.event_time")
    return found.select("ident", "actual_ip", "event_time", F.col("contact.event_time").alias("last_contact"),
                        F.floor(wait / 1_000_000).alias("warning_seconds"))
