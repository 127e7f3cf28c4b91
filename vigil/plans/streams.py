"""Streaming jobs over the tables of a data folder, each run into fresh folders.

Every function reads its table as a stream, processes all rows available now, stops,
and returns the job's output table. The folders live under the session's shared
checkpoint folder; :mod:`vigil.streaming` has the resumable jobs themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.session import work_dir
from vigil.streaming import attacks
from vigil.streaming import requests as streams


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    root = work_dir(spark, job)
    return f"{root}/table", f"{root}/checkpoint"


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_threat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of streamed requests from the per-request detectors (no flood rule)."""
    out, ck = _paths(spark, "stream_threat_labels")
    return streams.run_threat_labels(spark, _table(data_dir, "web_requests"), out, ck)


def stream_ddos_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flooding clients detected from the streamed request log, each emitted once."""
    out, ck = _paths(spark, "stream_ddos_offenders")
    return streams.run_ddos_offenders(spark, _table(data_dir, "web_requests"), out, ck)


def stream_honeypot_port_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running connection counts per destination port of the streamed capture log."""
    out, ck = _paths(spark, "stream_honeypot_port_counts")
    return streams.run_port_counts(spark, _table(data_dir, "honeypot_log"), out, ck)


def stream_request_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client and event-time minute of the streamed request log."""
    out, ck = _paths(spark, "stream_request_rate_per_minute")
    return streams.run_rate_per_minute(spark, _table(data_dir, "web_requests"), out, ck)


def stream_attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of labelled requests per client without a pause of 30 minutes, from the streamed log."""
    out, ck = _paths(spark, "stream_attack_incidents")
    return attacks.run_attack_incidents(spark, _table(data_dir, "web_requests"), out, ck)


def stream_honeypot_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Honeypot contacts whose /16 network sends web requests within ten minutes, from both streamed logs."""
    out, ck = _paths(spark, "stream_honeypot_followups")
    return attacks.run_followups(spark, _table(data_dir, "honeypot_log"), _table(data_dir, "web_requests"), out, ck)
