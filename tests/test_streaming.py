"""Streaming jobs equal their batch definitions and resume without double counting."""

from __future__ import annotations

import os
import tempfile

from vigil.plans import honeypot, web
from vigil.streaming import requests as streams


def test_stream_labels_equal_batch_without_flood_rule(spark, sf_small):
    out = tempfile.mkdtemp(prefix="vigil-stream-")
    got = streams.run_threat_labels(spark, os.path.join(sf_small, "web_requests.parquet"),
                                    f"{out}/t", f"{out}/c").collect()
    batch = web.request_threat_labels(spark, sf_small).collect()

    def strip_flood(label):
        parts = [p for p in (label or "").split(" | ") if p and p != "DDOS"]
        return " | ".join(parts) or None

    exp = sorted(((r.ident, strip_flood(r.threats_detected_label)) for r in batch), key=str)
    assert sorted(((r.ident, r.threats_detected_label) for r in got), key=str) == exp


def test_stream_offenders_and_counts_resume(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="vigil-stream-")
    src = os.path.join(odd_dir, "web_requests.parquet")
    first = {r.actual_ip for r in streams.run_ddos_offenders(spark, src, f"{out}/o", f"{out}/oc").collect()}
    again = [r.actual_ip for r in streams.run_ddos_offenders(spark, src, f"{out}/o", f"{out}/oc").collect()]
    assert first == {r.actual_ip for r in web.ddos_offender_ips(spark, odd_dir).collect()}
    assert sorted(again) == sorted(first), "a restart must not emit offenders again"
    hp = os.path.join(odd_dir, "honeypot_log.parquet")
    counts = {r.destination_port: r.connections
              for r in streams.run_port_counts(spark, hp, f"{out}/p", f"{out}/pc").collect()}
    counts2 = {r.destination_port: r.connections
               for r in streams.run_port_counts(spark, hp, f"{out}/p", f"{out}/pc").collect()}
    loaded = honeypot.connection_log_load(spark, odd_dir)
    exp = {r.destination_port: r["count"] for r in
           loaded.where("destination_port is not null").groupBy("destination_port").count().collect()}
    assert counts == exp == counts2


def test_stream_rate_per_minute(spark, sf_small):
    out = tempfile.mkdtemp(prefix="vigil-stream-")
    src = os.path.join(sf_small, "web_requests.parquet")
    got = {(r.actual_ip, r.minute): r.requests
           for r in streams.run_rate_per_minute(spark, src, f"{out}/m", f"{out}/mc").collect()}
    rates = web.request_rate_window(spark, sf_small)
    exp = {(r.actual_ip, r.minute): r["count"] for r in
           rates.selectExpr("actual_ip", "date_trunc('minute', event_time) as minute")
           .groupBy("actual_ip", "minute").count().collect()}
    assert got == exp


def test_state_carries_across_micro_batches(spark, sf_mid):
    # the scale tables are stored in arrival order (the dirty copy is not), so rows never
    # lag the watermark and the stream must find exactly the batch result
    import pyarrow.parquet as pq

    out = tempfile.mkdtemp(prefix="vigil-stream-")
    for name in ("web_requests", "honeypot_log"):
        tbl = pq.read_table(os.path.join(sf_mid, f"{name}.parquet"))
        os.makedirs(f"{out}/{name}")
        step = (tbl.num_rows + 4) // 5
        for i in range(5):
            pq.write_table(tbl.slice(i * step, step), f"{out}/{name}/part-{i}.parquet")
    got = {r.actual_ip for r in streams.run_ddos_offenders(
        spark, f"{out}/web_requests", f"{out}/o", f"{out}/oc", max_files_per_trigger=1).collect()}
    assert got and got == {r.actual_ip for r in web.ddos_offender_ips(spark, sf_mid).collect()}
    counts = {r.destination_port: r.connections for r in streams.run_port_counts(
        spark, f"{out}/honeypot_log", f"{out}/p", f"{out}/pc", max_files_per_trigger=1).collect()}
    loaded = honeypot.connection_log_load(spark, sf_mid)
    assert counts == {r.destination_port: r["count"] for r in
                      loaded.where("destination_port is not null").groupBy("destination_port").count().collect()}
    minutes = {(r.actual_ip, r.minute): r.requests for r in streams.run_rate_per_minute(
        spark, f"{out}/web_requests", f"{out}/m", f"{out}/mc", max_files_per_trigger=1).collect()}
    rates = web.request_rate_window(spark, sf_mid)
    exp = {(r.actual_ip, r.minute): r["count"] for r in
           rates.selectExpr("actual_ip", "date_trunc('minute', event_time) as minute")
           .groupBy("actual_ip", "minute").count().collect()}
    assert minutes == exp and any(minute.year == 1970 for _, minute in exp)
