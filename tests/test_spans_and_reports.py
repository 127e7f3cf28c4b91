"""Sessions, flood spans, hourly counts and written reports against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from vigil.operators import bias, bursts
from vigil.plans import addresses, honeypot, web
from vigil.session import work_dir
from vigil.sources.sinks import write_report_csv


def micros(moment: datetime) -> int:
    """Microseconds since the epoch of a UTC time without zone."""
    return (moment - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def test_sessions(spark, sf_small):
    rows = defaultdict(list)
    for r in honeypot.connection_log_trim(spark, sf_small).collect():
        if r.source_ip is not None and re.fullmatch(r"[0-9]+(\.[0-9]{1,6})?", r.ts or ""):
            whole, _, part = r.ts.partition(".")
            rows[r.source_ip].append((int(whole) * 10**6 + int(part.ljust(6, "0")), r.destination_port or ""))
    expected = set()
    for ip, found in rows.items():
        found.sort()
        cuts = [0, *(i for i in range(1, len(found)) if found[i][0] - found[i - 1][0] >= 1800 * 10**6), len(found)]
        for a, b in zip(cuts, cuts[1:]):
            expected.add((ip, found[a][0], found[b - 1][0], b - a, len({p for _, p in found[a:b]} - {""})))
    got = honeypot.honeypot_source_sessions(spark, sf_small).withColumns(
        {c: F.unix_micros(c) for c in ("session_start", "session_end")}).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_flood_spans(spark):
    """Made-up clients: a burst at once, one that ends and resumes at one moment, one across an hour."""
    base = 3600 * 500_000
    seconds = {"once": [0] * 50, "resumes": [0] * 50 + [60] * 50, "stops": [0] * 50 + [61] * 50,
               "hour": [3570 + i for i in range(0, 90)], "calm": list(range(0, 5000, 2))}
    rows = [(ip, base + s) for ip, times in seconds.items() for s in times]
    timed = spark.createDataFrame(rows, "ip string, s bigint").select("ip", F.timestamp_seconds("s").alias("t"))
    expected = set()
    for ip, times in seconds.items():
        rate = {s: sum(s - 60 < x <= s for x in times) for s in range(min(times), max(times) + 62)}
        start = None
        for s, n in sorted(rate.items()):
            if n >= 50 and start is None:
                start, peak = s, 0
            if n >= 50:
                peak = max(peak, n)
            elif start is not None:
                expected.add((ip, start, s, peak))
                start = None
    got = {(r.ip, r.a - base, r.b - base, r.peak_per_window) for r in bursts.flood_spans(timed, "ip", "t").select(
        "ip", F.unix_seconds("span_start").alias("a"), F.unix_seconds("span_end").alias("b"), "peak_per_window").collect()}
    assert got == expected


def test_spans_agree_with_offenders(spark, sf_mid):
    peaks = defaultdict(int)
    for r in web.ddos_offender_spans(spark, sf_mid).collect():
        peaks[r.actual_ip] = max(peaks[r.actual_ip], r.peak_per_window)
    assert peaks and peaks == {r.actual_ip: r.peak_per_window for r in web.ddos_offender_ips(spark, sf_mid).collect()}


def test_status_per_hour(spark, sf_small):
    expected = Counter()
    for r in addresses.access_log_ingest(spark, sf_small).collect():
        try:
            moment = datetime.strptime(r.date, "%d/%b/%Y:%H:%M:%S %z").astimezone(timezone.utc).replace(tzinfo=None)
        except ValueError:
            continue
        expected[micros(moment.replace(minute=0, second=0)), f"{r.status[0]}xx"] += 1
    got = addresses.access_log_status_hourly(spark, sf_small).select(F.unix_micros("hour"), "status_class", "lines")
    assert {(hour, status): n for hour, status, n in got.collect()} == expected


def test_first_seen_counts_as_labels_do(spark, sf_small):
    got = web.request_threat_first_seen(spark, sf_small).collect()
    counts = {(r.actual_ip, r.label): r.requests for r in web.threat_label_counts_by_ip(spark, sf_small).collect()}
    assert {(r.actual_ip, r.label): r.requests for r in got} == counts
    assert all(r.first_seen is None or r.first_seen <= r.last_seen for r in got)


def test_report_keeps_white_space_empty_text_and_nulls(spark):
    rows = [(" 10.0.0.1 ", "a"), ("", "b"), (None, "c"), ('say "x", y', "d")]
    path = work_dir(spark, "report-test")
    write_report_csv(spark.createDataFrame(rows, "ip string, k string"), path)
    back = spark.read.option("header", True).option("nullValue", "no value").option("escape", '"').csv(path)
    assert {(r.ip, r.k) for r in back.collect()} == set(rows)


@pytest.mark.parametrize("value", [-0.997, 0.25, 0.0])
def test_equal_values_fill_the_eleventh_bin(spark, value):
    found = bias.histogram(spark.createDataFrame([(value,)] * 3, "x double"), "x").where("documents > 0").collect()
    assert [(r.bin, r.documents) for r in found] == [(11, 3)]


def test_wide_log_is_not_shuffled_to_attach_offenders(spark):
    log = spark.range(1000).select(F.concat(F.lit("ip"), F.col("id") % 7).alias("ip"), F.lit("wide").alias("raw"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        flagged = bursts.flag_offenders(log, spark.createDataFrame([("ip3",)], "ip string"), "ip")
        plan = flagged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert flagged.where("ddos_flag").count() == sum(i % 7 == 3 for i in range(1000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
