"""Blocklists, incidents over several logs and caller-supplied rules against plain Python versions."""

from __future__ import annotations

import ipaddress
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vigil.operators.networks import covering_networks
from vigil.plans import addresses, honeypot, incidents, web


def collapsed(numbers: set[int]) -> set[tuple[str, int]]:
    """The covering networks by the standard library."""
    return {(str(n), n.num_addresses) for n in ipaddress.collapse_addresses(map(ipaddress.IPv4Address, numbers))}


@pytest.mark.parametrize("ranges", [
    [], [(0, 0)], [(2**32 - 1, 2**32 - 1)], [(5, 200), (202, 202), (65530, 65540)],
    [(65536 * 3, 65536 * 8 + 9)], [(65535, 65536 * 2)]])
def test_networks_cover_ranges(spark, ranges):
    numbers = {n for a, b in ranges for n in range(a, b + 1)}
    df = spark.createDataFrame([(a, b) for a, b in ranges], "a bigint, b bigint").select(
        F.explode(F.sequence("a", "b")).alias("n"))
    got = covering_networks(df.union(df), "n").collect()
    assert {tuple(r) for r in got} == collapsed(numbers) and len(got) == len(collapsed(numbers))


def test_networks_cover_scattered_addresses(spark):
    draw = random.Random(3)
    numbers = {draw.randrange(2**32 - 400, 2**32) for _ in range(300)} | {draw.randrange(2**32) for _ in range(200)}
    df = spark.createDataFrame([(n,) for n in numbers] + [(None,)], "n bigint")
    assert {tuple(r) for r in covering_networks(df, "n").collect()} == collapsed(numbers)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_blocklist(spark, request, folder):
    data = request.getfixturevalue(folder)
    texts = {r.source_ip for r in honeypot.connection_log_trim(spark, data).select("source_ip").distinct().collect()}
    texts |= {r.actual_ip for r in web.ddos_offender_ips(spark, data).collect()}
    private = [ipaddress.ip_network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")]
    numbers = set()
    for text in texts - {None}:
        try:
            address = ipaddress.IPv4Address(text.strip(" "))
        except ValueError:
            continue
        if not any(address in n for n in private):
            numbers.add(int(address))
    assert numbers and {tuple(r) for r in incidents.attacker_blocklist(spark, data).collect()} == collapsed(numbers)


def test_incidents(spark, sf_small):
    events = incidents.activity(honeypot.connection_log_trim(spark, sf_small), web.labelled_requests(spark, sf_small),
                                addresses.access_log_ingest(spark, sf_small)).collect()
    assert {e.kind for e in events} == {"connection", "request", "access"}
    by_ip, expected = defaultdict(list), set()
    for e in events:
        by_ip[e.ip].append(e)
    for ip, found in by_ip.items():
        found.sort(key=lambda e: e.start)
        cuts = [0, *(i for i in range(1, len(found)) if found[i].start - found[i - 1].start >= 1800 * 10**6), len(found)]
        for part in (found[a:b] for a, b in zip(cuts, cuts[1:])):
            kinds, threats = Counter(e.kind for e in part), [e.threats for e in part if e.threats]
            if kinds["connection"] or threats:
                expected.add((ip, part[0].start, part[-1].start, kinds["connection"], kinds["request"], len(threats),
                              kinds["access"], tuple(sorted({x for t in threats for x in t.split(" | ")}))))
    got = incidents.cross_log_incidents(spark, sf_small).withColumns(
        {c: F.unix_micros(c) for c in ("incident_start", "incident_end")}).collect()
    assert {(*r[:-1], tuple(r.labels)) for r in got} == expected and len(got) == len(expected)


def test_rule_audit(spark, sf_mid):
    rows = web.labelled_requests(spark, sf_mid).drop("request_raw", "request_url").collect()
    got = {r.flag: r for r in web.threat_rule_audit(spark, sf_mid).collect()}
    assert len(got) == 15 and got["ddos_flag"].requests > 0
    for flag, found in got.items():
        raised = [r for r in rows if r[flag]]
        sole = sum(not any(r[other] for other in got if other != flag) for r in raised)
        clients = {r.actual_ip for r in raised} - {None}
        assert (found.requests, found.sole_requests, found.clients) == (len(raised), sole, len(clients))


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_own_rules(spark, request, folder):
    data = request.getfixturevalue(folder)
    log = web.requests_with_url(spark, data)
    floods = {r.actual_ip for r in web.offender_ips(log, window_seconds=300, threshold=60).collect()}
    expected = Counter()
    for r in log.collect():
        flags = (bool(re.search("scanbot|sqlprobe", r.User_Agent or "", re.I)),
                 bool(re.search("union|drop|0x", r.filename or "", re.I)), r.actual_ip in floods)
        if any(flags):
            names = sorted(name for name, on in zip(("SCAN", "FILE", "DDOS"), flags) if on)
            expected[r.ident, *flags, " | ".join(names)] += 1
    assert expected and Counter(map(tuple, web.threat_report_own_rules(spark, data).collect())) == expected


def test_flood_rule_name_is_taken(spark, sf_small):
    with pytest.raises(ValueError, match="ddos_flag"):
        web.report_by_rules(web.requests_with_url(spark, sf_small), [("ddos_flag", "filename", "x", "X")])
