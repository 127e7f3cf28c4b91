"""Networks of addresses and the latest earlier contact, against plain Python versions."""

from __future__ import annotations

import ipaddress
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from vigil.operators.asof import latest_before
from vigil.operators.networks import heavy_networks, most_specific
from vigil.plans import honeypot, incidents, web


def number(text: str | None) -> int | None:
    try:
        return int(ipaddress.IPv4Address((text or "").strip(" ")))
    except ValueError:
        return None


def test_most_specific_of_many_networks(spark):
    draw = random.Random(5)
    networks = {}
    for i in range(100_000):
        length = draw.choice((0, 8, 9, 16, 20, 24, 24, 28, 30, 32))
        network = ipaddress.ip_network((draw.randrange(2**27), length), strict=False)
        networks[str(network)] = min(f"o{i % 7}", networks.get(str(network), "o9"))
    rows = [(f"{n.rsplit('/')[0]}/{n.rsplit('/')[1]}", o) for n, o in networks.items()]
    rows += [(rows[0][0], "z"), ("1.2.3.4", "x"), ("1.2.3.4/33", "x"), (None, "x"), ("10.1.2.3/8", "~host bits")]
    numbers = [draw.randrange(2**27) for _ in range(3000)] + [0, 2**32 - 1]
    found = most_specific(spark.createDataFrame([(n,) for n in numbers + numbers[:9] + [None]], "n bigint"), "n",
                          spark.createDataFrame(rows, "network string, owner string")).collect()
    assert len(found) == len({r.n for r in found})
    held = {r.n: (r.held.network, r.held.owner) for r in found}
    networks.setdefault("10.0.0.0/8", "~host bits")
    for n in numbers:
        holding = (str(ipaddress.ip_network((n, length), strict=False)) for length in range(32, -1, -1))
        best = next((network for network in holding if network in networks), None)
        assert held.get(n) == (best and (best, networks[best]))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_network_abuse(spark, request, folder):
    data = request.getfixturevalue(folder)
    sources = Counter(number(r.source_ip) for r in honeypot.connection_log_trim(spark, data).collect())
    clients = Counter(number(r.actual_ip) for r in web.labelled_requests(spark, data).select(
        "actual_ip", "threats_detected").collect() if r.threats_detected)
    del sources[None], clients[None]
    attackers = set(sources) | set(clients)
    lengths = {n: (8, 16, 32)[n % 3] for n in sorted(attackers)[::2]}
    networks = {ipaddress.ip_network((n, length), strict=False) for n, length in lengths.items()}
    expected = defaultdict(lambda: [0, 0, 0])
    for n in attackers:
        around = [ipaddress.ip_network((n, length), strict=False) for length in (32, 16, 8)]
        best = next((str(network) for network in around if network in networks), None)
        for i, value in enumerate((1, sources[n], clients[n])):
            expected[best][i] += value
    listed = spark.createDataFrame([(str(n), f"owner of {n}") for n in networks], "network string, owner string")
    got = incidents.network_abuse(spark, data, listed).collect()
    assert {r.network: list(r)[2:] for r in got} == expected and len(got) == len(expected)
    assert all(r.owner == (r.network and f"owner of {r.network}") for r in got)


def plain_heavy(counts: Counter, parts: int) -> set[tuple[str, int, int]]:
    everything, free, found = sum(counts.values()), dict(counts), set()
    for length in range(32, 7, -1):
        own = Counter()
        for n, events in free.items():
            own[n >> 32 - length] += events
        for prefix, events in own.items():
            if events * parts >= everything:
                total = sum(c for n, c in counts.items() if n >> 32 - length == prefix)
                found.add((str(ipaddress.ip_network((prefix << 32 - length, length))), total, events))
                free = {n: c for n, c in free.items() if n >> 32 - length != prefix}
    return found


@pytest.mark.parametrize("seed", range(3))
def test_heavy_networks_of_made_up_traffic(spark, seed):
    draw = random.Random(seed)
    counts = Counter()
    for _ in range(12):
        base, width = draw.randrange(2**32), draw.choice((1, 4, 200, 2**16, 2**22, 2**24))
        for _ in range(draw.choice((1, 5, 60))):
            counts[min(2**32 - 1, base // width * width + draw.randrange(width))] += draw.choice((1, 3, 50))
    rows = spark.createDataFrame(list(counts.items()), "number bigint, events bigint")
    assert {tuple(r) for r in heavy_networks(rows, 20).collect()} == plain_heavy(counts, 20)
    assert heavy_networks(rows.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_heavy_networks_of_the_honeypot(spark, request, folder):
    data = request.getfixturevalue(folder)
    counts = Counter(number(r.source_ip) for r in honeypot.connection_log_trim(spark, data).collect())
    del counts[None]
    found = honeypot.honeypot_heavy_networks(spark, data).collect()
    assert {tuple(r) for r in found} == plain_heavy(counts, 500) and len(found) > 3


def test_latest_before(spark):
    draw, start = random.Random(2), datetime(2026, 3, 1)

    def rows(count: int) -> list[tuple]:
        return [(draw.choice("aaaab") if i % 50 else None, start + timedelta(minutes=draw.randrange(9000)) if i % 40 else None, i)
                for i in range(count)]

    asked, events = rows(900), rows(300)
    found = latest_before(spark.createDataFrame(asked, "key string, at timestamp, i int").withColumn("last", F.lit("x")),
                          spark.createDataFrame(events, "key string, at timestamp, event int"), "key", "at", "last")
    assert found.columns == ["key", "at", "i", "last"]
    truth = {}
    for key, at, i in asked:
        before = [(t, e) for k, t, e in events if key is not None and k == key and at and t and t <= at]
        truth[i] = max(before, default=None)
    assert {r.i: r["last"] and tuple(r["last"]) for r in found.collect()} == truth


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_early_warning(spark, request, folder):
    data = request.getfixturevalue(folder)
    contacts = defaultdict(list)
    for r in honeypot.connection_log_trim(spark, data).withColumn("micros", honeypot.epoch_micros(F.col("ts"))).collect():
        if number(r.source_ip) is not None and r.micros is not None:
            contacts[number(r.source_ip) >> 16].append(r.micros)
    attacks = web.threat_report_detailed(spark, data).select("ident", "actual_ip").join(
        web.request_event_time(spark, data).distinct(), "ident").withColumn("micros", F.unix_micros("event_time"))
    expected = Counter()
    for r in attacks.collect():
        if number(r.actual_ip) is not None and r.micros is not None:
            last = max((t for t in contacts[number(r.actual_ip) >> 16] if t <= r.micros), default=None)
            expected[r.ident, r.actual_ip, r.micros, last, last and (r.micros - last) // 10**6] += 1
    got = incidents.honeypot_early_warning(spark, data).withColumns(
        {c: F.unix_micros(c) for c in ("event_time", "last_contact")})
    assert Counter(map(tuple, got.collect())) == expected and any(key[3] for key in expected)
