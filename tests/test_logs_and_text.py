"""Honeypot, address, access-log, pattern-mining and sketch jobs against plain Python."""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter, defaultdict

import pytest

import brute
from vigil.plans import addresses, honeypot, web

PORT_NAMES = {"21": "FTP", "22": "SSH", "23": "Telnet", "25": "SMTP", "53": "DNS", "80": "HTTP",
              "110": "POP3", "143": "IMAP", "443": "HTTPS", "445": "SMB", "3306": "MySQL",
              "3389": "RDP", "5900": "VNC", "8080": "HTTP Proxy"}


def trimmed(data_dir):
    rows = [brute.null_map(r) for r in brute.table(data_dir, "honeypot_log")]
    last = defaultdict(int)
    for r in rows:
        last[r["log_file"]] = max(last[r["log_file"]], r["line_no"])
    return [r for r in rows if r["line_no"] != last[r["log_file"]]]


def ranked(values, k=10):
    c = Counter(v for v in values if v is not None)
    return sorted(c.items(), key=lambda x: (-x[1], x[0]))[:k]


def test_trim_and_rankings(spark, odd_dir):
    exp_rows = trimmed(odd_dir)
    got = honeypot.connection_log_trim(spark, odd_dir).collect()
    assert sorted(map(tuple, got), key=str) == sorted((tuple(r.values()) for r in exp_rows), key=str)
    out = defaultdict(list)
    for r in honeypot.honeypot_top_rankings(spark, odd_dir).orderBy("ranking", "rank").collect():
        out[r.ranking].append((r.key, r.label, r.n))
    actors = ranked(r["source_ip"] for r in exp_rows)
    ports = ranked(r["destination_port"] for r in exp_rows)
    protos = ranked(r["protocol"] for r in exp_rows)
    assert out["actors"] == [(k, k, n) for k, n in actors]
    assert out["protocols"] == [(k, k, n) for k, n in protos]
    assert out["ports_attacked"] == [(k, k, n) for k, n in ports]
    assert out["ports_named"] == [(k, f"{k} ({PORT_NAMES.get(k, 'Unknown')})", n) for k, n in ports]


def test_sketches_within_bounds(spark, odd_dir):
    rows = trimmed(odd_dir)
    exact = defaultdict(set)
    for r in rows:
        if r["destination_port"] is not None and r["source_ip"] is not None:
            exact[r["destination_port"]].add(r["source_ip"])
    got = {r.destination_port: r.distinct_sources
           for r in honeypot.approx_distinct_sources_per_port(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for port, ips in exact.items():
        n = len(ips)
        assert got[port] == n if n < 100 else abs(got[port] - n) <= 0.05 * n
    ips = [r["source_ip"] for r in rows if r["source_ip"] is not None]
    total, counts = len(ips), Counter(ips)
    tenth = sorted(counts.values(), reverse=True)[9]
    top = honeypot.approx_top_attackers(spark, odd_dir).orderBy("rank").collect()
    assert len(top) == 10
    for r in top:
        assert abs(r.est - counts[r.ip]) <= 0.001 * total
        assert counts[r.ip] >= tenth - 0.002 * total
    must = {ip for ip, c in counts.items() if c > tenth + 0.002 * total}
    assert must <= {r.ip for r in top}


def test_rate_quantiles(spark, odd_dir):
    vals = sorted(r.req_per_window for r in web.request_rate_window(spark, odd_dir).collect())
    n = len(vals)
    for r in web.approx_request_rate_quantiles(spark, odd_dir).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert any(abs(k - target) <= 0.01 * n for k in ranks)


def profile(ip):
    ok = ip is not None and re.fullmatch(r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?:\.(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}",
                                         ip, re.ASCII) is not None
    if not ok:
        return ("N/A", "N", "N", "N", "Not Applicable", None)
    a = ipaddress.IPv4Address(ip)
    first = int(ip.split(".")[0])
    cls = ("A" if first <= 126 else "Special" if first == 127 else "B" if first <= 191 else
           "C" if first <= 223 else "D" if first <= 239 else "E" if first <= 254 else "N/A")
    mask = {"A": "255.0.0.0", "B": "255.255.0.0", "C": "255.255.255.0"}.get(cls, "Not Applicable")
    rfc = any(a in ipaddress.ip_network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"))
    return (cls, "Y", "Y" if a.is_private else "N", "Y" if rfc else "N", mask, int(a))


def test_ip_profile_matches_ipaddress(spark, odd_dir):
    got = sorted((tuple(r) for r in addresses.ip_address_profile(spark, odd_dir).collect()), key=str)
    exp = sorted(((r["ip"], *profile(r["ip"])) for r in brute.table(odd_dir, "ip_addresses")), key=str)
    assert got == exp


def test_field_shapes(spark, odd_dir):
    email = re.compile(r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$")
    quad = re.compile(r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$")
    got = sorted((tuple(r) for r in addresses.field_shape_validate(spark, odd_dir).collect()), key=str)
    exp = sorted(((r["ip"], r["ip"] is not None and bool(email.match(r["ip"])),
                   r["ip"] is not None and bool(quad.match(r["ip"])))
                  for r in brute.table(odd_dir, "ip_addresses")), key=str)
    assert got == exp


ACCESS = re.compile(r"(\d{1,3}(?:\.\d{1,3}){3}) - - \[(.*?)\] \"(\w+) (.*?) (.*?)\" (\d{3}) (\d+)")


def test_access_log(spark, odd_dir):
    exp = {}
    for r in brute.table(odd_dir, "access_lines"):
        m = ACCESS.search(r["line"])
        if m:
            exp[(r["log_file"], r["line_no"])] = m.groups()
    got = {(r.log_file, r.line_no): tuple(r)[2:] for r in addresses.access_log_ingest(spark, odd_dir).collect()}
    assert got == exp
    per = defaultdict(lambda: [0, 0])
    for g in exp.values():
        per[g[0]][0] += 1
        per[g[0]][1] += g[5][0] in "45"
    top = sorted(per.items(), key=lambda x: (-x[1][0], x[0]))[:10]
    got = [(r.ip, r.lines, r.errors, r.error_share) for r in
           addresses.access_log_top_clients(spark, odd_dir).orderBy("rank").collect()]
    assert got == [(ip, n, e, e / n) for ip, (n, e) in top]


@pytest.fixture(scope="module")
def docs(odd_dir):
    return brute.table(odd_dir, "documents")


def test_single_key_top_k(spark, odd_dir):
    from pyspark.sql import functions as F

    from vigil.operators import rankings

    rows = trimmed(odd_dir)
    got = [(r.rank, r.key, r.n) for r in
           rankings.top_k(honeypot.connection_log_trim(spark, odd_dir), F.col("source_ip"), 5)
           .orderBy("rank").collect()]
    assert got == [(i + 1, k, n) for i, (k, n) in enumerate(ranked((r["source_ip"] for r in rows), 5))]
