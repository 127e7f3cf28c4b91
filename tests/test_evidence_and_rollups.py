"""SQL injection evidence and the roll-ups of labels and scores, against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from urllib.parse import unquote

import brute
import pytest
from pyspark.sql import functions as F

from vigil.operators.evidence import EVIDENCE_KEYWORDS
from vigil.plans import documents, honeypot, web

KEYWORD = re.compile(rf"\b(?:{'|'.join(EVIDENCE_KEYWORDS)})\b", re.I)


def evidence(value: str | None) -> dict[str, list[str]]:
    text = brute.SANITIZE.sub("", (value or "").lower())
    encoded = [unquote(found) for found in re.findall(r"/.*%[a-fA-F0-9]{2}.*?\b", text)]
    return {"encoded": encoded, "hex": re.findall("0x[a-fA-F0-9]+", text), "keyword": KEYWORD.findall(text),
            "tautology": re.findall(r"(.+)=(?=\1)", text), "encoded_keyword": [k for e in encoded for k in KEYWORD.findall(e)]}


def test_sqli_evidence(spark, sf_small):
    items, verdicts, reports, idents = Counter(), Counter(), Counter(), defaultdict(set)
    for r in web.request_log_load(spark, sf_small).collect():
        kinds = set()
        for field in ("filename", "request_raw"):
            for kind, values in evidence(r[field]).items():
                items.update((r.ident, field, kind, i, value) for i, value in enumerate(values))
                if values:
                    kinds.add(kind)
                    idents[kind].add(r.ident)
        verdicts[r.ident, bool(kinds - {"encoded"})] += 1
        names = [name for kind, name in (("hex", "Alternative Encoding (Hex)"), ("tautology", "Tautology Injection"),
                                         ("keyword", "SQL Keyword Injection")) if kind in kinds]
        names += ["Encoded SQL Keywords"] * ({"keyword", "encoded_keyword"} <= kinds)
        if names:
            reports[r.ident, r.actual_ip, r.request_url, ", ".join(names)] += 1
    assert Counter(map(tuple, web.sqli_evidence_items(spark, sf_small).collect())) == items
    assert Counter(map(tuple, web.sqli_verdict(spark, sf_small).collect())) == verdicts
    assert Counter(map(tuple, web.sqli_evidence_report(spark, sf_small).collect())) == reports
    counts = {r.rule: r.requests for r in web.sqli_rule_counts(spark, sf_small).collect()}
    assert counts == {kind: len(idents[kind]) for kind in ("hex", "tautology", "keyword", "encoded")}


@pytest.fixture(scope="module")
def labelled(spark, sf_mid):
    return web.labelled_requests(spark, sf_mid).select(
        "ident", "actual_ip", "threats_detected_label", F.unix_seconds(web.parse_event_time(F.col("timestamp"))).alias("t")).collect()


def test_label_rollups(spark, sf_mid, labelled):
    hours = Counter((r.t // 3600 * 3600, label) for r in labelled if r.t is not None and r.threats_detected_label
                    for label in r.threats_detected_label.split(" | "))
    found = web.threat_counts_hourly(spark, sf_mid).select(F.unix_seconds("hour"), "label", "requests").collect()
    assert {(h, label): n for h, label, n in found} == hours and len(found) == len(hours)
    requests, threats = Counter(), Counter()
    for r in labelled:
        requests[r.actual_ip] += 1
        threats[r.actual_ip] += r.threats_detected_label is not None
    del requests[None]
    rows = web.log_ip_enrichment(spark, sf_mid).collect()
    assert {r.actual_ip: (r.requests, r.threat_requests) for r in rows} == {ip: (n, threats[ip]) for ip, n in requests.items()}
    sources = Counter(r.source_ip for r in honeypot.connection_log_trim(spark, sf_mid).collect() if r.source_ip is not None)
    top = sorted(sources, key=lambda ip: (-sources[ip], ip))[:10]
    rows = web.attacker_cross_profile(spark, sf_mid).orderBy("rank").collect()
    assert [(r.ip, r.connections, r.web_requests, r.threat_requests) for r in rows] == [
        (ip, sources[ip], requests[ip], threats[ip]) for ip in top]
    summary = web.web_threat_report(spark, sf_mid).collect()
    assert Counter(map(tuple, summary)) == Counter(
        (r.ident, r.threats_detected_label) for r in labelled if r.threats_detected_label)


def test_score_rollups(spark, odd_dir):
    arts = brute.articles(odd_dir)
    scores, entities = brute.sentiment(odd_dir, arts), brute.entities(odd_dir, arts)
    texts = Counter((i, text) for i, text, _ in entities)
    found = {(r.doc_id, r.text): r.n for r in documents.bias_entity_repetition(spark, odd_dir).collect()}
    assert found == {key: n for key, n in texts.items() if n > 3}
    by_entity = defaultdict(list)
    for i, text, label in entities:
        by_entity[text, label].append(scores[i])
    rows = documents.entity_sentiment_summary(spark, odd_dir).collect()
    assert len(rows) == len(by_entity)
    for r in rows:
        own = by_entity[tuple(r)[:2]]
        assert tuple(r)[2:] == pytest.approx((len(own), sum(s[0] for s in own) / len(own), sum(s[2] for s in own) / len(own)))
    rows = documents.sentiment_positions(spark, odd_dir).collect()
    assert {r.doc_id for r in rows} == set(arts) and len(rows) == len(arts)
