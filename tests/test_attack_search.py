"""String search, campaigns, load differences, beacons and port reach against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vigil.operators import hunting
from vigil.operators.beacons import regular_intervals
from vigil.operators.changes import load_difference
from vigil.plans import honeypot, web
from vigil.session import work_dir

LABELS = {"SQLi", "XSS"}


@pytest.mark.parametrize("most_known", [4_000_000, 0])
def test_strings_of_all_lengths(spark, most_known):
    """Strings within strings, at the ends of texts, over alphabets that make repeats likely."""
    draw = random.Random(4)
    texts = ["".join(draw.choices("ab/=é🎉%", k=draw.randrange(60))) for _ in range(300)] + [None, "", "a%b", "A%B"]
    strings = {t[i : i + draw.randrange(1, 30)] for t in texts[:200] if t for i in [draw.randrange(len(t))]}
    strings |= {"a%", "é", "never there", texts[0], "(.*)"}
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("s", F.lit(0))
    given = spark.createDataFrame([(s,) for s in [*strings, *strings, None, ""]], "s string")
    found = hunting.find_strings(rows, "text", given, "s", most_known)
    assert Counter((r.i, r.s) for r in found.collect()) == Counter(
        (i, s) for i, text in enumerate(texts) for s in strings if text and s in text)
    assert hunting.find_strings(rows, "text", given.limit(0), "s").count() == 0


def test_fifty_thousand_strings_in_one_pass(spark, sf_mid):
    log = web.request_log_load(spark, sf_mid).select("ident", "request_raw").where("request_raw IS NOT NULL")
    made = spark.range(50_000).select(F.format_string("/p?id=%d", "id").alias("s"))
    found = hunting.find_strings(log, "request_raw", made, "s").select("ident", "s").collect()
    truth = Counter()
    for row in log.collect():
        for part in row.request_raw.split("/p?id=")[1:]:
            for stop in range(1, 6):
                digits = part[:stop]
                if len(digits) == stop and digits.isascii() and digits.isdigit() and str(int(digits)) == digits:
                    if int(digits) < 50_000:
                        truth[row.ident, f"/p?id={digits}"] += 1
    assert truth and set(truth) == {tuple(r) for r in found}


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def attacks(spark, request):
    """The data folder with its labelled injection and scripting requests."""
    data = request.getfixturevalue(request.param)
    rows = web.labelled_requests(spark, data).select("request_url", "actual_ip", "threats_detected_label").collect()
    return data, [r for r in rows if LABELS & set((r.threats_detected_label or "").split(" | "))]


def test_attack_string_hunt(spark, attacks):
    data, found = attacks
    log = web.request_log_load(spark, data).select("request_raw", "request_url", "actual_ip").collect()
    expected = {}
    for string in {r.request_url for r in found}:
        holding = [r for r in log if r.request_raw and string in r.request_raw]
        expected[string] = (len(holding), len({r.actual_ip for r in holding} - {None}),
                            sum(string not in (r.request_url or "") for r in holding))
    got = web.attack_string_hunt(spark, data).collect()
    assert {r.attack_string: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def test_campaigns(spark, attacks):
    data, found = attacks
    senders, group = defaultdict(set), {}
    for r in found:
        if r.actual_ip is not None:
            senders[r.request_url].add(r.actual_ip)
    links = [s for s in senders.values() if 2 <= len(s) <= 10]
    for clients in links:
        joined = set(clients).union(*[group.get(c, ()) for c in clients])
        group.update(dict.fromkeys(joined, joined))
    expected = {c: (min(g), len(g), sum(s <= g for s in links)) for c, g in group.items()}
    got = web.attack_campaigns(spark, data).collect()
    assert {r.actual_ip: tuple(r)[1:] for r in got} == expected and len(got) == len(expected) > 0


def test_load_difference(spark):
    schema = "b string, key string, a int"
    before = spark.createDataFrame([("x", "same", 1), ("x", "same", 1), ("x", "gone", 1), ("x", "both", None),
                                    ("x", "null", 2), ("x", "more", 3), ("x", None, 1)], schema)
    after = spark.createDataFrame([("x", "same", 1), ("x", "same", 1), ("y", "both", 7), ("y", "both", 7),
                                   (None, "null", 2), ("x", "more", 3), ("x", "more", 3), (None, "new", None)], schema)
    found = {r.key: tuple(r)[1:] for r in load_difference(before, after, "key").collect()}
    assert found == {"gone": ("removed", [], 1, 0), "both": ("changed", ["a", "b"], 1, 2),
                     "null": ("changed", ["b"], 1, 1), "more": ("recounted", [], 1, 2), "new": ("added", [], 0, 1)}
    back = {r.key: r.change for r in load_difference(after, before, "key").collect()}
    swapped = {"added": "removed", "removed": "added"}
    assert back == {key: swapped.get(change, change) for key, (change, *_) in found.items()}


def test_beacons_among_random_traffic(spark):
    """Beats with delays, of which up to a third are missed, against random and bursty sources."""
    draw, rows, periods = random.Random(6), [], {}
    for i in range(60):
        period = periods[f"beacon{i}"] = draw.choice((60, 300, 1800, 7200.5, 86_400))
        late = period * draw.choice((0, 0.01, 0.04))
        rows += [(f"beacon{i}", 5e8 + beat * period + draw.random() * late) for beat in range(60) if draw.random() > i % 4 / 10]
        rows += [(f"random{i}", 5e8 + draw.random() * 10 ** draw.uniform(4, 7)) for _ in range(draw.choice((20, 60, 900)))]
        rows += [(f"short{i}", 5e8 + 600 * beat) for beat in range(19)] + [(f"fast{i}", 5e8 + 9 * beat) for beat in range(40)]
    rows += [("beacon0", rows[0][1]), (None, 1.0), ("x", None)]
    found = {r.source: r for r in regular_intervals(
        spark.createDataFrame(rows, "source string, time double"), "source", "time").collect()}
    assert set(found) == set(periods)
    assert all(found[s].interval_seconds == pytest.approx(p, rel=0.01) for s, p in periods.items())
    counts = Counter(source for source, _ in rows)
    assert all(r.connections == counts[s] for s, r in found.items())


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_rolling_reach_with_a_late_day(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = honeypot.connection_log_trim(spark, data)
    day = F.floor(honeypot.epoch_micros(F.col("ts")) / F.lit(86_400_000_000))
    sources = defaultdict(set)
    for r in rows.select(day.alias("day"), "destination_port", "source_ip").dropna().distinct().collect():
        sources[r.destination_port, r.day].add(r.source_ip)
    some = sorted({d for _, d in sources})[len(sources) % 3]
    table = work_dir(spark, "reach")
    honeypot.add_reach_days(rows.where(day != some), table)
    honeypot.add_reach_days(rows.where(day == some), table)
    for found in (honeypot.rolling_reach(spark, table), honeypot.honeypot_rolling_reach(spark, data)):
        got = {(r.destination_port, r.n): r.distinct_sources
               for r in found.withColumn("n", F.unix_date("day")).collect()}
        assert set(got) == set(sources)
        for (port, d), estimate in got.items():
            exact = len(set().union(*[sources.get((port, d - back), set()) for back in range(3)]))
            assert estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact
