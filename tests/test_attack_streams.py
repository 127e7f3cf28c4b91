"""Incidents and follow-ups of streamed logs, in shuffled batches and after a restart, against plain Python."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from test_networks import number

from vigil.plans import honeypot, web
from vigil.session import work_dir
from vigil.streaming import attacks, parts


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def logs(request, tmp_path_factory):
    """The data folder, and both logs in shuffled order; a second file of each arrives with :func:`more`."""
    data, folder = request.getfixturevalue(request.param), tmp_path_factory.mktemp("logs")
    rest = []
    for name in ("web_requests", "honeypot_log"):
        table = pq.read_table(os.path.join(data, f"{name}.parquet"))
        order = random.Random(3).sample(range(table.num_rows), table.num_rows)
        os.makedirs(folder / name)
        for i in range(4):
            piece = table.take(order[i::4])
            if i < 2:
                pq.write_table(piece, folder / name / f"part-{i}.parquet")
            else:
                rest.append((piece, str(folder / name / f"part-{i}.parquet")))
    return data, str(folder), rest


def more(rest):
    for piece, path in rest:
        pq.write_table(piece, path)


def labelled(spark, data):
    """(client, microseconds, labels) of all attacks but floods, from the batch job."""
    rows = web.labelled_requests(spark, data).select(
        "actual_ip", F.unix_micros(web.parse_event_time(F.col("timestamp"))).alias("t"), "threats_detected_label").collect()
    found = [(r.actual_ip, r.t, set((r.threats_detected_label or "").split(" | ")) - {"DDOS", ""}) for r in rows]
    return [x for x in found if x[0] is not None and x[1] is not None and x[2]]


def test_incidents_and_followups(spark, logs):
    data, folder, rest = logs
    base = work_dir(spark, "streams")

    def run():
        one = attacks.run_attack_incidents(spark, f"{folder}/web_requests", f"{base}/incidents", f"{base}/c1",
                                           max_files_per_trigger=1)
        two = attacks.run_followups(spark, f"{folder}/honeypot_log", f"{folder}/web_requests", f"{base}/followups",
                                    f"{base}/c2", max_files_per_trigger=1)
        return one, two

    run()
    parts.compact(spark, f"{base}/incidents", attacks.merge_incidents)
    more(rest)
    incidents, followups = run()

    by_client, expected = defaultdict(list), {}
    for client, t, names in labelled(spark, data):
        by_client[client].append((t, names))
    for client, found in by_client.items():
        found.sort(key=lambda x: x[0])
        cuts = [0, *(i for i in range(1, len(found)) if found[i][0] - found[i - 1][0] >= 1800 * 10**6), len(found)]
        for part in (found[a:b] for a, b in zip(cuts, cuts[1:])):
            expected[client, part[0][0]] = (part[-1][0], len(part), sorted(set().union(*[n for _, n in part])))
    got = incidents.withColumns({c: F.unix_micros(c) for c in ("incident_start", "incident_end")}).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected and len(got) == len(expected)

    asked, expected = defaultdict(list), {}
    for r in web.requests_with_url(spark, data).select("actual_ip", F.unix_micros(
            web.parse_event_time(F.col("timestamp"))).alias("t")).where("t IS NOT NULL").collect():
        if number(r.actual_ip) is not None:
            asked[number(r.actual_ip) >> 16].append(r.t)
    for r in honeypot.connection_log_load(spark, data).withColumn("t", honeypot.epoch_micros(F.col("ts"))).collect():
        if r.t is not None and number(r.source_ip) is not None:
            after = [t for t in asked[number(r.source_ip) >> 16] if 0 <= t - r.t <= 600 * 10**6]
            if after:
                expected[r.log_file, r.line_no] = (r.source_ip, r.t, len(after), min(after))
    got = followups.withColumns({c: F.unix_micros(c) for c in ("contact_time", "first_request")}).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected and len(got) == len(expected) > 0
