"""Periodic runs of texts against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from vigil.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(24, 3 * period):
                part = words[start : start + length]
                if not any(part[p:] == part[:-p] for p in range(1, period)):
                    found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain_rest(words: list, runs: list[tuple[int, int, int]]) -> list:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [word for i, word in enumerate(words) if i not in gone]


def made_words(seed: int) -> list[str]:
    """Random words over small and large alphabets with repeated stretches inside one another."""
    rng = random.Random(seed)
    words = []
    for _ in range(rng.randint(1, 7)):
        part = [f"w{rng.randrange(rng.choice((1, 2, 3, 500)))}" for _ in range(rng.choice((1, 2, 5, 9, 17, 40, 90)))]
        part = part * rng.choice((1, 1, 2, 3, 5, 9)) + part[: rng.randrange(len(part) + 1)]
        words += part * rng.choice((1, 1, 1, 3))
    return words[:1500]


def test_runs_equal_plain_ones(spark):
    texts = [" ".join(made_words(seed)) for seed in range(400)]
    texts += [None, "", " \n", "one", "x " * 23, "x\t" * 24, "x " * 25, "a b c " * 8, "a b c " * 7, "ü 日本　語 " * 12,
              "same line of six words here\n" * 5 + "end", "x " * 5000, *["dear copy " * 30] * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in periodic_runs.run_report(docs).collect():
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        runs = plain_runs(words) if len(words) < 5000 else [(0, 5000, 1)]
        text = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert (r.n_runs, r.runs_sha256) == (len(runs), hashlib.sha256(text.encode()).hexdigest()), r.doc_id
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(plain_rest(words, runs)).encode()).hexdigest()
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        assert (r.start, r.length, r.period) == (best or (None,) * 3)
        assert r.exponent_milli == (best and 1000 * best[1] // best[2])


def test_other_columns_and_repeated_ids(spark):
    rows = [(None, "a " * 30, "x"), (None, "b c " * 30, "y"), (1, "a " * 30, "z"), (1, "no repeats", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").withColumn("text_id", F.lit(3))
    found = periodic_runs.with_runs(docs)
    assert found.columns == ["doc_id", "text", "text_id", "runs"]
    assert sorted((r.text[:3], len(r.runs) and r.runs[0].period) for r in found.collect()) == [
        ("a a", 1), ("a a", 1), ("b c", 2), ("no ", 0)]
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most_keys", [10, 0])
def test_only_texts_with_runs_are_shuffled(spark, monkeypatch, capsys, most_keys):
    monkeypatch.setattr(periodic_runs, "MOST_KEYS", most_keys)
    texts = ["a b " * 20, "a b " * 20, "no repeats here", "", None]
    found = periodic_runs.with_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert [len(r.runs) for r in found.orderBy("doc_id").collect()] == [1, 1, 0, 0, 0]
    found.explain()
    plan = capsys.readouterr().out
    assert ("LeftAnti" in plan and "LeftSemi" in plan) == (most_keys > 0)


@pytest.mark.parametrize("period", [7, 8, 15, 16, 33, 400])
def test_long_run_is_one_over_many_tiles(spark, period):
    words = [f"w{i}" for i in range(period)] * 60
    docs = spark.createDataFrame([(0, " ".join(["a", *words, "b"]))], "doc_id int, text string")
    assert [tuple(run) for run in periodic_runs.with_runs(docs).first().runs] == [(1, period, 60 * period)]
