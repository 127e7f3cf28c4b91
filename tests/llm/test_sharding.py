"""Shards by rendezvous hashing against a plain Python version."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from vigil.llm import sharding
from vigil.session import work_dir


def plain_shard(key: str, weights: list[float]) -> int:
    def wait(shard: int) -> float:
        bits = xxhash.xxh64_intdigest(f"{shard}/{key}".encode(), seed=42) >> 11
        return -math.log((bits + 0.5) / 2.0**53) / weights[shard]

    return min((shard for shard, weight in enumerate(weights) if weight > 0), key=wait)


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(0, 20_000).select(F.concat(F.lit("k"), "id").alias("key"), F.lit("x").alias("slot"),
                                         F.col("id").alias("place"), F.create_map("id", "id").alias("other"))


def test_shards_follow_weights_and_slots_have_no_gaps(keys):
    weights = [3, 1, 0, 2, 2.5]
    rows = sharding.deal_rows(keys, "key", weights).collect()
    assert rows[0].asDict().keys() == {"key", "place", "other", "shard", "slot"}
    assert len(rows) == 20_000 and all(r.shard == plain_shard(r.key, weights) for r in rows)
    sizes = Counter(r.shard for r in rows)
    for shard, weight in enumerate(weights):
        share = 20_000 * weight / sum(weights)
        assert abs(sizes[shard] - share) <= 5 * math.sqrt(share)
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    assert sorted(sharding.deal_rows(keys.repartition(7), "key", weights).collect()) == sorted(rows)


def test_a_further_shard_only_takes_rows(keys):
    moved = keys.select(sharding.shard_of(F.col("key"), [1] * 8).alias("before"),
                        sharding.shard_of(F.col("key"), [1] * 9).alias("after")).collect()
    assert all(r.after in (r.before, 8) for r in moved)
    assert 0.09 < sum(r.after == 8 for r in moved) / len(moved) < 0.13


def test_missing_repeated_and_no_keys(spark):
    rows = spark.createDataFrame([(None, f"t{i}") for i in range(400)] + [(7, "a"), (7, "b"), (7, "b"), (8, None)],
                                 "doc_id bigint, text string")
    dealt = sharding.deal_rows(rows, "doc_id", [1] * 4).collect()
    assert len(dealt) == len({(r.shard, r.slot) for r in dealt}) == 404
    assert len({r.shard for r in dealt if r.doc_id == 7}) == 1
    assert min(Counter(r.shard for r in dealt if r.doc_id is None).values()) > 50
    assert sharding.deal_rows(rows.limit(0), "doc_id", [1] * 4).count() == 0


def test_written_shards_hold_all_rows(spark, keys):
    folder = work_dir(spark, "shards")
    sharding.write_shards(keys, "key", [1, 1], folder)
    back = spark.read.parquet(folder)
    assert back.count() == 20_000
    assert {r.shard: r["count"] - r.top for r in back.groupBy("shard").agg(
        F.count("*").alias("count"), F.max("slot").alias("top")).collect()} == {0: 1, 1: 1}


def test_every_document_has_a_place(spark, sf_small):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = sharding.sharded_documents(spark, sf_small).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(text.encode()) + 1 for i, text in docs.items()}
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
