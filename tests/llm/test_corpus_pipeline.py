"""The corpus pipeline on made-up documents: all stages together give what the operators give one by one."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from vigil.llm import line_dedup, mixing, near_duplicates, quality, sentence_pieces
from vigil.session import work_dir


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(9)
    texts = ["\n".join(" ".join(f"w{rng.randrange(3000)}" for _ in range(30)) for _ in range(4)) for _ in range(80)]
    texts += [texts[0], texts[1] + " more", "too short", None, "", texts[2] + "\n" + texts[3].split("\n")[0], "x " * 500]
    rows = [(i, text, "en", ["a", "b", "c", None][i % 4], len(text or "")) for i, text in enumerate(texts)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    path = work_dir(spark, "corpus-test")
    made.write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_together(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = quality.good_documents(docs)
    lines = line_dedup.without_repeated_lines(good).where("trim(text) <> ''").select(*docs.columns)
    single = near_duplicates.without_near_duplicates(lines)
    expected = sentence_pieces.encode_documents(mixing.mix_documents(single))
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected.collect()))
    ids = {r.doc_id for r in found}
    assert len(ids) > 40 and not ids & {80, 82, 83, 84, 86}
