"""The document job over nested folders of files, against plain Python."""

from __future__ import annotations

import os

import brute
import pytest

from vigil.operators import annotate
from vigil.sources import documents as docsrc


@pytest.fixture(scope="module")
def laid_out(odd_dir, tmp_path_factory):
    """The stored files of the dirty tables as real files, in the folders that their paths name."""
    root = str(tmp_path_factory.mktemp("files"))
    for row in brute.table(odd_dir, "doc_files"):
        folder, name = row["path"].rsplit("/", 1)
        os.makedirs(root + folder, exist_ok=True)
        with open(f"{root}{folder}/{row['doc_id']}_{name}", "wb") as file:
            file.write(row["content"])
    return root


def test_one_level_or_all(spark, laid_out):
    upper = f"{laid_out}/corpus/batch-000/archive"
    own = {f for f in os.listdir(upper) if os.path.isfile(f"{upper}/{f}")}
    below = {f for _, _, files in os.walk(upper) for f in files}
    assert own and own < below
    for nested, names in ((False, own), (True, below)):
        files = docsrc.read_binary_files(spark, upper, nested=nested).collect()
        assert {os.path.basename(f.path) for f in files} == names and len(files) == len(names)


def test_paths_of_files_are_not_sent_through_the_driver(spark, laid_out, capsys):
    docsrc.read_binary_files(spark, laid_out).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_tasks_grow_with_the_size_of_the_files(spark):
    articles = spark.range(10).selectExpr("id AS doc_id")
    spread = annotate.partition_articles(articles, 100 * annotate.ARTICLE_ROOM)
    assert spread.rdd.getNumPartitions() == 100 and spread.count() == 10
