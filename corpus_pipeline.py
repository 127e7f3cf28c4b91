"""Prepare a corpus of documents for training a language model.

``STAGES`` lists the steps in order. Each takes the documents that the step before it kept; all but
the last return them with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.llm import line_dedup, mixing, near_duplicates, quality, sentence_pieces
from vigil.session import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that an earlier document has, and documents of which nothing is left."""
    left = line_dedup.without_repeated_lines(docs)
    return left.where("dropped_lines = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    return mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as sentence pieces, with the decoded text beside them."""
    return sentence_pieces.encode_documents(docs)


STAGES = [("quality rules", keep_good_documents), ("line dedup", drop_repeated_lines),
          ("near duplicates", drop_near_duplicates), ("source mix", mix_sources),
          ("sentence pieces", encode_pieces)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a table that the next stage reads."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
