"""Quality rules for documents and for the hosts they come from.

A document fails when it breaks one of the rules below. Failures are counted per host. A host
with few documents says little about itself, so its failure rate is shrunk towards the overall
rate with a beta prior that is fitted to all hosts. Documents of a host whose shrunk rate is
``host_limit`` or more are all rejected; elsewhere a document answers for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.words import WORD, let, words
from vigil.session import written

SYMBOLS = "#*$%&|<>"


def repeated_words(tokens: Column, width: int = 8) -> Column:
    """Words that lie in a run of ``width`` words found twice or more, its first place included.

    Runs are compared by 64-bit hashes. Sorting brings equal runs together, so the work grows
    with n log n even in a text that repeats one line for ever.
    """
    runs = F.size(tokens) - width + 1
    hashes = F.when(runs > 1, F.transform(
        F.sequence(F.lit(1), runs), lambda i: F.xxhash64(F.slice(tokens, i, width)))
    ).otherwise(F.array().cast("array<bigint>"))

    def places(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1)["run"] == x["run"])
                         | (F.get(ordered, i + 1)["run"] == x["run"]))
        return F.array_sort(F.transform(again, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        spans = F.transform(starts, lambda at, i: F.least(
            F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width))))
        return F.aggregate(spans, F.lit(0), lambda total, x: total + x)

    def count(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda run, i: F.struct(
            run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            let(let(ordered, places), covered))

    return let(hashes, count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(WORD))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def measures(text: Column) -> Column:
    """A struct of counts over the whole text; all 0 for a missing or empty text."""
    whole = F.coalesce(text, F.lit(""))
    symbols = F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))
    word_chars = F.length(F.translate(whole, " \t\n\x0b\x0c\r", ""))
    return let(words(text), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words(tokens).cast("long").alias("n_repeat_words")))


def base_failed() -> Column:
    """Too short, or too much of the text repeats itself."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rule_failed() -> Column:
    """A base rule, more than one symbol in ten words, words of an unlikely mean length, or
    more than three repeated lines in ten words."""
    return (base_failed() | (10 * F.col("n_symbols") > F.col("n_words"))
            | (F.col("word_chars") < 2 * F.col("n_words"))
            | (F.col("word_chars") > 20 * F.col("n_words"))
            | (10 * F.col("n_dup_lines") > 3 * F.col("n_words")))


def host_rates(judged: DataFrame, host: str) -> DataFrame:
    """Documents, failures and shrunk failure rate of every host.

    The beta prior has the overall failure rate as its mean. Its strength, a number of documents,
    comes from how much the hosts' rates differ beyond what chance explains (moment estimate for
    a beta-binomial). Hosts that differ no more than by chance all get the overall rate.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), F.count_if("rule_failed").alias("n_failed"))
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n_docs").alias("docs"),
                      F.sum("n_failed").alias("failed"),
                      F.sum(F.col("n_docs").cast("double") ** 2).alias("squares"),
                      F.sum(F.col("n_failed").cast("double") ** 2 / F.col("n_docs")).alias("spread")
                      ).first()
    docs, mean, strength = total["docs"] or 0, 0.0, 0.0
    if docs:
        mean = total["failed"] / docs
        chance = mean * (1 - mean)
        between = total["spread"] - docs * mean ** 2 - chance * (total["hosts"] - 1)
        room = chance * (docs - total["squares"] / docs - (total["hosts"] - 1))
        likeness = min(max(between / room, 0.0), 1.0) if room > 0 else 0.0
        strength = 1 / likeness - 1 if likeness > 1 / (1 + 1e3 * docs) else 1e3 * docs
    return hosts.withColumn("host_rate", (F.col("n_failed") + mean * strength)
                            / (F.col("n_docs") + strength))


def judge(measured: DataFrame, host: str, host_limit: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``rule_failed``, ``host_rate`` and ``kept`` to measured documents.

    ``measured`` has the columns of :func:`measures`. A missing host is a host of its own.
    """
    judged = written(measured.withColumns({"base_failed": base_failed(),
                                           "rule_failed": rule_failed()}), "quality-measures")
    rates = written(host_rates(judged, host), "quality-hosts").select(
        F.col("host").alias("_host"), F.col("host_rate").alias("_host_rate"))
    return (judged.join(rates, judged[host].eqNullSafe(F.col("_host")))
            .withColumn("host_rate", F.col("_host_rate"))
            .withColumn("kept", ~F.col("rule_failed") & (F.col("host_rate") < host_limit))
            .drop("_host", "_host_rate"))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of :func:`measures`; columns of the same names are replaced."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return (docs.withColumn("_measures", measures(F.col(text)))
            .withColumns({name: F.col("_measures")[name] for name in names}).drop("_measures"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, columns unchanged."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text", F.col("source").alias("host"))
    return judge(with_measures(whole).drop("text"), "host").where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document of ``documents``; its source is its host."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return judge(with_measures(docs).drop("text"), "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule_failed", "source", "host_rate")
