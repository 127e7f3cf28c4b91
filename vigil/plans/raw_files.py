"""Jobs over folders of raw log files: load them into lasting tables and account for every line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.dates import parse_access_time, parse_event_time
from vigil.plans.honeypot import CONNECTION_COLUMNS, epoch_micros
from vigil.plans.web import LOG_COLUMNS
from vigil.session import small_side, written
from vigil.sources.logs import (ACCESS_LOG_PATTERN, drop_file_trailer, map_null_tokens,
                                parse_access_log, read_tsv_log)


def _append_new(rows: DataFrame, path: str, key: str, by: list[str]) -> DataFrame:
    """Append the rows whose ``key`` the table at ``path`` lacks, once each; return the whole table."""
    reader = rows.sparkSession.read.schema(rows.schema)
    fresh = rows.dropDuplicates([key])
    try:
        fresh = fresh.join(reader.parquet(path).select(key), key, "left_anti").select(*rows.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    # rebalancing gives few files per date and still splits a date that holds most rows
    fresh.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(path)
    return reader.parquet(path)


def load_request_files(spark: SparkSession, files: str, table_dir: str) -> DataFrame:
    """Load tab-separated request logs into the table ``<table_dir>/requests``, divided by event date.

    Every request (``ident``) is in the table once, however often its files are loaded. Rows
    without ``request_url`` or ``ident`` go to ``<table_dir>/quarantine``, equal rows once. Values may
    hold line breaks, so one task reads a file whole; very long logs should come in several files. One load
    at a time may write to a table. Returns the table with all loads so far.
    """
    rows = map_null_tokens(read_tsv_log(spark, files, multiline=True).select(*LOG_COLUMNS))
    event_time = parse_event_time(F.col("timestamp"))
    rows = written(rows.withColumn("event_time", event_time).withColumn(
        "event_date", F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))),
        "request-files")
    usable = F.col("request_url").isNotNull() & F.col("ident").isNotNull()
    unusable = rows.where(~usable).withColumn("row_hash", F.sha2(F.to_json(F.struct(*LOG_COLUMNS)), 256))
    _append_new(unusable, f"{table_dir}/quarantine", "row_hash", ["event_date"])
    return _append_new(rows.where(usable), f"{table_dir}/requests", "ident", ["event_date"])


def file_name(path: Column) -> Column:
    """The last part of a file address."""
    return F.url_decode(F.replace(F.element_at(F.split(path, "/"), -1), F.lit("+"), F.lit("%2B")))


def numbered_lines(spark: SparkSession, folder: str, name: Callable[[Column], Column] = file_name) -> DataFrame:
    """``log_file``, ``line_no`` from 1 and ``line`` of all text files below ``folder``.

    Large files are read in splits. Each split's lines are counted, and the counts of the
    splits before it give the number of its first line, so no file has to pass through one task.
    """
    lines = written(spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")), "file-lines")
    splits = lines.groupBy("path", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("split")) - F.col("n")
    starts = small_side(splits.select("path", "split", (before - F.col("first")).alias("shift")), "file-splits")
    return lines.join(starts, ["path", "split"]).select(
        name(F.col("path")).alias("log_file"), (F.col("id") + F.col("shift") + 1).alias("line_no"), "line")


def audit_log_files(spark: SparkSession, captures: str, access_logs: str, table_dir: str,
                    name: Callable[[Column], Column] = file_name) -> DataFrame:
    """Load capture and access-log files and report what became of the lines of every file.

    Captures are tab-separated with a header; their last line is a trailer. Loaded lines go to the
    tables ``captures`` and ``access`` in ``table_dir``, all others to ``quarantine`` with file
    name and line number. ``table_dir`` must not hold these tables yet. ``name`` turns a file's
    address into its name.
    """
    capture = written(numbered_lines(spark, captures, name).withColumn("line_no", F.col("line_no") - 1),
                      "capture-lines")
    access = written(numbered_lines(spark, access_logs, name), "access-lines")
    value = F.split("line", "\t", -1)
    fields = {c: F.get(value, i) for i, c in enumerate(CONNECTION_COLUMNS[2:])}
    body = drop_file_trailer(capture).where("line_no > 0")
    connections = map_null_tokens(body.withColumns(fields).drop("line"), list(fields))
    last = small_side(capture.groupBy("log_file").agg(F.max("line_no").alias("line_no")), "last-lines")
    trailers = capture.join(last, ["log_file", "line_no"])
    unparsed = access.where(~F.col("line").rlike(ACCESS_LOG_PATTERN))
    connections.write.parquet(f"{table_dir}/captures")
    parse_access_log(access).write.parquet(f"{table_dir}/access")
    (trailers.where("line_no > 0").select(F.lit("capture").alias("kind"), "log_file", "line_no", "line")
     .union(unparsed.select(F.lit("access"), "log_file", "line_no", "line"))
     .write.parquet(f"{table_dir}/quarantine"))

    def report(kind: str, lines: DataFrame, table: str, time: Column) -> DataFrame:
        loaded = spark.read.parquet(f"{table_dir}/{table}").groupBy("log_file").agg(
            F.count("*").alias("loaded"), F.min(time).alias("first_time"), F.max(time).alias("last_time"))
        count = F.coalesce("loaded", F.lit(0).cast("long"))
        return lines.groupBy("log_file").agg(F.max("line_no").alias("lines")).join(loaded, "log_file", "left").select(
            F.lit(kind).alias("kind"), "log_file", "lines", count.alias("loaded"),
            (F.col("lines") - count).alias("rejected"), "first_time", "last_time")

    return report("capture", capture, "captures", F.timestamp_micros(epoch_micros(F.col("ts")))).union(
        report("access", access, "access", parse_access_time(F.col("date"))))
