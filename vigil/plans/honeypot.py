"""Honeypot capture jobs over the ``honeypot_log`` table of a data folder.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.ipv4 import ip_number
from vigil.functions.text import null_if_token_sql
from vigil.operators import bursts, rankings, sketches
from vigil.operators.networks import heavy_networks
from vigil.session import work_dir
from vigil.sources.logs import drop_file_trailer, map_null_tokens, read_table

CONNECTION_COLUMNS = ["log_file", "line_no", "ts", "source_ip", "source_port",
                      "destination_ip", "destination_port", "protocol", "bytes_in"]


def connection_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lines with null-like text turned into nulls."""
    return map_null_tokens(read_table(spark, data_dir, "honeypot_log"))


def connection_log_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lines without the last line of each file (the capture trailer)."""
    return drop_file_trailer(connection_log_load(spark, data_dir)).select(*CONNECTION_COLUMNS)


def rank_connections(df: DataFrame, k: int = 10) -> DataFrame:
    """The four honeypot rankings of a trimmed capture log, in one aggregation.

    ``actors`` ranks source addresses, ``protocols`` protocols, and ``ports_named`` /
    ``ports_attacked`` destination ports (the same counts; the first labels ports with
    their service name).
    """
    ranked = rankings.top_k_counts(df, {
        "actors": F.col("source_ip"),
        "ports": F.col("destination_port"),
        "protocols": F.col("protocol"),
    }, k)
    # each port rank is emitted twice (named and plain) from the same single aggregation
    key = F.col("key")
    out = F.when(F.col("ranking") == "ports", F.array(
        F.struct(F.lit("ports_named").alias("ranking"), rankings.port_label(key).alias("label")),
        F.struct(F.lit("ports_attacked").alias("ranking"), key.alias("label")),
    )).otherwise(F.array(F.struct(F.col("ranking").alias("ranking"), key.alias("label"))))
    return (ranked.select(F.explode(out).alias("o"), "rank", "key", "n")
                  .select(F.col("o.ranking").alias("ranking"), "rank", "key",
                          F.col("o.label").alias("label"), "n"))


def honeypot_top_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 source addresses, destination ports (named and plain) and protocols."""
    return rank_connections(connection_log_trim(spark, data_dir))


def honeypot_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each source address: connections less than 30 minutes apart."""
    return source_sessions(connection_log_trim(spark, data_dir))


def epoch_micros(text: Column) -> Column:
    """Epoch seconds with up to six decimals as microseconds; null for any other text."""
    readable = text.rlike(r"\A[0-9]+(?:\.[0-9]{1,6})?\z")
    return F.when(readable, (text.try_cast("decimal(24,6)") * 1_000_000).try_cast("bigint"))


def source_sessions(df: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split connections of each source at gaps of ``gap_seconds`` or more.

    Rows without an address or a readable epoch time are left out.
    """
    rows = (df.select("source_ip", "destination_port", epoch_micros(F.col("ts")).alias("start"))
            .where("source_ip IS NOT NULL AND start IS NOT NULL")
            .withColumn("reach", F.col("start") + F.lit(gap_seconds * 1_000_000 - 1)))
    found = bursts.merged_stretches(
        rows, "source_ip",
        {"last": F.max("start"), "connections": F.count(F.lit(1)), "ports": F.collect_set("destination_port")},
        {"last": F.max("last"), "connections": F.sum("connections"),
         "ports": F.array_distinct(F.flatten(F.collect_list("ports")))})
    return found.select("source_ip", F.timestamp_micros("start").alias("session_start"),
                        F.timestamp_micros("last").alias("session_end"), "connections",
                        F.size("ports").cast("long").alias("distinct_ports"))


def honeypot_heavy_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Networks from /32 to /8 that bring a 500th of all connections beyond their reported parts."""
    counts = (connection_log_trim(spark, data_dir).groupBy(ip_number(F.trim("source_ip")).alias("number"))
              .agg(F.count(F.lit(1)).alias("events")).where("number IS NOT NULL"))
    return heavy_networks(counts, parts=500)


def add_reach_days(connections: DataFrame, table: str) -> None:
    """Add each day's sources per port to the Parquet table ``table``, without reading what it holds.

    Days may come late, in any order and in several loads.
    """
    day = F.date_from_unix_date(F.floor(epoch_micros(F.col("ts")) / F.lit(86_400_000_000)).cast("int"))
    timed = connections.select(day.alias("day"), "destination_port", "source_ip").dropna()
    (sketches.daily_sketches(timed, "day", "destination_port", "source_ip")
     .write.mode("append").partitionBy("day").parquet(table))


def rolling_reach(spark: SparkSession, table: str, days: int = 3) -> DataFrame:
    """Distinct sources per port in the ``days`` up to each day, from the daily summaries alone."""
    daily = spark.read.schema("destination_port string, sketch binary, day date").parquet(table)
    return sketches.distinct_over_days(daily, "day", "destination_port", days, "distinct_sources")


def honeypot_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the capture log by day and port, and report each port's sources in any three days."""
    table = work_dir(spark, "port-reach")
    add_reach_days(connection_log_trim(spark, data_dir), table)
    return rolling_reach(spark, table)


def approx_distinct_sources_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct source addresses per destination port."""
    return sketches.distinct_per_group(connection_log_trim(spark, data_dir), "destination_port",
                                       "source_ip", "distinct_sources")


def approx_top_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest source addresses estimated with a frequent-items sketch."""
    top = sketches.heavy_hitters(connection_log_trim(spark, data_dir), "source_ip", 10)
    return top.select("rank", F.col("value").alias("ip"), "est")


# Reference SQL (standard SQL over the table ``honeypot_log``): the trimmed capture log,
# and the four rankings computed from it.
_LOADED_CONNECTIONS = ", ".join(
    ["log_file", "line_no"] + [null_if_token_sql(c) for c in CONNECTION_COLUMNS[2:]])
TRIMMED_CONNECTIONS_SQL = f"""
WITH loaded AS (SELECT {_LOADED_CONNECTIONS} FROM honeypot_log),
last_line AS (SELECT log_file, max(line_no) AS line_no FROM honeypot_log GROUP BY log_file)
SELECT l.* FROM loaded l
WHERE NOT EXISTS (SELECT 1 FROM last_line t WHERE t.log_file = l.log_file AND t.line_no = l.line_no)
"""
_PORT_NAME_CASE = "CASE key " + " ".join(
    f"WHEN '{port}' THEN '{name}'" for port, name in rankings.PORT_NAMES.items()) + " END"
CONNECTION_RANKINGS_SQL = f"""
WITH t AS ({TRIMMED_CONNECTIONS_SQL}),
counts AS (
  SELECT 'actors' AS ranking, source_ip AS key, count(*) AS n FROM t WHERE source_ip IS NOT NULL GROUP BY source_ip
  UNION ALL
  SELECT 'protocols', protocol, count(*) FROM t WHERE protocol IS NOT NULL GROUP BY protocol
  UNION ALL
  SELECT 'ports', destination_port, count(*) FROM t WHERE destination_port IS NOT NULL GROUP BY destination_port),
ranked AS (
  SELECT ranking, key, n, CAST(row_number() OVER (PARTITION BY ranking ORDER BY n DESC, key) AS INTEGER) AS rank
  FROM counts)
SELECT ranking, rank, key, key AS label, n FROM ranked WHERE rank <= 10 AND ranking <> 'ports'
UNION ALL
SELECT 'ports_attacked', rank, key, key, n FROM ranked WHERE rank <= 10 AND ranking = 'ports'
UNION ALL
SELECT 'ports_named', rank, key, key || ' (' || coalesce({_PORT_NAME_CASE}, 'Unknown') || ')', n
FROM ranked WHERE rank <= 10 AND ranking = 'ports'
"""
