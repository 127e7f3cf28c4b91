"""Address profiling and access-log jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.dates import parse_access_time
from vigil.operators import patterns
from vigil.operators.addresses import ip_profile
from vigil.sources.logs import parse_access_log, read_table


def ip_address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity, class, mask, private and RFC 1918 membership and number per address."""
    return ip_profile(read_table(spark, data_dir, "ip_addresses"), "ip")


def field_shape_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each collected value is wholly an e-mail address or a dotted quad."""
    df = read_table(spark, data_dir, "ip_addresses").select("ip")
    return patterns.shape_flags(df, "ip")


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log lines parsed into address, date, request and response columns."""
    return parse_access_log(read_table(spark, data_dir, "access_lines")).select(
        "log_file", "line_no", "ip", "date", "method", "path", "protocol", "status", "size")


def top_clients(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most parsed lines and their error (4xx/5xx) share.

    One partial-then-final aggregation per address, then a top-k that keeps ``k`` rows
    per task (``TakeOrderedAndProject``); only the final ``k`` rows are numbered.
    """
    counts = (parsed.groupBy("ip")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count(F.when(F.col("status").rlike("^[45]"), 1)).alias("errors")))
    order = [F.desc("lines"), F.asc("ip")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "ip", "lines", "errors",
                      (F.col("errors") / F.col("lines")).alias("error_share"))


def access_log_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log lines per UTC hour and class of status, such as ``4xx``."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(parse_access_time(F.col("date"))) / 3600) * 3600)
    return (access_log_ingest(spark, data_dir)
            .select(hour.alias("hour"), F.concat(F.substring("status", 1, 1), F.lit("xx")).alias("status_class"))
            .where("hour IS NOT NULL").groupBy("hour", "status_class").agg(F.count(F.lit(1)).alias("lines")))


def access_log_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest access-log clients."""
    return top_clients(access_log_ingest(spark, data_dir))


# Reference SQL (standard SQL with regex functions over the table ``ip_addresses``).
_OCTET_SQL = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IP_NUMBER_SQL = ("(CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536"
                  " + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT))")
_PRIVATE_RANGES_SQL = " OR ".join(
    f"num BETWEEN {lo} AND {hi}" for lo, hi in (
        (0, 16777215), (167772160, 184549375), (2130706432, 2147483647), (2851995648, 2852061183),
        (2886729728, 2887778303), (3221225472, 3221225727), (3221225984, 3221226239),
        (3232235520, 3232301055), (3323068416, 3323199487), (3325256704, 3325256959),
        (3405803776, 3405804031), (4026531840, 4294967295)))
IP_PROFILE_SQL = f"""
WITH v AS (
  SELECT ip, CASE WHEN regexp_full_match(ip, '{_OCTET_SQL}(\\.{_OCTET_SQL}){{3}}') THEN {_IP_NUMBER_SQL} END AS num
  FROM ip_addresses),
c AS (
  SELECT ip, num,
    CASE WHEN num IS NULL THEN 'N/A' WHEN num // 16777216 <= 126 THEN 'A' WHEN num // 16777216 = 127 THEN 'Special'
         WHEN num // 16777216 <= 191 THEN 'B' WHEN num // 16777216 <= 223 THEN 'C'
         WHEN num // 16777216 <= 239 THEN 'D' WHEN num // 16777216 <= 254 THEN 'E' ELSE 'N/A' END AS ip_class
  FROM v)
SELECT ip, ip_class,
  CASE WHEN num IS NULL THEN 'N' ELSE 'Y' END AS valid,
  CASE WHEN ({_PRIVATE_RANGES_SQL}) AND num NOT IN (3221225481, 3221225482) THEN 'Y' ELSE 'N' END AS is_private,
  CASE WHEN num BETWEEN 167772160 AND 184549375 OR num BETWEEN 2886729728 AND 2887778303
            OR num BETWEEN 3232235520 AND 3232301055 THEN 'Y' ELSE 'N' END AS is_rfc1918,
  CASE ip_class WHEN 'A' THEN '255.0.0.0' WHEN 'B' THEN '255.255.0.0' WHEN 'C' THEN '255.255.255.0'
       ELSE 'Not Applicable' END AS default_mask,
  num AS ip_number
FROM c
"""
FIELD_SHAPES_SQL = """
SELECT ip,
  coalesce(regexp_full_match(ip, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}\\n?'), false) AS is_email,
  coalesce(regexp_full_match(ip, '\\p{Nd}{1,3}\\.\\p{Nd}{1,3}\\.\\p{Nd}{1,3}\\.\\p{Nd}{1,3}\\n?'), false) AS is_dotted_quad
FROM ip_addresses
"""
