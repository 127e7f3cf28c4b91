"""Web request threat jobs over the ``web_requests`` table of a data folder.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. The full job,
``web_threat_report``, is one plan with two branches over the same scan:

* the wide branch (all columns) runs the per-request detectors - projections only,
  no shuffle;
* the narrow branch (client, event time) computes trailing request rates on time-bucketed
  partitions and reduces them to the small set of flooding clients, which is joined back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.dates import parse_event_time, trunc_seconds
from vigil.functions.text import html_unescape, null_if_token_sql, percent_decode, sanitize
from vigil.functions.words import let
from vigil.operators import bursts, detect, evidence, hunting, labels, sketches
from vigil.operators.addresses import with_ip_profile
from vigil.operators.components import connected_components
from vigil.plans import honeypot
from vigil.session import work_dir, written
from vigil.sources.logs import load_request_log, read_table
from vigil.sources.sinks import write_report_csv

log = logging.getLogger(__name__)

LOG_COLUMNS = [
    "ident", "timestamp", "unixTimestamp", "source_ip", "actual_ip", "destination_ip",
    "destination_ip_num", "destination_port", "protocol", "country", "country_code",
    "Latitude", "Longitude", "asn_code", "asn", "filename", "User_Agent",
    "X_Forwarded_For", "request_raw", "request_url",
]
CSRF_COLUMNS = ["state_changing", "missing_csrf_token", "missing_origin_or_referer",
                "referer_mismatch", "csrf_suspected", "url"]
DETAILED_COLUMNS = (LOG_COLUMNS + labels.XSS_FLAGS + labels.SQLI_FLAGS + CSRF_COLUMNS
                    + ["ddos_flag", "forceful_browsing", "threats_detected_label",
                       "threats_detected"])


# ---------------------------------------------------------------------------------------
# loading and preparation
# ---------------------------------------------------------------------------------------

def request_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with null-like text turned into nulls, every column text."""
    return load_request_log(read_table(spark, data_dir, "web_requests"))


def requests_with_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded requests that have a URL (the input of every detector).

    A null raw URL stays null after null-token mapping, so that test is applied to the
    raw column first, where the Parquet scan can use it.
    """
    raw = read_table(spark, data_dir, "web_requests").where(F.col("request_url").isNotNull())
    return load_request_log(raw).where(F.col("request_url").isNotNull())


def request_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL and raw request with quote, comment and separator tokens removed."""
    df = requests_with_url(spark, data_dir)
    return df.select("ident", sanitize(F.col("request_url")).alias("url_clean"),
                     sanitize(F.col("request_raw")).alias("raw_clean"))


def request_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL percent-decoded once, and that with HTML character references decoded."""
    df = requests_with_url(spark, data_dir).select("ident", "request_url")
    df = df.withColumn("url_decoded", percent_decode(F.col("request_url")))
    return df.withColumn("url_unescaped", html_unescape(F.col("url_decoded")))


def request_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time text parsed as UTC; anything malformed is null."""
    df = request_log_load(spark, data_dir).select("ident", "timestamp")
    return df.withColumn("event_time", parse_event_time(F.col("timestamp")))


def request_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method, URL and header map of each sanitized raw request line."""
    df = requests_with_url(spark, data_dir)
    parsed = detect.parse_request_line(sanitize(F.col("request_raw")))
    return df.select("ident", parsed.alias("p")).select("ident", "p.method", "p.url", "p.headers")


# ---------------------------------------------------------------------------------------
# detectors on the URL as given
# ---------------------------------------------------------------------------------------

def request_sqli_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = requests_with_url(spark, data_dir)
    flags = detect.sqli_flags(F.col("request_url"))
    return df.select("ident", *[v.alias(k) for k, v in flags.items()])


def request_xss_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = detect.request_forms(requests_with_url(spark, data_dir).select("ident", "request_url"))
    flags = detect.xss_flags(F.col("url_unescaped"))
    return df.select("ident", *[v.alias(k) for k, v in flags.items()])


def _decoded_flags(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    df = requests_with_url(spark, data_dir).select("ident", "request_url")
    df = df.withColumn("_dec", percent_decode(F.col("request_url")))
    flags = fn(F.col("_dec"))
    return df.select("ident", *[v.alias(k) for k, v in flags.items()])


def request_traversal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded_flags(spark, data_dir, detect.traversal_flags)


def request_exploit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded_flags(spark, data_dir, detect.exploit_flags)


def request_forced_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded_flags(spark, data_dir, detect.forced_browsing_flags)


def request_csrf_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = requests_with_url(spark, data_dir).select("ident", "request_raw")
    return detect.with_csrf(df, "request_raw", clean=True).select("ident", *CSRF_COLUMNS)


# ---------------------------------------------------------------------------------------
# bursts
# ---------------------------------------------------------------------------------------

def request_rates(df: DataFrame, *, window_seconds: int = bursts.DEFAULT_WINDOW_SECONDS,
                  bucket_seconds: int = bursts.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Trailing request counts per client for loaded requests with a URL."""
    df = df.select("ident", "actual_ip",
                   parse_event_time(F.col("timestamp")).alias("event_time"))
    return bursts.trailing_counts(df, "actual_ip", "event_time",
                                  window_seconds=window_seconds,
                                  bucket_seconds=bucket_seconds)


def request_rate_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client in the trailing 60 seconds, for each timed request."""
    return request_rates(requests_with_url(spark, data_dir)).select(
        "ident", "actual_ip", "event_time", "req_per_window")


def offender_ips(df: DataFrame, *, window_seconds: int = bursts.DEFAULT_WINDOW_SECONDS,
                 threshold: int = bursts.DEFAULT_THRESHOLD) -> DataFrame:
    rates = request_rates(df.select("ident", "actual_ip", "timestamp"),
                          window_seconds=window_seconds)
    return bursts.offenders(rates, "actual_ip", threshold=threshold)


def ddos_offender_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that ever send 50 requests within 60 seconds, with their peak count."""
    return offender_ips(requests_with_url(spark, data_dir))


# ---------------------------------------------------------------------------------------
# labels and reports
# ---------------------------------------------------------------------------------------

def request_flags(df: DataFrame, *, extended: bool = False) -> DataFrame:
    """All per-request detector flags beside each request (no flood rule).

    Detectors read the sanitized URL; with ``extended`` the traversal and exploit rules
    also run on the unsanitized URL. Every flag is a projection: no shuffle, and the
    function works on streaming DataFrames too.
    """
    flagged = df.withColumn("_url_clean", sanitize(F.col("request_url")))
    flagged = flagged.withColumn("_dec", percent_decode(F.col("_url_clean")))
    flagged = flagged.withColumn("_unesc", html_unescape(F.col("_dec")))
    cols = {}
    cols.update(detect.xss_flags(F.col("_unesc")))
    cols.update(detect.sqli_flags(F.col("_url_clean"), F.col("_dec")))
    cols.update(detect.forced_browsing_flags(F.col("_dec")))
    flagged = flagged.withColumns(cols)
    flagged = detect.with_csrf(flagged, "request_raw", clean=True)
    if extended:
        flagged = flagged.withColumn("_raw_dec", percent_decode(F.col("request_url")))
        extra = {}
        extra.update(detect.traversal_flags(F.col("_raw_dec")))
        extra.update(detect.exploit_flags(F.col("_raw_dec")))
        flagged = flagged.withColumns(extra)
    return flagged.drop("_url_clean", "_dec", "_unesc", "_raw_dec")


def detect_threats(df: DataFrame, *, extended: bool = False,
                   window_seconds: int = bursts.DEFAULT_WINDOW_SECONDS,
                   threshold: int = bursts.DEFAULT_THRESHOLD) -> DataFrame:
    """All detector flags, the flood flag and the labels beside each request.

    ``df`` is the loaded log with a URL. The flood branch reads only client and time,
    reduces them to the (small) set of flooding clients and joins that back.
    """
    timed = df.select("actual_ip", parse_event_time(F.col("timestamp")).alias("event_time"))
    flooding = bursts.offender_keys(timed, "actual_ip", "event_time",
                                    window_seconds=window_seconds, threshold=threshold)
    flagged = bursts.flag_offenders(df, flooding, "actual_ip")
    flagged = request_flags(flagged, extended=extended)
    rules = labels.EXTENDED_LABEL_RULES if extended else labels.LABEL_RULES
    return labels.with_labels(flagged, rules)


def labelled_requests(spark: SparkSession, data_dir: str, *, extended: bool = False) -> DataFrame:
    return detect_threats(requests_with_url(spark, data_dir), extended=extended)


def request_threat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threat labels of every request (sanitized detectors plus the flood rule)."""
    return labelled_requests(spark, data_dir).select(
        "ident", "threats_detected_label", "threats_detected")


def request_threat_labels_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """As request_threat_labels, plus TRAVERSAL and EXPLOIT from the unsanitized URL."""
    return labelled_requests(spark, data_dir, extended=True).select(
        "ident", "threats_detected_label", "threats_detected")


def threat_report_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled request with its log columns, all detector flags and its label.

    The report is also written as CSV to a fresh folder below the checkpoint folder.
    """
    report = written(labels.keep_labelled(labelled_requests(spark, data_dir))
                     .select(*DETAILED_COLUMNS), "labelled-requests")
    write_report_csv(report, work_dir(spark, "threat_report_detailed"))
    return report


def threat_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that each labelling rule flags, those it flags alone, and their clients.

    Counting per rule and client first keeps the distinct clients out of any single task.
    """
    rules = [(flag, label) for label, flags in labels.LABEL_RULES.items() for flag in flags]
    raised = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(flag)) for flag, _ in rules]))
    flags = let(raised, lambda all_flags: F.transform(all_flags, lambda flag: F.struct(
        flag.alias("flag"), (F.size(all_flags) == 1).alias("alone"))))
    per_client = (labelled_requests(spark, data_dir).select("actual_ip", F.explode(flags).alias("raised"))
                  .groupBy("raised.flag", "actual_ip")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if("raised.alone").alias("sole")))
    counts = per_client.groupBy("flag").agg(
        F.sum("n").alias("requests"), F.sum("sole").alias("sole_requests"), F.count("actual_ip").alias("clients"))
    return (spark.createDataFrame(rules, "flag string, label string").join(counts, "flag", "left")
            .na.fill(0, ["requests", "sole_requests", "clients"]))


def report_by_rules(df: DataFrame, rules: list[tuple[str, str, str, str]], *,
                    window_seconds: int = bursts.DEFAULT_WINDOW_SECONDS,
                    threshold: int = bursts.DEFAULT_THRESHOLD) -> DataFrame:
    """Requests that the caller's own rules or the flood rule flag, with flags and labels.

    ``rules`` are (flag, column, pattern, label). A flag is true where the regular expression occurs
    in the column, in any case. Of rules with the same flag the first counts. ``df`` is the loaded log
    with a URL; ``ddos_flag`` marks all requests of clients that reach ``threshold`` in the window.
    """
    flags, label_rules = {}, {"DDOS": ["ddos_flag"]}
    for flag, column, pattern, label in rules:
        if flag == "ddos_flag":
            raise ValueError("ddos_flag is the name of the flood rule")
        if flag not in flags:
            flags[flag] = F.coalesce(F.col(column).rlike(f"(?iu){pattern}"), F.lit(False))
            label_rules.setdefault(label, []).append(flag)
    timed = df.select("actual_ip", parse_event_time(F.col("timestamp")).alias("event_time"))
    flooding = bursts.offender_keys(
        timed, "actual_ip", "event_time", window_seconds=window_seconds, threshold=threshold,
        bucket_seconds=max(window_seconds, bursts.DEFAULT_BUCKET_SECONDS))
    flagged = bursts.flag_offenders(
        df.select("ident", "actual_ip", *[value.alias(flag) for flag, value in flags.items()]),
        flooding, "actual_ip")
    return labels.keep_labelled(labels.with_labels(flagged, label_rules)).select(
        "ident", *flags, "ddos_flag", "threats_detected_label")


SCANNER_RULES = [("scanner", "User_Agent", "scanbot|sqlprobe", "SCAN"),
                 ("odd_file", "filename", "union|drop|0x", "FILE"),
                 ("scanner", "request_url", "admin", "ADMIN")]


def threat_report_own_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of scanners, for odd files, or from clients with 60 requests in five minutes."""
    return report_by_rules(requests_with_url(spark, data_dir), SCANNER_RULES,
                           window_seconds=300, threshold=60)


def ddos_offender_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The times during which a client sends 50 requests within 60 seconds, with the peak."""
    df = requests_with_url(spark, data_dir)
    timed = df.select("actual_ip", parse_event_time(F.col("timestamp")).alias("event_time"))
    return bursts.flood_spans(timed, "actual_ip", "event_time")


def request_threat_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last event time and requests of each client address and threat kind."""
    df = labelled_requests(spark, data_dir).select(
        "actual_ip", parse_event_time(F.col("timestamp")).alias("event_time"),
        "threats_detected_label", "threats_detected")
    return labels.explode_labels(df).groupBy("actual_ip", "label").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("requests"))


def run_web_threat_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The whole web threat job: detect, then write the detailed and summary reports.

    The labelled requests are checkpointed once to the shared checkpoint folder, so both
    CSV reports and the count read the same materialized rows instead of re-running the
    detectors. Returns the summary (``ident``, ``threats_detected_label``).
    """
    labelled = (labels.keep_labelled(labelled_requests(spark, data_dir))
                .select(*DETAILED_COLUMNS)).checkpoint(eager=True)
    write_report_csv(labelled, f"{out_dir}/detailed")
    summary = labelled.select("ident", "threats_detected_label")
    write_report_csv(summary, f"{out_dir}/summary")
    log.info("web threat report: %d threats found", labelled.count())
    return summary


def web_threat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the web threat job into a fresh folder and return its summary report."""
    return run_web_threat_report(spark, data_dir, work_dir(spark, "web_threat_report"))


# ---------------------------------------------------------------------------------------
# attack payloads
# ---------------------------------------------------------------------------------------

def attack_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL and client of every request that is labelled as SQL injection or cross-site scripting."""
    found = F.arrays_overlap(F.split("threats_detected_label", r" \| "), F.array(F.lit("SQLi"), F.lit("XSS")))
    return labels.keep_where(labelled_requests(spark, data_dir).select(
        "request_url", "actual_ip", "threats_detected_label"), found).select("request_url", "actual_ip")


def attack_string_hunt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attack URL with the raw requests that hold it, and those whose logged URL hides it."""
    strings = written(attack_payloads(spark, data_dir).select(F.col("request_url").alias("attack_string")).distinct(),
                      "attack-strings")
    log_rows = request_log_load(spark, data_dir).select("request_raw", "request_url", "actual_ip")
    hidden = ~F.coalesce(F.contains("request_url", "attack_string"), F.lit(False))
    per_client = (hunting.find_strings(log_rows, "request_raw", strings, "attack_string")
                  .groupBy("attack_string", "actual_ip")
                  .agg(F.count(F.lit(1)).alias("requests"), F.count_if(hidden).alias("hidden")))
    counts = per_client.groupBy("attack_string").agg(
        F.sum("requests").alias("requests"), F.count("actual_ip").alias("clients"), F.sum("hidden").alias("hidden"))
    return strings.join(counts, "attack_string", "left").na.fill(0)


def campaigns(payloads: DataFrame, most_senders: int = 10) -> DataFrame:
    """Clients connected by rare payloads: ``actual_ip, campaign, clients, payloads``.

    ``payloads`` has ``request_url`` and ``actual_ip``. A payload with 2 to ``most_senders`` clients links them;
    one that is sent more widely links nobody. A campaign is named after its first client.
    """
    sent = written(payloads.where("request_url IS NOT NULL AND actual_ip IS NOT NULL").distinct(), "payload-clients")
    links = (sent.groupBy("request_url").agg(F.count(F.lit(1)).alias("senders"), F.min("actual_ip").alias("first"))
             .where(F.col("senders").between(2, most_senders)))
    linked = written(sent.join(links, "request_url").select("request_url", "first", "actual_ip"), "payload-links")
    members = connected_components(linked.select("first", "actual_ip")).toDF("actual_ip", "campaign")
    clients = members.groupBy("campaign").agg(F.count(F.lit(1)).alias("clients"))
    shared = (linked.select("request_url", F.col("first").alias("actual_ip")).distinct().join(members, "actual_ip")
              .groupBy("campaign").agg(F.count(F.lit(1)).alias("payloads")))
    return members.join(clients, "campaign").join(shared, "campaign").select(
        "actual_ip", "campaign", "clients", "payloads")


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of clients that share rare injection or scripting payloads, directly or through others."""
    return campaigns(attack_payloads(spark, data_dir))


# ---------------------------------------------------------------------------------------
# roll-ups over the labels
# ---------------------------------------------------------------------------------------

def threat_label_counts_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled requests per client address and threat kind."""
    df = labelled_requests(spark, data_dir).select(
        "actual_ip", "threats_detected_label", "threats_detected")
    return (labels.explode_labels(df).groupBy("actual_ip", "label")
            .agg(F.count(F.lit(1)).alias("requests")))


def threat_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled requests per event hour (UTC) and threat kind."""
    df = labelled_requests(spark, data_dir).select(
        "timestamp", "threats_detected_label", "threats_detected")
    df = labels.explode_labels(df).withColumn("event_time", parse_event_time(F.col("timestamp")))
    return (df.where(F.col("event_time").isNotNull())
            .groupBy(trunc_seconds(F.col("event_time"), 3600).alias("hour"), "label")
            .agg(F.count(F.lit(1)).alias("requests")))


def client_threat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and labelled requests per non-null client address."""
    df = labelled_requests(spark, data_dir).select("actual_ip", "threats_detected")
    return (df.where(F.col("actual_ip").isNotNull()).groupBy("actual_ip")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("threats_detected").cast("long").alias("threat_requests")))


def log_ip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client addresses with request counts and their IPv4 profile."""
    return with_ip_profile(client_threat_counts(spark, data_dir), "actual_ip").select(
        "actual_ip", "requests", "threat_requests", "valid", "ip_class", "is_private",
        "ip_number")


# ---------------------------------------------------------------------------------------
# SQL injection evidence in the file name and raw request
# ---------------------------------------------------------------------------------------

def sqli_evidence_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of SQL injection evidence in each request's file name and raw request."""
    return evidence.evidence_items(request_log_load(spark, data_dir))


def sqli_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request carries any SQL injection evidence."""
    df = request_log_load(spark, data_dir).select("ident", *evidence.EVIDENCE_FIELDS)
    return evidence.verdict(df).select("ident", "sql_injection")


def sqli_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests matched by each SQL injection rule, with its attack type."""
    return evidence.rule_counts(sqli_evidence_items(spark, data_dir))


def sqli_evidence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with SQL injection evidence: client, URL and the attack types found."""
    df = request_log_load(spark, data_dir).select(
        "ident", "actual_ip", "request_url", *evidence.EVIDENCE_FIELDS)
    return (labels.keep_where(evidence.flag_sources(df), F.col("sqli_flag_source").isNotNull())
            .select("ident", "actual_ip", "request_url", "sqli_flag_source"))


def approx_request_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of trailing-minute request rates."""
    return sketches.quantiles(request_rate_window(spark, data_dir), "req_per_window",
                              [0.5, 0.9, 0.99])


# ---------------------------------------------------------------------------------------
# honeypot attackers seen in the web log
# ---------------------------------------------------------------------------------------

def attacker_cross_profile(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top honeypot attackers with their web request and threat counts and address profile.

    The web log is first narrowed to the ranked addresses (a semi join against at most
    ``k`` rows); flood detection needs only each address's own requests, so labelling the
    narrowed log gives the same labels as labelling the whole log.
    """
    actors = (honeypot.rank_connections(honeypot.connection_log_trim(spark, data_dir), k)
              .where(F.col("ranking") == "actors")
              .select("rank", F.col("key").alias("ip"), F.col("n").alias("connections")))
    web_rows = requests_with_url(spark, data_dir)
    narrowed = web_rows.join(F.broadcast(actors.select(F.col("ip").alias("actual_ip"))),
                             "actual_ip", "left_semi")
    counts = (detect_threats(narrowed).groupBy("actual_ip")
              .agg(F.count(F.lit(1)).alias("web_requests"),
                   F.sum("threats_detected").cast("long").alias("threat_requests")))
    joined = actors.join(counts, actors["ip"] == counts["actual_ip"], "left")
    return with_ip_profile(joined, "ip").select(
        "rank", "ip", "connections",
        F.coalesce("web_requests", F.lit(0)).cast("long").alias("web_requests"),
        F.coalesce("threat_requests", F.lit(0)).cast("long").alias("threat_requests"),
        "ip_class", "is_private")


# ---------------------------------------------------------------------------------------
# Reference SQL (standard SQL with regex and window functions over ``web_requests``)
# ---------------------------------------------------------------------------------------

LOADED_REQUESTS_SQL = "SELECT " + ", ".join(null_if_token_sql(c) for c in LOG_COLUMNS) + " FROM web_requests"
_TIME_PATTERN_SQL = (r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]{1,6})?)"
                     r"|T([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]{1,6})?)Z?)")


def _time_group_sql(i: int) -> str:
    return f"regexp_extract(timestamp, '^{_TIME_PATTERN_SQL}$', {i})"


_EVENT_TIME_SQL = f"""CASE WHEN regexp_full_match(timestamp, '{_TIME_PATTERN_SQL}') THEN try(make_timestamp(
    CAST({_time_group_sql(1)} AS BIGINT), CAST({_time_group_sql(2)} AS BIGINT), CAST({_time_group_sql(3)} AS BIGINT),
    CAST(coalesce(nullif({_time_group_sql(4)}, ''), {_time_group_sql(7)}) AS BIGINT),
    CAST(coalesce(nullif({_time_group_sql(5)}, ''), {_time_group_sql(8)}) AS BIGINT),
    CAST(coalesce(nullif({_time_group_sql(6)}, ''), {_time_group_sql(9)}) AS DOUBLE))) END"""
EVENT_TIMES_SQL = f"SELECT ident, timestamp, {_EVENT_TIME_SQL} AS event_time FROM ({LOADED_REQUESTS_SQL}) AS r"
TRAILING_RATES_SQL = f"""
WITH timed AS (
  SELECT ident, actual_ip, {_EVENT_TIME_SQL} AS event_time
  FROM ({LOADED_REQUESTS_SQL}) AS r WHERE request_url IS NOT NULL)
SELECT ident, actual_ip, event_time,
  count(*) OVER (PARTITION BY actual_ip ORDER BY event_time
                 RANGE BETWEEN INTERVAL 59999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS req_per_window
FROM timed WHERE actual_ip IS NOT NULL AND event_time IS NOT NULL
"""
OFFENDERS_SQL = f"""
SELECT actual_ip, max(req_per_window) AS peak_per_window
FROM ({TRAILING_RATES_SQL}) AS rates GROUP BY actual_ip HAVING max(req_per_window) >= 50
"""
