"""Allow and block web addresses, with decisions that reach all names of a page.

Rules name a host and the start of a path. A page without a rule of its own takes part in the
decisions for its aliases: addresses that redirect to one another or name one another as canonical
form a component, and a block of one member blocks the others, unless a member is explicitly allowed.

Addresses that differ only in scheme, fragment, tracking parameters, a closing slash or a leading
``www.`` or ``m.`` count as one from the start.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vigil.operators.components import connected_components
from vigil.session import written

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))

_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as a struct of ``rule`` and ``verdict``; else null.

    A rule is a verdict and a host with the start of a path. It fits the host, its subdomains, and
    all paths that start like its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda x: (len(x[1]), x[1])):
        domain, start = rule.split("/", 1)
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_key(url: Column) -> Column:
    """One name for the addresses of a page that differ only in form; null without ``://``."""
    host = F.regexp_replace(url_host(url), r"\A(?:www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"/\z", "")
    query = F.regexp_extract(url, r"(?s)\A[^?#]*\?([^#]*)", 1)
    own = F.array_join(F.filter(F.split(query, "&"), lambda x: ~x.rlike(r"\A(?:utm_\w+|gclid|fbclid|ref)=")), "&")
    return F.when(url.contains("://"), F.concat(host, path, F.lit("?"), own))


@F.pandas_udf(StringType())
def _target(url: pd.Series, canonical: pd.Series, refresh: pd.Series) -> pd.Series:
    """The absolute address that a link or refresh element of a page names."""
    def target(base: str, *elements: str) -> str | None:
        for element, form in zip(elements, (r"\bhref\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", r"\burl\s*=\s*([^\"'>]+)")):
            if element and (found := re.search(form, element, re.I)):
                try:
                    return urljoin(base, html.unescape(found[1].strip("\"' ")))
                except ValueError:
                    return None
        return None
    return pd.Series([target(*x) for x in zip(url, canonical, refresh)], dtype=object)


def page_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` of canonical links and immediate redirects in the pages' markup."""
    elements = pages.where("url IS NOT NULL AND html IS NOT NULL").select(
        "url", F.regexp_extract("html", _CANONICAL, 0).alias("canonical"),
        F.regexp_extract("html", _REFRESH, 0).alias("refresh")).where("canonical <> '' OR refresh <> ''")
    return elements.select(F.col("url").alias("source"), _target("url", "canonical", "refresh").alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``links`` holds ``source`` and ``target`` addresses of redirects and canonical links. A page's own
    rule decides; otherwise it is blocked if an alias is blocked and none is allowed, and allowed in
    all other cases, a missing or odd address included. Columns of the same names are replaced.
    """
    found = matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url")),
                                "_found": found, "_key": page_key(F.col("url"))})
    edges = written(links.select(page_key(F.col("source")).alias("a"), page_key(F.col("target")).alias("b"))
                    .where("a <> b"), "url-links")
    groups = connected_components(edges).toDF("_key", "_group")
    ruled = judged.select("_key", F.col("_found.verdict").alias("verdict")).where(
        "_key IS NOT NULL AND verdict IS NOT NULL").distinct()
    aliases = (ruled.join(groups, "_key", "left").groupBy(F.coalesce("_group", "_key").alias("_group"))
               .agg(F.min("verdict").alias("_shared")))  # "allow" comes before "block"
    members = groups.union(aliases.join(groups.select("_group").distinct(), "_group", "left_anti")
                           .select("_group", "_group")).join(aliases, "_group")
    shared = written(members.where("_shared = 'block'").select("_key", "_shared"), "url-decisions")
    return (judged.join(shared, "_key", "left")
            .withColumns({"rule": F.col("_found.rule"),
                          "verdict": F.coalesce("_found.verdict", "_shared", F.lit("allow"))})
            .drop("_key", "_found", "_shared"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the addresses of all ``pages``, with the links found in their markup."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages.select("page_id", "url"), page_links(pages)).select(
        "page_id", "host", "path", "rule", "verdict")
