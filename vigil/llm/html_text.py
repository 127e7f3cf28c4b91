"""Main text of web pages by the distribution of text over their lines.

Markup is stripped, so that each block of the page becomes one line. The text lengths of the lines are
summed over sliding windows. Where the sum surges, the main text begins; where it dives to nothing, the
text ends, and everything between is kept, short lines included. Text in menus, forms, notices
and the like counts as no text, and so does a line of links outside an article. Where article elements mark
the text, it surges and dives at their ends.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES, SURGE = 3, 86

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|</?([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead title tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ASIDE = frozenset("aside button dialog footer form menu nav select".split())
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Whole names only: "has-sidebar" or "comments-open" describe an element that holds other things too.
_PLACE, _PART = r"(?:(?:site|page|main|top|inline)[-_])?", (
    r"(?:[-_](?:area|banner|bar|block|box|buttons?|container|links|list|menu|notice|section|slot|unit|\d+))?")
_ASIDE_LABEL = re.compile(
    rf"(?<!\S){_PLACE}(?:ads?|advert|adverts|advertisements?|advertising|banner|breadcrumbs?|comments?|consent|cookies?|"
    r"disqus|footer|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|"
    rf"social|sponsor|sponsors|sponsored|subscribe|toolbar|widget|complementary|contentinfo|search){_PART}(?!\S)", re.I)
_HEADER_LABEL = re.compile(rf"(?<!\S){_PLACE}(?:header|masthead){_PART}(?!\S)", re.I)
_AFTER_LABEL = re.compile(r"(?<!\S)(?:comments?|disqus|related|replies)(?:[-_](?:area|list|section))?(?!\S)", re.I)


def _ends(tokens: list[re.Match]) -> list[int]:
    """For each start tag the place of its end tag among the tokens, or their number if it has none."""
    ends, open_tags = [len(tokens)] * len(tokens), {}
    for i, token in enumerate(tokens):
        name = (token[2] or "").lower()
        if token[0][1] != "/":
            open_tags.setdefault(name, []).append(i)
        elif open_tags.get(name):
            ends[open_tags[name].pop()] = i
    return ends


def _next_articles(tokens: list[re.Match]) -> list[int]:
    """For each token the place of the first article that begins after it, or the number of tokens."""
    following, found = len(tokens), []
    for i in range(len(tokens) - 1, -1, -1):
        found.append(following)
        if (tokens[i][2] or "").lower() == "article" and tokens[i][0][1] != "/":
            following = i
    return found[::-1]


def page_lines(page: str) -> list[tuple[str, bool, bool]]:
    """The blocks of a page in order, as (text, whether it can be main text, whether an article holds it).

    An empty line that is not main text stands at either end of an article. What is set aside within
    an article gives no line, so that the text before and after it stays together. An element that
    holds an article is not set aside, except for comments and further stories after the first article.
    Without an end tag, only an element's own text is set aside.
    """
    lines: list[tuple[str, bool, bool]] = []
    parts: list[str] = []
    linked, in_link, any_article, at = 0, False, False, 0
    aside, around = -1, 0  # the token that ends what is set aside, and how many articles are around that
    depth = {"article": 0, "main": 0}
    tokens = list(_TOKEN.finditer(page))
    ends, next_article = _ends(tokens), _next_articles(tokens)

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not (aside >= 0 and around):
            main = aside < 0 and (sum(depth.values()) > 0 or 2 * linked < sum(map(len, parts)))
            lines.append((text, main, main and depth["article"] > 0))
        parts, linked = [], 0

    for i, token in enumerate(tokens):
        text = page[at : token.start()]
        parts.append(text)
        linked += len(text) * in_link
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        closing = token[0][1] == "/"
        if name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        if name in _BLOCKS:
            close()
        if name in depth:
            depth[name] = max(0, depth[name] + (-1 if closing else 1))
            if sum(depth.values()) < around:  # the article ends, and with it all that it holds
                aside, around = -1, 0
            if not (aside >= 0 and around):
                lines.append(("", False, False))
        if aside >= 0:
            if i == aside:
                close()
                aside, around = -1, 0
        elif name == "article":
            any_article = True
        elif not closing and name not in _VOID and name not in ("html", "body", "main"):
            labels = " ".join(x[1].strip("\"'") for x in _LABEL.finditer(token[3]))
            within = sum(depth.values())
            if ((name in _ASIDE or _ASIDE_LABEL.search(labels)
                 or not within and (name == "header" or _HEADER_LABEL.search(labels)))
                    and (any_article and (name in ("aside", "footer", "nav") or _AFTER_LABEL.search(labels))
                         or next_article[i] >= ends[i])):
                close()
                if ends[i] < len(tokens):
                    aside, around = ends[i], within
    parts.append(page[at:])
    close()
    return lines


def main_text(page: str | None) -> str:
    """The main text of a page, blocks joined by an empty line; empty if there is none.

    If articles hold text, each of their lines is enough for a surge and all others count as empty.
    """
    lines = page_lines(page or "")
    if any(in_article for _, _, in_article in lines):
        sizes = [max(SURGE, len(text)) * in_article for text, _, in_article in lines]
    else:
        sizes = [len(text) * main for text, main, _ in lines]
    sums = [sum(sizes[i : i + LINES]) for i in range(len(sizes))]
    surge = min(SURGE, max(sums, default=0))
    kept, start = [], 0
    while start < len(lines):
        end = start
        while end < len(lines) and sizes[end]:
            end += 1
        if any(sum(sizes[i : min(i + LINES, end)]) >= surge for i in range(start, end)):
            kept += [text for text, *_ in lines[start:end]]
        start = end + 1
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Add ``text``, the main text of every page, and ``n_chars``, its length in code points.

    A missing page counts as empty. Columns of the same names are replaced; rows are kept as they are.
    """
    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    return pages.withColumn("text", text(F.col(page))).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
