"""Plain-Python versions of the jobs, row by row, for checking the Spark results.

They read the same Parquet tables with pyarrow and follow each job's definition
directly, with Python's ``re``, ``urllib``, ``html``, ``ipaddress`` and ``datetime``.
"""

from __future__ import annotations

import datetime as dt
import html
import io
import os
import re
import unicodedata
import zipfile
from collections import Counter, defaultdict
from urllib.parse import unquote
from xml.etree import ElementTree

import pyarrow.parquet as pq

NULL_TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def null_map(row: dict) -> dict:
    return {k: (None if isinstance(v, str) and v in NULL_TOKENS else v) for k, v in row.items()}


# ---------------------------------------------------------------------------------------
# documents
# ---------------------------------------------------------------------------------------

def tokens_of(text: str) -> list[str]:
    """Maximal runs of letters, combining marks and decimal digits."""
    out, cur = [], []
    for ch in text or "":
        cat = unicodedata.category(ch)
        if cat.startswith("L") or cat.startswith("M") or cat == "Nd":
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def py_title(name: str) -> str:
    return name.replace("_", " ").replace(".docx", "").title()


def discover(data_dir: str) -> dict[int, dict]:
    out = {}
    for r in table(data_dir, "doc_files"):
        name = r["path"].rsplit("/", 1)[-1]
        if "." not in name:
            continue
        ext = name.rsplit(".", 1)[-1].lower()
        if ext in {"doc", "docx", "pdf", "txt"}:
            out[r["doc_id"]] = {"doc_id": r["doc_id"], "file_name": name, "ext": ext,
                                "title": py_title(name), "length": r["length"],
                                "content": r["content"]}
    return out


def docx_text(data: bytes):
    w = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            root = ElementTree.fromstring(z.read("word/document.xml"))
        body = root.find(f"{w}body")
        return "\n".join("".join(t.text or "" for t in p.iter(f"{w}t")) for p in body.findall(f"{w}p"))
    except Exception:
        return None


def articles(data_dir: str) -> dict[int, dict]:
    out = {}
    for d in discover(data_dir).values():
        if d["ext"] == "txt":
            text = bytes(d["content"]).decode("utf-8", "replace")
        elif d["ext"] in ("docx", "doc"):
            text = docx_text(bytes(d["content"]))
        else:
            continue
        if text is not None:
            out[d["doc_id"]] = {**d, "text": text}
    return out


def lemma_of(data_dir: str) -> dict[str, str]:
    return {r["surface"]: r["lemma"] for r in table(data_dir, "lemma_map")}


def stops(data_dir: str) -> set[str]:
    return {r["word"].lower() for r in table(data_dir, "stop_list")}


def doc_tokens(data_dir: str, arts=None) -> dict[int, list[tuple[str, str]]]:
    arts = arts or articles(data_dir)
    lem = lemma_of(data_dir)
    return {i: [(t.lower(), lem.get(t.lower(), t.lower())) for t in tokens_of(a["text"])]
            for i, a in arts.items()}


def score(tokens: list[str], lex: dict[str, dict]) -> tuple[float, float]:
    ps, ss = [], []
    for i, t in enumerate(tokens):
        e = lex.get(t)
        if not e or e["kind"] != "term":
            continue
        p, s = e["polarity"], e["subjectivity"]
        prev = lex.get(tokens[i - 1]) if i >= 1 else None
        neg_at = i - 1
        if prev and prev["kind"] == "intensifier":
            m = prev["intensity"]
            p = None if p is None or m is None else p * m
            s = None if s is None or m is None else s * m
            neg_at = i - 2
        before = lex.get(tokens[neg_at]) if neg_at >= 0 else None
        if before and before["kind"] == "negator" and p is not None:
            p = p * -0.5
        # a missing score leaves that hit out of that mean only
        if p is not None:
            ps.append(min(max(p, -1.0), 1.0))
        if s is not None:
            ss.append(min(max(s, 0.0), 1.0))
    return (sum(ps) / len(ps) if ps else 0.0), (sum(ss) / len(ss) if ss else 0.0)


def sentiment(data_dir: str, arts=None) -> dict[int, tuple[float, float, float, float]]:
    arts = arts or articles(data_dir)
    lex = {r["word"]: r for r in table(data_dir, "polarity_lexicon")}
    out = {}
    for i, a in arts.items():
        bp, bs = score([t.lower() for t in tokens_of(a["text"])], lex)
        tp, ts = score([t.lower() for t in tokens_of(a["title"])], lex)
        out[i] = (bp, bs, tp, ts)
    return out


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]
_M = "(?:" + "|".join(MONTHS) + ")"
DATE_RE = re.compile(rf"\b(?:{_M} \d{{1,2}}, \d{{4}}|\d{{1,2}} {_M} \d{{4}}|{_M} \d{{4}}"
                     rf"|\d{{4}}-\d{{2}}-\d{{2}}|\d{{2}}/\d{{2}}/\d{{4}}|(?:19|20)\d{{2}})\b", re.I)


def entities(data_dir: str, arts=None) -> set[tuple[int, str, str]]:
    arts = arts or articles(data_dir)
    gaz = defaultdict(list)
    for r in table(data_dir, "entity_gazetteer"):
        key = tuple(t.lower() for t in tokens_of(r["phrase"]))
        if key:
            gaz[key].append((r["phrase"].strip().lower(), r["label"]))
    longest = max(len(k) for k in gaz)
    out = set()
    for i, a in arts.items():
        toks = [t.lower() for t in tokens_of(a["text"])]
        p = 0
        while p < len(toks):
            for n in range(min(longest, len(toks) - p), 0, -1):
                hit = gaz.get(tuple(toks[p:p + n]))
                if hit:
                    out.update((i, text, label) for text, label in hit)
                    p += n
                    break
            else:
                p += 1
        for m in DATE_RE.findall(a["text"]):
            out.add((i, m.lower(), "DATE"))
    return out


ROLE_LABELS = {"who": ["PERSON", "ORG", "NORP"], "where": ["GPE", "LOC", "FAC"],
               "when": ["DATE", "TIME"], "what": ["EVENT", "PRODUCT", "LAW"]}


def roles(data_dir: str, arts=None, ents=None) -> dict[int, dict[str, list[str]]]:
    arts = arts or articles(data_dir)
    ents = ents if ents is not None else entities(data_dir, arts)
    out = {i: {r: [] for r in ROLE_LABELS} for i in arts}
    for doc, text, label in sorted(ents, key=lambda e: (e[0], e[1], e[2])):
        for r, labels in ROLE_LABELS.items():
            if label in labels:
                out[doc][r].append(text)
    return out


def parse_date(text: str):
    forms = [(rf"^({_M}) (\d{{1,2}}), (\d{{4}})$", 3, 1, 2), (rf"^(\d{{1,2}}) ({_M}) (\d{{4}})$", 3, 2, 1),
             (r"^(\d{4})-(\d{2})-(\d{2})$", 1, 2, 3), (r"^(\d{2})/(\d{2})/(\d{4})$", 3, 1, 2),
             (rf"^({_M}) (\d{{4}})$", 2, 1, None), (r"^(\d{4})$", 1, None, None)]
    for pat, y, m, d in forms:
        g = re.match(pat, text)
        if not g:
            continue
        month = 1 if m is None else (MONTHS.index(g.group(m)) + 1 if g.group(m) in MONTHS else int(g.group(m)))
        day = 1 if d is None else int(g.group(d))
        try:
            return dt.date(int(g.group(y)), month, day)
        except ValueError:
            return None
    return None


def timeline(data_dir: str, ents=None) -> dict[int, tuple]:
    ents = ents if ents is not None else entities(data_dir)
    per = defaultdict(list)
    for doc, text, label in ents:
        if label == "DATE" and re.search(r"\d\d", text):
            d = parse_date(text)
            if d is not None:
                per[doc].append((d, text))
    out = {}
    for doc, ds in per.items():
        if len(ds) >= 3:
            lo = min(ds)
            hi = min(ds, key=lambda x: (-x[0].toordinal(), x[1]))
            out[doc] = (len(ds), lo[1], hi[1], lo[0], hi[0])
    return out


def top_tokens(data_dir: str, toks=None, k: int = 10) -> dict[int, list[tuple[str, int]]]:
    toks = toks or doc_tokens(data_dir)
    st = stops(data_dir)
    out = {}
    for doc, ts in toks.items():
        counts, first = Counter(), {}
        for pos, (_, lemma) in enumerate(ts):
            if lemma in st:
                continue
            counts[lemma] += 1
            first.setdefault(lemma, pos)
        ranked = sorted(counts, key=lambda w: (-counts[w], first[w]))[:k]
        if ranked:
            out[doc] = [(w, counts[w]) for w in ranked]
    return out


# ---------------------------------------------------------------------------------------
# request log
# ---------------------------------------------------------------------------------------

SANITIZE = re.compile(r"'|\"|;|\*|/\*|--|#|,|//")


def requests(data_dir: str) -> list[dict]:
    return [null_map(r) for r in table(data_dir, "web_requests")]


def event_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?"
                     r"|T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?Z?)", text, re.ASCII)
    if not m:
        return None
    g = m.groups()
    hh, mm, ss, frac = (g[3], g[4], g[5], g[6]) if g[3] is not None else (g[7], g[8], g[9], g[10])
    try:
        return dt.datetime(int(g[0]), int(g[1]), int(g[2]), int(hh), int(mm), int(ss),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def url_forms(url: str) -> tuple[str, str]:
    dec = unquote(url)
    return dec, html.unescape(dec)
