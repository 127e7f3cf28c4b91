"""The training-data operators against plain Python versions on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vigil.llm import (html_text, language_model, line_dedup, mixing, near_duplicates,
                       nearest_vectors, quality, sentence_pieces, token_files, url_filters)
from vigil.llm.shingles import WordHashes
from vigil.operators.components import connected_components
from vigil.session import work_dir, written

DOCUMENTS = "doc_id bigint, text string, source string, size int"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented prose with copies, near copies, repeated lines, odd white space and odd characters."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    made = ["\n".join(" ".join(rng.choices(words, k=rng.randint(3, 40))) for _ in range(rng.randint(1, 5)))
            for _ in range(60)]
    near = [text.replace(" w", " v", 1) for text in made[:20]]
    return made + made[:10] + near + [
        None, "", " \n\t ", "one", "two  words\r\n", "naïve ▁ 日本語 🎉   <|endoftext|>",
        "spam " * 3000, "#$% &*| <> " * 30, "w1 w2 w3 w4 w5 w6 w7 w8 w9\n" * 3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(edges, nodes) -> dict:
    least = {node: node for node in nodes}
    for _ in nodes:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (50, 60)]
    found = {r.node: r.component for r in
             connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    plain = [(a, b) for a, b in edges if a is not None and a != b]
    assert found == components(plain, {x for edge in plain for x in edge})


def test_mix_meets_targets(docs, empty, texts):
    keyed = docs.withColumns({"n": F.size(quality.words(F.col("text"))), "k": mixing.random_key("doc_id", "text")})
    rows = mixing.mix_sources(keyed, "source", "n", "k").collect()
    assert len(rows) == len(texts)
    sizes, taken, targets, longest = Counter(), Counter(), {}, Counter()
    for r in rows:
        assert 0 <= r.copies <= 2
        sizes[r.source] += r.n
        taken[r.source] += r.n * r.copies
        longest[r.source] = max(longest[r.source], r.n)
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    level = {}
    for (source, target), weight in zip(sorted(targets.items(), key=lambda x: (x[0] is None, x[0] or "")), (3, 1, 2, 3)):
        assert abs(taken[source] - target) <= longest[source] / 2
        assert target <= 2 * sizes[source] + 1e-6
        if target < 2 * sizes[source] - 1e-6:
            level[source] = target / weight
    assert max(level.values()) == pytest.approx(min(level.values()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_documents(empty).count() == 0


def test_quality_measures(docs, empty, texts):
    def repeats(found: list[str]) -> int:
        runs = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        return len({i + k for i in range(len(found) - 7) if runs[tuple(found[i : i + 8])] > 1 for k in range(8)})

    judged = quality.judge(quality.with_measures(docs), "source").collect()
    for r in judged:
        text, found = texts[r.doc_id] or "", words(texts[r.doc_id])
        lines = [line for line in text.split("\n") if words(line)]
        assert (r.n_words, r.word_chars) == (len(found), sum(map(len, found)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), repeats(found))
        assert r.base_failed == (len(found) < 20 or 100 * repeats(found) > 30 * len(found))
        assert not (r.kept and r.base_failed)
    good = quality.good_documents(docs)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == {r.doc_id for r in judged if r.kept}
    assert quality.good_documents(empty).count() == 0


def test_bad_host_is_rejected_and_small_host_is_not(spark):
    good, bad = " ".join(f"a{i}" for i in range(30)), "x"
    rows = [("good", good)] * 90 + [("good", bad)] * 5 + [("bad", bad)] * 45 + [("bad", good)] * 5
    judged = quality.judge(quality.with_measures(spark.createDataFrame(rows, "host string, text string")), "host")
    kept = {(r.host, r.n_words): r.kept for r in judged.collect()}
    assert kept == {("good", 30): True, ("good", 1): False, ("bad", 1): False, ("bad", 30): False}


def assert_same_groups(docs, texts, width, percent):
    """Compare the groups of ``docs`` with those found by comparing all pairs of ``texts``."""
    sets = []
    for text in texts:
        found = [word.encode().lower() for word in words(text)]
        sets.append({tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    truth = components(links, range(len(sets)))
    rows = near_duplicates.near_duplicates(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(x), truth[i], truth[i] == i) for i, x in enumerate(sets)}
    return truth


@pytest.mark.parametrize("list_room, set_room", [(8_192, 2_000_000), (16, 4_000)])
def test_pairs_within_a_large_group_of_similar_texts(spark, monkeypatch, list_room, set_room):
    """Every text shares most of one passage with all others, but only two at a time are near copies."""
    monkeypatch.setattr(near_duplicates, "LIST_ROOM", list_room)
    monkeypatch.setattr(near_duplicates, "SET_ROOM", set_room)
    rng, texts = random.Random(8), []
    passage = [f"p{i}" for i in range(300)]
    for pair in range(60):
        start = rng.randrange(270)
        text = passage[:start] + [f"own{pair}x{i}" for i in range(25)] + passage[start + 25 :]
        texts += [" ".join(text), " ".join(text[:-3] + [f"end{pair}"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    groups = assert_same_groups(docs, texts, 3, 85)
    assert len(set(groups.values())) > 40


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, empty, texts, width, percent):
    assert_same_groups(docs, texts, width, percent)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_postings_are_not_sent_through_the_driver(spark, capsys):
    rows = [(i, [i % 3] * near_duplicates.COORDINATES) for i in range(9)]
    classes = written(spark.createDataFrame(rows, "doc_id bigint, signature array<int>"), "test-classes")
    postings = near_duplicates.rare_postings(classes, 20)
    postings.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert postings.count() == 9 * (near_duplicates.COORDINATES - 20 + 1)


def test_classes_are_not_sent_through_the_driver(spark, capsys):
    docs = spark.createDataFrame([(i, f"text number {i % 5}") for i in range(9)], "doc_id bigint, text string")
    found = near_duplicates.near_duplicates(docs)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 5 for i in range(9)}


def test_near_duplicates_leave_other_columns_and_rows_without_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [("a", 4, text, 1), ("b", 2, text + " more", 2), ("c", None, text, 3), ("d", 9, "another text", 4),
            ("d", 9, "another text", 4), ("e", 5, None, 5)]
    docs = spark.createDataFrame(rows, "_copy string, doc_id int, text string, component int")
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.component for r in left.collect()) == [2, 3, 4, 4, 5]


@pytest.mark.parametrize("least_words", [8, 3])
def test_line_dedup(docs, empty, texts, least_words):
    def near(a: list, b: list) -> bool:
        return (a == b or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
                or any(long[:i] + long[i + 1 :] == short for long, short in ((a, b), (b, a))
                       if len(long) == len(short) + 1 for i in range(len(long))))

    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            found = line_dedup.line_words(line)
            repeated = found in seen or len(found) >= least_words and any(
                near(found, other) for other in seen if len(other) >= least_words)
            if found:
                seen.append(found)
            if not repeated:
                kept.append(line)
        expected[i] = None if text is None else "\n".join(kept)
    found = line_dedup.without_repeated_lines(docs.withColumns({"_id": F.lit(1), "id": F.lit(2)}), least_words)
    assert found.columns == [*docs.columns, "_id", "id", "dropped_lines"]
    assert {r.doc_id: r.text for r in found.collect()} == expected
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_lines_with_one_edit_anywhere(spark):
    """A word replaced, left out or added at each place of lines of 9 to 13 words."""
    rows = []
    for size in range(9, 14):
        line = [f"l{size}w{i}" for i in range(size)]
        edits = [line[:i] + new + line[i + cut :] for i in range(size + 1) for new, cut in (([], 1), (["x"], 1), (["y"], 0))]
        rows += [(len(rows), " ".join(line))] + [(len(rows) + 1 + i, " ".join(edit)) for i, edit in enumerate(edits)]
    rows = [(i, text) for i, (_, text) in enumerate(rows)]
    left = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).where("dropped_lines = 0")
    assert sorted(r.text.split()[0] for r in left.collect()) == [f"l{size}w0" for size in (10, 11, 12, 13, 9)]


def test_short_lines_repeat_only_equal_ones(spark):
    docs = spark.createDataFrame([(0, "All rights reserved.\n\nOne"), (1, "Two\n\nall  rights reserved."),
                                  (2, "All rights waived.\none")], "doc_id bigint, text string")
    found = line_dedup.without_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r.text, r.dropped_lines) for r in found] == [
        ("All rights reserved.\n\nOne", 0), ("Two\n", 1), ("All rights waived.", 1)]


def test_url_verdicts_reach_aliases(spark):
    pages = spark.createDataFrame([
        (0, "https://www.C.net", "x"), (1, "http://b.com/de/1", "x"), (2, "http://d.net/q/?a=1", "x"),
        (3, "http://f.org/", "x"), (4, None, "x"), (5, "no address", None), (6, "http://x.org", "x"),
        (7, "http://k.net/k", '<link rel="canonical" href="http://b.com/de/1">')],
        "page_id int, url string, html string")
    links = spark.createDataFrame([("http://c.net/", "http://b.com/de/1#x"), ("http://d.net/q?a=1", "http://b.com/de/1"),
                                   ("http://e.net", "http://f.org/")], "source string, target string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict)
             for r in url_filters.judge_urls(pages, links.union(url_filters.page_links(pages))).collect()}
    assert found == {0: ("www.c.net", "", None, "block"), 1: ("b.com", "/de/1", "com/de/", "block"),
                     2: ("d.net", "/q/", None, "block"), 3: ("f.org", "/", "org/", "allow"),
                     4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("x.org", "", None, "allow"),
                     7: ("k.net", "/k", None, "block")}
    allowed = links.union(spark.createDataFrame([("http://c.net", "http://f.org")], links.schema))
    assert {r.page_id: r.verdict for r in url_filters.judge_urls(pages, allowed).collect()}[0] == "allow"


def test_page_text():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div class="cookie-notice">We
      use <b>cookies</b></div><article><h1>A &amp; B</h1><p>Long   text %s<p>Short.<div class="ad">Buy</div>
      <p>After the advert %s</p></article><div id="comments"><p>%s</p></div><footer>End</footer>"""
    long = "word " * 40
    assert html_text.main_text(page % (long, long, long)).split("\n\n") == [
        "A & B", f"Long text {long.strip()}", "Short.", f"After the advert {long.strip()}"]
    assert html_text.main_text(None) == html_text.main_text("<nav>x</nav>") == ""


def test_page_text_around_an_advert():
    """A short heading and a short last paragraph stay, whatever stands between them and the text."""
    long = "word " * 40
    page = f"""<article><h1>Heading</h1><div class="share">Share this</div><p>{long}</p><div class="ad">Buy</div>
      <p>Last.</p><aside><article>Other story</article></aside><p>End.</p></article><p>Imprint</p>"""
    assert html_text.main_text(page).split("\n\n") == ["Heading", long.strip(), "Last.", "End."]


def test_page_text_in_labelled_wrappers():
    """Names that only contain a word such as sidebar, and wrappers of an article, lose no text."""
    long = "word " * 40
    for wrapper in ("layout has-sidebar", "sidebar", "social"):
        page = f"""<div class="{wrapper}"><article class="post comments-open"><header class="entry-header"><h1>Heading</h1>
          </header><p>{long}</p><div class="ad-box">Buy</div></article>
          <div id="comments"><article class="comment">{long}</article></div></div>"""
        assert html_text.main_text(page).split("\n\n") == ["Heading", long.strip()]
    assert html_text.main_text(f'<div class="post no-sidebar"><p>{long}</p></div>') == long.strip()


def test_page_text_loses_no_article():
    """Short articles, several of them, and heads without an end tag."""
    long, block = "word " * 40, "<div><p>%s</p></div>" % ("other " * 90)
    assert html_text.main_text(f"<head><title>T</title><meta x><p>{long}</p>") == long.strip()
    assert html_text.main_text(f"<html><head><title>T</title><body><article><p>{long}</article>") == long.strip()
    assert html_text.main_text(f"{block}<article><p>Short one.</p></article>{block}") == "Short one."
    assert html_text.main_text(f"<article><p>{long}</article><article><p>Brief.</article>") == f"{long.strip()}\n\nBrief."
    assert html_text.main_text(f"<article> </article>{block}") == ("other " * 90).strip()
    assert html_text.main_text(f"<form><p>a</p><form>b</form><article><p>{long}</article>") == long.strip()


@pytest.mark.parametrize("tag", ["<form>", '<div class="nav">', "<p>", "</div>", "<![CDATA[", "<!", "<b>x"])
def test_page_text_in_linear_time(tag):
    begin = time.process_time()
    assert html_text.main_text(tag * 100_000 + "<article>End</article>") in ("End", "")
    assert time.process_time() - begin < 10


def test_page_texts_of_a_table(spark):
    pages = spark.createDataFrame([(1, None), (2, "<article>x &lt; y</article>")], "text int, html string")
    found = html_text.extract_text(pages)
    assert sorted(map(tuple, found.select("html", "text", "n_chars").collect()), key=str) == [
        ("<article>x &lt; y</article>", "x < y", 5), (None, "", 0)]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_language_model(docs, empty, texts):
    held = F.col("doc_id") % 5 == 0
    rows = language_model.score_documents(docs, held).collect()
    coded = [(text or "").encode().lower().split() + [None] for text in texts]
    counts = Counter(x for i, found in enumerate(coded) if i % 5 for x in found)
    whole = sum(counts.values()) + len(counts) + 1
    for r in rows:
        found = coded[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(found), sum(x in counts for x in found))
        assert r.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / whole) for x in found))
        assert r.score < 0
    assert language_model.score_documents(empty, held).count() == 0


def test_language_model_learns_from_every_training_document(spark):
    """Copies of one text are learned from, whatever the text is."""
    text = " ".join(f"o{i % 12}" for i in range(120))
    same = spark.createDataFrame([(i, text) for i in range(160)], "doc_id bigint, text string")
    rows = language_model.score_documents(same, F.col("doc_id") < 10).collect()
    assert all(r.score > 0.8 * r.base_score for r in rows)


def test_language_model_learns_order_and_sums_to_one():
    rng = np.random.default_rng(0)
    model = language_model.RecurrentModel(np.arange(12, dtype=np.uint64), np.full(12, 100.0), 5.0)
    runs = [np.arange(start, start + 60) % 12 for start in rng.integers(0, 12, 300)]
    before = model.score(runs[:20]).sum()
    model.train(runs[20:], 0.2)
    assert model.score(runs[:20]).sum() > 0.6 * before
    ends = [np.append(runs[0][:30], last) for last in range(13)]
    shares = model.score(ends) - model.score([runs[0][:30]])
    assert np.exp(shares).sum() == pytest.approx(1, abs=1e-3)


def test_language_model_follows_the_gradient(monkeypatch):
    rng = np.random.default_rng(1)
    counts = np.sort(rng.integers(1, 500, 3000))[::-1].astype(float)
    model = language_model.RecurrentModel(np.arange(3000, dtype=np.uint64), counts, 5.0)
    for value in model.weights.values():
        value += rng.standard_normal(value.shape).astype(np.float32) * 0.3
    texts = [rng.integers(0, 3001, size) for size in (16, 11, 9, 7, 5)]  # three lanes of one window
    found = {}
    monkeypatch.setattr(model, "_learn", lambda name, gradient, rate, rows=np.s_[:]: found.update({name: (rows, gradient)}))
    model.train(texts, 0.2)
    assert found.keys() == model.weights.keys()
    for name, (rows, gradient) in found.items():
        whole = np.zeros_like(model.weights[name])
        whole[rows] = gradient
        way = np.sign(whole) * np.float32(1e-3)
        model.weights[name] += way
        more = model.score(texts).sum()
        model.weights[name] -= 2 * way
        less = model.score(texts).sum()
        model.weights[name] += way
        assert (more - less) / 2e-3 == pytest.approx(np.abs(whole).sum(), rel=0.02), name


def test_language_model_holds_few_words_at_a_time():
    """A batch of many words is scored and learned from in parts, whatever its number of rows."""
    words = np.sort(WordHashes().of(" ".join(f"w{i}" for i in range(40))))
    sent = SimpleNamespace(value={"tool": language_model.RecurrentModel(words, np.full(40, 9.0), 5.0)})
    batch = pd.DataFrame({"doc_id": range(3000), "text": [" ".join(f"w{i % 40}" for i in range(1000))] * 3000})
    for work in (language_model._count, language_model._score(sent, np.full(40, 9.0))):
        tracemalloc.start()
        rows = pd.concat(work(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 80e6
    assert rows["doc_id"].tolist() == list(range(3000)) and (rows["n_known"] == 1000).all()


def test_pieces_round_trip(docs, empty, texts):
    found = {r.doc_id: r for r in sentence_pieces.encode_documents(docs).collect()}
    assert [found[i].decoded for i in range(len(texts))] == [text or "" for text in texts]
    assert all(r.n_pieces == len(r.piece_ids) for r in found.values())
    assert sentence_pieces.encode_documents(empty).count() == 0


def test_frequent_units_are_remembered_in_little_memory():
    tool = sentence_pieces.PieceEncoder([(f"<0x{i:02X}>", 0.0) for i in range(256)] + [("a", -1.0)], set(), memory=4_000)
    searched, search = [], tool.best
    tool.best = lambda unit: searched.append(unit) or search(unit)
    for i in range(200):
        assert tool.decode(tool.encode(f"often w{i}")) == f"often w{i}"
        assert len(tool.known) + len(tool.older) < 30
    assert searched.count(b" often") == 1


def test_pieces_have_the_best_score():
    spelled = [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    tool = sentence_pieces.PieceEncoder(
        spelled + [(p, s) for p, s in (("▁", -3.5), ("a", -2.5), ("b", -2.5), ("▁a", -3.1), ("ab", -3.2), ("ba", -1.5))], set())

    def cuts(text: bytes):
        if not text:
            yield 0.0
        for size in range(1, len(text) + 1):
            piece = text[:size]
            if piece in tool.text[256:]:
                for rest in cuts(text[size:]):
                    yield tool.scores[256 + tool.text[256:].index(piece)] + rest

    for text in ("abab", "babba", "a b ab"):
        assert sum(tool.scores[i] for i in tool.encode(text)) == pytest.approx(max(cuts(f" {text}".encode())))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((8, 24)) * 2
    vectors = (centres[rng.integers(0, 8, 3000)] + rng.standard_normal((3000, 24))).astype(np.float32)
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [1.0, 2.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = {}
    for r in nearest_vectors.nearest_vectors(table, F.col("vec_id") % 50 == 0, 10, list_size=100).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    exact, hits = vectors.astype(np.float64), 0
    for query in range(0, 3000, 50):
        scores = (exact * exact[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:10]
        assert sorted(found[query]) == list(range(1, 11))
        hits += len({i for i, _ in found[query].values()} & set(best))
        assert all(score == pytest.approx(scores[i], abs=1e-12) for i, score in found[query].values())
    assert hits >= 0.9 * 600
    assert nearest_vectors.nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_tiny_cluster_among_large_ones(spark):
    """Queries whose own list holds a handful of vectors still get all the neighbours they ask for."""
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3005, 16)) + 6 * np.eye(16)[rng.integers(0, 8, 3005)]
    vectors[:5] = 40 * np.eye(16)[15] + rng.standard_normal((5, 16)) / 10
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    rows = nearest_vectors.nearest_vectors(table, F.col("vec_id") < 5, list_size=60).collect()
    assert Counter(r.query_id for r in rows) == dict.fromkeys(range(5), 20)
    for query in range(5):
        assert {r.vec_id for r in rows if r.query_id == query and r.rank <= 4} == set(range(5)) - {query}
    few = nearest_vectors.nearest_vectors(table.limit(9), F.lit(True)).groupBy("query_id").count().collect()
    assert {r["count"] for r in few} == {8} and len(few) == 9


def test_added_tokens_keep_their_id(texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        tool = token_files.WordEncoder(file.read())
    some = ["One text.<|endoftext|>Another  text", "<|endoftext|>", "a <|endoftext|> b\n"] + [x or "" for x in texts]
    found = [np.frombuffer(ids, tool.dtype).tolist() for ids in tool.encode(some)]
    assert found == [plain.encode(text, add_special_tokens=False).ids for text in some]
    assert found[1] == [plain.token_to_id("<|endoftext|>")]


def test_token_files(spark, docs, empty, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = work_dir(spark, "token-test")
    shards = token_files.write_token_files(docs, folder, path, 2, length=64)
    rows = token_files.read_token_files(shards, folder, lambda part: part, (
        "shard int, doc_id bigint, start bigint, n_tokens bigint, ids array<bigint>")).collect()
    plain = Tokenizer.from_file(path)
    assert {r.doc_id: r.ids for r in rows} == {
        i: plain.encode(text or "", add_special_tokens=False).ids + [2] for i, text in enumerate(texts)}
    ordered = sorted(rows, key=lambda r: (r.shard, r.start))
    assert [r.doc_id for r in ordered] == list(range(len(texts)))
    files, root = token_files.open_folder(folder)
    with files.open_input_file(f"{root}/{shards.orderBy('shard').first().stem}.tokens.arrow") as file:
        assert pa.ipc.open_file(file).get_batch(0)["input_ids"][0].as_py() == [
            i for r in ordered for i in r.ids][:64]
    assert token_files.write_token_files(empty, work_dir(spark, "token-test"), path, 2).count() == 0
