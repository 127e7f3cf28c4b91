"""Document annotation as joins against caller-supplied dictionaries.

Articles are rows ``(doc_id, file_name, title, text)``. Tokens are exploded once into a
long table ``(doc_id, pos, surface, lemma)``; lemmas, stop words, sentiment terms and
entity phrases are joins against small dictionary tables, which Spark broadcasts when
their measured size is under the broadcast threshold. When the input is hash-partitioned
by ``doc_id`` (see :func:`partition_articles`), every per-document window and aggregate
below reuses that partitioning and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.regex import BOUNDARY, WS
from vigil.functions.text import py_split, py_strip

# A token: a maximal run of Unicode letters, combining marks and decimal digits.
TOKEN = r"[\p{L}\p{M}\p{Nd}]+"
ARTICLE_ROOM = 4 << 20  # bytes of files whose tokens a task holds

ROLE_LABELS = {
    "who": ["PERSON", "ORG", "NORP"],
    "where": ["GPE", "LOC", "FAC"],
    "when": ["DATE", "TIME"],
    "what": ["EVENT", "PRODUCT", "LAW"],
}

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]
_MONTH = "(?:" + "|".join(MONTHS) + ")"
# Dates written in running text, tried in this order at each position (any case):
# 'Month D, YYYY', 'D Month YYYY', 'Month YYYY', 'YYYY-MM-DD', 'MM/DD/YYYY', a lone year.
DATE_MENTION = (
    rf"(?diu){BOUNDARY}(?:{_MONTH} [0-9]{{1,2}}, [0-9]{{4}}|[0-9]{{1,2}} {_MONTH} [0-9]{{4}}"
    rf"|{_MONTH} [0-9]{{4}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}"
    rf"|(?:19|20)[0-9]{{2}}){BOUNDARY}"
)

def _empty() -> Column:
    return F.array().cast("array<string>")


def partition_articles(articles: DataFrame, size: int | None = None) -> DataFrame:
    """Hash-partition articles by ``doc_id`` once, before any per-token explode.

    ``size`` is the bytes of all their files. A task gets about ``ARTICLE_ROOM`` of them; Spark would go by
    the size of the compressed articles, of which the tokens take many times the memory.
    """
    tasks = -(-(size or 0) // ARTICLE_ROOM)
    if tasks > articles.sparkSession.sparkContext.defaultParallelism:
        return articles.repartition(tasks, "doc_id")
    return articles.repartition("doc_id")


def token_array(text: Column) -> Column:
    """The tokens of a text, in order (empty for null)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN), 0), _empty())


def explode_tokens(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """``keep + (pos, surface)``: one row per token, ``surface`` lower-cased."""
    return df.select(*keep, F.posexplode(token_array(F.col(text_col))).alias("pos", "token")) \
             .select(*keep, F.col("pos").cast("int").alias("pos"),
                     F.lower("token").alias("surface"))


def with_lemmas(tokens: DataFrame, lemma_map: DataFrame) -> DataFrame:
    """Add ``lemma``: the dictionary lemma of the surface form, else the surface."""
    lemmas = lemma_map.select(F.col("surface").alias("_s"), F.col("lemma").alias("_lemma"))
    return (tokens.join(lemmas, tokens["surface"] == lemmas["_s"], "left")
                  .withColumn("lemma", F.coalesce("_lemma", "surface")).drop("_s", "_lemma"))


def doc_tokens(articles: DataFrame, lemma_map: DataFrame) -> DataFrame:
    """``(doc_id, pos, surface, lemma)`` for every token of every article."""
    return with_lemmas(explode_tokens(articles, "text", ["doc_id"]), lemma_map).select(
        "doc_id", "pos", "surface", "lemma")


def stop_words(stop_list: DataFrame) -> DataFrame:
    """Distinct lower-cased stop words, one column ``_stop``."""
    return stop_list.select(F.lower("word").alias("_stop")).distinct()


def clean_text(articles: DataFrame, tokens: DataFrame, stop_list: DataFrame) -> DataFrame:
    """``(doc_id, cleaned_text)``: lemmas of alphabetic, non-stop tokens in order."""
    stops = stop_words(stop_list)
    kept = (tokens.where(F.col("surface").rlike(r"^\p{L}+$"))
                  .join(stops, F.col("surface") == stops["_stop"], "left_anti"))
    joined = (kept.groupBy("doc_id")
                  .agg(F.array_sort(F.collect_list(F.struct("pos", "lemma"))).alias("_t"))
                  .select("doc_id", F.array_join(F.col("_t.lemma"), " ").alias("cleaned_text")))
    return (articles.select("doc_id").join(joined, "doc_id", "left")
                    .select("doc_id", F.coalesce("cleaned_text", F.lit("")).alias("cleaned_text")))


# ---------------------------------------------------------------------------------------
# sentiment
# ---------------------------------------------------------------------------------------

def _clamp(c: Column, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; a missing score stays missing (``greatest`` would skip it)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def score_tokens(tokens: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """Mean polarity and subjectivity of lexicon hits per ``keys`` group.

    ``tokens`` has ``keys + (pos, surface)``. A hit is a lexicon term; an intensifier just
    before it scales polarity and subjectivity by its intensity (if it has one), and a negator before the
    term (or before that intensifier) flips polarity to -0.5 times. Scores are clamped to
    [-1, 1] and [0, 1]. Groups without hits are absent (callers default them to 0.0).
    """
    lex = lexicon.select(F.col("word").alias("_w"), F.col("kind").alias("kind"),
                         "polarity", "subjectivity", "intensity")
    tagged = tokens.join(lex, tokens["surface"] == lex["_w"], "left").drop("_w")
    order = Window.partitionBy(*keys).orderBy("pos")
    prev_kind = F.lag("kind", 1).over(order)
    prev_intensity = F.lag("intensity", 1).over(order)
    prev2_kind = F.lag("kind", 2).over(order)
    tagged = tagged.withColumns({"_pk": prev_kind, "_pi": prev_intensity, "_p2k": prev2_kind})
    hits = tagged.where(F.col("kind") == "term")
    boosted = F.col("_pk") == "intensifier"
    m = F.when(boosted, F.coalesce("_pi", F.lit(1.0))).otherwise(F.lit(1.0))
    negated = F.coalesce(F.when(boosted, F.col("_p2k") == "negator")
                         .otherwise(F.col("_pk") == "negator"), F.lit(False))
    p = F.col("polarity") * m * F.when(negated, F.lit(-0.5)).otherwise(F.lit(1.0))
    s = F.col("subjectivity") * m
    return (hits.groupBy(*keys)
                .agg(F.avg(_clamp(p, -1.0, 1.0)).alias("polarity"),
                     F.avg(_clamp(s, 0.0, 1.0)).alias("subjectivity")))


def sentiment(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(doc_id, polarity, subjectivity, title_polarity, title_subjectivity)``."""
    parts = articles.select("doc_id", F.explode(F.array(
        F.struct(F.lit("body").alias("part"), F.col("text").alias("t")),
        F.struct(F.lit("title").alias("part"), F.col("title").alias("t")))).alias("x")
    ).select("doc_id", "x.part", "x.t")
    tokens = explode_tokens(parts, "t", ["doc_id", "part"])
    scores = score_tokens(tokens, lexicon, ["doc_id", "part"])
    wide = (scores.groupBy("doc_id").pivot("part", ["body", "title"])
                  .agg(F.first("polarity").alias("p"), F.first("subjectivity").alias("s")))
    zero = F.lit(0.0)
    return (articles.select("doc_id").join(wide, "doc_id", "left").select(
        "doc_id",
        F.coalesce("body_p", zero).alias("polarity"),
        F.coalesce("body_s", zero).alias("subjectivity"),
        F.coalesce("title_p", zero).alias("title_polarity"),
        F.coalesce("title_s", zero).alias("title_subjectivity")))


# ---------------------------------------------------------------------------------------
# entities
# ---------------------------------------------------------------------------------------

def gazetteer_phrases(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows with their token surfaces: ``text, label, ptoks, n, first``."""
    ptoks = F.transform(token_array(F.col("phrase")), lambda t: F.lower(t))
    return (gazetteer.select(F.lower(py_strip(F.col("phrase"))).alias("text"), "label",
                             ptoks.alias("ptoks"))
                     .withColumn("n", F.size("ptoks")).where(F.col("n") > 0)
                     .withColumn("first", F.get("ptoks", 0)))


def gazetteer_mentions(tokens: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``(doc_id, text, label)`` of longest-match, left-to-right gazetteer mentions.

    A phrase matches where its first token equals a token (an equi-join on that token) and
    the following tokens agree. The longest phrase at a position wins and scanning resumes
    after it; that selection is a fold over the (few) candidates of each document.
    """
    phrases = gazetteer_phrases(gazetteer)
    longest = phrases.agg(F.max("n")).first()[0] or 1
    ahead = Window.partitionBy("doc_id").orderBy("pos").rowsBetween(0, longest - 1)
    seq = tokens.select("doc_id", "pos", "surface",
                        F.collect_list("surface").over(ahead).alias("_next"))
    cands = (seq.join(phrases, seq["surface"] == phrases["first"])
                .where(F.slice("_next", 1, F.col("n")) == F.col("ptoks"))
                .select("doc_id", "pos", "n", "text", "label"))
    init = F.struct(F.lit(-1).alias("next"), F.lit(-1).alias("cpos"), F.lit(-1).alias("cn"),
                    F.array().cast("array<struct<text:string,label:string>>").alias("out"))

    def step(acc: Column, c: Column) -> Column:
        fresh = c["pos"] >= acc["next"]
        same = (c["pos"] == acc["cpos"]) & (c["n"] == acc["cn"])
        item = F.struct(c["text"].alias("text"), c["label"].alias("label"))
        return (F.when(fresh, F.struct((c["pos"] + c["n"]).alias("next"), c["pos"].alias("cpos"),
                                       c["n"].alias("cn"),
                                       F.array_append(acc["out"], item).alias("out")))
                 .when(same, F.struct(acc["next"].alias("next"), acc["cpos"].alias("cpos"),
                                      acc["cn"].alias("cn"),
                                      F.array_append(acc["out"], item).alias("out")))
                 .otherwise(acc))

    # candidates sorted by position, longest first at a position
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("pos").alias("pos"), (-F.col("n")).alias("neg_n"), F.col("n").alias("n"),
        F.col("text").alias("text"), F.col("label").alias("label"))))
    chosen = (cands.groupBy("doc_id").agg(ordered.alias("_c"))
                   .select("doc_id", F.aggregate("_c", init, step, lambda a: a["out"]).alias("_m")))
    return chosen.select("doc_id", F.inline("_m"))


def date_mentions(articles: DataFrame) -> DataFrame:
    """``(doc_id, text, 'DATE')`` for dates written in the raw text (lower-cased)."""
    found = F.regexp_extract_all(F.col("text"), F.lit(DATE_MENTION), 0)
    return articles.select("doc_id", F.explode(found).alias("m")).select(
        "doc_id", F.lower("m").alias("text"), F.lit("DATE").alias("label"))


def entities(articles: DataFrame, tokens: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Distinct ``(doc_id, text, label)`` from the gazetteer and from written dates."""
    return (gazetteer_mentions(tokens, gazetteer).unionByName(date_mentions(articles))
            .distinct())


def roles(articles: DataFrame, ents: DataFrame) -> DataFrame:
    """Entity texts per role (who, where, when, what; why and how stay empty).

    Within a role, texts are sorted by text then label; a text with two labels of the
    same role appears twice.
    """
    role_of = None
    for role, labels in ROLE_LABELS.items():
        cond = F.col("label").isin(labels)
        role_of = F.when(cond, F.lit(role)) if role_of is None else role_of.when(cond, F.lit(role))
    tagged = ents.withColumn("role", role_of).where(F.col("role").isNotNull())
    aggs = [F.array_sort(F.collect_list(F.when(F.col("role") == r, F.struct("text", "label"))))
            .alias(r) for r in ROLE_LABELS]
    grouped = tagged.groupBy("doc_id").agg(*aggs)
    grouped = grouped.select("doc_id", *[F.col(r)["text"].alias(r) for r in ROLE_LABELS])
    return (articles.select("doc_id").join(grouped, "doc_id", "left").select(
        "doc_id", *[F.coalesce(F.col(r), _empty()).alias(r) for r in ROLE_LABELS],
        _empty().alias("why"), _empty().alias("how")))


# ---------------------------------------------------------------------------------------
# timeline and context
# ---------------------------------------------------------------------------------------

def _month_number(name: Column) -> Column:
    table = F.create_map(*[x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m), F.lit(i))])
    return F.try_element_at(table, name)


def parse_date_text(text: Column) -> Column:
    """Date of a lower-cased date mention; a missing day or month is 1; null if invalid."""
    forms = [
        (rf"^({_MONTH}) ([0-9]{{1,2}}), ([0-9]{{4}})$", 3, 1, 2),
        (rf"^([0-9]{{1,2}}) ({_MONTH}) ([0-9]{{4}})$", 3, 2, 1),
        (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$", 1, 2, 3),
        (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", 3, 1, 2),
        (rf"^({_MONTH}) ([0-9]{{4}})$", 2, 1, None),
        (r"^([0-9]{4})$", 1, None, None),
    ]
    result = None
    for pattern, y, m, d in forms:
        def grp(i):
            return F.regexp_extract(text, pattern, i)
        month = F.lit(1) if m is None else F.coalesce(
            _month_number(grp(m)), grp(m).try_cast("int"))
        day = F.lit(1) if d is None else grp(d).try_cast("int")
        # a local date-time has no zone, so its date does not depend on the session zone
        value = F.try_make_timestamp_ntz(grp(y).try_cast("int"), month, day, F.lit(0), F.lit(0),
                                         F.lit(0)).cast("date")
        cond = text.rlike(pattern)
        result = F.when(cond, value) if result is None else result.when(cond, value)
    return result


def timeline(ents: DataFrame, min_dates: int = 3) -> DataFrame:
    """Articles with at least ``min_dates`` parsed dates: count, earliest and latest.

    Date texts need two adjacent digits. Ties on a date go to the smaller text.
    """
    dates = (ents.where((F.col("label") == "DATE") & F.col("text").rlike("[0-9]{2}"))
                 .withColumn("d", parse_date_text(F.col("text")))
                 .where(F.col("d").isNotNull()))
    return (dates.groupBy("doc_id")
                 .agg(F.count(F.lit(1)).alias("n_dates"),
                      F.min_by("text", F.struct(F.col("d"), F.col("text"))).alias("earliest_text"),
                      F.min_by("text", F.struct(-F.unix_date("d"), F.col("text"))).alias("latest_text"),
                      F.min("d").alias("earliest"), F.max("d").alias("latest"))
                 .where(F.col("n_dates") >= min_dates))


ROLE_SENTENCES = {
    "who": "Named actors mentioned include: {}.",
    "where": "Geographic locations involved include: {}.",
    "when": "Relevant dates referenced include: {}.",
    "what": "Key topics or events discussed include: {}.",
}
TIMELINE_SENTENCE = "The text refers to multiple dates, forming a narrative timeline from {} to {}."


def _sentence(template: str, *args: Column) -> Column:
    return F.format_string(template.replace("{}", "%s"), *args)


def context_notes(role_table: DataFrame, time_table: DataFrame) -> DataFrame:
    """``(doc_id, context_notes)``: one sentence per non-empty role, then the timeline."""
    joined = role_table.join(time_table.select("doc_id", "earliest_text", "latest_text"),
                             "doc_id", "left")
    parts = [F.when(F.size(r) > 0, _sentence(t, F.array_join(F.col(r), ", ")))
             for r, t in ROLE_SENTENCES.items()]
    parts.append(F.when(F.col("earliest_text").isNotNull(),
                        _sentence(TIMELINE_SENTENCE, F.col("earliest_text"), F.col("latest_text"))))
    return joined.select("doc_id", F.concat_ws(" ", *parts).alias("context_notes"))


# ---------------------------------------------------------------------------------------
# line sections
# ---------------------------------------------------------------------------------------

def _is_title_case(line: Column) -> Column:
    """Python ``str.istitle``: upper case only starts letter runs, other letters lower."""
    return (line.rlike(r"\p{Lu}") & ~line.rlike(r"\p{L}\p{Lu}")
            & ~line.rlike(r"(?<!\p{L})\p{Ll}"))


def _is_upper(line: Column) -> Column:
    return line.rlike(r"\p{Lu}") & ~line.rlike(r"\p{Ll}")


def sections(articles: DataFrame) -> DataFrame:
    """``(doc_id, pos, line, labels)`` for every non-blank, stripped line."""
    lines = F.filter(F.transform(F.split(F.col("text"), "\n", -1), py_strip), lambda x: x != "")
    df = articles.select("doc_id", "file_name", F.posexplode(lines).alias("pos", "line"))
    line = F.col("line")
    low = F.lower(line)
    fname = F.replace(F.replace(F.lower(F.col("file_name")), F.lit("_"), F.lit(" ")),
                      F.lit(".docx"), F.lit(""))
    words = F.size(py_split(line))
    sentences = 1 + F.regexp_count(line, F.lit(rf"[.!?]+{WS}+(?=[^{WS[1:-1]}])"))
    is_title = (words < 10) & (_is_title_case(line) | _is_upper(line) | low.contains(fname))
    is_byline = low.contains("author") | low.startswith("by ")
    is_meta = (sentences <= 1) & (words < 10) & (line.contains(":") | (F.regexp_count(line, F.lit(r"\.")) >= 2))
    meta = F.array_compact(F.array(
        F.lit("METADATA"),
        F.when(low.contains("source:"), F.lit("SOURCE")),
        F.when(low.contains("published") | low.contains("updated") | low.contains("date:"),
               F.lit("PUBLISHED")),
        F.when(low.contains("copyright") | low.contains("rights reserved"), F.lit("FOOTNOTE"))))
    labels = (F.when(is_title, F.array(F.lit("TITLE")))
               .when(is_byline, F.array(F.lit("BYLINE")))
               .when(is_meta, meta)
               .otherwise(F.array(F.lit("BODY"))))
    return df.select("doc_id", F.col("pos").cast("int").alias("pos"), "line", labels.alias("labels"))
