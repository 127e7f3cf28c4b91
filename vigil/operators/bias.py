"""Per-document bias signals and corpus-wide statistics over annotated documents.

Inputs are the tables of :mod:`vigil.operators.annotate`: sentiment scores per document,
distinct entities, role arrays and tokens. Per-document signals are projections after
joins on ``doc_id``; corpus statistics aggregate partially per task and combine a few
rows at the end (histogram bins, density grid points, correlation sums), so no step
collects the corpus into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.text import py_strip
from vigil.operators.annotate import stop_words

def _empty() -> Column:
    return F.array().cast("array<string>")
_SIGNALS = "array<struct<signal:string,subject:string>>"


# ---------------------------------------------------------------------------------------
# title tone, contrast, framing
# ---------------------------------------------------------------------------------------

def title_tone(sent: DataFrame) -> DataFrame:
    """``subjectivity_signal`` and ``tone_signal`` of each title (null when neither)."""
    ts, tp = F.col("title_subjectivity"), F.col("title_polarity")
    subj = F.when(ts > 0.6, "subjective").when(ts < 0.3, "objective")
    tone = (F.when(tp >= 0.5, "strongly_positive").when(tp <= -0.5, "strongly_negative")
             .when(F.abs(tp) < 0.1, "neutral"))
    return sent.select("doc_id", subj.alias("subjectivity_signal"), tone.alias("tone_signal"))


def title_body_contrast(sent: DataFrame, min_gap: float = 0.4) -> DataFrame:
    """Articles whose title polarity differs from the body's by at least ``min_gap``."""
    gap = F.col("title_polarity") - F.col("polarity")
    return (sent.where(F.abs(gap) >= min_gap)
                .select("doc_id", "title_polarity", F.col("polarity").alias("body_polarity"),
                        gap.alias("gap")))


FRAMING_ROLE_ORDER = ["who", "what", "where", "when"]
ACTOR_LABELS = ["ORG", "GPE", "NORP"]


def entity_framing(articles: DataFrame, sent: DataFrame, ents: DataFrame,
                   role_table: DataFrame) -> DataFrame:
    """Framing signals of articles whose title has a clear tone.

    ``multiple_actors`` when two or more distinct organisation, place or group texts
    occur; then one ``title_entity`` per role entry (who, what, where, when) whose text
    appears in the lower-cased title.
    """
    actors = (ents.where(F.col("label").isin(ACTOR_LABELS)).groupBy("doc_id")
                  .agg(F.count_distinct("text").alias("_actors")))
    tp = F.col("title_polarity")
    toned = (sent.where((tp < -0.1) | (tp > 0.1))
                 .select("doc_id", F.when(tp < -0.1, "adverse").otherwise("favorable")
                         .alias("direction")))
    df = (toned.join(articles.select("doc_id", "title"), "doc_id")
               .join(role_table, "doc_id", "left")
               .join(actors, "doc_id", "left"))
    low_title = F.lower(F.col("title"))
    entries = F.concat(*[F.coalesce(F.col(r), _empty()) for r in FRAMING_ROLE_ORDER])
    in_title = F.filter(entries, lambda t: F.coalesce(low_title.contains(t), F.lit(False)))
    signals = F.concat(
        F.when(F.coalesce(F.col("_actors"), F.lit(0)) >= 2,
               F.array(F.struct(F.lit("multiple_actors").alias("signal"),
                                F.lit(None).cast("string").alias("subject"))))
        .otherwise(F.array().cast(_SIGNALS)),
        F.transform(in_title, lambda t: F.struct(F.lit("title_entity").alias("signal"),
                                                 t.alias("subject"))))
    return (df.select("doc_id", "direction", F.posexplode(signals).alias("ordinal", "s"))
              .select("doc_id", F.col("ordinal").cast("int"), F.col("s.signal").alias("signal"),
                      "direction", F.col("s.subject").alias("subject")))


# ---------------------------------------------------------------------------------------
# repetition
# ---------------------------------------------------------------------------------------

def top_tokens(tokens: DataFrame, stop_list: DataFrame, k: int = 10) -> DataFrame:
    """Each article's ``k`` most frequent lemmas that are not stop words.

    Ties go to the lemma seen first. ``(doc_id, rank, token, n)``.
    """
    stops = stop_words(stop_list)
    kept = tokens.join(stops, tokens["lemma"] == stops["_stop"], "left_anti")
    counts = kept.groupBy("doc_id", "lemma").agg(F.count(F.lit(1)).alias("n"),
                                                 F.min("pos").alias("first"))
    order = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.asc("first"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
                  .where(F.col("rank") <= k)
                  .select("doc_id", "rank", F.col("lemma").alias("token"), "n"))


def token_repetition(top: DataFrame, min_count: int = 5) -> DataFrame:
    """Articles whose top lemmas occur ``min_count`` or more times, listed in rank order."""
    rep = top.where(F.col("n") >= min_count)
    return (rep.groupBy("doc_id")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "token"))).alias("_r"))
               .select("doc_id", F.col("_r.token").alias("repeated")))


def entity_repetition(ents: DataFrame, more_than: int = 3) -> DataFrame:
    """``(doc_id, text, n)`` for texts that the entity list holds more than ``more_than`` times."""
    return (ents.groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > more_than))


# ---------------------------------------------------------------------------------------
# corpus statistics
# ---------------------------------------------------------------------------------------

def corpus_top_tokens(top: DataFrame, k: int = 10) -> DataFrame:
    """Lemmas ranked by the number of articles that have them in their top list."""
    counts = top.groupBy("token").agg(F.count(F.lit(1)).alias("documents"))
    order = [F.desc("documents"), F.asc("token")]
    return (counts.orderBy(*order).limit(k)
                  .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          "token", "documents"))


def corpus_top_entities(ents: DataFrame, k: int = 15) -> DataFrame:
    """``'text (LABEL)'`` ranked by the number of articles mentioning it."""
    counts = (ents.groupBy("text", "label").agg(F.count(F.lit(1)).alias("documents"))
                  .select(F.format_string("%s (%s)", "text", "label").alias("entity"), "documents"))
    order = [F.desc("documents"), F.asc("entity")]
    return (counts.orderBy(*order).limit(k)
                  .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          "entity", "documents"))


def histogram(values: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over the observed range: ``(bin, lower, upper, documents)``.

    The range is one small aggregate (two numbers reach the driver, no rows); each
    value's bin is then a projection, and the counts are a partial-then-final aggregation
    over at most ``bins`` keys. If all values are equal, they fill the bin that starts in the
    middle of a range of 1 around them. Empty bins come from a generated ``1..bins`` range.
    """
    x = F.col(col)
    lo, hi = values.agg(F.min(x), F.max(x)).first()
    spark = values.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, documents long")
    if lo == hi:
        lo, hi, b = lo - 0.5, hi + 0.5, F.lit(bins // 2 + 1)
        width = (hi - lo) / bins
    else:
        width = (hi - lo) / bins
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = (values.where(x.isNotNull()).groupBy(b.alias("bin"))
                    .agg(F.count(F.lit(1)).alias("documents")))
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("upper"))
    return (edges.join(counts, "bin", "left")
                 .select("bin", "lower", "upper",
                         F.coalesce("documents", F.lit(0)).cast("long").alias("documents")))


def gaussian_density(values: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid, bandwidth ``sd * n^(-1/5)``.

    The moments are one small aggregate; then every value adds its kernel to each of the
    ``points`` grid points (a fixed fan-out per row), and partial sums per grid point are
    combined across tasks.
    """
    x = F.col(col)
    n, sd, lo, hi = values.agg(F.count(x), F.stddev_samp(x), F.min(x), F.max(x)).first()
    if n < 2 or sd is None or sd == 0 or (isinstance(sd, float) and math.isnan(sd)):
        return values.sparkSession.createDataFrame([], "j int, x double, density double")
    h = sd * n ** -0.2
    step = (hi - lo) / (points - 1)
    j = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j")
    grid = F.lit(lo) + F.col("j") * F.lit(step)
    kernel = F.exp(-F.pow((grid - x) / F.lit(h), 2) / 2) / math.sqrt(2 * math.pi)
    return (values.where(x.isNotNull()).select(x, j)
                  .groupBy(F.col("j").cast("int").alias("j"))
                  .agg((F.sum(kernel) / F.lit(n * h)).alias("density"))
                  .select("j", (F.lit(lo) + F.col("j") * F.lit(step)).alias("x"), "density"))


def correlation_matrix(df: DataFrame, names: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair: ``(var_x, var_y, r)``.

    Null when fewer than two rows or a constant variable; the diagonal is exactly 1.0.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for a in names:
        aggs.append(F.stddev_samp(a).alias(f"sd_{a}"))
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            aggs.append(F.covar_samp(a, b).alias(f"cov_{a}_{b}"))
    stats = df.agg(*aggs)
    rows = []
    for i, a in enumerate(names):
        for k, b in enumerate(names):
            ok = (F.col("_n") >= 2) & (F.col(f"sd_{a}") > 0) & (F.col(f"sd_{b}") > 0)
            if a == b:
                r = F.when(ok, F.lit(1.0))
            else:
                cov = F.col(f"cov_{a}_{b}") if i < k else F.col(f"cov_{b}_{a}")
                r = F.when(ok, F.least(F.greatest(
                    cov / (F.col(f"sd_{a}") * F.col(f"sd_{b}")), F.lit(-1.0)), F.lit(1.0)))
            rows.append(F.struct(F.lit(a).alias("var_x"), F.lit(b).alias("var_y"),
                                 r.cast("double").alias("r")))
    return stats.select(F.inline(F.array(*rows)))


def positions(sent: DataFrame) -> DataFrame:
    """Each article's quadrant (tone x stance) and side of the title = body diagonal."""
    p, s, tp = F.col("polarity"), F.col("subjectivity"), F.col("title_polarity")
    tone = F.when(p > 0, "positive").when(p < 0, "negative").otherwise("neutral")
    stance = F.when(s >= 0.5, "subjective").otherwise("objective")
    diagonal = (F.when(tp > p, "title_above").when(tp < p, "title_below")
                 .otherwise("on_diagonal"))
    return sent.select("doc_id", "polarity", "subjectivity", "title_polarity",
                       F.concat_ws("_", tone, stance).alias("quadrant"), diagonal.alias("diagonal"))


def entity_sentiment(ents: DataFrame, sent: DataFrame) -> DataFrame:
    """Per entity: articles mentioning it and their mean body and title polarity."""
    return (ents.join(sent, "doc_id")
                .groupBy("text", "label")
                .agg(F.count(F.lit(1)).alias("documents"),
                     F.avg("polarity").alias("mean_polarity"),
                     F.avg("title_polarity").alias("mean_title_polarity")))


def outlet_of(text: Column) -> Column:
    """What follows ``source:`` in the first line that begins with it, lower-cased; null without such a line."""
    lines = F.transform(F.split(text, "\n"), py_strip)
    source = F.get(F.filter(lines, lambda line: F.lower(F.left(line, F.lit(7))) == "source:"), F.lit(0))
    return F.lower(py_strip(F.substr(source, F.lit(8))))


def outlet_slant(articles: DataFrame, ents: DataFrame, scores: DataFrame,
                 labels: tuple[str, ...] = ("PERSON", "ORG", "NORP")) -> DataFrame:
    """Each outlet's tone towards each actor that it names, against that of all other outlets.

    ``mean_polarity`` is over the outlet's articles that name the actor, ``other_mean_polarity`` over those of
    the others (null if there are none). Articles without an outlet take no part. Articles are summed per
    outlet and actor before outlets are compared.
    """
    outlets = articles.select("doc_id", outlet_of(F.col("text")).alias("outlet")).where("outlet <> ''")
    actors = ents.where(F.col("label").isin(*labels)).select("doc_id", F.col("text").alias("actor")).distinct()
    own = (outlets.join(actors, "doc_id").join(scores.select("doc_id", "polarity"), "doc_id")
           .groupBy("outlet", "actor").agg(F.count(F.lit(1)).alias("documents"), F.sum("polarity").alias("total")))
    everywhere = Window.partitionBy("actor")
    others = F.sum("documents").over(everywhere) - F.col("documents")
    rest = F.sum("total").over(everywhere) - F.col("total")
    return own.select("outlet", "actor", "documents", (F.col("total") / F.col("documents")).alias("mean_polarity"),
                      others.alias("other_documents"),
                      F.when(others > 0, rest / F.greatest(others, F.lit(1))).alias("other_mean_polarity"))
