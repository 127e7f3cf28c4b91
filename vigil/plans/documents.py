"""Document bias jobs over the ``doc_files`` table and the four dictionaries of a data folder.

The job reads stored files, extracts text per format, tokenizes once, joins the
dictionaries (lemmas, stop words, sentiment lexicon, entity gazetteer) and derives
per-document annotations, bias signals and corpus statistics. Every public function
takes ``(spark, data_dir)`` and returns a DataFrame.

Articles are hash-partitioned by ``doc_id`` before tokenizing, so the per-document
windows and aggregates that follow run without another shuffle of the token table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import annotate, bias
from vigil.session import work_dir
from vigil.sources import documents as docsrc
from vigil.sources.logs import read_table
from vigil.sources.sinks import write_report_csv

log = logging.getLogger(__name__)


# ---------------------------------------------------------------------------------------
# files and text
# ---------------------------------------------------------------------------------------

def doc_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored document files the job reads, with file names and derived titles."""
    return docsrc.discover(read_table(spark, data_dir, "doc_files"))


def _with_content(spark: SparkSession, data_dir: str, exts: list[str]) -> DataFrame:
    files = read_table(spark, data_dir, "doc_files")
    return docsrc.discover(files, None, "content").where(F.col("ext").isin(exts))


def doc_ingest_txt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text files decoded as UTF-8, one row per file."""
    df = _with_content(spark, data_dir, ["txt"])
    return df.select("doc_id", "file_name", "title", docsrc.decode_utf8(F.col("content")).alias("text"))


def _ingest_parsed(spark: SparkSession, data_dir: str, exts: list[str], extract) -> DataFrame:
    df = _with_content(spark, data_dir, exts)
    return docsrc.extract_with(df, extract)


def doc_ingest_docx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word files (and legacy ``.doc`` files, which the same reader rejects) as text."""
    return _ingest_parsed(spark, data_dir, ["docx", "doc"], docsrc.docx_text)


def doc_ingest_pdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """PDF files as their page texts in page order, joined with no separator."""
    return _ingest_parsed(spark, data_dir, ["pdf"], docsrc.pdf_text)


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable text and Word articles ``(doc_id, file_name, title, text)`` by ``doc_id``."""
    txt = doc_ingest_txt(spark, data_dir)
    docx = doc_ingest_docx(spark, data_dir).where(F.col("text").isNotNull()).drop("error")
    size = read_table(spark, data_dir, "doc_files").agg(F.sum("length")).first()[0]
    return annotate.partition_articles(txt.unionByName(docx), size)


def _dict(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------------------------------
# annotation
# ---------------------------------------------------------------------------------------

def _tokens(spark: SparkSession, data_dir: str, arts: DataFrame | None = None) -> DataFrame:
    arts = articles(spark, data_dir) if arts is None else arts
    return annotate.doc_tokens(arts, _dict(spark, data_dir, "lemma_map"))


def doc_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered lower-case tokens of every article with their lemmas."""
    return _tokens(spark, data_dir)


def doc_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's lemmas of alphabetic, non-stop-word tokens joined by spaces."""
    arts = articles(spark, data_dir)
    return annotate.clean_text(arts, _tokens(spark, data_dir, arts),
                               _dict(spark, data_dir, "stop_list"))


def _sentiment(spark: SparkSession, data_dir: str, arts: DataFrame | None = None) -> DataFrame:
    arts = articles(spark, data_dir) if arts is None else arts
    return annotate.sentiment(arts, _dict(spark, data_dir, "polarity_lexicon"))


def doc_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity and subjectivity of each article's body and title."""
    return _sentiment(spark, data_dir)


def _entities(spark: SparkSession, data_dir: str, arts: DataFrame | None = None,
              tokens: DataFrame | None = None) -> DataFrame:
    arts = articles(spark, data_dir) if arts is None else arts
    tokens = _tokens(spark, data_dir, arts) if tokens is None else tokens
    return annotate.entities(arts, tokens, _dict(spark, data_dir, "entity_gazetteer"))


def doc_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gazetteer entities and written dates of each article."""
    return _entities(spark, data_dir)


def entity_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's entities grouped into who, where, when and what."""
    arts = articles(spark, data_dir)
    return annotate.roles(arts, _entities(spark, data_dir, arts))


def doc_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles mentioning three or more parseable dates, with the earliest and latest."""
    return annotate.timeline(_entities(spark, data_dir))


def doc_context_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's context note from its roles and timeline."""
    arts = articles(spark, data_dir)
    ents = _entities(spark, data_dir, arts)
    return annotate.context_notes(annotate.roles(arts, ents), annotate.timeline(ents))


def doc_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, byline, metadata or body label of every non-blank line."""
    return annotate.sections(articles(spark, data_dir))


# ---------------------------------------------------------------------------------------
# bias signals
# ---------------------------------------------------------------------------------------

def bias_title_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each title reads subjective or objective, strongly toned or neutral."""
    return bias.title_tone(_sentiment(spark, data_dir))


def bias_title_body_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose title polarity differs from the body's by at least 0.4."""
    return bias.title_body_contrast(_sentiment(spark, data_dir))


def bias_entity_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Framing signals of articles whose title has a clear tone."""
    arts = articles(spark, data_dir)
    ents = _entities(spark, data_dir, arts)
    return bias.entity_framing(arts, _sentiment(spark, data_dir, arts), ents,
                               annotate.roles(arts, ents))


def _top_tokens(spark: SparkSession, data_dir: str, tokens: DataFrame | None = None) -> DataFrame:
    tokens = _tokens(spark, data_dir) if tokens is None else tokens
    return bias.top_tokens(tokens, _dict(spark, data_dir, "stop_list"))


def doc_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's ten most frequent lemmas that are not stop words."""
    return _top_tokens(spark, data_dir)


def bias_token_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles repeating top lemmas five or more times."""
    return bias.token_repetition(_top_tokens(spark, data_dir))


def bias_entity_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity texts that an article's entity list holds more than three times."""
    return bias.entity_repetition(_entities(spark, data_dir))


# ---------------------------------------------------------------------------------------
# corpus statistics
# ---------------------------------------------------------------------------------------

def corpus_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas ranked by how many articles have them among their ten most frequent."""
    return bias.corpus_top_tokens(_top_tokens(spark, data_dir))


def corpus_top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen entities mentioned by the most articles."""
    return bias.corpus_top_entities(_entities(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-article scores, checkpointed: the corpus statistics read them several times
    (range or moments first, then the values), and the checkpoint is one small row per
    article instead of a second pass over the annotation."""
    return _sentiment(spark, data_dir).checkpoint(eager=True)


def polarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body polarity in twenty equal-width bins over its observed range."""
    return bias.histogram(_scores(spark, data_dir), "polarity")


def polarity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of body polarity on a 200-point grid."""
    return bias.gaussian_density(_scores(spark, data_dir), "polarity")


def sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of body polarity, body subjectivity and title polarity."""
    return bias.correlation_matrix(_sentiment(spark, data_dir),
                                   ["polarity", "subjectivity", "title_polarity"])


def sentiment_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's sentiment quadrant and its side of the title = body diagonal."""
    return bias.positions(_sentiment(spark, data_dir))


def entity_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: articles mentioning it and their mean body and title polarity."""
    arts = articles(spark, data_dir)
    return bias.entity_sentiment(_entities(spark, data_dir, arts), _sentiment(spark, data_dir, arts))


def outlet_slant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tone of each outlet's articles about each actor, against that of all other outlets."""
    arts = articles(spark, data_dir)
    return bias.outlet_slant(arts, _entities(spark, data_dir, arts), _sentiment(spark, data_dir, arts))


# ---------------------------------------------------------------------------------------
# the whole job
# ---------------------------------------------------------------------------------------

def _notes(spark: SparkSession, data_dir: str, arts: DataFrame, sent: DataFrame,
           ents: DataFrame, roles: DataFrame, top: DataFrame) -> DataFrame:
    """``(doc_id, general_sentiment)``: readable notes of all bias signals, in order."""
    tone = bias.title_tone(sent).select(
        "doc_id", F.concat_ws("; ",
                              F.when(F.col("subjectivity_signal").isNotNull(),
                                     F.format_string("title reads as %s", "subjectivity_signal")),
                              F.when(F.col("tone_signal").isNotNull(),
                                     F.format_string("title tone is %s",
                                                     F.replace("tone_signal", F.lit("_"), F.lit(" ")))))
        .alias("n1"))
    contrast = bias.title_body_contrast(sent).select(
        "doc_id", F.format_string("title polarity differs from the body by %+.2f", "gap").alias("n2"))
    framing = bias.entity_framing(arts, sent, ents, roles).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "ordinal", F.when(F.col("signal") == "multiple_actors",
                              F.format_string("%s framing across multiple actors", "direction"))
            .otherwise(F.format_string("title names %s with %s framing", "subject", "direction"))
            .alias("note")))).alias("_f")).select("doc_id", F.array_join("_f.note", "; ").alias("n3"))
    repeated = bias.token_repetition(top).select(
        "doc_id", F.format_string("repeated terms: %s", F.array_join("repeated", ", ")).alias("n4"))
    ent_rep = bias.entity_repetition(ents).groupBy("doc_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.format_string(
            "entity %s listed %d times", "text", "n"))), "; ").alias("n5"))
    out = arts.select("doc_id")
    for part in (tone, contrast, framing, repeated, ent_rep):
        out = out.join(part, "doc_id", "left")
    notes = F.concat_ws("; ", *[F.nullif(F.col(c), F.lit("")) for c in ["n1", "n2", "n3", "n4", "n5"]])
    return out.select("doc_id", F.nullif(notes, F.lit("")).alias("general_sentiment"))


def build_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per article (see :func:`document_bias_report`).

    Articles are checkpointed once after text extraction, so the several annotation
    branches do not parse the files again.
    """
    arts = articles(spark, data_dir).checkpoint(eager=True)
    tokens = _tokens(spark, data_dir, arts)
    sent = _sentiment(spark, data_dir, arts)
    ents = _entities(spark, data_dir, arts, tokens)
    roles = annotate.roles(arts, ents)
    top = _top_tokens(spark, data_dir, tokens)
    token_list = (tokens.groupBy("doc_id")
                        .agg(F.array_sort(F.collect_list(F.struct("pos", "lemma"))).alias("_t"))
                        .select("doc_id", F.col("_t.lemma").alias("tokens")))
    named = (ents.groupBy("doc_id")
                 .agg(F.array_sort(F.collect_list(F.struct("text", "label"))).alias("named_entities")))
    top_list = (top.groupBy("doc_id")
                   .agg(F.array_sort(F.collect_list(F.struct("rank", "token", "n"))).alias("_k"))
                   .select("doc_id", F.transform("_k", lambda x: F.struct(
                       x["token"].alias("token"), x["n"].alias("n"))).alias("top_tokens")))
    notes = annotate.context_notes(roles, annotate.timeline(ents))
    general = _notes(spark, data_dir, arts, sent, ents, roles, top)
    report = (arts.select("doc_id", "title")
              .join(token_list, "doc_id", "left")
              .join(sent, "doc_id", "left")
              .join(named, "doc_id", "left")
              .join(notes, "doc_id", "left")
              .join(general, "doc_id", "left")
              .join(top_list, "doc_id", "left"))
    return report.select(
        "doc_id", "title",
        F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"),
        F.col("polarity").alias("sentiment_polarity"),
        F.col("subjectivity").alias("sentiment_subjectivity"),
        F.struct(F.col("title_polarity").alias("polarity"),
                 F.col("title_subjectivity").alias("subjectivity")).alias("title_sentiment"),
        F.coalesce("named_entities",
                   F.array().cast("array<struct<text:string,label:string>>")).alias("named_entities"),
        "context_notes", "general_sentiment",
        F.coalesce("top_tokens", F.array().cast("array<struct<token:string,n:bigint>>"))
        .alias("top_tokens"))


def run_document_bias_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build the report, write it as CSV (nested columns as JSON text) and return it.

    Files that cannot be read are listed with their errors in ``<out_dir>-unreadable``.
    """
    unreadable = doc_ingest_docx(spark, data_dir).unionByName(doc_ingest_pdf(spark, data_dir))
    write_report_csv(unreadable.where("error IS NOT NULL").select("doc_id", "file_name", "error"),
                     f"{out_dir.rstrip('/')}-unreadable")
    report = build_bias_report(spark, data_dir).checkpoint(eager=True)
    write_report_csv(report, out_dir)
    log.info("document bias report: %d articles", report.count())
    return report


def document_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole document job into a fresh folder; returns the report rows."""
    return run_document_bias_report(spark, data_dir, work_dir(spark, "document_bias_report"))
