"""End-to-end jobs over a folder of tables, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.llm import (html_text, licenses, lz_fingerprint, mixing, ngram_join, packing, quality, quality_rules, spelling,
                           token_alignment, toxicity, vector_dedup, warc)
from skycurves.sources import workspace


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """The part of the data a document belongs to, from its id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of two of three folds."""
    docs, held_out = table(spark, data_dir, "documents"), fold(3) == 1
    model = quality.fit_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "quality.score",
        (F.col("quality.score") >= 0.5).cast("int").alias("predicted"), "quality.passage")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four of five folds."""
    docs, held_out = table(spark, data_dir, "documents"), fold(5) == 0
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.segments")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under a 5-word shingle similarity of 0.75."""
    return ngram_join.ngram_components(table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's passes and places in a mix that reads no source more than twice."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "source", "mix_pass", "mix_order")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack(table(spark, data_dir, "documents"))


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to the next one and to an edited copy."""
    return lz_fingerprint.neighbour_fingerprints(table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings of one label at a cosine of 0.98 or more."""
    return vector_dedup.vector_components(table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences among the whole texts and the lines of every document."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page, laid out as a reader sees it."""
    pages = table(spark, data_dir, "pages")
    return pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in a WARC archive, written and read back."""
    folder = workspace.new_run_dir(spark, "warc")
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    docs = table(spark, data_dir, "documents").select("doc_id", quality_rules.judge(F.col("text")).alias("found"))
    return docs.select("doc_id", *[f"found.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules")])


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document."""
    return token_alignment.align_tokens(table(spark, data_dir, "documents"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the documents with the more frequent word that it varies."""
    return spelling.spelling_variants(table(spark, data_dir, "documents"))
