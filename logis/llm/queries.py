"""The corpus operators applied to the tables of a source folder.

``source_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as parquet. Texts are
summed up by digests, so results can be compared without moving them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.llm import (bpe, decontaminate, language_id, near_dedup, packing, pii, quality, substring_dedup,
                       toxicity, url_rules)
from logis.sources.tables import read_table


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, all spans, and a digest of the spans that
    fixed patterns find."""
    found = pii.personal_data(read_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.span_text(F.col("base_spans")), 256).alias("base_sha256"),
                        pii.span_text(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; ``held_out`` marks
    documents of the fourth, on which the scores can be judged."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    machine = toxicity.train(docs, read_table(spark, source_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, machine).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the decoded text."""
    return bpe.token_digests(read_table(spark, source_dir, "documents"), bpe.read_definition())


def repeats_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document belong to repeated passages, and a digest of the rest."""
    left = substring_dedup.remove_repeats(read_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place of the passage."""
    return decontaminate.contaminated_passages(read_table(spark, source_dir, "documents"),
                                               read_table(spark, source_dir, "benchmark"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its URL, learning from the labels of the pages' documents."""
    pages = read_table(spark, source_dir, "pages")
    return url_rules.judge_pages(pages, labelled=url_rules.labelled_urls(pages, read_table(spark, source_dir, "labels")))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every page."""
    model = language_id.train(read_table(spark, source_dir, "documents"))
    return language_id.identify_languages(read_table(spark, source_dir, "pages"), model)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(read_table(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = read_table(spark, source_dir, "documents")
    weights = quality.ngram_weights(docs, quality.trusted_documents(read_table(spark, source_dir, "labels")))
    return quality.score_quality(docs.select("doc_id", "text"), weights).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document, or of its pieces, in training sequences of 2048 tokens."""
    packed = packing.pack_documents(read_table(spark, source_dir, "documents"), bpe.read_definition())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
