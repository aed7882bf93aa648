"""The text operators applied to whole tables with production settings.

Each function takes (spark, folder) and returns one row per document or page, texts as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import (
    decontamination, html_text, importance, language_model, line_dedup, mixing, quality_rules, simhash, source_audit,
    substring_dedup, url_rules, whitening,
)
from curbside.llm.common import cut_lineage
from curbside.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _sha256(text: str) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document."""
    sized = cut_lineage(mixing.document_sizes(read_table(spark, folder, "documents")))
    weighted = mixing.rotating_weights(mixing.source_sizes(sized), SOURCE_WEIGHTS)
    targets = cut_lineage(mixing.share_targets(weighted, share=1.5, max_repeats=2.0))
    drawn = mixing.draw_copies(sized, targets)
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    return quality_rules.judge_documents(read_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("content", "boilerplate")


def importance_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document and whether the resampling selects it."""
    return importance.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every test item that a document contains."""
    items = decontamination.split_items(read_table(spark, folder, "benchmark"))
    return decontamination.find_leaks(read_table(spark, folder, "documents"), items)


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines lost by every document because an earlier document holds them, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words lost by every document in runs of 13 that an earlier document holds, and a digest of the rest."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id among its near copies."""
    groups = simhash.group_near_copies(read_table(spark, folder, "documents"), shingle=3, distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the nested host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four whitened directions of largest variance.

    ``deviation`` is null where it needs more than 64 bits.
    """
    white = whitening.whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of every source is from the other sources of its language, and by which terms."""
    return source_audit.source_divergences(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model that learns from four fifths of them."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("learns"))
    return language_model.score_documents(docs, "learns")
