"""From raw documents to a training mix: filter, deduplicate, decontaminate and weigh.

Every stage takes (spark, documents, folder) and returns a DataFrame. ``run`` writes each stage's
result as Parquet and reads it back for the next, so a lost executor costs one stage's work at
most, and every stage can be inspected afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import decontamination, importance, line_dedup, mixing, simhash
from curbside.llm.queries import SOURCE_WEIGHTS
from curbside.sources.tables import new_run_dir, read_table


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that importance resampling selects."""
    return importance.select_documents(docs, read_table(spark, folder, "labels"))


def line_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each shared line in its first document only; ``n_chars`` follows the text."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs, shingle=3, distance=3)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a test item."""
    return decontamination.drop_contaminated(docs, decontamination.split_items(read_table(spark, folder, "benchmark")))


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, each with the number of copies to take."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("line_deduplication", line_deduplication),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; their results stay in the shared work folder."""
    out = new_run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
