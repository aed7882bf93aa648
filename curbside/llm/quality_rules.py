"""Quality rules for documents: word and line statistics, and boilerplate found across documents.

A line that many different documents of one source share (a cookie notice, a menu, a license
line) says nothing about any of them. Lines above the limits are taken out of the account, and a
document that has little else left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import WHITESPACE, cut_lineage, free_name, words


def _text_statistics(docs: DataFrame) -> DataFrame:
    """One narrow pass over the whole texts: the statistics, and the hash and length of every line."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", "source", text.alias("text"), words(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "").alias("lines"),
    )
    # Every window of three words as (hash, place); a window at i needs the two words after it.
    windows = F.slice(
        F.transform("words", lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("at"))),
        1, F.greatest(F.size("words") - 2, F.lit(0)),
    )
    counted = split.select(
        "doc_id", "source",
        F.xxhash64("text").alias("content"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda x: F.struct(_line_hash(F.col("source"), x).alias("line"), F.length(x).alias("chars"))).alias("lines"),
        F.sort_array(windows).alias("windows"),
    )
    repeated = counted.withColumn("places", F.sort_array(F.transform(F.filter("windows", _has_equal_neighbour), lambda w: w["at"])))
    return repeated.withColumn("n_repeat_words", _covered(F.col("places"))).drop("windows", "places")


def _line_hash(source: Column, line: Column) -> Column:
    """One number for a source and a line in lower case, with runs of white space, digits and punctuation as one space."""
    return F.xxhash64(source.isNull(), source, F.trim(F.regexp_replace(F.lower(line), r"[\s\d\p{Punct}]+", " ")))


def _has_equal_neighbour(window: Column, i: Column) -> Column:
    before = F.get(F.col("windows"), i - 1)["h"]
    after = F.get(F.col("windows"), i + 1)["h"]
    return F.coalesce(before == window["h"], F.lit(False)) | F.coalesce(after == window["h"], F.lit(False))


def _covered(places: Column) -> Column:
    """How many words the three-word windows at these ascending places cover together."""
    steps = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def _characters(lines: str) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["chars"])


def frequent_lines(stats: DataFrame, min_documents: int) -> DataFrame:
    """doc_id, content and the hashes of the document's lines that many different texts of its source hold.

    Documents without such lines have no row. Exact copies of a text count as one, so a much-copied
    article is no boilerplate.
    """
    held = stats.select("doc_id", "content", F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
    shared = held.select("line", "content").distinct().groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    return held.join(shared, "line").groupBy(F.col("doc_id").alias("of_doc"), F.col("content").alias("of_content")).agg(F.collect_set("line").alias("frequent"))


def judge_documents(docs: DataFrame, min_documents: int = 20, min_left: float = 0.3) -> DataFrame:
    """Word and line statistics of every document and whether it is kept.

    ``base_failed``: under 50 words, or over half of the words lie in three-word windows that
    the text repeats. Otherwise a document is rejected when less than ``min_left`` of its characters
    are left without the lines that ``min_documents`` different texts of its source hold. This limit is
    the same for small and large sources. ``boilerplate`` has the hashes of these lines.

    A null text has no words and fails. A null source is a source like any other. Repeated rows give
    repeated results. Texts of any length are judged whole. An empty table gives an empty result.
    """
    stats = cut_lineage(_text_statistics(docs))
    frequent = frequent_lines(stats, min_documents)
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("content") == F.col("of_content"))
    judged = stats.join(frequent, same, "left").withColumn("boilerplate", F.coalesce("frequent", F.array().cast("array<bigint>")))
    judged = judged.withColumn("left_lines", F.filter("lines", lambda x: ~F.array_contains("boilerplate", x["line"])))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    share_left = _characters("left_lines") / F.greatest(_characters("lines"), F.lit(1))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (share_left >= min_left)).alias("kept"),
        share_left.alias("share_left"), "content", "boilerplate",
    )


def clean_documents(docs: DataFrame, min_documents: int = 20, min_left: float = 0.3) -> DataFrame:
    """The documents that ``judge_documents`` keeps, without their boilerplate lines; other columns stay."""
    verdicts = judge_documents(docs.select("doc_id", "source", "text"), min_documents, min_left).where("kept")
    key, content, lines = (free_name(docs, name) for name in ("of_doc", "of_content", "boilerplate"))
    verdicts = verdicts.select(F.col("doc_id").alias(key), F.col("content").alias(content), F.col("boilerplate").alias(lines)).distinct()
    kept = docs.join(verdicts, F.col("doc_id").eqNullSafe(F.col(key)) & (F.xxhash64("text") == F.col(content)))
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(lines, _line_hash(F.col("source"), line)))
    return kept.withColumn("text", F.array_join(left, "\n")).select(docs.columns)
