"""Exact substring deduplication across documents, by windows of words whose length doubles.

A run of words that two documents share also shares all its shorter parts. So windows are first
compared at a short length, and only where one is repeated in another document does the search go
on at twice that length, until the wanted length is reached. Most text drops out at the first,
cheap level.

At every level a full-length window is looked up by the shorter window inside it that has the
lowest hash. Equal full windows agree on that choice, so nothing is missed, and neighbouring
windows mostly share it: about a fifth of the positions are looked up at all.

Exact copies of a whole text are found by a hash of the text and take no part beyond the first
level: all of their words start in an earlier document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import cut_lineage

LONGEST_FIRST = 7
# Keys of the shorter levels only narrow the search, so fewer bits do.
SHORT_KEY = np.uint64((1 << 48) - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def levels(window: int) -> list[int]:
    """Window lengths from short to full, each twice the one before (an odd one, a word more): 13 gives 6, 13."""
    lengths = [window]
    while lengths[0] > LONGEST_FIRST:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word; equal words agree on every machine."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, by the starting word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total *= MIX
        total += words[i : i + n]
    total ^= total >> np.uint64(31)
    total *= MIX
    return total ^ (total >> np.uint64(29))


def lookup_keys(words: np.ndarray, length: int, window: int) -> np.ndarray:
    """For every full window, the lowest hash among the windows of ``length`` words inside it."""
    lowest = window_hashes(words, length)
    span, reach = window - length + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        reach += step
    return (lowest if length == window else lowest & SHORT_KEY).view(np.int64)


def _split(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or "").encode().split()


def _window_keys(length: int, window: int, before: int | None) -> Callable:
    """A task function that lists the distinct lookup keys of every document at one level.

    From the second level on, only windows whose key at the level before is repeated go on.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for row, text in enumerate(batch.column("text")):
                if before is not None and not batch.column("repeated")[row].is_valid:
                    continue
                words = _split(text)
                if len(words) < window:
                    continue
                words = word_hashes(words)
                own = lookup_keys(words, length, window)
                if before is not None:
                    own = own[np.isin(lookup_keys(words, before, window), batch.column("repeated")[row].values.to_numpy())]
                own = np.unique(own)
                ids.append(np.full(len(own), row))
                found.append(own)
                if sum(map(len, found)) > 1_000_000:
                    yield _keyed(batch, ids, found)
                    ids, found = [], []
            if found:
                yield _keyed(batch, ids, found)

    return keys


def _keyed(batch: pa.RecordBatch, ids: list[np.ndarray], found: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(np.concatenate(ids))), pa.array(np.concatenate(found))], names=["doc_id", "key"])


def _keys(texts: DataFrame, length: int, window: int, before: int | None) -> DataFrame:
    return texts.mapInArrow(_window_keys(length, window, before), "doc_id long, key long").where(F.col("doc_id").isNotNull())


def _by_document(keys: DataFrame, held: DataFrame, only: Column | None = None) -> DataFrame:
    """The keys of each document that ``held`` lists too."""
    met = keys.join(held, "key")
    met = (met if only is None else met.where(only)).select(F.col("doc_id").alias("of_doc"), "key")
    # Lists of one or two keys each, as combined before a shuffle, would take more room than the keys.
    return met.repartition("of_doc").groupBy("of_doc").agg(F.collect_list("key").alias("repeated"))


def _exact_copies(docs: DataFrame) -> DataFrame:
    """The documents whose whole text an earlier document has, in every row where rows share a doc_id."""
    marked = docs.select(F.col("doc_id").alias("of_doc"), F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    firsts = marked.groupBy("h1", "h2").agg(F.min("of_doc").alias("first"))
    later = marked.join(firsts, ["h1", "h2"]).groupBy("of_doc").agg(F.min(F.col("of_doc") > F.col("first")).alias("is_later"))
    return later.where("is_later").select("of_doc")


def _word_remover(window: int) -> Callable:
    """A task function that removes the words covered by repeated full windows."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, repeated, copy in zip(batch.column("text"), batch.column("repeated"), batch.column("is_copy")):
                words = _split(text)
                n_words.append(len(words))
                if copy.as_py():
                    words = words if len(words) < window else []
                elif repeated.is_valid and len(words) >= window:
                    hit = np.isin(lookup_keys(word_hashes(words), window, window), repeated.values.to_numpy())
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[: len(hit)] += hit
                    edges[window : window + len(hit)] -= hit
                    covered = np.cumsum(edges)[:-1] > 0
                    words = [w for w, gone in zip(words, covered.tolist()) if not gone]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    return remove


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that starts in an earlier document too.

    Earlier means a smaller doc_id. Returns doc_id, ``text`` (the words that stay, joined by one
    space), n_words (before) and n_removed. Repeats inside one document stay. A null text has no
    words; texts shorter than the window lose nothing. Rows that share a doc_id are one document.
    A row with a null doc_id is compared with nothing and stays whole. Other columns are ignored.

    Runs are compared by 64-bit hashes. A run is removed by mistake only if its own hash and that
    of its chosen part both meet a stranger's.
    """
    texts = docs.select("doc_id", "text")
    copies = cut_lineage(_exact_copies(texts)).withColumn("is_copy", F.lit(True))
    narrowed, before = texts, None
    *shorter, full = levels(window)
    for length in shorter:
        keys = _keys(narrowed, length, window, before)
        held = keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("key")
        # Left joins keep the side of the texts the same everywhere, so that Spark shuffles it once.
        repeated = cut_lineage(_by_document(keys, held).join(copies, "of_doc", "left_anti"))
        narrowed = texts.join(repeated, F.col("doc_id") == F.col("of_doc"), "left").drop("of_doc")
        before = length
    keys = _keys(narrowed, full, window, before)
    firsts = keys.groupBy("key").agg(F.min("doc_id").alias("first"))
    later = _by_document(keys, firsts, F.col("doc_id") > F.col("first"))
    losses = later.join(copies, "of_doc", "full")
    return texts.join(losses, F.col("doc_id") == F.col("of_doc"), "left").drop("of_doc").mapInArrow(
        _word_remover(window), "doc_id long, text string, n_words long, n_removed long"
    )
