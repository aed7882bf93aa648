"""Audit of sources: how far their word use diverges, from each other and from their language.

Every task folds whole documents into stripes: for each term of a language, the documents and the
occurrences by source. Stripes are small where the text is repetitive, and a term that every document
holds leaves a task once, not once per document. A task that holds too many passes them on and starts
afresh. Merged by term, each stripe gives that term's part of all divergences of its language, so
nothing larger than a stripe is ever gathered.

Shares are whole billionths and all arithmetic is exact, so results can be compared between runs.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.common import cut_lineage

# Letters are A-Z, a-z and everything outside ASCII. In UTF-8 those are the bytes from 128 on.
NO_LETTERS = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
LETTERS_ONLY = bytes(32 if NO_LETTERS.match(bytes([b])) else b for b in range(256))
PIECE = 1 << 20
# A task passes its stripes on when they hold so many counts.
MOST_COUNTS = 400_000
# The empty term stands for the documents themselves: its stripe names every source, even without terms.
ANY = b""
BILLION_STEPS = 3  # one billion is a thousand to this power
STRIPE = "lang string, term string, counts array<struct<source:string,documents:bigint,n:bigint>>"


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists that bound the memory for long texts."""
    plain = text.lower().translate(LETTERS_ONLY)
    at = 0
    while at < len(plain):
        end = plain.find(b" ", at + PIECE)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stripes of a task: for every language and term, documents and occurrences by source."""
    stripes: defaultdict[tuple[str, bytes], dict[str, list[int]]] = defaultdict(dict)
    held = 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        entries = list(stripes.items())
        for at in range(0, len(entries), 50_000):
            part = entries[at : at + 50_000]
            counts = [[(source, *pair) for source, pair in by_source.items()] for _, by_source in part]
            sources, documents, n = zip(*(entry for stripe in counts for entry in stripe))
            flat = pa.StructArray.from_arrays([pa.array(sources, pa.string()), pa.array(documents, pa.int64()), pa.array(n, pa.int64())], ["source", "documents", "n"])
            offsets = np.concatenate(([0], np.cumsum([len(stripe) for stripe in counts]))).astype(np.int32)
            languages, words = [lang for (lang, _), _ in part], [term.decode("utf-8", "replace") for (_, term), _ in part]
            yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(words, pa.string()), pa.ListArray.from_arrays(offsets, flat)], names=["lang", "term", "counts"])

    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
            found: dict[bytes, int] = defaultdict(int)
            for piece in terms(text.as_py()):
                for term in piece:
                    found[term] += 1
            found[ANY] = 0
            for term, n in found.items():
                by_source = stripes[lang, term]
                if source in by_source:
                    pair = by_source[source]
                    pair[0] += 1
                    pair[1] += n
                else:
                    by_source[source] = [1, n]
                    held += 1
            if held > MOST_COUNTS:
                yield from passed_on()
                stripes.clear()
                held = 0
    if stripes:
        yield from passed_on()


def merged_stripes(docs: DataFrame, min_documents: int) -> DataFrame:
    """lang, term and its counts by source, for terms in at least ``min_documents`` documents of the language."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    by_source = texts.mapInArrow(_fold, STRIPE).select("lang", "term", F.inline("counts")).groupBy("lang", "term", "source")
    summed = by_source.agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
    by_term = summed.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return by_term.where((F.col("documents") >= min_documents) | (F.col("term") == "")).drop("documents")


def _language_totals(stripes: DataFrame) -> DataFrame:
    """One row per language: how many terms it keeps, and its sources with their occurrences of these."""
    by_source = stripes.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = by_source.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    kept = stripes.groupBy(F.col("lang").alias("of")).agg(F.count_if(F.col("term") != "").alias("n_terms"))
    return sources.join(kept, F.col("lang") == F.col("of")).select("of", "n_terms", "sources")


def shares(counts: np.ndarray, totals: np.ndarray | int, n_terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * n_terms)), by long division that stays within 64 bits."""
    below = np.asarray(totals + 2 * n_terms, np.int64)
    whole, rest = np.divmod(np.asarray(counts, np.int64) + 2, below)
    for _ in range(BILLION_STEPS):
        digits, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + digits
    return 1 + whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class _Language:
    """What the stripes of one task add to the divergences of one language."""

    def __init__(self, sources: list[dict], n_terms: int, top: int):
        self.names = [s["source"] for s in sources]
        self.totals = np.array([s["total"] for s in sources], np.int64)
        self.n_terms, self.top = n_terms, top
        self.between = np.zeros((len(sources), len(sources)), np.int64)
        self.leading: list[list[tuple[int, str]]] = [[] for _ in sources]

    def add(self, words: list[str], counts: pa.ListArray) -> None:
        flat = counts.flatten()
        place = pc.index_in(flat.field("source"), pa.array(self.names, pa.string())).to_numpy()
        n = np.zeros((len(words), len(self.names)), np.int64)
        n[np.repeat(np.arange(len(words)), pc.list_value_length(counts).to_numpy()), place] = flat.field("n").to_numpy()
        p = shares(n, self.totals, self.n_terms)
        q = shares(n.sum(axis=1), int(self.totals.sum()), self.n_terms)
        for i in range(len(self.names)):
            self.between[i] += divergence(p[:, i : i + 1], p).sum(axis=0)
            more = np.flatnonzero((n[:, i] > 0) & (p[:, i] > q))
            values = divergence(p[more, i], q[more])
            if len(more) > self.top:
                high = values >= np.partition(values, -self.top)[-self.top]
                more, values = more[high], values[high]
            leading = self.leading[i] + [(-int(value), words[at]) for at, value in zip(more, values)]
            self.leading[i] = sorted(leading)[: self.top]

    def rows(self, lang: str) -> Iterator[tuple[str, str, str, str, int]]:
        for i, source in enumerate(self.names):
            yield from ((lang, source, "pair", other, int(self.between[i, j])) for j, other in enumerate(self.names) if j != i)
            yield from ((lang, source, "term", term, -value) for value, term in self.leading[i])


def _diverge(top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, _Language] = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                if lang not in languages:
                    languages[lang] = _Language(own.column("sources")[0].as_py(), own.column("n_terms")[0].as_py(), top)
                real = own.filter(pc.not_equal(own.column("term"), ""))
                step = max(1, 2_000_000 // len(languages[lang].names))
                for at in range(0, real.num_rows, step):
                    part = real.slice(at, step)
                    languages[lang].add(part.column("term").to_pylist(), part.column("counts"))
        for lang, found in languages.items():
            rows = list(found.rows(lang))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["lang", "source", "part", "item", "value"])

    return run


def source_divergences(docs: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """How the word use of every source of a language differs, ranked: lang, source, part, item, value, rank.

    A source's share of a term is its count plus 2 over all its counts plus 2 for each term, in
    billionths plus 1. Two shares p and q diverge by floor((p - q)**2 / (p + q)). Part ``pair`` sums this
    over all terms for each other source of the language. Part ``term`` lists the ``top`` terms that the
    source uses more than its language does. Ranks run from 1 by falling value, then by item.

    Terms are runs of letters, with A-Z in lower case, in at least ``min_documents`` documents of the
    language; repeated rows count each time. Null texts, languages and sources are read as empty. A
    source without terms still has its pairs, which are 0 when the language keeps no term at all. An
    empty table gives no rows.
    """
    stripes = cut_lineage(merged_stripes(docs, min_documents))
    totals = cut_lineage(_language_totals(stripes))
    # Spark sends the totals to all tasks only if they are small.
    with_totals = stripes.join(totals, F.col("lang") == F.col("of")).drop("of")
    parts = with_totals.mapInArrow(_diverge(top), "lang string, source string, part string, item string, value long")
    summed = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return summed.withColumn("rank", _rank()).where((F.col("part") == "pair") | (F.col("rank") <= top))


def _rank() -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
