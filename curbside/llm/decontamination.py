"""Benchmark decontamination: find test items that training documents contain.

The test items form a BM25 inverted index. Every passage of every training document is a query
against it, answered with block-max WAND: items whose best possible score stays below the
threshold are skipped, block by block, and all others are returned. A hit counts as a leak only
if the passage holds both the question and the answer nearly word for word.

Scores are relative to the score an item gives its own text, so one threshold suits all items.
Most passages are ruled out beforehand by a bound on every item's score: its words that are
common among the items count as present, and only the rarer ones are looked up.
"""

from __future__ import annotations

import math
import pickle
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import cut_lineage

K1, B = 1.2, 0.75
SHINGLE, OVERLAP = 5, 0.8
BLOCK = 64
CELLS = 1 << 20
POSTINGS_PER_SHARD = 1_000_000
SHARDS_AT_ONCE = 8
WORD = re.compile(r"[^\W_]+")


def tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [pa.array([tokens(t.as_py()) for t in batch.column(c)], pa.list_(pa.string())) for c in ("question", "answer")]
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("item_id"), *sides], names=["key", "item_id", "question", "answer"])


def weigh_terms(items: DataFrame) -> DataFrame:
    """item_id, question and answer words, and the BM25 weight of every distinct word of each item.

    ``items`` has item_id, question and answer. Document frequencies and lengths are those of
    all items. Items without words are left out, and repeated rows count once.
    """
    keyed = items.select(F.xxhash64("item_id", "question", "answer").alias("key"), "item_id", "question", "answer").dropDuplicates(["key"])
    split = cut_lineage(keyed.mapInArrow(_tokenize, "key long, item_id long, question array<string>, answer array<string>"))
    term = F.explode(F.concat("question", "answer")).alias("term")
    counts = split.select("key", (F.size("question") + F.size("answer")).alias("length"), term).groupBy("key", "length", "term").agg(F.count("*").alias("tf"))
    n_items, mean_length = counts.select("key", "length").distinct().agg(F.count("*"), F.avg("length")).first()
    spread = counts.groupBy("term").agg(F.count("*").alias("df"))
    rarity = F.log(1 + (F.lit(n_items) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = rarity * F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("length") / F.lit(mean_length or 1.0)))
    weighted = counts.join(spread, "term").groupBy("key").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
    return split.join(weighted, "key")


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


class ItemIndex:
    """An inverted index over test items, with the highest weight of every block of postings."""

    def __init__(self, rows: list, threshold: float):
        self.threshold = threshold
        self.ids = [row["item_id"] for row in rows]
        self.sides = [(row["question"], row["answer"]) for row in rows]
        self.reach = 2 * max((len(q) + len(a) for q, a in self.sides), default=1)
        self.terms: dict[str, int] = {}
        postings: list[list[tuple[int, float]]] = []
        for item, row in enumerate(rows):
            own = sum(t["weight"] for t in row["terms"])
            for t in row["terms"]:
                number = self.terms.setdefault(t["term"], len(postings))
                if number == len(postings):
                    postings.append([])
                postings[number].append((item, t["weight"] / own))
        self.items = [[item for item, _ in p] for p in postings]
        self.weights = [[w for _, w in p] for p in postings]
        self.block_tops = [[max(w[i : i + BLOCK]) for i in range(0, len(w), BLOCK)] for w in self.weights]
        self.tops = [max(b) for b in self.block_tops]
        self._set_apart_common_terms()

    def _set_apart_common_terms(self) -> None:
        """Find terms in so many items that together they give none of them half the threshold.

        ``common`` is what they can give each item. The postings of all other terms are laid end
        to end; term t has those from ``starts[t]`` to ``starts[t] + counts[t]``.
        """
        self.common = np.zeros(len(self.ids))
        self.counts = np.array([len(p) for p in self.items] + [0])
        for term in np.argsort(-self.counts[:-1], kind="stable").tolist():
            given = self.common.copy()
            given[self.items[term]] += self.weights[term]
            if self.counts[term] < 3 or given.max() >= self.threshold / 2:
                break
            self.common, self.counts[term] = given, 0
        self.starts = np.cumsum(self.counts) - self.counts
        kept = [t for t in range(len(self.items)) if self.counts[t]]
        self.rare_items = np.array([i for t in kept for i in self.items[t]], np.int64)
        self.rare_weights = np.array([w for t in kept for w in self.weights[t]])

    def promising(self, numbers: np.ndarray, half: int) -> np.ndarray:
        """The passages (numbers of their first half) in which some item might reach the threshold."""
        counts = self.counts[numbers]
        places = np.repeat(self.starts[numbers] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        halves = np.repeat(np.arange(len(numbers)) // half, counts)
        items, weights = self.rare_items[places], self.rare_weights[places]
        n_halves, found = -(-len(numbers) // half), []
        step = max(1, CELLS // len(self.ids))
        for first in range(0, max(n_halves - 1, 1), step):
            n = min(step, n_halves - first) + 1
            inside = slice(*np.searchsorted(halves, (first, first + n)))
            cells = (halves[inside] - first) * len(self.ids) + items[inside]
            scores = np.bincount(cells, weights[inside], n * len(self.ids)).reshape(n, -1)
            reached = (scores[:-1] + scores[1:] + self.common >= self.threshold - 1e-9).any(axis=1)
            found.append(first + np.flatnonzero(reached))
        return np.unique(np.minimum(np.concatenate(found), max(n_halves - 2, 0)))

    def search(self, query: set[int]) -> list[tuple[int, float]]:
        """All items that score at least the threshold for the query's terms: block-max WAND."""
        threshold, found = self.threshold, []
        lists = [[self.items[t][0], 0, t] for t in query]  # current item, place in the postings, term
        while lists:
            lists.sort()
            bound = 0.0
            for pivot, (item, _, term) in enumerate(lists):
                bound += self.tops[term]
                if bound >= threshold:
                    break
            else:
                return found
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            upto, ends = 0.0, []
            for _, at, term in lists[: pivot + 1]:
                block = bisect_left(self.items[term], item, at) // BLOCK
                if block < len(self.block_tops[term]):
                    upto += self.block_tops[term][block]
                    ends.append(self.items[term][min((block + 1) * BLOCK, len(self.items[term])) - 1] + 1)
            if upto < threshold:
                # No item up to the nearest block end, or the next list's item, can reach the threshold.
                target = min([*ends, *(x[0] for x in lists[pivot + 1 : pivot + 2])], default=item + 1)
            elif lists[0][0] == item:
                score = sum(self.weights[term][at] for _, at, term in lists[: pivot + 1])
                if score >= threshold:
                    found.append((item, score))
                target = item + 1
            else:
                target = item
            lists = [moved for x in lists if (moved := self._advance(x, max(target, item)))]
        return found

    def _advance(self, cursor: list, target: int) -> list | None:
        item, at, term = cursor
        if item >= target:
            return cursor
        at = bisect_left(self.items[term], target, at)
        return [self.items[term][at], at, term] if at < len(self.items[term]) else None

    def leaks(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """Items that the text contains, each with its score, question overlap and answer overlap.

        Passages are twice as long as the longest item and start half a passage apart, so every
        item lies whole in one of them.
        """
        words = tokens(text)
        none, half = len(self.items), self.reach // 2
        numbers = np.fromiter((self.terms.get(w, none) for w in words), np.int64, len(words))
        leaks: dict[int, tuple[float, float, float]] = {}
        for start in (self.promising(numbers, half) * half).tolist() if words else ():
            passage = words[start : start + self.reach]
            hits = self.search(set(numbers[start : start + self.reach].tolist()) - {none})
            held = shingles(passage) if hits else set()
            for item, score in hits:
                question, answer = (self._overlap(side, held, passage) for side in self.sides[item])
                if question >= OVERLAP and answer >= OVERLAP:
                    leaks[item] = max(leaks.get(item, (0.0,)), (score, question, answer))
        return leaks

    @staticmethod
    def _overlap(side: list[str], held: set[tuple[str, ...]], passage: list[str]) -> float:
        """Share of the side's word shingles in the passage; a side shorter than one must occur whole."""
        if not side:
            return 1.0
        if len(side) < SHINGLE:
            return float(any(passage[i : i + len(side)] == side for i in range(len(passage) - len(side) + 1)))
        own = shingles(side)
        return len(own & held) / len(own)


def item_indexes(items: DataFrame, threshold: float) -> Iterator[tuple[list[Broadcast], bool]]:
    """The index over all items, in broadcast parts of about a million postings each.

    At most ``SHARDS_AT_ONCE`` parts come at a time, with a flag that says whether they are the whole
    index. If they aren't, they are destroyed when the next ones are asked for, so whatever needs
    them must be written by then. Executors thus never hold more, however many items there are.
    """
    weighted = cut_lineage(weigh_terms(items))
    n_parts = math.ceil((weighted.agg(F.sum(F.size("terms"))).first()[0] or 0) / POSTINGS_PER_SHARD)
    context = items.sparkSession.sparkContext
    for first in range(0, n_parts, SHARDS_AT_ONCE):
        numbers = range(first, min(first + SHARDS_AT_ONCE, n_parts))
        parts = (weighted.where(F.pmod("key", F.lit(n_parts)) == part).orderBy("key").collect() for part in numbers)
        # As bytes that carry the class along, for executors without this package.
        indexes = [context.broadcast(cloudpickle.dumps(ItemIndex(rows, threshold))) for rows in parts if rows]
        is_whole = n_parts <= SHARDS_AT_ONCE
        yield indexes, is_whole
        if not is_whole:
            for index in indexes:
                index.destroy()


def _leak_lister(index: Broadcast) -> Callable:
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = pickle.loads(index.value)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                for item, measures in items.leaks(text.as_py()).items():
                    rows.append(row)
                    found.append((items.ids[item], *measures))
            columns = [[f[i] for f in found] for i in range(4)]
            kinds = [pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)], names=names)

    return run


def _leak_filter(index: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = pickle.loads(index.value)
        for batch in batches:
            yield batch.filter(pa.array([not items.leaks(t.as_py()) for t in batch.column("text")], pa.bool_()))

    return run


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6) -> DataFrame:
    """One row for each document and test item it contains, with score and overlaps.

    Null and empty texts contain nothing. Repeated documents are reported each, repeated items
    once. Items with a null id are reported with a null item_id.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    texts = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for indexes, is_whole in item_indexes(items, threshold):
        for index in indexes:
            found = found.unionAll(texts.mapInArrow(_leak_lister(index), schema))
        found = found if is_whole else cut_lineage(found)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.6) -> DataFrame:
    """The documents that contain no test item, with all their columns.

    Null and empty texts stay, and repeated rows are judged each. Where the items don't fit into one
    broadcast index, the documents left are written after each part of it.
    """
    for indexes, is_whole in item_indexes(items, threshold):
        for index in indexes:
            docs = docs.mapInArrow(_leak_filter(index), docs.schema)
        docs = docs if is_whole else cut_lineage(docs)
    return docs


def split_items(benchmark: DataFrame) -> DataFrame:
    """Question and answer of test items stored as one ``text``.

    The answer is the last line, or of a single line the last sentence. A text of one sentence
    is all question.
    """
    text = F.btrim("text")
    answer = F.when(text.contains("\n"), F.regexp_extract(text, r"\n([^\n]*)\z", 1)).otherwise(F.regexp_extract(text, r"[.!?]\s+([^.!?]+[.!?]*)\z", 1))
    answer = F.coalesce(answer, F.lit(""))
    return benchmark.select("item_id", F.substr(text, F.lit(1), F.length(text) - F.length(answer)).alias("question"), answer.alias("answer"))
