"""Quality filter by importance resampling: keep the documents that read like the target text.

Two bag-of-n-gram models are counted with hashed features: one over labelled good documents (the
target), one over the whole raw corpus. A document's importance weight is the ratio of its
probabilities under the two, per feature so that long texts do not win or lose by length alone.
Resampling without replacement in proportion to such weights is a top-k over log weight plus
Gumbel noise, which needs one pass and no sequential draws.

The features are runs of four bytes, which carry over to words never seen before and to any
language, and pairs of neighbouring words, told apart only by whether a word follows itself.

A few insults hardly change the mean over a long text. How words begin that mark toxic text is therefore
learned apart from the n-grams, and a document with too many of such words gets next to no weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import cut_lineage, free_name

BITS = 14
GRAMS = 1 << BITS
FEATURES = GRAMS + 2  # the last two count word pairs: different, equal
PIECE = 1 << 20
# The share of the raw model in the target model, for runs of bytes and for word pairs. It keeps a
# run that the labelled texts happen to lack from counting as impossible. Pairs are only two.
RUN_SMOOTHING, PAIR_SMOOTHING = 0.1, 0.001
# So many neutral features are added to every text: a few odd characters say little about it.
NEUTRAL = 100
# How far weights outweigh the noise: documents trade places only within about 1 / SHARPNESS.
SHARPNESS = 500
# Log weights are summed as whole multiples of 2**-20, so that every pass gets the same total.
SCALE = 1 << 20
# Taken off the log weight of toxic texts. No other text gets as low as half of it.
TOXIC_LOSS = 20 * SCALE
WORD = re.compile(r"\w{1,32}")
# Toxic words are told by their first letters, so that their other forms are known too.
BEGINNINGS = range(3, 9)
# A text uses a beginning if one in so many of its words has it; single finds in long texts prove nothing.
RARE = 300
# Evidence for a toxic beginning, which one harmless one in about ten million reaches by chance.
SURE = 30


def features(text: bytes) -> Iterator[np.ndarray]:
    """The feature numbers of a text, in pieces that bound the memory for long texts."""
    for at in range(0, max(len(text), 1), PIECE):
        raw = np.frombuffer(b" " + text[at : at + PIECE + 3] + b"   ", np.uint8).astype(np.uint32)
        runs = raw[:-3] | raw[1:-2] << np.uint32(8) | raw[2:-1] << np.uint32(16) | raw[3:] << np.uint32(24)
        yield (runs * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    words = text.split()
    equal = sum(map(eq, words, words[1:]))
    yield np.repeat(np.array([GRAMS, GRAMS + 1]), [max(len(words) - 1 - equal, 0), equal])


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text").cast(pa.large_binary()).fill_null(b""):
        yield text.as_py()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of all features over a whole task, one row per feature seen."""
    counts = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text in _texts(batch):
            for found in features(text):
                counts += np.bincount(found, minlength=FEATURES)
    seen = np.nonzero(counts)[0]
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["feature", "n"])


def feature_counts(docs: DataFrame) -> np.ndarray:
    """Feature counts over all documents. The table that reaches the driver has a row per feature."""
    counted = docs.select("text").mapInArrow(_count_features, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    counts = np.zeros(FEATURES)
    for row in counted.collect():
        counts[row["feature"]] = row["n"]
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability for every feature, in units of 2**-20.

    Runs of bytes and word pairs are two separate distributions. Without target text all are 0.
    """
    ratios = np.zeros(FEATURES)
    for part, smoothing in ((slice(0, GRAMS), RUN_SMOOTHING), (slice(GRAMS, FEATURES), PAIR_SMOOTHING)):
        t, r = target[part], raw[part] + 0.5
        if t.sum():
            ratios[part] = np.log((1 - smoothing) * (t / t.sum()) / (r / r.sum()) + smoothing)
    return np.round(ratios * SCALE).astype(np.int64)


def log_weight(text: bytes, ratios: np.ndarray) -> int:
    """The text's mean log ratio per feature, in units of 2**-20."""
    total, n = 0, NEUTRAL
    for found in features(text):
        total += int(ratios[found].sum())
        n += len(found)
    return total // n


def text_words(text: bytes) -> list[str]:
    """The words of a text in lower case; longer runs of letters count in pieces of 32."""
    return WORD.findall(text.decode("utf-8", "ignore").lower())


def usual_beginnings(text: bytes) -> set[str]:
    """The beginnings that at least one in ``RARE`` of the text's words has."""
    words = text_words(text)
    found = Counter(word[:n] for word in words for n in BEGINNINGS if n <= len(word))
    return {beginning for beginning, count in found.items() if count * RARE >= len(words)}


def _list_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic in zip(_texts(batch), batch.column("toxic")):
            found = pa.array(list(usual_beginnings(text)), pa.string())
            yield pa.RecordBatch.from_arrays([found, pa.repeat(toxic, len(found))], names=["beginning", "toxic"])


def toxic_beginnings(examples: DataFrame, held_out: DataFrame) -> frozenset[str]:
    """Beginnings of words that toxic texts use more than others, learned from ``examples`` and confirmed on ``held_out``.

    Both have text and toxic (boolean); copies of a text count once. Thousands of beginnings are tried,
    so one needs evidence (twice the log likelihood ratio) that none reaches by chance. In both
    sets most texts that use it must be toxic.
    """
    texts = examples.select("text", "toxic").distinct()
    share = texts.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if not share or share == 1:
        return frozenset()

    def used(texts: DataFrame) -> DataFrame:
        found = texts.mapInArrow(_list_beginnings, "beginning string, toxic boolean").groupBy("beginning")
        return found.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).where("toxic > clean")

    n = F.col("toxic") + F.col("clean")
    evidence = F.col("toxic") * F.log(F.col("toxic") / (n * share)) + F.col("clean") * F.log(F.greatest("clean", F.lit(1)) / (n * (1 - share)))
    learned = used(texts).where(2 * evidence >= SURE).select("beginning")
    confirmed = learned.join(used(held_out.select("text", "toxic").distinct()), "beginning", "left_semi")
    return frozenset(row["beginning"] for row in confirmed.collect())


class ToxicShare(dict):
    """Tells the share of a text's words that begin like toxic ones; remembers the words it has seen."""

    def __init__(self, beginnings: frozenset[str]):
        self.beginnings = beginnings

    def __missing__(self, word: str) -> bool:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = any(word[:n] in self.beginnings for n in BEGINNINGS)
        return found

    def of(self, text: bytes) -> float:
        words = text_words(text) if self.beginnings else []
        return sum(map(self.__getitem__, words)) / max(len(words), 1)


def toxic_limit(beginnings: frozenset[str], held_out: DataFrame) -> float:
    """The share of toxic words that parts held-out toxic texts from others best."""

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic = ToxicShare(beginnings)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([toxic.of(text) for text in _texts(batch)], pa.float64())], names=["toxic", "share"])

    found = held_out.select("text", "toxic").mapInArrow(shares, "toxic boolean, share double").toPandas()
    toxic, clean = (-found.loc[found["toxic"] == side, "share"].to_numpy(float) for side in (True, False))
    return -dividing_weight(clean, toxic) if beginnings else np.inf


def gumbel_noise(ids: np.ndarray, seed: int) -> np.ndarray:
    """Standard Gumbel noise that depends on the id alone."""
    x = ids.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((x ^ (x >> np.uint64(31))) >> np.uint64(12)).astype(float) / 2**52 + 2.0**-54
    return np.round(-np.log(-np.log(uniform)) * SCALE).astype(np.int64)


def _weigher(ratios: np.ndarray, beginnings: frozenset[str], limit: float, seed: int, weight: str, rank: str) -> Callable:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic = ToxicShare(beginnings)
        for batch in batches:
            weights = np.array([log_weight(text, ratios) - TOXIC_LOSS * (toxic.of(text) > limit) for text in _texts(batch)], np.int64)
            noise = gumbel_noise(batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False), seed)
            new = [pa.array(weights), pa.array(SHARPNESS * weights + noise)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, weight, rank])

    return weigh


def kth_largest(df: DataFrame, column: str, k: int) -> int | None:
    """The k-th largest value of an integer column, found by narrowing a histogram.

    Each pass counts the rows in up to 4096 equal ranges and goes on inside the one that holds
    the k-th, so no more than 4096 counts reach the driver and nothing is sorted.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return None
    while low < high:
        width = (high - low) // 4096 + 1
        inside = df.where(F.col(column).between(low, high))
        bins = inside.groupBy(F.expr(f"(`{column}` - ({low})) div {width}L").alias("bin")).agg(F.count("*").alias("n"))
        for row in sorted(bins.collect(), key=lambda row: -row["bin"]):
            if row["n"] >= k:
                low, high = low + row["bin"] * width, min(high, low + (row["bin"] + 1) * width - 1)
                break
            k -= row["n"]
    return low


def dividing_weight(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that parts held-out good documents from bad ones with the fewest errors.

    Errors count as shares of either side. Among equal cuts the middle one is taken. Without bad
    documents all good ones pass.
    """
    if not len(good) or not len(bad):
        return good.min() if len(good) else -np.inf
    values = np.unique(np.concatenate((good, bad)))
    cuts = np.concatenate((values[:1], (values[:-1] + values[1:]) / 2))
    lost = np.searchsorted(np.sort(good), cuts) / len(good)
    passed = 1 - np.searchsorted(np.sort(bad), cuts) / len(bad)
    best = np.flatnonzero(lost + passed <= (lost + passed).min() + 1e-12)
    return float(cuts[best[len(best) // 2]])


class TargetSampler:
    """Importance weights for a corpus, and the Gumbel cut that selects from it.

    ``labels`` (doc_id, quality 0 or 1 and, if known, toxic 0 or 1) is read up to ``max_labels``
    rows, chosen by a hash of their id. A document is good if its quality is 1 and it is not toxic.
    Half of the good ones are the target text, and half of the toxic ones show how toxic words
    begin. All others set the weight from which on a document counts as fit. The raw model, the
    number of fit documents and the selection cover every document: as many are selected as are fit.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, seed: int = 11):
        order = F.xxhash64("labelled_id", F.lit(seed))
        is_toxic = F.coalesce(F.col("toxic") == 1, F.lit(False)) if "toxic" in labels.columns else F.lit(False)
        sample = (
            labels.select(F.col("doc_id").alias("labelled_id"), "quality", is_toxic.alias("toxic"))
            .where((F.col("quality").isin(0, 1) | F.col("toxic")) & F.col("labelled_id").isNotNull())
            .groupBy("labelled_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
            .orderBy(order, "labelled_id").limit(max_labels)
            .select("labelled_id", "toxic", (~F.col("toxic") & (F.col("quality") == 1)).alias("good"), (F.pmod(order, F.lit(2)) == 0).alias("half"))
            .withColumn("is_example", F.col("half") & (F.col("good") | F.col("toxic")))
        )
        # Bounded by max_labels, so it is sent to the texts rather than the texts to it.
        labelled = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(cut_lineage(sample)), F.col("doc_id") == F.col("labelled_id")))
        examples, held_out = labelled.where("is_example"), labelled.where("not is_example")
        self.seed = seed
        self.ratios = log_ratios(feature_counts(examples.where("good")), feature_counts(docs))
        self.toxic = toxic_beginnings(examples, held_out)
        self.toxic_limit = toxic_limit(self.toxic, held_out)
        weighed = self.weigh(held_out.select("doc_id", "text", "good")).select("good", "weight").toPandas()
        good, bad = (weighed.loc[weighed["good"] == side, "weight"].to_numpy(float) for side in (True, False))
        self.fit_from = max(dividing_weight(good, bad), -TOXIC_LOSS / 2)
        self.weights = cut_lineage(self.weigh(docs.select("doc_id", "text")).drop("text"))
        fit = self.weights.where(F.col("weight") >= F.lit(self.fit_from)).count()
        self.cut = kth_largest(self.weights, "rank", fit)

    def weigh(self, docs: DataFrame, weight: str = "weight", rank: str = "rank") -> DataFrame:
        """Add each document's log weight and its rank (sharpened weight plus noise), in units of 2**-20."""
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), f"`{weight}` long, `{rank}` long"])
        return docs.mapInArrow(_weigher(self.ratios, self.toxic, self.toxic_limit, self.seed, weight, rank), schema)

    def selected(self, rank: str = "rank") -> Column:
        return F.col(rank) >= F.lit(self.cut) if self.cut is not None else F.lit(False)


def score_documents(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, seed: int = 11) -> DataFrame:
    """doc_id, log_weight (target over raw, per feature) and selected for every row.

    An empty or null text is weighed as a single blank. A row whose rank ties with the last
    selected one is selected too. Without labelled good text every document that isn't toxic is
    selected.
    """
    sampler = TargetSampler(docs, labels, max_labels, seed)
    return sampler.weights.select("doc_id", (F.col("weight") / SCALE).alias("log_weight"), sampler.selected().alias("selected"))


def select_documents(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, seed: int = 11) -> DataFrame:
    """The documents that ``score_documents`` selects, with all their columns.

    Weights are computed again while filtering, which is cheaper than shuffling the texts.
    """
    sampler = TargetSampler(docs, labels, max_labels, seed)
    weight, rank = free_name(docs, "weight"), free_name(docs, "rank")
    return sampler.weigh(docs, weight, rank).where(sampler.selected(rank)).drop(weight, rank)
