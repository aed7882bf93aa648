"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken ``target / source size`` times. That rate is rarely
whole, so each document gets the whole part plus one more copy with the fractional part as its
probability. Independent draws would miss the target by the square root of the corpus size.
Pivotal rounding instead lets two documents bargain: words move from one document's expected
share to the other's until one of the shares is a whole copy. The sum of expected words never
changes, so a source ends within half a document of its target.

The bargaining runs as a reduction tree. Documents are dealt into groups of about ``FAN``; each
group settles all but one of its documents, and the unsettled ones meet in the next round. No
group holds more than a few hundred documents, however large its source is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.common import cut_lineage, free_name, words

FAN = 64
ITEM = "struct<doc_id:bigint,size:bigint,share:double>"
SETTLED = "array<struct<doc_id:bigint,size:bigint,extra:int>>"


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (number of words; 0 for a null text) of every row."""
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))


def source_sizes(sized: DataFrame) -> DataFrame:
    """One row per source (null is a source too) with its number of documents and of words."""
    return sized.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))


def rotating_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add a weight to every source: the given weights in turn, by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, F.pmod(place, F.lit(len(weights)))))


def share_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Split ``share`` times the words of all sources by weight, never over a source's cap.

    A source's cap is ``max_repeats`` times its own words. What a capped source leaves goes to
    the others by weight. Filling proceeds as water rises: sources reach their caps in the order
    of cap over weight, so one ordered pass over the sources (one row each) finds which ones do.
    """
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = (
        sources.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("full_before", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(onward))
        .withColumn("capped", F.col("level") * F.col("weight_left") + F.col("full_before") <= F.col("budget"))
        .withColumn("open_weight", F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything))
        .withColumn("capped_words", F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0)))
    )
    rest = (F.col("budget") - F.col("capped_words")) * F.col("weight") / F.col("open_weight")
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least(rest, F.col("cap")))
    return filled.select("source", "n_docs", "source_size", target.alias("target"))


def _bargain(state: Column, item: Column, seed: int) -> Column:
    """One step of pivotal rounding between the unsettled document and the next one.

    ``up`` is the most words that can move to the unsettled document, ``down`` the most that can
    move away from it. Moving up with probability down / (up + down) keeps every document's
    expected share as it was.
    """
    held = state["held"]
    a, b = held["share"], item["share"]
    a_size, b_size = held["size"], item["size"]
    up = F.least((1 - a) * a_size, b * b_size)
    down = F.least(a * a_size, (1 - b) * b_size)
    chance = F.shiftrightunsigned(F.xxhash64(held["doc_id"], item["doc_id"], F.lit(seed)), 11) / F.lit(float(2**53))
    upward = chance * (up + down) < down
    held_settles = F.when(upward, (1 - a) * a_size <= b * b_size).otherwise(a * a_size <= (1 - b) * b_size)
    # The settled document ends with a whole copy or none; the other takes up the difference.
    extra = F.when(upward == held_settles, 1).otherwise(0)
    moved = F.when(held_settles, b + (a - extra) * a_size / b_size).otherwise(a + (b - extra) * b_size / a_size)

    def document(field: str, settled: bool) -> Column:
        first, second = (held, item) if settled else (item, held)
        return F.when(held_settles, first[field]).otherwise(second[field])

    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), moved))
    return F.struct(
        F.struct(document("doc_id", False).alias("doc_id"), document("size", False).alias("size"), share.alias("share")).alias("held"),
        F.array_append(
            state["settled"],
            F.struct(document("doc_id", True).alias("doc_id"), document("size", True).alias("size"), extra.alias("extra")),
        ).alias("settled"),
    )


def _settle_groups(items: DataFrame, seed: int) -> DataFrame:
    """Settle all but one document of every (source, slot) group."""
    grouped = items.groupBy("source", "slots", "slot").agg(F.sort_array(F.collect_list("item")).alias("items"))
    start = F.struct(F.get("items", F.lit(0)).alias("held"), F.array().cast(SETTLED).alias("settled"))
    state = F.aggregate(
        F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))),
        start.cast(f"struct<held:{ITEM},settled:{SETTLED}>"),
        lambda acc, item: _bargain(acc, item, seed).cast(f"struct<held:{ITEM},settled:{SETTLED}>"),
    )
    return grouped.select("source", "slots", "slot", state.alias("state")).select("source", "slots", "slot", "state.*")


def draw_copies(sized: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """Decide how often each document is taken so that every source meets its target.

    ``sized`` has doc_id, source and size; ``targets`` comes from ``share_targets``. Returns
    doc_id, source, size, source_size, target and copies, one row for each input row. The draw
    depends on ids and sizes alone, so a rerun agrees. Empty documents take the whole part of
    the rate. Rows that repeat a doc_id are drawn one by one.
    """
    rates = targets.select(
        F.col("source").alias("of"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        F.ceil(F.col("n_docs") / FAN).alias("slots"),
    )
    rated = sized.join(rates, sized["source"].eqNullSafe(rates["of"])).drop("of")
    whole = F.floor("rate").cast("int")
    share = F.col("rate") - F.floor("rate")
    open_item = (share > 0) & (F.col("size") > 0)
    level = _settle_groups(
        rated.where(open_item).select(
            "source", "slots", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "slots").alias("slot"),
            F.struct("doc_id", "size", share.alias("share")).alias("item"),
        ),
        seed,
    )
    settled = []
    slots = targets.agg(F.max(F.ceil(F.col("n_docs") / FAN))).first()[0] or 0
    for depth in range(1 + math.ceil(math.log(max(slots, 1), FAN) + 1e-9)):
        level = cut_lineage(level)
        settled.append(level.select("source", F.inline("settled")))
        if slots <= 1:
            break
        slots = math.ceil(slots / FAN)
        fewer = F.ceil(F.col("slots") / FAN)
        level = _settle_groups(
            level.select("source", fewer.alias("slots"), F.pmod("slot", fewer).alias("slot"), F.col("held").alias("item")),
            seed + depth + 1,
        )
    last = F.when(F.col("held.share") >= 0.5, 1).otherwise(0)
    settled.append(level.select("source", "held.doc_id", "held.size", last.alias("extra")))
    drawn = settled[0]
    for part in settled[1:]:
        drawn = drawn.unionByName(part)
    drawn = drawn.join(rates, drawn["source"].eqNullSafe(rates["of"]))
    outright = rated.where(~open_item).withColumn("extra", F.lit(0))
    columns = ["doc_id", "source", "size", "source_size", "target", (whole + F.col("extra")).alias("copies")]
    return drawn.select(*columns).unionByName(outright.select(*columns))


def mix_documents(docs: DataFrame, weights: tuple[int, ...], share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """The documents of the mix, with a column ``copies`` saying how often each is taken.

    Documents that the mix leaves out are gone. Rows that share a doc_id share the highest count
    drawn for it. A column of the input named ``copies`` keeps its name; the new one is then
    ``_copies``.
    """
    copies, key = free_name(docs, "copies"), free_name(docs, "of_doc")
    sized = cut_lineage(document_sizes(docs))
    targets = cut_lineage(share_targets(rotating_weights(source_sizes(sized), weights), share, max_repeats))
    drawn = draw_copies(sized, targets).groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(copies))
    taken = drawn.where(F.col(copies) > 0)
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken[key])).drop(key)
