"""Near-duplicate documents by SimHash: fingerprints, exact links within a bit distance, groups.

Fingerprints are compared in tiles with numpy's exclusive-or and bit counts. To compare few of
all pairs and still miss none, the 64 bits are cut into blocks: two fingerprints that differ in
at most ``distance`` bits agree on at least ``blocks - distance`` whole blocks, so each is filed
under every such choice of blocks and compared within its files alone. A large file is cut into
tiles, and each pair of tiles is a task's work of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import cut_lineage, free_name
from curbside.llm.components import connected_components

TILE = 4096
STRIP = 512


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of the text's word shingles, A-Z in lower case; 0 if it has no words.

    Every shingle votes with the 64 bits of its XXH64 (seed 42), repeats included. A bit is set
    when over half of the shingles set it. A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes, step = np.zeros(64, np.int64), 65536
    for at in range(0, len(starts), step):
        part = [digest(joined[a:b], 42) for a, b in zip(starts[at : at + step], ends[at : at + step])]
        votes += np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def _fingerprinter(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
            prints = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return run


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed integer) of every row."""
    return docs.select("doc_id", "text").mapInArrow(_fingerprinter(shingle), "doc_id long, fingerprint long")


def filed(prints: DataFrame, distance: int, blocks: int) -> DataFrame:
    """File each fingerprint under every choice of ``blocks - distance`` of its blocks."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen) for chosen in combinations(range(blocks), blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    files = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    return prints.select("fingerprint", F.inline(files))


def tile_links(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles, as two arrays of fingerprints.

    Both sides are sorted by population count and compared strip by strip. Two numbers differ in
    at least as many bits as their population counts do, so strips further apart are skipped.
    """
    same = left is right
    left = left[np.argsort(np.bitwise_count(left), kind="stable")]
    right = left if same else right[np.argsort(np.bitwise_count(right), kind="stable")]
    values, place = np.unique(np.concatenate((left, right)), return_inverse=True)
    group = np.arange(len(values))
    a_place, b_place = place[: len(left)], place[len(left) :]

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    for i in range(0, len(left), STRIP):
        a = left[i : i + STRIP]
        a_low, a_high = int(np.bitwise_count(a[0])), int(np.bitwise_count(a[-1]))
        for j in range(i if same else 0, len(right), STRIP):
            b = right[j : j + STRIP]
            if int(np.bitwise_count(b[0])) > a_high + distance:
                break
            if int(np.bitwise_count(b[-1])) < a_low - distance:
                continue
            near_a, near_b = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= distance)
            pairs = np.stack((group[a_place[i + near_a]], group[b_place[j + near_b]]))
            for x, y in np.unique(pairs[:, pairs[0] != pairs[1]], axis=1).T.tolist():
                x, y = root(x), root(y)
                group[max(x, y)] = min(x, y)
    roots = np.array([root(x) for x in range(len(values))], np.int64)
    moved = roots != np.arange(len(values))
    return values[moved], values[roots[moved]]


def _tile_comparer(distance: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]
            for one, other in zip(batch.column("tile"), batch.column("other")):
                left = one.values.to_numpy().view(np.uint64)
                found.append(tile_links(left, other.values.to_numpy().view(np.uint64) if other.is_valid else left, distance))
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return compare


def fingerprint_links(prints: DataFrame, distance: int = 3, blocks: int = 5) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``distance`` bits of each other.

    Pairs that a chain of other links already joins may be left out, so a file of n fingerprints
    gives n - 1 links at most for each pair of tiles, not all its pairs.
    """
    files = filed(prints, distance, blocks)
    shared = files.groupBy("choice", "bits").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    n_tiles = F.ceil(F.col("n") / TILE)
    tiles = (
        files.join(shared, ["choice", "bits"])
        .groupBy("choice", "bits", n_tiles.alias("n_tiles"), F.pmod(F.xxhash64("fingerprint"), n_tiles).alias("number"))
        .agg(F.collect_list("fingerprint").alias("tile"))
    )
    alone = tiles.where(F.col("n_tiles") == 1).select("tile", F.lit(None).cast("array<bigint>").alias("other"))
    several = cut_lineage(tiles.where(F.col("n_tiles") > 1))
    later = several.select("choice", "bits", F.col("number").alias("second"), F.col("tile").alias("other"))
    pairs = (
        several.withColumn("second", F.explode(F.sequence("number", F.col("n_tiles") - 1)))
        .join(later, ["choice", "bits", "second"])
        .select("tile", F.when(F.col("second") != F.col("number"), F.col("other")).alias("other"))
        .repartition("tile", "other")
    )
    return alone.unionByName(pairs).mapInArrow(_tile_comparer(distance), "a long, b long").distinct()


def group_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3, blocks: int = 5) -> DataFrame:
    """doc_id, fingerprint and component_id of every row.

    Documents link when their fingerprints differ in at most ``distance`` bits, and a component
    holds all documents that a chain of links joins; its id is its smallest doc_id. Texts
    without words (null ones too) have fingerprint 0 and link like any other. A null doc_id
    belongs to its group but never names it, unless the whole group has none. Fingerprints are
    compared once however many documents share them.
    """
    marked = cut_lineage(fingerprints(docs, shingle))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), distance, blocks))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("group", F.coalesce("component", "fingerprint"))
    ids = named.groupBy(F.col("group").alias("of_group")).agg(F.min("first").alias("component_id"))
    by_print = named.join(ids, F.col("group") == F.col("of_group")).select(F.col("fingerprint").alias("print"), "component_id")
    return marked.join(by_print, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near copies: of each group the smallest doc_id stays.

    Rows that share that doc_id all stay; rows with a null doc_id stay if their group has no other.
    """
    key = free_name(docs, "kept_id")
    groups = group_near_copies(docs, shingle, distance)
    firsts = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(firsts, docs["doc_id"].eqNullSafe(F.col(key)), "left_semi")
