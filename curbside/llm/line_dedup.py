"""Line deduplication: a line that several documents hold stays in the first of them alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import free_name

MIN_KEY = 10


def line_keys(text: bytes, min_key: int = MIN_KEY) -> list[bytes | None]:
    """A 16-byte hash of every line, trimmed and with A-Z in lower case; None for short lines.

    On bytes, strip() and lower() treat ASCII alone, which is the rule wanted here.
    """
    keys: list[bytes | None] = []
    for line in text.split(b"\n"):
        key = line.strip().lower()
        short = len(key) < min_key or (len(key) < 4 * min_key and len(key.decode("utf-8", "replace")) < min_key)
        keys.append(None if short else xxhash.xxh3_128_digest(key))
    return keys


def _as_bytes(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.large_binary()).fill_null(b"")


def _held_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct line keys of every document, as two integers each."""
    for batch in batches:
        ids, digests = [], []
        for row, text in enumerate(_as_bytes(batch.column("text"))):
            held = {k for k in line_keys(text.as_py()) if k}
            ids += [row] * len(held)
            digests += held
        high_low = np.frombuffer(b"".join(digests), dtype=">i8").astype(np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(ids, pa.int64())), pa.array(high_low[:, 0]), pa.array(high_low[:, 1])],
            names=["doc_id", "high", "low"],
        )


def _line_remover(dropped: str, n_lines: str, n_dropped: str):
    """A task function that rejoins each text without the lines whose keys its row lists."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, lost = [], [], []
            for text, listed in zip(_as_bytes(batch.column("text")), batch.column(dropped)):
                text, gone = text.as_py(), set(listed.as_py() or ())
                lines = kept = text.split(b"\n")
                if gone:
                    kept = [line for line, key in zip(lines, line_keys(text)) if key not in gone]
                texts.append(b"\n".join(kept))
                before.append(len(lines))
                lost.append(len(lines) - len(kept))
            rest = batch.drop_columns([dropped, "text"])
            new = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(lost, pa.int64())]
            yield pa.RecordBatch.from_arrays([*rest.columns, *new], names=[*rest.schema.names, "text", n_lines, n_dropped])

    return remove


def drop_shared_lines(docs: DataFrame, min_documents: int = 2) -> DataFrame:
    """Drop every line that ``min_documents`` documents hold, except in the smallest doc_id holding it.

    Returns the input with ``text`` rejoined from the lines that stay, ``n_lines`` (before) and
    ``n_dropped`` (with an underscore before a name already taken). Lines with fewer than ten characters always stay. A null or empty text is one
    empty line and comes back empty. Rows that share a doc_id are one document. A null doc_id is
    no document: it counts for no line, and its row loses the lines that are dropped elsewhere.

    Only 16-byte hashes are shuffled to find the lines. Counting combines before each shuffle,
    and the lines to drop come back through a join whose heavy keys Spark splits.
    """
    keys = docs.select("doc_id", "text").mapInArrow(_held_keys, "doc_id long, high long, low long")
    shared = (
        keys.groupBy("high", "low")
        .agg(F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first"))
        .where(F.col("n") >= min_documents)
        .select("high", "low", "first")
    )
    digest = F.unhex(F.concat(F.lpad(F.hex("high"), 16, "0"), F.lpad(F.hex("low"), 16, "0")))
    of, dropped, n_lines, n_dropped = (free_name(docs, c) for c in ("of_doc", "dropped", "n_lines", "n_dropped"))
    losses = (
        keys.join(shared, ["high", "low"])
        .where(~F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias(of)).agg(F.collect_set(digest).alias(dropped))
    )
    joined = docs.join(losses, docs["doc_id"].eqNullSafe(losses[of]), "left").drop(of)
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"text string, `{n_lines}` long, `{n_dropped}` long"])
    return joined.mapInArrow(_line_remover(dropped, n_lines, n_dropped), schema)
