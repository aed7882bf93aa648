"""Language-model scores of documents from a weighted backoff automaton over the whole corpus.

The automaton has a state for every word, besides the start, which stands for no known history.
Reading a word takes the arc that the state has for it. Where it has none, the failure arc leads back
to the start, at a price, and the start has an arc for any word, known or not. Arc weights are smoothed
probabilities. The price leaves room for pairs never seen: their share is taken to be that of pairs
seen once (Good-Turing), and more after words that are rare themselves. What the failure arc then
leads to is spread like single words, so the probabilities after any history add up to 1.

The automaton grows with the corpus, so no task ever holds it. Documents are dealt into blocks of
bounded size. Each block lists the single words and pairs it needs, with its own counts, as sorted
64-bit keys. The lists are cut at the same keys everywhere; each range of keys adds up the counts of all
blocks and answers every block in the order of its list. Most pairs occur in one block only, so the
answers, which hold what others add, are nearly all zeros and take little room.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import free_name

BLOCK_BYTES = 16 << 20
# So many occurrences of a word are assumed on top, all followed by new pairs.
PRIOR = 5.0
PIECE = 1 << 20
ASKED = "part int, block int, keys binary, counts binary"
ANSWERED = "block int, part int, elsewhere binary, n_tokens long, n_words long, n_once long"
SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
MIX = np.uint64(0x9E3779B97F4A7C15)
ONE = np.uint64(1)


class WordKeys(dict):
    """The 64-bit key of a word; keys of single words are even."""

    def __missing__(self, word: bytes) -> int:
        self[word] = key = xxhash.xxh3_64_intdigest(word) & ~1
        return key


# No word is empty or holds a blank.
END, START = WordKeys()[b""], WordKeys()[b" "]


def word_keys(text: bytes, known: WordKeys) -> np.ndarray:
    """Keys of the start, all words of a text (A-Z in lower case) and its end."""
    found, at = [np.array([START], np.uint64)], 0
    while at < len(text):
        # Cut long texts at a blank, if there is one, to bound the list of words.
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        words = text[at:end].lower().split()
        found.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        at = end
    return np.concatenate([*found, np.array([END], np.uint64)])


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of word pairs; they are odd."""
    mixed = (first ^ (first >> np.uint64(29))) * MIX + second
    return (mixed ^ (mixed >> np.uint64(32))) * MIX | ONE


class Block:
    """The texts of a block as keys: ``after`` is each word or end, ``before`` what stands before it."""

    def __init__(self, texts: pa.ChunkedArray, learns: np.ndarray):
        known = WordKeys()
        keys = [word_keys(text.as_py(), known) for text in texts.cast(pa.large_binary())]
        self.lengths = np.array([len(k) - 1 for k in keys])
        self.after = np.concatenate([k[1:] for k in keys])
        self.before = np.concatenate([k[:-1] for k in keys])
        self.pairs = pair_keys(self.before, self.after)
        learned = np.repeat(learns, self.lengths)
        every = np.concatenate((self.after, self.pairs))
        self.keys = _distinct(np.sort(every))
        counted = np.sort(every[np.concatenate((learned, learned))])
        self.counts = np.diff(np.searchsorted(counted, self.keys), append=len(counted))

    def cuts(self, parts: int) -> np.ndarray:
        """Where the sorted keys fall into equal ranges of all possible keys."""
        bounds = np.array([part * 2**64 // parts for part in range(1, parts)], np.uint64)
        return np.concatenate(([0], np.searchsorted(self.keys, bounds), [len(self.keys)]))


def _distinct(ordered: np.ndarray) -> np.ndarray:
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]


def _planes(numbers: np.ndarray) -> bytes:
    """Whole numbers byte by byte, all first bytes first: sorted or small ones compress well that way."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _ask(table: pa.Table, parts: int) -> pa.Table:
    """What a block needs to know, one row for each range of keys."""
    block = Block(table["text"], table["learns"].to_numpy())
    cuts = block.cuts(parts)
    ranges = list(zip(cuts, cuts[1:]))
    return pa.table({
        "part": pa.array(range(parts), pa.int32()),
        "block": pa.array([table["block"][0].as_py()] * parts, pa.int32()),
        "keys": pa.array([_planes(block.keys[a:b]) for a, b in ranges], pa.binary()),
        "counts": pa.array([_planes(block.counts[a:b]) for a, b in ranges], pa.binary()),
    })


def _answer(table: pa.Table) -> pa.Table:
    """For every block, what other blocks add to its counts in this range of keys, and the range's totals."""
    keys = [_numbers(k) for k in table["keys"].to_pylist()]
    counts = np.concatenate([_numbers(c) for c in table["counts"].to_pylist()]).astype(np.int64)
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    ordered = every[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.array([], int)
    totals = np.add.reduceat(counts[order], starts) if len(starts) else np.array([], np.int64)
    elsewhere = np.empty_like(counts)
    elsewhere[order] = np.repeat(totals, np.diff(starts, append=len(ordered)))
    elsewhere -= counts
    is_pair = ordered[starts] & ONE == ONE
    single = totals[~is_pair]
    pieces = np.split(elsewhere, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({
        "block": table["block"],
        "part": table["part"],
        "elsewhere": pa.array([_planes(piece) for piece in pieces], pa.binary()),
        "n_tokens": pa.array([int(single.sum())] * len(keys), pa.int64()),
        "n_words": pa.array([int((single > 0).sum())] * len(keys), pa.int64()),
        "n_once": pa.array([int((totals[is_pair] == 1).sum())] * len(keys), pa.int64()),
    })


class Automaton:
    """The part of the automaton that a block's texts can reach; weights are log10 probabilities."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, n_tokens: int, n_words: int, n_once: int, prior: float):
        self.keys, self.counts, self.prior = keys, counts, prior
        self.new_share = n_once / max(n_tokens, 1)
        self.start = np.log10(counts + 0.5) - np.log10(n_tokens + 0.5 * (n_words + 1))

    def walk(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every token in reading order: its count, its weight from the start, and its weight on the path.

        The state before a token is the word before it, so the path is known in advance and each
        step can be looked up at once.
        """
        word, pair = np.searchsorted(self.keys, block.after), np.searchsorted(self.keys, block.pairs)
        count, weight = self.counts[word], self.start[word]
        # Each occurrence of a word or a text's start is followed by one token. Texts start as often as they end.
        first = np.concatenate(([0], np.cumsum(block.lengths)[:-1]))
        seen = np.concatenate(([0], count[:-1]))
        seen[first] = self.counts[np.searchsorted(self.keys, np.uint64(END))]
        room = (self.new_share * seen + self.prior) / (seen + self.prior)
        failure, n = np.log10(room), self.counts[pair]
        arc = np.log10((1 - self.new_share) * n / (seen + self.prior) + room * 10**weight)
        return count, weight, np.where(n > 0, arc, failure + weight)


def _score(texts: pa.Table, answers: pa.Table, prior: float, names: list[str]) -> pa.Table:
    """Scores of a block's documents; ``names`` are the columns to return, the scores last."""
    block = Block(texts["text"], texts["learns"].to_numpy())
    elsewhere = np.concatenate([_numbers(e) for e in answers.sort_by("part")["elsewhere"].to_pylist()]).astype(np.int64)
    n_tokens, n_words, n_once = (sum(answers[total].to_pylist()) for total in ("n_tokens", "n_words", "n_once"))
    automaton = Automaton(block.keys, block.counts + elsewhere, n_tokens, n_words, n_once, prior)
    count, base, path = automaton.walk(block)
    first = np.concatenate(([0], np.cumsum(block.lengths)[:-1]))
    new = [block.lengths, np.add.reduceat((count > 0).astype(np.int64), first), np.full(len(first), n_tokens), np.add.reduceat(base, first), np.add.reduceat(path, first)]
    kept = texts.drop_columns(["block", "text", "learns"])
    return pa.table([*kept.columns, *map(pa.array, new)], names=names)


def score_documents(docs: DataFrame, learns: str, prior: float = PRIOR, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All columns of ``docs`` but ``text`` and ``learns``, and for every row

    - n_tokens: its words and one end,
    - n_known: how many of them the training texts hold,
    - train_tokens: the number of tokens in all training texts,
    - base_score: log10 probability by single words, where unknown ones share half a count,
    - score: log10 probability by the automaton.

    The model learns from the rows where the boolean column ``learns`` is true. Null texts are
    empty: just an end. Repeated rows count each time. Without training texts every token is as
    likely as any, with a score of 0. Words are told apart by 64-bit hashes. A block holds whole
    documents, so only a text longer than ``block_bytes`` makes a larger one. An empty table gives an
    empty result. New columns get an underscore before their name where ``docs`` has it already.
    """
    blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    rest = [f for f in docs.schema.fields if f.name not in ("text", learns)]
    # Rows are dealt by all they hold, so that a repeated id does not gather its rows in one block.
    dealt = F.pmod(F.xxhash64(F.col("text"), *[F.col(f"`{f.name}`") for f in rest if not f.dataType.simpleString().startswith(("map", "variant"))]), F.lit(blocks))
    texts = docs.select(
        *[F.col(f"`{f.name}`").alias(f"_{i}") for i, f in enumerate(rest)],
        dealt.cast("int").alias("block"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"),
    )
    # Both steps take the same columns, so that Spark deals the texts out once and reads them twice.
    asked = texts.groupBy("block").applyInArrow(lambda texts: _ask(texts, blocks), ASKED)
    answers = asked.groupBy("part").applyInArrow(_answer, ANSWERED)
    scores = [(free_name(docs, name), kind) for name, kind in (x.split() for x in SCORES.split(", "))]
    names = [*(f.name for f in rest), *(name for name, _ in scores)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), *(f"`{name}` {kind}" for name, kind in scores)])
    by_block = texts.groupBy("block").cogroup(answers.groupBy("block"))
    return by_block.applyInArrow(lambda texts, answers: _score(texts, answers, prior, names), schema)
