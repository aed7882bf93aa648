"""Whitening, the source audit and language-model scores against plain Python on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm.language_model import PRIOR, score_documents
from curbside.llm.source_audit import source_divergences
from curbside.llm.whitening import leading_components, polar_factor, whiten

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# --- whitening ---


@pytest.mark.parametrize("dims", [1, 2, 7, 40])
def test_components_equal_an_eigendecomposition(dims):
    a = np.random.default_rng(dims).standard_normal((3 * dims, dims)) * np.linspace(1, 5, dims)
    values, vectors = leading_components(a.T @ a, 4)
    expected, directions = np.linalg.eigh(a.T @ a)
    assert np.allclose(values, expected[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs((vectors * directions[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-10)


def test_components_of_equal_and_zero_eigenvalues():
    values, vectors = leading_components(np.diag([3.0, 3.0, 1.0, 0.0]), 4)
    assert np.allclose(values, [3, 3, 1, 0]) and np.allclose(vectors.T @ vectors, np.eye(4))
    sign = polar_factor(np.diag([5.0, 1e-9, -2.0]))
    assert np.allclose(sign, np.diag([1.0, 1.0, -1.0]))


def vectors_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")


def test_whitening_against_numpy(spark):
    random = np.random.default_rng(5)
    made = [[float(np.float32(v)) for v in random.standard_normal(3) * (3, 1, 0.2)] for _ in range(60)]
    rows = [(i, v, "x") for i, v in enumerate(made)]
    # Copies shape nothing; incomplete vectors are left out; a short one is filled up.
    odd = [(100, made[0], None), (100, made[0], None), (101, None, "x"), (102, [1.0, None, 2.0], "x"), (103, [float("nan"), 1.0, 1.0], "x"), (104, [float("inf"), 1.0, 1.0], "x"), (105, [2.0], "x")]
    found = whiten(vectors_of(spark, rows + odd).repartition(5)).toPandas().sort_values(["vec_id", "component"])
    assert list(found.columns) == ["vec_id", "n", "component", "_n", "deviation", "whitened", "explained", "identity_error"]
    assert sorted(found["vec_id"].unique()) == [*range(60), 100, 105] and (found["vec_id"] == 100).sum() == 6

    x = np.floor(256 * np.array([*made, [2.0, 0.0, 0.0]])).astype(int)
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    first = found[found["vec_id"] == 7]
    assert set(found["_n"]) == {n}
    assert int(first["deviation"].iloc[0]) == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[7], sums))
    expected = (x[7] - sums / n) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert np.allclose(np.abs(first["whitened"]), np.abs(expected)) and np.allclose(first["explained"], values[::-1] / values.sum())
    assert found["identity_error"].max() < 1e-9


def test_whitening_needs_two_different_vectors(spark):
    assert whiten(vectors_of(spark, [])).count() == 0
    assert whiten(vectors_of(spark, [(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "b")])).count() == 0
    assert whiten(vectors_of(spark, [(1, None, "a"), (2, [], "b")])).count() == 0


# --- source audit ---


def plain_audit(rows, min_documents, top):
    """Every count in one dictionary, every divergence in whole numbers of any size."""
    documents, counts, sources = Counter(), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        found = [lower(t) for t in TERM.findall(text)]
        documents.update((lang, t) for t in set(found))
        counts[lang, source].update(found)
        sources[lang].add(source)
    expected = set()
    for lang, own in sources.items():
        kept = sorted(t for (g, t), n in documents.items() if g == lang and n >= min_documents)

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in own}
        q = shares(sum((counts[lang, s] for s in own), Counter()))
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in own:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in own if o != s]
            terms = [(-apart(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                expected |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return expected


def made_up_texts():
    random = np.random.default_rng(3)
    words = ["The", "the", "cat", "Über", "über", "naïve", "dog's", "x1y", "ÉTÉ", "snow", "rain", "sun", "tie", "toe"]
    rows = [(" ".join(random.choice(words, 12)), "en" if i % 3 else "de", f"s{i % 5}") for i in range(80)]
    rows += [("tie toe " * 3, "en", "s1")] * 4
    return rows + [(None, "en", None), ("", "en", "empty"), ("123 --", None, "s0"), ("rare", "fr", "s0"), ("only", "fr", "s2"), (" ".join(["snow", "sun"] * 200_000), "en", "long")]


def test_source_divergences_equal_plain_python(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(6).withColumn("term", F.lit(1))
    found = {tuple(row) for row in source_divergences(docs, min_documents=4, top=3).collect()}
    assert found == plain_audit(rows, 4, 3)


def test_source_divergences_of_nothing(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergences(docs).count() == 0


# --- language model ---


def plain_scores(rows):
    """The same model from dictionaries, token by token."""
    words, pairs = Counter(), Counter()
    texts = [["<s>", *(lower(w) for w in SPACE.findall(text or "")), "</s>"] for _, text, _ in rows]
    for tokens, (_, _, learns) in zip(texts, rows):
        if learns:
            words.update(tokens[1:])
            pairs.update(zip(tokens, tokens[1:]))
    n = sum(words.values())
    new = sum(c == 1 for c in pairs.values()) / max(n, 1)
    words["<s>"] = words["</s>"]
    expected = []
    for tokens in texts:
        base = score = 0.0
        for before, word in zip(tokens, tokens[1:]):
            single = (words[word] + 0.5) / (n + 0.5 * (len([w for w in words if words[w] and w != "<s>"]) + 1))
            seen = words[before]
            score += math.log10(((1 - new) * pairs[before, word] + (new * seen + PRIOR) * single) / (seen + PRIOR))
            base += math.log10(single)
        expected.append((len(tokens) - 1, sum(words[w] > 0 for w in tokens[1:]), n, base, score))
    return expected


@pytest.mark.parametrize("block_bytes", [1 << 24, 200])
def test_scores_equal_plain_python(spark, block_bytes):
    random = np.random.default_rng(8)
    rows = [(i, " ".join(random.choice(["A", "a", "b", "cc", "Dé", "é\tx"], 9)), bool(i % 4)) for i in range(60)]
    rows += [(60, None, True), (61, "", False), (62, "never seen", False), (63, " a  b\n", True), (63, " a  b\n", True), (None, "no id", None), (64, "long text " * 150_000, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learns boolean").withColumn("block", F.col("doc_id")).repartition(4)
    found = score_documents(docs, "learns", block_bytes=block_bytes).toPandas()
    assert list(found.columns) == ["doc_id", "block", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    by_id = sorted(found.fillna(-1).drop(columns="block").itertuples(index=False), key=lambda r: (r[0], r[1]))
    expected = sorted(((-1 if doc_id is None else doc_id, *scores) for (doc_id, _, _), scores in zip(rows, plain_scores(rows))))
    assert np.allclose(np.array(by_id, float), np.array(expected, float), rtol=1e-9)


def test_scores_without_training_text_and_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learns boolean")
    row = score_documents(docs, "learns").first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0) and abs(row["score"]) < 1e-12
    assert score_documents(docs.where("false"), "learns").count() == 0


def test_pairs_help_on_unseen_text(spark):
    """Texts of a made-up language in which each word has few followers."""
    random = np.random.default_rng(2)
    follow = {w: random.choice(40, 3) for w in range(40)}

    def text():
        word, found = 0, []
        for _ in range(50):
            word = int(random.choice(follow[word]))
            found.append(f"w{word}")
        return " ".join(found)

    docs = spark.createDataFrame([(i, text(), i % 5 > 0) for i in range(300)], "doc_id long, text string, learns boolean")
    held_out = score_documents(docs, "learns").where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > 0.6 * held_out[1]
