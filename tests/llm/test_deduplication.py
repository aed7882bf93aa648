"""Line, passage and near-copy deduplication against brute force."""

import re
from collections import defaultdict

import numpy as np
import xxhash

from curbside.llm import line_dedup, simhash, substring_dedup
from curbside.llm.components import connected_components

SPACE = " \t\n\x0b\x0c\r"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _by_id(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or 0, str(r)))


def test_shared_lines_stay_in_their_first_document(docs):
    rows = docs.select("doc_id", "text").collect()
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders[_lower(line.strip(SPACE))].add(doc_id)
    want = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := _lower(x.strip(SPACE))) < 10 or len(holders[k]) < 2 or min(holders[k]) == doc_id]
        want.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = line_dedup.drop_shared_lines(docs).select("doc_id", "text", "n_lines", "n_dropped")
    assert _by_id(got) == sorted(want, key=lambda r: (r[0] is None, r[0] or 0, str(r)))
    assert any(r[3] for r in want)


def test_line_dedup_keeps_clashing_columns(docs):
    got = line_dedup.drop_shared_lines(docs.withColumnRenamed("lang", "n_lines").withColumnRenamed("source", "dropped"))
    assert {"n_lines", "dropped", "_n_lines", "n_dropped"} <= set(got.columns) and got.count() == docs.count()


def test_repeated_passages_leave_later_documents(docs):
    rows = docs.where("doc_id is not null").select("doc_id", "text").collect()
    for window in (3, 13, 30):
        first = {}
        for doc_id, text in sorted(rows):
            words = _words(text)
            for i in range(len(words) - window + 1):
                first.setdefault(tuple(words[i : i + window]), doc_id)
        want = set()
        for doc_id, text in rows:
            words = _words(text)
            gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < doc_id for j in range(i, i + window)}
            want.add((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
        got = {tuple(r) for r in substring_dedup.drop_repeated_passages(docs, window).where("doc_id is not null").collect()}
        assert got == want
        assert any(r[3] for r in want)


def test_window_lengths_double():
    assert substring_dedup.levels(13) == [6, 13]
    assert substring_dedup.levels(50) == [6, 12, 25, 50]
    assert substring_dedup.levels(3) == [3]


def _fingerprint(text):
    words = _words(_lower(text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copy_groups_match_brute_force(docs):
    rows = docs.where("doc_id is not null").select("doc_id", "text").distinct().collect()
    prints = {doc_id: _fingerprint(text) for doc_id, text in rows}
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.group_near_copies(docs).collect() if r.doc_id is not None}
    assert got == {d: (prints[d], group[d]) for d in prints}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == set(group.values())


def test_tiles_link_exactly_the_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)  # so that a small crowd needs many tiles
    rng = np.random.default_rng(4)
    bits = lambda n: int(sum(1 << int(b) for b in rng.choice(64, n, replace=False)))
    crowd = [0x0F0F ^ bits(rng.integers(1, 5)) for _ in range(150)] + [int(x) for x in rng.integers(0, 2**63, 50)]
    values = sorted({v - 2**64 if v >> 63 else v for v in crowd})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    near = {v: [w for w in values if ((v ^ w) % 2**64).bit_count() <= 3] for v in values}
    want = {v: v for v in values}
    while any(want[v] != (low := min(want[w] for w in near[v])) and not want.update({v: low}) for v in values):
        pass
    assert {v: got.get(v, v) for v in values} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_empty_tables(docs):
    none = docs.where("false")
    for result in (line_dedup.drop_shared_lines(none), substring_dedup.drop_repeated_passages(none), simhash.group_near_copies(none), simhash.keep_one_of_each_group(none)):
        assert result.count() == 0


def test_rows_that_share_an_id_keep_their_unique_text(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(1, words("a")), (2, words("a")), (2, words("b")), (3, words("a")), (3, words("a"))]
    got = substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted([(1, words("a")), (2, ""), (2, words("b")), (3, ""), (3, "")])
