"""Quality rules, importance filter, decontamination, URL rules and source mixing."""

import random
import re
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np

from curbside.llm import decontamination, importance, mixing, quality_rules, url_rules


def test_text_statistics(docs):
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_documents_of_frequent_lines_are_rejected(spark):
    letters = random.Random(2)
    own = lambda i: " ".join("".join(letters.choices("abcdefgh", k=6)) for _ in range(60))
    notice, article = own(0), own(0)
    rows = [(i, "a", f"{notice}\n{own(i)}" if i % 10 else f"{notice}\nlast {i}") for i in range(100)]
    rows += [(200 + i, "b", article) for i in range(80)]  # copies of one text are no boilerplate
    kept = {r.doc_id for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect() if r.kept}
    assert kept == {r[0] for r in rows} - set(range(0, 100, 10))


def test_boilerplate_is_rejected_in_sources_of_any_size(spark):
    """Documents made of one notice, next to none, some or many others of their source; verdicts against brute force."""
    rng = random.Random(6)
    own = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    notice, rows = own(60), []
    for source, others in (("small", 0), ("middle", 300), ("large", 1200), (None, 50)):
        rows += [(len(rows) + i, source, f"{notice}\n{own(2)}") for i in range(40)]
        rows += [(len(rows) + i, source, own(60)) for i in range(others)]
    rows += [(len(rows) + i, "copies", own(60) if i % 2 else rows[-1][2]) for i in range(30)] + [(1, "small", rows[1][2])]
    schema = "doc_id long, source string, text string"
    docs = spark.createDataFrame(rows, schema).repartition(3)
    texts = defaultdict(set)
    for _, source, text in rows:
        for line in text.split("\n"):
            texts[source, line].add(text)
    boilerplate = lambda source, line: len(texts[source, line]) >= 20
    left = lambda source, text: [x for x in text.split("\n") if not boilerplate(source, x)]
    expected = sorted(i for i, source, text in rows if sum(map(len, left(source, text))) >= 0.3 * len(text.replace("\n", "")))
    assert sorted(r.doc_id for r in quality_rules.judge_documents(docs).where("kept").collect()) == expected
    mixed = spark.createDataFrame([(i, "s", f"{own(60)}\n{notice}\nlast") for i in range(25)], schema)
    assert {r.text.count("\n") for r in quality_rules.clean_documents(mixed).collect()} == {0}
    assert quality_rules.judge_documents(docs.where("false")).count() == 0


def test_importance_filter_on_held_out_labels(spark):
    rng = random.Random(3)
    stems = ["ther", "ing", "and", "tion", "st", "re", "on", "at", "en", "ly"]
    prose = lambda: " ".join("".join(rng.choices(stems, k=rng.randint(1, 3))) for _ in range(rng.randint(30, 200)))
    junk = [lambda: re.sub(" ", "### ", prose()), lambda: " | ".join(prose().upper().split()), lambda: "same " * 150]
    rows = [(i, prose() if i % 5 else junk[i % 3](), int(i % 5 > 0)) for i in range(1500)] + [(9000, None, None), (9001, "", None)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 2], "doc_id long, quality int")
    got = {r.doc_id: r.selected for r in importance.score_documents(docs, labels).collect()}
    unseen = [(got[i], bool(q)) for i, _, q in rows if i % 2 == 0 and q is not None]
    assert sum(a == b for a, b in unseen) / len(unseen) > 0.98
    kept = importance.select_documents(docs, labels)
    assert {r.doc_id for r in kept.collect()} == {i for i, selected in got.items() if selected}
    assert importance.score_documents(docs, labels.where("false")).where("not selected").count() == 0
    assert importance.score_documents(docs.where("false"), labels).count() == 0


def test_toxic_documents_are_not_selected(spark):
    """Well-written texts in which one made-up insult makes the difference."""
    rng = random.Random(4)
    prose = lambda: [rng.choice("thering andtion stone reading enter only".split()) + rng.choice("abcdef") for _ in range(rng.randint(50, 300))]
    insults = ["blorghead", "snivwit", "dungle"]
    rows = []
    for i in range(800):
        words, toxic = prose(), int(i % 8 < 2)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(insults).upper() + "!")
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, 1, toxic) for i, _, toxic in rows if i % 2], "doc_id long, quality int, toxic int")
    selected = {r.doc_id for r in importance.select_documents(docs, labels).collect()}
    assert not selected & {i for i, _, toxic in rows if toxic}
    assert len(selected) > 0.95 * sum(not toxic for *_, toxic in rows)


def test_toxic_words_are_known_by_their_beginnings(spark):
    """Made-up insults in ever new forms; others use the same letters now and then."""
    rng = random.Random(9)
    word = lambda: rng.choice("thering andtion stone reading enter only".split()) + rng.choice("abcdef")
    insult = lambda: rng.choice(["blorg", "snivw"]) + "".join(rng.choices("aeiklmnt", k=4))
    rows = [(" ".join(insult() if j % 40 == 7 else word() for j in range(rng.choice([80, 2000]))), True) for _ in range(100)]
    rows += [(" ".join([insult() if i % 6 == 0 else word(), *(word() for _ in range(400))]), False) for i in range(600)]
    rng.shuffle(rows)
    halves = [spark.createDataFrame(rows[i::2], "text string, toxic boolean") for i in (0, 1)]
    found = importance.toxic_beginnings(*halves)
    assert {"blorg", "snivw"} <= found and all(x.startswith(("blo", "sni")) for x in found)
    limit, share = importance.toxic_limit(found, halves[1]), importance.ToxicShare(found)
    assert all((share.of(text.encode()) > limit) == toxic for text, toxic in rows)
    assert importance.toxic_beginnings(halves[0].where("not toxic"), halves[1]) == frozenset()


def test_kth_largest(spark):
    values = [5, 5, -3, 10**12, 0, 5, -(10**12)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert [importance.kth_largest(df, "v", k) for k in range(1, 8)] == sorted(values, reverse=True)
    assert importance.kth_largest(df.where("false"), "v", 1) is None


def test_wand_returns_all_items_above_the_threshold():
    rng = random.Random(5)
    for _ in range(100):
        vocabulary = rng.randint(3, 60)
        rows = []
        for i in range(rng.randint(1, 300)):
            terms = [str(t) for t in rng.sample(range(vocabulary), rng.randint(1, min(vocabulary, 12)))]
            rows.append({"item_id": i, "question": terms, "answer": [], "terms": [{"term": t, "weight": rng.random() + 0.01} for t in terms]})
        index = decontamination.ItemIndex(rows, rng.choice([0.3, 0.6, 0.9]))
        query = set(rng.sample(range(len(index.items)), rng.randint(1, len(index.items))))
        scores = defaultdict(float)
        for term in query:
            for item, weight in zip(index.items[term], index.weights[term]):
                scores[item] += weight
        found = dict(index.search(query))
        assert {i for i, s in scores.items() if s >= index.threshold + 1e-9} <= set(found)
        assert all(scores[i] >= index.threshold - 1e-9 for i in found)


def test_leaks_are_found_whole_and_edited(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(f"{rng.choice('bcdfg')}{rng.randint(0, 400)}" for _ in range(n))
    items = [(i, text(30), text(6)) for i in range(40)] + [(50, None, None), (51, "", "")]
    around = lambda inner: f"{text(300)} {inner} {text(300)}"
    docs = {i: around(f"{q.upper()}\n{a}!") for i, q, a in items[:40:2]} | {100: around(items[1][1]), 101: text(5000), 102: None, 103: ""}
    found = decontamination.find_leaks(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, question string, answer string")
    )
    # Document 100 holds a question without its answer.
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(0, 40, 2)}


def test_a_large_index_is_searched_in_turns(spark, monkeypatch):
    rng = random.Random(10)
    text = lambda n: " ".join(f"{rng.choice('bcdfg')}{rng.randint(0, 400)}" for _ in range(n))
    questions = [(i, text(30), text(6)) for i in range(30)]
    items = spark.createDataFrame(questions, "item_id long, question string, answer string")
    # Some documents hold two items, some one and some none; two rows are the same.
    held = {i: [questions[j] for j in {i, i * 7 % 30}] if i < 20 else [] for i in range(40)}
    rows = [(i, " ".join([text(200), *(f"{q} {a}" for _, q, a in inside), text(200)])) for i, inside in held.items()]
    docs = spark.createDataFrame([*rows, rows[3], (50, None), (51, "")], "doc_id long, text string")
    whole = sorted(map(tuple, decontamination.find_leaks(docs, items).select("doc_id", "item_id").collect()))
    monkeypatch.setattr(decontamination, "POSTINGS_PER_SHARD", 250)
    monkeypatch.setattr(decontamination, "SHARDS_AT_ONCE", 2)
    assert [is_whole for _, is_whole in decontamination.item_indexes(items, 0.6)] in ([False] * 2, [False] * 3)
    parted = sorted(map(tuple, decontamination.find_leaks(docs, items).select("doc_id", "item_id").collect()))
    assert parted == whole == sorted((i, item[0]) for i in [*held, 3] for item in held[i])
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()) == [*range(20, 40), 50, 51]
    assert decontamination.find_leaks(docs, items.where("false")).count() == decontamination.find_leaks(docs.where("false"), items).count() == 0


def test_leaks_are_found_without_the_package_on_the_executors(spark, tmp_path):
    """The search index must bring its class along; a fresh Python without this package unpacks it."""
    items = spark.createDataFrame([(1, "where do the seven herons sleep in winter", "under the old stone bridge")], "item_id long, question string, answer string")
    [(indexes, _)] = decontamination.item_indexes(items, 0.6)
    (tmp_path / "index").write_bytes(indexes[0].value)
    code = "import pickle, sys; sys.path = [p for p in sys.path if 'site-packages' in p or 'lib' in p]; index = pickle.load(open('index', 'rb')); assert 'curbside' not in sys.modules; print(index.ids)"
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env={"PATH": ""}, capture_output=True, text=True)
    assert done.stdout.strip() == "[1]", done.stderr


def test_url_rules(spark):
    rules = [("com", "/", "block"), ("example.com", "/a/", "allow"), ("www.example.com", "/a/b", "block"), ("ample.com", "/", "block")]
    urls = [
        "http://Example.COM/a/x?q#f", "https://www.example.com/a/bc", "http://other.com/", "http://other.com", "http://notexample.com/a/", "ftp://x.org/a",
        "no scheme", "", None, "http://example.com?x=/a/", "http://example.com/a/x", "http://example.com/a/x",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "page_id as host")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert got.columns == ["page_id", "url", "host", "_host", "path", "rule", "verdict"]
    verdicts = {r.page_id: (r["_host"], r.path, r.rule, r.verdict) for r in got.collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        fits = [r for r in rules if f".{host.lower()}".endswith(f".{r[0]}") and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        assert verdicts[i] == (host.lower(), path, best and best[0] + best[1], best[2] if best else "allow")


def test_many_url_rules_and_a_busy_host(spark):
    rng = random.Random(7)
    host = lambda: ".".join(rng.choices("abcdefg", k=rng.randint(1, 4)))
    rules = sorted({(host(), rng.choice(["/", "/x/", "/x/y"])) for _ in range(900)})
    rules = [(*rule, rng.choice(["allow", "block"])) for rule in rules]
    urls = [f"http://{'a.b.c' if i % 3 == 0 else host()}{rng.choice(['/', '/x/', '/x/yz'])}" for i in range(3000)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(5)
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    by_text = defaultdict(list)
    for rule in rules:
        by_text[rule[0]].append(rule)
    got = url_rules.judge_urls(pages, table, default="none").collect()
    assert len(got) == len(urls)
    for r in got:
        labels = r.host.split(".")
        fits = [x for i in range(len(labels)) for x in by_text[".".join(labels[i:])] if r.path.startswith(x[1])]
        best = max(fits, key=lambda x: (len(x[0] + x[1]), len(x[0])), default=("", "", "none"))
        assert (r.rule or "", r.verdict) == (best[0] + best[1], best[2])

    # Only the range of the busy host repeats its rules, so they don't multiply with the slices.
    stacks = url_rules.nested_rules(table)
    starts = url_rules.range_starts(stacks, 32)
    shares = url_rules.range_shares(pages, starts, 32)
    assert max(shares) >= 10 and sum(shares) <= 32 + len(shares)
    assert url_rules.spread_rules(stacks, starts, shares).count() < 4 * stacks.count()


def test_url_rules_without_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.b/"), (2, None)], "page_id long, url string")
    rules = spark.createDataFrame([("b", "/", "block")], "host string, path string, verdict string")
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0
    assert {(r.page_id, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules.where("false")).collect()} == {(1, None, "allow"), (2, None, "allow")}


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, None if i % 3 == 2 else "ab"[i % 3 % 2] if i % 7 else "big", int(rng.integers(0, 60))) for i in range(9000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixing.share_targets(mixing.rotating_weights(mixing.source_sizes(sized), (3, 1, 2)), 1.5, 2.0)
    drawn = mixing.draw_copies(sized, targets).collect()
    assert sorted(r.doc_id for r in drawn) == list(range(9000))
    assert drawn and sorted(map(tuple, drawn), key=str) == sorted(map(tuple, mixing.draw_copies(sized.repartition(7), targets).collect()), key=str)
    taken, goal = defaultdict(int), {}
    for r in drawn:
        taken[r.source] += r.size * r.copies
        goal[r.source] = r.target
        assert r.copies <= 2 and r.target <= 2 * r.source_size
    assert all(abs(taken[s] - goal[s]) <= 30 for s in goal)
    assert abs(sum(goal.values()) - 1.5 * sum(r[2] for r in rows)) < 1e-3


def test_mixed_documents(docs):
    mixed = mixing.mix_documents(docs, (3, 1, 2))
    assert mixed.columns == [*docs.columns, "copies"]
    assert all(r.copies in (1, 2) for r in mixed.collect())
    assert mixing.mix_documents(docs.where("false"), (1,)).count() == 0
