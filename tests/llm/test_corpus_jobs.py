"""Revisits, duplicates, repeated strings and toxicity, on small made-up corpora."""

import datetime as dt
import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillpop.llm import revisits, similar, substrings, toxicity

T0 = dt.datetime(2024, 1, 1)


def test_revisits(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    rows = [("a", "http://www.x.org/p/?b=1&a=2", day(0), 200, {"ETag": "1", "Content-Length": "9", "Age": "1"}, "old"),
            ("b", "https://x.org/p?a=2&b=1#top", day(3), 200, {"ETag": "2"}, "new"),
            ("c", "http://X.org/p?a=2&b=1&utm_source=q", day(1), 304,
             {"etag": "W/1", "content-length": "0", "age": "5"}, None),
            ("d", "http://x.org/p?a=2&b=1", day(9), 304, {"etag": "1"}, None),
            ("e", "http://x.org/p?a=2&b=1", day(-1), 304, {}, None), ("f", None, day(2), 304, None, None),
            ("c", "http://X.org/p?a=2&b=1&utm_source=q", day(1), 304, {"etag": "1"}, None),
            ("g", "http://x.org/p?a=2&b=1", day(10), 304, {}, None)]
    records = spark.createDataFrame(rows, "record_id string, url string, captured_at timestamp, status int, "
                                          "headers map<string,string>, body string").withColumn("page", F.lit(1))
    got = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: (r.outcome, r.source_id, r.body) for k, r in got.items()} == {
        "c": ("resolved", "a", "old"), "d": ("changed", None, None), "e": ("no_response", None, None),
        "f": ("no_response", None, None), "g": ("resolved", "b", "new")}
    assert got["c"].headers["content-length"] == "9"
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_revisits_one_by_one(spark):
    rng = random.Random(8)
    rows = {(rng.choice([None, "a", "b", f"r{i}"]), rng.choice(["http://x.org/p", "http://y.org/", None]),
             rng.choice([None, *(T0 + dt.timedelta(hours=9 * n) for n in range(12))]), rng.choice([200, 304, 304, 500]),
             rng.choice([None, "1", "2"]), i) for i in range(150)}
    rows = sorted(rows, key=lambda row: row[-1])
    records = spark.createDataFrame(
        [(record_id, url, at, status, {"etag": tag} if tag else None, f"body {i}" if status == 200 else f"{i}")
         for record_id, url, at, status, tag, i in [*rows, *rows[:40]]],  # some records arrive again
        "record_id string, url string, captured_at timestamp, status int, headers map<string,string>, body string")
    want = []
    for record_id, url, at, status, tag, _ in rows:
        if status == 304:
            earlier = [r for r in rows if r[3] == 200 and url and at and r[1] == url and r[2] and r[2] < at]
            latest = max((r[2] for r in earlier), default=None)
            sources = [r for r in earlier if r[2] == latest]
            largest = max((r[0] or "" for r in sources), default=None)
            options = {("resolved", r[0], f"body {r[5]}") if None in (tag, r[4]) or tag == r[4] else ("changed", None, None)
                       for r in sources if (r[0] or "") == largest}
            want.append(((record_id or "", url or "", str(at)), options or {("no_response", None, None)}))
    got = [((r.record_id or "", r.url or "", str(r.captured_at)), (r.outcome, r.source_id, r.body))
           for r in revisits.resolve_revisits(records).collect()]
    assert Counter(key for key, _ in got) == Counter(key for key, _ in want)
    for key, answer in got:
        assert any(answer in options for other, options in want if other == key)


def test_sets_near_the_threshold_share_a_signature():
    rng = np.random.default_rng(0)
    for _ in range(600):
        size, percent = int(rng.choice([7, 9, 13, 20, 60, 500])), int(rng.choice([80, 85]))
        one = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        gone = rng.integers(0, size * (100 - percent) // 100 + 1)
        more = rng.integers(0, 2**63, size * (100 - percent) // 100 - gone, dtype=np.uint64)
        other = np.unique(np.concatenate([rng.permutation(one)[gone:], more]))
        both = len(np.intersect1d(one, other))
        if 100 * both >= percent * (len(one) + len(other) - both) and both < max(len(one), len(other)):
            assert len(np.intersect1d(similar.signatures(one, percent), similar.signatures(other, percent)))


def test_signatures_are_made_in_shares():
    grams = np.unique(np.random.default_rng(5).integers(0, 2**63, 900).astype(np.uint64))
    whole = similar.signatures(grams, 80)
    shares = [similar.signatures(grams, 80, share) for share in range(similar.SHARES)]
    assert np.array_equal(np.sort(np.concatenate(shares)), whole)
    assert max(map(len, shares)) < 0.4 * len(whole)


def test_similar_documents_against_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefghijklmnopqrst") + rng.choice("abcdefghijklmnopqrst")
    texts = [None, "", "one", "One", "two words"]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(3, 120))]
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit(0))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append(set(zip(*(w[i:] for i in range(4)))) if len(w) >= 4 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs, 4, 85).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert similar.keep_one_of_similar(docs.limit(0)).count() == 0


def test_similar_documents_link_through_one_without_id(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (3, " ".join(["x"] * 7 + words[7:])), (4, " ".join(words[:-7] + ["y"] * 7))]
    docs = spark.createDataFrame(rows + rows, "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in similar.similar_documents(docs, 4, 85).collect()}
    assert got == {(None, 3), (3, 3), (4, 3)}


def test_one_row_of_each_group_stays_when_rows_repeat(spark):
    text = lambda name, changed=0: " ".join(["x"] * changed + [f"{name}{i}" for i in range(changed, 100)])
    rows = [(1, text("a")), (2, text("a", 5)), (3, text("b")), (3, text("c")), (4, text("c", 5)), (5, text("d")),
            (1, text("d", 5)), (None, text("a", 3)), (None, text("e")), (6, ""), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("p"))
    want = {(1, text("a")), (3, text("b")), (3, text("c")), (1, text("d", 5)), (None, text("e")), (6, ""), (7, None)}
    for table in (docs, docs.union(docs)):
        kept = similar.keep_one_of_similar(table)
        assert kept.columns == docs.columns
        assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(want)


def test_repeated_strings_against_all_windows(spark, monkeypatch):
    rng = random.Random(5)
    some = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    base = some(2000)
    texts = [None, "", base, base, "a" * 700, "ab" * 300]
    for _ in range(40):
        start = rng.randint(0, 1500)
        texts.append(some(rng.randint(0, 300)) + base[start:start + rng.choice([150, 199, 201, 400])] + some(50))
    size, seen, want = substrings.LENGTH, Counter(), {}
    data = [(t or "").encode() for t in texts]
    for d in data:
        seen.update(d[i:i + size] for i in range(len(d) - size + 1))
    for doc, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        left = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        want[doc] = (len(d), sum(gone), runs, hashlib.sha256(left).hexdigest())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for limit in (8000, 3):  # one shard for an anchor, and several
        monkeypatch.setattr(substrings, "SHARD_SEGMENTS", limit)
        assert {r.doc_id: tuple(r)[1:] for r in substrings.removal_digests(docs).collect()} == want


def test_toxicity_on_unseen_documents(spark):
    # Made-up texts: two words that only toxic ones hold.
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words = [rng.choice("abcdefgh") + rng.choice("klmnop") for _ in range(rng.randint(5, 80))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["nastyone", "nastytwo"])
        rows.append((i, " ".join(words), rng.choice(["en", None]), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (1000, None, None, None), (1001, "", "en", None)],
                                  "doc_id long, text string, lang string, toxic int")
    docs, labels = table.drop("toxic"), table.where("doc_id < 600").select("doc_id", "toxic")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    unseen = [(scores[i] >= 0.5) == bool(toxic) for i, _, _, toxic in rows if i >= 600]
    assert sum(unseen) >= 0.97 * len(unseen)
    assert 0 <= scores[1000] == scores[1001] < 0.5


def test_toxicity_learns_from_every_label(spark):
    # Made-up texts: each of 40 words stands in few toxic ones, so that a share of the labels misses some.
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice("abcdefgh") + rng.choice("klmnop") for _ in range(20))
             + (f" nasty{i // 4 % 40}" if i % 4 == 0 else ""), "en", int(i % 4 == 0)) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    network = toxicity.learn_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), 200)
    unseen = spark.createDataFrame([(i, f"ak bl nasty{i} cm", "en") for i in range(40)] + [(40, "ak bl cm", "en")],
                                   "doc_id long, text string, lang string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(unseen, network).collect()}
    assert min(scores[i] for i in range(40)) > 0.5 > scores[40]
