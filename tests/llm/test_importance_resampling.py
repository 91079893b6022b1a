"""Importance resampling against a plain computation."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from sigfuse.llm.importance_resampling import hashed_features, resample_towards

BUCKETS = 97


def features(text, order):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    grams = [" ".join(words[i:i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(g.encode()) % BUCKETS for g in grams]


def test_words_and_pairs_stay_inside_their_text():
    texts = ["Über ÄB ab-AB", "", "x", "", "y 1_2 \n z"]
    words, owner, bucket = hashed_features([t.encode() for t in texts], 3, BUCKETS)
    want = [features(t, 3) for t in texts]
    assert words.tolist() == [n for n, _ in want]
    assert Counter(zip(owner.tolist(), bucket.tolist())) == Counter((i, b) for i, (_, bs) in enumerate(want) for b in bs)


@pytest.mark.parametrize("order", [1, 2])
def test_draw_matches_plain_computation(spark, order):
    rng = random.Random(4)
    vocabulary = ["alpha", "Beta", "gamma", "ÉTÉ", "été", "7", "x1"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 19, 20, 60]))), 1) for i in range(300)]
    rows += [(900, None, 1), (901, "", 1), (902, "?! ,", 1), (5, rows[5][1], 1), (None, "beta " * 30, 1)]
    target = ["beta x1 beta", None, "été 7"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = resample_towards(docs, spark.createDataFrame([(t,) for t in target], "text string"), order=order, buckets=BUCKETS)

    s, t = Counter(), Counter()
    for _, text, _ in rows:
        s.update(features(text, order)[1])
    for text in target:
        t.update(features(text, order)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS)))) for b in range(BUCKETS)]
    want = []
    for i, text, _ in rows:
        n, found = features(text, order)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        want.append((n, i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long_enough = sorted((-w[4], w[1] is not None, w[1] or 0) for w in want if w[0] >= 20)
    assert sorted((tuple(r)[:4] for r in got.collect()), key=str) == sorted((w[1:] for w in want), key=str)
    drawn = got.filter("rank IS NOT NULL").orderBy("rank").collect()
    assert [r["rank"] for r in drawn] == list(range(1, len(long_enough) // 10 + 1))
    assert [(-r.score, r.doc_id is not None, r.doc_id or 0) for r in drawn] == long_enough[:len(drawn)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample_towards(none, none).collect() == []
