"""Spot signatures against a plain version, nearest vectors against brute force."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from sigfuse.llm.spot_signatures import ANCHORS, fingerprint, likeness, signatures
from sigfuse.llm.vantage_trees import VantageTree, nearest_vectors


def plain_chains(text):
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    out = set()
    for i, w in enumerate(words):
        content = [x for x in words[i + 1:] if x not in ANCHORS][:3]
        if w in ANCHORS and content:
            out.add(tuple(content))
    return out


def test_signatures(spark):
    rng = random.Random(1)
    words = ANCHORS[:20] + [f"Word{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=n)) + "." for n in (1, 2, 9, 60, 60, 4000)]
    texts[3] = "the " * 9 + "first second " + "of " * 9 + texts[3]
    texts += [None, "", "  ", "12 34", "no common word here", texts[3], texts[3].upper()]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", "text", signatures(F.col("text")).alias("s"), fingerprint(signatures(F.col("text"))).alias("f"))
    got = {r.i: r for r in rows.collect()}
    for i in range(6):
        assert len(got[i].s) == max(1, len(plain_chains(texts[i]))) and len(set(got[i].s)) == len(got[i].s)
    assert got[6].s == got[7].s == [] and len(got[8].s) == len(got[9].s) == 1 and got[8].s != got[9].s
    assert got[3].f == got[11].f == got[12].f and len({got[i].f for i in range(6)}) == 6
    a, b = spark.createDataFrame([([1, 2, 3], [2, 3, 4, 5])], "a array<int>, b array<int>").select(
        likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("b"), 0.8)).first()
    assert (a, b) == (0.4, 0.0)


def brute(rows, k):
    good = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    return [(q, n + 1, i, d) for q in good if q % 10 == 0 for n, (d, i) in enumerate(
        sorted((float(np.sqrt(((good[q] - x) ** 2).sum())), i) for i, x in good.items() if i != q and len(x) == len(good[q]))[:k])]


def test_nearest_equals_brute_force(spark, monkeypatch):
    import sigfuse.llm.vantage_trees as v
    monkeypatch.setattr(v, "SHARD_ROWS", 150)
    monkeypatch.setattr(v, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(i % 5, 1, 8).round(3)]) for i in range(500)]
    rows += [(i, [1.0] * 8) for i in range(600, 900)]  # one vector very often
    rows += [(910, None), (920, []), (930, [0.0] * 8), (940, [1.0, None]), (950, [float("nan")] * 8), (960, [1.0, 2.0]), (961, [2.0, 2.0]), (None, [1.0] * 8)]
    docs = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = sorted(tuple(r) for r in nearest_vectors(docs, docs.filter("vec_id % 10 = 0")).collect())
    want = sorted(brute(rows, 10))
    assert [r[:3] for r in got] == [r[:3] for r in want] and np.allclose([r[3] for r in got], [r[3] for r in want])
    assert nearest_vectors(docs.limit(0), docs.limit(0)).collect() == []


def test_relaxed_search_keeps_most(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(0, 1, (2000, 6))
    tree, own = VantageTree(points, np.arange(2000)), np.arange(50)
    exact, relaxed = (tree.search(points[:50], own, 10, r)[1] for r in (1.0, 1.5))
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, relaxed)]) >= 0.9
