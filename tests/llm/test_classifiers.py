"""Held-out accuracy of the toxicity, quality and language models on made-up texts, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sigfuse.llm.language import identify_language, language_samples, letters_only
from sigfuse.llm.quality import STATISTICS, document_statistics, fit_quality, isotonic, score_quality
from sigfuse.llm.toxicity import SEGMENT, fit_toxicity, marginals, score_toxicity

WORDS = [f"{a}{b}{c}" for a in ("ba", "do", "ki", "lu", "me") for b in ("ra", "ti", "no", "su") for c in ("n", "st", "l", "mo", "")]
ODD = [(900, None), (901, ""), (902, " \n"), (903, "1234 !!"), (904, "né " * 40_000), (None, "ba ra"), (905, "x"), (905, "x")]


def prose(rng, n, words=WORDS):
    return " ".join(rng.choices(words, k=n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 9.0, "x") for i, t in rows], "doc_id long, text string, score double, spans string")


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    lean, moves = rng.normal(0, 2, (2, 4)), rng.normal(0, 1, (2, 2))
    toxic, _ = marginals(lean, moves)
    for s in range(2):
        total, ones = 0.0, np.zeros(4)
        for state in range(16):
            y = [state >> t & 1 for t in range(4)]
            start = moves[0, 1] - moves[0, 0] if y[0] else 0
            p = np.exp(start + sum(lean[s, t] * y[t] for t in range(4)) + sum(moves[a, b] for a, b in zip(y, y[1:])))
            total += p
            ones += p * np.array(y)
        assert np.allclose(toxic[s], ones / total)


def test_toxicity_finds_spans(spark):
    rng = random.Random(2)
    bad = ["zorgle", "fribnak", "quaxit"]  # made-up insults

    def text(toxic):
        words = rng.choices(WORDS, k=rng.randint(5, 3 * SEGMENT))
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        return " ".join(words)

    labels = [int(i % 4 == 0) for i in range(600)]
    texts = [text(x) for x in labels]
    model = fit_toxicity(texts[:400] + texts[:1] * 50, labels[:400] + labels[:1] * 50)
    got = {r.doc_id: r for r in score_toxicity(frame(spark, list(enumerate(texts))[400:]), model).collect()}
    assert sum((got[i].score >= 0.5) == labels[i] for i in got) >= 0.98 * len(got)
    hit = next(r for i, r in got.items() if labels[i])
    assert any(b in texts[hit.doc_id][hit.spans[0].start:hit.spans[0].end] for b in bad)
    odd = score_toxicity(frame(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score < 0.5 and r.spans == [] for r in odd)
    assert score_toxicity(frame(spark, ODD).limit(0), model).collect() == []


@pytest.mark.parametrize("texts,labels", [([], []), (["a b", None or ""], [0, 0])])
def test_toxicity_without_toxic_texts(spark, texts, labels):
    assert all(r.score < 0.5 for r in score_toxicity(frame(spark, ODD), fit_toxicity(texts, labels)).collect())


def test_quality_held_out(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(20, 200)) + "." if i % 3 else " | ".join(rng.choices(WORDS, k=60)).upper(), int(i % 3 > 0)) for i in range(600)]
    stats = document_statistics(frame(spark, [r[:2] for r in rows]))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, label int")
    model = fit_quality(stats.join(labels.filter("doc_id < 400"), "doc_id"))
    got = {r.doc_id: r.score for r in score_quality(stats, model).filter("doc_id >= 400").collect()}
    assert sum((got[i] >= 0.5) == y for i, _, y in rows if i >= 400) >= 195
    odd = score_quality(document_statistics(frame(spark, ODD)), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    none = fit_quality(stats.join(labels.limit(0), "doc_id"))
    assert {r.score for r in score_quality(stats, none).collect()} <= {x for x in (r.score for r in score_quality(stats, none).collect()) if 0.49 < x < 0.51}
    assert len(document_statistics(frame(spark, ODD)).first().stats) == len(STATISTICS)


def test_isotonic_pools_violators():
    assert isotonic(np.arange(4), np.array([0, 3, 1, 4]), np.array([4, 4, 4, 4])).tolist() == [0, 0.5, 0.5, 1]


def test_language_held_out(spark):
    rng = random.Random(6)
    vocabulary = {"aa": WORDS, "bb": [w[::-1] + "ch" for w in WORDS], "cc": [w.replace("a", "é").replace("o", "ü") for w in WORDS]}
    rows = [(i, prose(rng, rng.choice([8, 40, 3000]), vocabulary[lang]).upper(), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language_samples(docs.filter("doc_id < 120"), slices=15)
    assert set(samples) == {"aa", "bb", "cc"}
    got = {r.doc_id: r for r in identify_language(docs, samples).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[120:]) >= 58
    odd = identify_language(frame(spark, ODD), samples).collect()
    assert len(odd) == len(ODD) and [r.lang_pred for r in odd[:4]] == ["und"] * 4 and all(0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}
    assert language_samples(docs.limit(0)) == {} and letters_only("A1-b_C") == "a b c"


@pytest.mark.parametrize("label", [0, 1])
def test_quality_with_labels_of_one_class(spark, label):
    rng = random.Random(6)
    stats = document_statistics(frame(spark, [(i, prose(rng, 30)) for i in range(60)])).withColumn("label", F.lit(label))
    scores = [r.score for r in score_quality(stats, fit_quality(stats)).collect()]
    assert all((s >= 0.5) == bool(label) for s in scores)


def test_language_of_one_repeated_text_is_learned(spark):
    rng = random.Random(7)
    german = "die katze sitzt auf dem dach und sieht den vögeln nach"
    rows = [(german, "de")] * 600 + [(prose(rng, 40), "xx") for _ in range(200)]
    samples = language_samples(spark.createDataFrame(rows, "text string, lang string"), slices=20)
    assert set(samples) == {"de", "xx"}
    got = {r.doc_id: r.lang_pred for r in identify_language(frame(spark, [(1, german), (2, prose(rng, 40)), (3, "½ ① ²")]), samples).collect()}
    assert got == {1: "de", 2: "xx", 3: "und"}
