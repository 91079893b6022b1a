"""Terms found by automata against a plain substring search."""

from __future__ import annotations

import random

import pytest

from sigfuse.operators import terms as T


@pytest.mark.parametrize("short_list", [10_000, 0])
def test_counts_distinct_terms_in_whole_texts(spark, monkeypatch, short_list):
    monkeypatch.setattr(T, "SHORT_LIST", short_list)
    monkeypatch.setattr(T, "BLOCK_TERMS", 7)
    monkeypatch.setattr(T, "SHARE_CHARS", 500)
    rng = random.Random(4)
    terms = sorted({"".join(rng.choices("abé😀 ", k=rng.randint(1, 4))) for _ in range(40)})
    levels = {t: rng.choice(["high", "medium"]) for t in terms}
    texts = {n: "".join(rng.choices("abcé😀 ", k=rng.randint(0, 60))) for n in range(60)} | {60: None, 61: "", 62: "ab" * 5_000}
    found = T.count_terms(spark.createDataFrame(list(texts.items()), "id long, text string"),
                          spark.createDataFrame(list(levels.items()), "term string, level string")).collect()
    assert len(found) == len(texts)
    for r in found:
        held = [levels[t] for t in terms if t in (texts[r.id] or "")]
        assert (r.high_hits, r.medium_hits) == (held.count("high"), held.count("medium"))


def test_no_terms(spark):
    none = spark.createDataFrame([], "term string, level string")
    found = T.count_terms(spark.createDataFrame([(1, "disk full")], "id long, text string"), none).collect()
    assert [tuple(r) for r in found] == [(1, 0, 0)]
