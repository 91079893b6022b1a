"""Source targets and the budget cut."""

import random
import re

from sigfuse.llm.mixture import mix_sources, source_targets


def test_targets_respect_caps():
    got = source_targets({"a": 100, "b": 1000, "c": 1000}, {"a": 5, "b": 2, "c": 1}, 3150, 2)
    assert got["a"] == 200 and abs(got["b"] - 2950 * 2 / 3) < 1e-6 and abs(sum(got.values()) - 3150) < 1e-6
    assert source_targets({"a": 0, "b": 10}, {"a": 5, "b": 2}, 15, 2) == {"a": 0, "b": 15}
    assert source_targets({}, {}, 0, 2) == {}


def test_takes_each_budget_exactly(spark, monkeypatch):
    import sigfuse.llm.mixture as m
    monkeypatch.setattr(m, "SLICE_DOCS", 50)
    rng = random.Random(3)
    rows = [(i, " ".join("x" * rng.randint(1, 9) for _ in range(rng.choice([0, 3, 50, 900]))),
             rng.choice(["b", "b", "b", "a", "é", None, ""]), "clash") for i in range(900)]
    rows += [(5000, None, "a", "clash"), (5001, "a b\x0bc", "zz", "clash"), (1, rows[1][1], rows[1][2], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mix_sources(docs.repartition(5)).collect())
    source = {i: s for i, _, s, _ in rows}
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in rows}
    for s in set(source.values()):
        own = [r for r in got if source[r.doc_id] == s]
        assert all(r["size"] == words[r.doc_id] and r.taken <= 2 * r["size"] for r in own)
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
