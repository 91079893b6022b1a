"""Near duplicates against all pairs by brute force."""

import random

from sigfuse.llm.near_duplicates import near_duplicates


def brute(docs, percent=85):
    sets = {}
    for i, text in docs:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_corpus():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \t\n", "One two", "one  TWO", "three", "Ünï cödé wörds here now", "ünï cödé wörds here now"]
    passage = rng.choices(words, k=60)
    base = rng.choices(words, k=200)
    for _ in range(60):  # many edits of one text, chained through small steps
        copy = list(rng.choice([base, base, copy if texts[-1] else base]) if len(texts) > 8 else base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    for _ in range(40):  # unrelated texts that quote one passage
        own = rng.choices(words, k=rng.choice([20, 80, 300]))
        texts.append(" ".join(own + passage))
    texts += [" ".join(rng.choices(words, k=5000))] * 3 + [texts[20]] * 30
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


def test_equals_brute_force(spark):
    docs = made_up_corpus()
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, id string, component int")
    for percent in (80, 85):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame, percent=percent).collect()}
        assert got == brute(docs, percent)


def test_large_group_in_blocks(spark, monkeypatch):
    import sigfuse.llm.near_duplicates as n
    monkeypatch.setattr(n, "BLOCK_DOCS", 10)
    docs = made_up_corpus()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame, percent=85).collect()} == brute(docs)


def test_empty_null_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, None)]
    got = sorted(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True), (None, 1, None, True)]
