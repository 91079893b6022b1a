"""Suffix arrays and the removal of repeated passages, against brute force."""

import hashlib
import random

import numpy as np
import pytest

from sigfuse.llm.repeated_passages import excerpts, may_share, remove_repeated_passages
from sigfuse.llm.suffix_arrays import common_prefixes, repeated_places, suffix_array


def test_suffix_arrays_match_sorting():
    rng = random.Random(1)
    for _ in range(500):
        letters = [rng.randint(1, rng.choice([1, 2, 20])) for _ in range(rng.randint(1, 40))] + [0]
        order = suffix_array(np.array(letters)).tolist()
        assert order == sorted(range(len(letters)), key=lambda i: letters[i:])
        shared = common_prefixes(np.array(letters, np.uint8), np.array(order))
        for a, b in zip(order, order[1:]):
            n = shared[b]
            assert letters[a:a + n] == letters[b:b + n] and letters[a + n:a + n + 1] != letters[b + n:b + n + 1]


@pytest.mark.parametrize("letters, longest_run", [(2, 5), (60, 5), (9, 3000), (4000, 5)])
def test_long_suffix_arrays_match_sorting(letters, longest_run):
    rng = random.Random(letters)
    data = np.array([x for _ in range(6000) for x in [rng.randint(1, letters)] * rng.choice([1, 1, 1, 5])][:20000] + [1] * longest_run + [0])
    data[6000:9000] = data[1000:4000]
    joined = data.astype(">u2").tobytes()
    assert suffix_array(data).tolist() == sorted(range(len(data)), key=lambda i: joined[2 * i:])


def test_repeated_places_stay_inside_parts():
    assert repeated_places([b"abcab", b"cabc", b""], 3).tolist() == [5, 6]
    assert repeated_places([], 3).tolist() == [] == repeated_places([b"", b"ab"], 3).tolist()


def brute_force(rows, length):
    seen, out = set(), {}
    # Rows that share id and text are one document; no id has two texts here.
    for i, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(window)
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out[i] = (len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    return sorted(((i, *out[i]) for i, _ in rows), key=str)


def made_up_documents(rng):
    def prose(n):
        return "".join(rng.choice(["ab ", "né", "\n", "of ", "the ", "x\0y", "qu", "🙂", "st", "7"]) for _ in range(n))

    passages = [prose(n) for n in (40, 60, 90, 400)]
    texts = [prose(rng.randint(0, 90)) + "".join(rng.choice(passages)[rng.randint(0, 9):] + prose(rng.randint(0, 30)) for _ in range(rng.randint(0, 4)))
             for _ in range(120)]
    texts += ["a" * 700, "b" + "a" * 300, "ab" * 400, "ab" * 99 + "c", passages[3] * 4, "", None, passages[2][:20]]
    texts += [texts[3]] * 5 + [texts[7][:-1] + "!"] * 3 + [rng.choice("xyz") + passages[1] + rng.choice("uvw") for _ in range(30)]
    rng.shuffle(texts)
    return [(i * 3 - 40, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("shard_bytes, segment", [(1 << 20, 1 << 20), (3000, 150)])
def test_removal_matches_brute_force(spark, monkeypatch, shard_bytes, segment):
    import sigfuse.llm.repeated_passages as passages
    monkeypatch.setattr(passages, "SEGMENT", segment)
    rows = made_up_documents(random.Random(segment))
    rows += [rows[5], rows[5], (None, "a" * 120 + "né" * 80)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(5)
    got = remove_repeated_passages(docs, shard_bytes=shard_bytes)
    assert sorted((tuple(r)[:5] for r in got.collect()), key=str) == brute_force(rows, 100)


def test_one_id_with_two_texts_and_empty_tables(spark):
    text = "".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text + "!"), (0, None)], "doc_id long, text string")
    got = remove_repeated_passages(docs).collect()
    assert sorted(r.n_removed > 0 for r in got) == [False, False, True]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_excerpts_that_share_no_window_are_not_sorted():
    rng = random.Random(3)
    letters = lambda n: bytes(rng.choices(range(97, 123), k=n))
    anchor, wide = letters(40), letters(130)
    alone = [letters(90) + anchor + letters(90) for _ in range(20)]
    shared = [letters(90) + wide + letters(90) for _ in range(20)]
    found = excerpts_of(alone + shared)
    may = may_share([e for _, e in found], 100)
    windows = [{e[i:i + 100] for i in range(len(e) - 99)} for _, e in found]
    shares = np.array([any(w & v for j, v in enumerate(windows) if i != j) for i, w in enumerate(windows)])
    assert may[shares].all() and shares.any()
    assert not may[[text < len(alone) for text, _ in found]].any()


def excerpts_of(texts):
    bounds = np.cumsum([0, *map(len, texts)])
    return [(text, texts[text][start:start + windows + 99])
            for columns in excerpts(np.frombuffer(b"".join(texts), np.uint8), bounds, 100) for text, start, windows in zip(*columns[:3])]


def test_repeated_lines_of_a_crowded_anchor_make_few_rows(spark, tmp_path):
    """200 texts of one line each 40 times over, with other beginnings: about 2,000 windows in each, but few different ones."""
    import sigfuse.llm.repeated_passages as passages
    docs = spark.createDataFrame([(i, f"{i} " * 9 + "the same line comes again and again, with many more\n" * 40) for i in range(200)], "doc long, text string")
    repeats = passages._repeats(passages._find_excerpts(docs, 100), 100)
    passages._sorted_repeats(docs, repeats, 100, 3000, str(tmp_path)).count()
    assert spark.read.parquet(f"{tmp_path}/excerpts").count() < 200 * 400
