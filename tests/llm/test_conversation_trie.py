"""The prefix tree against a brute-force one, and list ranking against a walk."""

import hashlib
import random
from collections import defaultdict

import numpy as np

import sigfuse.llm.conversation_trie as trie
from sigfuse.llm.list_ranking import sums_before

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows, ids):
    said = defaultdict(list)
    for c, turn, role, text, _ in rows:
        if c is not None:
            said[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(said[c])) for c in {*ids, *said}}
    members = defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    out = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = [str(c) for c in own if len(paths[c]) == len(path)]
        out.append((own[0], len(path), members[path[:-1]][0] if path else None, len(own),
                    sum(len(p) == len(path) + 1 for p in below),
                    sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below),
                    sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                    hashlib.sha256(",".join(ends).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns(n, rng):
    """Chat turns made up for the test: few different words, so that many conversations share openings."""
    rows = []
    for c in rng.sample(range(-20, 5 * n), n):
        for turn in range(rng.choice([0, 1, 2, 3, 3, 9])):
            rows.append((c, rng.choice([turn, turn, None]) if turn == 0 else turn, rng.choice(["user", None]),
                         rng.choice(["hi", "hé", "", None, "and so on"] if turn < 5 else ["hi"]), "extra"))
    return rows


def test_tree_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(trie, "SPAN", 4)
    monkeypatch.setattr(trie, "PIECE", 3)
    monkeypatch.setattr(trie, "sums_before", lambda links, values: sums_before(links, values, block_rows=25))
    rng = random.Random(5)
    rows = made_up_turns(160, rng)
    rows += [(7000, t, "user", "on and on", "extra") for t in range(30)]  # one long conversation
    rows += [(8000 + c, 0, "user", "copied", "extra") for c in range(40)]  # one much-copied conversation
    rows += [(None, 0, "user", "lost", "extra")]
    alone = [9001, 9002, rows[0][0]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    got = trie.prefix_tree(turns, spark.createDataFrame([(c,) for c in alone], "conv_id long"))
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, alone)


def test_without_conversations_or_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_tree(none).collect() == []
    root = trie.prefix_tree(none, spark.createDataFrame([(3,), (2,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,3").hexdigest())]


def test_ranks_shuffled_lists(spark):
    rng = np.random.default_rng(1)
    order = rng.permutation(500)
    following = dict(zip(order[:-1].tolist(), order[1:].tolist()))
    del following[int(order[199])]  # two lists
    weight = rng.integers(0, 9, 500)
    links = spark.createDataFrame([(i, following.get(i), int(weight[i])) for i in range(500)], "id long, next long, w long")
    want, total = {}, 0
    for place, i in enumerate(order.tolist()):
        total = 0 if place == 200 else total
        want[i], total = total, total + int(weight[i])
    assert {r.id: r.w for r in sums_before(links, ["w"], block_rows=40).collect()} == want
