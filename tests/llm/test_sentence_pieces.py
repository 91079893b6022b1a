"""Piece encoding: exact round trips, and best paths against enumeration of all segmentations."""

import os
import random

import pytest

from sigfuse.llm.sentence_pieces import Pieces, common_words, decode_documents, encode_documents, load_pieces


def small_pieces():
    scores = {" ": -3.0, "a": -4.1, "b": -4.3, "c": -4.7, "ab": -5.2, "bc": -4.9, "abc": -7.7, " a": -4.0, " ab": -6.5, "ca": -5.5, "  ": -4.4}
    ids = {p: 256 + i for i, p in enumerate(scores)}
    return Pieces(scores, ids, [bytes([b]) for b in range(256)] + [p.encode() for p in ids], list(range(256)))


def best_score(word, scores):
    return max([scores[word[:i]] + best_score(word[i:], scores) for i in range(1, len(word) + 1) if word[:i] in scores], default=-1e9) if word else 0.0


def test_best_path_and_relational_lattice_agree(spark):
    p, rng = small_pieces(), random.Random(1)
    words = ["".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(80)]
    name = {i: q for q, i in p.ids.items()}
    table = {r.word: tuple(r.ids) for r in common_words(spark.createDataFrame([(" ".join(words),), ("é x",), (None,)], "text string"), p).collect()}
    assert set(table) == {" " + w for w in words}
    for word, ids in table.items():
        assert ids == p.encode_word(word)
        assert abs(sum(p.scores[name[i]] for i in ids) - best_score(word, p.scores)) < 1e-9


TEXTS = [None, "", " ", "   two  blanks ", "line\nbreak\ttab", "▁ literal mark", "日本語 и 😀 \x00", "the " * 30_000, "x" * 50_000, "the same", "the same"]


def test_round_trip_with_a_public_vocabulary(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("needs TOKENIZER_DIR")
    p = load_pieces(os.path.join(folder, "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, word string")
    got = decode_documents(encode_documents(docs, p), p).orderBy("doc_id").collect()
    assert [r.decoded for r in got] == TEXTS and got[0].piece_ids is None and got[1].piece_ids == []
    assert len(got[9].piece_ids) == 2
    assert [r.ok for r in encode_documents(docs, p, restored_col="ok").orderBy("doc_id").collect()] == [None] + [True] * 10
    assert encode_documents(docs.limit(0), p).collect() == []
