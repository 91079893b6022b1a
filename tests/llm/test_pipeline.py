"""The stages one after the other on made-up documents.  Credentials in them are made up for the test."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def made_up_tables(spark, folder):
    rng = random.Random(8)
    words = ["the", "and"] + [a + b for a in ("ba", "do", "ki", "lu", "me", "ra", "so") for b in ("ran", "tis", "nol", "sum", "ped")]
    rows = []
    for i in range(240):
        text = " ".join(rng.choices(words, k=rng.randint(30, 90))).capitalize() + "."
        if i % 6 == 5:
            text = " | ".join(rng.choices(words, k=60)).upper()
        if i % 8 == 0:
            text += ' password = "Zk39fQx71Lm2Zk39"'
        rows.append((i, text, "en", f"s{i % 3}" if i % 10 else None, len(text)))
    rows += [(1000 + i, rows[1][1], "en", "s0", rows[1][4]) for i in range(20)] + [(2000, None, None, None, None), (2001, "", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 6 != 5), 0) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece vocabulary")
def test_stages(spark, tmp_path):
    made_up_tables(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        seen[name] = docs.collect()
        assert docs.columns[:5] == columns
    good = {r.doc_id for r in seen["quality"]}
    assert not good & set(range(5, 240, 6)) and len(good & set(range(240))) >= 195
    assert {r.doc_id for r in seen["near_duplicates"]} == good - set(range(1000, 1020))
    assert len(seen["secrets"]) == len(seen["near_duplicates"])
    assert not any("Zk39" in (r.text or "") for r in seen["secrets"]) and any("[SECRET]" in (r.text or "") for r in seen["secrets"])
    assert {r.doc_id for r in seen["mixture"]} <= good and len(seen["mixture"]) > len(seen["secrets"])
    assert len(seen["encoding"]) == len(seen["mixture"]) and all((r.piece_ids is None) == (r.text is None) for r in seen["encoding"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(seen["encoding"])


def test_copies_that_share_four_fifths_are_dropped(spark, tmp_path):
    words = [f"w{i}" for i in range(104)]
    # 100 shingles; a new word inside replaces five of them, so 90 of 110 are shared: 0.82.
    edited = [w if i not in (30, 60) else "new" for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "another text")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_no_document_is_rejected_without_quality_labels(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Some text."), (2, "| # |"), (3, None), (4, "")], "doc_id long, text string")
    for name, rows in (("empty", []), ("null", [(1, None), (2, None)])):
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.drop_low_quality(spark, docs, f"{tmp_path}/{name}").count() == 4
