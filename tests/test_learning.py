"""Types learned from texts, and links rated by analysts' decisions: accuracy and laws on the test tables."""

import math
from collections import Counter

import numpy as np
import pytest

from signal_tables import data_dir
from sigfuse.plans import new_texts


def _weighted_f1(pairs):
    actual, predicted = Counter(a for a, _ in pairs), Counter(p for _, p in pairs)
    correct = Counter(a for a, p in pairs if a == p)
    return sum(n * 2 * correct[c] / (n + predicted[c]) for c, n in actual.items()) / len(pairs)


def test_new_texts_get_their_type(spark):
    base = data_dir("sf0.001")
    got = {r.id: r for r in new_texts.classify_new_texts(spark, base).collect()}
    stored = {r.id: r for r in spark.read.parquet(f"{base}/signals.parquet").filter("label != 'none'").collect()}
    assert got and _weighted_f1([(stored[i].label, r.label) for i, r in got.items()]) >= 0.85
    by_text = {}
    for i, r in got.items():
        assert 0 < r.confidence <= 1 and by_text.setdefault(stored[i].text, (r.label, r.confidence)) == (r.label, r.confidence)


# Short texts made up for this test.
PAST = [(1, "disk full on node", "storage"), (2, "disk space low", "storage"), (3, "ログイン失敗", "login"), (4, "вход отклонён", "login")]
NEW = [(10, "node disk"), (11, "失敗 ログイン"), (12, "вход"), (13, "!!!"), (14, "filler " * 3000 + "disk")]


# The second encoder is the caller's own.
@pytest.mark.parametrize("encoder", [None, lambda: lambda texts: np.array([[float("disk" in t), 1.0] for t in texts])])
def test_stored_models_classify_any_text(spark, tmp_path, encoder):
    folder = str(tmp_path)
    new_texts.learn_types(spark.createDataFrame(PAST, "id long, text string, label string"), folder, encoder)
    texts = spark.createDataFrame(NEW, "id long, text string")
    together = {r.id: (r.label, r.confidence) for r in new_texts.classify_texts(texts, folder, encoder).collect()}
    assert len(together) == len(NEW)
    assert [together[i][0] for i in (10, 11, 12, 14)] == ["storage", "login", "login", "storage"]
    alone = new_texts.classify_texts(texts.filter("id = 11"), folder, encoder).first()
    assert (alone.label, alone.confidence) == together[11]
