"""Classifier evaluation, run comparison and similarity evaluation against their reference SQL."""

import pytest

from signal_tables import assert_same, data_dir, duck
from sigfuse.plans import classifier as K
from sigfuse.plans import evaluation as EV

SCALES = ["sf0.001", "odd"]

CASES = [
    (K.classifier_accuracy, K.CLASSIFIER_ACCURACY_SQL, ["split", "n", "correct", "accuracy"]),
    (K.confusion_matrix, K.CONFUSION_MATRIX_SQL, ["actual", "predicted", "n"]),
    (K.class_metrics, K.CLASS_METRICS_SQL, ["label", "precision", "recall", "f1", "support"]),
    (K.averaged_metrics, K.AVERAGED_METRICS_SQL, ["average", "precision", "recall", "f1", "support"]),
    (K.classification_report, K.CLASSIFICATION_REPORT_SQL, ["name", "precision", "recall", "f1", "support"]),
    (K.class_distribution_by_split, K.CLASS_DISTRIBUTION_BY_SPLIT_SQL, ["split", "label", "n", "share"]),
    (K.compare_runs, K.COMPARE_RUNS_SQL, ["kind", "key", "value_a", "value_b", "delta"]),
    (EV.variant_comparison, EV.VARIANT_COMPARISON_SQL, ["variant", "within", "cross", "gap", "gap_ratio"]),
    (EV.similarity_quality_gate, EV.SIMILARITY_QUALITY_GATE_SQL, ["name", "value", "target", "passed"]),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, cols):
    base = data_dir(scale)
    assert_same(job(spark, base), duck(base), sql, cols)
