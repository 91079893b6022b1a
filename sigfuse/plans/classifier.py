"""Classifier jobs: split, scoring, evaluation tables, training and run logging."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse import schemas
from sigfuse.functions.vectors import is_usable
from sigfuse.operators import classify as C
from sigfuse.operators.metrics import averaged, class_metrics_table, confusion
from sigfuse.plans._sql import SIGNALS_CTE, UNITS_CTE
from sigfuse.session import new_work_dir, path_kind, read_table, write_and_read
from sigfuse.sources import signals as S
from sigfuse.sources import vectors as V


def read_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored classifier: one coefficient row per (variant, label)."""
    return read_table(spark, base_dir, "label_weights", schemas.LABEL_WEIGHTS)


def split_labels(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """(id, label, split): the seeded train/test split of signals with a label other than none and a usable base vector."""
    sig = S.distinct_signals(S.read_signals(spark, base_dir)).filter(F.col("label") != "none").select("id", "label")
    known = V.read_vectors(spark, base_dir).filter((F.col("variant") == "base") & is_usable("embedding", schemas.VECTOR_DIM)).select("id")
    return C.stratified_split(sig.join(known, "id", "left_semi"), seed).select("id", "label", "split")


def split_set(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Labelled signals with the seeded train/test split and their base vectors, which only now join the ranked ids."""
    vec = V.usable_vectors(V.read_vectors(spark, base_dir), "base").select("id", "embedding")
    return split_labels(spark, base_dir, seed).join(vec, "id")


def stratified_split(spark: SparkSession, base_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Seeded, reproducible 80/20 split of the labelled signals with exact per-class test quotas, written as a table."""
    return write_and_read(split_labels(spark, base_dir, seed),f"{out_dir or new_work_dir(spark, 'split')}/split")


def predictions(spark: SparkSession, base_dir: str, variant: str = "base") -> DataFrame:
    """Split rows with the stored classifier's prediction."""
    return C.predict(split_set(spark, base_dir), read_weights(spark, base_dir), variant)


def classify_signals(spark: SparkSession, base_dir: str, variant: str = "base") -> DataFrame:
    """Predicted incident type and its probability for every signal with a usable vector."""
    sig = S.distinct_signals(S.read_signals(spark, base_dir)).select("id")
    vec = V.usable_vectors(V.read_vectors(spark, base_dir), variant).select("id", "embedding")
    p = C.predict(sig.join(vec, "id"), read_weights(spark, base_dir), variant)
    return p.select("id", F.col("pred_label").alias("label"), "confidence")


def class_probabilities(spark: SparkSession, base_dir: str, variant: str = "base") -> DataFrame:
    """Probability of every incident type per signal, for display and for downstream thresholds."""
    sig = S.distinct_signals(S.read_signals(spark, base_dir)).select("id")
    vec = V.usable_vectors(V.read_vectors(spark, base_dir), variant).select("id", "embedding")
    p = C.predict(sig.join(vec, "id"), read_weights(spark, base_dir), variant)
    return p.select("id", F.map_from_arrays("labels", "probs").alias("probs"))


def classifier_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the stored classifier on the train and test parts of the seeded split."""
    p = predictions(spark, base_dir)
    return (p.groupBy("split").agg(F.count("*").cast("long").alias("n"),
                                   F.sum((F.col("pred_label") == F.col("label")).cast("long")).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


def _test_counts(spark, base_dir):
    """(actual, predicted, n) on the test part, written so that the predictions are made once."""
    p = predictions(spark, base_dir).filter(F.col("split") == "test")
    counts = p.groupBy(F.col("label").alias("actual"), F.col("pred_label").alias("predicted")).agg(F.count("*").alias("n"))
    return write_and_read(counts, new_work_dir(spark, "evaluation"))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """True against predicted type on the test part, every cell present (zeros included)."""
    return confusion(_test_counts(spark, base_dir), read_weights(spark, base_dir).select("label"))


def class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the test part (0 where undefined)."""
    return class_metrics_table(_test_counts(spark, base_dir))


def averaged_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Macro and support-weighted averages of the per-class metrics."""
    return averaged(class_metrics_table(_test_counts(spark, base_dir)))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class metrics, accuracy and both averages in one table."""
    counts = _test_counts(spark, base_dir)
    per = class_metrics_table(counts)
    correct = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0))
    acc = counts.agg((correct / F.sum("n")).alias("a"), F.coalesce(F.sum("n"), F.lit(0)).alias("support"))
    acc_row = acc.select(F.lit("accuracy").alias("name"), F.col("a").alias("precision"),
                         F.col("a").alias("recall"), F.col("a").alias("f1"), "support")
    avg = averaged(per).select(F.concat(F.col("average"), F.lit(" avg")).alias("name"),
                               "precision", "recall", "f1", "support")
    return (per.select(F.col("label").alias("name"), "precision", "recall", "f1", "support")
            .unionByName(acc_row).unionByName(avg))


def class_distribution_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class counts and shares in the train and test parts side by side."""
    s = split_labels(spark, base_dir)
    counts = s.groupBy("split", "label").agg(F.count("*").cast("long").alias("n"))
    sizes = s.groupBy("split").agg(F.count("*").alias("size"))
    return counts.join(F.broadcast(sizes), "split").select(
        "split", "label", "n", (F.col("n") / F.col("size")).alias("share"))


def _run_rows(spark, run_id, run_name, rows):
    now = F.current_timestamp()
    df = spark.createDataFrame(rows, "kind string, key string, value string, step int")
    return df.select(F.lit(run_id).alias("run_id"), F.lit(run_name).alias("run_name"), "kind", "key",
                     "value", "step", now.alias("logged_at"))


def log_run(spark: SparkSession, log_dir: str, run_name: str, tags: dict, params: dict,
            metrics: DataFrame) -> DataFrame:
    """Append one run (tags, params, and a one-row metrics frame) to the run log at ``log_dir``."""
    run_id = uuid.uuid4().hex
    fixed = [("tag", k, str(v), 0) for k, v in tags.items()] + [("param", k, str(v), 0) for k, v in params.items()]
    rows = _run_rows(spark, run_id, run_name, fixed)
    mcols = [c for c in metrics.columns]
    stacked = metrics.select(F.explode(F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").alias("value"))
                                                  for c in mcols])).alias("m"))
    mrows = stacked.select(F.lit(run_id).alias("run_id"), F.lit(run_name).alias("run_name"),
                           F.lit("metric").alias("kind"), "m.key", "m.value", F.lit(0).alias("step"),
                           F.current_timestamp().alias("logged_at"))
    out = rows.unionByName(mrows)
    out.write.mode("append").parquet(f"{log_dir}/run_log")
    return spark.read.parquet(f"{log_dir}/run_log").filter(F.col("run_id") == run_id)


def _accuracy_metrics(p: DataFrame) -> DataFrame:
    ok = (F.col("pred_label") == F.col("label")).cast("double")
    return p.agg(F.avg(F.when(F.col("split") == "train", ok)).alias("train_accuracy"),
                 F.avg(F.when(F.col("split") == "test", ok)).alias("test_accuracy"))


def log_training_run(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Log the stored classifier's run: tags, params and train/test accuracy."""
    p = predictions(spark, base_dir).persist()
    n_train = p.filter(F.col("split") == "train").count()
    log_dir = log_dir or new_work_dir(spark, "runs")
    if path_kind(spark, f"{log_dir}/run_log") is None:
        read_table(spark, base_dir, "run_log", schemas.RUN_LOG).write.parquet(f"{log_dir}/run_log")
    run = log_run(spark, log_dir, "train_base", {"model_variant": "base", "stage": "train"},
                  {"C": 1.0, "max_iter": 1000, "test_size": 0.2, "random_state": 42, "n_train": n_train},
                  _accuracy_metrics(p))
    return run.select("kind", "key", "value")


def train_classifier(spark: SparkSession, base_dir: str, C_: float = 1.0, max_iter: int = 1000,
                     out_dir: str | None = None) -> DataFrame:
    """Fit on the train split, evaluate on test, write model, coefficients, classes and run log."""
    out_dir = out_dir or new_work_dir(spark, "train")
    s = split_set(spark, base_dir).persist()
    classes = [r["label"] for r in s.select("label").distinct().orderBy("label").collect()]
    model, n_train = C.fit_logistic(s.filter(F.col("split") == "train"), classes, C_, max_iter)
    model.write().overwrite().save(f"{out_dir}/model")
    coef = model.coefficientMatrix.toArray()
    icpt = model.interceptVector.toArray()
    rows = [(lab, [float(x) for x in coef[i]], float(icpt[i])) for i, lab in enumerate(classes)]
    table = spark.createDataFrame(rows, "label string, coef array<double>, intercept double")
    table = write_and_read(table, f"{out_dir}/coefficients")
    spark.createDataFrame([(lab, i) for i, lab in enumerate(classes)], "label string, index int") \
        .write.mode("overwrite").parquet(f"{out_dir}/class_dictionary")
    weights = table.select(F.lit("base").alias("variant"), "label",
                           F.transform("coef", lambda x: x.cast("float")).alias("coef"), "intercept")
    p = C.predict(s, weights, "base")
    log_run(spark, out_dir, "train_base", {"model_variant": "base", "stage": "train"},
            {"C": C_, "max_iter": max_iter, "test_size": 0.2, "random_state": 42, "n_train": n_train},
            _accuracy_metrics(p))
    return table


def classifier_staleness(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly accuracy of the stored classifier on arriving signals, and whether the week calls for retraining.

    Weeks start on Monday, 00:00 UTC.  The baseline is the test accuracy that
    a run of the base variant logged last; a week below it calls for
    retraining.  Every decision goes to the table ``decisions`` in ``out_dir``.
    """
    sig = (S.distinct_signals(S.read_signals(spark, base_dir)).filter(F.col("label") != "none")
           .select("id", "label", "received_at"))
    vec = V.usable_vectors(V.read_vectors(spark, base_dir), "base").select("id", "embedding")
    decided = C.predict(sig.join(vec, "id"), read_weights(spark, base_dir), "base")
    decisions = write_and_read(decided.select("id", "received_at", "label", F.col("pred_label").alias("predicted"), "confidence"),
                               f"{out_dir or new_work_dir(spark, 'decisions')}/decisions")

    log = read_table(spark, base_dir, "run_log", schemas.RUN_LOG)
    base_runs = log.filter("kind = 'tag' AND key = 'model_variant' AND value = 'base'").select("run_id")
    value = F.col("value").try_cast("double")
    logged = (log.filter("kind = 'metric' AND key = 'test_accuracy'").join(base_runs, "run_id", "left_semi")
              .select("logged_at", value.alias("v")).filter(~F.isnan("v") & (F.abs("v") < float("inf"))))
    baseline = F.lit(logged.agg(F.max_by("v", F.struct("logged_at", "v"))).first()[0]).cast("double")

    week, monday = 7 * 86400, 4 * 86400  # the epoch's first Monday is its fifth day
    start = F.floor((F.unix_seconds("received_at") - monday) / week) * week + monday
    return (decisions.groupBy(F.timestamp_seconds(start).alias("week_start"))
            .agg(F.count("*").alias("signals"), F.avg((F.col("predicted") == F.col("label")).cast("int")).alias("accuracy"),
                 F.avg("confidence").alias("mean_confidence"))
            .withColumn("baseline", baseline).withColumn("retrain", F.col("accuracy") < F.col("baseline")))


def compare_runs(spark: SparkSession, base_dir: str, run_a: str | None = None,
                 run_b: str | None = None) -> DataFrame:
    """Two runs side by side: last value per (kind, key), and the metric delta."""
    log = read_table(spark, base_dir, "run_log", schemas.RUN_LOG)
    if run_a is None or run_b is None:
        starts = log.groupBy("run_id").agg(F.min("logged_at").alias("start")) \
            .orderBy(F.desc("start"), F.desc("run_id")).limit(2).collect()
        if len(starts) < 2:
            return spark.createDataFrame([], "kind string, key string, value_a string, value_b string, delta double")
        run_b, run_a = starts[0]["run_id"], starts[1]["run_id"]
    last = (log.filter(F.col("run_id").isin(run_a, run_b))
            .groupBy("run_id", "kind", "key")
            .agg(F.max_by("value", F.struct("step", "logged_at")).alias("value")))
    wide = last.groupBy("kind", "key").agg(
        F.max(F.when(F.col("run_id") == run_a, F.col("value"))).alias("value_a"),
        F.max(F.when(F.col("run_id") == run_b, F.col("value"))).alias("value_b"))
    a = F.col("value_a").try_cast("double")
    b = F.col("value_b").try_cast("double")

    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))

    return wide.withColumn("delta", F.when((F.col("kind") == "metric") & finite(a) & finite(b), b - a))


# ---------------------------------------------------------------- reference SQL

# Softmax scores of every distinct signal with a usable base vector, per label.
_PROBS_CTE = r"""
w AS (SELECT DISTINCT ON (variant, label) * FROM label_weights WHERE variant = 'base' ORDER BY variant, label),
v AS (
  SELECT DISTINCT ON (id) id, embedding FROM signal_vectors
  WHERE variant = 'base' AND len(embedding) = 32 AND list_count(embedding) = 32 ORDER BY id
),
x AS (SELECT v.* FROM v WHERE id IN (SELECT id FROM signals)),
s AS (
  SELECT x.id, w.label, list_dot_product(w.coef::DOUBLE[], x.embedding::DOUBLE[]) + w.intercept AS score
  FROM x JOIN w ON true
),
p AS (
  SELECT id, label, exp(score - mx) / sum(exp(score - mx)) OVER (PARTITION BY id) AS prob
  FROM (SELECT id, label, score, max(score) OVER (PARTITION BY id) AS mx FROM s)
)"""

CLASSIFY_SIGNALS_SQL = "WITH " + _PROBS_CTE + r"""
SELECT id, (list(label ORDER BY prob DESC, label))[1] AS label, max(prob) AS confidence FROM p GROUP BY id"""

CLASS_PROBABILITIES_SQL = "WITH " + _PROBS_CTE + r"""
SELECT id, map(list(label ORDER BY label), list(prob ORDER BY label)) AS probs FROM p GROUP BY id"""


STRATIFIED_SPLIT_SQL = "WITH " + SIGNALS_CTE + "," + UNITS_CTE + r""",
ls AS (SELECT s.id, s.label FROM sig s JOIN unit USING (id) WHERE s.label <> 'none'),
cnt AS (SELECT label, count(*) AS n, floor(0.2 * count(*)) AS q0, 0.2 * count(*) - floor(0.2 * count(*)) AS frac
        FROM ls GROUP BY label),
extra AS (SELECT ceil(0.2 * sum(n)) - sum(q0) AS e FROM cnt),
quota AS (
  SELECT label, q0 + CASE WHEN row_number() OVER (ORDER BY frac DESC, label) <= (SELECT e FROM extra) THEN 1 ELSE 0 END AS q
  FROM cnt
),
ranked AS (SELECT id, label, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || id::VARCHAR), id) AS r FROM ls)
SELECT id, label, CASE WHEN r <= q THEN 'test' ELSE 'train' END AS split FROM ranked JOIN quota USING (label)"""

# Test-split predictions of the stored base classifier.
_EVAL_CTE = ("split_rows AS (" + STRATIFIED_SPLIT_SQL + "),\npred AS (" + CLASSIFY_SIGNALS_SQL + r"""),
ev AS (SELECT s.id, s.split, s.label AS actual, p.label AS predicted FROM split_rows s JOIN pred p USING (id)),
test AS (SELECT actual, predicted FROM ev WHERE split = 'test'),
per_class AS (
  SELECT c.label, count(t.actual) FILTER (WHERE t.actual = c.label AND t.predicted = c.label) AS tp,
         count(t.actual) FILTER (WHERE t.predicted = c.label) AS np,
         count(t.actual) FILTER (WHERE t.actual = c.label) AS na
  FROM (SELECT actual AS label FROM test UNION SELECT predicted FROM test) c, test t GROUP BY c.label
),
metrics AS (
  SELECT label, CASE WHEN np > 0 THEN tp / np ELSE 0 END AS precision,
         CASE WHEN na > 0 THEN tp / na ELSE 0 END AS recall, na AS support FROM per_class
),
metrics_f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
  FROM metrics
),
averages AS (
  SELECT 'macro' AS average, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1,
         sum(support) AS support FROM metrics_f
  UNION ALL
  SELECT 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
         sum(f1 * support) / sum(support), sum(support) FROM metrics_f
)""")

CLASSIFIER_ACCURACY_SQL = "WITH " + _EVAL_CTE + r"""
SELECT split, count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS correct,
       count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy
FROM ev GROUP BY split"""

CONFUSION_MATRIX_SQL = "WITH " + _EVAL_CTE + r""",
classes AS (SELECT actual AS label FROM test UNION SELECT label FROM label_weights)
SELECT a.label AS actual, p.label AS predicted,
       (SELECT count(*) FROM test t WHERE t.actual = a.label AND t.predicted = p.label) AS n
FROM classes a, classes p"""

CLASS_METRICS_SQL = "WITH " + _EVAL_CTE + r"""
SELECT label, precision, recall, f1, support FROM metrics_f"""

AVERAGED_METRICS_SQL = "WITH " + _EVAL_CTE + r"""
SELECT average, precision, recall, f1, support FROM averages"""

CLASSIFICATION_REPORT_SQL = "WITH " + _EVAL_CTE + r"""
SELECT label AS name, precision, recall, f1, support FROM metrics_f
UNION ALL
SELECT 'accuracy', avg((actual = predicted)::INT), avg((actual = predicted)::INT), avg((actual = predicted)::INT),
       count(*) FROM test
UNION ALL
SELECT average || ' avg', precision, recall, f1, support FROM averages"""

CLASS_DISTRIBUTION_BY_SPLIT_SQL = "WITH split_rows AS (" + STRATIFIED_SPLIT_SQL + r""")
SELECT split, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM split_rows GROUP BY split, label"""

COMPARE_RUNS_SQL = r"""
WITH starts AS (
  SELECT run_id, row_number() OVER (ORDER BY min(logged_at) DESC, run_id DESC) AS recency FROM run_log GROUP BY run_id
),
pick AS (
  SELECT (SELECT run_id FROM starts WHERE recency = 2) AS run_a, (SELECT run_id FROM starts WHERE recency = 1) AS run_b
),
last AS (
  SELECT run_id, kind, key, arg_max(value, (step, logged_at)) AS value FROM run_log
  WHERE run_id IN (SELECT run_a FROM pick UNION SELECT run_b FROM pick) GROUP BY run_id, kind, key
),
wide AS (
  SELECT kind, key, max(value) FILTER (WHERE run_id = (SELECT run_a FROM pick)) AS value_a,
         max(value) FILTER (WHERE run_id = (SELECT run_b FROM pick)) AS value_b
  FROM last GROUP BY kind, key
)
SELECT kind, key, value_a, value_b,
       CASE WHEN kind = 'metric' AND isfinite(try_cast(value_a AS DOUBLE)) AND isfinite(try_cast(value_b AS DOUBLE))
            THEN try_cast(value_b AS DOUBLE) - try_cast(value_a AS DOUBLE) END AS delta
FROM wide"""

CLASSIFIER_STALENESS_SQL = "WITH c AS (" + CLASSIFY_SIGNALS_SQL + r"""),
s AS (SELECT DISTINCT ON (id) id, label, received_at::TIMESTAMP AS at FROM signals ORDER BY id),
logged AS (
  SELECT try_cast(value AS DOUBLE) AS v, logged_at FROM run_log WHERE kind = 'metric' AND key = 'test_accuracy'
  AND run_id IN (SELECT run_id FROM run_log WHERE kind = 'tag' AND key = 'model_variant' AND value = 'base')
),
b AS (SELECT (SELECT v FROM logged WHERE isfinite(v) ORDER BY logged_at DESC, v DESC LIMIT 1) AS baseline)
SELECT date_trunc('week', s.at)::TIMESTAMP AS week_start, count(*) AS signals, avg((c.label = s.label)::INT) AS accuracy,
       avg(c.confidence) AS mean_confidence, any_value(b.baseline) AS baseline,
       avg((c.label = s.label)::INT) < any_value(b.baseline) AS retrain
FROM s JOIN c USING (id) CROSS JOIN b WHERE s.label <> 'none' GROUP BY 1"""
