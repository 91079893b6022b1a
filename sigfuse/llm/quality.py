"""Quality classifier: kernel ridge regression on document statistics, calibrated.

Random Fourier features turn a Gaussian kernel over a dozen surface
statistics into an ordinary linear model.  Each partition adds up its share
of the normal equations, so the fit uses every labelled document and moves
only one small matrix per partition.  Isotonic regression on labelled
documents that the fit did not see turns the raw output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.llm.common import slices
from sigfuse.operators._shipping import ship_by_value

ship_by_value(__name__)

#: Of the statistics, in their order.
STATISTICS = ["log_chars", "log_words", "word_length", "upper", "digits", "symbols", "odd_symbols", "symbol_words",
              "distinct_words", "commonest_word", "repeats_previous", "repeated_lines", "words_a_line", "sentence_ends", "capital_words"]
SYMBOLS, ODD = re.compile(r"[^\w\s]"), re.compile(r"[^\w\s.,;:'\"()!?-]")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
DIGITS = re.compile(r"\d")


def statistics(text: str | None) -> list[float]:
    """Surface statistics of a whole text; null counts as empty, and an empty text gives zeros."""
    text = text or ""
    words = text.split()
    if not words:
        return [math.log1p(len(text)), *[0.0] * (len(STATISTICS) - 1)]
    n, chars, counts = len(words), len(text), Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    symbols, upper = len(SYMBOLS.findall(text)), len(CAPITALS.findall(text))
    return [math.log1p(chars), math.log1p(n), sum(map(len, words)) / n, upper / chars, len(DIGITS.findall(text)) / chars,
            symbols / chars, len(ODD.findall(text)) / chars, sum(not w.isalnum() for w in words) / n,
            len(counts) / n ** 0.8, max(counts.values()) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
            1 - len(set(lines)) / len(lines), math.log1p(n / len(lines)), sum(w[-1] in ".!?" for w in words) / n,
            sum(w[0].isupper() for w in words) / n]


@dataclass
class QualityModel:
    """Everything that turns statistics into a calibrated score."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray
    fitted: bool = False

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos((np.clip((x - self.centre) / self.spread, -8, 8)) @ self.directions + self.shifts)
        return np.column_stack([waves * np.sqrt(2 / len(self.shifts)), np.ones(len(x))])

    def output(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1; a small share of the raw output keeps the order inside level steps."""
        if not self.fitted:
            return np.full(len(x), 0.5)
        raw = self.output(x)
        return np.clip(0.999 * np.interp(raw, self.raw, self.calibrated) + 0.001 * np.clip(raw, 0, 1), 0, 1)


def isotonic(x: np.ndarray, ones: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Non-decreasing shares fitted to ``ones`` of ``n`` in order of ``x``, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for o, c in zip(ones, n):
        pools.append([o, c, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.zeros(0), *(np.full(k, o / c) for o, c, k in pools)])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, stats array<double>) of every whole text."""
    def measure(batches):
        for b in slices(batches):
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([statistics(t) for t in b.column(1).to_pylist()], pa.list_(pa.float64()))],
                                             names=[id_col, "stats"])

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias(text_col))
    return rows.mapInArrow(measure, f"`{id_col}` long, stats array<double>")


def fit_quality(labelled: DataFrame, waves: int = 256, width: float = 3.0, ridge: float = 1e-3, seed: int = 11) -> QualityModel:
    """Fit on rows (stats, label 0/1); one row in five calibrates, the others fit.

    Without labelled rows every score is 0.5.
    """
    d, rng = len(STATISTICS), np.random.default_rng(seed)
    moments = labelled.agg(*[f(F.col("stats")[i]) for i in range(d) for f in (F.avg, F.stddev_pop)]).first()
    centre, spread = np.array([m or 0.0 for m in moments], float).reshape(d, 2).T
    model = QualityModel(centre, np.maximum(spread, 1e-6), rng.normal(0, 1 / width, (d, waves)), rng.uniform(0, 2 * np.pi, waves),
                         np.zeros(waves + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    size = waves + 1
    part = F.pmod(F.xxhash64("stats"), F.lit(5))

    def equations(frames):
        total = np.zeros((size, size + 1))
        for f in frames:
            if len(f):
                z = model.features(np.stack(f["stats"]))
                total += z.T @ np.column_stack([z, f["label"]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    def added(frame):
        return pd.DataFrame({"sums": [sum(np.frombuffer(s) for s in frame["sums"]).tobytes()]})

    sums = (labelled.filter(part != 0).select("stats", "label").mapInPandas(equations, "sums binary")
            .withColumn("lot", F.pmod(F.spark_partition_id(), F.lit(32)))
            .groupBy("lot").applyInPandas(added, "sums binary").collect())
    total = sum((np.frombuffer(r.sums).reshape(size, size + 1) for r in sums), np.zeros((size, size + 1)))
    rows = total[-1, -2]
    if not rows:
        return model
    model.fitted = True
    model.weights = np.linalg.solve(total[:, :-1] + ridge * rows * np.eye(size) / size, total[:, -1])

    @F.pandas_udf("double")
    def output(stats: pd.Series) -> pd.Series:
        return pd.Series(model.output(np.stack(stats)) if len(stats) else [], dtype=float)

    steps = (labelled.filter(part == 0).select(F.round(F.greatest(F.lit(-1), F.least(F.lit(2), output("stats"))) * 200).alias("step"), "label")
             .groupBy("step").agg(F.sum("label").alias("ones"), F.count("*").alias("n")).orderBy("step").toPandas())
    if len(steps):
        model.raw = steps["step"].to_numpy(float) / 200
        model.calibrated = isotonic(model.raw, steps["ones"].to_numpy(float), steps["n"].to_numpy(float))
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` rows with ``score`` (probability of label 1) in place of the statistics."""
    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(stats)) if len(stats) else [], dtype=float)

    return stats.withColumn("score", score("stats")).drop("stats")


def passing(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, scored in place."""
    at = docs.columns.index(text_col)

    def passes(batches):
        for b in slices(batches):
            keep = model.score(np.array([statistics(t) for t in b.column(at).to_pylist()])) >= least
            yield b.filter(pa.array(keep))

    return docs.mapInArrow(passes, docs.schema)
