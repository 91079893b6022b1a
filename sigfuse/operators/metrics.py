"""Evaluation metrics as aggregates: confusion counts, per-class scores, NMI, cosine summaries.

Per-class tables have one row per class and are small by nature; the heavy
work (counting pairs, summing vectors) is partial-aggregated map-side.
Mean cosines use closed forms over per-group vector sums, so no pairs are
materialised: for unit vectors u_i of a group, the mean pairwise cosine is
(‖Σu‖² − Σ‖u‖²) / (n(n−1)).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.functions.vectors import flat_columns


def _safe_div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def confusion(counts: DataFrame, extra_labels: DataFrame | None = None) -> DataFrame:
    """(actual, predicted, n) for every class pair of ``counts``, which has the same columns, zeros included.

    Classes: the actual labels plus ``extra_labels``.  The class grid is built
    by exploding the (small) class list twice, not by joining tables.
    """
    classes = counts.select(F.col("actual").alias("c"))
    if extra_labels is not None:
        classes = classes.unionByName(extra_labels.select(F.col("label").alias("c")))
    grid = (classes.distinct().agg(F.collect_list("c").alias("cs"))
            .select(F.explode("cs").alias("actual"), "cs")
            .select("actual", F.explode("cs").alias("predicted")))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def class_metrics_table(counts: DataFrame) -> DataFrame:
    """Per class (actual ∪ predicted) of (actual, predicted, n): precision, recall, f1, support; 0/0 gives 0."""
    a = counts.groupBy(F.col("actual").alias("label")).agg(F.sum("n").alias("support"))
    p = counts.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("pred"))
    c = counts.filter(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("label"), F.col("n").alias("correct"))
    t = a.join(p, "label", "full").join(c, "label", "left").fillna(0, ["support", "pred", "correct"])
    prec = _safe_div(F.col("correct"), F.col("pred"))
    rec = _safe_div(F.col("correct"), F.col("support"))
    return (t.withColumn("precision", prec.cast("double")).withColumn("recall", rec.cast("double"))
            .withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                        F.col("precision") + F.col("recall")).cast("double"))
            .select("label", "precision", "recall", "f1", F.col("support").cast("long")))


def averaged(per_class: DataFrame) -> DataFrame:
    """Macro and support-weighted averages of a per-class table."""
    tot = F.sum("support")
    macro = per_class.agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                          F.avg("f1").alias("f1"), tot.cast("long").alias("support")) \
        .select(F.lit("macro").alias("average"), "*")
    weighted = per_class.agg(
        _safe_div(F.sum(F.col("precision") * F.col("support")), tot).alias("precision"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), tot).alias("recall"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), tot).alias("f1"),
        tot.cast("long").alias("support")).select(F.lit("weighted").alias("average"), "*")
    return macro.unionByName(weighted)


def nmi(labels: DataFrame, u: str = "found", v: str = "truth") -> DataFrame:
    """Normalised mutual information (arithmetic mean of entropies, natural log).

    1.0 when both labelings are constant.  Returns one row: nmi, signals.
    The contingency table and marginals are aggregates; only their global
    sums (bounded scalars) reach the driver.
    """
    spark = labels.sparkSession
    n = labels.count()
    if n == 0:
        return spark.createDataFrame([(1.0, 0)], "nmi double, signals long")
    joint = labels.groupBy(u, v).agg(F.count("*").alias("nuv"))
    pu = labels.groupBy(u).agg(F.count("*").alias("nu"))
    pv = labels.groupBy(v).agg(F.count("*").alias("nv"))
    nn = F.lit(float(n))
    mi = (joint.join(pu, u).join(pv, v)
          .agg(F.sum(F.col("nuv") / nn * F.log(F.col("nuv") * nn / (F.col("nu") * F.col("nv"))))).first()[0] or 0.0)
    hu = pu.agg(F.count("*"), -F.sum(F.col("nu") / nn * F.log(F.col("nu") / nn))).first()
    hv = pv.agg(F.count("*"), -F.sum(F.col("nv") / nn * F.log(F.col("nv") / nn))).first()
    if hu[0] == hv[0] and hu[0] <= 1:
        value = 1.0
    else:
        denom = max((hu[1] + hv[1]) / 2.0, 1e-300)
        value = min(max(mi / denom, 0.0), 1.0)
    return spark.createDataFrame([(float(value), int(n))], "nmi double, signals long")


def group_vector_sums(units: DataFrame, key: str, dim: int) -> DataFrame:
    """Per ``key``: count, Σ‖u‖² and the element-wise sum of unit vectors (as columns s0..)."""
    flat = units.select(key, *flat_columns("unit", dim, "u"))
    sq = sum((F.col(f"u{i}") * F.col(f"u{i}") for i in range(1, dim)), F.col("u0") * F.col("u0"))
    return flat.groupBy(key).agg(F.count("*").alias("n"), F.sum(sq).alias("sq"),
                                 *[F.sum(f"u{i}").alias(f"s{i}") for i in range(dim)])


def within_group_mean(units: DataFrame, key: str, dim: int) -> DataFrame:
    """One row: mean over groups (size >= 2) of the group's mean pairwise cosine; groups."""
    g = group_vector_sums(units, key, dim).filter(F.col("n") >= 2)
    ss = sum((F.col(f"s{i}") * F.col(f"s{i}") for i in range(1, dim)), F.col("s0") * F.col("s0"))
    per = g.select(((ss - F.col("sq")) / (F.col("n") * (F.col("n") - 1))).alias("m"))
    return per.agg(F.avg("m").alias("within"), F.count("*").cast("long").alias("groups"))


def cross_label_mean(units: DataFrame, dim: int, key: str = "label") -> DataFrame:
    """One row: mean over unordered pairs of distinct labels of dot(mean_a, mean_b)."""
    g = group_vector_sums(units, key, dim)
    means = g.select(F.col(key).alias("k"), F.array(*[(F.col(f"s{i}") / F.col("n")) for i in range(dim)]).alias("m"))
    allm = means.agg(F.sort_array(F.collect_list(F.struct("k", "m"))).alias("ms"))
    a = allm.select(F.posexplode("ms").alias("ia", "a"), "ms")
    pairs = a.select("ia", "a", F.posexplode("ms").alias("ib", "b")).filter(F.col("ia") < F.col("ib"))
    d = F.aggregate(F.zip_with("a.m", "b.m", lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)
    return pairs.agg(F.avg(d).alias("cross"))
