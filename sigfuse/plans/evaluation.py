"""Evaluation of the correlation: similarity structure, NMI, quality gate, isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse import schemas
from sigfuse.operators.fusion import report_core
from sigfuse.operators.metrics import cross_label_mean, nmi, within_group_mean
from sigfuse.plans._sql import CLUSTERS_CTE, SIGNALS_CTE, UNITS_CTE, units_cte
from sigfuse.plans.correlation import THREE_SOURCE_CHECK_SQL
from sigfuse.plans.correlation import members, run_clustering
from sigfuse.sources import signals as S
from sigfuse.sources import vectors as V


def _units(spark, base_dir, variant):
    sig = S.distinct_signals(S.read_signals(spark, base_dir)).select("id", "incident_group_id", "label")
    vec = V.unit_vectors(V.read_vectors(spark, base_dir), variant).select("id", "unit")
    return sig.join(vec, "id")


def within_group_similarity(spark: SparkSession, base_dir: str, variant: str = "base") -> DataFrame:
    """Mean cosine within true incidents, each incident weighted equally (incidents of one signal skipped)."""
    u = _units(spark, base_dir, variant).filter(F.col("incident_group_id") != -1)
    return within_group_mean(u, "incident_group_id", schemas.VECTOR_DIM).select(
        F.lit(variant).alias("variant"), "within", "groups")


def cross_label_similarity(spark: SparkSession, base_dir: str, variant: str = "base") -> DataFrame:
    """Expected cosine between signals of two different incident types."""
    u = _units(spark, base_dir, variant).filter(F.col("label") != "none")
    return cross_label_mean(u, schemas.VECTOR_DIM).select(F.lit(variant).alias("variant"), "cross")


def variant_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-incident and cross-type similarity per encoder variant, their gap and the gap ratio."""
    rows = None
    for v in ("base", "finetuned"):
        w = within_group_similarity(spark, base_dir, v)
        c = cross_label_similarity(spark, base_dir, v)
        r = w.join(c, "variant").select("variant", "within", "cross")
        rows = r if rows is None else rows.unionByName(r)
    rows = rows.withColumn("gap", F.col("within") - F.col("cross"))
    from pyspark.sql import Window
    whole = Window.partitionBy()
    ratio = (F.max(F.when(F.col("variant") == "finetuned", F.col("gap"))).over(whole)
             / F.greatest(F.max(F.when(F.col("variant") == "base", F.col("gap"))).over(whole), F.lit(1e-6)))
    return rows.select("variant", "within", "cross", "gap", ratio.alias("gap_ratio"))


def _found_truth(spark, base_dir):
    c = run_clustering(spark, base_dir)
    lab = (c.points.select("id", "incident_group_id").join(c.membership, "id", "left")
           .select(F.coalesce("cluster_key", F.lit(-1)).alias("found"), F.col("incident_group_id").alias("truth")))
    return c, lab


def cluster_nmi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised mutual information between found clusters (noise as one label) and true incidents."""
    _, lab = _found_truth(spark, base_dir)
    return nmi(lab)


def incident_recall_by_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a true incident comes out as one cluster, by type and by how many of its signals are correlatable.

    Incidents with at least two correlatable signals count (the "no incident"
    key is left out); an incident is recovered when all of them share one
    cluster (which may hold other signals too).  coverage is the number of
    its correlatable signals, clipped at three.
    """
    c = run_clustering(spark, base_dir)
    pts = c.points.filter(F.col("incident_group_id") != -1).select("id", "incident_group_id", "label")
    per = (pts.join(c.membership, "id", "left").groupBy("incident_group_id")
           .agg(F.count("*").alias("n"), F.min_by("label", "id").alias("label"),
                F.count("cluster_key").alias("clustered"), F.countDistinct("cluster_key").alias("keys"))
           .filter(F.col("n") >= 2))
    recovered = ((F.col("clustered") == F.col("n")) & (F.col("keys") == 1)).cast("long")
    return (per.groupBy("label", F.least("n", F.lit(3)).cast("int").alias("coverage"))
            .agg(F.count("*").cast("long").alias("incidents"), F.sum(recovered).alias("recovered"))
            .withColumn("recall", F.col("recovered") / F.col("incidents")))


def singleton_isolation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of true lone signals that the clustering leaves as noise."""
    c = run_clustering(spark, base_dir)
    lone = c.points.filter((F.col("incident_group_id") == -1) & (F.col("label") == "none")).select("id")
    flagged = lone.join(c.membership, "id", "left")
    return flagged.agg(F.count("*").cast("long").alias("singletons"),
                       F.sum(F.col("cluster_key").isNull().cast("long")).alias("iso")).select(
        "singletons", F.coalesce("iso", F.lit(0)).cast("long").alias("isolated"),
        F.when(F.col("singletons") > 0, F.col("iso") / F.col("singletons")).alias("rate"))


def similarity_quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four checks: within >= 0.85, cross < within, NMI >= 0.80, three-source clusters all high."""
    w = within_group_similarity(spark, base_dir).first()["within"]
    x = cross_label_similarity(spark, base_dir).first()["cross"]
    c, lab = _found_truth(spark, base_dir)
    q = nmi(lab).first()["nmi"]
    m = members(c)
    has3 = m.groupBy("cluster_key").agg(
        (F.max((F.col("source_type") == "ticket").cast("int")) * F.max((F.col("source_type") == "log").cast("int"))
         * F.max((F.col("source_type") == "alert").cast("int"))).alias("all3"))
    rep = report_core(m).join(has3, "cluster_key").filter(F.col("all3") == 1)
    g = rep.agg(F.coalesce(F.avg((F.col("priority") == "high").cast("double")), F.lit(1.0)).alias("e")) \
        .withColumn("w", F.lit(w).cast("double")).withColumn("x", F.lit(x).cast("double")) \
        .withColumn("q", F.lit(q).cast("double"))
    rows = F.explode(F.array(
        F.struct(F.lit("within").alias("name"), F.col("w").alias("value"), F.lit(0.85).alias("target"),
                 (F.col("w") >= 0.85).alias("passed")),
        F.struct(F.lit("cross_below_within").alias("name"), F.col("x").alias("value"), F.col("w").alias("target"),
                 (F.col("x") < F.col("w")).alias("passed")),
        F.struct(F.lit("nmi").alias("name"), F.col("q").alias("value"), F.lit(0.80).alias("target"),
                 (F.col("q") >= 0.80).alias("passed")),
        F.struct(F.lit("escalation").alias("name"), F.col("e").alias("value"), F.lit(1.0).alias("target"),
                 (F.col("e") >= 1.0).alias("passed"))))
    return g.select(rows.alias("r")).select("r.name", F.col("r.value").cast("double").alias("value"),
                                            F.col("r.target").cast("double").alias("target"), "r.passed")


# ---------------------------------------------------------------- reference SQL

# Distinct signals with their unit base vector.
_UNIT_SIGNALS_CTE = SIGNALS_CTE + "," + UNITS_CTE + r""",
us AS (SELECT s.id, s.incident_group_id, s.label, unit.u FROM sig s JOIN unit USING (id))"""

WITHIN_GROUP_SIMILARITY_SQL = "WITH " + _UNIT_SIGNALS_CTE + r"""
, per_group AS (
  SELECT a.incident_group_id, avg(list_dot_product(a.u, b.u)) AS m
  FROM us a JOIN us b ON a.incident_group_id = b.incident_group_id AND a.id < b.id
  WHERE a.incident_group_id <> -1 GROUP BY a.incident_group_id
)
SELECT 'base' AS variant, avg(m) AS within, count(*) AS groups FROM per_group"""

CROSS_LABEL_SIMILARITY_SQL = "WITH " + _UNIT_SIGNALS_CTE + r"""
, comps AS (
  SELECT label, unnest(u) AS x, unnest(range(1, 33)) AS i FROM us WHERE label <> 'none'
),
label_mean AS (SELECT label, i, avg(x) AS x FROM comps GROUP BY label, i),
pair_dots AS (
  SELECT a.label AS la, b.label AS lb, sum(a.x * b.x) AS d
  FROM label_mean a JOIN label_mean b ON a.i = b.i AND a.label < b.label GROUP BY a.label, b.label
)
SELECT 'base' AS variant, (SELECT avg(d) FROM pair_dots) AS "cross"
"""

CLUSTER_NMI_SQL = "WITH " + CLUSTERS_CTE + r"""
, lab AS (
  SELECT coalesce(r.cluster_key, -1) AS found, p.incident_group_id AS truth FROM pts p LEFT JOIN reach r USING (id)
),
n AS (SELECT count(*)::DOUBLE AS n FROM lab),
joint AS (SELECT found, truth, count(*) AS c FROM lab GROUP BY ALL),
fa AS (SELECT found, count(*) AS c FROM lab GROUP BY found),
ta AS (SELECT truth, count(*) AS c FROM lab GROUP BY truth),
mi AS (
  SELECT coalesce(sum(j.c / n.n * ln(n.n * j.c / (fa.c * ta.c))), 0) AS mi
  FROM joint j JOIN fa USING (found) JOIN ta USING (truth), n
),
h AS (
  SELECT (SELECT coalesce(-sum(c / n.n * ln(c / n.n)), 0) FROM fa, n) AS hf,
         (SELECT coalesce(-sum(c / n.n * ln(c / n.n)), 0) FROM ta, n) AS ht,
         (SELECT count(*) FROM fa) AS kf, (SELECT count(*) FROM ta) AS kt
)
SELECT CASE WHEN (kf = 1 AND kt = 1) OR (kf = 0 AND kt = 0) THEN 1.0
            ELSE mi / greatest((hf + ht) / 2, 2.220446049250313e-16) END AS nmi,
       (SELECT count(*) FROM lab) AS signals
FROM mi, h"""

SINGLETON_ISOLATION_SQL = "WITH " + CLUSTERS_CTE + r"""
, lone AS (
  SELECT p.id, r.cluster_key FROM pts p LEFT JOIN reach r USING (id)
  WHERE p.incident_group_id = -1 AND p.label = 'none'
)
SELECT count(*) AS singletons, count(*) FILTER (WHERE cluster_key IS NULL) AS isolated,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE cluster_key IS NULL) / count(*) END AS rate
FROM lone"""


def _variant_units_cte(variant: str) -> str:
    """Distinct signals with the unit vectors of ``variant``, as CTEs suffixed with the variant."""
    return units_cte(variant, f"_{variant}") + f""",
us_{variant} AS (SELECT s.id, s.incident_group_id, s.label, u.u FROM sig s JOIN unit_{variant} u USING (id)),
within_{variant} AS (
  SELECT avg(m) AS within FROM (
    SELECT a.incident_group_id, avg(list_dot_product(a.u, b.u)) AS m
    FROM us_{variant} a JOIN us_{variant} b ON a.incident_group_id = b.incident_group_id AND a.id < b.id
    WHERE a.incident_group_id <> -1 GROUP BY a.incident_group_id)
),
label_mean_{variant} AS (
  SELECT label, i, avg(x) AS x FROM (
    SELECT label, unnest(u) AS x, unnest(range(1, 33)) AS i FROM us_{variant} WHERE label <> 'none')
  GROUP BY label, i
),
cross_{variant} AS (
  SELECT avg(d) AS c FROM (
    SELECT sum(a.x * b.x) AS d FROM label_mean_{variant} a JOIN label_mean_{variant} b ON a.i = b.i AND a.label < b.label
    GROUP BY a.label, b.label)
)"""


VARIANT_COMPARISON_SQL = ("WITH " + SIGNALS_CTE + "," + _variant_units_cte("base") + ","
                          + _variant_units_cte("finetuned") + r""",
rows AS (
  SELECT 'base' AS variant, (SELECT within FROM within_base) AS within, (SELECT c FROM cross_base) AS "cross"
  UNION ALL
  SELECT 'finetuned', (SELECT within FROM within_finetuned), (SELECT c FROM cross_finetuned)
),
gaps AS (SELECT *, within - "cross" AS gap FROM rows)
SELECT variant, within, "cross", gap,
       (SELECT gap FROM gaps WHERE variant = 'finetuned') / greatest((SELECT gap FROM gaps WHERE variant = 'base'), 1e-6)
         AS gap_ratio
FROM gaps""")

SIMILARITY_QUALITY_GATE_SQL = ("WITH w AS (" + WITHIN_GROUP_SIMILARITY_SQL + "),\nx AS (" + CROSS_LABEL_SIMILARITY_SQL
                               + "),\nq AS (" + CLUSTER_NMI_SQL + "),\ne AS (" + THREE_SOURCE_CHECK_SQL + r"""),
v AS (
  SELECT (SELECT within FROM w) AS w, (SELECT "cross" FROM x) AS x, (SELECT nmi FROM q) AS q,
         (SELECT CASE WHEN three_source = 0 THEN 1.0 ELSE three_source_high / three_source END FROM e) AS e
)
SELECT 'within' AS name, w AS value, 0.85 AS target, w >= 0.85 AS passed FROM v
UNION ALL SELECT 'cross_below_within', x, w, x < w FROM v
UNION ALL SELECT 'nmi', q, 0.80, q >= 0.80 FROM v
UNION ALL SELECT 'escalation', e, 1.0, e >= 1.0 FROM v""")

INCIDENT_RECALL_BY_COVERAGE_SQL = "WITH " + CLUSTERS_CTE + r"""
, per AS (
  SELECT p.incident_group_id, count(*) AS n, arg_min_null(p.label, p.id) AS label,
         count(r.cluster_key) AS clustered, count(DISTINCT r.cluster_key) AS keys
  FROM pts p LEFT JOIN reach r USING (id) WHERE p.incident_group_id <> -1
  GROUP BY p.incident_group_id HAVING count(*) >= 2
)
SELECT label, least(n, 3)::INTEGER AS coverage, count(*) AS incidents,
       count(*) FILTER (WHERE clustered = n AND keys = 1) AS recovered,
       count(*) FILTER (WHERE clustered = n AND keys = 1) / count(*) AS recall
FROM per GROUP BY label, least(n, 3)"""
