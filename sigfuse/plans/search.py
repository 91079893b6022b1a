"""Analyst query jobs: threshold matches, top-8 similar signals, best match, live analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse import schemas
from sigfuse.functions.text import has_text
from sigfuse.functions.vectors import is_usable, unit
from sigfuse.operators.classify import predict
from sigfuse.operators.numbering import dense_index
from sigfuse.operators.vector_index import build_index, search_index
from sigfuse.plans._sql import CLUSTERS_CTE, NON_BLANK, SIGNALS_CTE, UNITS_CTE
from sigfuse.plans.classifier import read_weights
from sigfuse.plans.correlation import run_clustering
from sigfuse.functions import priority as P
from sigfuse.plans.priority import keyword_hits_sql, scored
from sigfuse.published import published
from sigfuse.session import read_table, table_path
from sigfuse.sources import signals as S
from sigfuse.sources import vectors as V

DEFAULT_THRESHOLD = 0.8
TOP_K = 8


def read_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analyst query texts, exact repeats once."""
    return read_table(spark, base_dir, "query_texts", schemas.QUERY_TEXTS).dropDuplicates(["query_id"])


def valid_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queries with text and a usable embedding; out-of-range thresholds take the default."""
    q = read_queries(spark, base_dir).filter(has_text("text") & is_usable("embedding", schemas.VECTOR_DIM))
    thr = F.when(F.col("threshold").between(0.0, 1.0), F.col("threshold")).otherwise(F.lit(DEFAULT_THRESHOLD))
    return q.withColumn("threshold", thr).withColumn("unit", unit("embedding"))


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit base vectors of the known signals, the corpus analyst queries are matched against."""
    ids = S.distinct_signals(S.read_signals(spark, base_dir)).select("id")
    vec = V.unit_vectors(V.read_vectors(spark, base_dir), "base").select("id", "unit")
    return vec.join(ids, "id", "left_semi")


def signal_index(spark: SparkSession, base_dir: str) -> str:
    """Folder of the stored search index of ``corpus``, made now if there is none for the present tables."""
    def build(folder: str) -> None:
        build_index(corpus(spark, base_dir), schemas.VECTOR_DIM, folder)

    return published(spark, "signal-index", [table_path(base_dir, "signals"), table_path(base_dir, "signal_vectors")],
                     {"variant": "base"}, build)


def search_signals(spark: SparkSession, base_dir: str, queries: DataFrame, top_k: int | None = None) -> DataFrame:
    """Matches of ``queries`` (query_id, unit, threshold) among the known signals."""
    return search_index(queries, signal_index(spark, base_dir), schemas.VECTOR_DIM, top_k)


def threshold_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every signal at or above each query's similarity threshold, with the similarity."""
    return search_signals(spark, base_dir, valid_queries(spark, base_dir))


def similar_to_queries(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """The eight most similar signals per analyst query at or above its threshold, best first."""
    m = search_signals(spark, base_dir, valid_queries(spark, base_dir), top_k=k)
    return m.select("query_id", F.col("rank").cast("int"), "id", "similarity")


def best_match_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per analyst query its single best-matching signal (no time gate) and that signal's cluster."""
    best = search_signals(spark, base_dir, valid_queries(spark, base_dir), top_k=1)
    c = run_clustering(spark, base_dir)
    return (best.join(c.membership, "id", "left")
            .select("query_id", F.col("id").alias("best_id"), "similarity", "cluster_key"))


def analyze_query_texts(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """Per query: predicted type and confidence, priority (as a ticket), top matches with details."""
    q = valid_queries(spark, base_dir)
    pred = predict(q.select("query_id", "text", "embedding"), read_weights(spark, base_dir), "base")
    pri = scored(pred.withColumn("_src", F.lit("ticket")), "text", "_src")
    top = search_signals(spark, base_dir, q, top_k=k)
    sig = S.distinct_signals(S.read_signals(spark, base_dir)).select("id", "label", "source_type", "text")
    detail = top.join(sig, "id")
    lists = detail.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "id", "similarity", "label", "source_type", "text"))).alias("ms"))
    lists = lists.select("query_id", F.transform("ms", lambda s: F.struct(
        s["id"].alias("id"), s["similarity"].alias("similarity"), s["label"].alias("label"),
        s["source_type"].alias("source_type"), s["text"].alias("text"))).alias("matches"))
    empty = F.array().cast("array<struct<id:bigint,similarity:double,label:string,source_type:string,text:string>>")
    return (pri.join(lists, "query_id", "left")
            .select("query_id", F.col("pred_label").alias("label"), "confidence", "priority", "score",
                    F.coalesce("matches", empty).alias("matches")))


def assign_new_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """New signal ids for incoming texts: max existing id + rank by (asked_at, query_id)."""
    top = S.read_signals(spark, base_dir).agg(F.max("id")).first()[0] or 0
    q = read_queries(spark, base_dir).select("query_id", "asked_at")
    ranked = dense_index(q, ["asked_at", "query_id"], out_col="_r")
    return ranked.select("query_id", (F.lit(top) + F.col("_r") + 1).cast("long").alias("new_id"))


# ---------------------------------------------------------------- reference SQL

# Valid analyst queries as unit vectors with their effective threshold, and
# every corpus signal at or above it (brute force over all pairs).
_MATCHES_CTE = r"""
qs AS (SELECT DISTINCT ON (query_id) * FROM query_texts ORDER BY query_id),
qv AS (
  SELECT query_id, CASE WHEN threshold BETWEEN 0 AND 1 THEN threshold ELSE 0.8 END AS thr, embedding,
         sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS nrm
  FROM qs WHERE regexp_matches(text, '""" + NON_BLANK + r"""') AND len(embedding) = 32 AND list_count(embedding) = 32
),
qu AS (
  SELECT query_id, thr, list_transform(embedding, lambda x: CASE WHEN nrm > 0 THEN x::DOUBLE / nrm ELSE 0::DOUBLE END) AS u
  FROM qv
),
corpus AS (SELECT id, u FROM unit WHERE id IN (SELECT id FROM signals)),
matches AS (
  SELECT q.query_id, c.id, list_dot_product(q.u, c.u) AS similarity
  FROM qu q JOIN corpus c ON list_dot_product(q.u, c.u) >= q.thr
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 12) DESC, id) AS rank FROM matches
)"""

THRESHOLD_MATCHES_SQL = "WITH " + UNITS_CTE + "," + _MATCHES_CTE + r"""
SELECT query_id, id, similarity FROM matches"""

SIMILAR_TO_QUERIES_SQL = "WITH " + UNITS_CTE + "," + _MATCHES_CTE + r"""
SELECT query_id, rank::INTEGER AS rank, id, similarity FROM ranked WHERE rank <= 8"""

BEST_MATCH_CLUSTER_SQL = "WITH " + CLUSTERS_CTE + "," + _MATCHES_CTE + r"""
SELECT r.query_id, r.id AS best_id, r.similarity, reach.cluster_key
FROM ranked r LEFT JOIN reach ON reach.id = r.id WHERE r.rank = 1"""

ASSIGN_NEW_IDS_SQL = r"""
WITH q AS (SELECT DISTINCT ON (query_id) query_id, asked_at FROM query_texts ORDER BY query_id)
SELECT query_id, (SELECT max(id) FROM signals) + row_number() OVER (ORDER BY asked_at, query_id) AS new_id FROM q"""

ANALYZE_QUERY_TEXTS_SQL = "WITH " + SIGNALS_CTE + "," + UNITS_CTE + "," + _MATCHES_CTE + f""",
w AS (SELECT DISTINCT ON (label) label, coef, intercept FROM label_weights WHERE variant = 'base' ORDER BY label),
qs_valid AS (SELECT qs.* FROM qs WHERE query_id IN (SELECT query_id FROM qu)),
sc AS (
  SELECT q.query_id, w.label, list_dot_product(w.coef::DOUBLE[], q.embedding::DOUBLE[]) + w.intercept AS s
  FROM qs_valid q JOIN w ON true
),
pr AS (
  SELECT query_id, label, exp(s - mx) / sum(exp(s - mx)) OVER (PARTITION BY query_id) AS prob
  FROM (SELECT *, max(s) OVER (PARTITION BY query_id) AS mx FROM sc)
),
cls AS (SELECT query_id, (list(label ORDER BY prob DESC, label))[1] AS label, max(prob) AS confidence
        FROM pr GROUP BY query_id),
kw AS (
  SELECT query_id, ({keyword_hits_sql(P.HIGH_TERMS)}) AS hi, ({keyword_hits_sql(P.MEDIUM_TERMS)}) AS med FROM qs_valid
),
top AS (
  SELECT r.query_id, list({{'id': r.id, 'similarity': r.similarity, 'label': s.label,
                            'source_type': s.source_type, 'text': s.text}} ORDER BY r.rank) AS matches
  FROM ranked r JOIN sig s ON s.id = r.id WHERE r.rank <= 8 GROUP BY r.query_id
)
SELECT kw.query_id, cls.label, cls.confidence,
       CASE WHEN hi > 0 THEN 'high' WHEN med > 0 THEN 'medium' ELSE 'low' END AS priority,
       round(least((hi + 0.5 * med) / 13.0, 1.0), 4) AS score, coalesce(top.matches, []) AS matches
FROM kw JOIN cls USING (query_id) LEFT JOIN top USING (query_id)"""
