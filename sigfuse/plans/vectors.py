"""Vector table jobs: load, coverage, duplicates, variant choice, training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.session import new_work_dir
from sigfuse.sources import signals as S
from sigfuse.sources import vectors as V


def load_signal_vectors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Usable vectors of known signals normalised to unit length, written partitioned by variant."""
    sig = S.read_signals(spark, base_dir)
    return V.load_signal_vectors(sig, V.read_vectors(spark, base_dir),
                                 out_dir or new_work_dir(spark, "vectors"))


def vector_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per encoder variant: signals with and without a usable vector, orphan, malformed and all-zero vectors."""
    return V.vector_coverage(S.read_signals(spark, base_dir), V.read_vectors(spark, base_dir))


def duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings shared by two or more distinct signals within one variant."""
    return V.duplicate_embeddings(V.read_vectors(spark, base_dir))


def select_variant(spark: SparkSession, base_dir: str, requested: str = "finetuned") -> DataFrame:
    """Vectors of the requested variant, or of base when that variant has no usable rows."""
    return V.select_variant(V.read_vectors(spark, base_dir), requested)


def training_signals(spark: SparkSession, base_dir: str, variant: str = "base") -> DataFrame:
    """Labelled signals (label not none) with a usable vector of ``variant``."""
    sig = S.distinct_signals(S.read_signals(spark, base_dir)).filter(F.col("label") != "none")
    vec = V.usable_vectors(V.read_vectors(spark, base_dir), variant).select("id", "embedding")
    return sig.join(vec, "id").select("id", "label", "embedding")


# ---------------------------------------------------------------- reference SQL

# Whether a stored embedding is usable: exactly 32 values, none null.
_USABLE = "(embedding IS NOT NULL AND len(embedding) = 32 AND list_count(embedding) = 32)"

LOAD_SIGNAL_VECTORS_SQL = f"""
WITH v AS (
  SELECT DISTINCT ON (id, variant) id, variant, embedding FROM signal_vectors
  WHERE {_USABLE} AND id IN (SELECT id FROM signals) ORDER BY id, variant
), n AS (
  SELECT *, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS nrm FROM v
)
SELECT id, variant, list_transform(embedding, lambda x: CASE WHEN nrm > 0 THEN x::DOUBLE / nrm ELSE 0::DOUBLE END) AS unit
FROM n"""

VECTOR_COVERAGE_SQL = f"""
WITH sids AS (SELECT DISTINCT id FROM signals),
per_id AS (
  SELECT variant, id,
         bool_or({_USABLE}) AS usable,
         bool_or(embedding IS NULL OR len(embedding) <> 32) AS malformed,
         bool_or({_USABLE} AND list_max(list_transform(embedding, lambda x: abs(x))) = 0) AS zero,
         id IN (SELECT id FROM sids) AS known
  FROM (SELECT DISTINCT id, variant, embedding FROM signal_vectors) GROUP BY variant, id
)
SELECT variant, (SELECT count(*) FROM sids) AS signals,
       count(*) FILTER (WHERE usable AND known) AS with_vector,
       (SELECT count(*) FROM sids) - count(*) FILTER (WHERE usable AND known) AS missing,
       count(*) FILTER (WHERE NOT known) AS orphans,
       count(*) FILTER (WHERE malformed) AS malformed,
       count(*) FILTER (WHERE zero) AS zero
FROM per_id GROUP BY variant"""

DUPLICATE_EMBEDDINGS_SQL = r"""
SELECT variant, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id) AS n
FROM signal_vectors WHERE embedding IS NOT NULL
GROUP BY variant, embedding HAVING count(DISTINCT id) >= 2"""

SELECT_VARIANT_SQL = f"""
WITH u AS (SELECT id, variant, embedding FROM signal_vectors WHERE {_USABLE}),
chosen AS (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM u WHERE variant = 'finetuned') THEN 'finetuned' ELSE 'base' END AS v
)
SELECT DISTINCT ON (u.id) u.id, chosen.v AS variant_used, u.embedding
FROM u JOIN chosen ON u.variant = chosen.v ORDER BY u.id"""

TRAINING_SIGNALS_SQL = f"""
WITH v AS (SELECT DISTINCT ON (id) id, embedding FROM signal_vectors WHERE variant = 'base' AND {_USABLE} ORDER BY id)
SELECT DISTINCT ON (s.id) s.id, s.label, v.embedding
FROM signals s JOIN v ON s.id = v.id WHERE s.label <> 'none' ORDER BY s.id"""
