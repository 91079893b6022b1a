"""Map view of the signal vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.operators.projection import project_2d
from sigfuse.plans.correlation import run_clustering
from sigfuse.sources import signals as S
from sigfuse.sources import vectors as V


def embedding_projection_2d(spark: SparkSession, base_dir: str, focus_key: int | None = None) -> DataFrame:
    """pc1, pc2 of every signal's base vector; in_focus marks members of cluster ``focus_key``."""
    ids = S.distinct_signals(S.read_signals(spark, base_dir)).select("id")
    vec = V.usable_vectors(V.read_vectors(spark, base_dir), "base").select("id", "embedding").join(ids, "id", "left_semi")
    proj = project_2d(vec).select("id", "pc1", "pc2")
    if focus_key is None:
        return proj.withColumn("in_focus", F.lit(False))
    c = run_clustering(spark, base_dir)
    focus = c.membership.filter(F.col("cluster_key") == focus_key).select("id", F.lit(True).alias("f"))
    return proj.join(focus, "id", "left").select("id", "pc1", "pc2", F.coalesce("f", F.lit(False)).alias("in_focus"))
