"""Fusing a cluster's member signals into one incident report.

All report fields are per-cluster aggregates: two-level aggregation for the
majority type (count and first id per label, then ``max_by``), ``min_by``
for the first member's priority, and min/max over a null-safe source value
for the ">= 2 distinct sources" escalation rule (exactly "two or more
distinct", and cheaper than a distinct count).  The confidence, the best
cosine over *all* member pairs, comes from a block kernel that emits one
maximum per block pair instead of the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.functions.vectors import flat_columns
from sigfuse.operators._shipping import ship_by_value

ship_by_value(__name__)

#: Members in a block of a large cluster, and rows in one product of matrices.
BLOCK_ROWS, SLICE_ROWS = 16_384, 256
# Stand-in for a null source so that null counts as a value of its own.
_NULL_SOURCE = "\u0000"


def _src_key(col="source_type"):
    return F.coalesce(F.col(col), F.lit(_NULL_SOURCE))


def majority_type(members: DataFrame, key: str = "cluster_key") -> DataFrame:
    """(key, type): most frequent label, ties to the label with the smallest member id."""
    per_label = members.groupBy(key, "label").agg(F.count("*").alias("n"), F.min("id").alias("first_id"))
    return per_label.groupBy(key).agg(
        F.max_by("label", F.struct(F.col("n"), -F.col("first_id"))).alias("type"))


def ordered_sources(members: DataFrame, key: str = "cluster_key") -> DataFrame:
    """(key, sources): distinct non-null raw sources ordered by their first member id."""
    per_src = (members.filter(F.col("source_type").isNotNull())
               .groupBy(key, "source_type").agg(F.min("id").alias("first_id")))
    return per_src.groupBy(key).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("first_id", "source_type"))),
                    lambda s: s["source_type"]).alias("sources"))


def report_core(members: DataFrame, key: str = "cluster_key") -> DataFrame:
    """Per cluster: escalated flag, priority, signal_count, incident_ids."""
    return members.groupBy(key).agg(
        (F.min(_src_key()) != F.max(_src_key())).alias("escalated"),
        F.min_by("priority", "id").alias("first_priority"),
        F.count("*").alias("signal_count"),
        F.sort_array(F.collect_list("id")).alias("incident_ids"),
    ).withColumn("priority", F.when(F.col("escalated"), F.lit("high")).otherwise(F.col("first_priority")))


def escalate_members(members: DataFrame, key: str = "cluster_key") -> DataFrame:
    """Every member with its cluster's escalation: high when >= 2 distinct sources."""
    esc = members.groupBy(key).agg((F.min(_src_key()) != F.max(_src_key())).alias("escalated"))
    return (members.join(esc, key)
            .withColumn("priority", F.when(F.col("escalated"), F.lit("high")).otherwise(F.col("priority"))))


def _best_cosine(one: np.ndarray, other: np.ndarray | None = None) -> float:
    """Best cosine between rows of ``one`` and of ``other``, or between two rows of ``one``; few products are held at once."""
    best = -np.inf
    for first in range(0, len(one), SLICE_ROWS):
        part = one[first:first + SLICE_ROWS]
        cosines = part @ (one[first:] if other is None else other).T
        if other is None:
            cosines[:, :len(part)][np.tri(len(part), dtype=bool)] = -np.inf
        best = max(best, cosines.max(initial=-np.inf))
    return best


def _max_kernel(dim: int):
    vcols = [f"u{i}" for i in range(dim)]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("cluster_key", kind="stable")
        keys = pdf["cluster_key"].to_numpy(np.int64)
        role = pdf["role"].to_numpy()
        mat = pdf[vcols].to_numpy(np.float64)
        diag = int(pdf["gx"].iat[0]) == int(pdf["gy"].iat[0])
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        out_k, out_v = [], []
        for s, e in zip(starts, ends):
            best = _best_cosine(mat[s:e]) if diag else _best_cosine(mat[s:e][role[s:e] == 0], mat[s:e][role[s:e] == 1])
            if np.isfinite(best):
                out_k.append(keys[s]); out_v.append(best)
        return pd.DataFrame({"cluster_key": np.asarray(out_k, dtype=np.int64),
                             "confidence": np.asarray(out_v, dtype=np.float64)})

    return run


def member_groups(members: DataFrame, dim: int, block_rows: int = BLOCK_ROWS, packs: int | None = None) -> DataFrame:
    """Members once for each group (gb, gx, gy) where they meet others of their cluster, with their role there.

    Clusters that fit in one block are packed many to a group (keyed by a
    hash of the key), so small clusters cost no per-group overhead; larger
    ones are split into block pairs (x <= y) so no group exceeds two blocks.
    A member is copied once for each block of its cluster, so blocks are as
    large as a task can well hold.
    """
    spark = members.sparkSession
    packs = packs or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Large clusters are few: at most one for each block of rows.
    large = (members.groupBy("cluster_key").agg(F.ceil(F.count("*") / F.lit(block_rows)).cast("int").alias("blocks"))
             .filter("blocks > 1"))
    m = (members.select("cluster_key", "id", *flat_columns("unit", dim, "u")).join(F.broadcast(large), "cluster_key", "left")
         .withColumn("k", F.coalesce("blocks", F.lit(1)))
         .withColumn("blk", F.pmod(F.xxhash64("id"), F.col("k")).cast("int")))
    k, x = F.col("k"), F.col("blk")
    st = "array<struct<gb:bigint,gx:int,gy:int,role:int>>"
    small = F.array(F.struct((-1 - F.pmod(F.xxhash64("cluster_key"), F.lit(packs))).alias("gb"),
                             F.lit(0).alias("gx"), F.lit(0).alias("gy"), F.lit(0).alias("role")))
    big_left = F.transform(F.sequence(x, k - 1), lambda y: F.struct(
        F.col("cluster_key").alias("gb"), x.alias("gx"), y.alias("gy"), F.lit(0).alias("role")))
    big_right = F.when(x > 0, F.transform(F.sequence(F.lit(0), x - 1), lambda xp: F.struct(
        F.col("cluster_key").alias("gb"), xp.alias("gx"), x.alias("gy"), F.lit(1).alias("role")))
    ).otherwise(F.array().cast(st))
    groups = F.when(k == 1, small.cast(st)).otherwise(F.concat(big_left.cast(st), big_right))
    return m.withColumn("g", F.explode(groups)).select(
        "g.gb", "g.gx", "g.gy", "g.role", "cluster_key", *[f"u{i}" for i in range(dim)])


def max_pair_cosine(members: DataFrame, dim: int, block_rows: int = BLOCK_ROWS, packs: int | None = None) -> DataFrame:
    """(cluster_key, best cosine over all unordered member pairs)."""
    per_group = member_groups(members, dim, block_rows, packs).groupBy("gb", "gx", "gy").applyInPandas(
        _max_kernel(dim), "cluster_key long, confidence double")
    return per_group.groupBy("cluster_key").agg(F.max("confidence").alias("confidence"))
