"""Nearest neighbours by vantage-point trees, one for each shard of the vectors.

A node keeps one vector as vantage point and splits the others at their
median distance from it.  If a query is further from the dividing sphere
than from its k-th best so far, the triangle inequality rules the other side
out.  ``relax`` multiplies the distance to the sphere: 1 gives exactly the
nearest, more skips sides that could only hold a slightly nearer vector.

Shards and blocks of queries have bounded sizes, and each task searches one
block in one shard; a shard returns its k best, which are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigfuse.operators._shipping import ship_by_value

ship_by_value(__name__)

SHARD_ROWS, BLOCK_QUERIES, LEAF = 4096, 512, 64


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``."""
    out = np.empty((len(a), len(b)))
    for i in range(0, len(b), LEAF):
        out[:, i:i + LEAF] = np.sqrt(((a[:, None, :] - b[None, i:i + LEAF, :]) ** 2).sum(2))
    return out


class VantageTree:
    """A vantage-point tree over the rows of ``points``."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.points, self.ids = points, ids
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        far = distances(self.points[rows[:1]], self.points[rows[1:]])[0]
        radius = np.median(far)
        inner = far < radius
        if not inner.any():  # most are equally far: nothing to split
            return rows
        return rows[0], radius, self._build(rows[1:][inner]), self._build(rows[1:][~inner])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """(distances, ids) of each query's k nearest, nearest first, ties to smaller ids; ``own`` ids are left out."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def offer(q: np.ndarray, far: np.ndarray, rows: np.ndarray) -> None:
            ids = np.broadcast_to(self.ids[rows], far.shape)
            far = np.where(ids == own[q, None], np.inf, far)
            far, ids = np.hstack([best[q], far]), np.hstack([found[q], np.where(np.isinf(far), np.iinfo(np.int64).max, ids)])
            order = np.lexsort((ids, far), axis=1)[:, :k]
            best[q], found[q] = np.take_along_axis(far, order, 1), np.take_along_axis(ids, order, 1)

        def visit(node, q: np.ndarray) -> None:
            if not len(q):
                return
            if isinstance(node, np.ndarray):
                offer(q, distances(queries[q], self.points[node]), node)
                return
            point, radius, inside, outside = node
            far = distances(queries[q], self.points[[point]])
            offer(q, far, np.array([point]))
            gap = np.abs(far[:, 0] - radius) * relax
            inner = far[:, 0] < radius
            visit(inside, q[inner])
            visit(outside, q[~inner])
            open_ = gap <= best[q, -1] * (1 + 1e-9)
            visit(outside, q[inner & open_])
            visit(inside, q[~inner & open_])

        visit(self.root, np.arange(len(queries)))
        return best, found


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 10, relax: float = 1.0) -> DataFrame:
    """(query_id, rank, id_col, score): each query's k nearest vectors by Euclidean distance, its own row left out.

    Ranks start at 1; ties go to smaller ids.  Queries with fewer than k
    candidates get all of them.  Null, empty and all-zero vectors and those
    with a null or non-finite component take no part, nor do null ids.
    Vectors are compared with those of equal length.  Repeated rows of one
    id count once.  Other columns are ignored.
    """
    def clean(df):
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return (df.filter(F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))
                .withColumn("length", F.size("vector")))

    rows, asked = clean(vectors), clean(queries)
    shards, blocks = -(-rows.count() // SHARD_ROWS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    keys = ["length", "shard", "block"]
    left = rows.withColumn("shard", spread(shards)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.withColumn("block", spread(blocks)).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if own.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
        ids = wanted["id"].to_numpy()
        far, found = VantageTree(np.stack(own["vector"]), own["id"].to_numpy()).search(np.stack(wanted["vector"]), ids, k, relax)
        real = np.isfinite(far)
        return pd.DataFrame({"query_id": np.repeat(ids, real.sum(1)), "id": found[real], "score": far[real]})

    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
