"""Links in a burst of signals: the same as all pairs in NumPy, without a row for each pair."""

from __future__ import annotations

import numpy as np
import pytest

from sigfuse.operators.simjoin import similarity_edges

DIM, WINDOW = 16, 3600


def _burst(spark, n=3_000, groups=1_200):
    rng = np.random.default_rng(3)
    v = rng.standard_normal((groups, DIM))[rng.integers(0, groups, n)] + 0.35 * rng.standard_normal((n, DIM))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    t = np.where(rng.random(n) < 0.7, rng.integers(0, WINDOW, n), rng.integers(-40, 40, n) * WINDOW // 2)
    new = rng.random(n) < 0.2
    rows = [(i, int(a), u.tolist(), bool(b)) for i, (a, u, b) in enumerate(zip(t, v, new))]
    return spark.createDataFrame(rows, "id long, t long, unit array<double>, fresh boolean"), v, t, new


@pytest.mark.parametrize("new_col", [None, "fresh"])
@pytest.mark.parametrize("block_rows", [4096, 300])
def test_links_equal_all_pairs(spark, block_rows, new_col):
    points, v, t, new = _burst(spark)
    linked = np.triu((v @ v.T >= 0.8) & (np.abs(t[:, None] - t) <= WINDOW), 1)
    if new_col:
        linked &= new[:, None] | new
    found = similarity_edges(points, 0.8, WINDOW, DIM, block_rows=block_rows, new_col=new_col).collect()
    assert sorted((r.id_a, r.id_b) for r in found) == [(int(a), int(b)) for a, b in zip(*np.nonzero(linked))]
    assert all(abs(r.cosine - v[r.id_a] @ v[r.id_b]) < 1e-12 and r.gap_seconds == abs(t[r.id_a] - t[r.id_b]) for r in found)


def test_pairs_are_not_rows_of_a_join(spark):
    """A burst of n signals has about n * n / 2 pairs; the only join adds the number of blocks to each signal."""
    plan = similarity_edges(_burst(spark, 10)[0], 0.8, WINDOW, DIM)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == plan.count("Join LeftOuter") == 1
