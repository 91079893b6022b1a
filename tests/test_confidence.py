"""Best cosine over all member pairs of a cluster: the same as all pairs in NumPy, with few copies of each member."""

from __future__ import annotations

import numpy as np
import pytest

from sigfuse.operators.fusion import max_pair_cosine, member_groups

DIM = 8


def _members(spark, sizes):
    rng = np.random.default_rng(4)
    v = rng.standard_normal((sum(sizes), DIM))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    keys = np.repeat(np.arange(len(sizes)), sizes)
    return spark.createDataFrame([(int(k), i, u.tolist()) for i, (k, u) in enumerate(zip(keys, v))],
                                 "cluster_key long, id long, unit array<double>"), v, keys


@pytest.mark.parametrize("block_rows", [16_384, 300])
def test_best_pair_equals_all_pairs(spark, block_rows):
    members, v, keys = _members(spark, [2, 3, 700, 1, 257, 900])
    best = {k: (v[keys == k] @ v[keys == k].T)[np.triu_indices((keys == k).sum(), 1)].max() for k in (0, 1, 2, 4, 5)}
    found = {r.cluster_key: r.confidence for r in max_pair_cosine(members, DIM, block_rows).collect()}
    assert found == pytest.approx(best, abs=1e-12)


def test_members_of_a_large_cluster_are_seldom_copied(spark):
    """A member is copied once for each block, so thousands of members must fit in one."""
    assert member_groups(_members(spark, [5_000, 3])[0], DIM).count() == 5_003
