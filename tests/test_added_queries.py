"""Arrival delays, cluster timelines and feedback precision."""

import math

import pytest

from signal_tables import assert_same, data_dir, duck
from sigfuse.plans import correlation as C
from sigfuse.plans import evaluation as EV

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_timeline_matches_sql(spark, scale):
    base = data_dir(scale)
    assert_same(C.cluster_timeline(spark, base), duck(base), C.CLUSTER_TIMELINE_SQL,
                ["cluster_key", "first_event", "last_event", "span_seconds", "signal_count", "lead_source",
                 "source_order"])


@pytest.mark.parametrize("scale", SCALES)
def test_source_pair_lag_against_members(spark, scale):
    base = data_dir(scale)
    c = C.run_clustering(spark, base)
    firsts = {}
    for r in C.members(c).filter("source_type IS NOT NULL").select("cluster_key", "source_type", "t").collect():
        k = (r["cluster_key"], r["source_type"])
        firsts[k] = min(firsts.get(k, r["t"]), r["t"])
    by_cluster = {}
    for (key, src), t in firsts.items():
        by_cluster.setdefault(key, {})[src] = t
    lags = {}
    for srcs in by_cluster.values():
        for a in srcs:
            for b in srcs:
                if a < b:
                    lags.setdefault((a, b), []).append(float(srcs[b] - srcs[a]))
    got = {(r["source_a"], r["source_b"]): r for r in C.source_pair_lag(spark, base).collect()}
    assert set(got) == set(lags)
    for pair, xs in lags.items():
        r, n = got[pair], len(xs)
        assert r["clusters"] == n and math.isclose(r["mean_seconds"], sum(xs) / n, abs_tol=1e-6)
        tol = n / 10_000 + 1
        for p, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            v = r[col]
            assert v in xs
            assert sum(x < v for x in xs) <= p * n + tol and sum(x <= v for x in xs) >= p * n - tol


@pytest.mark.parametrize("scale", SCALES)
def test_incident_recall_matches_sql(spark, scale):
    base = data_dir(scale)
    assert_same(EV.incident_recall_by_coverage(spark, base), duck(base), EV.INCIDENT_RECALL_BY_COVERAGE_SQL,
                ["label", "coverage", "incidents", "recovered", "recall"])
