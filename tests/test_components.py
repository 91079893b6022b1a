"""Connected components against a union-find, with and without hubs."""

from __future__ import annotations

import random

import pytest

from sigfuse.operators import components as C

HUB = 5_000


def _smallest_reachable(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def _graph(kind):
    rng = random.Random(3)
    if kind == "hub":  # its id lies between those of its neighbours, and they have neighbours of their own
        return ([(HUB, n) for n in range(1, 2 * HUB, 2)] + [(n, n + 20_000) for n in range(1, 2 * HUB, 20)]
                + [(40_000, 40_001), (40_001, 40_001), (HUB, 1), (1, HUB)])
    if kind == "chain":
        return [(n, n + 1) for n in range(60)]
    return [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]


@pytest.mark.parametrize("piece", [1, 1_000_000])
@pytest.mark.parametrize("kind, hub_ends", [("hub", None), ("chain", None), ("random", None), ("random", 2), ("chain", 1)])
def test_component_is_the_smallest_reachable_id(spark, monkeypatch, kind, hub_ends, piece):
    monkeypatch.setattr(C, "PIECE_EDGES", piece)
    if hub_ends:
        monkeypatch.setattr(C, "HUB_ENDS", hub_ends)
    edges = _graph(kind)
    found = C.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(found) == len({r.id for r in found})
    expected = _smallest_reachable([e for e in edges if e[0] != e[1]])
    assert {r.id: r.component for r in found} == expected


@pytest.mark.parametrize("piece", [1, 7, 1_000_000])
@pytest.mark.parametrize("kind", ["chain", "random"])
def test_pieces_of_any_size_give_the_same_components(spark, monkeypatch, kind, piece):
    monkeypatch.setattr(C, "PIECE_EDGES", piece)
    edges = _graph(kind)
    records = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(records)
    spark.conf.set(records, "5")
    try:
        found = C.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    finally:
        spark.conf.set(records, before)
    assert {r.id: r.component for r in found} == _smallest_reachable([e for e in edges if e[0] != e[1]])


def test_edges_that_lie_together_need_no_rounds(spark, monkeypatch):
    """Thousands of chains, each within one piece: nothing is left for the rounds over all edges."""
    left = []
    rounds = C._joined
    monkeypatch.setattr(C, "_joined", lambda edges: left.append(edges.count()) or rounds(edges))
    chains = spark.range(0, 2_000, 1, 4).selectExpr("explode(sequence(id * 10, id * 10 + 8)) AS src").selectExpr("src", "src + 1 AS dst")
    assert C.connected_components(chains).filter("component != id - id % 10").count() == 0
    assert left == [0]


def test_labels_that_fit_in_one_piece_need_no_rounds(spark, monkeypatch):
    """A long chain whose edges are scattered over the tasks."""
    monkeypatch.setattr(C, "_large_star", lambda *_: pytest.fail("a round was started"))
    chain = spark.range(3_000).selectExpr("id AS src", "id + 1 AS dst").repartition(8)
    found = C.connected_components(chain)
    assert found.count() == 3_001 and found.filter("component != 0").count() == 0


def test_a_hub_is_dealt_over_several_keys(spark):
    rows = spark.range(1, 10_001).selectExpr("0L AS u", "id AS v").unionByName(spark.createDataFrame([(7, 9), (7, 8)], "u long, v long"))
    joined = C._with_least(rows, "u", "v", 1_000)
    assert {tuple(r) for r in joined.groupBy("u", "m").count().collect()} == {(0, 1, 10_000), (7, 8, 2)}
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "piece" in plan


def test_no_edges_have_no_components(spark):
    assert C.connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
