"""Connected components of an edge list: contracted piece by piece, then joined.

Tasks first contract their own edges, a bounded piece at a time, so that
every node has one label for each piece it occurs in: the smallest id it
reaches there.  Labels that share a node belong together.  Where edges of a
component lie close together, as links found bucket by bucket do, few labels
are left to join.  If these fit in one piece, a last contraction joins them.

More of them go through the algorithm of Kiveris et al. (2014), "Connected
Components in MapReduce and Beyond", alternating large-star and small-star: each round rewires every node to the
smallest id in its neighbourhood; after O(log^2 n) rounds every component is a star whose
centre is its smallest id.  Each round is a few aggregates and equi-joins,
so no component, however large, is gathered into one task.  A hub's edges
would all meet under its id; they are dealt over several keys instead, each
with a copy of the hub's smallest neighbour.  Lineage is cut with a reliable
checkpoint each round, so a lost executor re-reads the last round instead of
replaying all of them (and plans stay small).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.operators._shipping import ship_by_value
from sigfuse.session import cut_lineage

ship_by_value(__name__)

#: Edges that a task contracts at once.
PIECE_EDGES = 1_000_000

#: A node with more edge ends than this is a hub, as long as there are no more than MAX_HUBS.
HUB_ENDS, MAX_HUBS = 1_000, 10_000


def _orient(edges: DataFrame) -> DataFrame:
    """Undirected edges as (big, small), no self loops, no repeats."""
    return (edges.select(F.greatest("src", "dst").alias("big"), F.least("src", "dst").alias("small"))
                 .filter(F.col("big") != F.col("small")).distinct())


def _with_least(rows: DataFrame, key: str, other: str, hub_ends: int | None) -> DataFrame:
    """``rows`` with ``m``, the least ``other`` of their key; no join key holds many more than ``hub_ends`` rows."""
    least = rows.groupBy(key).agg(F.min(other).alias("m"), F.count("*").alias("n"))
    if hub_ends is None:
        return rows.join(least.drop("n"), key)
    pieces = F.ceil(F.col("n") / hub_ends)
    hubs = least.filter(F.col("n") > hub_ends).select(key, pieces.alias("pieces"))  # at most MAX_HUBS rows
    dealt = (rows.join(F.broadcast(hubs), key, "left")
             .withColumn("piece", F.pmod(F.xxhash64(other), F.coalesce("pieces", F.lit(1)))).drop("pieces"))
    copies = least.select(key, "m", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("piece"))
    return dealt.join(copies, [key, "piece"]).drop("piece")


def _large_star(e: DataFrame, hub_ends: int | None) -> DataFrame:
    both = e.select(F.col("big").alias("u"), F.col("small").alias("v")).unionByName(
        e.select(F.col("small").alias("u"), F.col("big").alias("v")))
    return (_with_least(both, "u", "v", hub_ends).filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("big"), F.least("m", "u").alias("small")).distinct())


def _small_star(e: DataFrame, hub_ends: int | None) -> DataFrame:
    # The least neighbour itself keeps its edge to the node, all others move to it.
    return (_with_least(e, "big", "small", hub_ends)
            .select(F.when(F.col("small") == F.col("m"), F.col("big")).otherwise(F.col("small")).alias("big"),
                    F.col("m").alias("small")).distinct())


def _shape(e: DataFrame) -> tuple[int, int, int]:
    """Nodes breaking the star-forest shape (several parents, or a parent that has one), most ends at a node, all ends."""
    nodes = (e.select(F.col("big").alias("n"), F.lit(1).alias("as_big"), F.lit(0).alias("as_small"))
             .unionByName(e.select(F.col("small").alias("n"), F.lit(0).alias("as_big"), F.lit(1).alias("as_small")))
             .groupBy("n").agg(F.sum("as_big").alias("nb"), F.sum("as_small").alias("ns")))
    ends = F.col("nb") + F.col("ns")
    return tuple(nodes.agg(F.count_if((F.col("nb") > 1) | ((F.col("nb") > 0) & (F.col("ns") > 0))),
                           F.coalesce(F.max(ends), F.lit(0)), F.coalesce(F.sum(ends), F.lit(0))).first())


def contract(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges, each with the smallest id that it reaches over them."""
    nodes, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = ends[:len(src)], ends[len(src):]
    root = np.arange(len(nodes))
    while len(a):
        one, other = root[a], root[b]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while np.any(root[root] != root):
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return nodes, nodes[root]


def _labels(edges: DataFrame) -> DataFrame:
    """(id, label) of every node, once for each piece of the edges that it occurs in."""
    def label(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= PIECE_EDGES:
                yield from labelled(held)
                held, rows = [], 0
        if rows:
            yield from labelled(held)

    def labelled(held):
        piece = pa.Table.from_batches(held)
        nodes, labels = contract(piece["src"].to_numpy(), piece["dst"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(labels)], ["id", "label"])

    ends = edges.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"))
    return ends.filter(F.col("src") != F.col("dst")).mapInArrow(label, "id long, label long")


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (columns src, dst: whole numbers).

    ``component`` is the smallest id of the node's component; isolated
    nodes are not in the output because they are not in the edge list.
    """
    labels = cut_lineage(_labels(edges))
    least = labels.groupBy("id").agg(F.min("label").alias("least"))
    shared = labels.join(least, "id").filter(F.col("label") != F.col("least"))
    joined = _joined(shared.select(F.col("label").alias("src"), F.col("least").alias("dst")))
    return (least.join(joined.withColumnRenamed("id", "least"), "least", "left")
            .select("id", F.coalesce("component", "least").alias("component")))


def _joined(edges: DataFrame) -> DataFrame:
    """(id, component) of the nodes of ``edges``, by rounds of large-star and small-star while they fill more than one piece."""
    e = cut_lineage(_orient(edges))
    while e.count() > PIECE_EDGES:
        unfinished, most, ends = _shape(e)
        if not unfinished:
            return (e.select(F.col("big").alias("id"), F.col("small").alias("component"))
                    .unionByName(e.select(F.col("small").alias("id"), F.col("small").alias("component")))
                    .distinct())
        hub_ends = max(HUB_ENDS, ends // MAX_HUBS)
        if most <= hub_ends:  # neither step gives a node more neighbours than it has now
            hub_ends = None
        e = cut_lineage(_small_star(_large_star(e, hub_ends), hub_ends))
    return _labels(e.select(F.col("big").alias("src"), F.col("small").alias("dst")).coalesce(1)).withColumnRenamed("label", "component")
