"""Prefix tree of conversations: which openings they share, and what a prompt cache saves on them.

A node is a distinct sequence of first turns.  It is known by the smallest
conversation that starts with it and its depth, and found by a 128-bit key:
the exclusive or of one hash for each turn at its place, so the keys of all
prefixes of a conversation are running values of a window.

Sums over subtrees come from an Euler tour.  Every node has an arc by which
the tour enters and one by which it leaves.  The next arc of each follows from
the node's first child, next sibling and parent; list ranking gives the sums
over all earlier arcs, and the difference between a node's two arcs is the sum
over its subtree.  No subtree is ever gathered, however large.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigfuse.llm.list_ranking import sums_before
from sigfuse.operators._shipping import ship_by_value
from sigfuse.operators.numbering import dense_index
from sigfuse.session import new_work_dir, write_and_read

ship_by_value(__name__)

#: Turns, or sibling nodes, that one window looks at together.
SPAN = 100_000
#: Ids in one piece of a member list.
PIECE = 500
KEY = ["key_a", "key_b"]


def _prefixes(turns: DataFrame, ids: DataFrame, work: str) -> DataFrame:
    """A row for every prefix of every conversation, the empty one included: conv_id, depth, its key, its parent's key, size of the last text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.xxhash64(F.lit(s), role, text).alias(c) for s, c in enumerate("ab")], F.octet_length(text).cast("long").alias("size"))
    placed = dense_index(write_and_read(hashed, f"{work}/turns"), ["turn", "a", "b"], group_cols=["conv_id"], out_col="at")
    placed = placed.select("conv_id", "at", "size", F.floor(F.col("at") / SPAN).alias("span"),
                           *[F.xxhash64("at", "a", "b", F.lit(s)).alias(c) for s, c in enumerate("ab")])
    # Long conversations are cut into spans; each span starts from the key of the ones before it.
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (placed.groupBy("conv_id", "span").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
             .select("conv_id", "span", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ab"]))
    so_far = Window.partitionBy("conv_id", "span").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    keyed = (placed.withColumn("to_a", F.bit_xor("a").over(so_far)).withColumn("to_b", F.bit_xor("b").over(so_far))
             .join(spans, ["conv_id", "span"])
             .select("conv_id", (F.col("at") + 1).alias("depth"), "size",
                     *[F.col(f"to_{c}").bitwiseXOR(F.col(f"before_{c}")).alias(f"key_{c}") for c in "ab"],
                     *[F.col(f"to_{c}").bitwiseXOR(F.col(f"before_{c}")).bitwiseXOR(F.col(c)).alias(f"up_{c}") for c in "ab"]))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    starts = ids.select("conv_id", zero.alias("depth"), zero.alias("size"), *[zero.alias(k) for k in KEY], none.alias("up_a"), none.alias("up_b"))
    return write_and_read(keyed.unionByName(starts), f"{work}/prefixes")


def _tour(nodes: DataFrame) -> DataFrame:
    """Arcs of the Euler tour: id (twice the node's number to enter, one more to leave), next, leaves, saved."""
    block = F.floor(F.col("number") / SPAN)
    inside = Window.partitionBy("parent", "block").orderBy("number")
    firsts = nodes.groupBy("parent", block.alias("block")).agg(F.min("number").alias("first"))
    following = firsts.select("parent", "block", F.lead("first").over(Window.partitionBy("parent").orderBy("block")).alias("later")).filter("later IS NOT NULL")
    siblings = (nodes.withColumn("block", block).withColumn("sibling", F.lead("number").over(inside))
                .join(following, ["parent", "block"], "left").withColumn("sibling", F.coalesce("sibling", "later")))
    enter = F.struct((2 * F.col("number")).alias("id"), F.coalesce(2 * F.col("first_child"), 2 * F.col("number") + 1).alias("next"),
                     F.col("first_child").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    leave = F.struct((2 * F.col("number") + 1).alias("id"), F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1).alias("next"),
                     F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    return siblings.select(F.explode(F.array(enter, leave)).alias("arc")).select("arc.*")


def _runs(batch: pa.RecordBatch, most: int | None = None) -> list[tuple[tuple[int, int], int, int]]:
    """((key_a, key_b), from, to) for each run of rows with one key, cut after ``most`` rows."""
    a, b = (batch.column(i).to_numpy() for i in (0, 1))
    ends = [*(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1), len(a)] if len(a) else []
    out, start = [], 0
    for end in ends:
        for at in range(start, end, most or end):
            out.append(((int(a[at]), int(b[at])), at, min(end, at + (most or end))))
        start = end
    return out


def _member_hashes(members: DataFrame) -> DataFrame:
    """(key_a, key_b, ends_sha256): SHA-256 of each key's conversation ids in order, joined by commas.

    Sorted ids are first joined into pieces wherever they lie; then each
    key's pieces stream through its hash, so no list is held whole.
    """
    def pieces(batches):
        for b in batches:
            ids, runs = b.column(2).to_pylist(), _runs(b, PIECE)
            yield pa.RecordBatch.from_arrays([
                pa.array([k[0] for k, _, _ in runs], pa.int64()), pa.array([k[1] for k, _, _ in runs], pa.int64()),
                pa.array([ids[i] for _, i, _ in runs], pa.int64()),
                pa.array([",".join(map(str, ids[i:j])) for _, i, j in runs], pa.string())], names=[*KEY, "first", "piece"])

    def digests(batches):
        key, digest = None, None
        for b in batches:
            done = []
            for k, i, j in _runs(b):
                if k != key:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = k, hashlib.sha256()
                    start = ""
                else:
                    start = ","
                digest.update((start + ",".join(b.column(3)[i:j].to_pylist())).encode())
            yield pa.RecordBatch.from_pylist([dict(zip([*KEY, "ends_sha256"], d)) for d in done], schema=schema)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip([*KEY, "ends_sha256"], (*key, digest.hexdigest())))], schema=schema)

    schema = pa.schema([("key_a", pa.int64()), ("key_b", pa.int64()), ("ends_sha256", pa.string())])
    ordered = members.select(*KEY, "conv_id").repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
    joined = ordered.mapInArrow(pieces, "key_a long, key_b long, first long, piece string")
    return joined.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(digests, "key_a long, key_b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of a conversation.

    ``turns`` has conv_id, turn, role and text; ``conversations`` names in
    its column conv_id those that may have no turns.  Columns returned:
    ``conv_id`` (smallest member) and ``depth``, which together name a node;
    ``parent_conv_id``; ``n_convs`` members; ``n_children``; ``n_leaves``
    childless nodes in the subtree; ``saved_tokens``, bytes of text in the
    subtree that members after the first repeat; ``ends_sha256``, the hash of
    the ids of conversations that end here.

    Turns are taken by ``turn``, null first, ties in an order that depends on
    role and text alone.  Null role and text count as empty.  Rows with a null
    conv_id are ignored; equal rows are separate turns.  Without
    conversations there are no rows; otherwise the root, depth 0, has all of
    them.  Other columns are ignored.
    """
    work = new_work_dir(turns.sparkSession, "prefix-tree")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    prefixes = _prefixes(turns, ids.filter("conv_id IS NOT NULL").distinct(), work)
    merged = prefixes.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("size").alias("size"),
        F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"))
    numbered = write_and_read(dense_index(merged, ["conv_id", "depth"], out_col="number"), f"{work}/nodes")

    # A popular opening has one row here and many children there; Spark splits such a skewed side of a join.
    parents = numbered.select(F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"), F.col("number").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = numbered.join(parents, ["up_a", "up_b"], "left").drop("up_a", "up_b")
    placed = write_and_read(placed, f"{work}/placed")
    families = placed.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("number")).agg(
        F.count("*").alias("n_children"), F.min("number").alias("first_child"))
    nodes = write_and_read(placed.join(families, "number", "left"), f"{work}/families")

    both = sums_before(_tour(nodes), ["leaves", "saved"]).groupBy(F.floor(F.col("id") / 2).alias("number")).agg(
        *[(F.max(c) - F.min(c)).alias(c) for c in ("leaves", "saved")])
    ends = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("last")).select("conv_id", "last.*")
    return (nodes.join(both, "number").join(_member_hashes(ends), KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
