"""Similarity joins under a time gate.

Two signals are linked when their cosine is at least ``threshold`` and their
whole-second event times differ by at most ``window`` seconds.

Time is cut into buckets of ``window`` seconds, so the partners of a signal
lie in its own bucket or in one beside it.  Hosts, the signals of a bucket,
meet its guests there.  Where a bucket has many of them, both sides are dealt
over blocks of about ``block_rows`` rows and every block of hosts meets every
block of guests, so a burst of signals spreads over many keys.

The pairs of a burst grow with the square of its size, their links hardly
faster than the signals.  So pairs of vectors are never made into rows: a
product of matrices in single precision finds the few that may be links, and
only these get their exact cosine.  That is always summed in the same order,
so a pair's result does not depend on how many other signals there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.operators._shipping import ship_by_value

ship_by_value(__name__)

#: A vector is copied once for each block it meets, so blocks are as large as a task can well hold.
BLOCK_ROWS = 16_384
#: Rows of small buckets that are compared at once.
SLICE_ROWS = 1024
#: Hosts and guests in one product of matrices, which then stays in a processor's cache.
TILE_HOSTS, TILE_GUESTS = 256, 1024
#: What a row is where it meets others: a host, a guest from another bucket, a guest at home.
HOST, VISITOR, AT_HOME = 1, 2, 4


def _dim_of(points: DataFrame, vec_col: str) -> int:
    first = points.select(F.size(vec_col).alias("n")).filter("n > 0").limit(1).collect()
    return int(first[0]["n"]) if first else 0


def _home(window: int):
    return F.floor(F.col("t") / F.lit(window)).cast("long")


def window_pairs(points: DataFrame, window: int = 3600, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All pairs id_a < id_b whose times ``t`` differ by at most ``window`` seconds.

    Every column of ``points`` comes twice, as ``<name>_a`` and ``<name>_b``.
    ``points`` is read several times: pass a written table where it is costly.
    """
    home = _home(window)
    visits = F.explode(F.array(home - 1, home, home + 1))
    near = (F.col("id_a") < F.col("id_b")) & (F.abs(F.col("t_a") - F.col("t_b")) <= window)
    crowded = (points.select(home.alias("home"), visits.alias("bucket")).groupBy("bucket")
               .agg(F.count("*").alias("guests"), F.count_if(F.col("home") == F.col("bucket")).alias("hosts"))
               .filter((F.col("guests") > block_rows) & (F.col("hosts") > 0))
               .select("bucket", F.ceil(F.col("hosts") / block_rows).alias("host_blocks"),
                       F.ceil(F.col("guests") / block_rows).alias("guest_blocks")))

    def dealt(bucket, own: str, other: str, suffix: str) -> DataFrame:
        # Crowded buckets are few: at most one for each window of the time span.
        rows = points.withColumn("bucket", bucket).join(F.broadcast(crowded), "bucket", "left")
        block = F.pmod(F.xxhash64("id"), F.coalesce(own, F.lit(1)))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)) - 1))
        return rows.select("bucket", block.alias(own), every.alias(other), *[F.col(c).alias(f"{c}_{suffix}") for c in points.columns])

    hosts, guests = dealt(home, "host_blocks", "guest_blocks", "a"), dealt(visits, "guest_blocks", "host_blocks", "b")
    return hosts.join(guests, ["bucket", "host_blocks", "guest_blocks"]).filter(near).drop("bucket", "host_blocks", "guest_blocks")


def _meetings(points: DataFrame, window: int, block_rows: int, cells_col: str | None) -> DataFrame:
    """``points`` once for each place (cell, bucket, host_block, guest_block) where they meet others, with their ``role`` there.

    A pair at home in one cell meets where the earlier bucket is; guests from
    other cells come to the buckets on both sides.
    """
    home, cell = _home(window), F.col(cells_col)[0] if cells_col else F.lit(0)

    def visit(cell, bucket, role: int):
        return F.struct(cell.cast("int").alias("cell"), bucket.alias("bucket"), F.lit(role).alias("role"))

    visits = F.array(visit(cell, home, HOST), visit(cell, home, AT_HOME), visit(cell, home - 1, VISITOR))
    if cells_col:
        others = F.slice(cells_col, 2, F.greatest(F.size(cells_col) - 1, F.lit(0)))
        visits = F.concat(visits, F.flatten(F.transform(others, lambda c: F.array(*[visit(c, home + d, VISITOR) for d in (-1, 0, 1)]))))
    place, is_host = ["cell", "bucket"], F.col("role") == HOST
    crowded = (points.select(F.inline(visits)).groupBy(*place).agg(F.count_if(is_host).alias("hosts"), F.count_if(~is_host).alias("guests"))
               .filter((F.col("guests") > block_rows) & (F.col("hosts") > 0))
               .select(*place, F.ceil(F.col("hosts") / block_rows).alias("h"), F.ceil(F.col("guests") / block_rows).alias("g")))
    # Crowded places are few: at most one for each block of rows.
    rows = points.select("*", F.inline(visits)).join(F.broadcast(crowded), place, "left")
    own = F.pmod(F.xxhash64("id"), F.when(is_host, F.col("h")).otherwise(F.col("g")))
    every = F.sequence(F.lit(0).cast("long"), F.when(is_host, F.col("g")).otherwise(F.col("h")) - 1)
    blocks = F.transform(every, lambda other: F.struct(F.when(is_host, own).otherwise(other).alias("host_block"),
                                                       F.when(is_host, other).otherwise(own).alias("guest_block")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("host_block"), F.lit(0).cast("long").alias("guest_block")))
    # Where there are no blocks, one row is both host and guest at home.
    return (rows.filter(F.col("h").isNotNull() | (F.col("role") != AT_HOME))
            .withColumn("role", F.when(F.col("h").isNull() & is_host, F.lit(HOST | AT_HOME)).otherwise(F.col("role")))
            .select(*points.columns, *place, "role", F.inline(F.when(F.col("h").isNull(), whole).otherwise(blocks))))


def _similar(vectors: np.ndarray, some: np.ndarray, others: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row in ``some`` and one in ``others`` whose product is not below ``threshold``, tile by tile."""
    for start in range(0, len(others), TILE_GUESTS):
        guests = others[start:start + TILE_GUESTS]
        columns = np.ascontiguousarray(vectors[guests].T)
        for first in range(0, len(some), TILE_HOSTS):
            hosts = some[first:first + TILE_HOSTS]
            # A cosine that is no number counts as similar, as it does in Spark.
            hit = np.flatnonzero(~(vectors[hosts] @ columns < np.float32(threshold)))
            yield hosts[hit // len(guests)], guests[hit % len(guests)]


def _links(rows: pa.Table, starts: np.ndarray, dim: int, threshold: float, window: int) -> pa.RecordBatch:
    """The links among ``rows``, whose meetings begin at ``starts``."""
    ids, t, role = (rows[c].to_numpy() for c in ("id", "t", "role"))
    exact = rows["unit"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    rough = exact.astype(np.float32)
    new = rows["is_new"].to_numpy() if "is_new" in rows.column_names else None
    meeting = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids))))
    # Whole meetings, small ones many at a time.
    cuts = np.append(starts[np.flatnonzero(np.diff(starts // SLICE_ROWS, prepend=-1))], len(ids))
    found = []
    for low, high in zip(cuts[:-1], cuts[1:]):
        at = np.arange(low, high)
        hosts, guests = at[role[at] & HOST > 0], at[role[at] & (VISITOR | AT_HOME) > 0]
        sides = [(hosts, guests)] if new is None else [(hosts[new[hosts]], guests), (hosts[~new[hosts]], guests[new[guests]])]
        for some, others in sides:
            for a, b in _similar(rough, some, others, threshold - 1e-6 * (dim + 10)):  # rounding is far below this margin
                near = (meeting[a] == meeting[b]) & (np.abs(t[a] - t[b]) <= window) & ((role[b] & AT_HOME == 0) | (ids[a] < ids[b]))
                found.append((a[near], b[near]))
    a, b = (np.concatenate([f[side] for f in found] or [np.zeros(0, int)]) for side in (0, 1))
    cosine = np.zeros(len(a))
    for i in range(dim):
        cosine += exact[a, i] * exact[b, i]
    linked = ~(cosine < threshold)
    a, b, cosine = a[linked], b[linked], cosine[linked]
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b])), pa.array(cosine),
                                       pa.array(np.abs(t[a] - t[b]))], ["id_a", "id_b", "cosine", "gap_seconds"])


def similarity_edges(points: DataFrame, threshold: float = 0.8, window: int = 3600, dim: int | None = None,
                     vec_col: str = "unit", block_rows: int = BLOCK_ROWS, new_col: str | None = None,
                     cells_col: str | None = None) -> DataFrame:
    """Linked pairs (id_a < id_b, cosine, gap_seconds) among ``points``.

    ``points`` has ``id`` (unique), ``t`` (whole epoch seconds) and a unit
    vector column.  Both bounds are inclusive.  With ``new_col``, only links
    with at least one end where that column is true; with ``cells_col``, an
    array of cells with the home cell first, only links of which one end
    visits the other's home cell (see ``partitions``).
    ``points`` is read several times: pass a written table where it is costly.
    """
    dim = dim or _dim_of(points, vec_col)
    place = ["cell", "bucket", "host_block", "guest_block"]
    rows = points.select("id", F.col("t").cast("long").alias("t"), F.col(vec_col).cast("array<double>").alias("unit"),
                         *([F.coalesce(new_col, F.lit(False)).alias("is_new")] if new_col else []), *([cells_col] if cells_col else []))
    met = _meetings(rows, window, block_rows, cells_col).drop(*([cells_col] if cells_col else []))

    def meet(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            keys = np.stack([rows[c].to_numpy() for c in place])
            starts = np.flatnonzero(np.append(True, np.any(keys[:, 1:] != keys[:, :-1], axis=0))[:len(rows)])
            if len(starts) > 1:
                yield _links(rows.slice(0, starts[-1]), starts[:-1], dim, threshold, window)
            held = rows.slice(starts[-1]) if len(starts) else None  # the last meeting may go on in the next batch
        if held is not None:
            yield _links(held, np.array([0]), dim, threshold, window)

    edges = (met.repartition(*place).sortWithinPartitions(*place)
             .mapInArrow(meet, "id_a long, id_b long, cosine double, gap_seconds long"))
    # Two signals that visit each other's home cells meet twice.
    return edges.distinct() if cells_col else edges
