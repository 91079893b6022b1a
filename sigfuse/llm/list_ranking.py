"""Distributed list ranking: sums over everything that comes before each element of a linked list.

Elements are dealt over blocks.  Inside a block, runs of linked elements are
joined by pointer doubling, and each run goes on as one element of a shorter
list.  Once the list fits one block its sums are final, and every level hands
them down to the elements it had joined.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigfuse.operators._shipping import ship_by_value
from sigfuse.session import new_work_dir, write_and_read

ship_by_value(__name__)


def join_runs(ids: np.ndarray, following: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each element: the place of its run's head, the sums of ``values`` from there, and whether it ends its run.

    ``ids`` are sorted; an element ends its run where its follower is not among them.
    """
    at = np.minimum(np.searchsorted(ids, following), len(ids) - 1)
    linked = ids[at] == following
    head, sums = np.arange(len(ids)), np.zeros_like(values)
    head[at[linked]] = np.flatnonzero(linked)
    sums[at[linked]] = values[linked]
    while True:
        further = head[head]
        if (further == head).all():
            return head, sums, ~linked
        sums += sums[head]
        head = further


def _dealt(links: DataFrame, rows: int, block_rows: int, level: int) -> DataFrame:
    """``links`` with the ``block`` of each: neighbouring ids together, about ``block_rows`` in each."""
    def bin_of(col):
        return F.floor(F.col(col) / block_rows)

    if rows <= block_rows:
        return links.withColumn("block", F.lit(0).cast("long"))
    if level == 0:
        return links.withColumn("block", bin_of("id"))
    # Half of the elements visit their follower's block, so links between any two blocks get joined as well.
    place = F.when(F.pmod(F.xxhash64("id", F.lit(level)), F.lit(2)) == 0, bin_of("id")).otherwise(F.coalesce(bin_of("next"), bin_of("id")))
    sizes = links.groupBy(bin_of("id").alias("bin")).agg(F.count("*").alias("n"))
    blocks = sizes.select("bin", F.floor((F.sum("n").over(Window.orderBy("bin")) - F.col("n")) / block_rows).alias("block"))
    return links.withColumn("bin", place).join(blocks, "bin").drop("bin")


def sums_before(links: DataFrame, values: list[str], block_rows: int = 200_000) -> DataFrame:
    """(id, *values): for each element, the sums of ``values`` over all elements before it.

    ``links`` has ``id`` (long, unique, from 0 and mostly without gaps),
    ``next`` (the follower's id, null at the end) and the long columns
    ``values``.  Every element has at most one predecessor and lists have no
    cycles; several lists are summed one by one.  Each level is a written
    table, so a lost executor costs part of one level.
    """
    work = new_work_dir(links.sparkSession, "list-ranking")
    totals = [f"run_{v}" for v in values]
    schema = ", ".join(f"{c} long" for c in ["id", "head", "next", *values, *totals]) + ", ends boolean"

    def shorten(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        ids, own = frame["id"].to_numpy(np.int64), frame[values].to_numpy(np.int64)
        head, sums, ends = join_runs(ids, frame["next"].fillna(-1).to_numpy(np.int64), own)
        out = pd.DataFrame({"id": ids, "head": ids[head], "next": frame["next"].astype("Int64").to_numpy()})
        out[values], out[totals], out["ends"] = sums, sums + own, ends
        return out

    levels, rows = [], links.count()
    while True:
        dealt = _dealt(links, rows, block_rows, len(levels))
        level = write_and_read(dealt.groupBy("block").applyInPandas(shorten, schema), f"{work}/{len(levels)}")
        levels.append(level)
        links = level.filter("ends").select(F.col("head").alias("id"), "next", *[F.col(t).alias(v) for t, v in zip(totals, values)])
        if links.filter("next IS NOT NULL").isEmpty():
            break
        rows = links.count()
    found = levels.pop().select("id", *values)
    for level in reversed(levels):
        above = found.select(F.col("id").alias("head"), *[F.col(v).alias(t) for v, t in zip(values, totals)])
        found = level.select("id", "head", *values).join(above, "head").select("id", *[(F.col(v) + F.col(t)).alias(v) for v, t in zip(values, totals)])
    return found
