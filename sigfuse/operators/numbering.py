"""Dense 0-based numbering in a sort order, without a single-task window.

The frame is range-partitioned on (group, order) and sorted within
partitions; ``monotonically_increasing_id`` then encodes (partition, local
index).  A tiny table of per-(partition, group) counts, one row per
partition boundary, gives each partition its starting offset.  The only
data that moves is one range shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigfuse.session import cut_lineage


def dense_index(df: DataFrame, order_cols: list, group_cols: list[str] | None = None,
                out_col: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 0-based rank of each row in ``order_cols`` order within ``group_cols``.

    ``order_cols`` must make the order total (ties broken by a key column).
    """
    group_cols = group_cols or []
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_pid", F.shiftright(F.col("_mid"), 33)))
    ranged = cut_lineage(ranged)
    g = [F.col(c) for c in group_cols]
    # One row per (partition, group) present: at most partitions + groups rows.
    spans = ranged.groupBy("_pid", *group_cols).agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*g).orderBy("_pid") if g else Window.orderBy("_pid")
    spans = spans.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    # Without groups the span table has one row per partition: safe to broadcast.
    # With groups its size is checked at runtime by AQE instead.
    out = ranged.join(F.broadcast(spans) if not group_cols else spans, ["_pid", *group_cols])
    return (out.withColumn(out_col, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
               .drop("_pid", "_mid", "_first", "_offset"))
