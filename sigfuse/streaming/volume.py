"""Windowed signal volumes and activity sessions as streams.

Each micro-batch adds its new signals to the windows they fall in, whatever
their age, and writes those counts; a window's volume is the sum over batches.
Sessions use an additive summary per one-hour bucket (first and last time,
count), merged the same way, and are then cut where consecutive buckets are
more than an hour apart, over a table whose size is bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigfuse.plans._sql import SIGNALS_CTE
from sigfuse.session import new_work_dir
from sigfuse.sources import signals as S
from sigfuse.streaming.common import BATCH_BYTES, read_batches, run_until_done, signal_stream, write_batch
from sigfuse.streaming.slots import SlotTable, first_arrivals


def _summed(spark: SparkSession, source_dir: str, glob: str, work_dir: str, keys: dict[str, Column], values: dict[str, Column],
            schema: str) -> DataFrame:
    """Per-batch aggregates ``values`` of new signals by ``keys``, from all batches so far."""
    seen = SlotTable(spark, f"{work_dir}/seen", "id long, t long")

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = first_arrivals(S.with_event_time(batch).filter(F.col("t").isNotNull()), seen, batch_id)
        rows = fresh.withColumns(keys)
        write_batch(rows.groupBy(*keys).agg(*[v.alias(name) for name, v in values.items()]), f"{work_dir}/parts", batch_id)
        fresh.unpersist()

    run_until_done(signal_stream(spark, source_dir, glob, BATCH_BYTES), process, f"{work_dir}/_checkpoint")
    return read_batches(spark, f"{work_dir}/parts", schema)


def _windowed(spark, source_dir, glob, work_dir, window, keys):
    schema = "window_start timestamp, " + ", ".join(f"{k} string" for k in keys) + ", signals long"
    parts = _summed(spark, source_dir, glob, work_dir, {"window_start": window} | {k: F.col(k) for k in keys}, {"signals": F.count("*")}, schema)
    return parts.groupBy("window_start", *keys).agg(F.sum("signals").cast("long").alias("signals"))


def signal_volume_tumbling(spark: SparkSession, base_dir: str, source_dir: str | None = None,
                           glob: str = "signals.parquet", work_dir: str | None = None) -> DataFrame:
    """Signals per UTC hour by raw source and priority."""
    hour = F.timestamp_seconds(F.floor(F.col("t") / 3600) * 3600)
    return _windowed(spark, source_dir or base_dir, glob, work_dir or new_work_dir(spark, "volume-hourly"), hour, ["source_type", "priority"])


def signal_volume_sliding(spark: SparkSession, base_dir: str, source_dir: str | None = None,
                          glob: str = "signals.parquet", work_dir: str | None = None) -> DataFrame:
    """Signals in one-hour windows sliding every 15 minutes, by raw source."""
    quarter = F.floor(F.col("t") / 900)
    starts = F.explode(F.transform(F.sequence(quarter - 3, quarter), lambda q: F.timestamp_seconds(q * 900)))
    return _windowed(spark, source_dir or base_dir, glob, work_dir or new_work_dir(spark, "volume-sliding"), starts, ["source_type"])


def stream_sessions(spark: SparkSession, base_dir: str, source_dir: str | None = None,
                    glob: str = "signals.parquet", work_dir: str | None = None, gap: int = 3600) -> DataFrame:
    """Activity sessions that close after ``gap`` seconds without signals (exactly ``gap`` continues)."""
    parts = _summed(spark, source_dir or base_dir, glob, work_dir or new_work_dir(spark, "sessions"),
                    {"bucket": F.floor(F.col("t") / F.lit(gap)).cast("long")}, {"t0": F.min("t"), "t1": F.max("t"), "n": F.count("*")},
                    "bucket long, t0 long, t1 long, n long")
    buckets = parts.groupBy("bucket").agg(F.min("t0").alias("t0"), F.max("t1").alias("t1"), F.sum("n").alias("n"))
    w = Window.orderBy("bucket")
    marked = (buckets.withColumn("new", F.when((F.col("t0") - F.lag("t1").over(w) > gap)
                                               | F.lag("t1").over(w).isNull(), 1).otherwise(0))
              .withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (marked.groupBy("sid").agg(F.min("t0").alias("t0"), F.max("t1").alias("t1"), F.sum("n").alias("n"))
            .select(F.timestamp_seconds("t0").alias("session_start"), F.timestamp_seconds("t1").alias("session_end"),
                    F.col("n").cast("long").alias("signals")))


# ---------------------------------------------------------------- reference SQL

SIGNAL_VOLUME_TUMBLING_SQL = "WITH " + SIGNALS_CTE + r"""
SELECT date_trunc('hour', event_time) AS window_start, source_type, priority, count(*) AS signals
FROM sig_t WHERE event_time IS NOT NULL GROUP BY ALL"""

SIGNAL_VOLUME_SLIDING_SQL = "WITH " + SIGNALS_CTE + r"""
SELECT to_timestamp((floor(epoch(event_time) / 900)::BIGINT - k) * 900)::TIMESTAMP AS window_start,
       source_type, count(*) AS signals
FROM sig_t, range(0, 4) AS r(k) WHERE event_time IS NOT NULL GROUP BY ALL"""

STREAM_SESSIONS_SQL = "WITH " + SIGNALS_CTE + r""",
p AS (SELECT id, epoch(event_time)::BIGINT AS t FROM sig_t WHERE event_time IS NOT NULL),
ordered AS (
  SELECT id, t, CASE WHEN lag(t) OVER (ORDER BY t, id) IS NULL OR t - lag(t) OVER (ORDER BY t, id) > 3600
                     THEN 1 ELSE 0 END AS new FROM p
),
numbered AS (SELECT t, sum(new) OVER (ORDER BY t, id ROWS UNBOUNDED PRECEDING) AS sid FROM ordered)
SELECT to_timestamp(min(t))::TIMESTAMP AS session_start, to_timestamp(max(t))::TIMESTAMP AS session_end,
       count(*) AS signals
FROM numbered GROUP BY sid"""
