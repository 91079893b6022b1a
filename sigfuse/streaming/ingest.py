"""Streaming ingest: validate, default missing times, score priority, classify; exactly once per id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.functions.timeparse import event_time, seconds_floor
from sigfuse.operators.classify import predict
from sigfuse.plans.classifier import read_weights
from sigfuse.plans.classifier import CLASSIFY_SIGNALS_SQL
from sigfuse.plans.priority import SCORE_PRIORITY_SQL
from sigfuse.plans.study import LOAD_SIGNALS_SQL
from sigfuse.plans.priority import scored
from sigfuse.session import new_work_dir
from sigfuse.sources.signals import classify_rows
from sigfuse.sources import vectors as V
from sigfuse.streaming.common import BATCH_BYTES, read_batches, run_until_done, signal_stream, write_batch
from sigfuse.streaming.slots import SlotTable, first_arrivals

INGEST_SCHEMA = "id long, event_time timestamp, priority string, label string, confidence double"


def stream_ingest_signals(spark: SparkSession, base_dir: str, source_dir: str | None = None,
                          glob: str = "signals.parquet", work_dir: str | None = None) -> DataFrame:
    """Run the ingest stream over ``source_dir`` (default: the signal table itself as one file)."""
    work_dir = work_dir or new_work_dir(spark, "ingest")
    vectors = V.usable_vectors(V.read_vectors(spark, base_dir), "base").select("id", "embedding")
    weights = read_weights(spark, base_dir)
    # Copies share their id and arrival time, so each id is kept once across batches and restarts.
    seen = SlotTable(spark, f"{work_dir}/seen", "id long, t long")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = first_arrivals(classify_rows(batch).withColumn("t", F.unix_seconds("received_at")), seen, batch_id)
        valid = (batch.filter(F.col("reject_reason").isNull())
                 .withColumn("event_time", F.coalesce(event_time("timestamp"), seconds_floor("received_at"))))
        out = scored(valid).join(vectors, "id", "left")
        with_vec = predict(out.filter(F.col("embedding").isNotNull()), weights, "base")
        no_vec = out.filter(F.col("embedding").isNull()).select(
            "id", "event_time", "priority", F.lit(None).cast("string").alias("pred_label"),
            F.lit(None).cast("double").alias("confidence"))
        rows = with_vec.select("id", "event_time", "priority", "pred_label", "confidence").unionByName(no_vec)
        write_batch(rows.withColumnRenamed("pred_label", "label"), f"{work_dir}/signals", batch_id)
        write_batch(batch.filter(F.col("reject_reason").isNotNull())
                    .select("id", F.col("reject_reason").alias("reason"), "text", "timestamp"),
                    f"{work_dir}/quarantine", batch_id)
        batch.unpersist()

    run_until_done(signal_stream(spark, source_dir or base_dir, glob, BATCH_BYTES), process, f"{work_dir}/_checkpoint")
    return read_batches(spark, f"{work_dir}/signals", INGEST_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------- reference SQL
# The final state equals loading, scoring and classifying the whole table at once.

STREAM_INGEST_SIGNALS_SQL = ("WITH valid AS (" + LOAD_SIGNALS_SQL + "),\nsp AS (" + SCORE_PRIORITY_SQL
                             + "),\ncl AS (" + CLASSIFY_SIGNALS_SQL + r""")
SELECT v.id, v.event_time, sp.priority, cl.label, cl.confidence
FROM valid v JOIN sp USING (id) LEFT JOIN cl USING (id)""")
