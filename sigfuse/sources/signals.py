"""Signal table: read with a fixed schema, validate, drop repeats, write.

Rows that share an id are copies of one signal, so de-duplication is a
``dropDuplicates(["id"])`` (one shuffle on the key, map-side combined)
rather than a full-row distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse import schemas
from sigfuse.functions.text import has_text
from sigfuse.functions.timeparse import epoch_seconds, event_time, seconds_floor
from sigfuse.session import read_table


def read_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw signals, explicit schema."""
    return read_table(spark, base_dir, "signals", schemas.SIGNALS)


def distinct_signals(raw: DataFrame) -> DataFrame:
    """One row per id (rows equal in id are copies)."""
    # Named anew: Spark cannot subtract (exceptAll) tables whose columns come straight from dropDuplicates.
    return raw.dropDuplicates(["id"]).select(*[F.col(c).alias(c) for c in raw.columns])


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` (UTC timestamp or null) and ``t`` (whole epoch seconds)."""
    return (df.withColumn("event_time", event_time("timestamp"))
              .withColumn("t", epoch_seconds("event_time")))


def classify_rows(df: DataFrame) -> DataFrame:
    """Add ``reject_reason``: blank_text, bad_timestamp or null for valid rows."""
    parsed = event_time("timestamp")
    return df.withColumn(
        "reject_reason",
        F.when(~has_text("text"), F.lit("blank_text"))
         .when(F.col("timestamp").isNotNull() & parsed.isNull(), F.lit("bad_timestamp")))


def clean_signals(raw: DataFrame) -> DataFrame:
    """Valid distinct signals with ``event_time`` (missing time defaults to arrival)."""
    rows = classify_rows(distinct_signals(raw))
    return (rows.filter(F.col("reject_reason").isNull())
                .select("id", "incident_group_id", "source_type", "text", "label", "priority",
                        F.coalesce(event_time("timestamp"), seconds_floor("received_at"))
                         .alias("event_time"),
                        "received_at"))


def rejected_signals(raw: DataFrame) -> DataFrame:
    """Quarantine side output: invalid distinct rows with their reason."""
    rows = classify_rows(distinct_signals(raw))
    return (rows.filter(F.col("reject_reason").isNotNull())
                .select("id", F.col("reject_reason").alias("reason"), "text", "timestamp"))


def load_signals(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean table and the quarantine table; return both as read back."""
    spark = raw.sparkSession
    rows = classify_rows(distinct_signals(raw)).persist()
    try:
        (rows.filter(F.col("reject_reason").isNull())
             .select("id", "incident_group_id", "source_type", "text", "label", "priority",
                     F.coalesce(event_time("timestamp"), seconds_floor("received_at"))
                      .alias("event_time"), "received_at")
             .write.mode("overwrite").parquet(f"{out_dir}/signals_clean"))
        (rows.filter(F.col("reject_reason").isNotNull())
             .select("id", F.col("reject_reason").alias("reason"), "text", "timestamp")
             .write.mode("overwrite").parquet(f"{out_dir}/signals_rejected"))
    finally:
        rows.unpersist()
    return (spark.read.parquet(f"{out_dir}/signals_clean"),
            spark.read.parquet(f"{out_dir}/signals_rejected"))


# CSV settings that keep values verbatim: quoted multi-line text, no trimming
# (Spark trims on write by default), microsecond times, and a missing value
# written as \N so that it stays distinct from an empty text.
_CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "quote": '"',
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                "nullValue": "\\N", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_signals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Signals exported as CSV with a header; same explicit schema."""
    return spark.read.schema(schemas.SIGNALS).options(**_CSV_OPTIONS).csv(path)


def write_signals(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a signal table as Parquet or header CSV."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**_CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)
