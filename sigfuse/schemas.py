"""Explicit schemas of the stored tables; nothing is ever inferred."""

from pyspark.sql import types as T

SIGNALS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("incident_group_id", T.LongType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SIGNAL_VECTORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("variant", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

FEEDBACK = T.StructType([
    T.StructField("cluster_key", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("logged_at", T.StringType()),
])

FEEDBACK_TYPED = T.StructType([
    T.StructField("cluster_key", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

QUERY_TEXTS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

LABEL_WEIGHTS = T.StructType([
    T.StructField("variant", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("coef", T.ArrayType(T.FloatType())),
    T.StructField("intercept", T.DoubleType()),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
])

# Dimension of the stored encoder vectors.
VECTOR_DIM = 32
