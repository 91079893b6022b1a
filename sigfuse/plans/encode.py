"""Encode signal texts into vectors, per encoder variant."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse import schemas
from sigfuse.operators.encode import hashed_tfidf, plugin_encoder
from sigfuse.sources import signals as S

# Vector size per variant.
VARIANTS = {"base": schemas.VECTOR_DIM, "wide": 4 * schemas.VECTOR_DIM}


def encode_texts(spark: SparkSession, base_dir: str, variants: tuple[str, ...] = ("base",),
                 encoders: dict[str, Callable] | None = None) -> DataFrame:
    """(id, variant, embedding) for every distinct signal.

    ``encoders`` names an encoder factory for a variant (see
    ``plugin_encoder``); the others use the built-in encoder.
    """
    sig = S.distinct_signals(S.read_signals(spark, base_dir)).select("id", "text")
    out = None
    for v in variants:
        dim = VARIANTS.get(v, schemas.VECTOR_DIM)
        factory = (encoders or {}).get(v)
        vec = plugin_encoder(sig, factory, dim) if factory else hashed_tfidf(sig, dim=dim)[0]
        vec = vec.withColumn("variant", F.lit(v)).select("id", "variant", "embedding")
        out = vec if out is None else out.unionByName(vec)
    return out
