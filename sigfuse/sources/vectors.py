"""Signal vectors: usable-row filter, unit normalisation, coverage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse import schemas
from sigfuse.functions.vectors import is_usable, is_zero, unit
from sigfuse.session import read_table


def read_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw signal-vector table with its fixed schema."""
    return read_table(spark, base_dir, "signal_vectors", schemas.SIGNAL_VECTORS)


def usable_vectors(vectors: DataFrame, variant: str | None = "base",
                   dim: int = schemas.VECTOR_DIM) -> DataFrame:
    """One row per (id, variant) with exactly ``dim`` non-null values.

    The variant filter is a plain equality, so it reaches the Parquet scan as
    a pushed filter.
    """
    usable = vectors.filter(is_usable("embedding", dim))
    if variant is None:
        return usable.dropDuplicates(["id", "variant"])
    # Dealt by id alone, the rows need not move again to join their signals.
    return usable.filter(F.col("variant") == variant).dropDuplicates(["id"])


def unit_vectors(vectors: DataFrame, variant: str | None = "base",
                 dim: int = schemas.VECTOR_DIM) -> DataFrame:
    """(id, variant, unit array<double>) for usable rows."""
    return usable_vectors(vectors, variant, dim).select("id", "variant", unit("embedding").alias("unit"))


def load_signal_vectors(signals: DataFrame, vectors: DataFrame, out_dir: str,
                        dim: int = schemas.VECTOR_DIM) -> DataFrame:
    """Usable vectors of known signals, normalised, written partitioned by variant."""
    ids = signals.select("id").distinct()
    out = (unit_vectors(vectors, None, dim).join(ids, "id", "left_semi")
           .select("id", "variant", "unit"))
    out.write.mode("overwrite").partitionBy("variant").parquet(out_dir)
    return vectors.sparkSession.read.parquet(out_dir).select("id", "variant", "unit")


def vector_coverage(signals: DataFrame, vectors: DataFrame, dim: int = schemas.VECTOR_DIM) -> DataFrame:
    """Per variant: signals, with_vector, missing, orphans, malformed, zero."""
    sig_ids = signals.select("id").distinct()
    n_signals = sig_ids.count()
    v = vectors.dropDuplicates(["id", "variant", "embedding"]).withColumn(
        "usable", is_usable("embedding", dim))
    known = v.join(sig_ids.withColumn("known", F.lit(True)), "id", "left")
    per_id = (known.groupBy("variant", "id")
              .agg(F.max(F.col("usable").cast("int")).alias("usable"),
                   F.max(F.coalesce("known", F.lit(False)).cast("int")).alias("known"),
                   F.max((F.col("embedding").isNull() | (F.size("embedding") != dim))
                         .cast("int")).alias("malformed"),
                   F.max((F.col("usable") & is_zero("embedding")).cast("int")).alias("zero")))
    per_variant = (per_id.groupBy("variant")
                   .agg(F.sum(F.col("usable") * F.col("known")).alias("with_vector"),
                        F.sum(1 - F.col("known")).alias("orphans"),
                        F.sum("malformed").alias("malformed"),
                        F.sum("zero").alias("zero")))
    return (per_variant
            .select("variant", F.lit(n_signals).cast("long").alias("signals"),
                    F.col("with_vector").cast("long"),
                    (F.lit(n_signals) - F.col("with_vector")).cast("long").alias("missing"),
                    F.col("orphans").cast("long"), F.col("malformed").cast("long"),
                    F.col("zero").cast("long")))


def duplicate_embeddings(vectors: DataFrame) -> DataFrame:
    """Embedding values shared by two or more distinct ids within a variant."""
    v = vectors.filter(F.col("embedding").isNotNull()).select("variant", "embedding", "id").distinct()
    return (v.groupBy("variant", "embedding")
             .agg(F.sort_array(F.collect_set("id")).alias("ids"))
             .withColumn("n", F.size("ids").cast("long"))
             .filter(F.col("n") >= 2)
             .select("variant", "ids", "n"))


def select_variant(vectors: DataFrame, requested: str = "finetuned",
                   dim: int = schemas.VECTOR_DIM) -> DataFrame:
    """Vectors of the requested variant, or of base when it has no usable rows."""
    usable = vectors.filter(F.col("variant").isin(requested, "base") & is_usable("embedding", dim))
    has_requested = (usable.filter(F.col("variant") == requested).limit(1)
                     .select(F.lit(requested).alias("chosen")))
    chosen = (has_requested.unionByName(vectors.sparkSession.range(1).select(F.lit("base").alias("chosen")))
              .agg(F.max(F.when(F.col("chosen") == requested, F.col("chosen"))).alias("req"))
              .select(F.coalesce("req", F.lit("base")).alias("variant_used")))
    return (usable.join(F.broadcast(chosen), usable.variant == chosen.variant_used)
                  .dropDuplicates(["id"])
                  .select("id", "variant_used", "embedding"))
