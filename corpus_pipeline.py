"""From raw documents to encoded training data: filter, deduplicate, mask secrets, mix, encode.

Every stage takes ``(spark, docs, base_dir)`` and returns the documents that
go on, with the columns they came with (the last adds piece ids).  ``run``
writes each stage's result as Parquet in the cluster's shared folder and
reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.llm.common import documents
from sigfuse.llm.jobs import piece_model, trained_quality
from sigfuse.llm.mixture import mix_sources
from sigfuse.llm.near_duplicates import near_duplicates
from sigfuse.llm.quality import document_statistics, passing
from sigfuse.llm.secret_scan import mask_secrets
from sigfuse.llm.sentence_pieces import encode_documents, load_pieces
from sigfuse.session import new_work_dir, read_table, write_and_read


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels table, does not reject.

    Texts are scored where they are read; null and empty ones are scored as well.
    """
    stats = write_and_read(document_statistics(docs), new_work_dir(spark, "quality") + "/stats")
    return passing(docs, trained_quality(stats, read_table(spark, base_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its shingles: the one with the smallest id."""
    return docs.join(near_duplicates(docs, percent=80).filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti")


def mask_credentials(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document, with credentials in its text masked and ``n_chars`` brought up to date."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the source mixture takes them.

    Documents stay whole: the one in which a source's budget ends is taken to its end.
    """
    copies = (mix_sources(docs).filter("copies > 0").groupBy(F.col("doc_id").alias("taken_id"))
              .agg(F.max("copies").alias("taken_copies")))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("taken_id")))
            .withColumn("taken_copies", F.explode(F.sequence(F.lit(1), "taken_copies"))).select(*[F.col(f"`{c}`") for c in docs.columns]))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with the piece ids of their whole texts."""
    return encode_documents(docs, load_pieces(piece_model()))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_credentials),
    ("mixture", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``base_dir``."""
    docs, work = documents(spark, base_dir), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, base_dir), f"{work}/{name}")
    return docs
