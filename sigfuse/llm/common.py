"""What the corpus operators share: reading documents, fixed folds, and shipping kernels to workers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.operators._shipping import ship_by_value
from sigfuse.session import read_table

ship_by_value(__name__)

#: One word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, base_dir, "documents")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """True where crc32 of the id's text leaves ``fold`` when divided by ``folds``; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def labelled_ids(labels: DataFrame, label_col: str, folds: int, held_out: int, most: int | None = None) -> DataFrame:
    """(doc_id, label) of the usable training labels: not null, one row per id, outside the held-out fold.

    Contradicting labels of one id count as their maximum.  ``most`` bounds
    the result to the rows with the smallest id hashes, the same every run.
    """
    rows = (labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull() & ~in_fold("doc_id", folds, held_out))
            .groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label")))
    return rows if most is None else rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, so that only a few texts are Python objects at once."""
    for b in batches:
        for i in range(0, b.num_rows, rows):
            yield b.slice(i, rows)


def with_column(batch: pa.RecordBatch, at: int, values: pa.Array) -> pa.RecordBatch:
    """The batch with column number ``at`` replaced."""
    return pa.RecordBatch.from_arrays([*batch.columns[:at], values, *batch.columns[at + 1:]], names=batch.schema.names)
