"""The corpus jobs: each reads tables from a folder and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.llm.common import documents, in_fold, labelled_ids
from sigfuse.llm.importance_resampling import resample_towards
from sigfuse.llm.language import identify_language, language_samples
from sigfuse.llm.mixture import mix_sources
from sigfuse.llm.near_duplicates import near_duplicates
from sigfuse.llm.quality import QualityModel, document_statistics, fit_quality, score_quality
from sigfuse.llm.repeated_passages import remove_repeated_passages
from sigfuse.llm.secret_scan import scan_secrets
from sigfuse.llm.sentence_pieces import encode_documents, load_pieces
from sigfuse.llm.toxicity import fit_toxicity, score_toxicity
from sigfuse.llm.vantage_trees import nearest_vectors
from sigfuse.session import new_work_dir, read_table, write_and_read

#: Most labelled documents of each class that train the toxicity tagger.
TOXICITY_SAMPLE = 2000


def _decided(scored: DataFrame, folds: int, held_out: int, *more: str) -> DataFrame:
    return scored.select("doc_id", in_fold("doc_id", folds, held_out).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), *more)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's toxicity and list its offending spans.

    The tagger learns from at most ``TOXICITY_SAMPLE`` labelled documents of
    each class outside the held-out fold (crc32 of the id, modulo 5, is 0).
    """
    docs = documents(spark, base_dir)
    labels = read_table(spark, base_dir, "labels")
    toxic = labelled_ids(labels.filter("toxic = 1"), "toxic", 5, 0, TOXICITY_SAMPLE)
    clean = labelled_ids(labels.filter("toxic = 0"), "toxic", 5, 0, TOXICITY_SAMPLE)
    # At most twice TOXICITY_SAMPLE ids, so every task can hold them.
    sample = docs.join(F.broadcast(toxic.unionByName(clean)), "doc_id").select("text", "label").orderBy("text", "label").collect()
    share = labelled_ids(labels, "toxic", 5, 0).agg(F.avg("label")).first()[0]
    model = fit_toxicity([r.text or "" for r in sample], [r.label for r in sample], share)
    return _decided(score_toxicity(docs, model), 5, 0, "spans")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents so that sources reach their target weights; see ``mix_sources``."""
    return mix_sources(documents(spark, base_dir))


def language_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language.

    The dictionaries come from labelled texts outside the held-out fold
    (crc32 of the id, modulo 4, is 2).
    """
    docs = documents(spark, base_dir)
    samples = language_samples(docs.filter(~in_fold("doc_id", 4, 2)))
    return identify_language(docs, samples).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "rejected")


def trained_quality(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Quality model from every labelled document outside the held-out fold (crc32 of the id, modulo 3, is 1)."""
    return fit_quality(stats.join(labelled_ids(labels, "quality", 3, 1), "doc_id"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality as the labels mark it."""
    stats = write_and_read(document_statistics(documents(spark, base_dir)), new_work_dir(spark, "quality") + "/stats")
    return _decided(score_quality(stats, trained_quality(stats, read_table(spark, base_dir, "labels"))), 3, 1)


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find credentials in every document; see ``scan_secrets``."""
    return scan_secrets(documents(spark, base_dir))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents that share 85 per cent of their shingles and mark the one of each group to keep; see ``near_duplicates``."""
    return near_duplicates(documents(spark, base_dir), percent=85)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth id, searched among all vectors; see ``nearest_vectors``."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def piece_model(folder: str | None = None) -> str:
    """Path of the piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores its text (null for a null text)."""
    pieces = load_pieces(piece_model())
    encoded = encode_documents(documents(spark, base_dir).select("doc_id", "text"), pieces, restored_col="restored")
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "restored")


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a tenth of the documents so that their words resemble the benchmark's; see ``resample_towards``."""
    return resample_towards(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove every 100-byte passage that already stands earlier in the documents; see ``remove_repeated_passages``."""
    return remove_repeated_passages(documents(spark, base_dir))
