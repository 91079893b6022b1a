"""Draw documents that resemble a target corpus, by importance weights over hashed n-grams.

Every n-gram falls into one of a fixed number of hash buckets.  A bucket that
is commoner in the target than among all documents raises the weight of the
documents that use it.  Random noise of Gumbel's distribution on the weights
turns "take the highest scores" into a draw without replacement.

Texts are read in batches: a batch's texts are joined into one string with a
separator between them, one regular expression pass cuts out all words, and a
binary search over the texts' offsets tells which document a word belongs to,
so that n-grams across two documents are left out before buckets are counted.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.llm.common import slices
from sigfuse.operators._shipping import ship_by_value
from sigfuse.operators.numbering import dense_index
from sigfuse.session import new_work_dir, write_and_read

ship_by_value(__name__)

#: Words, in UTF-8 bytes with A-Z lower-cased: ASCII letters and digits, and everything beyond ASCII.
WORDS = re.compile(rb"([0-9a-z\x80-\xff]+)")
SEPARATOR = b"\n"


class _Hashes(dict):
    """crc32 of words, remembered up to a fixed number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        h = self[word] = crc32(word)
        return h


_HASHES = _Hashes()


def hashed_features(texts: list[bytes], order: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text; then, for every n-gram of 1 to ``order`` words, its text's number and its bucket."""
    parts = WORDS.split(SEPARATOR.join(texts).lower())  # gap, word, gap, word, ..., gap
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    words, starts = parts[1::2], ends[:-1:2]
    text_starts = np.cumsum([0, *(len(t) + len(SEPARATOR) for t in texts[:-1])])
    text_of = np.searchsorted(text_starts, starts, side="right") - 1
    hashes = list(map(_HASHES.__getitem__, words))
    owners, found = [text_of], [np.array(hashes, np.int64)]
    for n in range(2, order + 1):
        hashes = [crc32(b" " + w, h) for h, w in zip(hashes, words[n - 1:])]
        inside = text_of[:len(hashes)] == text_of[n - 1:]
        owners.append(text_of[:len(hashes)][inside])
        found.append(np.array(hashes, np.int64)[inside])
    return np.bincount(text_of, minlength=len(texts)), np.concatenate(owners), np.concatenate(found) % buckets


def _bytes_of(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def bucket_counts(texts: DataFrame, text_col: str = "text", order: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How often the features of all texts fall into each bucket.

    Each partition sends one count for each bucket; the driver receives
    ``buckets`` rows however many texts there are.
    """
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for b in slices(batches):
            total += np.bincount(hashed_features(_bytes_of(b.column(0)), order, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    parts = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long")
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to its share in the source, each count plus one."""
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample_towards(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 10,
                     order: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """(id_col, n_features, weight, score, rank) for every document.

    Of the documents with at least ``least_words`` words, ``percent`` per cent
    are drawn; ``rank`` counts them from 1 by falling score, ties to the
    smaller id, and is null for all others.  ``weight`` sums the gains of a
    document's features, repeats included; ``score`` adds noise that depends
    on the seed and the id alone, so reruns agree.

    Null, empty and wordless texts have no features and weight 0.  A null id
    takes part with the noise of an empty id and comes first in ties.
    Repeated rows take part one by one.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, order, buckets), bucket_counts(target, text_col, order, buckets))

    def weigh(batches):
        for b in slices(batches):
            texts = _bytes_of(b.column(1))
            words, owner, bucket = hashed_features(texts, order, buckets)
            # Sums of whole numbers below 2**53 are exact in doubles.
            weight = np.bincount(owner, weights=gains[bucket], minlength=len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(words), pa.array(np.bincount(owner, minlength=len(texts))),
                                              pa.array(weight)], names=["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = rows.mapInArrow(weigh, "id long, n_words long, n_features long, weight long").withColumn("score", F.col("weight") + noise)
    scored = write_and_read(scored, new_work_dir(docs.sparkSession, "resample") + "/scores")
    long_enough = scored.filter(F.col("n_words") >= least_words).withColumn("worst", -F.col("score"))
    drawn = percent * long_enough.count() // 100
    ranked = dense_index(long_enough, ["worst", "id"], out_col="rank")
    rank = F.when(F.col("rank") < drawn, F.col("rank") + 1)
    out = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return (ranked.select(*out, rank.alias("rank"))
            .unionByName(scored.filter(F.col("n_words") < least_words).select(*out, F.lit(None).cast("long").alias("rank"))))
