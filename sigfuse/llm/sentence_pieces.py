"""SentencePiece encoding and decoding by the best path through each word's lattice.

A text becomes words that begin with the blank mark; no piece crosses from
one word into the next, so each word is encoded by itself.  A word's lattice
has an edge for every substring that is a piece, and its encoding is the path
with the highest sum of piece scores.

The commonest words make up most of any corpus.  They are encoded once, by
Spark: their bounded-length substrings are exploded and joined to the piece
table, the edges are grouped by word, and a higher-order aggregate folds them
into the best path.  The result has a bounded number of rows and goes to
every task, which encodes whole texts in place; rarer words take the same
path search there.  Texts are never shuffled.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigfuse.llm.common import slices
from sigfuse.operators._shipping import ship_by_value

ship_by_value(__name__)

BLANK = "▁"
#: A word: blanks and what follows them up to the next blank.
WORDS = re.compile(" *[^ ]+| +")
#: Longest word and number of words that the common-word table takes.
TABLE_CHARS, TABLE_WORDS = 24, 150_000


@dataclass
class Pieces:
    """A piece vocabulary: scores by piece, ids by piece, text bytes by id."""

    scores: dict[str, float]
    ids: dict[str, int]
    data: list[bytes]
    byte_ids: list[int]

    @property
    def longest(self) -> int:
        return max(map(len, self.scores), default=0)

    def beginnings(self) -> dict[str, float]:
        """Every beginning of a piece, with its score if it is a piece itself and minus infinity if not."""
        found = {p[:i]: -np.inf for p in self.scores for i in range(1, len(p))}
        return found | self.scores

    def encode_word(self, word: str, beginnings: dict[str, float] | None = None) -> tuple[int, ...]:
        """Ids of the word's best path.  A character outside every piece becomes its UTF-8 bytes."""
        known = self.beginnings() if beginnings is None else beginnings
        n, never = len(word), -np.inf
        best, origin = [0.0] + [never] * n, [0] * (n + 1)
        for start in range(n):
            so_far, end = best[start], start + 1
            score = known.get(word[start:end])
            if score is None or score == never:
                # No other path enters the character, so any score will do.
                if so_far > best[end]:
                    best[end], origin[end] = so_far, start
            while score is not None:
                if so_far + score > best[end]:
                    best[end], origin[end] = so_far + score, start
                end += 1
                if end > n:
                    break
                score = known.get(word[start:end])
        out: list[int] = []
        while n:
            part = word[origin[n]:n]
            # In reverse, as the whole path is.
            out += [self.ids[part]] if part in self.ids else [self.byte_ids[b] for b in reversed(part.encode())]
            n = origin[n]
        return tuple(reversed(out))

    def decode(self, ids) -> str:
        """The text that was encoded."""
        return b"".join(map(self.data.__getitem__, ids)).decode("utf-8", "replace")[1:]


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model that has byte pieces.

    Models made by merging store merge ranks, not log-probabilities; by
    Zipf's law a piece of rank r has one near -ln r, which is used instead.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores, ids, data, byte_ids = {}, {}, [b""] * model.get_piece_size(), [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            data[i], byte_ids[int(piece[3:5], 16)] = bytes([int(piece[3:5], 16)]), i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) and BLANK not in piece.lstrip(BLANK):
            plain = piece.replace(BLANK, " ")
            scores[plain], ids[plain], data[i] = model.get_score(i), i, plain.encode()
    values = list(scores.values())
    if values and all(v == int(v) for v in values):
        scores = {p: -float(np.log(2 - v)) for p, v in scores.items()}
    return Pieces(scores, ids, data, byte_ids)


def common_words(docs: DataFrame, pieces: Pieces, text_col: str = "text", words: int = TABLE_WORDS) -> DataFrame:
    """(word, ids) of the commonest words that pieces cover, encoded through the relational lattice."""
    spark: SparkSession = docs.sparkSession
    table = spark.createDataFrame([(p, s, pieces.ids[p]) for p, s in pieces.scores.items()] or [], "piece string, score double, id int")
    counted = (docs.select(F.explode(F.split(text_col, " ")).alias("word")).filter(F.length("word").between(1, TABLE_CHARS - 1))
               .groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).select(F.concat(F.lit(" "), "word").alias("word"))
               .repartition(1 + words // 5_000, "word"))  # few bytes but much work, so not left to one task
    edges = (counted.withColumn("start", F.explode(F.sequence(F.lit(0), F.length("word") - 1)))
             .withColumn("end", F.explode(F.expr(f"sequence(start + 1, least(length(word), start + {max(1, pieces.longest)}))")))
             .withColumn("piece", F.expr("substring(word, start + 1, end - start)"))
             .join(F.broadcast(table), "piece"))  # the vocabulary, whose size the model file fixes
    lattices = edges.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("end", "start", "score", "id"))).alias("edges"))
    # best[i]: score and ids of the best path to position i, null where none leads.
    return lattices.select("word", F.expr("""
        aggregate(edges,
            transform(sequence(0, length(word)), i -> IF(i = 0, named_struct('score', 0D, 'ids', CAST(array() AS array<int>)), NULL)),
            (best, e) -> IF(best[e.start] IS NOT NULL AND (best[e.end] IS NULL OR best[e.start].score + e.score > best[e.end].score),
                transform(best, (b, i) -> IF(i = e.end, named_struct('score', best[e.start].score + e.score, 'ids', array_append(best[e.start].ids, e.id)), b)),
                best),
            best -> best[length(word)].ids)""").alias("ids")).filter("ids IS NOT NULL")


def encode_documents(docs: DataFrame, pieces: Pieces, text_col: str = "text", ids_col: str = "piece_ids",
                     restored_col: str | None = None) -> DataFrame:
    """``docs`` with ``ids_col``, the piece ids of every whole text.

    A null text has null ids, an empty one none.  Every other text, whatever
    its characters, is restored exactly by ``decode_documents``;
    ``restored_col`` names a column that says so for each row (null for null).
    """
    known = {r.word: tuple(r.ids) for r in common_words(docs, pieces, text_col).collect()}  # TABLE_WORDS rows at most
    shared = docs.sparkSession.sparkContext.broadcast((pieces, known))
    at = docs.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, common = shared.value
        beginnings, rare = pieces.beginnings(), {}

        def ids(word: str) -> tuple[int, ...]:
            found = common.get(word) or rare.get(word)
            if found is None:
                if len(rare) > 100_000:
                    rare.clear()
                found = pieces.encode_word(word, beginnings)
                if len(word) < 100:
                    rare[word] = found
            return found

        # Few rows at a time: the ids of a batch take more room than its texts.
        for b in slices(batches):
            texts = b.column(at).to_pylist()
            found = [None if t is None else np.fromiter(chain.from_iterable(map(ids, WORDS.findall(" " + t) if t else ())), np.int32) for t in texts]
            more = [pa.array(found, pa.list_(pa.int32()))]
            if restored_col:
                more.append(pa.array([None if t is None else pieces.decode(x.tolist()) == t for t, x in zip(texts, found)], pa.bool_()))
            yield pa.RecordBatch.from_arrays([*b.columns, *more], names=names)

    schema = T.StructType([*docs.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    if restored_col:
        schema = schema.add(restored_col, T.BooleanType())
    names = schema.names
    return docs.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, pieces: Pieces, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with ``text_col``, the text that the ids stand for; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else shared.value.decode(x))

    return encoded.withColumn(text_col, decode(ids_col))
