"""Language identification by compression with one dictionary per language.

A text compresses best with a dictionary of its own language.  For each
language a zstandard raw-content dictionary is filled with slices of labelled
texts; a new text is encoded with every dictionary, and the smallest total
names the language.  Long texts are encoded in pieces, each from a fresh
start, so that the dictionary rather than the text's own beginning decides.
"""

from __future__ import annotations

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigfuse.operators._shipping import ship_by_value

ship_by_value(__name__)

SLICE_CHARS, PIECE_BYTES, LEVEL = 500, 4096, 3
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
LETTER = regex.compile(r"\p{L}")


def letters_only(text: str | None) -> str:
    """Lower-cased words of letters with single blanks between them; empty if there is no letter."""
    text = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return text if LETTER.search(text) else ""


def language_samples(texts: DataFrame, text_col: str = "text", lang_col: str = "lang", slices: int = 200) -> dict[str, bytes]:
    """Dictionary content per language, commonest language first.

    Uses a hash-random slice from each of at most ``slices`` different texts
    per language (about 100 kB), so copies of one text count once.  Rows
    without text or language are skipped.
    """
    rows = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    rows = rows.withColumn("order", F.xxhash64("text"))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").agg(F.count_distinct("order").alias("count")).collect()}  # a row for each language
    if not counts:
        return {}
    number = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])[F.col("lang")]
    start = 1 + F.pmod("order", F.greatest(F.lit(1), F.length("text") - SLICE_CHARS))
    draw = rows.select("lang", "order", number.alias("count"), F.substring("text", start, F.lit(SLICE_CHARS)).alias("part"))
    chance = (F.col("order").cast("double") / F.lit(2.0 ** 64) + 0.5) * F.col("count")
    # The filter leaves about twice the wanted texts, however large a language is, before any row moves.
    few = (draw.filter(chance <= 2 * slices + 20).dropDuplicates(["lang", "order"])
           .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
           .filter(F.col("place") <= slices))
    parts: dict[tuple[int, str], list[str]] = {}
    for r in few.select("lang", "count", "place", "part").orderBy("lang", "place").collect():
        parts.setdefault((-r["count"], r.lang), []).append(letters_only(r.part))
    return {lang: " ".join(parts[_, lang]).encode() for _, lang in sorted(parts)}


def encoded_sizes(text: str, encoders: list) -> list[int]:
    """Bytes that each encoder needs for the whole text."""
    data = text.encode()
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    return [sum(len(e.compress(p)) for p in pieces) for e in encoders]


def identify_language(docs: DataFrame, samples: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text",
                      least_margin: float = 0.02) -> DataFrame:
    """(id_col, lang_pred, score, rejected) for every document.

    ``score`` is the margin: the share of bytes that the best dictionary
    saves over the second best, 0 to 1.  ``rejected`` marks margins under
    ``least_margin``; ``lang_pred`` still names the best guess.  Ties go to
    the language with more labelled texts.  Texts that are null or have no
    letter are ``und`` with score 0, rejected; so is every text when there
    are no samples.  Each row gives one row; other columns are ignored.
    """
    def identify(batches):
        encoders = []
        for content in samples.values():
            # Content under eight bytes is no dictionary to zstandard.
            known = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            encoders.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False))
        names = list(samples)
        for b in batches:
            out = []
            for text in b.column(1).to_pylist():
                text = letters_only(text)
                if not text or not names:
                    out.append(("und", 0.0, True))
                    continue
                sizes = encoded_sizes(text, encoders)
                best = min(range(len(sizes)), key=sizes.__getitem__)
                second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
                margin = 1 - sizes[best] / second
                out.append((names[best], margin, margin < least_margin))
            lang, score, rejected = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                              pa.array(rejected, pa.bool_())], names=[id_col, "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias(text_col))
    return rows.mapInArrow(identify, f"`{id_col}` long, lang_pred string, score double, rejected boolean")
