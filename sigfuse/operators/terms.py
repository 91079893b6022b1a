"""Which terms of a list occur in each text, for term lists of any size.

An Aho-Corasick automaton finds all terms in one pass over a text.  A short
list is sent to where the texts are read.  A long one is cut into blocks of
bounded size: every share of the texts meets every block once, and each such
pair builds the block's automaton and reads its texts with it.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.operators._shipping import ship_by_value

ship_by_value(__name__)

#: Most terms that are sent to every task, and most terms in one automaton of a longer list.
SHORT_LIST, BLOCK_TERMS = 10_000, 200_000
#: Characters of text in a share; more where a block's terms are long, so that building its automaton stays the smaller part.
SHARE_CHARS, CHARS_PER_TERM_CHAR = 1_000_000, 10


def _automaton(terms, levels):
    found = ahocorasick.Automaton()
    for number, (term, level) in enumerate(zip(terms, levels)):
        found.add_word(term, (number, level == "high"))
    found.make_automaton()
    return found


def _count(texts: pd.DataFrame, automaton) -> pd.DataFrame:
    """Distinct terms of both levels in each text; null texts hold none."""
    hits = np.zeros((len(texts), 2), np.int32)
    if len(automaton):
        for row, text in enumerate(texts["text"]):
            if isinstance(text, str):
                for _, high in {value for _, value in automaton.iter(text)}:
                    hits[row, 0 if high else 1] += 1
    return pd.DataFrame({"id": texts["id"], "high_hits": hits[:, 0], "medium_hits": hits[:, 1]})


def count_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, high_hits, medium_hits) for every row of ``texts`` (id, text).

    ``terms`` has unique, non-empty terms and their ``level``, high or medium.
    Upper and lower case differ.  Rows of one id must have equal texts; a
    long list returns them as one.
    """
    schema = "id long, high_hits int, medium_hits int"
    number, length = terms.agg(F.count("*"), F.coalesce(F.sum(F.length("term")), F.lit(0))).first()
    if number <= SHORT_LIST:
        listed = [(r.term, r.level) for r in terms.select("term", "level").collect()]

        def scan(batches):
            automaton = _automaton(*zip(*listed)) if listed else ()
            for part in batches:
                yield _count(part, automaton)

        return texts.select("id", "text").mapInPandas(scan, schema)

    blocks = -(-number // BLOCK_TERMS)
    chars = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    shares = 1 + chars // max(SHARE_CHARS, CHARS_PER_TERM_CHAR * length // blocks)

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(int(n - 1))))

    dealt = (texts.select("id", "text").distinct()
             .select("id", "text", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int").alias("share"), every(blocks).alias("block")))
    listed = terms.select("term", "level", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"), every(shares).alias("share"))

    def meet(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return _count(some, _automaton(block["term"], block["level"]) if len(some) else ())

    found = dealt.groupBy("share", "block").cogroup(listed.groupBy("share", "block")).applyInPandas(meet, schema)
    return found.groupBy("id").agg(*[F.sum(c).cast("int").alias(c) for c in ("high_hits", "medium_hits")])
