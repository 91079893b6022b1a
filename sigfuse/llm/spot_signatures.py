"""Document fingerprints from spot signatures.

Common words such as "the" or "und" stand everywhere in running prose but
hardly in menus, tables and other surroundings of a text.  Each one anchors a chain:
the next content words after it.  The set of a text's chains is its
fingerprint; two fingerprints are compared by Jaccard similarity, and their
lengths alone rule most unlike pairs out.

Everything here is a column expression, so a job needs no shuffle of its own
to fingerprint a table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
ANCHORS = ("the of and to in is that for it was on with by this from be are as at or an "
           "der die das und zu den dem mit von ist auf im sich nicht ein eine für "
           "le les de des du et un une est que en pour pas avec sur dans par "
           "el la los las del y por con se su lo al como para").split()


def signatures(text: Column, chain: int = 3, anchors: list[str] = ANCHORS) -> Column:
    """Sorted distinct hashes (array<int>) of a text's chains of up to ``chain`` content words.

    Case and everything but letters and digits are ignored.  A text without
    any chain is one signature by itself; a null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # What stands between two anchors; neighbouring anchors share a blank, hence the lookahead.
    runs = F.split(plain, f" (?:{'|'.join(anchors)})(?= )")
    words = F.transform(runs, lambda r: F.filter(F.split(r, " "), lambda w: w != ""))
    # An anchor right before another one begins the same chain, so empty runs can go.
    words = F.filter(F.slice(words, 2, 1 << 30), lambda r: F.size(r) > 0)

    # Binding the runs to a lambda variable has them split once, not once for each anchor.
    holder = F.transform(F.array(words), lambda w: _chains(w, chain))
    found = F.array_sort(F.array_distinct(F.flatten(holder)))
    return F.when(text == "", F.array().cast("array<int>")).when(F.size(found) == 0, F.array(F.hash(text))).otherwise(found)


def _chains(words: Column, chain: int) -> Column:
    # A chain skips anchors inside it, so it may span as many runs as it has words.
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.size(words))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.hash(F.slice(F.flatten(F.slice(words, i, F.lit(chain))), 1, chain)))


def fingerprint(signed: Column) -> Column:
    """Short text that is equal for equal signature sets."""
    return F.md5(F.array_join(signed.cast("array<string>"), ","))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1; two empty sets are alike.

    The shorter set's share of the longer one bounds the similarity.  Pairs
    whose bound is under ``least`` give 0 without a comparison.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (F.when(longer == 0, F.lit(1.0)).when((shorter == 0) | (shorter < least * longer), F.lit(0.0))
            .otherwise(shared / (shorter + longer - shared)))
