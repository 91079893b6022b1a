"""Mix sources to target weights by cutting a random order of each source at its word budget.

Every document gets a hash-random key.  Equal ranges of that key cut each
source, however large, into slices of similar size; slice totals give each
slice its offset, and a running sum inside the slice completes the
distributed prefix sum.  A source whose budget exceeds its size repeats in
full epochs, and the last epoch is cut where the budget ends.  Only ids,
keys and sizes are shuffled, never texts.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigfuse.llm.common import WORD

#: Documents that one slice of the key range holds on average.
SLICE_DOCS = 20_000


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
                   most_epochs: float) -> dict[str | None, float]:
    """Words each source should give: ``total`` by weight, none above ``most_epochs`` times its size.

    What a capped source cannot take goes to the others by weight, until none is above its cap.
    """
    targets: dict[str | None, float] = {}
    open_, left = dict(weights), min(total, most_epochs * sum(sizes.values()))
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > most_epochs * sizes[s]]
        for s in full or list(open_):
            targets[s] = most_epochs * sizes[s] if full else open_[s] * unit
        for s in full:
            left -= targets[s]
            del open_[s]
        if not full:
            break
    return targets


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_epochs: int = 2,
                seed: int = 17) -> DataFrame:
    """(id_col, size, source_size, target, taken, copies) for every document.

    ``size`` counts words; ``taken`` is how many of them the mix takes,
    repeats included.  ``copies`` counts the epochs that take the document,
    among them the one whose budget ends inside it.  Sources in order of
    their code points, null last, weigh ``weights`` over and over, and
    together give ``share`` times all words.

    Null and blank texts have size 0 and take 0.  Null is a source of its
    own.  Repeated rows count as often as they occur.  The same rows and
    seed give the same mix.  The per-source totals (one row for each source)
    pass through the driver to set the targets.
    """
    rows = docs.select(
        F.col(id_col), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col)).alias("key"))
    totals = {r.source: (r.words, r.docs) for r in
              rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()}
    # Python orders strings by code point.
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = {s: totals[s][0] for s in order}
    targets = source_targets(sizes, dict(zip(order, cycle(weights))), share * sum(sizes.values()), most_epochs)
    per_source = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in order], "source string, source_size long, target double")

    bits = max(1, (max([n for _, n in totals.values()], default=0) // SLICE_DOCS).bit_length())
    sliced = rows.withColumn("slice", F.shiftright("key", 64 - bits))
    offsets = (sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
               .withColumn("offset", F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words"))
               .select(F.col("source").alias("of"), F.col("slice").alias("at"), "offset"))
    inside = Window.partitionBy("source", "slice").orderBy("key", id_col, "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("start")
    placed = (sliced.select(id_col, "size", "source", "slice", start)
              .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
              .withColumn("start", F.col("start") + F.col("offset")).drop("of", "at", "offset")
              .join(per_source.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.lit(0), F.least("size", budget - epochs * F.col("source_size") - F.col("start")))
    return placed.select(id_col, "size", "source_size", "target", (epochs * F.col("size") + last).cast("long").alias("taken"),
                         (epochs + (last > 0).cast("int")).cast("int").alias("copies"))
