"""Near-duplicate documents by bottom-k MinHash sketches from one hash function.

1. *Sketch.*  Every distinct word shingle of a text is hashed once; the k
   smallest hashes are retained.  Texts with equal shingle sets collapse to
   one representative, however many copies there are.
2. *Inverted lists.*  Two sets above the threshold share most retained
   values, so with each sketch ordered from rarest to most common value they
   share one near its start.  Only those starts are listed.  A passage that
   thousands of documents quote is common, hence not at the start, and
   draws no unrelated documents together.
3. *Candidate groups* are the connected components of documents that share a
   listed value.  Each list adds one edge per member, never all pairs.
4. *Filter and verify.*  Within a group the two sketches' union estimates the
   Jaccard similarity; pairs that may reach the threshold are confirmed on
   their full shingle sets.  Groups are cut into blocks of bounded size and
   handled block against block; a task returns a spanning forest of its
   links, so output stays linear in the number of documents.

The only approximate step is how many retained values a similar pair must
share; its bound lets a pair at exactly the threshold slip with a
probability of ``MISS``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigfuse.llm.common import slices
from sigfuse.operators._shipping import ship_by_value
from sigfuse.operators.components import connected_components
from sigfuse.session import new_work_dir, write_and_read

ship_by_value(__name__)

MISS = 1e-9
#: Most documents and most shingles in one block of a candidate group.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 500_000

_WORDS: dict[bytes, int] = {}


def _word_hash(word: bytes) -> int:
    h = _WORDS.get(word)
    if h is None:
        if len(_WORDS) > 200_000:
            _WORDS.clear()
        h = _WORDS[word] = xxhash.xxh3_64_intdigest(word)
    return h


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text.

    Words are runs of non-white-space with A-Z lower-cased.  A text with
    fewer than ``width`` words is one shingle; null or blank text has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.int64)
    h = np.fromiter(map(_word_hash, words), np.uint64, len(words))
    width = min(width, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for j in range(width):
        out = (out ^ h[j:j + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out.view(np.int64))


def overlap_floor(size: int, threshold: float, miss: float = MISS) -> int:
    """Fewest shared values that ``size`` draws from a union of that similarity show, but for ``miss``."""
    tail, c = 0.0, 0
    while c < size:
        tail += math.comb(size, c) * threshold ** c * (1 - threshold) ** (size - c)
        if tail > miss:
            return c
        c += 1
    return size


def _sketches(docs: DataFrame, width: int, retained: int) -> DataFrame:
    schema = "id long, n_shingles long, set_a long, set_b long, sketch array<long>"

    def sketch(batches):
        for b in slices(batches):
            sets = [shingle_hashes(t, width) for t in b.column(1).to_pylist()]
            kept = [s[:retained] for s in sets]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in kept])]).astype(np.int32)
            values = np.concatenate([*kept, np.zeros(0, np.int64)])
            squares = [np.add.reduce(s * s ^ (s >> 7)) if len(s) else 0 for s in sets]
            yield pa.RecordBatch.from_arrays([
                b.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(np.add.reduce(s)) if len(s) else 0 for s in sets], pa.int64()),
                pa.array([int(x) for x in squares], pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                names=["id", "n_shingles", "set_a", "set_b", "sketch"])

    return docs.mapInArrow(sketch, schema)


def _candidate_groups(sets: DataFrame, threshold: float, retained: int, work: str) -> DataFrame:
    """(id, group) of the sets that share a rare retained value with another one."""
    values = sets.select("id", "n_shingles", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("df")).filter("df > 1")
    need = F.least(F.lit(overlap_floor(retained, threshold)), F.ceil(F.col("n_shingles") * threshold))
    own = Window.partitionBy("id")
    # Values that no other set retains come first in a set's order; they need no rows here, only their number.
    starts = (values.join(shared, "value")
              .withColumn("place", F.row_number().over(own.orderBy("df", "value"))
                          + F.col("kept") - F.count("*").over(own))
              .filter(F.col("place") <= F.col("kept") - need + 1).select("id", "value"))
    starts = write_and_read(starts, f"{work}/starts")
    first = starts.groupBy("value").agg(F.min("id").alias("dst"), F.count("*").alias("n")).filter("n > 1")
    edges = starts.join(first, "value").select(F.col("id").alias("src"), "dst")
    return connected_components(edges).select("id", F.col("component").alias("group"))


def _links_among(sets: list[np.ndarray], percent: int, retained: int, floors: np.ndarray) -> list[tuple[int, int]]:
    """Spanning forest, as index pairs, of the pairs with 100 * shared >= percent * united."""
    def shared(parts):
        values = np.concatenate(parts)
        rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        _, column, count = np.unique(values, return_inverse=True, return_counts=True)
        use = count[column] > 1
        rows, column = rows[use], np.unique(column[use], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        rows, column = rows[order], column[order]
        both = np.zeros((len(parts), len(parts)), np.float32)
        top = int(column[-1]) + 1 if len(column) else 0
        for at in range(0, top, 2048):
            lo, hi = np.searchsorted(column, [at, at + 2048])
            block = np.zeros((len(parts), min(2048, top - at)), np.float32)
            block[rows[lo:hi], column[lo:hi] - at] = 1
            both += block @ block.T
        np.fill_diagonal(both, [len(p) for p in parts])
        return both.astype(np.int64)

    kept = [s[:retained] for s in sets]
    # Both sketches are complete up to the smaller of their ends: there they sample the union.
    ends = np.array([k[-1] if len(s) > retained else np.iinfo(np.int64).max for s, k in zip(sets, kept)])
    below = np.array([np.searchsorted(k, np.minimum(ends, e), side="right") for k, e in zip(kept, ends)])
    overlap = shared(kept)
    sampled = below + below.T - overlap
    maybe = overlap >= floors[np.minimum(sampled, len(floors) - 1)]
    np.fill_diagonal(maybe, False)
    left = np.flatnonzero(maybe.any(axis=1))
    if not len(left):
        return []
    full = shared([sets[i] for i in left])
    size = np.diag(full)
    linked = (100 * full >= percent * (size[:, None] + size[None, :] - full)) & maybe[np.ix_(left, left)]
    np.fill_diagonal(linked, True)
    label = np.arange(len(left))
    while True:
        nearer = np.where(linked, label[None, :], len(left)).min(axis=1)
        nearer = np.minimum(nearer, nearer[nearer])
        if (nearer == label).all():
            return [(int(left[i]), int(left[j])) for i, j in enumerate(label) if i != j]
        label = nearer


def _confirmed_links(docs: DataFrame, sets: DataFrame, groups: DataFrame, percent: int, retained: int, width: int) -> DataFrame:
    """(src, dst) links between representatives, confirmed on their full shingle sets."""
    members = groups.join(sets.select("id", "n_shingles"), "id")
    sizes = (members.groupBy("group").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
             .withColumn("blocks", F.ceil(F.greatest(F.col("n") / BLOCK_DOCS, F.col("total") / BLOCK_SHINGLES))))
    rows, shingles = sizes.filter("blocks = 1").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    packs = 1 + max(rows // BLOCK_DOCS, shingles // BLOCK_SHINGLES)
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    tasks = (groups.join(sizes.select("group", "blocks"), "group")
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .select("id", "group",
                     F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(packs))).otherwise(F.col("group")).alias("task"),
                     F.when(F.col("blocks") == 1, -1).otherwise(F.least(block, "other")).alias("low"),
                     F.when(F.col("blocks") == 1, -1).otherwise(F.greatest(block, "other")).alias("high")))
    floors = np.array([overlap_floor(n, percent / 100) for n in range(2 * retained + 1)])

    def full_sets(batches):
        for b in slices(batches):
            found = [shingle_hashes(t, width) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(found, pa.list_(pa.int64()))], names=["id", "hashes"])

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in frame.groupby("group", sort=False):
            ids = part["id"].to_numpy()
            found += [(ids[i], ids[j]) for i, j in _links_among(list(part["hashes"]), percent, retained, floors)]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    texts = docs.join(groups.select("id"), "id", "left_semi")
    return (texts.mapInArrow(full_sets, "id long, hashes array<long>").join(tasks, "id")
            .groupBy("task", "low", "high").applyInPandas(links, "src long, dst long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                    width: int = 5, retained: int = 64) -> DataFrame:
    """(id_col, n_shingles, component_id, kept) for every document.

    Documents are linked when they share at least ``percent`` per cent of
    their united ``width``-word shingles.  ``component_id`` is the smallest
    id reachable over links; ``kept`` marks that document.

    Null, empty or blank texts have no shingles and are linked with nothing.
    Equal texts always share a component.  Repeated rows of one id come back
    as often, with equal values.  A null id takes no part: its row has a null
    component and is kept.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    every = write_and_read(_sketches(docs, width, retained), f"{work}/sketches")
    same = ["n_shingles", "set_a", "set_b"]
    sets = (every.filter("n_shingles > 0 AND id IS NOT NULL").groupBy(*same)
            .agg(F.min("id").alias("id"), F.any_value("sketch").alias("sketch")))
    groups = _candidate_groups(sets, percent / 100, retained, work)
    links = write_and_read(_confirmed_links(docs, sets, groups, percent, retained, width), f"{work}/links")
    found = connected_components(links).select(F.col("id").alias("first_id"), "component")
    firsts = (every.filter("n_shingles > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min("id").alias("first_id"))
              .join(found, "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (every.drop("sketch").join(firsts, same, "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
