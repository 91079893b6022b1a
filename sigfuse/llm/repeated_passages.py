"""Removal of every passage that already stands earlier in the corpus, by suffix arrays.

A byte goes if a string of ``length`` bytes that covers it also starts earlier.
Equal strings must meet in one suffix array, wherever their documents lie:

1. *Anchors.*  Among the short byte strings inside a window of ``length`` bytes
   the one with the smallest hash is its anchor.  Equal windows have equal
   anchors.  Neighbouring windows mostly share theirs, so a text falls into
   excerpts of a few dozen windows each, known by their anchor.
2. *Repeats.*  Anchors that occur once are done with.  Excerpts that equal an
   earlier one are repeated in full, so however many copies there are, one
   of each goes on; and only where its anchor also stands in another context.
3. *Suffix arrays.*  Those excerpts are dealt by anchor over shards of bounded
   size.  Each shard leaves out excerpts whose surroundings of the anchor stand
   nowhere else, sorts the suffixes of the others by induction, and long common
   prefixes of neighbours show which windows started earlier.
4. *Cut.*  Each document loses the union of its repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigfuse.llm.common import slices
from sigfuse.llm.suffix_arrays import repeated_places
from sigfuse.operators._shipping import ship_by_value
from sigfuse.session import new_work_dir, write_and_read

ship_by_value(__name__)

#: Bytes in the strings that anchors are chosen from; a power of two.
GRAM = 32
#: Windows looked at together, and bytes of excerpts in one suffix array.
SEGMENT, SHARD_BYTES = 1 << 20, 1 << 20
#: Kinds of windows, by the place of their anchor, that are looked up before suffixes are sorted.
KINDS = 4
#: A document is named by its id and, as ids may repeat, the checksum of its text; ``start`` is the place of a window in it.
WINDOW = ["doc", "sum", "start"]


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    h, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        h = h[:-size] * np.uint64(0x9E3779B97F4A7C15) + h[size:]
        h ^= h >> np.uint64(31)
        size *= 2
    return h * np.uint64(0xD6E8FEB86659FD93)


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """Least value among each place and the ``width`` - 1 after it."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - width + size], values[width - size:])


def excerpts(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Excerpts of joined texts: text number, first window, windows, anchor, hash of the excerpt, folded.

    ``bounds`` has the start of each text and the end of the last.  Successive
    excerpts with equal anchors, as runs of one letter give, are folded into one.
    """
    for low in range(0, len(data) - length + 1, SEGMENT):
        part = data[low:low + SEGMENT + length - 1]
        windows = len(part) - length + 1
        h = _gram_hashes(part)
        # The low bits hold the place, so the leftmost of equal hashes is least.
        place = _least_within(h >> np.uint64(24) << np.uint64(24) | np.arange(len(h), dtype=np.uint64), length - GRAM + 1) & np.uint64(0xFFFFFF)
        edges = np.concatenate([bounds, bounds[1:] - length + 1]) - low
        starts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1, edges[(edges > 0) & (edges < windows)]]))
        text = np.searchsorted(bounds, starts + low, side="right") - 1
        whole = starts + low + length <= bounds[text + 1]
        anchor = h[place[starts].astype(np.int64)]
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~whole[1:] | ~whole[:-1]])
        firsts = np.flatnonzero(new)
        ends, folded = np.append(starts[firsts[1:]], windows), np.diff([*firsts, len(starts)]) > 1
        keep = whole[firsts]
        text, first, ends = text[firsts][keep], starts[firsts][keep], ends[keep]
        view = memoryview(part)
        hashes = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(first.tolist(), (ends + length - 1).tolist())]
        yield (text, first + low - bounds[text], ends - first, anchor[firsts][keep].view(np.int64),
               np.array(hashes, np.uint64).view(np.int64), folded[keep])


def _find_excerpts(docs: DataFrame, length: int) -> DataFrame:
    names = ["anchor", "excerpt", *WINDOW, "windows", "folded"]

    def find(batches):
        for b in batches:
            texts = b.column(1).cast(pa.large_binary())
            _, offsets, data = texts.buffers()
            bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
            if not len(texts) or bounds[-1] - bounds[0] < length:
                continue
            data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
            bounds = bounds - bounds[0]
            sums = np.array([crc32(data[i:j]) for i, j in zip(bounds[:-1], bounds[1:])])
            docs = b.column(0).to_numpy()
            for text, start, windows, anchor, excerpt, folded in excerpts(data, bounds, length):
                columns = [anchor, excerpt, docs[text], sums[text], start, windows, folded]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return docs.select("doc", "text").mapInArrow(find, "anchor long, excerpt long, doc long, sum long, start long, windows long, folded boolean")


def _repeats(found: DataFrame, length: int) -> DataFrame:
    """Excerpts that repeat an earlier one (``again``), and those whose anchor stands in several contexts."""
    anchor = Window.partitionBy("anchor")
    equal = Window.partitionBy("anchor", "excerpt").orderBy(*WINDOW)
    place = F.struct(*WINDOW)
    rows = (found.withColumn("mixed", F.col("folded") | (F.min("excerpt").over(anchor) != F.max("excerpt").over(anchor)))
            .withColumn("first", F.first(place).over(equal)).withColumn("turn", F.row_number().over(equal))
            .withColumn("again", F.col("first") != place).filter(F.col("again") | (F.col("mixed") & (F.col("turn") == 1))))
    size = F.when(~F.col("again"), F.col("windows") + length - 1)
    return rows.select("anchor", *WINDOW, "windows", "again", F.coalesce(F.sum(size).over(anchor), F.lit(0)).alias("anchor_bytes"))


def may_share(parts: list[bytes], length: int) -> np.ndarray:
    """For each excerpt whether one of its windows may stand in another one as well; no is certain.

    Equal windows have their anchor at the same place, so all windows with
    theirs in a certain range have a long string around it in common.
    """
    sizes = np.array([len(p) for p in parts], np.int64)
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends, spare = np.cumsum(sizes), length - GRAM
    if not len(parts):
        return np.zeros(0, bool)
    h = _gram_hashes(data) >> np.uint64(24)

    def anchors(windows: np.ndarray) -> np.ndarray:
        return windows + h[windows[:, None] + np.arange(spare + 1)].argmin(1)

    at = anchors(ends - sizes)
    # Folded excerpts have their anchor at several places: they stay, and so do all with that anchor.
    maybe = np.isin(h[at], h[at[at != anchors(ends - length)]])
    power = np.cumprod(np.append(np.uint64(1), np.full(len(data), 0x9E3779B97F4A7C15, np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * power[:-1]))
    cuts = np.linspace(0, spare + 1, KINDS + 1).astype(np.int64)
    for least, most in zip(cuts[:-1], cuts[1:] - 1):  # bytes of a window before its anchor
        low, high = at - least, at + GRAM + spare - most
        inside = np.flatnonzero((low >= ends - sizes) & (high <= ends))
        low, high = low[inside], high[inside]
        _, which, count = np.unique((sums[high] - sums[low]) * power[len(data) - low], return_inverse=True, return_counts=True)
        maybe[inside[count[which] > 1]] = True
    return maybe


def _sorted_repeats(docs: DataFrame, repeats: DataFrame, length: int, shard_bytes: int, work: str) -> DataFrame:
    """(doc, sum, start, stop) of the repeats among the excerpts whose anchor stands in several contexts.

    Where an anchor has too many contexts for one shard, each of its windows
    is compared by its own 128-bit hash instead.  Windows that come again in
    their own excerpt, as in lines repeated one after another, are settled there.
    """
    chosen = repeats.filter("NOT again").withColumn("crowded", F.col("anchor_bytes") > shard_bytes)
    total = chosen.filter("NOT crowded").agg(F.coalesce(F.sum(F.col("windows") + length - 1), F.lit(0))).first()[0]
    shards = 1 + total // shard_bytes
    wanted = chosen.groupBy("doc", "sum").agg(F.collect_list(F.struct("anchor", "start", "windows", "crowded")).alias("wanted"))

    def cut(batches):
        for b in slices(batches, 100):
            rows = []
            for doc, total, text, wanted in zip(*(c.to_pylist() for c in b.columns)):
                text = text.encode()
                for w in wanted:
                    start, end = w["start"], w["start"] + w["windows"]
                    if w["crowded"]:
                        first, again = {}, []
                        for i in range(start, end):
                            if first.setdefault(xxhash.xxh3_128_digest(text[i:i + length]), i) != i:
                                again.append((i, i + length))
                        rows += [(None, doc, total, i, None, digest) for digest, i in first.items()]
                        rows += [(None, doc, total, i, stop, None) for i, stop in joined_spans(again)]
                    else:
                        rows.append((w["anchor"] % shards, doc, total, start, None, text[start:end + length - 1]))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())],
                                             names=["shard", *WINDOW, "stop", "bytes"])

    def sort(frame: pd.DataFrame) -> pd.DataFrame:
        # Repeated rows of one document are one occurrence.
        frame = frame.drop_duplicates(WINDOW).sort_values(WINDOW)
        frame = frame[may_share(frame["bytes"].tolist(), length)]
        sizes = np.array([len(b) for b in frame["bytes"]], np.int64)
        offsets = np.cumsum(sizes) - sizes
        again = repeated_places(frame["bytes"].tolist(), length)
        part = np.searchsorted(offsets, again, side="right") - 1
        new = np.concatenate([[True], (np.diff(again) != 1) | (np.diff(part) != 0)])[:len(again)]
        firsts = np.flatnonzero(new)
        lasts = np.append(firsts[1:], len(again))[:len(firsts)] - 1
        rows = frame.iloc[part[firsts]]
        shift = rows["start"].to_numpy() - offsets[part[firsts]]
        return pd.DataFrame({"doc": rows["doc"].to_numpy(), "sum": rows["sum"].to_numpy(), "start": again[firsts] + shift,
                             "stop": again[lasts] + shift + length})

    texts = docs.withColumn("sum", F.crc32(F.col("text").cast("binary"))).join(wanted, ["doc", "sum"]).select("doc", "sum", "text", "wanted")
    pieces = write_and_read(texts.mapInArrow(cut, "shard long, doc long, sum long, start long, stop long, bytes binary"), f"{work}/excerpts")
    found = pieces.filter("shard IS NOT NULL").drop("stop").groupBy("shard").applyInPandas(sort, "doc long, sum long, start long, stop long")
    found = found.unionByName(pieces.filter("stop IS NOT NULL").select(*WINDOW, "stop"))
    hashed, place = pieces.filter("shard IS NULL AND bytes IS NOT NULL").drop("stop"), F.struct(*WINDOW)
    earliest = hashed.groupBy("bytes").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    return found.unionByName(hashed.join(earliest, "bytes").filter(place != F.col("first")).select(*WINDOW, (F.col("start") + length).alias("stop")))


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                             shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(id_col, n_bytes, n_removed, n_spans, kept_sha256, spans) for every document.

    Texts are taken as UTF-8 bytes.  Each byte that a string of ``length``
    bytes covers goes if that string also starts earlier: in a document with a
    smaller id, or before it in the same one.  All is judged on the texts as
    they came.  ``spans`` lists the removed runs as (start, stop).

    Null texts count as empty; texts under ``length`` bytes stay whole.  Null
    ids come before all others.  Different texts with one id are documents of
    their own, in an order that depends on their texts; equal rows are one
    document and come back as often, with equal values.  Other columns are
    ignored.  ``length`` must exceed ``GRAM``.
    """
    work = new_work_dir(docs.sparkSession, "repeated-passages")
    docs = docs.select(F.col(id_col).cast("long").alias(id_col), F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63)).alias("doc"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    repeats = write_and_read(_repeats(_find_excerpts(docs, length), length), f"{work}/repeats")
    sorted_ = write_and_read(_sorted_repeats(docs, repeats, length, shard_bytes, work), f"{work}/sorted")
    copies = repeats.filter("again").select("doc", "sum", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop"))
    spans = copies.unionByName(sorted_).groupBy("doc", "sum").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches):
        for b in slices(batches):
            out = []
            for text, spans in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                text, kept, at = text.encode(), hashlib.sha256(), 0
                spans = joined_spans([(s["start"], s["stop"]) for s in spans or ()])
                for start, stop in spans:
                    kept.update(text[at:start])
                    at = stop
                kept.update(text[at:])
                out.append((len(text), sum(j - i for i, j in spans), len(spans), kept.hexdigest(), [{"start": i, "stop": j} for i, j in spans]))
            n, removed, runs, digest, lists = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digest, pa.string()),
                 pa.array(lists, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                names=[id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    texts = docs.withColumn("sum", F.crc32(F.col("text").cast("binary"))).join(spans, ["doc", "sum"], "left").select(id_col, "text", "spans")
    return texts.mapInArrow(cut, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: long, stop: long>>")
