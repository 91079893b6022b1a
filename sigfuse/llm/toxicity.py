"""Toxic spans by a linear-chain conditional random field.

Each word is in one of two states, clean or toxic.  What a word looks like
(the word, its beginnings and its ending) and the state before it decide its
state; forward-backward gives every word its marginal probability.  Runs of
likely toxic words are the offending spans, and the likeliest word, passed
through a calibration, is the document's score.

Labels come per document, not per word, so words are labelled first: a form
is toxic when it stands in far more different contexts in toxic documents than in
clean ones.  Contexts, not occurrences, are counted because copies of one
toxic document repeat all its harmless words too.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.operators._shipping import ship_by_value

ship_by_value(__name__)

WORDS = re.compile(r"\w+")
#: Words that are tagged together; a text is a sequence of such segments.
SEGMENT = 32
SLOTS = 1 << 18


def forms(word: str) -> list[str]:
    """What the model sees of a word: itself, its beginnings and its ending."""
    return [word, "^" + word[:4], "^" + word[:5], word[-4:] + "$"]


def codes(words: list[str]) -> np.ndarray:
    """Hashes of each word's forms, a row for each word."""
    flat = (zlib.crc32(f.encode("utf-8", "surrogatepass")) for w in words for f in forms(w))
    return np.fromiter(flat, np.uint32, 4 * len(words)).reshape(-1, 4)


def marginals(lean: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over segments of words.

    ``lean[s, t]`` is how much word t of segment s leans to toxic; ``moves``
    scores the step from one state to the next.  Returns the probability of
    toxic per word and the expected number of each step.
    """
    n, length = lean.shape
    seen = np.stack([np.ones_like(lean), np.exp(np.clip(lean, -30, 30))], axis=2)
    step = np.exp(moves)
    forward, backward = np.empty_like(seen), np.ones_like(seen)
    forward[:, 0] = seen[:, 0] * [1, step[0, 1] / step[0, 0]]
    forward[:, 0] /= forward[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        forward[:, t] = (forward[:, t - 1] @ step) * seen[:, t]
        forward[:, t] /= forward[:, t].sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        backward[:, t] = (backward[:, t + 1] * seen[:, t + 1]) @ step.T
        backward[:, t] /= backward[:, t].sum(1, keepdims=True)
    both = forward * backward
    toxic = both[:, :, 1] / both.sum(2)
    pair = forward[:, :-1, :, None] * step * (backward * seen)[:, 1:, None, :]
    return toxic, (pair / pair.sum((2, 3), keepdims=True)).sum((0, 1))


@dataclass
class ToxicityModel:
    """Weights of the word forms, scores of the state steps, and the calibration of document scores."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    bias: float = 0.0

    def leans(self, words: list[str], known: dict[str, float]) -> np.ndarray:
        new = list(set(words).difference(known))
        known.update(zip(new, self.weights[codes(new) % SLOTS].sum(1).tolist()))
        return np.fromiter(map(known.__getitem__, words), float, len(words))

    def tag(self, texts: list[str], known: dict[str, float]) -> list[np.ndarray]:
        """Probability of toxic for every word of each text."""
        words = [[w.lower() for w in WORDS.findall(t)] for t in texts]
        filled = [-(-len(w) // SEGMENT) for w in words]
        lean = np.full(sum(filled) * SEGMENT, -30.0)
        at = 0
        for w, k in zip(words, filled):
            lean[at:at + len(w)] = self.leans(w, known)
            at += k * SEGMENT
        toxic = np.concatenate([np.zeros(0), *(marginals(part, self.moves)[0].ravel()
                                for part in np.array_split(lean.reshape(-1, SEGMENT), 1 + len(lean) // 250_000) if len(part))])
        starts = np.concatenate([[0], np.cumsum(filled)]) * SEGMENT
        return [toxic[a:a + len(w)] for a, w in zip(starts, words)]

    def score(self, likeliest: np.ndarray) -> np.ndarray:
        p = np.clip(likeliest, 1e-9, 1 - 1e-9)
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(p / (1 - p)) + self.bias, -35, 35)))


def toxic_forms(texts: list[np.ndarray], labels: list[int], form: np.ndarray) -> np.ndarray:
    """Hashes of the forms that stand in significantly more contexts of toxic texts than of clean ones.

    ``texts`` holds word numbers, ``form`` the hashes of each word's forms.
    """
    seen = []
    for label in (0, 1):
        pairs = [np.zeros(0, np.uint64)]
        for text in (t for t, y in zip(texts, labels) if y == label and len(t)):
            padded = np.concatenate([[-1], text, [-1]]).astype(np.int64)
            around = (padded[:-2] * 1_000_003 + padded[2:]) * 2_654_435_761 & 0xFFFFFFFF
            pairs.append(np.unique(form[text].astype(np.uint64) << np.uint64(32) | around.astype(np.uint64)[:, None]))
        seen.append(np.unique(np.concatenate(pairs)) >> np.uint64(32))
    clean, toxic = (np.unique(x, return_counts=True) for x in seen)
    sizes = [max(1, len(x)) for x in seen]
    a, at = toxic[1], np.searchsorted(clean[0], toxic[0])
    same = np.append(clean[0], 0)[at] == toxic[0]
    b = np.where(same, np.append(clean[1], 0)[at], 0)
    expected = (a + b) * sizes[1] / sum(sizes)
    # Likelihood ratio of the two shares; the threshold allows for the number of forms tried.
    ratio = 2 * (a * np.log(a / expected) + b * np.log(np.maximum(b, 1) / (a + b - expected)))
    return toxic[0][(a / sizes[1] > 10 * b / sizes[0]) & (ratio > 2 * np.log(2 + len(a) + len(clean[0])) + 6)]


def fit_toxicity(texts: list[str], labels: list[int], prevalence: float | None = None, epochs: int = 6, rate: float = 0.3,
                 decay: float = 1e-5, seed: int = 5) -> ToxicityModel:
    """Train on a bounded sample of labelled texts.

    ``prevalence`` is the share of toxic texts in the corpus where the sample
    has another one.  Without toxic texts every score is near 0.
    """
    model = ToxicityModel(np.zeros(SLOTS), np.array([[4.0, -2.0], [0.0, 0.0]]))
    number: dict[str, int] = {}
    numbered = [np.array([number.setdefault(w.lower(), len(number)) for w in WORDS.findall(t)], np.int32) for t in texts]
    form = codes(list(number))
    bad = toxic_forms(numbered, labels, form)
    if not len(bad):
        model.weights[:] = -2.0
        return model
    bad_word = np.isin(form, bad).any(1)
    segments, tags = [], []
    for words, label in zip(numbered, labels):
        if len(words):
            # A short text repeats; the last segment of a long one reaches back into the one before.
            filled = np.resize(words, max(SEGMENT, len(words)))
            starts = np.append(np.arange(0, len(filled) - SEGMENT, SEGMENT), len(filled) - SEGMENT)
            parts = filled[starts[:, None] + np.arange(SEGMENT)]
            segments.append(parts)
            tags.append(bad_word[parts] & bool(label))
    segments, tags = np.concatenate(segments), np.concatenate(tags)
    rng = np.random.default_rng(seed)
    squares, move_squares = np.full(SLOTS, 1e-2), np.full((2, 2), 1.0)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(segments)), 1 + len(segments) // 512):
            s, y = form[segments[rows]] % SLOTS, tags[rows].astype(float)
            toxic, steps = marginals(model.weights[s].sum(2), model.moves)
            slope = np.bincount(s.ravel(), np.repeat((toxic - y).ravel(), s.shape[2]), SLOTS) / len(rows) + decay * model.weights
            squares += slope ** 2
            model.weights -= rate * slope / np.sqrt(squares)
            a, b = y[:, :-1], y[:, 1:]
            seen = np.array([[((1 - a) * (1 - b)).sum(), ((1 - a) * b).sum()], [(a * (1 - b)).sum(), (a * b).sum()]])
            turn = (steps - seen) / len(rows)
            move_squares += turn ** 2
            model.moves -= rate * turn / np.sqrt(move_squares)
    top = np.array([t.max(initial=0) for t in model.tag(texts, {})])
    x, y = np.log(np.clip(top, 1e-9, 1 - 1e-9) / (1 - np.clip(top, 1e-9, 1 - 1e-9))), np.array(labels, float)
    share = y.mean()
    prevalence = share if prevalence is None else prevalence
    weight = np.where(y == 1, prevalence / max(share, 1e-9), (1 - prevalence) / max(1 - share, 1e-9))
    for _ in range(1000):  # two parameters, lightly held back to slope 1
        miss = (model.score(top) - y) * weight
        model.slope = max(0.1, model.slope - 0.05 * ((miss * x).mean() + 0.001 * (model.slope - 1)))
        model.bias -= 0.5 * (miss.mean() + 0.001 * model.bias)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   likely: float = 0.5) -> DataFrame:
    """(id_col, score, spans) for every document.

    ``score`` is 0 to 1; ``spans`` lists the offending runs of words as
    start, end (code points, end exclusive) and their highest probability.
    Null and empty texts have no spans and the lowest score.  Each row gives
    one row; other columns are ignored.
    """
    schema = f"`{id_col}` long, score double, spans array<struct<start: int, end: int, probability: double>>"
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def tag(batches):
        known: dict[str, float] = {}
        for b in batches:
            texts = [t or "" for t in b.column(1).to_pylist()]
            tops, spans = [], []
            at = 0
            while at < len(texts):  # by about two million characters at a time
                to, size = at, 0
                while to < len(texts) and (to == at or size < 2_000_000):
                    size, to = size + len(texts[to]), to + 1
                if len(known) > 500_000:
                    known.clear()
                for text, toxic in zip(texts[at:to], model.tag(texts[at:to], known)):
                    tops.append(toxic.max(initial=0))
                    found: list[dict] = []
                    if tops[-1] >= likely:
                        before = False
                        for word, p in zip(WORDS.finditer(text), toxic.tolist()):
                            if p >= likely and before:
                                found[-1] |= {"end": word.end(), "probability": max(p, found[-1]["probability"])}
                            elif p >= likely:
                                found.append({"start": word.start(), "end": word.end(), "probability": p})
                            before = p >= likely
                    spans.append(found)
                at = to
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(model.score(np.array(tops, float)), pa.float64()), pa.array(spans, span_type)],
                                             names=[id_col, "score", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias(text_col))
    return rows.mapInArrow(tag, schema)
