"""Find credentials in text by patterns and by what a literal is assigned to.

Three patterns find credentials wherever they stand.  Beyond them, the text
is read as source code or configuration: ``name = literal`` and
``name: literal`` pairs (also with signs such as ``:=``, and with joined
literals, ``"ab" + "cd"``), setters such as ``setName(literal)`` and elements
such as ``<name>literal</name>`` are taken apart, a literal reaches the names that it is passed on to through
constants, and a literal is reported when a name it reaches says that it is
secret and the literal looks like a credential.

Each text is read on its own, in Arrow batches; nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigfuse.llm.common import slices, with_column
from sigfuse.operators._shipping import ship_by_value

ship_by_value(__name__)

KINDS = ("assign", "access", "hex", "value")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: These runs are maximal, so the least length can stand in the pattern.
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{14,}"), re.compile(r"[0-9a-f]{16,}")

SIGN = re.compile(r"=|:(?::{0,2}=)?")
#: What may stand between a name and "=" belongs to the sign: ?=, ||=, += and the like.
NAME_BEFORE = re.compile(r"""([A-Za-z_](?:[\w.\-]{0,126}[\w\-])?)["']?[\x20\t]*(?:\?\??|\|\|?|&&?|[+.])?$""", re.A)
#: Triple quotes count around a single word only; longer texts inside them are read like the rest.
QUOTED = r"""\"{3}\s*(\S+?)\s*\"{3}|'{3}\s*(\S+?)\s*'{3}|"([^"\n]*)"|'([^'\n]*)'|`([^`\n]*)`"""
LITERAL = re.compile(rf""">?[\x20\t]*(?:{QUOTED}|([^\s"'`,;(){{}}\[\]<>]+))""")
UNQUOTED = LITERAL.groups
JOINED = re.compile(rf"""[\x20\t]*\+[\x20\t]*(?:{QUOTED})""")
SETTER = re.compile(r"\b((?:set|with)_?[A-Za-z]\w{0,126})\(", re.A)
ELEMENT = re.compile(r"<([A-Za-z_][\w.\-]{0,126})>\s*([^\s<>]+)\s*</\1>", re.A)
IDENTIFIER = re.compile(r"\$?\{?([A-Za-z_][\w.]*)\}?\Z", re.A)

#: Parts of names that say how secret a value is.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
             "credential": 0.9, "credentials": 0.9, "private": 0.6, "key": 0.5, "auth": 0.6, "access": 0.4, "signing": 0.4,
             "encryption": 0.5, "decryption": 0.5}
#: Parts of names whose values only look secret.
HARMLESS = {"public", "hash", "checksum", "digest", "id", "name", "path", "file", "url", "uri", "length", "type", "count"}


def name_score(name: str) -> float:
    """0 to 1: how strongly a variable or setting name says that its value is secret."""
    parts = re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower())
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return 0.0 if HARMLESS & set(parts) else min(1.0, sum(SENSITIVE.get(p, 0) for p in {*parts, *joined}))


def literal_score(value: str) -> float:
    """0 to 1: how much a literal looks like a credential: long, without blanks, mixed characters."""
    if len(value) < 12 or re.search(r"\s", value) or value.isalpha() and value.islower():
        return 0.0
    n = len(value)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    return min(1.0, bits / 4) * (0.5 if kinds < 2 else 1.0)


def pairs(text: str) -> list[tuple[str, str, int, int]]:
    """(name, literal, start, end) of every assignment in source or configuration syntax."""
    found, past = [], 0
    for sign in SIGN.finditer(text):
        if sign.start() < past:
            continue
        name = NAME_BEFORE.search(text, max(0, sign.start() - 160), sign.start())
        value = name and LITERAL.match(text, sign.end())
        if not value:
            continue
        group = value.lastindex
        literal, (start, end), past = value[group], value.span(group), value.end()
        while group < UNQUOTED and (more := JOINED.match(text, past)):
            literal, end, past = literal + more[more.lastindex], more.end(more.lastindex), more.end()
        found.append((name[1], literal, start, end))
    return found


def passed(text: str) -> list[tuple[str, str, int, int]]:
    """(name, literal, start, end) of what setters are called with and elements hold."""
    calls = [(m[1], LITERAL.match(text, m.end())) for m in SETTER.finditer(text)]
    return ([(name, v[v.lastindex], *v.span(v.lastindex)) for name, v in calls if v]
            + [(m[1], m[2], *m.span(2)) for m in ELEMENT.finditer(text)])


def assigned_secrets(text: str, least: float = 0.6) -> list[tuple[str, int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants."""
    assigned = pairs(text) + passed(text)
    if not assigned:
        return []
    names = {p[0] for p in assigned}
    reaches: dict[str, set[str]] = {}
    for name, literal, _, _ in assigned:
        if (source := IDENTIFIER.match(literal)) and source[1] in names and source[1] != name:
            reaches.setdefault(source[1], set()).add(name)
    # A name is as sensitive as the most sensitive one that its value is passed on to.
    score = {n: name_score(n) for n in names}
    back: dict[str, set[str]] = {}
    for source, targets in reaches.items():
        for t in targets:
            back.setdefault(t, set()).add(source)
    queue = sorted(names, key=lambda n: -score[n])
    for name in queue:
        for source in back.get(name, ()):
            if score[source] < score[name]:
                score[source] = score[name]
                queue.append(source)
    return [("value", start, end) for name, literal, start, end in assigned
            if score[name] * literal_score(literal) >= least and literal not in names]


def secret_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """(spans of the patterns, all spans): (kind, start, end) in code points, end exclusive, by start and kind."""
    base = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    base += [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    order = lambda s: (s[1], KINDS.index(s[0]))
    return sorted(base, key=order), sorted(base + assigned_secrets(text), key=order)


def written(spans: list[tuple[str, int, int]]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_assign, n_access, n_hex, base_sha256, spans) for every document.

    The counts and ``base_sha256`` (over the written spans) cover the three
    patterns; ``spans`` adds literals found through assignments (``value``).
    Null texts count as empty: no spans.  Every row gives one row, repeated
    rows and null ids too; other columns are ignored.
    """
    def scan(batches):
        for b in slices(batches):
            found = [secret_spans(t or "") for t in b.column(1).to_pylist()]
            counts = [[sum(s[0] == k for s in base) for base, _ in found] for k in KINDS[:3]]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array([hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found], pa.string()),
                 pa.array([written(every) for _, every in found], pa.string())],
                names=[id_col, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string").alias(text_col))
    return rows.mapInArrow(scan, f"`{id_col}` long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, with every found span replaced by ``mask``; null texts stay null."""
    def cover(text: str | None) -> str | None:
        if text is None:
            return None
        out, at = [], 0
        for _, start, end in secret_spans(text)[1]:
            if start >= at:
                out += [text[at:start], mask]
            at = max(at, end)
        return "".join([*out, text[at:]])

    at = docs.columns.index(text_col)

    def masked(batches):
        for b in slices(batches):
            yield with_column(b, at, pa.array(map(cover, b.column(at).to_pylist()), pa.string()))

    return docs.mapInArrow(masked, docs.schema)
