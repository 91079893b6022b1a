"""Which licence covers each file of a collection of source trees.

Notices are recognised by TF-IDF cosine to templates: passages that hold a word
typical of licences are taken apart into terms, weighted by how rare the terms are
among such passages, and compared with every template, which are the full
texts of licences, their standard headers and one-line notices.  A passage is
a whole comment or licence file, a paragraph, or a line; comment marks and
copyright lines do not count.  Equal passages are
compared once, however many files carry them.  A tag that names a licence by its
SPDX identifier needs no comparison and counts before any wording.  Files without a notice
inherit from the nearest directory above them that has a licence file.
"""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigfuse.llm.common import slices
from sigfuse.operators._shipping import ship_by_value
from sigfuse.session import new_work_dir, write_and_read

ship_by_value(__name__)

#: One-line notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License. See LICENSE file in the project root for full license information"),
    ("MIT", "Use of this source code is governed by a MIT-style license that can be found in the LICENSE file"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
#: At least one of these stands in every notice.
TYPICAL = r"(?i)licen[sc]e|permission is hereby|permission to use|redistribut"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)([.-][^/]*)?$"
#: A tag such as "SPDX-License-Identifier: GPL-2.0-only OR MIT".
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[a-z0-9][\w.+-]*\)*(?:[ \t]+(?:and|or|with)[ \t]+\(*[a-z0-9][\w.+-]*\)*)*)", re.I | re.A)
#: The version of a licence that a passage names.
VERSION = r"(?i)\b(?:version|v|licen[sc]e|[al]?gpl|mpl|apache|by|sa|nc|nd)[\s,.(-]*v?([0-9](?:\.[0-9])?)(?![0-9.]*[0-9])"

TYPICAL_WORDS = re.compile(TYPICAL)
#: Above the ranks of ``passages``.
TAG_RANK = 3
COPYRIGHT = re.compile(r"\W*(copyright\b.*(\d{4}|\(c\)|©)|\(c\)|©|all rights reserved)", re.I)
#: Comments of several lines, and marks that make a comment of one line.
CLOSED_BY = {"/*": "*/", "<!--": "-->", "(*": "*)", '"""': '"""', "'''": "'''"}
OPENING = re.compile(r"/\*|<!--|\(\*|\"{3}|'{3}")
LINE_MARK = re.compile(r"(?://|#|--|;|%|\*|dnl\b|rem\b)", re.I)
MARKS = re.compile(r"^(?:/\*+|<!--|\(\*|\"{3}|'{3}|//+!?|#+|--+|;+|%+|\*+/?|(?:dnl|rem)\b)\s*|\s*(?:\*+/|-->|\*+\)|\"{3}|'{3}|[*#]+)$", re.I)


def tagged(text: str) -> list[str]:
    """Licences that SPDX tags name, without "only" and "or later", which the other notices leave out as well."""
    plain = [re.sub(r"(?i)(?:-only|-or-later|\+|[-.]+)(?![\w.+-])", "", m[1]) for m in TAG.finditer(text)]
    return [p for p in plain if p.upper() not in ("NONE", "NOASSERTION")]


def passages(text: str, licence_file: bool) -> list[tuple[int, str]]:
    """(rank, passage) of everything in a text that may be a notice; a higher rank holds more of the text.

    2: a comment, the text between two comments, or a whole licence file, each from its first
    paragraph with a typical word on; 1: such a paragraph; 0: such a line.
    """
    runs, last, closing = [], None, None
    for line in text.splitlines():
        line = line.strip()
        if closing:
            comment, closing = True, None if closing in line else closing
        elif opened := OPENING.match(line):
            comment, closing = True, CLOSED_BY[opened[0]]
            closing = None if closing in line[opened.end():] else closing
        else:
            comment = bool(LINE_MARK.match(line))
        if not runs or comment != last and not licence_file:
            runs.append([[]])
        last = comment
        bare = MARKS.sub("", line).strip()
        if not bare:
            runs[-1].append([])
        elif not COPYRIGHT.match(bare):
            runs[-1][-1].append(bare)
    found = {}
    for run in runs:
        joined = [" ".join(p) for p in run if p]
        typical = [i for i, p in enumerate(joined) if TYPICAL_WORDS.search(p)]
        if typical:
            found.setdefault(" ".join(joined[typical[0]:]), 2)
            for p in (joined[i] for i in typical):
                found.setdefault(p, 1)
            for line in (x for p in run for x in p if TYPICAL_WORDS.search(x)):
                found.setdefault(line, 0)
    return [(rank, passage) for passage, rank in found.items()]


def _full_texts() -> list[tuple[str, str]]:
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return [(f.name.removesuffix(".txt").removesuffix(".header"), passages(f.read_text("utf-8"), True)[0][1]) for f in files]


#: Wording of notices, headers and whole licences, by SPDX identifier.
TEMPLATES = NOTICES + _full_texts()


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![0-9])"), lambda t: t != "")


def _versions(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(VERSION), F.lit(1)), lambda v: v.cast("double"))


def recognised(found: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.6) -> DataFrame:
    """(key, license, score) of the distinct passages of ``found`` (key, passage) whose best template reaches a cosine of ``least``.

    A passage that names versions matches only licences of such a version;
    one that names none matches no licence that ``templates`` hold in several.
    """
    versions: dict[str, set[str]] = {}
    split = {spdx: re.fullmatch(r"(.*(?:GPL|MPL|Apache|CC-BY.*))-(\d\.\d)", spdx) for spdx, _ in templates}
    for m in filter(None, split.values()):
        versions.setdefault(m[1], set()).add(m[2])
    rows = [(text, spdx, i, float(m[2]) if m else None, bool(m) and len(versions[m[1]]) > 1)
            for i, (spdx, text) in enumerate(templates) for m in [split[spdx]]]
    known = found.sparkSession.createDataFrame(rows, "passage string, license string, template int, version double, several boolean")
    count = (1 + F.log(F.count("*"))).alias("tf")
    # Passages can be long, so only their keys stand beside the terms.
    distinct = found.groupBy("key").agg(F.any_value("passage").alias("passage"))
    terms = distinct.select("key", F.explode(_terms(F.col("passage"))).alias("term")).groupBy("key", "term").agg(count)
    wanted = known.select("template", F.explode(_terms(F.col("passage"))).alias("term")).groupBy("template", "term").agg(count)
    # Rarity over the corpus's passages and the templates together, so that a term of either has a weight.
    every = terms.select("term", F.col("key").alias("of")).unionByName(wanted.select("term", F.col("template").cast("string").alias("of")))
    n = every.agg(F.count_distinct("of")).first()[0]
    rarity = every.groupBy("term").agg((F.log(F.lit(1 + n) / (1 + F.count("*"))) + 1).alias("idf"))
    weight = (F.col("tf") * F.col("idf")).alias("weight")
    passages_, templates_ = terms.join(rarity, "term").select("key", "term", weight), wanted.join(rarity, "term").select("template", "term", weight)
    size = F.sqrt(F.sum(F.col("weight") ** 2)).alias("size")
    dots = (passages_.join(templates_.withColumnRenamed("weight", "other"), "term").groupBy("key", "template")
            .agg(F.sum(F.col("weight") * F.col("other")).alias("dot")))
    fits = F.col("version").isNull() | F.when(F.size("named") > 0, F.array_contains("named", F.col("version"))).otherwise(~F.col("several"))
    scored = (dots.join(passages_.groupBy("key").agg(size), "key").join(templates_.groupBy("template").agg(size.alias("other")), "template")
              .withColumn("score", F.least(F.lit(1.0), F.col("dot") / F.col("size") / F.col("other"))).filter(F.col("score") >= least)
              .join(F.broadcast(known.drop("passage")), "template")
              .join(distinct.select("key", _versions(F.col("passage")).alias("named")), "key").filter(fits))
    best = F.max(F.struct("score", -F.col("template"), "license"))
    return scored.groupBy("key").agg(best.alias("best")).select("key", "best.license", "best.score")


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """(path_col, license, score, origin) for every file.

    ``origin`` is ``notice`` for a notice in the file itself (if there are
    several, an SPDX tag, else the best one of those that hold most of the text), the directory that a licence was inherited from,
    or null where none covers the file.  Null and empty texts have no notice
    but can inherit.  A null path gets no licence.  Repeated rows come back
    as often.  Other columns are ignored.
    """
    files = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    def read(batches):
        for b in slices(batches):
            found = [(path, *p) for path, text, whole in zip(*(c.to_pylist() for c in b.columns))
                     for p in [*((TAG_RANK, t) for t in tagged(text)), *passages(TAG.sub("", text), whole)]]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.int32(), pa.string()))],
                                             names=["path", "rank", "passage"])

    # Only paths and licence-like passages go on from here.
    found = (files.filter(F.col("path").isNotNull() & F.col("text").rlike(TYPICAL)).select("path", "text", F.col("path").rlike(LICENCE_FILE).alias("whole"))
             .mapInArrow(read, "path string, rank int, passage string").withColumn("key", F.md5("passage")))
    found = write_and_read(found, new_work_dir(files.sparkSession, "licenses") + "/passages")
    worded = found.filter(F.col("rank") < TAG_RANK)
    tags = found.filter(F.col("rank") == TAG_RANK).select("path", "rank", F.col("passage").alias("license"), F.lit(1.0).alias("score"))
    own = (worded.select("path", "rank", "key").join(recognised(worded, templates), "key").unionByName(tags, True).groupBy("path")
           .agg(F.max(F.struct("rank", "score", "license")).alias("own")))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    places = (own.filter(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above"))
              .agg(F.max("own").alias("given")))
    # Directories, not files, look for the nearest licence above them.
    folders = files.select(folder.alias("folder")).filter("folder IS NOT NULL").distinct()
    parts = F.split("folder", "/")
    above = (folders.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(parts))))
             .withColumn("above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/")))
    inherited = (above.join(places, "above").groupBy("folder").agg(F.max_by(F.struct("above", "given"), "depth").alias("from")))
    return (files.select("path", folder.alias("folder")).join(own, "path", "left").join(inherited, "folder", "left")
            .select(F.col("path").alias(path_col), F.coalesce("own.license", "from.given.license").alias("license"),
                    F.coalesce("own.score", "from.given.score").alias("score"),
                    F.when(F.col("own").isNotNull(), "notice").otherwise(F.col("from.above")).alias("origin")))
