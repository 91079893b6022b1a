"""Licence notices and their inheritance."""

from pathlib import Path

from sigfuse.llm import licenses
from sigfuse.llm.licenses import file_licenses

FILES = [
    ("a/LICENSE", "some words\nReleased under the MIT License.\nmore"), ("a/x.py", "no notice"), ("a/b/c/y.py", None),
    ("a/b/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("b/q.py", ""), ("a/d/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
    ("a/d/e/f.py", "the driving license of my uncle was found under the old bridge"), ("ab/x.py", "x"), (None, "Licensed under CC BY-NC 4.0."), ("top.py", "x"),
    ("a/x.py", "no notice"), ("long/t.py", "word " * 50_000 + "\nLicensed under CC BY-NC 4.0."),
]


def test_nearest_licence(spark):
    rows = file_licenses(spark.createDataFrame([(*f, "x") for f in FILES], "path string, text string, license string")).collect()
    assert len(rows) == len(FILES)
    got = {r.path: (r.license, r.origin) for r in rows}
    assert got == {"a/LICENSE": ("MIT", "notice"), "a/x.py": ("MIT", "a"), "a/b/c/y.py": ("MIT", "a"), "a/b/z.py": ("Apache-2.0", "notice"),
                   "b/q.py": (None, None), "a/d/COPYING.txt": ("GPL-3.0", "notice"), "a/d/e/f.py": ("GPL-3.0", "a/d"), "ab/x.py": (None, None),
                   None: (None, None), "top.py": (None, None), "long/t.py": ("CC-BY-NC-4.0", "notice")}


def test_licence_at_the_root_and_empty_table(spark):
    files = spark.createDataFrame([("LICENSE", "Released under the MIT License"), ("a/b.py", "x")], "path string, text string")
    assert {(r.path, r.license, r.origin) for r in file_licenses(files).collect()} == {("LICENSE", "MIT", "notice"), ("a/b.py", "MIT", "")}
    assert file_licenses(files.limit(0)).collect() == []


def test_wrapped_headers_and_whole_licence_files(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    styles = [lambda t: "/*\n * tool.c - sorts things\n *\n * Copyright (C) 2019 Some Body\n *\n" + "".join(f" * {x}\n" for x in t.splitlines()) + " */\nint main;\n",
              lambda t: "#!/bin/sh\n# Copyright 2020 Some Body\n#\n" + "".join(f"# {x}\n" for x in t.splitlines()) + "\nimport os\n",
              lambda t: "/* Copyright 2020 Some Body\n\n" + t + "*/\n\npackage x;\n"]
    files, want = [], {}
    for name, text in texts.items():
        spdx = name.removesuffix(".header")
        if name.endswith(".header") or len(text) < 2000:
            for i, style in enumerate(styles):
                files.append((f"{name}/{i}.c", style(text)))
                want[files[-1][0]] = spdx
        if not name.endswith(".header"):
            files += [(f"{name}/tree/LICENSE", text), (f"{name}/tree/src/x.c", "int x;")]
            want |= {f"{name}/tree/LICENSE": spdx, f"{name}/tree/src/x.c": spdx}
    # Wrapped elsewhere, with an older address, and with the newer ending of another version.
    gpl = " ".join(texts["GPL-2.0.header"].split()).split("if not, write")[0]
    for i, end in enumerate(["if not, write to the Free Software Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "If not, see <http://www.gnu.org/licenses/>."]):
        words = (gpl + end).split()
        files.append((f"old/{i}.py", "".join("# " + " ".join(words[k:k + 9]) + "\n" for k in range(0, len(words), 9))))
        want[files[-1][0]] = "GPL-2.0"
    files.append(("prose/LICENSE", "The old bridge was closed and the keeper went home with the key. " * 300 + "\nHis driving license was lost."))
    want["prose/LICENSE"] = None
    got = {r.path: r.license for r in file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {p: (got[p], w) for p, w in want.items() if got[p] != w} == {}


def test_tags_and_short_headers(spark):
    want = {"// SPDX-License-Identifier: MIT": "MIT", "/* SPDX-License-Identifier: GPL-2.0-only */": "GPL-2.0",
            "# SPDX-License-Identifier: LGPL-2.1-or-later\n# Released under the MIT License": "LGPL-2.1",
            "// SPDX-License-Identifier: Apache-2.0 OR MIT": "Apache-2.0 OR MIT", "# SPDX-License-Identifier: (GPL-3.0+ AND Zlib)": "(GPL-3.0 AND Zlib)",
            "# SPDX-License-Identifier: NOASSERTION": None, "<!-- SPDX-License-Identifier: ISC-->": "ISC",
            "// Copyright (c) Some Body. All rights reserved.\n// Licensed under the MIT license. See LICENSE file in the project root for full license information.": "MIT",
            "// Copyright 2019 Some Body. All rights reserved.\n// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.": "BSD-3-Clause"}
    files = spark.createDataFrame([(f"{i}.c", text + "\nint x;") for i, text in enumerate(want)], "path string, text string")
    got = {r.path: r.license for r in file_licenses(files).collect()}
    assert [got[f"{i}.c"] for i in range(len(want))] == list(want.values())
