"""Published tables: results that any later session reuses for as long as their inputs stay the same.

A result lies beneath the shared folder, next to a manifest that names every
input file with its size and time of change, and the parameters.  The
manifest's hash is the result's name, so a changed, added or removed file
leads to a new result, on local and on shared storage alike.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.session import checkpoint_root, path_kind


def input_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, length, modified) of every file beneath ``paths``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return files.select("path", "length", F.unix_micros("modificationTime").alias("modified"))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = place.getFileSystem(spark._jsc.hadoopConfiguration()).create(place, False)
    stream.write(bytearray(text.encode()))
    stream.close()


def published(spark: SparkSession, name: str, inputs: list[str], parameters: dict, build: Callable[[str], None]) -> str:
    """Folder of the result ``name`` for these inputs and parameters; ``build(folder)`` writes it if there is none.

    Sessions that build the same result at once write to folders of their own,
    and each uses its own.  A build that fails leaves no manifest, so its
    tables are never read.
    """
    files = [list(r) for r in input_files(spark, inputs).orderBy("path").collect()]
    manifest = json.dumps({"name": name, "inputs": files, "parameters": parameters}, sort_keys=True)
    home = f"{checkpoint_root(spark)}/sigfuse-published/{name}/{hashlib.sha256(manifest.encode()).hexdigest()[:32]}"
    if path_kind(spark, f"{home}/manifests") is not None:
        done = spark.read.text(f"{home}/manifests", wholetext=True).select(F.get_json_object("value", "$.folder").alias("folder"))
        folder = done.agg(F.min("folder")).first()[0]
        if folder:
            return f"{home}/{folder}"
    folder = f"tables-{uuid.uuid4().hex[:12]}"
    build(f"{home}/{folder}")
    _write_text(spark, f"{home}/manifests/{folder}.json", json.dumps({"folder": folder} | json.loads(manifest)))
    return f"{home}/{folder}"
