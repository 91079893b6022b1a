"""Streaming jobs over input split into several files, stopped and resumed: final state equals the batch result."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from signal_tables import data_dir
from sigfuse.plans.correlation import FUSED_REPORTS_SQL
from sigfuse.streaming import ingest as SI
from sigfuse.streaming import volume as SV

PARTS = 4


def _stage_parts(spark, base, stage):
    """Write the signal rows as PARTS files, split by position so copies of a row may land in different files."""
    sig = spark.read.parquet(f"{base}/signals.parquet")
    part = F.pmod(F.monotonically_increasing_id(), F.lit(PARTS))
    for p in range(PARTS):
        sig.filter(part == p).coalesce(1).write.parquet(f"{stage}/p{p}")
    return [glob.glob(f"{stage}/p{p}/*.parquet")[0] for p in range(PARTS)]


def _feed(files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(source, os.path.basename(os.path.dirname(f)) + ".parquet"))


@pytest.mark.parametrize("run,table", [(SV.signal_volume_sliding, "parts"), (SV.stream_sessions, "parts"), (SI.stream_ingest_signals, "signals")],
                         ids=["sliding", "sessions", "ingest"])
def test_small_files_share_a_micro_batch(spark, tmp_path, run, table):
    base, source, work = data_dir("odd"), str(tmp_path / "source"), str(tmp_path / "work")
    _feed(_stage_parts(spark, base, str(tmp_path / "stage")), source)
    run(spark, base, source, "*.parquet", work)
    assert [os.path.basename(b) for b in glob.glob(f"{work}/{table}/batch_id=*")] == ["batch_id=0"]
