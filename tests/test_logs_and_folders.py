"""Run logs, absent logs, tables of several files, whole texts and a caller's encoder."""

import numpy as np

from signal_tables import data_dir

from sigfuse.plans.classifier import log_training_run
from sigfuse.plans.encode import encode_texts
from sigfuse.plans.generate import generate_incident_signals, incidents_from_signals
from sigfuse.sources.signals import read_signals
from sigfuse.streaming.volume import stream_sessions


def test_second_run_keeps_the_first(spark, tmp_path):
    base = data_dir("sf0.001")
    before = spark.read.parquet(f"{base}/run_log.parquet").select("run_id").distinct().count()
    for _ in range(2):
        log_training_run(spark, base, str(tmp_path)).collect()
    assert spark.read.parquet(f"{tmp_path}/run_log").select("run_id").distinct().count() == before + 2


def test_stream_reads_a_table_of_part_files(spark, tmp_path):
    base = data_dir("sf0.001")
    spark.read.parquet(f"{base}/signals.parquet").repartition(3).write.parquet(f"{tmp_path}/signals.parquet")
    rows = lambda d: sorted(map(str, stream_sessions(spark, d).collect()))
    assert rows(str(tmp_path)) == rows(base) != []


def test_encoder_reads_whole_texts_in_any_script(spark, tmp_path):
    texts = ["word " * 300 + end for end in ("alpha", "omega")] + ["сервер недоступен", "база данных"]
    signals = spark.read.parquet(f"{data_dir('sf0.001')}/signals.parquet").dropDuplicates(["id"]).limit(4).toPandas()
    signals["text"] = texts
    spark.createDataFrame(signals).write.parquet(f"{tmp_path}/signals.parquet")
    got = [tuple(r.embedding) for r in encode_texts(spark, str(tmp_path)).collect()]
    assert len(set(got)) == 4 and all(any(v) for v in got)
    own = encode_texts(spark, str(tmp_path), ("base",), {"base": lambda: lambda texts: np.array([[len(t), 1.0] for t in texts])})
    assert sorted(r.embedding[0] for r in own.collect()) == sorted(map(len, texts))


def test_every_incident_is_expanded(spark):
    base = data_dir("sf0.001")
    made = generate_incident_signals(spark, base).select("incident_group_id").distinct().count()
    assert made == incidents_from_signals(read_signals(spark, base)).count()
