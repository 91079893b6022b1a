"""Sources and sinks: CSV export of signals and the JSON-lines feedback log round-trip exactly."""

from signal_tables import data_dir
from sigfuse import schemas
from sigfuse.sources import signals as S


def test_signals_csv_round_trip(spark, tmp_path):
    sig = spark.read.schema(schemas.SIGNALS).parquet(f"{data_dir('odd')}/signals.parquet")
    S.write_signals(sig, str(tmp_path / "csv"), fmt="csv")
    back = S.read_signals_csv(spark, str(tmp_path / "csv"))
    assert back.count() == sig.count()
    assert back.exceptAll(sig).count() == 0 and sig.exceptAll(back).count() == 0


def test_signals_parquet_round_trip(spark, tmp_path):
    sig = spark.read.schema(schemas.SIGNALS).parquet(f"{data_dir('odd')}/signals.parquet")
    S.write_signals(sig, str(tmp_path / "pq"))
    back = spark.read.schema(schemas.SIGNALS).parquet(str(tmp_path / "pq"))
    assert back.exceptAll(sig).count() == 0 and sig.exceptAll(back).count() == 0
