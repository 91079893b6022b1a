"""Published results are found by any session and dropped when an input changes."""

import os

import pytest

from sigfuse.published import published


@pytest.fixture
def job(spark, tmp_path):
    table, runs = str(tmp_path / "table"), []
    spark.range(10).repartition(2).write.parquet(table)

    def run(**parameters):
        def build(folder):
            runs.append(folder)
            spark.read.parquet(table).write.parquet(f"{folder}/copy")
        return published(spark, f"copy-{tmp_path.name}", [table], parameters, build)

    return table, runs, run


def test_reused_until_a_file_or_parameter_changes(spark, job):
    table, runs, run = job
    first = run(window=1)
    assert run(window=1) == first and len(runs) == 1
    assert run(window=2) != first and len(runs) == 2
    part = next(f for f in os.listdir(table) if f.startswith("part-"))
    os.utime(f"{table}/{part}", (1, 1))  # rewritten in place: the folder's own time stays
    assert run(window=1) != first and len(runs) == 3


def test_failed_build_is_not_reused(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))

    def fails(folder):
        spark.range(1).write.parquet(f"{folder}/half")
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        published(spark, f"half-{tmp_path.name}", [str(tmp_path / "t")], {}, fails)
    built = []
    published(spark, f"half-{tmp_path.name}", [str(tmp_path / "t")], {}, built.append)
    assert len(built) == 1
