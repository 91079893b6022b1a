"""SQL-callable vector helpers."""

import math

from signal_tables import data_dir
from sigfuse.functions.vectors import register_sql_functions
from sigfuse.plans import correlation as C


def test_vector_helpers_on_small_vectors(spark):
    register_sql_functions(spark)
    r = spark.sql("""SELECT vec_dot(array(1D, 2D), array(3D, 4D)) AS d, vec_norm(array(3D, 4D)) AS n,
                            vec_unit(array(3D, 4D)) AS u, vec_unit(array(0D, 0D)) AS z,
                            vec_cosine(array(1D, 0D), array(1D, 1D)) AS c, vec_cosine(array(0D, 0D), array(1D, 1D)) AS cz""").first()
    assert r["d"] == 11.0 and r["n"] == 5.0 and r["u"] == [0.6, 0.8] and r["z"] == [0.0, 0.0]
    assert math.isclose(r["c"], math.sqrt(0.5)) and r["cz"] == 0.0


def test_sql_cosine_equals_link_cosine(spark):
    register_sql_functions(spark)
    base = data_dir("sf0.001")
    C.correlatable_signals(spark, base).select("id", "unit").createOrReplaceTempView("pts_for_test")
    C.similarity_edges(spark, base).createOrReplaceTempView("edges_for_test")
    worst = spark.sql("""SELECT max(abs(vec_cosine(a.unit, b.unit) - e.cosine)) AS err, count(*) AS n
                         FROM edges_for_test e JOIN pts_for_test a ON a.id = e.id_a
                         JOIN pts_for_test b ON b.id = e.id_b""").first()
    assert worst["n"] > 0 and worst["err"] < 1e-9
