"""Vector expressions over ``array<float|double>`` columns.

Cosine is computed in double.  A zero vector has similarity 0 with anything
(never NaN).  Vectors are normalised once, so a cosine afterwards is a dot
product of unit vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def is_usable(col: Column | str, dim: int) -> Column:
    """Exactly ``dim`` values, none null."""
    c = _c(col)
    return F.coalesce((F.size(c) == dim) & ~F.exists(c, lambda x: x.isNull()), F.lit(False))


def sum_squares(col: Column | str) -> Column:
    return F.aggregate(_c(col), F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def norm(col: Column | str) -> Column:
    return F.sqrt(sum_squares(col))


def unit(col: Column | str) -> Column:
    """Vector divided by its Euclidean norm; the zero vector stays zero.

    The norm is computed once per row (bound by a lambda over a one-element
    array) rather than once per element.
    """
    c = _c(col)
    return F.aggregate(
        F.array(norm(c)), F.lit(None).cast("array<double>"),
        lambda _, n: F.transform(c, lambda x: F.when(n > 0, x.cast("double") / n).otherwise(F.lit(0.0))))


def dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine in double; 0 when either norm is 0."""
    na, nb = norm(a), norm(b)
    return F.when((na > 0) & (nb > 0), dot(a, b) / (na * nb)).otherwise(F.lit(0.0))


def is_zero(col: Column | str) -> Column:
    return F.forall(_c(col), lambda x: x == 0)


def flat_columns(col: Column | str, dim: int, prefix: str) -> list[Column]:
    """Spread a vector into ``dim`` double columns (for columnar kernels)."""
    c = _c(col)
    return [c.getItem(i).cast("double").alias(f"{prefix}{i}") for i in range(dim)]


def register_sql_functions(spark: SparkSession) -> None:
    """SQL-callable vector helpers: vec_dot, vec_norm, vec_unit, vec_cosine.

    Defined as SQL functions over higher-order expressions, so Catalyst
    inlines them into the calling plan.
    """
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION vec_dot(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>)
        RETURNS DOUBLE RETURN aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (s, v) -> s + v)""")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION vec_norm(a ARRAY<DOUBLE>)
        RETURNS DOUBLE RETURN sqrt(aggregate(a, 0D, (s, x) -> s + x * x))""")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION vec_unit(a ARRAY<DOUBLE>)
        RETURNS ARRAY<DOUBLE> RETURN transform(a, x -> CASE WHEN vec_norm(a) > 0
        THEN x / vec_norm(a) ELSE 0D END)""")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION vec_cosine(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>)
        RETURNS DOUBLE RETURN CASE WHEN vec_norm(a) > 0 AND vec_norm(b) > 0
        THEN vec_dot(a, b) / (vec_norm(a) * vec_norm(b)) ELSE 0D END""")
