"""The test tables in DuckDB, and comparison of rows."""

from __future__ import annotations

import math
import os

TABLES = ["signals", "signal_vectors", "feedback", "query_texts", "label_weights", "run_log"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(base_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def rows_of_spark(df, cols, digits=6):
    out = []
    for r in df.select(*cols).collect():
        d = r.asDict(recursive=True)
        out.append(tuple(_norm(d[c], digits) for c in cols))
    return sorted(out, key=repr)


def rows_of_duck(con, sql, cols, digits=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for row in res.fetchall():
        d = dict(zip(names, row))
        out.append(tuple(_norm(d[c], digits) for c in cols))
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql, cols, digits=6):
    a = rows_of_spark(spark_df, cols, digits)
    b = rows_of_duck(con, sql, cols, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
