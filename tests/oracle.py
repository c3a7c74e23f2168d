"""Compare a Spark result with a DuckDB query over the same parquet tables."""

import math
import os

import duckdb
import pandas as pd

from methyloom.sources.tables import TABLES


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False):
        out = []
        for v in rec:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif isinstance(v, float):
                out.append(float(v))
            elif hasattr(v, "item"):
                x = v.item()
                out.append(float(x) if isinstance(x, float) else x)
            else:
                out.append(v)
        rows.append(tuple(out))
    def key(r):
        return tuple((x is None, "" if isinstance(x, float) else str(x), round(x, 4) if isinstance(x, float) else 0.0)
                     for x in r)
    return sorted(rows, key=key)


def assert_same(spark_df, sql: str, root: str):
    got = spark_df.toPandas()
    want = duck(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = _norm(got), _norm(want)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=2e-6), (x, y)
            else:
                assert u == v, (x, y)
