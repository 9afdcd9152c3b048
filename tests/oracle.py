"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)]


def same(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_matches(spark_df, sql: str, base_dir: str, keys: list[str], rel=1e-9, abs_tol=1e-6):
    """Every column of the Spark result equals the SQL result, row by row after sorting on ``keys``."""
    columns = spark_df.columns
    got = spark_df.toPandas()
    want = duck(sql, base_dir)
    assert sorted(want.columns) == sorted(columns), (list(want.columns), columns)

    def key(r):
        return tuple((x is None, str(x)) for x in r[: len(keys)])

    order = keys + [c for c in columns if c not in keys]
    g = sorted(rows(got, order), key=key)
    w = sorted(rows(want, order), key=key)
    assert len(g) == len(w), f"rows: spark {len(g)} vs sql {len(w)}"
    for rg, rw in zip(g, w):
        for name, a, b in zip(order, rg, rw):
            assert same(a, b, rel, abs_tol), f"{name}: spark {a!r} vs sql {b!r} in row {rg[:len(keys)]}"
