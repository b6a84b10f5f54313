"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

from tests.conftest import RAW


def duck(folder: str, tables=RAW):
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_matches_sql(df, folder: str, sql: str, tol: float = 1e-6, tables=RAW):
    con = duck(folder, tables)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert df.columns == want_cols, (df.columns, want_cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), (g, w)
