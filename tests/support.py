"""Helpers for comparing a Spark job with its reference SQL on DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else round(f, 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    return cols, sorted([tuple(_norm(v) for v in r) for r in rows],
                        key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql: str, tol: float = 1e-7) -> None:
    cols, got = spark_rows(spark_df)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == cols, (names, cols)
    want = sorted([tuple(_norm(v) for v in r) for r in cur.fetchall()],
                  key=lambda r: tuple((x is None, str(x)) for x in r))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
