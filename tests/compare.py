"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("instruments", "bar_history", "bar_feed", "landed_lines", "model_scores",
          "model_files", "scaler_params", "predict_requests", "catalog_adds")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row, idx):
    return tuple((x is None, str(x)) for x in (row[i] for i in idx))


def assert_same_rows(spark_df, con, sql: str, keys: list[str], rel=1e-9, abs_=1e-9):
    cols = spark_df.columns
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    res = con.sql(f"SELECT {', '.join(f'\"{c}\"' for c in cols)} FROM ({sql})")
    want = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    idx = [cols.index(k) for k in keys]
    got.sort(key=lambda r: _key(r, idx))
    want.sort(key=lambda r: _key(r, idx))
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
