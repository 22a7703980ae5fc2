"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("programs", "runs", "run_log", "shots", "amplitudes", "gate_library", "calibrations", "operator_cells")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    return v


def spark_rows(df, digits=6):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql, cols, digits=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in rows), key=repr)


def diff(df, con, sql, digits=6, show=5):
    """None when equal, else a short description of the first differences."""
    cols, a = spark_rows(df, digits)
    b = duck_rows(con, sql, cols, digits)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:show]
    only_b = [r for r in b if r not in sa][:show]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\n only spark: {only_a}\n only duckdb: {only_b}"
