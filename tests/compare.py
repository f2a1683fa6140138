"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["transacoes", "municipios", "fraude_cartao", "marketing_bancario", "contador_incrementos", "linhas_csv"]


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.sql(sql)
    return res.columns, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def diff(got: list[tuple], expected: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when equal)."""
    a = sorted(got, key=lambda r: repr(r))
    b = sorted(expected, key=lambda r: repr(r))
    if len(a) != len(b):
        sa, sb = {repr(r) for r in a}, {repr(r) for r in b}
        return [f"{len(a)} rows vs {len(b)} expected", f"extra: {sorted(sa - sb)[:limit]}", f"missing: {sorted(sb - sa)[:limit]}"]
    out = []
    for x, y in zip(a, b):
        if x != y:
            out.append(f"got {x} expected {y}")
            if len(out) >= limit:
                break
    return out
