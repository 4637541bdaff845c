"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tessera.sources.schemas import RAW_TABLES
from tessera.sources.tables import table_path


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def compare(df, con, sql: str, ordered: bool = False) -> None:
    rel = con.sql(sql)
    want_cols = [c for c in rel.columns]
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    got_cols = df.columns
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert got_cols == want_cols, f"columns differ: {got_cols} != {want_cols}"
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n spark  {g}\n duckdb {w}"
