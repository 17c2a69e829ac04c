"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("candle_responses", "markets", "index_responses", "post_fetches", "forum_feeds")


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, tol: float = 1e-9) -> int:
    got = sorted(rows_of_spark(spark_df), key=_key)
    want_pdf = duckdb_rows(sql, data_dir)
    assert list(want_pdf.columns) == spark_df.columns, (list(want_pdf.columns), spark_df.columns)
    want = sorted(rows_of_pandas(want_pdf), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)}, sql {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"rows differ:\nspark {g}\nsql   {w}"
    return len(got)
