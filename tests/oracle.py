"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and np.isnan(v):
        return "NaN"
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        return float(v) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def normalise(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, _sort_text(x)) for x in r))


def _sort_text(x) -> str:
    if isinstance(x, float):
        return f"{x:.4e}"
    if isinstance(x, tuple):
        return str(tuple(_sort_text(y) for y in x))
    return str(x)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def frame_rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(None if (not isinstance(x, (list, np.ndarray, dict, tuple)) and pd.isna(x)
                          and not (isinstance(x, float) and np.isnan(x) and False)) else x
                  for x in r) for r in pdf.itertuples(index=False, name=None)]


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    """Spark rows equal DuckDB rows as a multiset (doubles to 1e-9 relative)."""
    expected = duckdb_frame(sql, data_dir)
    got_cols = df.columns
    assert list(expected.columns) == got_cols, (list(expected.columns), got_cols)
    got = normalise(spark_rows(df))
    want = normalise(frame_rows(expected))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
