"""Helpers for tests: DuckDB reference results and order-free frame comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

WAREHOUSE_TABLES = ["raw_prices", "quote_payloads", "trend_metrics", "dq_check_results", "watchlist", "state_log"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in WAREHOUSE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    return duck(tables_dir).sql(sql).df()


def _norm_value(v, digits: int):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.strftime("%Y-%m-%dT%H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).strftime("%Y-%m-%dT%H:%M:%S.%f")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        # pandas shows SQL NULL in float columns as NaN on both sides alike.
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalize(frame: pd.DataFrame, digits: int = 9) -> list[tuple]:
    rows = [
        tuple(_norm_value(x, digits) for x in rec)
        for rec in frame.astype(object).itertuples(index=False, name=None)
    ]
    return sorted(rows, key=_sort_key)


def _sort_key(row):
    return tuple(
        (x is None, f"{x:.5g}" if isinstance(x, float) else str(x)) for x in row
    )


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-7,
                abs_: float = 1e-9):
    """Same columns and the same multiset of rows (or sequence when ``ordered``);
    doubles agree to a relative 1e-7 (rolling sums differ in the last bits)."""
    got = spark_df.toPandas()
    # Integer columns with NULLs become floats with NaN, as in the other frame.
    holed = [c for c, t in expected.dtypes.items() if pd.api.types.is_extension_array_dtype(t) and expected[c].isna().any()]
    expected = expected.astype({c: "float64" for c in holed if pd.api.types.is_integer_dtype(expected[c])})
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = [tuple(_norm_value(x, 17) for x in r) for r in got.astype(object).itertuples(index=False, name=None)]
    e = [tuple(_norm_value(x, 17) for x in r) for r in expected.astype(object).itertuples(index=False, name=None)]
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    assert len(g) == len(e), (len(g), len(e))
    diff = [
        (a, b) for a, b in zip(g, e)
        if len(a) != len(b) or not all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    ]
    assert not diff, (len(diff), diff[:5])
