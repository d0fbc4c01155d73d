"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

FEEDS = [
    "listings", "tick_records", "quote_events", "candle_messages", "kline_pages", "bar_requests",
    "broker_bars", "order_events", "position_events", "account_values", "execution_reports", "statement_docs",
    "portfolio_updates", "depth_updates",
]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0 or math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in list(v))
    if isinstance(v, float) is False and v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows(pdf: pd.DataFrame, digits: int = 9) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v, digits) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 9) -> None:
    """Same columns, same rows as a multiset, doubles compared to ``digits`` significant digits."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    # Rows are ordered by values rounded to ``digits`` significant digits,
    # then compared with a relative tolerance of the same size, so a value
    # sitting on a rounding boundary does not count as a difference.
    exact_a, exact_e = rows(actual, 17), rows(expected, 17)
    a = [x for _, x in sorted(zip(rows(actual, digits), exact_a), key=lambda p: _sort_key(p[0]))]
    e = [y for _, y in sorted(zip(rows(expected, digits), exact_e), key=lambda p: _sort_key(p[0]))]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    tol = 10.0 ** (1 - digits)
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def _close(x, y, tol: float) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, float(y), rel_tol=tol, abs_tol=1e-12)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return math.isclose(float(x), y, rel_tol=tol, abs_tol=1e-12)
    return x == y


def check_query(spark, fn, sql: str, folder: str, digits: int = 9) -> int:
    actual = fn(spark, folder).toPandas()
    expected = duck(folder, sql)
    assert_same(actual, expected, digits)
    return len(actual)
