"""Positions, trades and KPIs on small frames built here, against plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from candlewick.functions.expressions import r1
from candlewick.operators import performance as perf
from candlewick.operators import strategy as stg


def _sequential(rows):
    """Bar-by-bar reference of the long/flat state machine."""
    out, long_ = [], False
    prev = None
    for r in rows:
        if prev is None:
            ret, long_ = 0.0, bool(r["entry"])
        elif not long_:
            ret, long_ = 0.0, bool(r["entry"])
        else:
            stop = prev["close"] - prev["atr"]
            if r["low"] < stop:
                ret, long_ = stop / prev["close"] - 1, False
            else:
                ret = r["close"] / prev["close"] - 1
        out.append((long_, ret))
        prev = r
    return out


def test_window_positions_equal_a_loop(spark):
    rng = random.Random(7)
    rows = []
    t0 = dt.datetime(2025, 3, 3, 14, 30)
    for s in range(12):
        close = 100.0
        for i in range(150):
            close *= 1 + rng.uniform(-0.02, 0.02)
            low = close * (1 - rng.uniform(0, 0.03))
            rows.append(dict(symbol=f"S{s}", ts=t0 + dt.timedelta(minutes=5 * i), close=close, low=low,
                             atr=close * rng.uniform(0.003, 0.02), entry=rng.random() < 0.3))
    df = spark.createDataFrame(rows)
    got = stg.positions(df).select("symbol", "ts", "is_long", "ret").toPandas().sort_values(["symbol", "ts"])
    for s in range(12):
        series = sorted([r for r in rows if r["symbol"] == f"S{s}"], key=lambda r: r["ts"])
        ref = _sequential(series)
        mine = got[got.symbol == f"S{s}"]
        assert list(mine.is_long) == [a for a, _ in ref]
        assert mine.ret.tolist() == pytest.approx([b for _, b in ref], rel=1e-12, abs=1e-15)


def test_trade_kpis_break_even_ends_a_streak(spark):
    trades = spark.createDataFrame(
        [("A", 1, 0.9), ("A", 2, 0.95), ("A", 3, 1.0), ("A", 4, 0.8), ("A", 5, 1.2),
         ("B", 1, 1.0), ("C", 1, 1.1), ("C", 2, 1.3)],
        "symbol string, trade_id long, gross_return double",
    )
    out = {r.symbol: r for r in perf.trade_kpis(trades).collect()}
    assert out["A"].max_loss_streak == 2
    assert out["A"].win_rate == pytest.approx(25.0)
    assert out["B"].win_rate is None and out["B"].max_loss_streak == 0 and out["B"].mean_ret is None
    assert out["C"].max_loss_streak == 0 and out["C"].mean_loss is None
    assert out["C"].mean_win == pytest.approx(0.2)


def test_order_prices_round_half_to_even(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (1.05,), (-0.25,)], "x double")
    got = [r[0] for r in df.select(r1("x")).collect()]
    assert got == [0.2, 0.4, 1.0, -0.2]


def test_equity_curve_peak_starts_at_first_return(spark):
    rets = spark.createDataFrame(
        [("A", dt.datetime(2025, 1, 1, 0, i), r) for i, r in enumerate([None, 0.1, -0.1, 0.05])],
        "symbol string, ts timestamp, ret double",
    )
    rows = perf.equity_curve(rets).orderBy("ts").collect()
    assert rows[0].equity is None and rows[0].peak is None
    assert rows[1].equity == pytest.approx(1.1) and rows[1].peak == pytest.approx(1.1)
    assert rows[2].drawdown == pytest.approx(0.11) and rows[2].drawdown_pct == pytest.approx(0.1)
    assert rows[3].peak == pytest.approx(1.1)
    assert perf.max_drawdown(rets).collect()[0].max_drawdown == pytest.approx(0.1)


def test_cagr_counts_null_rows(spark):
    rets = spark.createDataFrame(
        [("A", dt.datetime(2025, 1, 1, 0, i), r) for i, r in enumerate([None, 0.01, 0.02])],
        "symbol string, ts timestamp, ret double",
    )
    got = perf.cagr(rets, periods_per_year=3).collect()[0].cagr
    assert got == pytest.approx((1.01 * 1.02) ** (3 / 3) - 1)
