"""Order-book replay and restarted-frame signals against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from candlewick.operators import book as bk
from candlewick.operators.restarted import RestartedSignals, restarted_signals


def test_book_replay_of_a_worked_example(spark):
    # seq, position, operation, price, size; the expected book was worked out by hand.
    bids = [
        (1, 0, bk.INSERT, 10.0, 5), (2, 1, bk.INSERT, 9.8, 7), (3, 1, bk.INSERT, 9.9, 1), (4, 7, bk.INSERT, 1.0, 1),
        (5, 2, bk.UPDATE, 9.7, 9), (6, 0, bk.DELETE, 0.0, 0), (7, 5, bk.DELETE, 0.0, 0), (8, -1, bk.UPDATE, 3.0, 3),
    ]
    old = [("A", 1, bk.BID, 0, 0, bk.INSERT, 50.0, 50)]
    rows = old + [("A", 2, bk.BID, *b) for b in bids] + [("A", 2, bk.BID, *bids[0])]
    rows += [("B", 2, bk.ASK, i, i, bk.INSERT, 20.0 + i, 1) for i in range(300)]
    df = spark.createDataFrame(
        rows, "symbol string, req_id long, side int, seq long, position int, operation int, price double, size long"
    )
    book = bk.replay_book(bk.latest_subscription(df))
    got = sorted(tuple(r) for r in book.collect())
    assert [r for r in got if r[0] == "A"] == [("A", bk.BID, 0, 9.9, 1), ("A", bk.BID, 1, 9.7, 9)]
    assert [r for r in got if r[0] == "B"] == [("B", bk.ASK, i, 20.0 + i, 1) for i in range(300)]
    top = bk.depth_cumulative(book).where("symbol = 'A'").orderBy("level").collect()
    assert [(r.cum_size, round(r.avg_price, 6)) for r in top] == [(1, 9.9), (10, 9.72)]


def _frame_values(frame: pd.DataFrame):
    c, h, lo = frame.close, frame.high, frame.low
    macd = c.ewm(span=9, min_periods=9).mean() - c.ewm(span=26, min_periods=26).mean()
    sig = macd.ewm(span=6, min_periods=6).mean()
    k = 100 * (c - lo.rolling(9).min()) / (h.rolling(9).max() - lo.rolling(9).min())
    stoch = k.ewm(span=3, min_periods=3).mean().rolling(3).mean()
    return macd.iloc[-1], sig.iloc[-1], stoch.iloc[-1]


def test_restarted_signals_recompute_each_frame(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        rng = np.random.default_rng(5)
        rows = []
        t0 = dt.datetime(2025, 3, 3)
        for s in ("X", "Y"):
            close = 10 + np.cumsum(rng.normal(0, 0.1, 260))
            for i, cl in enumerate(close):
                cl = float(cl)
                rows.append((s, t0 + dt.timedelta(minutes=i), cl + 0.05, cl - 0.05 - float(abs(rng.normal(0, 0.03))), cl))
        df = spark.createDataFrame(rows, "symbol string, ts timestamp, high double, low double, close double")
        got = restarted_signals(df, RestartedSignals()).toPandas().sort_values(["symbol", "ts"])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    bars = pd.DataFrame(rows, columns=["symbol", "ts", "high", "low", "close"])
    for s in ("X", "Y"):
        g = bars[bars.symbol == s].reset_index(drop=True)
        mine = got[got.symbol == s].reset_index(drop=True)
        for t in range(30, 260, 11):
            m, sg, st = _frame_values(g.iloc[max(0, t - 99): t + 1].reset_index(drop=True))
            assert np.isclose(mine.macd[t], m) and np.isclose(mine.signal[t], sg)
            assert np.isclose(mine.stoch[t], st, equal_nan=True)
