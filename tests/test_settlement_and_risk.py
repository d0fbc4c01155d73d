"""Settled trades, risk, feed health, the bot's backtest and bar files on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import deque

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators import risk
from candlewick.operators.audit import feed_audit
from candlewick.operators.portfolio import realized_trades
from candlewick.operators.restarted import backtest_bot, restarted_signals
from candlewick.sources.bar_files import read_exported_bars
from candlewick.sources.tables import schema_of

DAY = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def filled(spark, rows, columns: str, table: str):
    """``rows`` with all columns of ``table``, null where not given."""
    made = spark.createDataFrame(rows, columns)
    schema = schema_of(table)
    return made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def settled(fills):
    """Shares of each buy and sell that settle, taken from two queues."""
    out, queues = {}, {}
    for _, key, line, side, shares in sorted(fills):
        queues.setdefault(line, {"BOT": deque(), "SLD": deque()})[side].append([key, shares])
    for queue in queues.values():
        buys, sells = queue["BOT"], queue["SLD"]
        while buys and sells:
            n = min(buys[0][1], sells[0][1])
            out[buys[0][0], sells[0][0]] = n
            for side in (buys, sells):
                side[0][1] -= n
                if not side[0][1]:
                    side.popleft()
    return out


@pytest.mark.parametrize("block_shares", [1, 50, 10**6])
def test_first_bought_settles_with_first_sold(spark, block_shares):
    rng = np.random.default_rng(3)
    fills = []
    for i in range(400):
        line = ("A", "hot") if rng.random() < 0.8 else (str(rng.choice(["A", "B"])), "cold")
        fills.append((int(rng.integers(0, 400_000)), f"t{i}", line, str(rng.choice(["BOT", "SLD"])), int(rng.integers(1, 60))))
    rows = [(i, "execution", f"{key}.01", DAY + dt.timedelta(seconds=at), *line, side, float(n), 2.0) for i, (at, key, line, side, n) in enumerate(fills)]
    # Fills that lack something needed, or move no shares, take no part.
    rows += [(900, "execution", "x.01", None, "A", "hot", "BOT", 5.0, 1.0), (901, "execution", "y.01", DAY, "A", "hot", "BOT", 0.0, 1.0)]
    rows += [(902, "execution", "z.01", DAY, None, "hot", "SLD", 5.0, 1.0), (903, "execution", "w.01", DAY, "A", "hot", None, 5.0, 1.0)]
    columns = "seq long, report string, exec_id string, ts timestamp, account string, symbol string, side string, shares double, price double"
    found = realized_trades(filled(spark, rows, columns, "execution_reports"), block_shares).collect()
    assert {(r.buy_key, r.sell_key): r.shares for r in found} == settled(fills)
    assert all(r.profit == 0 and r.commission == 0 and r.opened_ts <= r.closed_ts for r in found)


def test_parts_of_shares_and_commissions(spark):
    rows = [
        (1, "execution", "a.01", DAY, "X", "S", "SLD", 0.3, 10.0), (2, "execution", "b.01", DAY + dt.timedelta(days=1), "X", "S", "BOT", 0.1, 8.0),
        (3, "execution", "c.01", DAY + dt.timedelta(days=2), "X", "S", "BOT", 1.0, 12.0),
    ]
    columns = "seq long, report string, exec_id string, ts timestamp, account string, symbol string, side string, shares double, price double"
    fees = filled(spark, [(4, "commission", "a.01", 0.6), (5, "commission", "b.01", 0.1)], "seq long, report string, exec_id string, commission double", "execution_reports")
    found = realized_trades(filled(spark, rows, columns, "execution_reports").union(fees)).collect()
    assert {(r.buy_key, r.sell_key): (r.shares, r.commission, r.profit) for r in found} == {("b", "a"): (0.1, 0.3, -0.1), ("c", "a"): (0.2, 0.4, -0.8)}


def test_correlations_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(risk, "BLOCK_SYMBOLS", 3)
    rng = np.random.default_rng(5)
    bars = [(f"S{s}", DAY + dt.timedelta(days=d), 7.0 if s == 3 else float(rng.integers(1, 90))) for s in range(11) for d in range(30) if rng.random() < 0.7]
    bars += [("late", DAY + dt.timedelta(days=99), 1.0), ("late", DAY + dt.timedelta(days=100), 2.0)]
    found = risk.return_correlations(spark.createDataFrame(bars, "symbol string, ts timestamp, close double")).collect()
    frame = pd.DataFrame(bars, columns=["symbol", "ts", "close"]).sort_values("ts")
    frame["ret"] = frame.groupby("symbol").close.pct_change()
    wide = frame.pivot(index="ts", columns="symbol", values="ret")
    expected = {}
    for a in wide:
        for b in wide:
            both = wide[[a, b]].dropna() if a < b else ()
            if len(both):
                constant = len(both) < 2 or both[a].nunique() == 1 or both[b].nunique() == 1
                expected[a, b] = (len(both), None if constant else pytest.approx(np.corrcoef(both[a], both[b])[0, 1]))
    assert {(r.symbol_a, r.symbol_b): (r.days, r.correlation) for r in found} == expected and len(found) == len(expected)


def test_account_without_prices_has_no_scenarios(spark):
    positions = spark.createDataFrame([(1, "X", "none", "STK", "USD", 5.0, 1.0), (2, "Y", "EUR", "CASH", "USD", 5.0, 1.0)], schema_of("position_events"))
    daily = spark.createDataFrame([("S", DAY, 3.0)], "symbol string, ts timestamp, close double")
    assert [tuple(r) for r in risk.value_at_risk(positions, daily).collect()] == [("X", "USD", 0.0, 0, None, None, 1)]


@pytest.mark.parametrize("block", [1, 7, 10**6])
def test_late_records_in_any_blocks(spark, block):
    rng = np.random.default_rng(8)
    ticks = [("S" if rng.random() < 0.8 else "T", seq, 4, 60_000 + 10 * seq - int(rng.integers(0, 60)), 1.0) for seq in range(300)]
    table = filled(spark, ticks + ticks[:9], "symbol string, seq long, tick_type int, epoch_s long, price double", "tick_records")
    delays = {"S": [], "T": []}
    newest = {}
    for symbol, _, _, at, _ in ticks:
        delays[symbol].append(max(0, newest.get(symbol, 0) - at))
        newest[symbol] = max(newest.get(symbol, 0), at)
    found = {r.symbol: (r.records, r.late, r.max_delay_s) for r in feed_audit(table, block).collect()}
    assert found == {s: (len(d), sum(x > 0 for x in d), max(d)) for s, d in delays.items()}
    assert feed_audit(table, block).agg(F.sum("repeats")).first()[0] == 9


def test_bot_backtest_equals_a_walk_over_its_signals(spark):
    rng = np.random.default_rng(2)
    bars = []
    for symbol, n in (("A", 900), ("B", 400), ("C", 1)):
        close = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, n)))
        bars += [(symbol, DAY + dt.timedelta(hours=i), float(c * 1.004), float(c * 0.996), float(c)) for i, c in enumerate(close)]
    candles = spark.createDataFrame(bars, "symbol string, ts timestamp, high double, low double, close double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 130)  # positions are held across batches
    try:
        found = {r.symbol: r for r in backtest_bot(candles).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for symbol, rows in restarted_signals(candles).toPandas().sort_values("ts").groupby("symbol"):
        trades, entry = [], None
        for bar in rows.itertuples():
            if entry and (bar.sell or bar.low > entry * 1.01):
                trades.append(bar.close / entry)
                entry = None
            if not entry and bar.buy:
                entry = bar.close
        if entry:
            trades.append(rows.close.iloc[-1] / entry)
        r = found[symbol]
        assert (r.trades, r.wins) == (len(trades), sum(t > 1 for t in trades)) and (symbol == "C" or trades)
        assert r.growth == pytest.approx(np.prod(trades)) and r.hold_growth == pytest.approx(rows.close.iloc[-1] / rows.close.iloc[0])


def test_exported_bar_files_of_both_layouts(spark):
    # Made-up files; one has its columns in another order, one holds no bars.
    folder = tempfile.mkdtemp(prefix="exports-")
    files = {
        "AB_C_20250101_20250102_1h.csv": "time,datetime,open,high,low,close,volume\n2025-01-01 00:00:00,1735689600000,1,2,0.5,1.25,\n",
        "D_20250101_20250102_1d.csv": "time,volume,open,high,low,adj_close,close\n2025-01-01 01:00:00,7,1,x,0.5,1.5,1.25\n",
        "E_20250101_20250102_1d.csv": "time,open,high,low,close,adj_close,volume\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(text)
    found = read_exported_bars(spark, folder).withColumn("ts", F.date_format("ts", "HH:mm")).collect()
    assert {tuple(r) for r in found} == {
        ("AB_C", "1h", "00:00", "epoch", 1.0, 2.0, 0.5, 1.25, None, None), ("D", "1d", "01:00", "adjusted", 1.0, None, 0.5, 1.25, 1.5, 7.0),
    }
