"""As-of joins, book history, look-back pages, gaps and chosen settings on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators.asof import join_latest
from candlewick.operators.bars import lookback_page
from candlewick.operators.book import depth_history
from candlewick.operators.portfolio import daily_pnl, position_reconciliation
from candlewick.operators.strategy import SETTINGS, strategy_selection
from candlewick.plans.common import five_minute_bars
from candlewick.sources.klines import kline_bars, missing_hours
from candlewick.sources.tables import schema_of
from candlewick.sources.ticks import clean_ticks

DAY = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return DAY + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("block_seconds", [1, 60, 10**6])
def test_latest_record_at_or_before_each_row(spark, block_seconds):
    rng = np.random.default_rng(0)
    # One symbol holds most of the records; some times are equal.
    records = [("hot" if rng.random() < 0.8 else "cold", int(rng.integers(100, 900)), i) for i in range(400)]
    rows = [("hot" if i % 2 else "cold", int(rng.integers(0, 5000)), i) for i in range(200)] + [("none", 5, 900), (None, 5, 901), ("hot", None, 902)]
    left = spark.createDataFrame([(k, None if t is None else at(t), i) for k, t, i in rows], "symbol string, ts timestamp, row int")
    right = spark.createDataFrame([(k, at(t), i) for k, t, i in records], "symbol string, ts timestamp, seq long")
    found = join_latest(left, right, "symbol", F.col("ts"), F.col("ts"), "seq", {"found": F.col("seq")}, block_seconds)
    expected = {
        i: max(((rt, seq) for rk, rt, seq in records if t is not None and rk == k and rt <= t), default=(None, None))[1] for k, t, i in rows
    }
    assert {r.row: r.found for r in found.collect()} == expected
    assert found.count() == len(rows)


def replayed(rows):
    """The state after each minute's last operation, replayed with plain lists."""
    states, books = {}, {}
    for seq, req, symbol, second, side, position, operation, price, size in sorted(set(rows)):
        book = books.setdefault(req, ([], []))
        if side in (0, 1):
            levels = book[side]
            if operation == 0 and 0 <= position <= len(levels):
                levels[position:position] = [(price, size)]
            elif operation in (1, 2) and 0 <= position < len(levels):
                levels[position : position + 1] = [(price, size)] if operation == 1 else []
        ask, bid = book
        states[req, at(second // 60 * 60).replace(tzinfo=None)] = (
            symbol, bid[0][0] if bid else None, ask[0][0] if ask else None,
            sum(s for _, s in bid), sum(s for _, s in ask), len(bid), len(ask),
        )
    return states


def test_depth_history_equals_a_plain_replay(spark):
    rng = np.random.default_rng(1)
    rows = []
    for seq in range(3000):
        req = int(rng.integers(1, 5))
        second = seq // 8 - int(rng.integers(0, 90))  # some callbacks are late
        rows.append((seq, req, f"S{req}", max(second, 0), int(rng.integers(0, 2)), int(rng.integers(-1, 8)), int(rng.choice([0, 0, 0, 1, 2, 2, 7])), float(rng.integers(90, 110)), int(rng.integers(0, 50))))
    rows += rows[100:130]
    table = spark.createDataFrame(
        [(symbol, seq, req, at(second), side, position, None, operation, price, size) for seq, req, symbol, second, side, position, operation, price, size in rows],
        schema_of("depth_updates"),
    ).repartition(5)
    found = depth_history(table).toPandas().astype(object)
    found = found.where(found.notna(), None)
    states = {(r[0], r[2].to_pydatetime()): (r[1], *r[3:]) for r in found.itertuples(index=False, name=None)}
    assert states == replayed(rows) and len(found) == len(states)


def test_lookback_page_takes_the_newest_prints(spark):
    ticks = [("A", i, 2, 86_400 * 20 + i * 1700, 1.0 + i, 1) for i in range(700)] + [("B", 900, 2, 86_400 * 20, 5.0, 1)]
    columns = "symbol string, seq long, tick_type int, epoch_s long, price double, size long"
    table = spark.createDataFrame(ticks, columns).select("*", F.lit(0).alias("mask"), F.lit("x").alias("exchange"), F.lit("").alias("conditions"))
    seconds = {"A": [86_400 * 25, 86_400 * 25 + 1700, 86_400 * 60, 0], "B": [86_400 * 20, 86_400 * 32, 86_400 * 32 + 1]}
    asked = [(s, dt.datetime.fromtimestamp(t, dt.timezone.utc)) for s, times in seconds.items() for t in times]
    requests = spark.createDataFrame(asked, "symbol string, end_ts timestamp")
    for n in (1, 7, 10_000):
        page = lookback_page(table, requests, n=n).selectExpr("symbol", "unix_seconds(end_ts) e", "pos", "seq").collect()
        expected = set()
        for symbol, times in seconds.items():
            for end in times:
                held = [seq for s, seq, _, t, _, _ in ticks if s == symbol and end - 12 * 86_400 <= t < end][-n:]
                expected |= {(symbol, end, i + 1, seq) for i, seq in enumerate(held)}
        assert {tuple(r) for r in page} == expected and len(page) == len(expected)


def test_gaps_of_failed_and_missing_pages(spark):
    bar = lambda hour: f'[{hour * 3_600_000}, "1", "1", "1", "1", "1"]'
    page = lambda i, symbol, hours: (i, symbol, "1h", 0, 0, DAY, "[" + ",".join(map(bar, hours)) + "]")
    pages = [
        page(1, "A", [5, 6]), (2, "A", "1h", 0, 0, DAY, '{"code": -1}'), page(3, "A", [9]), page(4, "A", []), page(5, "A", [12, 12]),
        page(6, "B", range(8, 15)), page(7, "C", [10]), page(8, "D", []), (9, "D", "1h", 0, 0, DAY, "cut ["),
    ]
    bars = kline_bars(spark.createDataFrame(pages, schema_of("kline_pages")), "1h")
    hour = lambda h: h * 3_600_000
    assert {tuple(r) for r in missing_hours(bars).collect()} == {
        ("A", hour(7), hour(9) - 1000, 2), ("A", hour(10), hour(12) - 1000, 2), ("A", hour(13), hour(15) - 1000, 2), ("C", hour(11), hour(15) - 1000, 4),
    }
    assert missing_hours(bars.where("symbol = 'D'")).count() == 0


def growth(bars: pd.DataFrame, fast: int, slow: int, signal: int, lookback: int) -> tuple[float, float]:
    """Growth before and after the middle bar, walked bar by bar."""
    bars = bars.sort_values("ts").reset_index(drop=True)
    mean = lambda x, alpha, n: x.ewm(alpha=alpha, min_periods=n).mean()
    before = bars.close.shift()
    true_range = pd.concat([bars.high - bars.low, (bars.high - before).abs(), (bars.low - before).abs()], axis=1).max(axis=1, skipna=False)
    low, high = bars.low.rolling(lookback).min(), bars.high.rolling(lookback).max()
    bars["macd"] = mean(bars.close, 2 / (fast + 1), fast) - mean(bars.close, 2 / (slow + 1), slow)
    bars["line"] = mean(bars.macd, 2 / (signal + 1), signal)
    bars["atr"] = mean(true_range, 1 / 61, 60)
    k = 100 * (bars.close - low) / (high - low).replace(0, np.nan)
    bars["stoch"] = (k.shift(2) + k.shift() + k) / 3  # rolling().mean() rounds equal values apart
    halves, held, last = [1.0, 1.0], False, None
    for i, bar in bars.dropna(subset=["macd", "line", "atr", "stoch"]).iterrows():
        if held:
            stop = last.close - last.atr
            halves[i >= len(bars) // 2] *= (stop if bar.low < stop else bar.close) / last.close
            held = bar.low >= stop
        else:
            held = last is not None and bar.macd > bar.line and bar.stoch > 30 and bar.stoch > last.stoch
        last = bar
    return tuple(halves)


def test_settings_are_chosen_on_older_bars_only(spark, small):
    bars = five_minute_bars(spark, small)
    frame = bars.toPandas()
    found = strategy_selection(bars).toPandas()
    assert len(found) == 6 * frame.symbol.nunique()
    for symbol, rows in found.groupby("symbol"):
        rows = rows.set_index(["fast", "slow", "signal", "lookback"])
        own = {s: growth(frame[frame.symbol == symbol], *s) for s in SETTINGS}
        for s, (train, test) in own.items():
            assert rows.loc[s].train_growth == pytest.approx(train) and rows.loc[s].test_growth == pytest.approx(test)
        best = max(train for train, _ in own.values())
        assert [s for s in SETTINGS if rows.loc[s].chosen] == [next(s for s in SETTINGS if own[s][0] >= best * (1 - 1e-9))]

    frame["place"] = frame.groupby("symbol").ts.rank(method="first") - 1
    newer = frame.place >= frame.groupby("symbol").ts.transform("size") // 2
    wave = 1 + 0.2 * np.sin(frame.place)
    for c in ("open", "high", "low", "close"):
        frame[c] = frame[c].where(~newer, frame[c] * wave)
    changed = strategy_selection(spark.createDataFrame(frame.drop(columns="place"))).toPandas()
    key = ["symbol", "fast", "slow", "signal", "lookback"]
    both = found.merge(changed, on=key)
    assert (both.chosen_x == both.chosen_y).all() and np.allclose(both.train_growth_x, both.train_growth_y)
    assert not np.allclose(both.test_growth_x, both.test_growth_y)


def test_daily_profit_adds_up(spark, small):
    updates = spark.read.schema(schema_of("portfolio_updates")).parquet(os.path.join(small, "portfolio_updates.parquet"))
    days = daily_pnl(updates).toPandas().sort_values("day")
    for _, rows in days.groupby(["account", "currency"]):
        total = rows.unrealized_pnl + rows.realized_pnl
        assert rows.daily_pnl.iloc[1:].sum() == pytest.approx(total.iloc[-1] - total.iloc[0], abs=0.01 * len(rows))
        assert pd.isna(rows.daily_pnl.iloc[0])
    again = daily_pnl(updates.union(updates)).toPandas().sort_values(list(days.columns)).reset_index(drop=True)
    pd.testing.assert_frame_equal(again, days.sort_values(list(days.columns)).reset_index(drop=True))


def test_corrected_and_repeated_fills_count_once(spark):
    fills = [
        (1, "execution", "a.1.01.01", "X", "S", "BOT", 10.0), (2, "execution", "a.1.01.02", "X", "S", "BOT", 7.0),
        (2, "execution", "a.1.01.02", "X", "S", "BOT", 7.0), (3, "execution", "a.2.01.01", "X", "S", "SLD", 3.0),
        (4, "execution", "a.3.01.01", "X", "T", None, 5.0), (5, "execution", "a.4.01.01", "Y", "S", "SLD", 2.0),
    ]
    table = spark.createDataFrame(fills, "seq long, report string, exec_id string, account string, symbol string, side string, shares double")
    names = [f.name for f in schema_of("execution_reports")]
    table = table.select(*[c if c in table.columns else F.lit(None).cast(schema_of("execution_reports")[c].dataType).alias(c) for c in names])
    reported = [(1, "X", "S", "STK", "USD", 9.0, 1.0), (2, "X", "S", "STK", "USD", 4.0, 1.0), (3, "X", "T", "STK", "USD", 0.0, 0.0)]
    rows = position_reconciliation(table, spark.createDataFrame(reported, schema_of("position_events"))).collect()
    assert {tuple(r) for r in rows} == {("X", "S", 4.0, 4.0, 0.0, True), ("X", "T", 0.0, 0.0, 0.0, True), ("Y", "S", -2.0, 0.0, 2.0, False)}


def test_copies_of_prints_are_dropped_within_one_sort(spark):
    prints = [("A", 3, 10, 5.0), ("A", 3, 10, 5.0), ("A", 4, 10, 0.0), ("A", 5, 10, 6.0), ("A", 3, 11, 7.0), (None, 3, 10, 8.0)]
    rows = spark.createDataFrame([(*p, 2, 1, 0, None, None) for p in prints], "symbol string, seq long, epoch_s long, price double, tick_type int, size long, mask int, exchange string, conditions string")
    ticks = clean_ticks(rows)
    found = {tuple(r) for r in ticks.select("symbol", F.unix_millis("ts"), "seq", "price").collect()}
    assert ticks.count() == 4
    assert found == {("A", 10_000, 3, 5.0), ("A", 10_001, 5, 6.0), ("A", 11_000, 3, 7.0), (None, 10_000, 3, 8.0)}
    plan = ticks._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
