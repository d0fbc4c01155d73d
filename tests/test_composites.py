"""Jobs built from other jobs agree with their parts, and order rendering follows its rules."""

from __future__ import annotations

import math
import os
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators import orders as od
from candlewick.plans import account_jobs, bot_jobs, model_jobs, strategy_jobs
from oracle import assert_same


def test_forecast_error_and_comparison(spark, small):
    fc = model_jobs.lag_forecast(spark, small).toPandas()
    err = model_jobs.forecast_error(spark, small).toPandas().set_index("symbol")
    for sym, g in fc.groupby("symbol"):
        e = g.predicted - g.actual
        assert err.loc[sym, "rmse"] == pytest.approx(math.sqrt((e ** 2).mean()))
        assert err.loc[sym, "mae"] == pytest.approx(e.abs().mean())
        assert err.loc[sym, "n"] == len(g)
    comp = model_jobs.forecast_comparison(spark, small).toPandas()
    frame = model_jobs._lag_frame(spark, small).toPandas()
    for sym, g in comp.groupby("symbol"):
        train = g[g.split == "train"]
        want = frame[(frame.symbol == sym) & (frame.split == "train")].sort_values("ts").tail(50)
        assert list(train.sort_values("ts").ts) == list(want.ts)
        assert train.predicted.isna().all() and train.pct_error.isna().all()
        test = g[g.split == "test"].merge(fc[fc.symbol == sym], on=["symbol", "ts"], suffixes=("", "_f"))
        assert len(test) == (fc.symbol == sym).sum()
        assert np.allclose(test.pct_error, (test.predicted_f - test.actual_f) / test.actual_f * 100)


def test_backtest_rows_equal_the_reports(spark, small):
    bt = strategy_jobs.strategy_backtest(spark, small).toPandas()
    kpi = strategy_jobs.kpi_report(spark, small).toPandas()
    trades = strategy_jobs.trade_kpi_report(spark, small).toPandas().rename(columns={"symbol": "name"})
    bars = strategy_jobs.position_returns(spark, small).groupBy("symbol").count().toPandas()
    want = kpi.merge(bars.rename(columns={"symbol": "name", "count": "bars"}), on="name", how="left")
    want = want.merge(trades, on="name", how="left")
    assert_same(bt[want.columns.tolist()], want)


def test_order_rows_render_and_number(spark):
    # Made-up intents for two accounts; the used ids are made up too.
    intents = spark.createDataFrame(
        [
            ("U1", "AAA", "PLACE", None, "BUY", "MKT", 10.0, 5.0, 4.0, None, None),
            ("U1", "AAA", "PLACE", None, "SELL", "STP", 10.0, None, 4.5, None, None),
            ("U1", "BBB", "PLACE", None, "SELL", "TRAIL", 3.0, None, None, 1.0, 98.0),
            ("U1", "BBB", "MODIFY", 41, "SELL", "LMT", 3.0, 101.5, None, None, None),
            ("U2", "CCC", "CANCEL", 7, None, None, None, None, None, None, None),
            ("U2", "CCC", "PLACE", None, "BUY", "LMT", 1.0, 20.0, None, None, None),
        ],
        "account string, symbol string, intent string, order_id long, action string, order_type string, "
        "quantity double, lmt_price double, aux_price double, trail_step double, trail_stop_price double",
    )
    next_ids = spark.createDataFrame([("U1", 100), ("U2", 8)], "account string, next_id long")
    out = od.order_rows(intents, next_ids).toPandas()
    u1 = out[(out.account == "U1") & (out.intent == "PLACE")].sort_values("order_id")
    assert list(u1.order_id) == [100, 101, 102, 103]
    assert out[(out.intent == "CANCEL") & (out.account == "U1")].order_id.tolist() == [41]
    mkt = out[out.order_type == "MKT"].iloc[0]
    assert pd.isna(mkt.lmt_price) and pd.isna(mkt.aux_price)
    stp = out[out.order_type == "STP"].iloc[0]
    assert stp.aux_price == 4.5 and pd.isna(stp.lmt_price)
    trail = out[out.order_type == "TRAIL"].iloc[0]
    assert trail.aux_price == 1.0 and trail.trail_stop_price == 98.0
    lmt = out[(out.order_type == "LMT") & (out.account == "U1")].iloc[0]
    assert lmt.lmt_price == 101.5
    u2 = out[out.account == "U2"]
    assert sorted(u2.order_id.tolist()) == [7, 8]


def _without_ids(df: pd.DataFrame, cols) -> pd.DataFrame:
    return df[cols].reset_index(drop=True)


def test_bot_cycle_agrees_with_its_parts(spark, medium):
    cycle = bot_jobs.stock_bot_cycle(spark, medium).toPandas()
    cols = ["account", "symbol", "intent", "action", "order_type", "quantity", "lmt_price", "aux_price"]
    protect = account_jobs.protect_positions(spark, medium).toPandas()
    mine = cycle[cycle.source == "protect"].copy()
    mine.loc[mine.intent == "PLACE", "order_id"] = None
    assert_same(_without_ids(mine, cols + ["order_id"]), _without_ids(protect, cols + ["order_id"]))
    unbacked = account_jobs.unbacked_orders(spark, medium).toPandas()
    cancels = cycle[cycle.source == "unbacked"]
    assert sorted(cancels.order_id) == sorted(unbacked.order_id)
    placed = cycle[(cycle.intent == "PLACE")]
    assert not placed.duplicated(["account", "order_id"]).any()


def test_intent_stream_ends_where_the_cycle_does(spark, medium):
    streamed = bot_jobs.stream_order_intents(spark, medium).toPandas()
    last = streamed[streamed.batch == streamed.batch.max()].drop(columns=["batch"])
    cycle = bot_jobs.stock_bot_cycle(spark, medium).toPandas()
    assert_same(last, cycle)


def test_intent_stream_over_several_batches_repeats_nothing(spark, medium, tmp_path):
    feeds = ["bar_requests", "listings", "account_values", "position_events", "order_events"]
    for name in feeds:
        os.symlink(f"{medium}/{name}.parquet", tmp_path / f"{name}.parquet")
    # The bars land in time order, cut where the same symbol fires for the first and the second time.
    fired = strategy_jobs.signal_trend(spark, medium).where("entry").groupBy("symbol").agg(F.sort_array(F.collect_set("ts")).alias("at"))
    first, second = [t.strftime("%Y%m%d  %H:%M:%S") for t in fired.where(F.size("at") > 1).orderBy("symbol").first()["at"][:2]]
    bars = spark.read.parquet(f"{medium}/broker_bars.parquet")
    daily, at = F.length("bar_date") == 8, F.col("bar_date")
    for part in (daily | (at <= first), ~daily & (at > first) & (at <= second), ~daily & (at > second)):
        bars.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "broker_bars.parquet"))
        time.sleep(1.1)
    found = bot_jobs.stream_order_intents(spark, str(tmp_path), maxFilesPerTrigger=1).toPandas()
    placed = found[found.intent == "PLACE"]
    entries = placed[placed.leg == "parent"]
    assert len(entries) > 0
    assert not placed.duplicated(["account", "order_id"]).any()
    assert not entries.duplicated(["account", "symbol"]).any()
    cancels = found[found.intent == "CANCEL"]
    assert not cancels.duplicated(["account", "order_id"]).any()
