"""Results do not depend on partitioning, Arrow batch size, other symbols or later bars,
and no job plans a row-at-a-time Python UDF."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators import indicators as ind
from candlewick.plans import account_jobs, indicator_jobs, market_jobs, model_jobs, strategy_jobs
from candlewick.plans.common import five_minute_bars
from oracle import assert_same

SPECS = (ind.MACD(12, 26, 9), ind.ATR(60), ind.RSI(20), ind.ADX(20), ind.Stochastic(20, 3, smooth="k"))
COLUMNS = ["symbol", "ts", "macd", "signal", "atr", "rsi", "adx", "stoch"]


def _indicators(bars) -> pd.DataFrame:
    return ind.with_indicators(bars.select("symbol", "ts", "open", "high", "low", "close"), *SPECS).select(*COLUMNS).toPandas()


def test_partitions_and_batch_size_do_not_matter(spark, small):
    bars = five_minute_bars(spark, small)
    base = _indicators(bars)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "53")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        other = _indicators(bars.repartition(3))
        scan = ind.with_indicators(bars.select("symbol", "ts", "open", "high", "low", "close"), *SPECS, num_partitions=5)
        third = scan.select(*COLUMNS).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert_same(other, base)
    assert_same(third, base)


def test_appending_bars_keeps_earlier_values(spark, small):
    bars = five_minute_bars(spark, small)
    lo, hi = bars.agg(F.min("ts"), F.max("ts")).first()
    cut = lo + (hi - lo) * 0.6
    early = _indicators(bars.where(F.col("ts") < cut))
    full = _indicators(bars)
    assert_same(full[full.ts < pd.Timestamp(cut)].reset_index(drop=True), early)


def test_other_symbols_do_not_matter(spark, small):
    bars = five_minute_bars(spark, small)
    one = bars.select(F.min("symbol")).first()[0]
    alone = _indicators(bars.where(F.col("symbol") == one))
    full = _indicators(bars)
    assert_same(full[full.symbol == one].reset_index(drop=True), alone)


@pytest.mark.parametrize("job", [
    indicator_jobs.macd, indicator_jobs.stochastic_smoothed, strategy_jobs.position_returns,
    strategy_jobs.trade_ledger, strategy_jobs.signal_crypto, market_jobs.tick_bars_5min, market_jobs.kline_backfill,
    market_jobs.crypto_surge_screen, account_jobs.trade_log, account_jobs.bracket_orders, model_jobs.lag_forecast,
])
def test_no_row_at_a_time_python(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    if "MapInPandas" in plan:
        assert "hashpartitioning(symbol" in plan or "SortAggregate" in plan or "HashAggregate" in plan
