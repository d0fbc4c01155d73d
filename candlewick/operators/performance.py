"""Strategy performance: CAGR, volatility, Sharpe, equity curve, drawdown,
portfolio and daily returns, and per-trade KPIs.

All functions read a returns frame ``(symbol, ts, ret)`` or a trade frame
and are single aggregates or single windows keyed by symbol.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bars per year: 252 sessions of 78 five-minute bars.
FIVE_MINUTE_PERIODS = 252 * 78


def _cagr(ret: str, periods_per_year: float):
    growth = F.product(F.lit(1.0) + F.col(ret))
    return F.pow(growth, F.lit(float(periods_per_year)) / F.count(F.lit(1))) - 1


def _vol(ret: str, periods_per_year: float):
    return F.stddev_samp(F.col(ret)) * F.lit(math.sqrt(periods_per_year))


def cagr(returns: DataFrame, periods_per_year: float = FIVE_MINUTE_PERIODS, key: str = "symbol") -> DataFrame:
    """(product of 1+ret)^(periods_per_year/rows) - 1; rows counts null returns too."""
    return returns.groupBy(key).agg(_cagr("ret", periods_per_year).alias("cagr"))


def volatility(returns: DataFrame, periods_per_year: float = FIVE_MINUTE_PERIODS, key: str = "symbol") -> DataFrame:
    """Sample deviation of returns times sqrt(periods_per_year)."""
    return returns.groupBy(key).agg(_vol("ret", periods_per_year).alias("volatility"))


def sharpe(
    returns: DataFrame,
    rf: float = 0.025,
    periods_per_year: float = FIVE_MINUTE_PERIODS,
    key: str = "symbol",
) -> DataFrame:
    """(CAGR - rf) / volatility, null when volatility is 0 or null."""
    return returns.groupBy(key).agg(
        F.try_divide(_cagr("ret", periods_per_year) - F.lit(rf), _vol("ret", periods_per_year)).alias("sharpe")
    )


def equity_curve(returns: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Growth of one unit, running peak (from the first present return), drawdown and its ratio."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    eq = returns.withColumn("equity", F.product(F.lit(1.0) + F.col("ret")).over(w))
    eq = eq.withColumn("peak", F.max("equity").over(w))
    return eq.select(
        key,
        order,
        "equity",
        "peak",
        (F.col("peak") - F.col("equity")).alias("drawdown"),
        F.try_divide(F.col("peak") - F.col("equity"), F.col("peak")).alias("drawdown_pct"),
    )


def max_drawdown(returns: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Largest relative drawdown of the equity curve, a non-negative fraction."""
    return equity_curve(returns, key, order).groupBy(key).agg(F.max("drawdown_pct").alias("max_drawdown"))


def portfolio_returns(returns: DataFrame, anchor: str | None = None, key: str = "symbol") -> DataFrame:
    """Equal-weight mean of the returns present at each time, on the anchor symbol's calendar.

    The anchor defaults to the smallest symbol.  Both the per-time mean and
    the anchor's calendar are aggregates; they meet in an equi-join on ts.
    """
    per_ts = returns.groupBy("ts").agg(F.avg("ret").alias("ret"))
    if anchor is None:
        first = returns.agg(F.min(key).alias("_anchor"))
        calendar = returns.join(first, returns[key] == first["_anchor"]).select("ts")
    else:
        calendar = returns.where(F.col(key) == anchor).select("ts")
    return calendar.distinct().join(per_ts, "ts", "left").select("ts", "ret")


def daily_returns(returns: DataFrame, zone: str = "America/New_York", key: str = "symbol") -> DataFrame:
    """Returns summed per local calendar day; days without a present return give no row."""
    day = F.to_date(F.from_utc_timestamp(F.col("ts"), zone))
    out = returns.groupBy(key, day.alias("day")).agg(F.sum("ret").alias("ret"))
    return out.where(F.col("ret").isNotNull())


def kpi_report(
    returns: DataFrame,
    rf: float = 0.025,
    periods_per_year: float = FIVE_MINUTE_PERIODS,
) -> DataFrame:
    """CAGR, Sharpe and max drawdown per symbol, plus a 'portfolio' row on the equal-weight returns."""
    dd = max_drawdown(returns)
    per_symbol = returns.groupBy("symbol").agg(
        _cagr("ret", periods_per_year).alias("cagr"),
        F.try_divide(_cagr("ret", periods_per_year) - F.lit(rf), _vol("ret", periods_per_year)).alias("sharpe"),
    ).join(dd, "symbol")
    port = portfolio_returns(returns).withColumn("symbol", F.lit("portfolio"))
    port_dd = max_drawdown(port)
    port_row = port.groupBy("symbol").agg(
        _cagr("ret", periods_per_year).alias("cagr"),
        F.try_divide(_cagr("ret", periods_per_year) - F.lit(rf), _vol("ret", periods_per_year)).alias("sharpe"),
    ).join(port_dd, "symbol")
    return per_symbol.unionByName(port_row).select(F.col("symbol").alias("name"), "cagr", "sharpe", "max_drawdown")


def trade_kpis(trades: DataFrame, key: str = "symbol") -> DataFrame:
    """Win rate, mean returns per trade and the longest losing streak.

    Break-even trades count neither as wins nor losses and end a streak.
    The streak uses one window (a running count of non-losses as run id)
    and one aggregate.
    """
    g = F.col("gross_return")
    w = Window.partitionBy(key).orderBy("trade_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = trades.withColumn("_run", F.sum(F.when(g < 1, 0).otherwise(1)).over(w))
    streaks = (
        runs.where(g < 1)
        .groupBy(key, "_run")
        .agg(F.count(F.lit(1)).alias("_len"))
        .groupBy(key)
        .agg(F.max("_len").cast("int").alias("max_loss_streak"))
    )
    wins = F.count_if(g > 1)
    losses = F.count_if(g < 1)
    base = trades.groupBy(key).agg(
        F.try_divide(F.lit(100.0) * wins, wins + losses).alias("win_rate"),
        F.avg(F.when(g != 1, g - 1)).alias("mean_ret"),
        F.avg(F.when(g > 1, g - 1)).alias("mean_win"),
        F.avg(F.when(g < 1, g - 1)).alias("mean_loss"),
    )
    return base.join(streaks, key, "left").select(
        key, "win_rate", "mean_ret", "mean_win", "mean_loss",
        F.coalesce(F.col("max_loss_streak"), F.lit(0)).alias("max_loss_streak"),
    )
