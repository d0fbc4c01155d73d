"""Strategy jobs: signals, positions, trades and performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import performance as perf
from candlewick.operators import strategy as st
from candlewick.plans import sql_parts as _sp
from candlewick.operators.restarted import RestartedSignals, backtest_bot, restarted_signals
from candlewick.plans.common import five_minute_bars, tables
from candlewick.sources import klines as kl
from candlewick.session import cut_lineage


def signal_macd_stoch(spark: SparkSession, folder: str) -> DataFrame:
    """Bars where the MACD-and-stochastic entry fires, with the ATR stop below the close."""
    frame = st.macd_stoch_frame(five_minute_bars(spark, folder))
    return frame.where("entry").select(
        "symbol", "ts", "close", "atr", (F.col("close") - F.col("atr")).alias("stop")
    )


def signal_trend(spark: SparkSession, folder: str) -> DataFrame:
    frame = st.trend_frame(five_minute_bars(spark, folder))
    return frame.where("entry").select("symbol", "ts", "close", "low", "atr")


def position_returns(spark: SparkSession, folder: str) -> DataFrame:
    return st.position_returns(five_minute_bars(spark, folder))


def strategy_positions(spark: SparkSession, folder: str) -> DataFrame:
    return st.positions(st.macd_stoch_frame(five_minute_bars(spark, folder)))


def returns(spark: SparkSession, folder: str) -> DataFrame:
    return position_returns(spark, folder).select("symbol", "ts", "ret")


def trade_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return st.trade_ledger(strategy_positions(spark, folder))


def cagr(spark: SparkSession, folder: str) -> DataFrame:
    return perf.cagr(returns(spark, folder))


def volatility(spark: SparkSession, folder: str) -> DataFrame:
    return perf.volatility(returns(spark, folder))


def sharpe(spark: SparkSession, folder: str) -> DataFrame:
    return perf.sharpe(returns(spark, folder), rf=0.025)


def equity_curve(spark: SparkSession, folder: str) -> DataFrame:
    return perf.equity_curve(returns(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return perf.max_drawdown(returns(spark, folder))


def portfolio_returns(spark: SparkSession, folder: str) -> DataFrame:
    return perf.portfolio_returns(cut_lineage(returns(spark, folder)))


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return perf.daily_returns(returns(spark, folder), zone="America/New_York")


def kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    return perf.kpi_report(cut_lineage(returns(spark, folder)), rf=0.025)


def trade_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    return perf.trade_kpis(cut_lineage(trade_ledger(spark, folder)))


def strategy_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Which settings would each symbol's older bars have chosen, and what did every setting earn since?"""
    return st.strategy_selection(five_minute_bars(spark, folder))


def strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The whole backtest in one plan: bars, indicators, entries, stop-loss
    positions and returns, then CAGR, Sharpe and drawdown per symbol and for
    the equal-weight portfolio, with the trade statistics beside them.

    The positions frame is checkpointed once so the per-symbol report, the
    portfolio row and the trade KPIs do not recompute the indicator scan.
    """
    pos = cut_lineage(strategy_positions(spark, folder))
    rets = pos.select("symbol", "ts", "ret")
    kpis = perf.kpi_report(rets, rf=0.025)
    trades = perf.trade_kpis(st.trade_ledger(pos)).withColumnRenamed("symbol", "name")
    counts = rets.groupBy(F.col("symbol").alias("name")).agg(F.count(F.lit(1)).alias("bars"))
    return kpis.join(counts, "name", "left").join(trades, "name", "left")


# Reference SQL (DuckDB dialect): recursive walks of the bars and of the
# long/flat state; see ``sql_parts``.


SIGNAL_MACD_STOCH_SQL = _sp.macd_stoch_prefix() + """
SELECT symbol, ts, close, atr, close - atr AS stop FROM kept WHERE entry
"""

SIGNAL_TREND_SQL = _sp.trend_fired_sql()

POSITION_RETURNS_SQL = _sp.returns_prefix() + """
SELECT symbol, ts, position, ret FROM rets
"""

TRADE_LEDGER_SQL = _sp.returns_prefix() + """,
marked AS (
  SELECT *, sum(CASE WHEN is_long AND NOT was_long THEN 1 ELSE 0 END) OVER w AS trade_id,
         last_value(ts) OVER wf AS last_ts, last_value(close) OVER wf AS last_close
  FROM rets
  WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wf AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), trades AS (
  SELECT symbol, trade_id,
    min(ts) FILTER (WHERE is_long AND NOT was_long) AS entry_ts,
    arg_min(close, ts) FILTER (WHERE is_long AND NOT was_long) AS entry_price,
    min(ts) FILTER (WHERE was_long AND NOT is_long) AS exit_ts,
    arg_min(stop, ts) FILTER (WHERE was_long AND NOT is_long) AS exit_price,
    max(last_ts) AS last_ts, max(last_close) AS last_close
  FROM marked WHERE trade_id > 0 GROUP BY symbol, trade_id
)
SELECT symbol, CAST(trade_id AS BIGINT) AS trade_id, entry_ts, coalesce(exit_ts, last_ts) AS exit_ts, entry_price,
       CASE WHEN exit_ts IS NULL THEN last_close ELSE exit_price END AS exit_price,
       CASE WHEN exit_ts IS NULL THEN last_close ELSE exit_price END / entry_price AS gross_return
FROM trades
"""

_P = "CAST(19656 AS DOUBLE)"
_CAGR = f"pow(product(1 + ret), {_P} / count(*)) - 1"
_VOL = f"stddev_samp(ret) * sqrt({_P})"

CAGR_SQL = _sp.returns_prefix() + f"""
SELECT symbol, {_CAGR} AS cagr FROM rets GROUP BY symbol
"""

VOLATILITY_SQL = _sp.returns_prefix() + f"""
SELECT symbol, {_VOL} AS volatility FROM rets GROUP BY symbol
"""

SHARPE_SQL = _sp.returns_prefix() + f"""
SELECT symbol, CASE WHEN {_VOL} <> 0 THEN ({_CAGR} - 0.025) / ({_VOL}) END AS sharpe FROM rets GROUP BY symbol
"""

EQUITY_CURVE_SQL = _sp.returns_prefix() + ",\n" + _sp.equity_ctes("rets") + """
SELECT * FROM eq_out
"""

MAX_DRAWDOWN_SQL = _sp.returns_prefix() + ",\n" + _sp.equity_ctes("rets") + """
SELECT symbol, max(drawdown_pct) AS max_drawdown FROM eq_out GROUP BY symbol
"""

_PORTFOLIO = """
SELECT c.ts, p.ret FROM (SELECT DISTINCT ts FROM rets WHERE symbol = (SELECT min(symbol) FROM rets)) c
LEFT JOIN (SELECT ts, avg(ret) AS ret FROM rets GROUP BY ts) p ON p.ts = c.ts
"""

PORTFOLIO_RETURNS_SQL = _sp.returns_prefix() + _PORTFOLIO

DAILY_RETURNS_SQL = _sp.returns_prefix() + """
SELECT symbol, day, ret FROM (
  SELECT symbol, CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS day, sum(ret) AS ret
  FROM rets GROUP BY ALL
) WHERE ret IS NOT NULL
"""

KPI_REPORT_SQL = _sp.returns_prefix() + f""",
port AS (SELECT 'portfolio' AS symbol, ts, ret FROM ({_PORTFOLIO})),
allr AS (SELECT symbol, ts, ret FROM rets UNION ALL SELECT symbol, ts, ret FROM port),
{_sp.equity_ctes("allr")},
dd AS (SELECT symbol, max(drawdown_pct) AS max_drawdown FROM eq_out GROUP BY symbol)
SELECT a.symbol AS name, {_CAGR} AS cagr,
       CASE WHEN {_VOL} <> 0 THEN ({_CAGR} - 0.025) / ({_VOL}) END AS sharpe,
       max(dd.max_drawdown) AS max_drawdown
FROM allr a JOIN dd USING (symbol) GROUP BY a.symbol
"""

TRADE_KPI_REPORT_SQL = TRADE_LEDGER_SQL.replace("\nSELECT symbol, CAST(trade_id", "\n, ledger AS (SELECT symbol, CAST(trade_id", 1).rstrip() + """)
, runs AS (
  SELECT symbol, grp, count(*) AS n FROM (
    SELECT symbol, gross_return,
           sum(CASE WHEN gross_return < 1 THEN 0 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY trade_id) AS grp
    FROM ledger
  ) WHERE gross_return < 1 GROUP BY symbol, grp
)
SELECT l.symbol,
  CASE WHEN count(*) FILTER (WHERE gross_return <> 1) > 0
       THEN 100.0 * count(*) FILTER (WHERE gross_return > 1) / count(*) FILTER (WHERE gross_return <> 1) END AS win_rate,
  avg(gross_return - 1) FILTER (WHERE gross_return <> 1) AS mean_ret,
  avg(gross_return - 1) FILTER (WHERE gross_return > 1) AS mean_win,
  avg(gross_return - 1) FILTER (WHERE gross_return < 1) AS mean_loss,
  CAST(coalesce((SELECT max(n) FROM runs r WHERE r.symbol = l.symbol), 0) AS INTEGER) AS max_loss_streak
FROM ledger l GROUP BY l.symbol
"""


def closed_candles(spark, folder: str) -> DataFrame:
    """Closed exchange candles from the message log, each (symbol, start) once with its earliest event."""
    (messages,) = tables(spark, folder, "candle_messages")
    candles = kl.first_event_per_candle(kl.typed_candles(kl.parse_candles(messages)))
    return candles.select("symbol", F.col("start_time").alias("ts"), "open", "high", "low", "close", "volume")


def crypto_bot_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What would the exchange bot have earned on each coin's hourly bars, next to holding it?"""
    (pages,) = tables(spark, folder, "kline_pages")
    return backtest_bot(kl.kline_bars(pages, "1h").where("high is not null and low is not null and close > 0"))


def signal_crypto(spark: SparkSession, folder: str) -> DataFrame:
    """Buy and sell flags per closed candle from MACD(9,26,6), stochastic(9,3) smoothed and
    ADX(20), all recomputed on the last 100 candles; 'rising' and 'falling' compare
    with the previous bar of that same frame."""
    out = restarted_signals(closed_candles(spark, folder).select("symbol", "ts", "high", "low", "close"), RestartedSignals())
    return out.select("symbol", "ts", "close", "macd", "signal", "stoch", "adx", "buy", "sell")
