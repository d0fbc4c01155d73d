"""Jobs over accounts in time: daily profit, reconciled positions and valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import portfolio as pf
from candlewick.operators import risk
from candlewick.plans.account_jobs import CURRENT_POSITIONS_SQL, TRADE_LOG_SQL
from candlewick.plans.common import daily_bars, tables
from candlewick.plans.market_jobs import TICKS_CTE
from candlewick.plans.sql_parts import bars_cte
from candlewick.sources.ticks import clean_ticks


def daily_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """What did each account gain or lose each day?"""
    (updates,) = tables(spark, folder, "portfolio_updates")
    return pf.daily_pnl(updates)


def position_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Do the fills of each account add up to the positions that the broker reports?"""
    reports, positions = tables(spark, folder, "execution_reports", "position_events")
    return pf.position_reconciliation(reports, positions)


def portfolio_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """What does the broker report for each contract, and how far is its price from the last trade?"""
    updates, ticks = tables(spark, folder, "portfolio_updates", "tick_records")
    return pf.portfolio_valuation(updates, clean_ticks(ticks))


def realized_trades(spark: SparkSession, folder: str) -> DataFrame:
    """What did each settled buy and sell earn, first in, first out?"""
    (reports,) = tables(spark, folder, "execution_reports")
    return pf.realized_trades(reports)


def value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How much could each account lose in a day, going by the past daily moves of what it holds?"""
    (positions,) = tables(spark, folder, "position_events")
    return risk.value_at_risk(positions, daily_bars(spark, folder))


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Which stocks move together from day to day?"""
    return risk.return_correlations(daily_bars(spark, folder))


# Reference SQL (DuckDB dialect) of each job over the feed tables.

_UNSET = "1.7976931348623157E308"

_STATE = ", ".join(
    f"""(SELECT coalesce(sum(v), 0) FROM (
      SELECT arg_max({m}, seq) FILTER (WHERE {m} <> {_UNSET}) AS v FROM u
      WHERE u.account = d.account AND u.currency = d.currency AND u.day <= d.day GROUP BY symbol, sec_type)) AS {m}"""
    for m in pf.MEASURES
)

DAILY_PNL_SQL = f"""
WITH u AS (SELECT *, CAST(ts AS DATE) AS day FROM portfolio_updates WHERE sec_type <> 'CASH'),
totals AS (SELECT d.account, d.currency, d.day, {_STATE} FROM (SELECT DISTINCT account, currency, day FROM u) d)
SELECT account, currency, day, round(market_value, 2) AS market_value, round(unrealized_pnl, 2) AS unrealized_pnl,
  round(realized_pnl, 2) AS realized_pnl,
  round(unrealized_pnl + realized_pnl - lag(unrealized_pnl + realized_pnl) OVER (PARTITION BY account, currency ORDER BY day), 2) AS daily_pnl
FROM totals
"""

POSITION_RECONCILIATION_SQL = f"""
WITH f AS (
  SELECT account, symbol, sum(CASE side WHEN 'BOT' THEN shares ELSE -shares END) AS executed FROM ({TRADE_LOG_SQL})
  WHERE side IN ('BOT', 'SLD') AND account IS NOT NULL AND symbol IS NOT NULL AND shares IS NOT NULL GROUP BY ALL
), p AS (SELECT account, symbol, arg_max(position, seq) AS reported FROM position_events GROUP BY ALL)
SELECT *, difference = 0 AS matched FROM (
  SELECT account, symbol, coalesce(executed, 0) AS executed, coalesce(reported, 0) AS reported,
    round(coalesce(reported, 0) - coalesce(executed, 0), 6) AS difference
  FROM f FULL JOIN p USING (account, symbol)
)
"""

PORTFOLIO_VALUATION_SQL = "WITH " + TICKS_CTE + f""",
prices AS (SELECT symbol, ts, arg_max(price, seq) AS last_trade FROM ticks GROUP BY ALL),
held AS (
  SELECT * FROM portfolio_updates WHERE sec_type <> 'CASH'
  QUALIFY row_number() OVER (PARTITION BY account, symbol, sec_type, currency ORDER BY seq DESC) = 1
    AND max(CASE WHEN position <> 0 THEN 1 ELSE 0 END) OVER (PARTITION BY account, symbol, sec_type, currency) = 1
)
SELECT h.account, h.symbol, h.sec_type, h.currency, h.ts, h.position,
  nullif(h.market_price, {_UNSET}) AS market_price, nullif(h.market_value, {_UNSET}) AS market_value,
  nullif(h.average_cost, {_UNSET}) AS average_cost, nullif(h.unrealized_pnl, {_UNSET}) AS unrealized_pnl,
  nullif(h.realized_pnl, {_UNSET}) AS realized_pnl, p.last_trade,
  round((nullif(h.market_price, {_UNSET}) / p.last_trade - 1) * 100, 6) AS price_gap
FROM held h ASOF LEFT JOIN prices p ON h.symbol = p.symbol AND epoch_us(h.ts) >= epoch_us(p.ts)
"""

REALIZED_TRADES_SQL = f"""
WITH f AS (
  SELECT *, sum(shares) OVER (PARTITION BY account, symbol, side ORDER BY ts, trade_key) AS stop FROM ({TRADE_LOG_SQL})
  WHERE side IN ('BOT', 'SLD') AND account IS NOT NULL AND symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL AND shares > 0
), p AS (
  SELECT b.account, b.symbol, b.trade_key AS buy_key, s.trade_key AS sell_key, least(b.ts, s.ts) AS opened_ts, greatest(b.ts, s.ts) AS closed_ts,
    round(least(b.stop, s.stop) - greatest(b.stop - b.shares, s.stop - s.shares), 6) AS shares, s.price - b.price AS gain,
    coalesce(b.commission, 0) / b.shares + coalesce(s.commission, 0) / s.shares AS fee
  FROM f b JOIN f s ON b.account = s.account AND b.symbol = s.symbol AND b.side = 'BOT' AND s.side = 'SLD'
)
SELECT account, symbol, buy_key, sell_key, opened_ts, closed_ts, shares, round(fee * shares, 6) AS commission,
  round(shares * gain - fee * shares, 6) AS profit
FROM p WHERE shares > 0
"""

_RETURNS = "WITH " + bars_cte("1 day", "TRADES", "daily") + """,
returns AS (
  SELECT symbol, CAST(ts AS DATE) AS day, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS ret FROM daily
)"""

VALUE_AT_RISK_SQL = _RETURNS + f""",
held AS (
  SELECT p.account, p.currency, p.symbol, p.position * l.latest AS value, l.symbol IS NULL AS unpriced
  FROM ({CURRENT_POSITIONS_SQL}) p LEFT JOIN (SELECT symbol, arg_max(close, ts) AS latest FROM daily GROUP BY symbol) l ON l.symbol = p.symbol
  WHERE p.sec_type <> 'CASH'
), results AS (
  SELECT account, currency, sum(value * ret) AS result FROM held JOIN returns USING (symbol) WHERE ret IS NOT NULL GROUP BY account, currency, day
), lists AS (SELECT account, currency, list(result ORDER BY result) AS r FROM results GROUP BY ALL)
SELECT h.account, h.currency, h.market_value, coalesce(len(r), 0) AS scenarios, -r[(len(r) + 19) // 20] AS var_95,
  -list_avg(r[1:(len(r) + 19) // 20]) AS shortfall_95, h.unpriced
FROM (SELECT account, currency, coalesce(sum(value), 0) AS market_value, count(*) FILTER (WHERE unpriced) AS unpriced FROM held GROUP BY ALL) h
LEFT JOIN lists USING (account, currency)
"""

RETURN_CORRELATIONS_SQL = _RETURNS + """
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
  CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM returns a JOIN returns b ON a.day = b.day AND a.symbol < b.symbol
WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL GROUP BY ALL
"""
