"""Account, order and execution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import account as acct
from candlewick.operators import orders as od
from candlewick.operators.indicators import ATR, with_indicators
from candlewick.operators.strategy import macd_stoch_frame, trend_frame
from candlewick.plans import sql_parts as _sp
from candlewick.plans.common import five_minute_bars, tables


def current_positions(spark: SparkSession, folder: str) -> DataFrame:
    (pe,) = tables(spark, folder, "position_events")
    return acct.current_positions(pe)


def long_symbols(spark: SparkSession, folder: str) -> DataFrame:
    (pe,) = tables(spark, folder, "position_events")
    return acct.long_symbols(pe)


def cash_balance(spark: SparkSession, folder: str) -> DataFrame:
    (av,) = tables(spark, folder, "account_values")
    return acct.cash_balance(av, "EUR")


def account_pivot(spark: SparkSession, folder: str) -> DataFrame:
    (av,) = tables(spark, folder, "account_values")
    return acct.account_pivot(av)


def margin_segments(spark: SparkSession, folder: str) -> DataFrame:
    (av,) = tables(spark, folder, "account_values")
    return acct.margin_segments(av)


def account_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    (av,) = tables(spark, folder, "account_values")
    return acct.account_snapshots(av)


def order_status_book(spark: SparkSession, folder: str) -> DataFrame:
    (oe,) = tables(spark, folder, "order_events")
    return acct.order_status_book(oe)


def unbacked_orders(spark: SparkSession, folder: str) -> DataFrame:
    oe, pe = tables(spark, folder, "order_events", "position_events")
    return acct.unbacked_orders(oe, pe)


def liquidation_orders(spark: SparkSession, folder: str) -> DataFrame:
    oe, pe = tables(spark, folder, "order_events", "position_events")
    return od.liquidation_orders(acct.active_orders(oe), acct.current_positions(pe))


def trade_budget(spark: SparkSession, folder: str) -> DataFrame:
    av, pe = tables(spark, folder, "account_values", "position_events")
    return acct.trade_budget(av, pe, portfolio_size=20, cap=2000.0)


def trade_log(spark: SparkSession, folder: str) -> DataFrame:
    (er,) = tables(spark, folder, "execution_reports")
    return acct.trade_log(er).drop("client_id", "sec_type", "exchange", "seq")


def fill_cost(spark: SparkSession, folder: str) -> DataFrame:
    (er,) = tables(spark, folder, "execution_reports")
    return acct.fill_cost(er)


def filter_executions(spark: SparkSession, folder: str) -> DataFrame:
    (er,) = tables(spark, folder, "execution_reports")
    return acct.filter_executions(er, client_id=0, symbol="VXLN", side="BOT", since="2025-03-10 00:00:00")


def _macd_candidates(spark, folder):
    bars = five_minute_bars(spark, folder)
    frame = macd_stoch_frame(bars)
    return od.candidates(bars, frame.where("entry").select("symbol", "ts", "close", "low", "atr"))


def _trend_candidates(spark, folder):
    bars = five_minute_bars(spark, folder)
    frame = trend_frame(bars)
    return od.candidates(bars, frame.where("entry").select("symbol", "ts", "close", "low", "atr"))


def _budgets(spark, folder):
    av, pe = tables(spark, folder, "account_values", "position_events")
    return acct.trade_budget(av, pe, portfolio_size=20, cap=2000.0), pe


def size_positions(spark: SparkSession, folder: str) -> DataFrame:
    budgets, _ = _budgets(spark, folder)
    return od.size_positions(budgets, _macd_candidates(spark, folder), max_qty=500)


def entry_orders(spark: SparkSession, folder: str) -> DataFrame:
    budgets, pe = _budgets(spark, folder)
    (oe,) = tables(spark, folder, "order_events")
    held = acct.current_positions(pe).select("account", "symbol")
    return od.entry_orders(budgets, _macd_candidates(spark, folder), held, od.next_order_ids(oe))


def bracket_orders(spark: SparkSession, folder: str) -> DataFrame:
    budgets, pe = _budgets(spark, folder)
    (oe,) = tables(spark, folder, "order_events")
    held = acct.current_positions(pe).select("account", "symbol")
    return od.bracket_orders(budgets, _trend_candidates(spark, folder), held, od.next_order_ids(oe))


def last_bar_with_atr(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's last five-minute bar with its ATR(60)."""
    bars = five_minute_bars(spark, folder).select("symbol", "ts", "open", "high", "low", "close")
    return od.last_bars(with_indicators(bars, ATR(60)).select("symbol", "ts", "close", "low", "atr"))


def _longs_and_active(spark, folder):
    pe, oe = tables(spark, folder, "position_events", "order_events")
    longs = acct.current_positions(pe).where("is_long")
    return longs, acct.active_orders(oe)


def refresh_stops(spark: SparkSession, folder: str) -> DataFrame:
    longs, active = _longs_and_active(spark, folder)
    return od.refresh_stops(longs, active, last_bar_with_atr(spark, folder))


def protect_positions(spark: SparkSession, folder: str) -> DataFrame:
    longs, active = _longs_and_active(spark, folder)
    return od.protect_positions(longs, active, last_bar_with_atr(spark, folder))


def portfolio_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's held contracts with their latest position valued at the last five-minute close."""
    (pe,) = tables(spark, folder, "position_events")
    last = od.last_bars(five_minute_bars(spark, folder).select("symbol", "ts", "close"))
    return acct.portfolio_snapshot(pe, last)


def order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Broker order rows for this cycle's entry intents and position updates."""
    (oe,) = tables(spark, folder, "order_events")
    intents = entry_orders(spark, folder).withColumn("order_id", F.lit(None).cast("long"))
    updates = protect_positions(spark, folder)
    return od.order_rows(intents.unionByName(updates), od.next_order_ids(oe))


# Reference SQL (DuckDB dialect) stating what each job returns, over the feed
# tables registered as views under their own names.  Tests run both and
# compare the results.

LATEST_POSITIONS_SQL = """
SELECT account, symbol, sec_type, currency, position, avg_cost
FROM position_events
QUALIFY row_number() OVER (PARTITION BY account, symbol ORDER BY seq DESC) = 1
"""

CURRENT_POSITIONS_SQL = f"""
SELECT account, symbol, sec_type, currency, position, avg_cost, position > 0 AS is_long
FROM ({LATEST_POSITIONS_SQL}) WHERE position <> 0
"""

LONG_SYMBOLS_SQL = f"""
SELECT account, list_sort(list_distinct(list(symbol))) AS symbols
FROM ({LATEST_POSITIONS_SQL}) WHERE position > 0
GROUP BY account
"""

CASH_EUR_SQL = """
SELECT account,
       CASE WHEN TRY_CAST(trim(value) AS DOUBLE) = 1.7976931348623157E308 THEN NULL
            WHEN isnan(TRY_CAST(trim(value) AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(trim(value) AS DOUBLE) END AS cash_eur
FROM account_values
WHERE tag = 'CashBalance' AND currency = 'EUR'
QUALIFY row_number() OVER (PARTITION BY account ORDER BY seq DESC) = 1
"""

_NUM = """CASE WHEN TRY_CAST(trim({v}) AS DOUBLE) = 1.7976931348623157E308 THEN NULL
               WHEN isnan(TRY_CAST(trim({v}) AS DOUBLE)) THEN NULL
               ELSE TRY_CAST(trim({v}) AS DOUBLE) END"""

ACCOUNT_PIVOT_SQL = """
WITH latest AS (
  SELECT account, currency, tag, value FROM account_values
  WHERE tag IN ('NetLiquidation','TotalCashValue','BuyingPower','AvailableFunds','ExcessLiquidity',
                'InitMarginReq','MaintMarginReq','GrossPositionValue','UnrealizedPnL','RealizedPnL','CashBalance')
  QUALIFY row_number() OVER (PARTITION BY account, currency, tag ORDER BY seq DESC) = 1
), num AS (SELECT account, currency, tag, """ + _NUM.format(v="value") + """ AS v FROM latest)
SELECT account, currency,
  max(v) FILTER (WHERE tag = 'NetLiquidation') AS net_liquidation,
  max(v) FILTER (WHERE tag = 'TotalCashValue') AS total_cash_value,
  max(v) FILTER (WHERE tag = 'BuyingPower') AS buying_power,
  max(v) FILTER (WHERE tag = 'AvailableFunds') AS available_funds,
  max(v) FILTER (WHERE tag = 'ExcessLiquidity') AS excess_liquidity,
  max(v) FILTER (WHERE tag = 'InitMarginReq') AS init_margin_req,
  max(v) FILTER (WHERE tag = 'MaintMarginReq') AS maint_margin_req,
  max(v) FILTER (WHERE tag = 'GrossPositionValue') AS gross_position_value,
  max(v) FILTER (WHERE tag = 'UnrealizedPnL') AS unrealized_pnl,
  max(v) FILTER (WHERE tag = 'RealizedPnL') AS realized_pnl,
  max(v) FILTER (WHERE tag = 'CashBalance') AS cash_balance
FROM num GROUP BY account, currency
"""

MARGIN_SEGMENTS_SQL = """
WITH r AS (
  SELECT account, seq,
         CASE WHEN suffix(tag, '-S') OR suffix(tag, '-C') THEN left(tag, length(tag) - 2) ELSE tag END AS base_tag,
         CASE WHEN suffix(tag, '-S') THEN 'securities' WHEN suffix(tag, '-C') THEN 'commodities' ELSE 'total' END AS segment,
         TRY_CAST(trim(value) AS DOUBLE) AS v
  FROM account_values WHERE tag <> 'Currency'
), first_nz AS (
  SELECT account, base_tag, segment, min(seq) AS s0 FROM r WHERE v <> 0 GROUP BY ALL
), counted AS (
  SELECT r.account, r.base_tag, r.segment, arg_max(r.v, r.seq) AS v
  FROM r JOIN first_nz f USING (account, base_tag, segment)
  WHERE r.seq >= f.s0 GROUP BY ALL
)
SELECT account, base_tag,
  max(v) FILTER (WHERE segment = 'total') AS total,
  max(v) FILTER (WHERE segment = 'securities') AS securities,
  max(v) FILTER (WHERE segment = 'commodities') AS commodities
FROM counted GROUP BY account, base_tag
"""

ACCOUNT_SNAPSHOTS_SQL = """
SELECT DISTINCT req_id, account, tag, value, currency FROM account_values
"""

ORDER_STATUS_BOOK_SQL = """
WITH o AS (
  SELECT * FROM order_events WHERE feed = 'open_order'
  QUALIFY row_number() OVER (PARTITION BY perm_id ORDER BY seq DESC) = 1
), st AS (
  SELECT perm_id, status FROM order_events
  QUALIFY row_number() OVER (PARTITION BY perm_id ORDER BY seq DESC) = 1
), f AS (
  SELECT perm_id, filled, remaining, avg_fill_price FROM order_events WHERE feed = 'order_status'
  QUALIFY row_number() OVER (PARTITION BY perm_id ORDER BY seq DESC) = 1
)
SELECT o.perm_id, o.account, o.order_id, o.symbol, o.action, o.order_type, o.total_qty,
  CASE WHEN o.lmt_price = 1.7976931348623157E308 THEN NULL ELSE o.lmt_price END AS lmt_price,
  CASE WHEN o.aux_price = 1.7976931348623157E308 THEN NULL ELSE o.aux_price END AS aux_price,
  st.status, f.filled, f.remaining,
  CASE WHEN f.avg_fill_price = 1.7976931348623157E308 THEN NULL ELSE f.avg_fill_price END AS avg_fill_price,
  st.status IN ('PreSubmitted', 'PendingCancel', 'Submitted', 'PendingSubmit') AS active
FROM o JOIN st USING (perm_id) LEFT JOIN f USING (perm_id)
"""

UNBACKED_ORDERS_SQL = f"""
SELECT b.account, b.order_id, b.perm_id, b.symbol
FROM ({ORDER_STATUS_BOOK_SQL}) b
WHERE b.active AND NOT EXISTS (
  SELECT 1 FROM ({CURRENT_POSITIONS_SQL}) p WHERE p.account = b.account AND p.symbol = b.symbol)
"""

LIQUIDATION_ORDERS_SQL = f"""
SELECT account, symbol, 'CANCEL' AS intent, order_id, CAST(NULL AS VARCHAR) AS action,
       CAST(NULL AS VARCHAR) AS order_type, CAST(NULL AS DOUBLE) AS quantity
FROM ({ORDER_STATUS_BOOK_SQL}) WHERE active
UNION ALL
SELECT account, symbol, 'PLACE', CAST(NULL AS BIGINT), CASE WHEN position > 0 THEN 'SELL' ELSE 'BUY' END,
       'MKT', abs(position)
FROM ({CURRENT_POSITIONS_SQL})
"""

TRADE_BUDGET_SQL = f"""
WITH accounts AS (SELECT account FROM account_values UNION SELECT account FROM position_events),
held AS (SELECT account, CAST(count(*) AS INTEGER) AS held FROM ({CURRENT_POSITIONS_SQL}) GROUP BY account),
t AS (
  SELECT a.account, c.cash_eur AS balance, coalesce(h.held, 0) AS held, CAST(20 - coalesce(h.held, 0) AS INTEGER) AS slots
  FROM accounts a LEFT JOIN ({CASH_EUR_SQL}) c USING (account) LEFT JOIN held h USING (account)
)
SELECT account, balance, held, slots,
  CASE WHEN balance IS NULL OR balance < 50 OR slots <= 0 THEN 0.0 ELSE least(balance / slots, 2000.0) END AS budget
FROM t
"""

_EXECUTIONS_SQL = """
SELECT *, regexp_extract(exec_id, '^(.*)\\.[^.]*$', 1) AS trade_key
FROM execution_reports WHERE report = 'execution'
QUALIFY row_number() OVER (PARTITION BY regexp_extract(exec_id, '^(.*)\\.[^.]*$', 1) ORDER BY seq DESC) = 1
"""

TRADE_LOG_SQL = f"""
WITH ex AS ({_EXECUTIONS_SQL}),
com AS (
  SELECT exec_id, commission, realized_pnl FROM execution_reports WHERE report = 'commission'
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY seq DESC) = 1
)
SELECT ex.trade_key, ex.exec_id, ex.ts, ex.account, ex.order_id, ex.perm_id, ex.symbol, ex.side, ex.shares, ex.price,
       com.commission,
       CASE WHEN com.realized_pnl = 1.7976931348623157E308 THEN NULL ELSE com.realized_pnl END AS realized_pnl
FROM ex LEFT JOIN com ON com.exec_id = ex.exec_id
"""

FILL_COST_SQL = f"""
WITH ex AS ({_EXECUTIONS_SQL}),
com AS (
  SELECT exec_id, commission FROM execution_reports WHERE report = 'commission'
  QUALIFY row_number() OVER (PARTITION BY exec_id ORDER BY seq DESC) = 1
), firsts AS (
  SELECT ex.perm_id, ex.exec_id, ex.price, ex.shares, com.commission
  FROM ex LEFT JOIN com ON com.exec_id = ex.exec_id
  QUALIFY row_number() OVER (PARTITION BY ex.perm_id ORDER BY ex.seq) = 1
)
SELECT perm_id, exec_id, price, shares, commission, price * shares + commission AS cost FROM firsts
"""

FILTER_EXECUTIONS_SQL = f"""
SELECT trade_key, exec_id, ts, account, symbol, side, shares, price
FROM ({_EXECUTIONS_SQL})
WHERE client_id = 0 AND symbol = 'VXLN' AND side = 'BOT' AND ts >= TIMESTAMPTZ '2025-03-10 00:00:00+00'
"""


# r1: one decimal, halves to even.
_R1 = "round_even(({x}) * 10, 0) / 10"

SIZE_POSITIONS_SQL = _sp.macd_stoch_prefix() + f""",
budgets AS ({TRADE_BUDGET_SQL}),
cands AS (
  SELECT k.symbol, k.close FROM kept k
  WHERE k.entry AND k.ts = (SELECT max(b.ts) FROM bars b WHERE b.symbol = k.symbol)
)
SELECT account, symbol, close, quantity FROM (
  SELECT b.account, c.symbol, c.close, CAST(least(floor(b.budget / c.close), 500) AS BIGINT) AS quantity
  FROM budgets b, cands c WHERE b.budget > 0
) WHERE quantity > 0
"""

_LAST_BAR_ATR = """last_bar AS (
  SELECT s.symbol, s.close, a.atr FROM src s JOIN atr_out a USING (symbol, rn)
  QUALIFY row_number() OVER (PARTITION BY s.symbol ORDER BY s.ts DESC) = 1
)"""

_HOLDINGS_PREFIX = "WITH RECURSIVE " + _sp.bars_cte() + ",\n" + _sp.inputs_cte() + ",\n" + _sp.atr_ctes(60) + ",\n" + _LAST_BAR_ATR + f""",
longs AS (SELECT * FROM ({CURRENT_POSITIONS_SQL}) WHERE position > 0),
active AS (SELECT * FROM ({ORDER_STATUS_BOOK_SQL}) WHERE active)"""

REFRESH_STOPS_SQL = _HOLDINGS_PREFIX + f""",
base AS (
  SELECT l.account, l.symbol, l.position, lb.close, lb.atr,
         (SELECT max(a.order_id) FROM active a WHERE a.account = l.account AND a.symbol = l.symbol) AS cancel_id
  FROM longs l JOIN last_bar lb ON lb.symbol = l.symbol
  WHERE lb.atr IS NOT NULL
)
SELECT account, symbol, 'CANCEL' AS intent, cancel_id AS order_id, CAST(NULL AS VARCHAR) AS action,
       CAST(NULL AS VARCHAR) AS order_type, CAST(NULL AS DOUBLE) AS quantity, CAST(NULL AS DOUBLE) AS aux_price
FROM base WHERE cancel_id IS NOT NULL
UNION ALL
SELECT account, symbol, 'PLACE', CAST(NULL AS BIGINT), 'SELL', 'STP', position, {_R1.format(x="close - atr")}
FROM base WHERE cancel_id IS NOT NULL
"""

PROTECT_POSITIONS_SQL = _HOLDINGS_PREFIX + f""",
base AS (
  SELECT l.account, l.symbol, l.position, l.avg_cost, lb.close, lb.atr,
         (SELECT count(*) FROM active a WHERE a.account = l.account AND a.symbol = l.symbol) AS n_active
  FROM longs l JOIN last_bar lb ON lb.symbol = l.symbol
),
profit AS (SELECT * FROM base WHERE n_active > 0 AND close * position > avg_cost * position + 2)
SELECT account, symbol, 'PLACE' AS intent, CAST(NULL AS BIGINT) AS order_id, 'SELL' AS action, 'STP' AS order_type,
       position AS quantity, CAST(NULL AS DOUBLE) AS lmt_price, {_R1.format(x="close - atr")} AS aux_price
FROM base WHERE n_active = 0
UNION ALL
SELECT a.account, a.symbol, 'CANCEL', a.order_id, NULL, NULL, NULL, NULL, NULL
FROM active a JOIN profit p ON p.account = a.account AND p.symbol = a.symbol
UNION ALL
SELECT account, symbol, 'PLACE', NULL, 'SELL', 'STP', position, NULL, {_R1.format(x="close - atr")} FROM profit
UNION ALL
SELECT account, symbol, 'PLACE', NULL, 'SELL', 'LMT', position, {_R1.format(x="close * 1.001")}, NULL FROM profit
"""

_HELD_SQL = f"SELECT account, symbol FROM ({CURRENT_POSITIONS_SQL})"
_TREND_FIRED_SQL = _sp.trend_fired_sql()


def _order_legs_sql(fired_sql: str, legs: str) -> str:
    """Legs of new entry orders for firing symbols, without their order ids."""
    return "WITH " + _sp.bars_cte("5 mins", "TRADES", "lastbars") + f""",
fired AS ({fired_sql}),
cands AS (
  SELECT f.* FROM fired f
  WHERE f.ts = (SELECT max(b.ts) FROM lastbars b WHERE b.symbol = f.symbol)
),
budgets AS ({TRADE_BUDGET_SQL}),
pairs AS (
  SELECT b.account, b.slots, c.*, CAST(least(floor(b.budget / c.close), 500) AS BIGINT) AS quantity
  FROM budgets b, cands c
  WHERE b.budget > 0 AND NOT EXISTS (SELECT 1 FROM ({_HELD_SQL}) h WHERE h.account = b.account AND h.symbol = c.symbol)
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account ORDER BY symbol) AS n FROM pairs WHERE quantity > 0
  ) WHERE n <= slots
)
{legs}
"""


ENTRY_ORDER_LEGS_SQL = _order_legs_sql(
    "SELECT symbol, ts, close, atr FROM (" + _sp.macd_stoch_prefix() + " SELECT * FROM kept WHERE entry)",
    f"""SELECT account, symbol, 'PLACE' AS intent, 'BUY' AS action, 'MKT' AS order_type, CAST(quantity AS DOUBLE) AS quantity,
       CAST(NULL AS DOUBLE) AS lmt_price, CAST(NULL AS DOUBLE) AS aux_price FROM kept
UNION ALL
SELECT account, symbol, 'PLACE', 'SELL', 'STP', quantity, NULL, {_R1.format(x="close - atr")} FROM kept""",
)

BRACKET_ORDER_LEGS_SQL = _order_legs_sql(
    "SELECT symbol, ts, close, low, atr FROM (" + _TREND_FIRED_SQL + ")",
    f"""SELECT account, symbol, leg, action, order_type, CAST(quantity AS DOUBLE) AS quantity, lmt_price, aux_price
FROM (
  SELECT account, symbol, 'parent' AS leg, 'BUY' AS action, 'LMT' AS order_type, quantity, p AS lmt_price,
         CAST(NULL AS DOUBLE) AS aux_price FROM (SELECT *, {_R1.format(x="(close + low) / 2")} AS p FROM kept)
  UNION ALL
  SELECT account, symbol, 'stop', 'SELL', 'STP', quantity, NULL, {_R1.format(x="p - atr")}
  FROM (SELECT *, {_R1.format(x="(close + low) / 2")} AS p FROM kept)
  UNION ALL
  SELECT account, symbol, 'target', 'SELL', 'LMT', quantity, {_R1.format(x="p * 1.005")}, NULL
  FROM (SELECT *, {_R1.format(x="(close + low) / 2")} AS p FROM kept)
)""",
)

PORTFOLIO_SNAPSHOT_SQL = "WITH " + _sp.bars_cte() + """,
last_close AS (
  SELECT symbol, ts AS price_ts, close AS market_price FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
),
latest AS (
  SELECT account, symbol, arg_max(sec_type, seq) AS sec_type, arg_max(currency, seq) AS currency,
         arg_max(position, seq) AS position, arg_max(avg_cost, seq) AS avg_cost
  FROM position_events WHERE sec_type <> 'CASH'
  GROUP BY account, symbol HAVING bool_or(position <> 0)
)
SELECT l.account, l.symbol, l.sec_type, l.currency, l.position, l.avg_cost, c.price_ts, c.market_price,
       l.position * c.market_price AS market_value, (c.market_price - l.avg_cost) * l.position AS unrealized_pnl
FROM latest l LEFT JOIN last_close c ON c.symbol = l.symbol
"""
