"""Jobs over quotes, order books and stored history: costs, pressure, pages, gaps and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import bars as tb
from candlewick.operators import book as bk
from candlewick.operators import quotes as qt
from candlewick.operators import screens as sc
from candlewick.operators.account import trade_log
from candlewick.operators.audit import feed_audit as audit_feed
from candlewick.plans.account_jobs import TRADE_LOG_SQL
from candlewick.plans.common import tables
from candlewick.plans.market_jobs import KLINE_BARS_CTE, TICKS_CTE, hourly_klines
from candlewick.sources.klines import missing_hours
from candlewick.sources.ticks import clean_ticks


def execution_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How much worse than the middle of the standing quote was each fill?"""
    reports, ticks = tables(spark, folder, "execution_reports", "tick_records")
    return qt.execution_quality(trade_log(reports), ticks)


def order_flow_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Did buyers or sellers take the quotes in each five minutes?"""
    (ticks,) = tables(spark, folder, "tick_records")
    return qt.order_flow_bars(clean_ticks(ticks), ticks)


def quote_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute bars of bid, ask and midpoint prices."""
    (ticks,) = tables(spark, folder, "tick_records")
    return qt.quote_bars(ticks)


def depth_history(spark: SparkSession, folder: str) -> DataFrame:
    """What did every order book look like, minute by minute?"""
    (updates,) = tables(spark, folder, "depth_updates")
    return bk.depth_history(updates)


def tick_lookback_page(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 1,000 trade prints of the twelve days before each requested end time."""
    ticks, requests = tables(spark, folder, "tick_records", "bar_requests")
    end = F.try_to_timestamp("end_time", F.lit("yyyyMMdd HH:mm:ss")).alias("end_ts")
    return tb.lookback_page(ticks, requests.select("symbol", end).where("end_ts is not null").distinct())


def kline_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Which hours of the exchange history have to be fetched again?"""
    return missing_hours(hourly_klines(spark, folder))


def scan_board(spark: SparkSession, folder: str) -> DataFrame:
    """The market scanner's rankings of the latest trade date, side by side."""
    ticks, listings = tables(spark, folder, "tick_records", "listings")
    return sc.scan_board(clean_ticks(ticks, cluster_seconds=3600), listings)


def feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many ticks of each day came twice, late, unusable or outside trading hours?"""
    (ticks,) = tables(spark, folder, "tick_records")
    return audit_feed(ticks)


# Reference SQL (DuckDB dialect) of each job over the feed tables.

QUOTES_CTE = """quotes AS (
  SELECT symbol, epoch_s, make_timestamp(epoch_s * 1000000) AS quote_ts, bid, ask FROM tick_records
  WHERE tick_type = 3 AND bid > 0 AND ask > 0
  QUALIFY row_number() OVER (PARTITION BY symbol, epoch_s ORDER BY seq DESC) = 1
)"""

EXECUTION_QUALITY_SQL = f"""
WITH {QUOTES_CTE},
fills AS ({TRADE_LOG_SQL})
SELECT *, slippage * shares AS cost FROM (
  SELECT f.trade_key, f.account, f.symbol, f.side, f.ts, f.shares, f.price, q.quote_ts, q.bid, q.ask,
    round(CASE f.side WHEN 'BOT' THEN f.price - (q.bid + q.ask) / 2 WHEN 'SLD' THEN (q.bid + q.ask) / 2 - f.price END, 6) AS slippage
  FROM fills f ASOF LEFT JOIN quotes q ON f.symbol = q.symbol AND epoch_us(f.ts) >= epoch_us(q.quote_ts)
)
"""

ORDER_FLOW_BARS_SQL = "WITH " + TICKS_CTE + f""",
{QUOTES_CTE},
sided AS (
  SELECT t.symbol, make_timestamp(t.epoch_s // 300 * 300000000) AS ts, t.size, t.price - (q.bid + q.ask) / 2 AS above
  FROM ticks t ASOF LEFT JOIN quotes q ON t.symbol = q.symbol AND t.epoch_s >= q.epoch_s
),
bars AS (
  SELECT symbol, ts,
    CAST(coalesce(sum(size) FILTER (WHERE above > 0.000001), 0) AS BIGINT) AS buy_volume,
    CAST(coalesce(sum(size) FILTER (WHERE above < -0.000001), 0) AS BIGINT) AS sell_volume,
    CAST(coalesce(sum(size) FILTER (WHERE above IS NULL OR abs(above) <= 0.000001), 0) AS BIGINT) AS undecided_volume
  FROM sided GROUP BY ALL
)
SELECT *, CASE WHEN buy_volume + sell_volume <> 0 THEN (buy_volume - sell_volume) / (buy_volume + sell_volume) END AS imbalance
FROM bars
"""

QUOTE_BARS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM tick_records WHERE tick_type IN (3, 4)),
prices AS (
  SELECT symbol, 'BID' AS series, epoch_s, seq, bid AS price FROM r WHERE tick_type = 3
  UNION ALL SELECT symbol, 'ASK', epoch_s, seq, ask FROM r WHERE tick_type = 3
  UNION ALL SELECT symbol, 'MIDPOINT', epoch_s, seq, price FROM r WHERE tick_type = 4
)
SELECT symbol, series, make_timestamp(epoch_s // 300 * 300000000) AS ts, first(price ORDER BY epoch_s, seq) AS open,
  max(price) AS high, min(price) AS low, last(price ORDER BY epoch_s, seq) AS close, count(*) AS quotes
FROM prices WHERE price > 0 GROUP BY ALL
"""

TICK_LOOKBACK_PAGE_SQL = "WITH " + TICKS_CTE + """,
requests AS (
  SELECT DISTINCT symbol, try_strptime(end_time, '%Y%m%d %H:%M:%S') AS end_ts FROM bar_requests
  WHERE try_strptime(end_time, '%Y%m%d %H:%M:%S') IS NOT NULL
),
newest AS (
  SELECT r.symbol, r.end_ts, t.seq, t.ts, t.price, t.size
  FROM requests r JOIN ticks t ON t.symbol = r.symbol AND t.ts < r.end_ts AND t.ts >= r.end_ts - INTERVAL 12 DAY
  QUALIFY row_number() OVER (PARTITION BY r.symbol, r.end_ts ORDER BY t.ts DESC, t.seq DESC) <= 1000
)
SELECT symbol, end_ts, CAST(row_number() OVER (PARTITION BY symbol, end_ts ORDER BY ts, seq) AS INTEGER) AS pos, seq, ts, price, size
FROM newest
"""

KLINE_GAPS_SQL = "WITH " + KLINE_BARS_CTE + """,
held AS (SELECT DISTINCT symbol, epoch_ms(ts) // 3600000 AS hour FROM klines WHERE bar_interval = '1h'),
missing AS (
  SELECT c.symbol, c.hour, c.hour - row_number() OVER (PARTITION BY c.symbol ORDER BY c.hour) AS run
  FROM (
    SELECT symbol, unnest(range(min(hour), (SELECT max(hour) + 1 FROM held))) AS hour FROM held GROUP BY symbol
  ) c ANTI JOIN held h ON h.symbol = c.symbol AND h.hour = c.hour
)
SELECT symbol, min(hour) * 3600000 AS start_ms, max(hour) * 3600000 + 3599000 AS end_ms, count(*) AS hours
FROM missing GROUP BY symbol, run
"""

SCAN_BOARD_SQL = "WITH " + TICKS_CTE + """,
days AS (
  SELECT symbol, CAST(ts AS DATE) AS date, first(price ORDER BY ts, seq) AS open, last(price ORDER BY ts, seq) AS close,
    max(price) - min(price) AS price_range, sum(size) AS volume, sum(price * size) AS traded, count(*) AS trades
  FROM ticks GROUP BY ALL
),
day AS (
  SELECT d.*, l.market_cap FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous FROM days) d
  LEFT JOIN listings l ON l.symbol = d.symbol
  WHERE d.date = (SELECT max(date) FROM days) AND d.close >= 5 AND d.volume >= 10000
),
scans AS (
  SELECT 'TOP_PERC_GAIN' AS scan, symbol, (close / open - 1) * 100 AS value, 1 AS sign FROM day
  UNION ALL SELECT 'TOP_PERC_LOSE', symbol, (close / open - 1) * 100, -1 FROM day
  UNION ALL SELECT 'MOST_ACTIVE', symbol, volume, 1 FROM day
  UNION ALL SELECT 'MOST_ACTIVE_USD', symbol, traded, 1 FROM day
  UNION ALL SELECT 'HIGH_OPEN_GAP', symbol, (open / previous - 1) * 100, 1 FROM day
  UNION ALL SELECT 'LOW_OPEN_GAP', symbol, (open / previous - 1) * 100, -1 FROM day
  UNION ALL SELECT 'TOP_PRICE_RANGE', symbol, price_range, 1 FROM day
  UNION ALL SELECT 'TOP_TRADE_COUNT', symbol, trades, 1 FROM day
  UNION ALL SELECT 'MARKET_CAP_USD_DESC', symbol, market_cap, 1 FROM day
  UNION ALL SELECT 'MARKET_CAP_USD_ASC', symbol, market_cap, -1 FROM day
)
SELECT scan, CAST(rank AS INTEGER) AS rank, symbol, value FROM (
  SELECT *, row_number() OVER (PARTITION BY scan ORDER BY value * sign DESC, symbol) AS rank FROM scans WHERE value IS NOT NULL
) WHERE rank <= 25
"""

FEED_AUDIT_SQL = """
WITH records AS (SELECT DISTINCT ON (seq) *, count(*) OVER (PARTITION BY seq) AS copies FROM tick_records),
timed AS (
  SELECT *, make_timestamp(epoch_s * 1000000) AS ts, greatest(0, coalesce(max(epoch_s) OVER (
      PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_s, 0)) AS delay,
    coalesce(CASE WHEN tick_type IN (1, 2) THEN price > 0 AND size >= 0 WHEN tick_type = 3 THEN bid > 0 AND ask > 0
      WHEN tick_type = 4 THEN price > 0 END, false) AS usable
  FROM records
)
SELECT symbol, CAST(ts AS DATE) AS day, tick_type, count(*) AS records, CAST(sum(copies - 1) AS BIGINT) AS repeats,
  count(*) FILTER (WHERE delay > 0) AS late, max(delay) AS max_delay_s, count(*) FILTER (WHERE NOT usable) AS invalid,
  count(*) FILTER (WHERE isodow(ts) > 5 OR CAST(ts AS TIME) < TIME '14:30:00' OR CAST(ts AS TIME) >= TIME '21:00:00') AS off_hours
FROM timed GROUP BY ALL
"""
