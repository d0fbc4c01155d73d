"""Jobs over ticks, exchange history pages, listings and daily bars."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import bars as tb
from candlewick.operators import book as bk
from candlewick.operators import options as oc
from candlewick.operators import screens as sc
from candlewick.plans.common import daily_bars, tables
from candlewick.plans.sql_parts import bars_cte
from candlewick.session import fresh_path
from candlewick.sources import klines as kl
from candlewick.sources.bar_files import read_bar_csv, write_bar_csv
from candlewick.sources import ticks as tk
from candlewick.sources.broker import add_continuous_bars, ingest_broker_bars, store_bars


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    (raw,) = tables(spark, folder, "tick_records")
    return tk.clean_ticks(raw)


def tick_store_load(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Validate raw ticks, quarantine the invalid ones and store the clean
    prints partitioned by trade date; returns the stored table."""
    (raw,) = tables(spark, folder, "tick_records")
    path = path or fresh_path(spark, "tick_store")
    tk.load_tick_store(raw, f"{path}/ticks", f"{path}/quarantine")
    return tk.read_tick_store(spark, f"{path}/ticks").select(*tk.TICK_COLUMNS)


def tick_bars_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute OHLCV bars of the clean trade prints, one shuffle from raw ticks."""
    (raw,) = tables(spark, folder, "tick_records")
    return tb.resample(tk.clean_ticks(raw, cluster_seconds=300), "5 minutes", block_seconds=300)


def vwap_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars with VWAP and trade count, one shuffle from raw ticks."""
    (raw,) = tables(spark, folder, "tick_records")
    return tb.resample(tk.clean_ticks(raw, cluster_seconds=60), "1 minute", with_wap=True, block_seconds=60)


def hourly_bar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bars rolled up from the one-minute tick bars, with re-weighted VWAP and trade count."""
    return tb.roll_up(vwap_bars(spark, folder), "1 hour")


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return tb.price_histogram(ticks(spark, folder), step=0.05)


def session_filter(
    spark: SparkSession, folder: str, end: str = "2025-03-28 21:00:00", duration_days: int = 5
) -> DataFrame:
    """Trade prints of the last ``duration_days`` before ``end`` inside the regular session."""
    (raw,) = tables(spark, folder, "tick_records")
    start = (datetime.fromisoformat(end) - timedelta(days=duration_days)).isoformat(sep=" ")
    t = tb.session_filter(tk.clean_ticks(raw, since=start, until=end), end, f"{duration_days} days")
    return t.select("seq", "symbol", "ts", "price", "size")


def history_page(spark: SparkSession, folder: str) -> DataFrame:
    start = "2025-03-10 15:00:00"
    (raw,) = tables(spark, folder, "tick_records")
    t = tk.clean_ticks(raw, since=start)
    requests = t.select("symbol").distinct().withColumn("start", F.lit(start).cast("timestamp"))
    return tb.history_page(t, requests, n=1000)


def market_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Top gainers of the latest trade date after price and volume filters.

    The latest date is one scalar (the newest valid print's second), found
    by a column-pruned pass; only that day's prints are then cleaned and
    summarised, so the scan of the day can skip the rest of the history.
    """
    (raw,) = tables(spark, folder, "tick_records")
    valid = (F.col("tick_type") == tk.ALL_LAST) & (F.col("price") > 0) & (F.col("size") >= 0)
    newest = raw.where(valid).agg(F.max("epoch_s")).first()[0]
    if newest is None:
        return sc.market_scan(tb.daily_summary(tk.clean_ticks(raw)), min_price=5.0, min_volume=10000, n=25)
    day = datetime.fromtimestamp(newest, tz=timezone.utc).date()
    since, until = day.isoformat(), (day + timedelta(days=1)).isoformat()
    day_ticks = tk.clean_ticks(raw, since=since, until=until)
    return sc.market_scan(tb.daily_summary(day_ticks), min_price=5.0, min_volume=10000, n=25)


def broker_bar_ingest(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Ingest bar callbacks and upsert them into the bar table at ``path``
    (a fresh table when none is given); returns the merged table."""
    bars, requests = tables(spark, folder, "broker_bars", "bar_requests")
    return store_bars(ingest_broker_bars(bars, requests), path or fresh_path(spark, "bar_table"))


def continuous_bars(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """One five-minute series per symbol: the broker's bars and, where it has none, bars of our own ticks."""
    bars, requests = tables(spark, folder, "broker_bars", "bar_requests")
    path = path or fresh_path(spark, "continuous_bars")
    live = tick_bars_5min(spark, folder)
    add_continuous_bars(live, "live", F.col("trade_count"), path)
    history = ingest_broker_bars(bars, requests.where("bar_size = '5 mins' and what_to_show = 'TRADES'"))
    return add_continuous_bars(history.withColumnRenamed("bar_count", "trade_count"), "history", F.col("seq"), path)


def order_book(spark: SparkSession, folder: str) -> DataFrame:
    """The current book of every symbol: all levels of both sides after its latest subscription's operations."""
    (updates,) = tables(spark, folder, "depth_updates")
    return bk.replay_book(bk.latest_subscription(updates))


def depth_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """How much can be traded down to each level of the book, and at what average price?"""
    return bk.depth_cumulative(order_book(spark, folder))


def option_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Puts and calls of each underlying by expiry and strike, with their latest quotes and model greeks."""
    contracts, ticks = tables(spark, folder, "option_contracts", "option_greeks")
    return oc.option_chain(contracts, ticks)


def series_extent(spark: SparkSession, folder: str) -> DataFrame:
    bars, requests = tables(spark, folder, "broker_bars", "bar_requests")
    b = ingest_broker_bars(bars, requests)
    return b.groupBy("symbol", "bar_size").agg(
        F.min("low").alias("low"), F.max("high").alias("high"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("bars"),
    )


def kline_backfill(spark: SparkSession, folder: str, path: str | None = None, existing: str | None = None) -> DataFrame:
    """Parse history pages, quarantine non-bar pages, and merge the bars into the bar table.

    Per (symbol, interval, time) the copy from the latest fetch wins (ties:
    higher page id), across the new pages and, when ``existing`` names a bar
    table written by an earlier run, the bars stored there.  The merged table
    is written to a new folder partitioned by symbol, keeping each bar's fetch
    time and page id for the next merge; the job returns its bar columns.
    """
    (pages,) = tables(spark, folder, "kline_pages")
    page_bars, bad = kl.split_pages(pages)
    if existing is not None:
        stored = spark.read.parquet(f"{existing}/bars").select(*kl.KLINE_KEY, *kl.KLINE_COLUMNS, *kl.PROVENANCE)
        page_bars = page_bars.select(*kl.KLINE_KEY, *kl.KLINE_COLUMNS, *kl.PROVENANCE).unionByName(stored)
    merged = kl.merge_klines(page_bars, keep_provenance=True)
    path = path or fresh_path(spark, "klines")
    bad.write.mode("overwrite").parquet(f"{path}/quarantine")
    merged.hint("rebalance", "symbol").write.mode("overwrite").partitionBy("symbol").parquet(f"{path}/bars")
    return spark.read.parquet(f"{path}/bars").select(*kl.KLINE_KEY, *kl.KLINE_COLUMNS)


def hourly_klines(spark: SparkSession, folder: str) -> DataFrame:
    (pages,) = tables(spark, folder, "kline_pages")
    return kl.kline_bars(pages, "1h")


def _exchange_symbols(spark, folder):
    (pages,) = tables(spark, folder, "kline_pages")
    return pages.select("symbol").distinct()


def filter_markets(spark: SparkSession, folder: str) -> DataFrame:
    return sc.filter_markets(_exchange_symbols(spark, folder), ["USDT", "EUR", "BTC"])


def exclude_leveraged(spark: SparkSession, folder: str) -> DataFrame:
    return sc.exclude_leveraged(_exchange_symbols(spark, folder))


def backfill_windows(spark: SparkSession, folder: str) -> DataFrame:
    return sc.backfill_windows(_exchange_symbols(spark, folder), "2025-02-01", "2025-03-31")


def crypto_surge_screen(spark: SparkSession, folder: str) -> DataFrame:
    return sc.surge_flags(hourly_klines(spark, folder), windows=(1, 2, 4), threshold=0.5)


def top_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    (listings,) = tables(spark, folder, "listings")
    return sc.top_market_cap(listings, 250)


def build_instruments(spark: SparkSession, folder: str) -> DataFrame:
    (listings,) = tables(spark, folder, "listings")
    return sc.build_instruments(listings)


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    (listings,) = tables(spark, folder, "listings")
    return sc.label_encode(listings, "sector")


def screen_movers(spark: SparkSession, folder: str) -> DataFrame:
    (listings,) = tables(spark, folder, "listings")
    return sc.screen_movers(daily_bars(spark, folder), sc.top_market_cap(listings, 250), num_extract=20)


def screen_gainers(spark: SparkSession, folder: str) -> DataFrame:
    (listings,) = tables(spark, folder, "listings")
    return sc.screen_gainers(daily_bars(spark, folder), sc.top_market_cap(listings, 200), num_extract=40)


# Reference SQL (DuckDB dialect) of each job over the feed tables.


TICKS_CTE = """ticks AS (
  SELECT symbol, seq, price, size, exchange, conditions, mask, epoch_s,
    make_timestamp((epoch_s * 1000 + least(row_number() OVER (PARTITION BY symbol, epoch_s ORDER BY seq) - 1, 999)) * 1000) AS ts
  FROM (SELECT DISTINCT ON (seq) * FROM tick_records WHERE tick_type = 2 ORDER BY seq)
  WHERE price > 0 AND size >= 0
)"""

TICK_STORE_LOAD_SQL = "WITH " + TICKS_CTE + """
SELECT symbol, ts, seq, price, size, exchange, conditions,
       (mask & 1) <> 0 AS past_limit, (mask & 2) <> 0 AS unreported
FROM ticks
"""


def _resample_sql(seconds: int, wap: bool) -> str:
    extra = (
        "CASE WHEN sum(size) <> 0 THEN sum(price * size) / sum(size) END AS wap, count(*) AS count"
        if wap else "count(*) AS trade_count"
    )
    return "WITH " + TICKS_CTE + f"""
SELECT symbol, make_timestamp(CAST(floor(epoch_us(ts) / {seconds * 1_000_000}) AS BIGINT) * {seconds * 1_000_000}) AS ts,
  first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
  last(price ORDER BY ts, seq) AS close, CAST(sum(size) AS BIGINT) AS volume, {extra}
FROM ticks GROUP BY ALL
"""


TICK_BARS_5MIN_SQL = _resample_sql(300, False)
VWAP_BARS_SQL = _resample_sql(60, True)

PRICE_HISTOGRAM_SQL = "WITH " + TICKS_CTE + """
SELECT symbol, floor(price / CAST(0.05 AS DOUBLE)) * CAST(0.05 AS DOUBLE) AS level,
       CAST(sum(size) AS BIGINT) AS size, count(*) AS trades
FROM ticks GROUP BY ALL
"""

SESSION_FILTER_SQL = "WITH " + TICKS_CTE + """
SELECT seq, symbol, ts, price, size FROM ticks
WHERE ts >= TIMESTAMP '2025-03-23 21:00:00' AND ts < TIMESTAMP '2025-03-28 21:00:00'
  AND CAST(ts AS TIME) >= TIME '14:30:00' AND CAST(ts AS TIME) < TIME '21:00:00'
  AND dayofweek(ts) BETWEEN 1 AND 5
"""

HISTORY_PAGE_SQL = "WITH " + TICKS_CTE + """
SELECT symbol, CAST(pos AS INTEGER) AS pos, seq, ts, price, size FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS pos
  FROM ticks WHERE ts >= TIMESTAMP '2025-03-10 15:00:00'
) WHERE pos <= 1000
"""

MARKET_SCAN_SQL = "WITH " + TICKS_CTE + """,
daily AS (
  SELECT symbol, CAST(ts AS DATE) AS date, first(price ORDER BY ts, seq) AS open,
         last(price ORDER BY ts, seq) AS close, CAST(sum(size) AS BIGINT) AS volume
  FROM ticks GROUP BY ALL
)
SELECT symbol, gain, close, volume, CAST(rank AS INTEGER) AS rank FROM (
  SELECT symbol, (close / open - 1) * 100 AS gain, close, volume,
         row_number() OVER (ORDER BY (close / open - 1) * 100 DESC, symbol) AS rank
  FROM daily WHERE date = (SELECT max(date) FROM daily) AND close >= 5 AND volume >= 10000 AND open <> 0
) WHERE rank <= 25
"""

KLINE_BARS_CTE = """page_bars AS (
  SELECT page_id, symbol, bar_interval, fetched_at,
    make_timestamp(CAST(TRY_CAST(json_extract_string(b, '$[0]') AS DOUBLE) AS BIGINT) * 1000) AS ts,
    TRY_CAST(json_extract_string(b, '$[1]') AS DOUBLE) AS open,
    TRY_CAST(json_extract_string(b, '$[2]') AS DOUBLE) AS high,
    TRY_CAST(json_extract_string(b, '$[3]') AS DOUBLE) AS low,
    TRY_CAST(json_extract_string(b, '$[4]') AS DOUBLE) AS close,
    TRY_CAST(json_extract_string(b, '$[5]') AS DOUBLE) AS volume
  FROM (
    SELECT *, unnest(json_extract(payload, '$[*]')) AS b FROM kline_pages
    WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
  )
),
klines AS (
  SELECT symbol, bar_interval, ts, open, high, low, close, volume FROM page_bars WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, ts ORDER BY fetched_at DESC, page_id DESC) = 1
)"""

KLINE_BACKFILL_SQL = "WITH " + KLINE_BARS_CTE + """
SELECT * FROM klines
"""

FILTER_MARKETS_SQL = """
SELECT s.symbol, m.market FROM (SELECT DISTINCT symbol FROM kline_pages) s
JOIN (VALUES ('USDT'), ('EUR'), ('BTC')) m(market) ON contains(s.symbol, m.market)
"""

EXCLUDE_LEVERAGED_SQL = """
SELECT DISTINCT symbol FROM kline_pages WHERE NOT contains(symbol, 'UP') AND NOT contains(symbol, 'DOWN')
"""

BACKFILL_WINDOWS_SQL = """
SELECT s.symbol, CAST(d.day AS DATE) AS day, epoch_ms(d.day) AS start_ms, epoch_ms(d.day) + 86399000 AS end_ms
FROM (SELECT DISTINCT symbol FROM kline_pages) s,
     generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-31', INTERVAL 1 DAY) d(day)
"""

CRYPTO_SURGE_SCREEN_SQL = "WITH " + KLINE_BARS_CTE + """,
chg AS (
  SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS back,
    CASE WHEN lag(close) OVER w IS NULL OR close IS NULL THEN NULL
         WHEN lag(close) OVER w = 0 THEN CASE WHEN close > 0 THEN CAST('inf' AS DOUBLE) ELSE 0 END
         ELSE close / lag(close) OVER w - 1 END AS c,
    CASE WHEN lag(volume) OVER w IS NULL OR volume IS NULL THEN NULL
         WHEN lag(volume) OVER w = 0 THEN CASE WHEN volume > 0 THEN CAST('inf' AS DOUBLE) ELSE 0 END
         ELSE volume / lag(volume) OVER w - 1 END AS v
  FROM klines WHERE bar_interval = '1h'
  WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol,
  coalesce(max(c) FILTER (WHERE back <= 1) > 0.5, false) AS close_1,
  coalesce(max(c) FILTER (WHERE back <= 2) > 0.5, false) AS close_2,
  coalesce(max(c) FILTER (WHERE back <= 4) > 0.5, false) AS close_4,
  coalesce(max(v) FILTER (WHERE back <= 1) > 0.5, false) AS volume_1,
  coalesce(max(v) FILTER (WHERE back <= 2) > 0.5, false) AS volume_2,
  coalesce(max(v) FILTER (WHERE back <= 4) > 0.5, false) AS volume_4
FROM chg GROUP BY symbol
"""

TOP_MARKET_CAP_SQL = """
SELECT symbol, market_cap, CAST(rank AS INTEGER) AS rank FROM (
  SELECT symbol, market_cap, row_number() OVER (ORDER BY market_cap DESC, symbol) AS rank
  FROM listings WHERE market_cap IS NOT NULL
) WHERE rank <= 250
"""

BUILD_INSTRUMENTS_SQL = """
SELECT symbol AS listing_symbol,
  CASE WHEN regexp_matches(symbol, '^[^/]+/[^/]+$') THEN split_part(symbol, '/', 1) ELSE symbol END AS symbol,
  CASE WHEN regexp_matches(symbol, '^[^/]+/[^/]+$') THEN 'CASH' ELSE coalesce(sec_type, 'STK') END AS sec_type,
  CASE WHEN regexp_matches(symbol, '^[^/]+/[^/]+$') THEN split_part(symbol, '/', 2) ELSE coalesce(currency, 'USD') END AS currency,
  CASE WHEN regexp_matches(symbol, '^[^/]+/[^/]+$') THEN 'IDEALPRO' ELSE coalesce(primary_exchange, 'ISLAND') END AS exchange
FROM listings
"""

LABEL_ENCODE_SQL = """
SELECT l.symbol, l.sector, c.code AS sector_code FROM listings l LEFT JOIN (
  SELECT sector, CAST(row_number() OVER (ORDER BY sector COLLATE "binary") - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT sector FROM listings WHERE sector IS NOT NULL)
) c ON c.sector = l.sector
"""

_BROKER_BARS = """ingested AS (
  SELECT r.symbol, r.bar_size, r.what_to_show,
    coalesce(try_strptime(b.bar_date, '%Y%m%d  %H:%M:%S'), try_strptime(b.bar_date, '%Y%m%d')) AS ts,
    b.open, b.high, b.low, b.close,
    CASE WHEN b.volume = -1 THEN NULL ELSE b.volume END AS volume,
    CASE WHEN b.wap = -1 THEN NULL ELSE b.wap END AS wap,
    CASE WHEN b.bar_count = -1 THEN NULL ELSE b.bar_count END AS bar_count
  FROM broker_bars b JOIN bar_requests r ON r.req_id = b.req_id
  WHERE coalesce(try_strptime(b.bar_date, '%Y%m%d  %H:%M:%S'), try_strptime(b.bar_date, '%Y%m%d')) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.symbol, r.bar_size, r.what_to_show,
      coalesce(try_strptime(b.bar_date, '%Y%m%d  %H:%M:%S'), try_strptime(b.bar_date, '%Y%m%d')) ORDER BY b.seq DESC) = 1
)"""

BROKER_BAR_INGEST_SQL = "WITH " + _BROKER_BARS + """
SELECT * FROM ingested
"""

CONTINUOUS_BARS_SQL = f"""
WITH live AS ({TICK_BARS_5MIN_SQL}),
{_BROKER_BARS},
history AS (SELECT * FROM ingested WHERE bar_size = '5 mins' AND what_to_show = 'TRADES')
SELECT symbol, ts, 'history' AS source, open, high, low, close, volume, bar_count AS trade_count FROM history
UNION ALL
SELECT symbol, ts, 'live', open, high, low, close, volume, trade_count FROM live ANTI JOIN history USING (symbol, ts)
"""

SERIES_EXTENT_SQL = "WITH " + _BROKER_BARS + """
SELECT symbol, bar_size, min(low) AS low, max(high) AS high, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bars
FROM ingested GROUP BY symbol, bar_size
"""

_DAILY = "WITH " + bars_cte("1 day", "TRADES", "daily") + """,
universe AS (
  SELECT symbol FROM listings WHERE market_cap IS NOT NULL ORDER BY market_cap DESC, symbol LIMIT {n}
),
last_day AS (
  SELECT d.symbol, d.open, d.close, d.volume, (d.close / d.open - 1) * 100 AS change
  FROM daily d JOIN universe u ON u.symbol = d.symbol
  WHERE CAST(d.ts AS DATE) = (SELECT max(CAST(ts AS DATE)) FROM daily) AND d.open <> 0
)"""

SCREEN_MOVERS_SQL = _DAILY.format(n=250) + """,
active AS (SELECT * FROM last_day ORDER BY volume DESC, symbol LIMIT 60)
SELECT DISTINCT symbol FROM (
  (SELECT symbol FROM active ORDER BY change, symbol LIMIT 10)
  UNION ALL
  (SELECT symbol FROM active ORDER BY change DESC, symbol LIMIT 10)
)
"""

SCREEN_GAINERS_SQL = _DAILY.format(n=200) + """
SELECT symbol, change, volume, CAST(rank AS INTEGER) AS rank FROM (
  SELECT symbol, change, volume, row_number() OVER (ORDER BY volume DESC, symbol) AS rank
  FROM last_day WHERE change > 0.1
) WHERE rank <= 40
"""


def bar_csv_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export the hourly exchange bars as CSV files per symbol and read them back.

    Returns the table as read from the files, so the result is the round trip.
    """
    path = path or fresh_path(spark, "bar_csv")
    write_bar_csv(hourly_klines(spark, folder), path)
    return read_bar_csv(spark, path)


BAR_CSV_EXPORT_SQL = "WITH " + KLINE_BARS_CTE + """
SELECT symbol, ts, open, high, low, close, volume FROM klines WHERE bar_interval = '1h'
"""


HOURLY_BAR_ROLLUP_SQL = "WITH " + TICKS_CTE + """,
minute AS (
  SELECT symbol, make_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) AS ts,
    first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, seq) AS close, CAST(sum(size) AS BIGINT) AS volume,
    CASE WHEN sum(size) <> 0 THEN sum(price * size) / sum(size) END AS wap, count(*) AS count
  FROM ticks GROUP BY ALL
)
SELECT symbol, make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS ts,
  first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY ts) AS close,
  CAST(sum(volume) AS BIGINT) AS volume,
  CASE WHEN sum(volume) <> 0 THEN sum(wap * volume) / sum(volume) END AS wap, CAST(sum(count) AS BIGINT) AS count
FROM minute GROUP BY ALL
"""
