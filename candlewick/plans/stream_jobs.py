"""Streaming jobs: each reads a feed table as a stream, runs it to a
checkpointed sink (``availableNow``, so the job ends once the landed files
are consumed) and returns the sink's table.

Given a ``checkpoint`` folder that was used before, a job resumes from it:
files already consumed are not read again and nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import fresh_path, use_utc
from candlewick.sources import klines as kl
from candlewick.sources.broker import latest_per_key
from candlewick.sources.tables import stream_table, table_path
from candlewick.sources.ticks import TICK_COLUMNS
from candlewick.streaming.crypto import stream_trade_events
from candlewick.streaming import feeds
from candlewick.streaming import runner as rn
from candlewick.streaming.tick_store import fill_tick_store


def _folders(spark: SparkSession, name: str, path: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = fresh_path(spark, name)
    return path or f"{base}/table", checkpoint or f"{base}/checkpoint"


def closed_candle_stream(
    spark: SparkSession, folder: str, path: str | None = None, checkpoint: str | None = None, **source_options
) -> DataFrame:
    """Closed candles from candle messages, each (symbol, start_time) once with its earliest event.

    Malformed messages (bad JSON, no candle object) are stored beside the
    candles under ``bad``.
    """
    use_utc(spark)
    path, checkpoint = _folders(spark, "candles", path, checkpoint)
    source = stream_table(spark, table_path(folder, "candle_messages"), "candle_messages", **source_options)
    stored = rn.run_batches(source, path, checkpoint, feeds.candle_batch, {"candles": kl.first_event_per_candle})
    return kl.first_event_per_candle(stored["candles"]).select(*feeds.CANDLE_COLUMNS)


def stream_ticks(
    spark: SparkSession, folder: str, path: str | None = None, checkpoint: str | None = None, **source_options
) -> DataFrame:
    """Tick records routed by type with decoded flags, one row per seq."""
    use_utc(spark)
    path, checkpoint = _folders(spark, "routed_ticks", path, checkpoint)
    source = stream_table(spark, table_path(folder, "tick_records"), "tick_records", **source_options)
    once = lambda rows: rows.dropDuplicates(["seq"])
    return once(rn.run_batches(source, path, checkpoint, feeds.tick_batch, {"ticks": once})["ticks"])


def stream_bars(
    spark: SparkSession,
    folder: str,
    path: str | None = None,
    checkpoint: str | None = None,
    delay: str = "2 hours",
    **source_options,
) -> DataFrame:
    """Five-minute trade bars from the tick stream, appended as their buckets close."""
    use_utc(spark)
    path, checkpoint = _folders(spark, "stream_bars", path, checkpoint)
    source = stream_table(spark, table_path(folder, "tick_records"), "tick_records", **source_options)
    rn.run_append(feeds.stream_tick_bars(source, "5 minutes", delay), path, checkpoint)
    return spark.read.parquet(path)


def rt_volume_stream(
    spark: SparkSession, folder: str, path: str | None = None, checkpoint: str | None = None, **source_options
) -> DataFrame:
    """Real-time volume prints parsed into price, size, trade time and VWAP."""
    use_utc(spark)
    path, checkpoint = _folders(spark, "rt_volume", path, checkpoint)
    source = stream_table(spark, table_path(folder, "quote_events"), "quote_events", **source_options)
    rn.run_append(feeds.rt_volume(source), path, checkpoint)
    return spark.read.parquet(path)


def top_of_book(
    spark: SparkSession, folder: str, path: str | None = None, checkpoint: str | None = None, **source_options
) -> DataFrame:
    """Latest bid, ask, last, sizes, volume, open and close per symbol, delayed types folded in."""
    use_utc(spark)
    path, checkpoint = _folders(spark, "top_of_book", path, checkpoint)
    source = stream_table(spark, table_path(folder, "quote_events"), "quote_events", **source_options)
    latest = lambda fields: latest_per_key(fields, ["symbol", "field"], "seq", ["seq", "value"])
    stored = rn.run_batches(source, path, checkpoint, feeds.quote_batch, {"fields": latest, "symbols": DataFrame.distinct})
    return feeds.top_of_book(latest(stored["fields"]), stored["symbols"])


def tick_store_stream(
    spark: SparkSession, folder: str, path: str | None = None, checkpoint: str | None = None, **source_options
) -> DataFrame:
    """The tick store, filled as tick records land: one row per valid print, each with its own millisecond.

    Invalid prints are stored beside the ticks under ``quarantine``.
    """
    use_utc(spark)
    path, checkpoint = _folders(spark, "tick_stream", path, checkpoint)
    source = stream_table(spark, table_path(folder, "tick_records"), "tick_records", **source_options)
    return fill_tick_store(source, path, checkpoint).select(*TICK_COLUMNS)


# Reference SQL (DuckDB dialect): what each stream's final table holds.

CLOSED_CANDLE_STREAM_SQL = """
WITH m AS (
  SELECT recv_seq, payload FROM candle_messages
  WHERE json_valid(payload) AND json_type(payload, '$.k') = 'OBJECT'
    AND json_extract_string(payload, '$.k.x') = 'true'
)
SELECT symbol, start_time, close_time, event_time, bar_interval, open, high, low, close, volume, trade_count, quote_volume
FROM (
  SELECT json_extract_string(payload, '$.k.s') AS symbol,
    make_timestamp(TRY_CAST(json_extract_string(payload, '$.k.t') AS BIGINT) * 1000) AS start_time,
    make_timestamp(TRY_CAST(json_extract_string(payload, '$.k.T') AS BIGINT) * 1000) AS close_time,
    make_timestamp(TRY_CAST(json_extract_string(payload, '$.E') AS BIGINT) * 1000) AS event_time,
    json_extract_string(payload, '$.k.i') AS bar_interval,
    TRY_CAST(json_extract_string(payload, '$.k.o') AS DOUBLE) AS open,
    TRY_CAST(json_extract_string(payload, '$.k.h') AS DOUBLE) AS high,
    TRY_CAST(json_extract_string(payload, '$.k.l') AS DOUBLE) AS low,
    TRY_CAST(json_extract_string(payload, '$.k.c') AS DOUBLE) AS close,
    TRY_CAST(json_extract_string(payload, '$.k.v') AS DOUBLE) AS volume,
    TRY_CAST(json_extract_string(payload, '$.k.n') AS BIGINT) AS trade_count,
    TRY_CAST(json_extract_string(payload, '$.k.q') AS DOUBLE) AS quote_volume,
    recv_seq
  FROM m
)
QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY event_time, recv_seq) = 1
"""

STREAM_TICKS_SQL = """
SELECT seq, symbol,
  CASE tick_type WHEN 1 THEN 'last' WHEN 2 THEN 'all_last' WHEN 3 THEN 'bid_ask' WHEN 4 THEN 'midpoint' END AS kind,
  make_timestamp(epoch_s * 1000000) AS ts, price, size, bid, ask, bid_size, ask_size,
  (mask & 1) <> 0 AS flag_1, (mask & 2) <> 0 AS flag_2
FROM (SELECT DISTINCT ON (seq) * FROM tick_records ORDER BY seq)
"""

STREAM_BARS_SQL = """
WITH t AS (
  SELECT symbol, seq, make_timestamp(epoch_s * 1000000) AS ts, price, size
  FROM (SELECT DISTINCT ON (seq) * FROM tick_records WHERE tick_type = 2 ORDER BY seq)
  WHERE price > 0 AND size >= 0
), b AS (
  SELECT symbol, make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS ts,
    first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, seq) AS close, CAST(sum(size) AS BIGINT) AS volume, count(*) AS trade_count
  FROM t GROUP BY ALL
)
SELECT * FROM b WHERE ts + INTERVAL 5 MINUTE <= (SELECT max(ts) FROM t) - INTERVAL 2 HOUR
"""

RT_VOLUME_STREAM_SQL = """
SELECT seq, symbol, ts, TRY_CAST(p[1] AS DOUBLE) AS price, TRY_CAST(p[2] AS BIGINT) AS size,
  make_timestamp(TRY_CAST(p[3] AS BIGINT) * 1000) AS trade_time, TRY_CAST(p[len(p) - 1] AS DOUBLE) AS vwap
FROM (SELECT seq, symbol, ts, string_split(text, ';') AS p FROM quote_events WHERE tick_type = 48 AND text IS NOT NULL)
WHERE len(p) >= 4
"""

TOP_OF_BOOK_SQL = """
WITH f AS (
  SELECT symbol, seq, value,
    CASE tick_type WHEN 66 THEN 1 WHEN 67 THEN 2 WHEN 68 THEN 4 WHEN 69 THEN 0 WHEN 70 THEN 3
                   WHEN 74 THEN 8 WHEN 75 THEN 9 WHEN 76 THEN 14 ELSE tick_type END AS field
  FROM quote_events
), latest AS (
  SELECT symbol, field, arg_max(value, seq) AS value FROM f
  WHERE field IN (0, 1, 2, 3, 4, 5, 8, 9, 14) AND value IS NOT NULL AND value <> -1
  GROUP BY symbol, field
), wide AS (
  SELECT s.symbol,
    max(value) FILTER (WHERE field = 1) AS bid, max(value) FILTER (WHERE field = 2) AS ask,
    max(value) FILTER (WHERE field = 4) AS last, max(value) FILTER (WHERE field = 0) AS bid_size,
    max(value) FILTER (WHERE field = 3) AS ask_size, max(value) FILTER (WHERE field = 5) AS last_size,
    max(value) FILTER (WHERE field = 8) AS volume, max(value) FILTER (WHERE field = 14) AS open,
    max(value) FILTER (WHERE field = 9) AS close
  FROM (SELECT DISTINCT symbol FROM quote_events) s LEFT JOIN latest l ON l.symbol = s.symbol
  GROUP BY s.symbol
)
SELECT *, CASE WHEN close <> 0 THEN (last - close) / close END AS change FROM wide
"""


def crypto_trade_events(
    spark: SparkSession, folder: str, path: str | None = None, checkpoint: str | None = None, **source_options
) -> DataFrame:
    """The crypto bot over the candle stream: per closed candle, MACD, stochastic and
    ADX on the last 100 candles, then BUY and SELL events with the position after them."""
    use_utc(spark)
    path, checkpoint = _folders(spark, "crypto_events", path, checkpoint)
    source = stream_table(spark, table_path(folder, "candle_messages"), "candle_messages", **source_options)
    candles = kl.typed_candles(kl.parse_candles(source)).select(
        "symbol", F.col("start_time").alias("ts"), "event_time", "high", "low", "close"
    )
    rn.run_append(stream_trade_events(candles), path, checkpoint)
    return spark.read.parquet(path)
