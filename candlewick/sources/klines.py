"""Exchange history pages and candle-stream messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.expressions import millis_to_time

KLINE_KEY = ["symbol", "bar_interval", "ts"]
KLINE_COLUMNS = ["open", "high", "low", "close", "volume"]

# Positions of the candle fields inside a stream message's "k" object.
CANDLE_FIELDS = [
    "start_time", "close_time", "symbol", "bar_interval", "first_trade", "last_trade",
    "open", "close", "high", "low", "volume", "trade_count", "is_closed",
    "quote_volume", "taker_base_volume", "taker_quote_volume", "unused",
]


def _field(i: int):
    return F.try_element_at(F.col("b"), F.lit(i + 1))


def _double(c: str):
    return F.col(c).try_cast("double").alias(c)


def split_pages(kline_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (bars, quarantined pages) from fetched history pages.

    A page that is not a JSON array of arrays (an error object, cut text) is
    quarantined; ``[]`` simply gives no bars.  Fields 0-5 of each inner array
    are open time (ms), open, high, low, close and volume; a field that does
    not cast is null.
    """
    parsed = kline_pages.withColumn("_bars", F.from_json("payload", "array<array<string>>"))
    bad = parsed.where(F.col("_bars").isNull()).drop("_bars")
    rows = parsed.where(F.col("_bars").isNotNull()).select(
        "page_id", "symbol", "bar_interval", "fetched_at", F.explode("_bars").alias("b")
    )
    bars = rows.select(
        "page_id", "symbol", "bar_interval", "fetched_at",
        millis_to_time(_field(0).try_cast("double")).alias("ts"),
        *[_field(i + 1).try_cast("double").alias(c) for i, c in enumerate(KLINE_COLUMNS)],
    ).where(F.col("ts").isNotNull())
    return bars, bad


PROVENANCE = ["fetched_at", "page_id"]


def merge_klines(page_bars: DataFrame, keep_provenance: bool = False) -> DataFrame:
    """One bar per (symbol, interval, ts): the copy from the latest fetch wins (ties: higher page id).

    With ``keep_provenance`` the winning copy's ``fetched_at`` and ``page_id``
    stay on the row, so a stored table can be merged with later pages.
    """
    order = F.struct(*PROVENANCE)
    cols = KLINE_COLUMNS + (PROVENANCE if keep_provenance else [])
    packed = F.max_by(F.struct(*cols), order).alias("_b")
    return page_bars.groupBy(*KLINE_KEY).agg(packed).select(*KLINE_KEY, *[f"_b.{c}" for c in cols])


def kline_bars(kline_pages: DataFrame, bar_interval: str | None = None) -> DataFrame:
    pages = kline_pages if bar_interval is None else kline_pages.where(F.col("bar_interval") == bar_interval)
    return merge_klines(split_pages(pages)[0])


def missing_hours(bars: DataFrame) -> DataFrame:
    """Each unbroken run of hours without a bar: ``symbol``, ``start_ms``, ``end_ms`` and ``hours``.

    A symbol should have every hour from its first bar to the latest hour of
    any symbol.  Only hours with bars are compared with the next one, so no
    calendar of hours is built.  ``end_ms`` is one second before the next hour.
    """
    held = bars.select("symbol", F.floor(F.unix_seconds("ts") / 3600).alias("hour")).where("hour is not null").distinct()
    latest = held.select(F.max("hour")).scalar()
    following = F.coalesce(F.lead("hour").over(Window.partitionBy("symbol").orderBy("hour")), latest + 1)
    gaps = held.select("symbol", "hour", (following - F.col("hour") - 1).alias("hours")).where("hours > 0")
    start = (F.col("hour") + 1) * 3_600_000
    return gaps.select("symbol", start.alias("start_ms"), (start + F.col("hours") * 3_600_000 - 1000).alias("end_ms"), "hours")


def parse_candles(candle_messages: DataFrame) -> DataFrame:
    """Parse candle messages; adds ``event_ms``, the 17 candle fields by position and ``_ok``.

    The candle object is read as a string map, because some of its keys
    differ only by case; its values keep the message's field order.
    """
    # Only the keys read are declared: the envelope's "e" and "E" differ by
    # case alone, and declaring both makes the struct ambiguous.
    # A message that is not valid JSON lands in ``_corrupt`` even when the
    # parser recovered part of it.
    env = F.from_json(
        "payload", "struct<E:bigint,k:map<string,string>,_corrupt:string>",
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"},
    )
    p = candle_messages.withColumn("_env", env)
    vals = F.map_values(F.col("_env.k"))
    ok = (
        F.col("_env").isNotNull() & F.col("_env._corrupt").isNull() & F.col("_env.k").isNotNull()
        & (F.size(vals) >= 17)
    )
    fields = [F.try_element_at(vals, F.lit(i + 1)).alias(name) for i, name in enumerate(CANDLE_FIELDS)]
    return p.select("recv_seq", "recv_ts", "payload", F.col("_env.E").alias("event_ms"), *fields, ok.alias("_ok"))


def typed_candles(parsed: DataFrame) -> DataFrame:
    """Closed candles with typed columns."""
    closed = parsed.where(F.col("_ok") & (F.lower(F.col("is_closed")) == "true"))
    return closed.select(
        "recv_seq",
        "symbol",
        millis_to_time(F.col("start_time").try_cast("long")).alias("start_time"),
        millis_to_time(F.col("close_time").try_cast("long")).alias("close_time"),
        millis_to_time("event_ms").alias("event_time"),
        "bar_interval",
        *[_double(c) for c in ("open", "high", "low", "close", "volume")],
        F.col("trade_count").try_cast("long").alias("trade_count"),
        _double("quote_volume"),
    )


def first_event_per_candle(candles: DataFrame) -> DataFrame:
    """One row per (symbol, start_time): the copy with the earliest event time (ties: first received)."""
    cols = [c for c in candles.columns if c not in ("symbol", "start_time")]
    packed = F.min_by(F.struct(*cols), F.struct("event_time", "recv_seq")).alias("_c")
    return candles.groupBy("symbol", "start_time").agg(packed).select("symbol", "start_time", "_c.*")
