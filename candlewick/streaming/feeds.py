"""Streaming forms of the feed jobs: closed candles, routed ticks, tick bars,
real-time volume prints and top of book.

Each function takes a streaming DataFrame of one raw feed and either returns
a streaming DataFrame (stateless and windowed streams) or a per-batch
reducer for ``runner.run_batches`` together with the merge that finishes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.expressions import millis_to_time
from candlewick.sources import klines as kl

# Tick-by-tick record types and their names.
TICK_KINDS = [(1, "last"), (2, "all_last"), (3, "bid_ask"), (4, "midpoint")]

TICK_COLUMNS = ["seq", "symbol", "kind", "ts", "price", "size", "bid", "ask", "bid_size", "ask_size", "flag_1", "flag_2"]

CANDLE_COLUMNS = [
    "symbol", "start_time", "close_time", "event_time", "bar_interval", "open", "high", "low", "close",
    "volume", "trade_count", "quote_volume",
]

# Delayed quote types and the live types they fold into.
DELAYED_TO_LIVE = {66: 1, 67: 2, 68: 4, 69: 0, 70: 3, 74: 8, 75: 9, 76: 14}

# Live quote types shown on the top-of-book row, with their column names.
BOOK_FIELDS = [
    (1, "bid"), (2, "ask"), (4, "last"), (0, "bid_size"), (3, "ask_size"), (5, "last_size"),
    (8, "volume"), (14, "open"), (9, "close"),
]


def candle_batch(batch: DataFrame) -> dict[str, DataFrame]:
    """Reduce one batch of candle messages: malformed messages, and closed
    candles with one row per (symbol, start_time) holding the earliest event."""
    parsed = kl.parse_candles(batch)
    bad = parsed.where(~F.coalesce(F.col("_ok"), F.lit(False))).select("recv_seq", "recv_ts", "payload")
    candles = kl.first_event_per_candle(kl.typed_candles(parsed))
    return {"candles": candles.select(*CANDLE_COLUMNS, "recv_seq"), "bad": bad}


def route_ticks(ticks: DataFrame) -> DataFrame:
    """Tick records with their kind, UTC time and decoded flag bits (stateless)."""
    kind = F.lit(None).cast("string")
    for code, name in reversed(TICK_KINDS):
        kind = F.when(F.col("tick_type") == code, F.lit(name)).otherwise(kind)
    mask = F.coalesce(F.col("mask"), F.lit(0))
    return ticks.select(
        "seq", "symbol", kind.alias("kind"), F.timestamp_seconds("epoch_s").alias("ts"), "price", "size",
        "bid", "ask", "bid_size", "ask_size",
        (mask.bitwiseAND(F.lit(1)) != 0).alias("flag_1"), (mask.bitwiseAND(F.lit(2)) != 0).alias("flag_2"),
    )


def tick_batch(batch: DataFrame) -> dict[str, DataFrame]:
    """Routed ticks of one batch, copies of a record (same seq) collapsed."""
    return {"ticks": route_ticks(batch.dropDuplicates(["seq"]))}


def stream_tick_bars(ticks: DataFrame, size: str = "5 minutes", delay: str = "2 hours") -> DataFrame:
    """Five-minute OHLCV bars of valid trade prints, emitted once the watermark closes a bucket.

    Copies of a print share its seq and event time, so de-duplicating within
    the watermark is exact; a print later than ``delay`` behind the newest
    event time is past its bucket's close and is left out.
    """
    trades = ticks.where(
        (F.col("tick_type") == 2) & (F.col("price") > 0) & F.col("size").isNotNull() & (F.col("size") >= 0)
    ).select("symbol", "seq", F.timestamp_seconds("epoch_s").alias("ts"), "price", "size")
    unique = trades.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["seq"])
    order = F.struct("ts", "seq")
    bars = unique.groupBy("symbol", F.window("ts", size)).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return bars.select(
        "symbol", F.col("window.start").alias("ts"), "open", "high", "low", "close", "volume", "trade_count"
    )


def rt_volume(quotes: DataFrame) -> DataFrame:
    """Real-time volume prints (type 48 text ``price;size;epoch_ms;total;vwap;single``), stateless.

    Fields 1-3 are price, size and trade time; the VWAP is the second field
    from the end.  Empty or non-numeric fields are null; texts of fewer than
    four fields are dropped.
    """
    parts = F.split(F.col("text"), ";")
    n = F.size(parts)

    def field(i):
        return F.try_element_at(parts, F.lit(i))

    rows = quotes.where((F.col("tick_type") == 48) & F.col("text").isNotNull()).select(
        "seq", "symbol", "ts", parts.alias("_p"), n.alias("_n")
    ).where(F.col("_n") >= 4)
    parts = F.col("_p")
    return rows.select(
        "seq", "symbol", "ts",
        F.try_element_at(parts, F.lit(1)).try_cast("double").alias("price"),
        F.try_element_at(parts, F.lit(2)).try_cast("long").alias("size"),
        millis_to_time(F.try_element_at(parts, F.lit(3)).try_cast("long")).alias("trade_time"),
        F.try_element_at(parts, F.col("_n") - 1).try_cast("double").alias("vwap"),
    )


def quote_batch(batch: DataFrame) -> dict[str, DataFrame]:
    """Latest value per (symbol, live type) in one batch, delayed types folded in,
    plus the symbols seen."""
    live = F.col("tick_type")
    for delayed, target in DELAYED_TO_LIVE.items():
        live = F.when(F.col("tick_type") == delayed, F.lit(target)).otherwise(live)
    wanted = [code for code, _ in BOOK_FIELDS]
    rows = batch.select("symbol", "seq", live.alias("field"), "value").where(
        F.col("field").isin(wanted) & F.col("value").isNotNull() & (F.col("value") != -1)
    )
    latest = rows.groupBy("symbol", "field").agg(F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value"))
    return {"fields": latest, "symbols": batch.select("symbol").distinct()}


def top_of_book(fields: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row per symbol from merged (symbol, field, seq, value) rows.

    ``change = (last - close)/close``, null when close is 0 or either is null.
    """
    aggs = [F.max(F.when(F.col("field") == code, F.col("value"))).alias(name) for code, name in BOOK_FIELDS]
    wide = fields.groupBy("symbol").agg(*aggs)
    out = symbols.distinct().join(wide, "symbol", "left")
    change = F.when(F.col("close") != 0, (F.col("last") - F.col("close")) / F.col("close"))
    return out.select(
        "symbol", "bid", "ask", "last", "bid_size", "ask_size", "last_size", "volume", "open", "close",
        change.alias("change"),
    )
