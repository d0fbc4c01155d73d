"""Standing quotes: what fills cost against them, which side took them, and bars of their prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.asof import join_latest

QUOTE, MIDPOINT = 3, 4  # tick types
SAME = 1e-6  # prices nearer than this to the middle are on no side


def quotes(tick_records: DataFrame) -> DataFrame:
    """Quotes with a bid and an ask; a repeated one stays, as it changes nothing that stands."""
    return tick_records.where((F.col("tick_type") == QUOTE) & (F.col("bid") > 0) & (F.col("ask") > 0))


def with_quote(rows: DataFrame, tick_records: DataFrame) -> DataFrame:
    """``rows`` (``symbol``, ``ts``) with ``quote_ts``, ``bid`` and ``ask`` of the quote that stood at their time."""
    time = F.timestamp_seconds("epoch_s")
    return join_latest(
        rows, quotes(tick_records), "symbol", F.col("ts"), time, "seq", {"quote_ts": time, "bid": F.col("bid"), "ask": F.col("ask")}
    )


def execution_quality(fills: DataFrame, tick_records: DataFrame) -> DataFrame:
    """What each fill cost against the middle of the standing quote; positive is worse.

    ``fills`` holds one row per trade key.  Sides other than ``BOT`` and ``SLD``,
    and fills before the first quote, have no slippage.
    """
    fills = fills.select("trade_key", "account", "symbol", "side", "ts", "shares", "price")
    mid = (F.col("bid") + F.col("ask")) / 2
    slippage = F.when(F.col("side") == "BOT", F.col("price") - mid).when(F.col("side") == "SLD", mid - F.col("price"))
    priced = with_quote(fills, tick_records).withColumn("slippage", F.round(slippage, 6))
    return priced.withColumn("cost", F.col("slippage") * F.col("shares"))


def order_flow_bars(trades: DataFrame, tick_records: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Traded size per bucket, split by which side of the standing quote the price lay on."""
    above = F.col("price") - (F.col("bid") + F.col("ask")) / 2
    side = F.when(above > SAME, "buy").when(above < -SAME, "sell").otherwise("undecided")
    sided = with_quote(trades.select("symbol", "ts", "price", "size"), tick_records).withColumn("side", side)
    volume = lambda name: F.sum(F.when(F.col("side") == name, F.col("size")).otherwise(0)).alias(f"{name}_volume")
    bars = sided.groupBy("symbol", F.window("ts", size).start.alias("ts")).agg(volume("buy"), volume("sell"), volume("undecided"))
    taken = F.col("buy_volume") + F.col("sell_volume")
    return bars.withColumn("imbalance", F.try_divide(F.col("buy_volume") - F.col("sell_volume"), taken))


def quote_bars(tick_records: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Bars of bid, ask and midpoint prices, each series on its own.

    Prices that are missing or not above 0 are skipped.  Copies of a record share
    its ``seq``; they are counted once by clustering each bucket of a symbol.
    """
    bucket = F.window(F.timestamp_seconds("epoch_s"), size).start
    rows = tick_records.where(F.col("tick_type").isin(QUOTE, MIDPOINT)).withColumn("ts", bucket)
    rows = rows.repartition("symbol", "ts").dropDuplicates(["symbol", "ts", "seq"])
    series = lambda name, kind, price: F.struct(F.lit(name).alias("series"), F.when(F.col("tick_type") == kind, F.col(price)).alias("price"))
    prices = F.inline(F.array(series("BID", QUOTE, "bid"), series("ASK", QUOTE, "ask"), series("MIDPOINT", MIDPOINT, "price")))
    order = F.struct("epoch_s", "seq")
    return rows.select("symbol", "ts", "epoch_s", "seq", prices).where(F.col("price") > 0).groupBy("symbol", "series", "ts").agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.count(F.lit(1)).alias("quotes"),
    )
