"""Broker bar callbacks: attach symbols, parse dates, keep one bar per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.sources.parts import add_load

BAR_KEY = ["symbol", "bar_size", "what_to_show", "ts"]
BAR_COLUMNS = ["open", "high", "low", "close", "volume", "wap", "bar_count"]


def parse_bar_date(c) -> F.Column:
    """Broker bar dates: ``yyyyMMdd  HH:mm:ss`` (two spaces) intraday, ``yyyyMMdd`` daily; UTC."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyyMMdd  HH:mm:ss")),
        F.try_to_timestamp(c, F.lit("yyyyMMdd")),
    )


def latest_per_key(df: DataFrame, key: list[str], order: str, columns: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order``.

    An aggregate rather than a window: the max-by is combined map-side, so
    a hot key is reduced before the shuffle.
    """
    packed = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_row")
    return df.groupBy(*key).agg(packed).select(*key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def ingest_broker_bars(broker_bars: DataFrame, bar_requests: DataFrame) -> DataFrame:
    """Bar callbacks joined to their request, one bar per (symbol, size, source, time).

    Bars without a request and unparsable dates are dropped; the highest
    ``seq`` wins, so a doubled first bar collapses and a revised last bar
    replaces the earlier copy.  ``-1`` volume, wap and count become null.
    The request table is small and Spark broadcasts it when its size allows.
    """
    requests = bar_requests.select("req_id", "symbol", "bar_size", "what_to_show")
    joined = broker_bars.join(requests, "req_id").withColumn("ts", parse_bar_date("bar_date"))
    joined = joined.where(F.col("ts").isNotNull())
    kept = latest_per_key(joined, BAR_KEY, "seq", [*BAR_COLUMNS, "seq"])
    known = [F.nullif(F.col(c), F.lit(-1).cast(kept.schema[c].dataType)).alias(c) for c in ("volume", "wap", "bar_count")]
    return kept.select(*BAR_KEY, "open", "high", "low", "close", *known, "seq")


def store_bars(incoming: DataFrame, path: str) -> DataFrame:
    """Add bars to the bar table at ``path`` and return the whole table.

    The latest arrival (``seq``) of every key counts, so runs may come in any order
    or be repeated.  Runs are merged as they pile up.
    """
    latest = lambda bars: latest_per_key(bars, BAR_KEY, "seq", [*BAR_COLUMNS, "seq"])
    return add_load(incoming, path, latest, ("bar_size",)).select(*BAR_KEY, *BAR_COLUMNS)


CONTINUOUS_KEY = ["symbol", "ts"]
CONTINUOUS_COLUMNS = ["source", "open", "high", "low", "close", "volume", "trade_count"]


def add_continuous_bars(bars: DataFrame, source: str, version: Column, path: str) -> DataFrame:
    """Add bars from ``history`` or ``live`` ticks to the series at ``path`` and return the whole series.

    A bar from history replaces a live one, never the other way round; of bars from
    the same source the one with the greatest ``version`` counts.  No bar mixes values.
    """
    rows = bars.select(
        *CONTINUOUS_KEY, F.lit(source).alias("source"), "open", "high", "low", "close",
        F.col("volume").cast("long").alias("volume"), F.col("trade_count").cast("long").alias("trade_count"),
        F.struct(F.lit(source == "history").alias("history"), version.cast("long").alias("version")).alias("rank"),
    )
    current = lambda parts: latest_per_key(parts, CONTINUOUS_KEY, "rank", [*CONTINUOUS_COLUMNS, "rank"])
    return add_load(rows, path, current).select(*CONTINUOUS_KEY, *CONTINUOUS_COLUMNS)


def series_bars(
    broker_bars: DataFrame,
    bar_requests: DataFrame,
    bar_size: str = "5 mins",
    what_to_show: str = "TRADES",
) -> DataFrame:
    """One bar series per symbol: ``symbol, ts, open, high, low, close, volume``.

    The request filter is applied to the request table, so only matching
    requests' bars take part in the join.  The result is hash-partitioned by
    symbol.
    """
    requests = bar_requests.where(
        (F.col("bar_size") == bar_size) & (F.col("what_to_show") == what_to_show)
    ).select("req_id", "symbol")
    joined = broker_bars.join(requests, "req_id").withColumn("ts", parse_bar_date("bar_date"))
    joined = joined.where(F.col("ts").isNotNull())
    # Cluster by symbol before the per-bar de-duplication: the per-symbol
    # scans and windows that consume the series then reuse this one shuffle.
    # Repeated bars are few, so nothing is lost by not reducing them first.
    return latest_per_key(
        joined.repartition("symbol"), ["symbol", "ts"], "seq", ["open", "high", "low", "close", "volume"]
    )
