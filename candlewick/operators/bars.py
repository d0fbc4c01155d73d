"""Bars from ticks, tick histograms, session and history windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.sources.ticks import clean_ticks


def resample(ticks: DataFrame, size: str = "5 minutes", with_wap: bool = False, block_seconds: int | None = None) -> DataFrame:
    """OHLCV bars per (symbol, bucket): left-closed buckets aligned to the epoch,
    labelled by their start; empty buckets give no row.

    Open and close are the prices of the first and last tick by (ts, seq).
    When the ticks carry ``_block`` (blocks of ``block_seconds`` seconds, the
    bar size, from ``clean_ticks``), the bars group by that block and reuse
    the clustering the ticks already have: one shuffle from raw ticks to bars.
    Otherwise all aggregates combine map-side before the shuffle.
    """
    if block_seconds is not None and "_block" in ticks.columns:
        keys = ["symbol", "_block"]
        label = F.timestamp_seconds(F.col("_block") * block_seconds).alias("ts")
    else:
        keys = ["symbol", F.window("ts", size).start.alias("ts")]
        label = None
    order = F.struct("ts", "seq")
    aggs = [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
    ]
    if with_wap:
        aggs.append(F.try_divide(F.sum(F.col("price") * F.col("size")), F.sum("size")).alias("wap"))
        aggs.append(F.count(F.lit(1)).alias("count"))
    else:
        aggs.append(F.count(F.lit(1)).alias("trade_count"))
    out = ticks.groupBy(*keys).agg(*aggs)
    if label is not None:
        names = ["open", "high", "low", "close", "volume"] + (["wap", "count"] if with_wap else ["trade_count"])
        out = out.select("symbol", label, *names)
    return out


def price_histogram(ticks: DataFrame, step: float = 0.05) -> DataFrame:
    """Traded size and print count per price level ``floor(price/step)*step``."""
    level = (F.floor(F.col("price") / step) * step).alias("level")
    return ticks.groupBy("symbol", level).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("trades")
    )


def session_filter(
    ticks: DataFrame,
    end,
    duration: str = "5 days",
    open_time: str = "14:30:00",
    close_time: str = "21:00:00",
    weekdays_only: bool = True,
) -> DataFrame:
    """Ticks in ``[end - duration, end)`` whose UTC time of day is in the session."""
    end_c = F.lit(end).cast("timestamp")
    start_c = end_c - F.expr(f"INTERVAL {duration}")
    tod = F.date_format("ts", "HH:mm:ss.SSS")
    cond = (F.col("ts") >= start_c) & (F.col("ts") < end_c) & (tod >= F.lit(open_time)) & (tod < F.lit(close_time))
    if weekdays_only:
        cond = cond & ~F.dayofweek("ts").isin(1, 7)
    return ticks.where(cond)


def history_page(ticks: DataFrame, requests: DataFrame, n: int = 1000) -> DataFrame:
    """For each request (symbol, start), the first ``n`` ticks at or after start.

    ``row_number <= n`` over (symbol) is planned as a group limit applied
    before and after the shuffle, so a busy symbol ships at most n rows per
    partition.
    """
    joined = ticks.join(requests, "symbol").where(F.col("ts") >= F.col("start"))
    w = Window.partitionBy("symbol", "start").orderBy("ts", "seq")
    ranked = joined.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)
    return ranked.select("symbol", F.col("pos").cast("int").alias("pos"), "seq", "ts", "price", "size")


def lookback_page(tick_records: DataFrame, requests: DataFrame, n: int = 1000, days: int = 12) -> DataFrame:
    """For each request (``symbol``, ``end_ts``), its newest ``n`` trade prints of the ``days`` before ``end_ts``.

    Requests and prints meet by symbol and hour.  Counts per hour first tell how far
    back a request has to look, so a busy symbol's request reads about ``n`` prints
    and not its twelve days.
    """
    end = F.unix_micros("end_ts")
    hours = F.sequence(F.floor(end / 3_600_000_000) - 24 * days, F.floor((end - 1) / 3_600_000_000))
    asked = requests.select("symbol", "end_ts", F.explode(hours).alias("_block"))
    wanted = asked.select("symbol", "_block").distinct()
    near = tick_records.withColumn("_block", F.floor(F.col("epoch_s") / 3600)).join(wanted, ["symbol", "_block"], "left_semi")
    ticks = clean_ticks(near.drop("_block"), cluster_seconds=3600)

    # The hour that holds end_ts may lie partly behind it, so it does not count as filled.
    filled = F.when((F.col("_block") + 1) * 3600 <= F.unix_seconds("end_ts"), F.col("count"))
    page = Window.partitionBy("symbol", "end_ts")
    later = F.sum(filled).over(page.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1))
    counts = ticks.groupBy("symbol", "_block").count()
    needed = asked.join(counts, ["symbol", "_block"]).withColumn("later", F.coalesce(later, F.lit(0))).where(F.col("later") < n)
    found = needed.select("symbol", "end_ts", "_block").join(ticks, ["symbol", "_block"])
    found = found.where((F.col("ts") < F.col("end_ts")) & (F.col("ts") >= F.col("end_ts") - F.expr(f"INTERVAL {days} DAYS")))
    newest = found.withColumn("back", F.row_number().over(page.orderBy(F.desc("ts"), F.desc("seq")))).where(F.col("back") <= n)
    pos = F.row_number().over(page.orderBy("ts", "seq")).cast("int").alias("pos")
    return newest.select("symbol", "end_ts", pos, "seq", "ts", "price", "size")


def daily_summary(ticks: DataFrame) -> DataFrame:
    """Per symbol and UTC trade date: first and last price by (ts, seq) and summed size."""
    order = F.struct("ts", "seq")
    return ticks.groupBy("symbol", F.to_date("ts").alias("date")).agg(
        F.min_by("price", order).alias("open"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
    )


def roll_up(bars: DataFrame, size: str, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Roll fine bars up to coarser buckets of ``size`` (left-closed, labelled by start).

    Open is the first fine bar's open, close the last one's close; volume and
    count add up; the size-weighted price is re-weighted by volume.  Fine bars
    must nest in the coarse buckets (one minute into an hour, for example).
    """
    bucket = F.window(order, size).start.alias(order)
    return bars.groupBy(key, bucket).agg(
        F.min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.try_divide(F.sum(F.col("wap") * F.col("volume")), F.sum("volume")).alias("wap"),
        F.sum("count").alias("count"),
    )
