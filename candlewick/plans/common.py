"""Shared inputs of the jobs: the bar series and the strategy frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import use_utc
from candlewick.sources.broker import series_bars
from candlewick.sources.tables import read_table


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, n) for n in names]


def five_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The intraday trade-bar series: one bar per (symbol, ts), latest callback wins."""
    bars, requests = tables(spark, folder, "broker_bars", "bar_requests")
    return series_bars(bars, requests, "5 mins", "TRADES")


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    bars, requests = tables(spark, folder, "broker_bars", "bar_requests")
    return series_bars(bars, requests, "1 day", "TRADES")
