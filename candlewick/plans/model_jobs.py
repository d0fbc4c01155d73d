"""Feature and forecast jobs over hourly exchange bars and daily broker bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import features as ft
from candlewick.operators import forecast as fc
from candlewick.plans.common import daily_bars
from candlewick.plans.market_jobs import KLINE_BARS_CTE, hourly_klines


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    bars = ft.time_split(hourly_klines(spark, folder), holdout=72)
    out = ft.minmax_scale(bars)
    return out.select("symbol", "ts", "split", *ft.BAR_VARIABLES)


def supervised_frame(spark: SparkSession, folder: str) -> DataFrame:
    return ft.supervised_frame(hourly_klines(spark, folder), n_in=3, n_out=1)


def sequence_tensors(spark: SparkSession, folder: str) -> DataFrame:
    return ft.sequence_tensors(hourly_klines(spark, folder), steps=3)


def _lag_frame(spark, folder):
    frame = ft.supervised_frame(hourly_klines(spark, folder), n_in=1, n_out=1)
    return ft.time_split(frame, holdout=72)


def lag_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return fc.lag_forecast(_lag_frame(spark, folder))


def forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    return fc.forecast_error(lag_forecast(spark, folder))


def forecast_comparison(spark: SparkSession, folder: str) -> DataFrame:
    frame = _lag_frame(spark, folder)
    return fc.forecast_comparison(frame, fc.lag_forecast(frame), last_train=50)


def seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    daily = daily_bars(spark, folder).select("symbol", F.to_date("ts").alias("ds"), "open", "high", "low", "close")
    return fc.seasonal_forecast(daily, ["open", "high", "low", "close"], periods=30, history=1095)


# Reference SQL (DuckDB dialect) over the feed tables.


_HOURLY = "WITH " + KLINE_BARS_CTE + """,
hourly AS (SELECT symbol, ts, open, high, low, close, volume FROM klines WHERE bar_interval = '1h')"""

MINMAX_SCALE_SQL = _HOURLY + """,
split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 72 THEN 'test' ELSE 'train' END AS split
  FROM hourly
),
fit AS (
  SELECT symbol, min(open) AS o0, max(open) AS o1, min(high) AS h0, max(high) AS h1, min(low) AS l0, max(low) AS l1,
         min(close) AS c0, max(close) AS c1, min(volume) AS v0, max(volume) AS v1
  FROM split WHERE split = 'train' GROUP BY symbol
)
SELECT s.symbol, s.ts, s.split,
  CASE WHEN o1 = o0 THEN 0.0 ELSE (open - o0) / (o1 - o0) END AS open,
  CASE WHEN h1 = h0 THEN 0.0 ELSE (high - h0) / (h1 - h0) END AS high,
  CASE WHEN l1 = l0 THEN 0.0 ELSE (low - l0) / (l1 - l0) END AS low,
  CASE WHEN c1 = c0 THEN 0.0 ELSE (close - c0) / (c1 - c0) END AS close,
  CASE WHEN v1 = v0 THEN 0.0 ELSE (volume - v0) / (v1 - v0) END AS volume
FROM split s LEFT JOIN fit f USING (symbol)
"""


def _lags(v: str, n_in: int) -> str:
    return ", ".join([f"lag({v}, {i}) OVER w AS {v}_lag{i}" for i in range(n_in, 0, -1)] + [f"{v} AS {v}_lead0"])


_VARS = ["open", "high", "low", "close", "volume"]

SUPERVISED_FRAME_SQL = _HOURLY + f"""
SELECT * FROM (
  SELECT symbol, ts, {", ".join(_lags(v, 3) for v in _VARS)}
  FROM hourly WINDOW w AS (PARTITION BY symbol ORDER BY ts)
) WHERE {" AND ".join(f"{v}_lag{i} IS NOT NULL" for v in _VARS for i in (3, 2, 1))}
  AND {" AND ".join(f"{v}_lead0 IS NOT NULL" for v in _VARS)}
"""

SEQUENCE_TENSORS_SQL = _HOURLY + """
SELECT symbol, ts, features, label FROM (
  SELECT symbol, ts, close AS label, row_number() OVER w AS rn,
    [[lag(open, 3) OVER w, lag(high, 3) OVER w, lag(low, 3) OVER w, lag(close, 3) OVER w, lag(volume, 3) OVER w],
     [lag(open, 2) OVER w, lag(high, 2) OVER w, lag(low, 2) OVER w, lag(close, 2) OVER w, lag(volume, 2) OVER w],
     [lag(open, 1) OVER w, lag(high, 1) OVER w, lag(low, 1) OVER w, lag(close, 1) OVER w, lag(volume, 1) OVER w]]
     AS features
  FROM hourly WINDOW w AS (PARTITION BY symbol ORDER BY ts)
) WHERE rn > 3
"""
