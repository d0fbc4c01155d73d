"""Indicator jobs over the five-minute trade bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators import indicators as ind
from candlewick.plans.common import five_minute_bars
from candlewick.plans.sql_parts import (
    adx_ctes, atr_ctes, bars_cte, ewm_cte, inputs_cte, macd_ctes, stoch_ctes,
)

_OHLC = ["symbol", "ts", "open", "high", "low", "close"]


def bar_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ind.bar_changes(five_minute_bars(spark, folder))


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ind.rolling_stats(five_minute_bars(spark, folder), n=20)


def ewm_mean(spark: SparkSession, folder: str) -> DataFrame:
    bars = five_minute_bars(spark, folder).select("symbol", "ts", "high", "low", "close")
    return ind.with_indicators(bars, ind.EWM("close", 20, 20, "ewm")).select("symbol", "ts", "ewm")


def macd(spark: SparkSession, folder: str) -> DataFrame:
    bars = five_minute_bars(spark, folder).select(*_OHLC)
    out = ind.with_indicators(bars, ind.MACD(12, 26, 9))
    return out.select("symbol", "ts", "ma_fast", "ma_slow", "macd", "signal")


def bollinger(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """EWM centre with bands at two trailing population deviations; warm-up rows left out.

    The deviation is a native window over the scan's output; the scan
    already hash-partitioned the bars by symbol.
    """
    bars = five_minute_bars(spark, folder)
    centre = ind.with_indicators(bars.select(*_OHLC), ind.EWM("close", n, n, "centre"))
    w = Window.partitionBy("symbol").orderBy("ts").rowsBetween(1 - n, 0)
    full = F.count("close").over(w) == n
    banded = centre.select("symbol", "ts", "centre", F.when(full, F.stddev_pop("close").over(w)).alias("sd"))
    out = banded.select(
        "symbol",
        "ts",
        "centre",
        (F.col("centre") + 2 * F.col("sd")).alias("upper"),
        (F.col("centre") - 2 * F.col("sd")).alias("lower"),
    ).withColumn("width", F.col("upper") - F.col("lower"))
    return out.na.drop(subset=["centre", "upper", "lower", "width"])


def atr(spark: SparkSession, folder: str) -> DataFrame:
    bars = five_minute_bars(spark, folder).select(*_OHLC)
    return ind.with_indicators(bars, ind.ATR(60)).select("symbol", "ts", "tr", "atr")


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    bars = five_minute_bars(spark, folder).select(*_OHLC)
    return ind.with_indicators(bars, ind.RSI(20)).select("symbol", "ts", "rsi")


def adx(spark: SparkSession, folder: str) -> DataFrame:
    bars = five_minute_bars(spark, folder).select(*_OHLC)
    return ind.with_indicators(bars, ind.ADX(20)).select("symbol", "ts", "plus_di", "minus_di", "adx")


def stochastic(spark: SparkSession, folder: str) -> DataFrame:
    bars = five_minute_bars(spark, folder).select(*_OHLC)
    return ind.with_indicators(bars, ind.Stochastic(20, 3)).select("symbol", "ts", "k", "d")


def stochastic_smoothed(spark: SparkSession, folder: str) -> DataFrame:
    bars = five_minute_bars(spark, folder).select(*_OHLC)
    return ind.with_indicators(bars, ind.Stochastic(20, 3, smooth="d")).select("symbol", "ts", "stoch")


def stochastic_sma(spark: SparkSession, folder: str) -> DataFrame:
    bars = five_minute_bars(spark, folder).select(*_OHLC)
    return ind.with_indicators(bars, ind.Stochastic(20, 3, smooth="k")).select("symbol", "ts", "stoch")


def tail_bars(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The latest n bars per symbol; ``row_number <= n`` is planned as a per-partition group limit."""
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    bars = five_minute_bars(spark, folder).select("symbol", "ts", "close")
    return bars.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)


# Reference SQL (DuckDB dialect) of each job over the feed tables; see
# ``sql_parts`` for the shared bar and recursion blocks.


_INPUTS = "WITH RECURSIVE " + bars_cte() + ",\n" + inputs_cte()

BAR_CHANGES_SQL = "WITH " + bars_cte() + """
SELECT symbol, ts,
  close - lag(close) OVER w AS close_change,
  CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS close_pct,
  CAST(volume AS DOUBLE) - lag(volume) OVER w AS volume_change,
  CASE WHEN lag(volume) OVER w <> 0 THEN CAST(volume AS DOUBLE) / lag(volume) OVER w - 1 END AS volume_pct
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)
"""

ROLLING_STATS_SQL = "WITH " + bars_cte() + """
SELECT symbol, ts,
  CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS mean,
  CASE WHEN count(close) OVER w = 20 THEN min(close) OVER w END AS min,
  CASE WHEN count(close) OVER w = 20 THEN max(close) OVER w END AS max,
  CASE WHEN count(close) OVER w = 20 THEN stddev_pop(close) OVER w END AS std
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

EWM_MEAN_SQL = _INPUTS + ",\n" + ewm_cte("e20", "src", "close", 2.0 / 21, 20) + """
SELECT s.symbol, s.ts, e.e20_v AS ewm FROM src s JOIN e20_out e USING (symbol, rn)
"""

MACD_SQL = _INPUTS + ",\n" + macd_ctes("", 12, 26, 9) + """
SELECT s.symbol, s.ts, m.ma_fast, m.ma_slow, m.macd, m.signal FROM src s JOIN macd_out m USING (symbol, rn)
"""

BOLLINGER_SQL = _INPUTS + ",\n" + ewm_cte("ctr", "src", "close", 2.0 / 21, 20) + """
SELECT symbol, ts, centre, upper, lower, upper - lower AS width FROM (
  SELECT symbol, ts, centre, centre + 2 * sd AS upper, centre - 2 * sd AS lower FROM (
    SELECT s.symbol, s.ts, c.ctr_v AS centre,
      CASE WHEN count(s.close) OVER w = 20 THEN stddev_pop(s.close) OVER w END AS sd
    FROM src s JOIN ctr_out c USING (symbol, rn)
    WINDOW w AS (PARTITION BY s.symbol ORDER BY s.rn ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
  )
) WHERE centre IS NOT NULL AND upper IS NOT NULL AND lower IS NOT NULL
"""

ATR_SQL = _INPUTS + ",\n" + atr_ctes(60) + """
SELECT s.symbol, s.ts, s.tr, a.atr FROM src s JOIN atr_out a USING (symbol, rn)
"""

RSI_SQL = _INPUTS + """,
seed AS (
  SELECT symbol, 20::BIGINT AS rn, CAST(sum(gain) AS DOUBLE) / 20 AS g, CAST(sum(loss) AS DOUBLE) / 20 AS l
  FROM src WHERE rn BETWEEN 1 AND 20 GROUP BY symbol HAVING count(*) = 20
),
wild AS (
  SELECT symbol, rn, g, l FROM seed
  UNION ALL
  SELECT s.symbol, s.rn, (19 * w.g + s.gain) / 20, (19 * w.l + s.loss) / 20
  FROM wild w JOIN src s ON s.symbol = w.symbol AND s.rn = w.rn + 1
)
SELECT s.symbol, s.ts,
  CASE WHEN w.l = 0 AND w.g > 0 THEN 100.0 WHEN w.l = 0 THEN NULL ELSE 100 - 100 / (1 + w.g / w.l) END AS rsi
FROM src s LEFT JOIN wild w USING (symbol, rn)
"""

ADX_SQL = _INPUTS + ",\n" + adx_ctes(20) + """
SELECT s.symbol, s.ts, a.plus_di, a.minus_di, a.adx FROM src s JOIN adx_out a USING (symbol, rn)
"""

_STOCH = _INPUTS + ",\n" + stoch_ctes(3)

STOCHASTIC_SQL = _STOCH + """
SELECT s.symbol, s.ts, k.k, k.d FROM src s JOIN stoch_out k USING (symbol, rn)
"""

STOCHASTIC_SMOOTHED_SQL = _STOCH + """
SELECT s.symbol, s.ts, k.stoch_d AS stoch FROM src s JOIN stoch_out k USING (symbol, rn)
"""

STOCHASTIC_SMA_SQL = _STOCH + """
SELECT s.symbol, s.ts, k.stoch_k AS stoch FROM src s JOIN stoch_out k USING (symbol, rn)
"""

TAIL_BARS_SQL = "WITH " + bars_cte() + """
SELECT symbol, ts, close, CAST(pos AS INTEGER) AS pos FROM (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS pos FROM bars
) WHERE pos <= 100
"""
