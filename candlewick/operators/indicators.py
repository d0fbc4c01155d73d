"""Technical indicators per symbol.

Recursive indicators (exponential means, ATR, RSI, ADX, stochastic %D) are
computed in one ordered scan per symbol (``operators.scan``), however many
are requested, so a set of indicators costs one shuffle.  Plain trailing
windows (rolling statistics, bar changes) use Spark window functions.

EWM is the *adjusted* exponential mean: N = (1-a)*N' + x, D = (1-a)*D' + 1,
a missing x adds 0 to both, value N/D once ``min_periods`` values were seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from candlewick.functions.recurrences import ewm_adjusted, wilder_seeded
from candlewick.operators.scan import ordered_scan


def _arr(frame: pd.DataFrame, name: str) -> np.ndarray:
    return frame[name].to_numpy(dtype=float, na_value=np.nan)


def _put(frame: pd.DataFrame, name: str, n_old: int, values: np.ndarray) -> None:
    """Write the new rows' values of ``name``; carried rows keep theirs."""
    if name in frame.columns:
        full = frame[name].to_numpy(dtype=float, na_value=np.nan).copy()
    else:
        full = np.full(len(frame), np.nan)
    full[n_old:] = values
    frame[name] = full


def _ewm_new(frame, source, n_old, state, tag, alpha, min_periods):
    x = _arr(frame, source)[n_old:]
    out, state[tag] = ewm_adjusted(x, alpha, min_periods, state.get(tag))
    return out


def _mean_of_last(values: np.ndarray, b: int) -> np.ndarray:
    """Mean of the current and b-1 previous values, summed oldest first; NaN if any is missing."""
    total = np.full(len(values), np.nan)
    if len(values) >= b:
        acc = values[: len(values) - b + 1].copy()
        for j in range(1, b):
            acc = acc + values[j: len(values) - b + 1 + j]
        total[b - 1:] = acc / b
    return total


def _prev(values: np.ndarray) -> np.ndarray:
    out = np.empty_like(values)
    if len(values):
        out[0] = np.nan
        out[1:] = values[:-1]
    return out


@dataclass(frozen=True)
class TrueRange:
    """Largest of |H-L|, |H-prev C|, |L-prev C|; null on a series' first bar."""

    out: str = "tr"
    lookback: int = 1

    @property
    def columns(self):
        return [self.out]

    def compute(self, f, n_old, state):
        h, lo, c = _arr(f, "high"), _arr(f, "low"), _arr(f, "close")
        pc = _prev(c)
        tr = np.maximum(np.maximum(np.abs(h - lo), np.abs(h - pc)), np.abs(lo - pc))
        _put(f, self.out, n_old, tr[n_old:])


@dataclass(frozen=True)
class ATR:
    """EWM of the true range with com = n, i.e. alpha = 1/(n+1); first at row n."""

    n: int = 60
    out: str = "atr"
    tr: str = "tr"
    lookback: int = 1

    @property
    def columns(self):
        return [self.tr, self.out]

    def compute(self, f, n_old, state):
        TrueRange(self.tr).compute(f, n_old, state)
        _put(f, self.out, n_old, _ewm_new(f, self.tr, n_old, state, f"atr:{self.out}", 1.0 / (self.n + 1), self.n))


@dataclass(frozen=True)
class EWM:
    """Adjusted EWM of one column with alpha = 2/(span+1)."""

    source: str = "close"
    span: int = 20
    min_periods: int = 20
    out: str = "ewm"
    lookback: int = 0

    @property
    def columns(self):
        return [self.out]

    def compute(self, f, n_old, state):
        _put(f, self.out, n_old, _ewm_new(f, self.source, n_old, state, f"ewm:{self.out}", 2.0 / (self.span + 1), self.min_periods))


@dataclass(frozen=True)
class MACD:
    """Fast and slow span EWMs of close, their difference and its span-c EWM."""

    fast: int = 12
    slow: int = 26
    signal: int = 9
    prefix: str = ""
    lookback: int = 0

    @property
    def columns(self):
        p = self.prefix
        return [f"{p}ma_fast", f"{p}ma_slow", f"{p}macd", f"{p}signal"]

    def compute(self, f, n_old, state):
        fast_c, slow_c, macd_c, sig_c = self.columns
        fast = _ewm_new(f, "close", n_old, state, f"macd:{fast_c}", 2.0 / (self.fast + 1), self.fast)
        slow = _ewm_new(f, "close", n_old, state, f"macd:{slow_c}", 2.0 / (self.slow + 1), self.slow)
        _put(f, fast_c, n_old, fast)
        _put(f, slow_c, n_old, slow)
        _put(f, macd_c, n_old, fast - slow)
        _put(f, sig_c, n_old, _ewm_new(f, macd_c, n_old, state, f"macd:{sig_c}", 2.0 / (self.signal + 1), self.signal))


@dataclass(frozen=True)
class Stochastic:
    """%K over ``a`` bars, %D its span-b EWM, and a b-bar mean.

    ``smooth`` picks the third column ``stoch``: ``"k"`` is the b-bar mean of
    %K (the backtests' form, first at row a+b-2), ``"d"`` the b-bar mean of
    %D (the bots' form, first at row a+2b-3), ``None`` leaves it out.
    """

    a: int = 20
    b: int = 3
    smooth: str | None = None
    prefix: str = ""

    @property
    def lookback(self):
        return max(self.a, self.b)

    @property
    def columns(self):
        p = self.prefix
        cols = [f"{p}k", f"{p}d"]
        return cols + [f"{p}stoch"] if self.smooth else cols

    def compute(self, f, n_old, state):
        p = self.prefix
        lo = f["low"].astype(float).rolling(self.a, min_periods=self.a).min().to_numpy()
        hi = f["high"].astype(float).rolling(self.a, min_periods=self.a).max().to_numpy()
        c = _arr(f, "close")
        rng = hi - lo
        with np.errstate(divide="ignore", invalid="ignore"):
            k = np.where(rng == 0, np.nan, 100.0 * (c - lo) / rng)
        # The rolling frame is incomplete on carried rows; keep their values.
        _put(f, f"{p}k", n_old, k[n_old:])
        _put(f, f"{p}d", n_old, _ewm_new(f, f"{p}k", n_old, state, f"stoch:{p}d", 2.0 / (self.b + 1), self.b))
        if self.smooth:
            base = _arr(f, f"{p}{self.smooth}")
            _put(f, f"{p}stoch", n_old, _mean_of_last(base, self.b)[n_old:])


@dataclass(frozen=True)
class RSI:
    """Relative strength index with Wilder smoothing seeded by the mean of rows 1..n."""

    n: int = 20
    out: str = "rsi"
    lookback: int = 1

    @property
    def columns(self):
        return [self.out]

    def compute(self, f, n_old, state):
        c = _arr(f, "close")
        delta = (c - _prev(c))[n_old:]
        if n_old == 0 and len(delta):
            delta[0] = np.nan
        gain = np.where(np.isnan(delta), np.nan, np.maximum(delta, 0.0))
        loss = np.where(np.isnan(delta), np.nan, np.maximum(-delta, 0.0))
        g, state["rsi:g"] = wilder_seeded(gain, self.n, state.get("rsi:g"))
        lo, state["rsi:l"] = wilder_seeded(loss, self.n, state.get("rsi:l"))
        with np.errstate(divide="ignore", invalid="ignore"):
            rsi = 100.0 - 100.0 / (1.0 + g / lo)
        rsi = np.where((lo == 0) & (g > 0), 100.0, rsi)
        rsi = np.where((lo == 0) & (g == 0), np.nan, rsi)
        _put(f, self.out, n_old, rsi)


@dataclass(frozen=True)
class ADX:
    """Directional indicators and ADX, all span-n adjusted EWMs; ADX first at row 2n-1."""

    n: int = 20
    prefix: str = ""
    lookback: int = 1

    @property
    def columns(self):
        p = self.prefix
        return [f"{p}plus_di", f"{p}minus_di", f"{p}adx"]

    def compute(self, f, n_old, state):
        p = self.prefix
        alpha = 2.0 / (self.n + 1)
        h, lo, c = _arr(f, "high"), _arr(f, "low"), _arr(f, "close")
        up = (h - _prev(h))[n_old:]
        down = (_prev(lo) - lo)[n_old:]
        pc = _prev(c)
        tr = np.maximum(np.maximum(np.abs(h - lo), np.abs(h - pc)), np.abs(lo - pc))[n_old:]
        if n_old == 0 and len(tr):
            up[0] = down[0] = tr[0] = np.nan
        with np.errstate(invalid="ignore"):
            plus_dm = np.where((up > down) & (up > 0), up, 0.0)
            minus_dm = np.where((down > up) & (down > 0), down, 0.0)
        e_plus, state["adx:p"] = ewm_adjusted(plus_dm, alpha, self.n, state.get("adx:p"))
        e_minus, state["adx:m"] = ewm_adjusted(minus_dm, alpha, self.n, state.get("adx:m"))
        e_tr, state["adx:t"] = ewm_adjusted(tr, alpha, self.n, state.get("adx:t"))
        with np.errstate(divide="ignore", invalid="ignore"):
            pdi = np.where(e_tr == 0, np.nan, 100.0 * e_plus / e_tr)
            mdi = np.where(e_tr == 0, np.nan, 100.0 * e_minus / e_tr)
            tot = pdi + mdi
            dx = np.where(tot == 0, np.nan, 100.0 * np.abs(pdi - mdi) / tot)
        adx, state["adx:x"] = ewm_adjusted(dx, alpha, self.n, state.get("adx:x"))
        _put(f, f"{p}plus_di", n_old, pdi)
        _put(f, f"{p}minus_di", n_old, mdi)
        _put(f, f"{p}adx", n_old, adx)


def with_indicators(
    bars: DataFrame,
    *specs,
    key: str = "symbol",
    order: str = "ts",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the columns of every spec to ``bars`` in one ordered scan.

    ``bars`` needs ``key``, ``order``, ``high``, ``low`` and ``close``; every
    column is carried through.  Only select the columns you need before the
    call: they all travel through Arrow.
    """
    names: list[str] = []
    for spec in specs:
        for c in spec.columns:
            if c not in names and c not in bars.columns:
                names.append(c)
    schema = StructType(list(bars.schema.fields) + [StructField(c, DoubleType()) for c in names])
    lookback = max([1] + [spec.lookback for spec in specs])

    def kernel(frame: pd.DataFrame, n_old: int, state: dict) -> pd.DataFrame:
        for spec in specs:
            spec.compute(frame, n_old, state)
        return frame

    return ordered_scan(bars, key, [order], kernel, schema, lookback=lookback, num_partitions=num_partitions)


def rolling_stats(bars: DataFrame, n: int = 20, source: str = "close", key: str = "symbol", order: str = "ts") -> DataFrame:
    """Trailing n-bar mean, min, max and population deviation; null until n values are present."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(1 - n, 0)
    x = F.col(source)
    full = F.count(x).over(w) == n
    return bars.select(
        key,
        order,
        F.when(full, F.avg(x).over(w)).alias("mean"),
        F.when(full, F.min(x).over(w)).alias("min"),
        F.when(full, F.max(x).over(w)).alias("max"),
        F.when(full, F.stddev_pop(x).over(w)).alias("std"),
    )


def bar_changes(bars: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Absolute and relative change of close and volume against the previous bar."""
    w = Window.partitionBy(key).orderBy(order)
    out = [key, order]
    for c in ("close", "volume"):
        cur = F.col(c).cast("double")
        prev = F.lag(cur).over(w)
        out.append((cur - prev).alias(f"{c}_change"))
        out.append((F.try_divide(cur, prev) - 1).alias(f"{c}_pct"))
    return bars.select(*out)
