"""Indicators restarted on a trailing frame of bars.

The crypto rule recomputes MACD, smoothed stochastic and ADX from scratch
on the last ``window`` candles each time a candle closes, and compares the
newest value with the previous one *of the same frame*.  A restarted EWM is
not the full-history EWM, so each bar gets its own frame.

The frames of a batch are laid out as rows of a ``(bars, window)`` matrix,
left-padded where a series is younger than the window, and every recursion
runs along the columns for all frames at once: ``window`` vector steps per
batch instead of ``window`` scalar steps per bar.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from candlewick.operators.scan import ordered_scan


def _prev(a: np.ndarray) -> np.ndarray:
    out = np.empty_like(a)
    if len(a):
        out[0] = np.nan
        out[1:] = a[:-1]
    return out


def _ewm_cols(x: np.ndarray, alpha: float, min_periods: int) -> np.ndarray:
    """Adjusted EWM along axis 1 of ``x`` (NaN = missing); returns the same shape."""
    beta = 1.0 - alpha
    rows, cols = x.shape
    n = np.zeros(rows)
    d = np.zeros(rows)
    c = np.zeros(rows, dtype=np.int64)
    out = np.full(x.shape, np.nan)
    for j in range(cols):
        v = x[:, j]
        present = ~np.isnan(v)
        n = beta * n + np.where(present, v, 0.0)
        d = beta * d + present
        c = c + present
        ok = (c >= min_periods) & (c > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            out[:, j] = np.where(ok, n / d, np.nan)
    return out


@dataclass(frozen=True)
class RestartedSignals:
    """MACD(fast, slow, signal), stochastic(a, b) smoothed by a b-bar mean of %D,
    and ADX(n), each computed on the frame of the last ``window`` bars, with
    the crypto buy and sell rules.

    buy:  macd > signal, adx > adx_floor and rising, stoch < buy_below and rising
    sell: macd < signal, stoch > sell_above and falling
    """

    window: int = 100
    fast: int = 9
    slow: int = 26
    signal: int = 6
    a: int = 9
    b: int = 3
    n: int = 20
    adx_floor: float = 15.0
    buy_below: float = 90.0
    sell_above: float = 50.0

    columns = ("macd", "signal", "stoch", "stoch_prev", "adx", "adx_prev", "buy", "sell")

    def frames(self, f: pd.DataFrame, n_old: int, state: dict) -> dict[str, np.ndarray]:
        """Indicator values at the last and previous position of each new bar's frame."""
        w = self.window
        h = f["high"].to_numpy(dtype=float, na_value=np.nan)
        lo = f["low"].to_numpy(dtype=float, na_value=np.nan)
        c = f["close"].to_numpy(dtype=float, na_value=np.nan)
        total = len(f)
        seen_before = state.get("rows", 0)
        state["rows"] = seen_before + total - n_old
        pc = _prev(c)
        tr = np.maximum(np.maximum(np.abs(h - lo), np.abs(h - pc)), np.abs(lo - pc))
        up = h - _prev(h)
        down = _prev(lo) - lo
        with np.errstate(invalid="ignore"):
            pdm = np.where((up > down) & (up > 0), up, 0.0)
            mdm = np.where((down > up) & (down > 0), down, 0.0)
        roll_lo = pd.Series(lo).rolling(self.a, min_periods=self.a).min().to_numpy()
        roll_hi = pd.Series(h).rolling(self.a, min_periods=self.a).max().to_numpy()
        with np.errstate(divide="ignore", invalid="ignore"):
            k = np.where(roll_hi == roll_lo, np.nan, 100.0 * (c - roll_lo) / (roll_hi - roll_lo))

        new = np.arange(n_old, total)
        # Global row number of each new bar within its symbol, and its frame length.
        g = seen_before + (new - n_old)
        length = np.minimum(g + 1, w)
        cols = np.arange(w)
        # Frame position of column j for bar i: j - (w - length_i); negative = before the frame.
        pos = cols[None, :] - (w - length)[:, None]
        src = new[:, None] - (w - 1 - cols)[None, :]
        inside = pos >= 0
        idx = np.where(inside, src, 0)

        def take(series: np.ndarray) -> np.ndarray:
            return np.where(inside, series[idx], np.nan)

        close_m = take(c)
        tr_m = np.where(pos == 0, np.nan, take(tr))
        pdm_m = np.where(pos == 0, 0.0, take(pdm))
        mdm_m = np.where(pos == 0, 0.0, take(mdm))
        k_m = np.where(pos < self.a - 1, np.nan, take(k))

        fast = _ewm_cols(close_m, 2.0 / (self.fast + 1), self.fast)
        slow = _ewm_cols(close_m, 2.0 / (self.slow + 1), self.slow)
        macd = fast - slow
        sig = _ewm_cols(macd, 2.0 / (self.signal + 1), self.signal)
        d = _ewm_cols(k_m, 2.0 / (self.b + 1), self.b)
        stoch = d[:, w - self.b:].sum(axis=1) / self.b
        stoch_prev = d[:, w - self.b - 1: w - 1].sum(axis=1) / self.b
        alpha = 2.0 / (self.n + 1)
        e_p = _ewm_cols(pdm_m, alpha, self.n)
        e_m = _ewm_cols(mdm_m, alpha, self.n)
        e_t = _ewm_cols(tr_m, alpha, self.n)
        with np.errstate(divide="ignore", invalid="ignore"):
            pdi = np.where(e_t == 0, np.nan, 100.0 * e_p / e_t)
            mdi = np.where(e_t == 0, np.nan, 100.0 * e_m / e_t)
            tot = pdi + mdi
            dx = np.where(tot == 0, np.nan, 100.0 * np.abs(pdi - mdi) / tot)
        adx = _ewm_cols(dx, alpha, self.n)
        out = {
            "macd": macd[:, -1], "signal": sig[:, -1], "stoch": stoch, "stoch_prev": stoch_prev,
            "adx": adx[:, -1], "adx_prev": adx[:, -2],
        }
        with np.errstate(invalid="ignore"):
            out["buy"] = (
                (out["macd"] > out["signal"]) & (out["adx"] > self.adx_floor) & (out["adx"] > out["adx_prev"])
                & (out["stoch"] < self.buy_below) & (out["stoch"] > out["stoch_prev"])
            )
            out["sell"] = (
                (out["macd"] < out["signal"]) & (out["stoch"] > self.sell_above) & (out["stoch"] < out["stoch_prev"])
            )
        return out

    def compute(self, f: pd.DataFrame, n_old: int, state: dict) -> None:
        # Only the new rows are emitted; carried rows just feed the frames.
        values = self.frames(f, n_old, state)
        for name in self.columns:
            if name in ("buy", "sell"):
                col = np.zeros(len(f), dtype=bool)
            else:
                col = np.full(len(f), np.nan)
            col[n_old:] = values[name]
            f[name] = col


def restarted_signals(candles, spec: RestartedSignals = RestartedSignals(), key: str = "symbol", order: str = "ts"):
    """Add the restarted indicators and ``buy``/``sell`` flags to a candle series.

    ``candles`` needs ``key``, ``order``, ``high``, ``low`` and ``close``.
    One ordered scan per key carries the last ``window - 1`` bars between
    Arrow batches, so memory is bounded by a batch times the window.
    """
    fields = list(candles.schema.fields)
    for name in spec.columns:
        fields.append(StructField(name, BooleanType() if name in ("buy", "sell") else DoubleType()))
    schema = StructType(fields)

    def kernel(frame: pd.DataFrame, n_old: int, state: dict) -> pd.DataFrame:
        spec.compute(frame, n_old, state)
        return frame

    return ordered_scan(candles, key, [order], kernel, schema, lookback=spec.window - 1)


def backtest_bot(candles, spec: RestartedSignals = RestartedSignals(), target: float = 1.01, key: str = "symbol", order: str = "ts"):
    """What the buy and sell rules earn on each series, next to holding it.

    ``candles`` needs ``key``, ``order``, ``high``, ``low`` and ``close``, all
    set.  A bar first closes a long position at its close, if the sell rule
    fires or its low lies above ``target`` times the entry price; then a flat
    one enters at the close if the buy rule fires.  A position still open at the
    last bar leaves there.  Indicators and positions share one ordered scan.
    Returns ``key``, ``trades``, ``wins``, ``growth`` and ``hold_growth``.
    """
    rows = candles.select(key, order, "high", "low", "close")
    counted = {"trades": np.int64, "wins": np.int64, "growth": float}
    fields = [StructField(c, LongType() if kind is np.int64 else DoubleType()) for c, kind in counted.items()]

    def kernel(frame: pd.DataFrame, n_old: int, state: dict) -> pd.DataFrame:
        signals = spec.frames(frame, n_old, state)
        trades, wins, growth, entry = state.get("account", (0, 0, 1.0, None))
        so_far = []
        bars = frame.iloc[n_old:]
        for low, close, buy, sell in zip(bars["low"].tolist(), bars["close"].tolist(), signals["buy"].tolist(), signals["sell"].tolist()):
            if entry is not None and (sell or low > entry * target):
                trades, wins, growth, entry = trades + 1, wins + (close > entry), growth * (close / entry), None
            if entry is None and buy:
                entry = close
            # The account as if its open position left at this bar.
            is_open = entry is not None
            so_far.append((trades + is_open, wins + (is_open and close > entry), growth * (close / entry) if is_open else growth))
        state["account"] = (trades, wins, growth, entry)
        for (name, kind), values in zip(counted.items(), zip(*so_far)):
            frame[name] = np.concatenate([np.zeros(n_old, kind), np.array(values, kind)])
        return frame

    walked = ordered_scan(rows, key, [order], kernel, StructType([*rows.schema.fields, *fields]), lookback=spec.window - 1)
    ends = walked.groupBy(key).agg(F.max_by(F.struct(*counted, "close"), order).alias("end"), F.min_by("close", order).alias("first"))
    return ends.select(key, *[f"end.{c}" for c in counted], (F.col("end.close") / F.col("first")).alias("hold_growth"))
