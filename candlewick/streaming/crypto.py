"""Crypto bot as a stateful stream: closed candles in, BUY and SELL events out.

Per symbol the state holds the last ``window - 1`` scored candles, those that
wait for an earlier one, the number of candles scored, and the position (flat or long with its entry price).  Each
new candle is scored with the restarted-frame rule (``RestartedSignals``),
then the position steps: a long position exits on the sell rule or when
the low is more than 1% above the entry; *then* a flat position enters on
the buy rule at the close, so one candle can do both.

The same step function serves the batch form (an ordered scan per symbol)
and the stream (``applyInPandasWithState``), so stream and batch agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from candlewick.operators.restarted import RestartedSignals

EVENT_SCHEMA = "symbol string, ts timestamp, event string, price double, position string"
EVENT_COLUMNS = ["symbol", "ts", "event", "price", "position"]
STATE_SCHEMA = (
    "rows long, is_long boolean, entry double, done int, "
    "ts array<long>, event_time array<long>, high array<double>, low array<double>, close array<double>"
)
CANDLE_COLUMNS = ["ts", "event_time", "high", "low", "close"]
CHUNK = 2_000  # candles scored at a time


def step_positions(frame: pd.DataFrame, n_old: int, state: dict, spec: RestartedSignals, take_profit: float) -> list[tuple]:
    """Score the new candles of ``frame`` and step the position; returns event rows."""
    values = spec.frames(frame, n_old, state)
    is_long = state.get("is_long", False)
    entry = state.get("entry", float("nan"))
    events = []
    lows = frame["low"].to_numpy(dtype=float)[n_old:]
    closes = frame["close"].to_numpy(dtype=float)[n_old:]
    stamps = frame["ts"].iloc[n_old:].tolist()
    symbol = frame["symbol"].iloc[-1] if len(frame) else None
    for i in range(len(closes)):
        if is_long and (bool(values["sell"][i]) or lows[i] > entry * take_profit):
            is_long = False
            events.append((symbol, stamps[i], "SELL", float(closes[i]), "flat"))
        if not is_long and bool(values["buy"][i]):
            is_long = True
            entry = float(closes[i])
            events.append((symbol, stamps[i], "BUY", float(closes[i]), "long"))
    state["is_long"] = is_long
    state["entry"] = entry
    return events


def trade_events(candles: DataFrame, spec: RestartedSignals = RestartedSignals(), take_profit: float = 1.01) -> DataFrame:
    """Batch form: BUY/SELL events of every symbol's closed-candle series.

    ``candles`` has ``symbol, ts, high, low, close``, one row per (symbol, ts).
    """
    cols = ["symbol", "ts", "high", "low", "close"]
    return _event_scan(candles.select(*cols), spec, take_profit)


def _event_scan(candles: DataFrame, spec: RestartedSignals, take_profit: float) -> DataFrame:
    """One ordered pass per symbol, carrying the last ``window - 1`` candles
    and the position between Arrow batches; emits only event rows."""
    schema = StructType.fromDDL(EVENT_SCHEMA)
    names = EVENT_COLUMNS
    lookback = spec.window - 1

    def run(batches):
        cur = object()
        state: dict = {}
        tail = None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf["symbol"].to_numpy()
            change = np.ones(len(keys), dtype=bool)
            change[1:] = keys[1:] != keys[:-1]
            starts = np.flatnonzero(change)
            ends = np.append(starts[1:], len(keys))
            events = []
            for s, e in zip(starts.tolist(), ends.tolist()):
                if not (keys[s] == cur):
                    cur, state, tail = keys[s], {}, None
                new = pdf.iloc[s:e]
                frame = pd.concat([tail, new], ignore_index=True) if tail is not None else new.reset_index(drop=True)
                n_old = 0 if tail is None else len(tail)
                events.extend(step_positions(frame, n_old, state, spec, take_profit))
                tail = frame.iloc[max(len(frame) - lookback, 0):].reset_index(drop=True)
            yield pd.DataFrame(events, columns=names)

    ordered = candles.repartition("symbol").sortWithinPartitions("symbol", "ts")
    return ordered.mapInPandas(run, schema)


def stream_trade_events(
    candles: DataFrame,
    spec: RestartedSignals = RestartedSignals(),
    take_profit: float = 1.01,
    lateness: str = "1 hour",
    interval: str = "1 minute",
) -> DataFrame:
    """Stream form over a streaming frame of typed closed candles.

    A symbol's candles are scored in time order, whatever order they land in.
    A candle that follows the last scored one by ``interval`` is scored at
    once; after a gap, candles are held until the watermark (``lateness``
    behind the newest candle) passes them, so a late one can still fill it.
    Copies of a candle, and candles later than that, are skipped.
    """
    lookback = spec.window - 1
    minute = pd.Timedelta(interval) // pd.Timedelta("1us")

    def on_group(key, pdfs, group_state):
        if group_state.exists:
            rows, is_long, entry, done, *held = group_state.get
        else:
            rows, is_long, entry, done, held = 0, False, float("nan"), 0, [[] for _ in CANDLE_COLUMNS]
        state = {"rows": rows, "is_long": is_long, "entry": entry}
        held = pd.DataFrame(dict(zip(CANDLE_COLUMNS, held))).astype({"ts": "int64", "event_time": "int64"})
        parts = [held[done:]]
        for pdf in pdfs:
            new = pdf[CANDLE_COLUMNS].copy()
            for column in ("ts", "event_time"):
                new[column] = new[column].astype("datetime64[us]").astype("int64")
            parts.append(new[new["ts"] > held["ts"].iloc[done - 1]] if done else new)
        waiting = pd.concat([p for p in parts if len(p)] or parts[:1]).sort_values(["ts", "event_time"]).drop_duplicates("ts")
        frame = pd.concat([held[:done], waiting], ignore_index=True) if done else waiting.reset_index(drop=True)

        stamps = frame["ts"].to_numpy()
        watermark = group_state.getCurrentWatermarkMs()
        ready = max(done, int(np.searchsorted(stamps, watermark * 1000)))
        if ready:
            gaps = np.flatnonzero(np.diff(stamps[ready - 1 :]) != minute)
            ready = ready + int(gaps[0]) if len(gaps) else len(stamps)
        events = []
        for low in range(done, ready, CHUNK):
            first = max(low - lookback, 0)
            part = frame[first : min(low + CHUNK, ready)].assign(symbol=key[0])
            part["ts"] = part["ts"].astype("datetime64[us]")
            events.extend(step_positions(part, low - first, state, spec, take_profit))

        first = max(ready - lookback, 0)
        kept = frame[first:]
        group_state.update((
            int(state["rows"]), bool(state["is_long"]), float(state["entry"]), ready - first,
            *[kept[column].tolist() for column in CANDLE_COLUMNS],
        ))
        if ready < len(stamps):
            group_state.setTimeoutTimestamp(int(stamps[ready]) // 1000)
        yield pd.DataFrame(events, columns=EVENT_COLUMNS)

    return candles.withWatermark("ts", lateness).groupBy("symbol").applyInPandasWithState(
        on_group, EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
