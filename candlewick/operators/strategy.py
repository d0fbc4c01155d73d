"""Entry signals, long/flat position state, per-bar returns and round-trip trades.

The position of the MACD-stochastic strategy is sequential in appearance,
but its entry flag E and stop flag X do not depend on the position: a bar
with E only sets long, X only sets flat, both toggles, neither holds.  So
the state after a bar is ``(last set value + toggles since) mod 2``, which
is a running sum and a last-non-null over one window: no loop and no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.indicators import ADX, ATR, MACD, Stochastic, with_indicators


def _w(key: str, order: str):
    return Window.partitionBy(key).orderBy(order)


def macd_stoch_frame(bars: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Bars with MACD(12,26,9), ATR(60) and stochastic(20,3) with a 3-bar mean of %K,
    warm-up rows dropped and ``entry`` set where the entry rule fires.

    entry = macd > signal and stoch > 30 and stoch above the previous kept
    bar's stoch (false on the first kept bar).
    """
    ind = with_indicators(
        bars.select(key, order, "open", "high", "low", "close"),
        MACD(12, 26, 9),
        ATR(60),
        Stochastic(20, 3, smooth="k"),
        key=key,
        order=order,
    )
    kept = ind.na.drop(subset=["macd", "signal", "atr", "stoch"])
    prev_stoch = F.lag("stoch").over(_w(key, order))
    entry = (F.col("macd") > F.col("signal")) & (F.col("stoch") > 30) & F.coalesce(F.col("stoch") > prev_stoch, F.lit(False))
    return kept.withColumn("entry", entry)


def trend_indicators(bars: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Every bar with MACD(9,21,6), stochastic(20,3) with a 3-bar mean of %D, ATR(60)
    and ADX(20), in one ordered scan."""
    return with_indicators(
        bars.select(key, order, "open", "high", "low", "close"),
        MACD(9, 21, 6),
        Stochastic(20, 3, smooth="d"),
        ATR(60),
        _adx20(),
        key=key,
        order=order,
    )


def trend_rule(ind: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Warm-up rows dropped and ``entry`` set where the trend rule fires: macd > signal,
    stoch < 80, stoch and adx each strictly rising over the last three kept bars."""
    kept = ind.na.drop(subset=["macd", "signal", "stoch", "adx", "atr"])
    w = _w(key, order)
    s1, s2 = F.lag("stoch", 1).over(w), F.lag("stoch", 2).over(w)
    a1, a2 = F.lag("adx", 1).over(w), F.lag("adx", 2).over(w)
    rule = (
        (F.col("macd") > F.col("signal"))
        & (F.col("stoch") < 80)
        & (F.col("stoch") > s1)
        & (s1 > s2)
        & (F.col("adx") > a1)
        & (a1 > a2)
    )
    return kept.withColumn("entry", F.coalesce(rule, F.lit(False)))


def trend_frame(bars: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Bars with the trend indicators, warm-up rows dropped and the trend rule as ``entry``."""
    return trend_rule(trend_indicators(bars, key, order), key, order)


def _adx20():
    return ADX(20)


def positions(
    frame: DataFrame,
    entry: Column | str = "entry",
    key: str = "symbol",
    order: str = "ts",
) -> DataFrame:
    """Long/flat state and per-bar return of a long-only strategy with an ATR stop.

    ``frame`` holds kept bars with ``close``, ``low``, ``atr`` and a boolean
    entry column.  Flat: ret 0, go long at the close on entry.  Long: stop =
    previous close - previous atr; a low under the stop exits at the stop
    (no re-entry that bar), else ret = close/previous close - 1.
    Adds ``prev_close``, ``stop``, ``is_long`` (after the bar), ``was_long``
    (before it), ``ret``.
    """
    w = _w(key, order)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = F.coalesce(F.col(entry) if isinstance(entry, str) else entry, F.lit(False))
    prev_close = F.lag("close").over(w)
    stop = prev_close - F.lag("atr").over(w)
    staged = frame.withColumn("_e", e).withColumn("prev_close", prev_close).withColumn("stop", stop)
    x = F.coalesce(F.col("low") < F.col("stop"), F.lit(False))
    staged = staged.withColumn("_x", x)
    toggles = F.sum(F.when(F.col("_e") & F.col("_x"), 1).otherwise(0)).over(w_all)
    staged = staged.withColumn("_c", toggles)
    base = F.last(F.when(F.col("_e") != F.col("_x"), F.col("_e").cast("int") + F.col("_c")), ignorenulls=True).over(w_all)
    staged = staged.withColumn("is_long", ((F.coalesce(base, F.lit(0)) + F.col("_c")) % 2) == 1)
    staged = staged.withColumn("was_long", F.coalesce(F.lag("is_long").over(w), F.lit(False)))
    ret = (
        F.when(~F.col("was_long"), F.lit(0.0))
        .when(F.col("_x"), F.col("stop") / F.col("prev_close") - 1)
        .otherwise(F.col("close") / F.col("prev_close") - 1)
    )
    return staged.withColumn("ret", ret).drop("_e", "_x", "_c")


def position_returns(bars: DataFrame) -> DataFrame:
    """Per kept bar: position after it ('long'/'flat') and its return."""
    p = positions(macd_stoch_frame(bars))
    return p.select("symbol", "ts", F.when(F.col("is_long"), "long").otherwise("flat").alias("position"), "ret")


# MACD spans with the stochastic's number of bars, in order of preference.
SETTINGS = [(*spans, lookback) for spans in ((12, 26, 9), (9, 21, 6), (9, 26, 6)) for lookback in (20, 9)]


def strategy_selection(bars: DataFrame, settings: list[tuple[int, int, int, int]] = SETTINGS) -> DataFrame:
    """Growth of one unit under each setting on both halves of a symbol's bars, and which to use.

    ``chosen`` marks the first setting whose growth on the older half is within
    a billionth of the best; the newer half never matters for it.  All settings
    share one scan of the bars.  Positions run on over the cut.
    """
    spans, lookbacks = sorted({s[:3] for s in settings}), sorted({s[3] for s in settings})
    whole = Window.partitionBy("symbol")
    older = F.row_number().over(whole.orderBy("ts")) <= F.floor(F.count(F.lit(1)).over(whole) / 2)
    ind = with_indicators(
        bars.select("symbol", "ts", "high", "low", "close", older.alias("older")),
        *[MACD(*s, prefix="_".join(map(str, s)) + "_") for s in spans],
        *[Stochastic(a, 3, smooth="k", prefix=f"{a}_") for a in lookbacks],
        ATR(60),
    )

    def run(place: int, fast: int, slow: int, signal: int, lookback: int) -> Column:
        line = f"{fast}_{slow}_{signal}_"
        found = {"macd": f"{line}macd", "signal_line": f"{line}signal", "stoch": f"{lookback}_stoch"}
        return F.struct(F.lit(place).alias("place"), *[F.col(c).alias(name) for name, c in found.items()])

    runs = ind.select("symbol", "ts", "low", "close", "atr", "older", F.inline(F.array(*[run(i, *s) for i, s in enumerate(settings)])))
    kept = runs.na.drop(subset=["macd", "signal_line", "atr", "stoch"]).withColumn("series", F.struct("symbol", "place"))
    rising = F.coalesce(F.col("stoch") > F.lag("stoch").over(_w("series", "ts")), F.lit(False))
    held = positions(kept.withColumn("entry", (F.col("macd") > F.col("signal_line")) & (F.col("stoch") > 30) & rising), key="series")
    grown = lambda half: F.product(F.when(half, 1 + F.col("ret")))
    growth = held.groupBy("symbol", "place").agg(grown(F.col("older")).alias("train"), grown(~F.col("older")).alias("test"))

    names = ["fast", "slow", "signal", "lookback"]
    listed = F.array(*[F.struct(F.lit(i).alias("place"), *[F.lit(x).alias(n) for n, x in zip(names, s)]) for i, s in enumerate(settings)])
    table = bars.select("symbol").distinct().select("symbol", F.inline(listed)).join(growth, ["symbol", "place"], "left")
    table = table.withColumn("train_growth", F.coalesce("train", F.lit(1.0))).withColumn("test_growth", F.coalesce("test", F.lit(1.0)))
    best = F.max("train_growth").over(whole)
    near = F.when(F.col("train_growth") >= best - F.abs(best) * 1e-9, F.col("place"))
    first = table.withColumn("near", near).withColumn("first", F.min("near").over(whole))
    return first.select("symbol", *names, "train_growth", "test_growth", (F.col("place") == F.col("first")).alias("chosen"))


def trade_ledger(pos: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """One row per round trip from a ``positions`` frame.

    A trade starts where the position turns long (entry at that close) and
    ends where the stop is hit (exit at the stop price); a trade still open
    ends at the series' last close.  ``gross_return = exit/entry``.
    """
    w_all = _w(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.col("is_long") & ~F.col("was_long")
    exits = F.col("was_long") & ~F.col("is_long")
    tagged = pos.withColumn("_start", starts).withColumn("_exit", exits)
    tagged = tagged.withColumn("trade_id", F.sum(F.col("_start").cast("long")).over(w_all))
    tagged = tagged.where(F.col("trade_id") > 0)
    agg = tagged.groupBy(key, "trade_id").agg(
        F.min_by(F.col(order), F.when(F.col("_start"), F.col(order))).alias("entry_ts"),
        F.min_by(F.col("close"), F.when(F.col("_start"), F.col(order))).alias("entry_price"),
        F.min(F.when(F.col("_exit"), F.col(order))).alias("_exit_ts"),
        F.min_by(F.col("stop"), F.when(F.col("_exit"), F.col(order))).alias("_exit_price"),
        F.max(F.col(order)).alias("_last_ts"),
        F.max_by(F.col("close"), F.col(order)).alias("_last_close"),
    )
    exit_ts = F.coalesce(F.col("_exit_ts"), F.col("_last_ts"))
    exit_price = F.when(F.col("_exit_ts").isNotNull(), F.col("_exit_price")).otherwise(F.col("_last_close"))
    return agg.select(
        key,
        "trade_id",
        "entry_ts",
        exit_ts.alias("exit_ts"),
        "entry_price",
        exit_price.alias("exit_price"),
        (exit_price / F.col("entry_price")).alias("gross_return"),
    )
