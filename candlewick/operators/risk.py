"""Risk from daily prices: what accounts could lose in a day, and which stocks move together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.account import current_positions

BLOCK_SYMBOLS = 64  # symbols whose returns are compared with those of another block at once


def price_returns(daily: DataFrame) -> DataFrame:
    """``symbol``, ``day`` and ``ret``, the change of close since the bar before, where there is one."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("ts"))
    moves = daily.select("symbol", F.to_date("ts").alias("day"), (F.try_divide("close", before) - 1).alias("ret"))
    return moves.where("ret is not null")


def value_at_risk(position_events: DataFrame, daily: DataFrame, tail_share: int = 20) -> DataFrame:
    """Results of today's positions on every past day, and the worst one in ``tail_share`` of them.

    One row per account and currency with positions other than cash.  A day on
    which any of them has a return is a scenario; positions without one add 0.
    ``var_95`` and ``shortfall_95`` are losses, so a gain is negative; both are
    null without scenarios.  Positions whose symbol has no daily bar are only
    counted, in ``unpriced``.
    """
    owner = ["account", "currency"]
    latest = daily.groupBy("symbol").agg(F.max_by("close", "ts").alias("latest"), F.lit(True).alias("priced"))
    held = current_positions(position_events).where("sec_type <> 'CASH'").select(*owner, "symbol", "position")
    held = held.join(latest, "symbol", "left").withColumn("value", F.col("position") * F.col("latest"))
    totals = held.groupBy(*owner).agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("market_value"), F.count_if(F.col("priced").isNull()).alias("unpriced")
    )
    results = held.join(price_returns(daily), "symbol").groupBy(*owner, "day").agg(F.sum(F.col("value") * F.col("ret")).alias("result"))
    account = Window.partitionBy(*owner)
    ranked = results.select(
        *owner, "result", F.count("*").over(account).alias("scenarios"), F.row_number().over(account.orderBy("result")).alias("place")
    )
    tail = ranked.where(F.col("place") <= F.ceil(F.col("scenarios") / tail_share)).groupBy(*owner).agg(
        F.first("scenarios").alias("scenarios"), (-F.max("result")).alias("var_95"), (-F.avg("result")).alias("shortfall_95")
    )
    both = totals.join(tail, owner, "left")
    return both.select(*owner, "market_value", F.coalesce("scenarios", F.lit(0)).alias("scenarios"), "var_95", "shortfall_95", "unpriced")


def _matrix(rows: pd.DataFrame, days: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Symbols and their returns by day, NaN where there is none."""
    names, at = np.unique(rows["symbol"].to_numpy(object), return_inverse=True)
    values = np.full((len(names), len(days)), np.nan)
    values[at, np.searchsorted(days, rows["day"].to_numpy())] = rows["ret"]
    return names.tolist(), values


def _correlate(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and correlation of one symbol's returns with each of the others'."""
    shared = ~np.isnan(one) & ~np.isnan(others)
    days = shared.sum(axis=1)
    x, y = np.where(shared, one, np.nan), np.where(shared, others, np.nan)
    varied = np.ones(len(others), bool)
    centred = []
    for values in (x, y):
        lowest = np.where(shared, values, np.inf).min(axis=1, initial=np.inf)
        highest = np.where(shared, values, -np.inf).max(axis=1, initial=-np.inf)
        varied &= lowest < highest
        mean = np.where(shared, values, 0).sum(axis=1) / np.maximum(days, 1)
        centred.append(np.where(shared, values - mean[:, None], 0))
    x, y = centred
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return days, np.where(varied & (size > 0), (x * y).sum(axis=1) / np.where(size > 0, size, 1), np.nan)


def return_correlations(daily: DataFrame) -> DataFrame:
    """Correlation of the daily returns of every two symbols over the days that both have.

    Symbols are dealt into blocks, and each task compares two blocks, so the
    returns are sent once a block and never paired day by day.  Symbols
    without a shared day give no row; the correlation is null with fewer than two
    shared days or if one side never changes.
    """
    returns = price_returns(daily)
    blocks = max(1, -(-returns.select("symbol").distinct().count() // BLOCK_SYMBOLS))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    sent = returns.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("with"))
    sent = sent.withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        def pairs() -> Iterator[tuple[str, str, int, float]]:
            days = np.unique(frame["day"].to_numpy())
            same = frame["low"].iloc[0] == frame["high"].iloc[0]
            names, values = _matrix(frame[frame["block"] == frame["low"]], days)
            others, other_values = (names, values) if same else _matrix(frame[frame["block"] == frame["high"]], days)
            for i, name in enumerate(names):
                first = i + 1 if same else 0
                counts, found = _correlate(values[i], other_values[first:])
                for other, n, r in zip(others[first:], counts.tolist(), found.tolist()):
                    if n:
                        yield min(name, other), max(name, other), n, r

        made = pd.DataFrame(pairs(), columns=["symbol_a", "symbol_b", "days", "correlation"])
        return made.astype({"days": "int64", "correlation": "float64"})

    found = sent.groupBy("low", "high").applyInPandas(compare, "symbol_a string, symbol_b string, days long, correlation double")
    return found.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))
