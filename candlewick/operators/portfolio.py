"""Accounts over time: daily profit, positions checked against fills, and the broker's valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.expressions import UNSET_DOUBLE, unset_to_null
from candlewick.operators.account import latest_positions, trade_log
from candlewick.operators.asof import join_at, join_latest
from candlewick.session import cut_lineage

CONTRACT = ["account", "symbol", "sec_type", "currency"]
MEASURES = ["market_value", "unrealized_pnl", "realized_pnl"]


def daily_pnl(portfolio_updates: DataFrame) -> DataFrame:
    """Value and profit of each account and currency after every day with an update.

    A contract keeps its last reported values on days without an update.  Instead
    of repeating them for every day, each contract gives its change on the days it was
    updated, and the changes are added up over time.  Unset values change
    nothing.  Cash lines are skipped.
    """
    rows = portfolio_updates.where(F.col("sec_type") != "CASH").withColumn("day", F.to_date("ts"))
    # The update with the greatest seq that has the value; copies of an update are equal.
    newest = [F.max(F.when(F.col(m) != UNSET_DOUBLE, F.struct("seq", m))).alias(m) for m in MEASURES]
    days = rows.groupBy(*CONTRACT, "day").agg(*newest)
    contract = Window.partitionBy(*CONTRACT).orderBy("day")
    states = days.select(*CONTRACT, "day", *[F.max(m).over(contract)[m].alias(m) for m in MEASURES])
    changes = [(F.coalesce(m, F.lit(0.0)) - F.coalesce(F.lag(m).over(contract), F.lit(0.0))).alias(m) for m in MEASURES]
    daily = states.select("account", "currency", "day", *changes).groupBy("account", "currency", "day").agg(*[F.sum(m).alias(m) for m in MEASURES])

    account = Window.partitionBy("account", "currency").orderBy("day")
    totals = daily.select("account", "currency", "day", *[F.sum(m).over(account).alias(m) for m in MEASURES])
    profit = F.col("unrealized_pnl") + F.col("realized_pnl")
    totals = totals.withColumn("daily_pnl", profit - F.lag(profit).over(account))
    return totals.select("account", "currency", "day", *[F.round(c, 2).alias(c) for c in (*MEASURES, "daily_pnl")])


def position_reconciliation(execution_reports: DataFrame, position_events: DataFrame) -> DataFrame:
    """What the fills of each account and symbol add up to, against the position reported last.

    Fills without account, symbol, shares or a known side are left out.  Either
    side may be missing and then counts as 0.
    """
    signed = F.when(F.col("side") == "BOT", F.col("shares")).when(F.col("side") == "SLD", -F.col("shares"))
    fills = trade_log(execution_reports).withColumn("signed", signed).where("account is not null and symbol is not null and signed is not null")
    executed = fills.groupBy("account", "symbol").agg(F.sum("signed").alias("executed"))
    reported = latest_positions(position_events).select("account", "symbol", F.col("position").alias("reported"))
    both = executed.join(reported, ["account", "symbol"], "full").na.fill(0.0, ["executed", "reported"])
    difference = F.round(F.col("reported") - F.col("executed"), 6)
    return both.withColumn("difference", difference).withColumn("matched", F.col("difference") == 0)


def portfolio_valuation(portfolio_updates: DataFrame, trades: DataFrame) -> DataFrame:
    """The broker's last report on every contract ever held, with the last trade at that time.

    ``price_gap`` is how many percent the reported price lies above the last
    trade of the symbol.  Unset values are null.
    """
    values = ["ts", "position", "market_price", "market_value", "average_cost", "unrealized_pnl", "realized_pnl"]
    rows = portfolio_updates.where(F.col("sec_type") != "CASH")
    held = F.bool_or((F.col("position") != 0) & (F.col("position") != UNSET_DOUBLE)).alias("held")
    latest = rows.groupBy(*CONTRACT).agg(F.max_by(F.struct(*values), "seq").alias("row"), held).where("held")
    latest = latest.select(*CONTRACT, "row.ts", *[unset_to_null(f"row.{v}").alias(v) for v in values[1:]])
    priced = join_latest(latest, trades, "symbol", F.col("ts"), F.col("ts"), "seq", {"last_trade": F.col("price")})
    return priced.withColumn("price_gap", F.round((F.try_divide("market_price", "last_trade") - 1) * 100, 6))


MILLION = 1_000_000


def _lined_up(fills: DataFrame) -> DataFrame:
    """Fills with their place on a line of all shares of their side, in millionths of a share.

    Shares are added up within days and over the days' totals, so an account and
    symbol with very many fills is spread over its days.
    """
    line = ["line", "side"]
    days = fills.groupBy(*line, "day").agg(F.sum("millionths").alias("total"))
    earlier = Window.partitionBy(*line).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*line, "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy(*line, "day").orderBy("ts", "trade_key").rowsBetween(Window.unboundedPreceding, 0)
    placed = fills.withColumn("within", F.sum("millionths").over(so_far)).join(days, [*line, "day"])
    stop = F.col("before") + F.col("within")
    return placed.select("line", "side", "trade_key", "ts", "price", "fee", (stop - F.col("millionths")).alias("start"), stop.alias("stop"))


def realized_trades(execution_reports: DataFrame, block_shares: int = 100_000) -> DataFrame:
    """Profit of every buy and sell that settle each other, first in, first out.

    Per account and symbol, bought and sold shares are each lined up by time; the n-th
    bought settles with the n-th sold, whichever came first.  The sell that a
    buy settles with first is the one standing at the buy's start on that line, and
    the other way round, so pairs come from two as-of joins in blocks of
    ``block_shares``.  Fills without account, symbol, time, price, known side
    or shares are left out; a missing commission is 0.  Open shares give no row.
    """
    fills = trade_log(execution_reports).where("side in ('BOT', 'SLD') and shares > 0")
    fills = fills.where("account is not null and symbol is not null and ts is not null and price is not null")
    fills = fills.select(
        F.struct("account", "symbol").alias("line"), "side", "trade_key", "ts", "price", F.to_date("ts").alias("day"),
        F.round(F.col("shares") * MILLION).cast("long").alias("millionths"),
        F.try_divide(F.coalesce("commission", F.lit(0.0)), "shares").alias("fee"),
    )
    lined = cut_lineage(_lined_up(fills).withColumn("order", F.lit(0).cast("long")))
    fields = ["trade_key", "ts", "price", "fee", "start", "stop"]
    side = lambda code: lined.where(F.col("side") == code)
    other = lambda name: {name: F.struct(*fields)}
    start = F.col("start")
    at_buys = join_at(side("BOT"), side("SLD"), "line", start, start, "order", other("sell"), block_shares * MILLION)
    at_sells = join_at(side("SLD"), side("BOT"), "line", start, start, "order", other("buy"), block_shares * MILLION)
    pairs = at_buys.select("line", F.struct(*fields).alias("buy"), "sell").union(
        at_sells.where("buy.start < start").select("line", "buy", F.struct(*fields).alias("sell"))
    )
    shares = (F.least("buy.stop", "sell.stop") - F.greatest("buy.start", "sell.start")) / MILLION
    settled = pairs.where("sell is not null").withColumn("shares", shares).where("shares > 0")
    settled = settled.withColumn("commission", (F.col("buy.fee") + F.col("sell.fee")) * F.col("shares"))
    return settled.select(
        "line.account", "line.symbol", F.col("buy.trade_key").alias("buy_key"), F.col("sell.trade_key").alias("sell_key"),
        F.least("buy.ts", "sell.ts").alias("opened_ts"), F.greatest("buy.ts", "sell.ts").alias("closed_ts"), "shares",
        F.round("commission", 6).alias("commission"),
        F.round(F.col("shares") * (F.col("sell.price") - F.col("buy.price")) - F.col("commission"), 6).alias("profit"),
    )
