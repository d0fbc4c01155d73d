"""Order-intent tables.

Where a bot would place or cancel orders, these operators emit rows
of intents for all accounts at once; nothing is sent anywhere.  An intent is
``PLACE`` or ``CANCEL``; prices are rounded to one decimal, halves to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.expressions import r1

INTENT_COLUMNS = [
    "account", "symbol", "intent", "order_id", "action", "order_type", "quantity", "lmt_price", "aux_price",
]


def last_bars(frame: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """The last row of each symbol (all columns), as an aggregate."""
    cols = [c for c in frame.columns if c != key]
    return frame.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r")).select(key, "_r.*")


def candidates(all_bars: DataFrame, signal_rows: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Symbols whose very last bar is a firing row of ``signal_rows``."""
    last = all_bars.groupBy(key).agg(F.max(order).alias(order))
    return signal_rows.join(last, [key, order])


def _pairs(budgets: DataFrame, cands: DataFrame, held: DataFrame | None, max_qty: int | None) -> DataFrame:
    # Every funded account with every candidate: the result is this product
    # by definition.  The candidate side holds at most one row per symbol.
    funded = budgets.where(F.col("budget") > 0)
    pairs = funded.crossJoin(F.broadcast(cands))
    qty = F.floor(F.col("budget") / F.col("close"))
    if max_qty is not None:
        qty = F.least(qty, F.lit(max_qty))
    pairs = pairs.withColumn("quantity", qty.cast("long")).where(F.col("quantity") > 0)
    if held is not None:
        pairs = pairs.join(held, ["account", "symbol"], "left_anti")
    return pairs


def size_positions(budgets: DataFrame, cands: DataFrame, max_qty: int = 500) -> DataFrame:
    """Shares each funded account would buy of each candidate: min(floor(budget/close), cap)."""
    return _pairs(budgets, cands, None, max_qty).select("account", "symbol", "close", "quantity")


def _first_slots(pairs: DataFrame) -> DataFrame:
    w = Window.partitionBy("account").orderBy("symbol")
    return pairs.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= F.col("slots"))


def next_order_ids(order_events: DataFrame) -> DataFrame:
    """Per account, the first order id after every id it has used."""
    return order_events.where(F.col("account").isNotNull()).groupBy("account").agg(
        (F.max("order_id") + 1).alias("next_id")
    )


def _with_ids(rows: DataFrame, next_ids: DataFrame | None, order_cols: list[str]) -> DataFrame:
    w = Window.partitionBy("account").orderBy(*order_cols)
    rows = rows.withColumn("_i", F.row_number().over(w) - 1)
    if next_ids is None:
        return rows.withColumn("order_id", (F.col("_i") + 1).cast("long")).drop("_i")
    rows = rows.join(next_ids, "account", "left")
    return rows.withColumn("order_id", (F.coalesce("next_id", F.lit(1)) + F.col("_i")).cast("long")).drop("_i", "next_id")


def entry_orders(
    budgets: DataFrame,
    cands: DataFrame,
    held: DataFrame,
    next_ids: DataFrame | None = None,
    max_qty: int = 500,
) -> DataFrame:
    """Market BUY plus a protective STP SELL at r1(close - atr) for the first
    free-slot candidates (by symbol) each account does not hold."""
    pairs = _first_slots(_pairs(budgets, cands, held, max_qty))
    legs = F.array(
        F.struct(F.lit(0).alias("leg"), F.lit("BUY").alias("action"), F.lit("MKT").alias("order_type"),
                 F.lit(None).cast("double").alias("aux_price")),
        F.struct(F.lit(1).alias("leg"), F.lit("SELL").alias("action"), F.lit("STP").alias("order_type"),
                 r1(F.col("close") - F.col("atr")).alias("aux_price")),
    )
    rows = pairs.select("account", "symbol", "quantity", F.inline(legs))
    rows = _with_ids(rows, next_ids, ["symbol", "leg"])
    return rows.select(
        "account", "symbol", F.lit("PLACE").alias("intent"), "order_id", "action", "order_type",
        F.col("quantity").cast("double").alias("quantity"), F.lit(None).cast("double").alias("lmt_price"), "aux_price",
    )


def bracket_orders(
    budgets: DataFrame,
    cands: DataFrame,
    held: DataFrame,
    next_ids: DataFrame | None = None,
    max_qty: int = 500,
) -> DataFrame:
    """Limit BUY at p = r1((close+low)/2), STP SELL at r1(p - atr) and LMT SELL
    at r1(p * 1.005); both exits carry the parent's order id."""
    pairs = _first_slots(_pairs(budgets, cands, held, max_qty))
    pairs = pairs.withColumn("p", r1((F.col("close") + F.col("low")) / 2))
    legs = F.array(
        F.struct(F.lit(0).alias("_k"), F.lit("parent").alias("leg"), F.lit("BUY").alias("action"),
                 F.lit("LMT").alias("order_type"), F.col("p").alias("lmt_price"),
                 F.lit(None).cast("double").alias("aux_price")),
        F.struct(F.lit(1).alias("_k"), F.lit("stop").alias("leg"), F.lit("SELL").alias("action"),
                 F.lit("STP").alias("order_type"), F.lit(None).cast("double").alias("lmt_price"),
                 r1(F.col("p") - F.col("atr")).alias("aux_price")),
        F.struct(F.lit(2).alias("_k"), F.lit("target").alias("leg"), F.lit("SELL").alias("action"),
                 F.lit("LMT").alias("order_type"), r1(F.col("p") * 1.005).alias("lmt_price"),
                 F.lit(None).cast("double").alias("aux_price")),
    )
    rows = pairs.select("account", "symbol", "quantity", F.inline(legs))
    rows = _with_ids(rows, next_ids, ["symbol", "_k"])
    w = Window.partitionBy("account", "symbol")
    parent = F.min("order_id").over(w)
    return rows.select(
        "account", "symbol", "leg", "order_id",
        F.when(F.col("_k") > 0, parent).alias("parent_id"),
        "action", "order_type", F.col("quantity").cast("double").alias("quantity"), "lmt_price", "aux_price",
    )


def refresh_stops(longs: DataFrame, active: DataFrame, last: DataFrame) -> DataFrame:
    """Held longs with active orders: cancel the newest active order and place
    a fresh stop for the whole position at r1(last close - last atr)."""
    newest = active.groupBy("account", "symbol").agg(F.max("order_id").alias("cancel_id"))
    base = (
        longs.select("account", "symbol", "position")
        .join(newest, ["account", "symbol"])
        .join(last.where(F.col("atr").isNotNull()).select("symbol", "close", "atr"), "symbol")
    )
    legs = F.array(
        F.struct(F.lit("CANCEL").alias("intent"), F.col("cancel_id").alias("order_id"),
                 F.lit(None).cast("string").alias("action"), F.lit(None).cast("string").alias("order_type"),
                 F.lit(None).cast("double").alias("quantity"), F.lit(None).cast("double").alias("aux_price")),
        F.struct(F.lit("PLACE").alias("intent"), F.lit(None).cast("long").alias("order_id"),
                 F.lit("SELL").alias("action"), F.lit("STP").alias("order_type"),
                 F.col("position").alias("quantity"), r1(F.col("close") - F.col("atr")).alias("aux_price")),
    )
    return base.select("account", "symbol", F.inline(legs))


def protect_positions(longs: DataFrame, active: DataFrame, last: DataFrame, margin: float = 2.0) -> DataFrame:
    """Stops and profit taking for held longs.

    No active order: place a stop at r1(close - atr).  Active orders and
    close*qty > avg_cost*qty + margin: cancel each active order, then place
    that stop and a limit sell at r1(close*1.001), both for the whole position.
    A symbol whose last bar has no atr yet is left as it is.
    """
    counts = active.groupBy("account", "symbol").agg(F.count(F.lit(1)).alias("n_active"))
    base = (
        longs.select("account", "symbol", "position", "avg_cost")
        .join(counts, ["account", "symbol"], "left")
        .join(last.where(F.col("atr").isNotNull()).select("symbol", "close", "atr"), "symbol")
    )
    unprotected = base.where(F.col("n_active").isNull())
    in_profit = base.where(
        F.col("n_active").isNotNull() & (F.col("close") * F.col("position") > F.col("avg_cost") * F.col("position") + margin)
    )
    stop = r1(F.col("close") - F.col("atr"))
    def place_stop(df: DataFrame) -> DataFrame:
        return df.select(
            "account", "symbol", F.lit("PLACE").alias("intent"), F.lit(None).cast("long").alias("order_id"),
            F.lit("SELL").alias("action"), F.lit("STP").alias("order_type"), F.col("position").alias("quantity"),
            F.lit(None).cast("double").alias("lmt_price"), stop.alias("aux_price"),
        )

    take = in_profit.select(
        "account", "symbol", F.lit("PLACE").alias("intent"), F.lit(None).cast("long").alias("order_id"),
        F.lit("SELL").alias("action"), F.lit("LMT").alias("order_type"), F.col("position").alias("quantity"),
        r1(F.col("close") * 1.001).alias("lmt_price"), F.lit(None).cast("double").alias("aux_price"),
    )
    cancels = active.join(in_profit.select("account", "symbol"), ["account", "symbol"], "left_semi").select(
        "account", "symbol", F.lit("CANCEL").alias("intent"), "order_id",
        F.lit(None).cast("string").alias("action"), F.lit(None).cast("string").alias("order_type"),
        F.lit(None).cast("double").alias("quantity"), F.lit(None).cast("double").alias("lmt_price"),
        F.lit(None).cast("double").alias("aux_price"),
    )
    return place_stop(unprotected).unionByName(cancels).unionByName(place_stop(in_profit)).unionByName(take)


def liquidation_orders(active: DataFrame, current: DataFrame) -> DataFrame:
    """Cancel every active order and close every position at market
    (SELL a long, BUY back a short, always a positive quantity)."""
    cancels = active.select(
        "account", "symbol", F.lit("CANCEL").alias("intent"), "order_id",
        F.lit(None).cast("string").alias("action"), F.lit(None).cast("string").alias("order_type"),
        F.lit(None).cast("double").alias("quantity"),
    )
    closes = current.select(
        "account", "symbol", F.lit("PLACE").alias("intent"), F.lit(None).cast("long").alias("order_id"),
        F.when(F.col("position") > 0, "SELL").otherwise("BUY").alias("action"), F.lit("MKT").alias("order_type"),
        F.abs("position").alias("quantity"),
    )
    return cancels.unionByName(closes)


def order_rows(intents: DataFrame, next_ids: DataFrame) -> DataFrame:
    """Render intents as broker order rows.

    PLACE rows get ids continuing each account's next id (ordered by symbol,
    then the order's own fields); ``MODIFY`` rows become a CANCEL of the old id plus a new
    PLACE.  MKT carries no price, LMT the limit, STP the stop as aux price,
    TRAIL the trailing amount as aux price plus its initial stop price.
    """
    cols = intents.columns
    for c, t in [("trail_step", "double"), ("trail_stop_price", "double"), ("lmt_price", "double"), ("aux_price", "double")]:
        if c not in cols:
            intents = intents.withColumn(c, F.lit(None).cast(t))
    modify = intents.where(F.col("intent") == "MODIFY")
    cancel_old = modify.withColumn("intent", F.lit("CANCEL"))
    place_new = modify.withColumn("intent", F.lit("PLACE")).withColumn("order_id", F.lit(None).cast("long"))
    rest = intents.where(F.col("intent") != "MODIFY")
    allrows = rest.unionByName(cancel_old).unionByName(place_new)
    places = allrows.where((F.col("intent") == "PLACE") & F.col("order_id").isNull())
    others = allrows.where(~((F.col("intent") == "PLACE") & F.col("order_id").isNull()))
    # Ids follow the intents' own columns, so a recomputed task numbers them the same way.
    order = ["symbol", "action", "order_type", "quantity", "lmt_price", "aux_price", "trail_step", "trail_stop_price"]
    numbered = _with_ids(places.drop("order_id"), next_ids, order)
    out = others.unionByName(numbered)
    ot = F.col("order_type")
    return out.select(
        "account", "symbol", "intent", "order_id", "action", "order_type", "quantity",
        F.when(ot == "LMT", F.col("lmt_price")).alias("lmt_price"),
        F.when(ot == "STP", F.col("aux_price")).when(ot == "TRAIL", F.coalesce("trail_step", "aux_price")).alias("aux_price"),
        F.when(ot == "TRAIL", F.col("trail_stop_price")).alias("trail_stop_price"),
    )
