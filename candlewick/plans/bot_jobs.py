"""The stock bot's cycle as table jobs: screen, signal, size, and emit order intents.

One cycle: the most traded gainers of the largest companies (daily bars)
form the watch list; those whose last five-minute bar fires the trend rule
and that an account does not hold get bracket orders within its free slots;
held longs get their stops refreshed or profits protected; active orders on
symbols without a position are cancelled.  All new orders get ids that
continue each account's next id, and bracket exits carry their parent's id.

``stream_order_intents`` re-runs the cycle whenever new bar callbacks land,
writing each micro-batch's intents under its batch id (idempotent on replay).
A symbol on which an account still waits for the order log to show an earlier
intent gets no new one, so an entry is never emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators import account as acct
from candlewick.operators import orders as od
from candlewick.operators import screens as sc
from candlewick.operators.strategy import trend_indicators, trend_rule
from candlewick.plans.common import tables
from candlewick.session import cut_lineage, fresh_path, use_utc
from candlewick.sources.broker import series_bars
from candlewick.sources.tables import stream_table, table_path
from candlewick.streaming import runner as rn

INTENT_SCHEMA = (
    "account string, symbol string, source string, intent string, leg string, order_id long, parent_id long, "
    "action string, order_type string, quantity double, lmt_price double, aux_price double"
)
INTENT_COLUMNS = [field.split()[0] for field in INTENT_SCHEMA.split(", ")]


def _intents(df: DataFrame, source: str) -> DataFrame:
    for c, t in [("leg", "string"), ("parent_id", "long"), ("lmt_price", "double"), ("aux_price", "double"),
                 ("_k", "int")]:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    return df.withColumn("source", F.lit(source)).select(*INTENT_COLUMNS, "_k")


def awaited(earlier: DataFrame, order_events: DataFrame) -> DataFrame:
    """Account, symbol and leg of the earlier intents that the order log does not show yet.

    A new order is awaited until the log has its id, a cancellation for as long as its order is active.
    """
    known = order_events.where(F.col("account").isNotNull()).select("account", "order_id").distinct()
    active = acct.active_orders(order_events).select("account", "order_id").distinct()
    placed = earlier.where(F.col("intent") == "PLACE").join(known, ["account", "order_id"], "left_anti")
    others = earlier.where(F.col("intent") != "PLACE").join(active, ["account", "order_id"], "left_semi")
    return placed.select("account", "symbol", "leg").unionByName(others.select("account", "symbol", "leg"))


def bot_cycle(
    broker_bars: DataFrame,
    bar_requests: DataFrame,
    listings: DataFrame,
    account_values: DataFrame,
    position_events: DataFrame,
    order_events: DataFrame,
    universe_size: int = 200,
    watch: int = 40,
    portfolio_size: int = 20,
    cap: float = 2000.0,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Order intents of one bot cycle over the given feeds.

    ``earlier`` holds the intents of previous cycles: new ids continue after
    theirs, awaited entries take up slots, and their symbols are left alone.
    """
    daily = series_bars(broker_bars, bar_requests, "1 day", "TRADES")
    five = series_bars(broker_bars, bar_requests, "5 mins", "TRADES")
    watch_list = sc.screen_gainers(daily, sc.top_market_cap(listings, universe_size), num_extract=watch)
    budgets = acct.trade_budget(account_values, position_events, portfolio_size=portfolio_size, cap=cap)
    held = acct.current_positions(position_events).select("account", "symbol")
    used_ids = order_events.select("account", "order_id")
    if earlier is not None:
        used_ids = used_ids.unionByName(earlier.select("account", "order_id"))
        waiting = awaited(earlier, order_events)
        entries = waiting.where(F.col("leg") == "parent").groupBy("account").agg(F.count("*").cast("int").alias("_taken"))
        budgets = budgets.join(entries, "account", "left").withColumn(
            "slots", F.col("slots") - F.coalesce("_taken", F.lit(0))
        ).drop("_taken")
        waiting = waiting.select("account", "symbol").distinct()
    # One indicator scan over the symbols the cycle can act on: the watch
    # list and every held symbol; it feeds both the entries and the stops.
    scope = watch_list.select("symbol").unionByName(held.select("symbol")).distinct()
    ind = cut_lineage(trend_indicators(five.join(scope, "symbol", "left_semi")))
    frame = trend_rule(ind.join(watch_list.select("symbol"), "symbol", "left_semi"))
    cands = od.candidates(ind, frame.where("entry").select("symbol", "ts", "close", "low", "atr"))
    taken = held if earlier is None else held.unionByName(waiting)
    brackets = od.bracket_orders(budgets, cands, taken, None).withColumn(
        "_k", F.when(F.col("leg") == "parent", 0).when(F.col("leg") == "stop", 1).otherwise(2)
    ).withColumn("order_id", F.lit(None).cast("long")).withColumn("intent", F.lit("PLACE")).drop("parent_id")
    last = od.last_bars(ind.select("symbol", "ts", "close", "low", "atr"))
    longs = acct.current_positions(position_events).where("is_long")
    active = acct.active_orders(order_events)
    protect = od.protect_positions(longs, active, last)
    cancels = acct.unbacked_orders(order_events, position_events).select(
        "account", "symbol", F.lit("CANCEL").alias("intent"), "order_id",
        F.lit(None).cast("string").alias("action"), F.lit(None).cast("string").alias("order_type"),
        F.lit(None).cast("double").alias("quantity"),
    )
    allrows = (
        _intents(brackets, "bracket").unionByName(_intents(protect, "protect")).unionByName(_intents(cancels, "unbacked"))
    )
    if earlier is not None:
        allrows = allrows.join(waiting, ["account", "symbol"], "left_anti")
    new = allrows.where((F.col("intent") == "PLACE") & F.col("order_id").isNull())
    kept = allrows.where(~((F.col("intent") == "PLACE") & F.col("order_id").isNull()))
    next_ids = od.next_order_ids(used_ids)
    w = Window.partitionBy("account").orderBy("source", "symbol", "_k", "order_type")
    numbered = new.withColumn("_i", F.row_number().over(w) - 1).join(next_ids, "account", "left").withColumn(
        "order_id", (F.coalesce("next_id", F.lit(1)) + F.col("_i")).cast("long")
    ).drop("_i", "next_id")
    parent = F.min(F.when(F.col("_k") == 0, F.col("order_id"))).over(Window.partitionBy("account", "symbol", "source"))
    numbered = numbered.withColumn(
        "parent_id", F.when((F.col("source") == "bracket") & (F.col("_k") > 0), parent)
    )
    return numbered.unionByName(kept).select(*INTENT_COLUMNS)


def stock_bot_cycle(spark: SparkSession, folder: str) -> DataFrame:
    feeds = tables(spark, folder, "broker_bars", "bar_requests", "listings", "account_values",
                   "position_events", "order_events")
    return bot_cycle(*feeds)


def stream_order_intents(
    spark: SparkSession, folder: str, path: str | None = None, checkpoint: str | None = None, **source_options
) -> DataFrame:
    """Re-run the bot cycle as bar callbacks land.

    Each micro-batch's bars are added to the bar table (``bars/batch=<id>``),
    the cycle runs over all bars so far, the current account tables and the
    intents of earlier batches, and its intents are written to ``intents/batch=<id>``.  Both writes overwrite
    their batch folder, so a replayed batch gives the same table.  Returns
    every batch's intents with its ``batch`` id.
    """
    use_utc(spark)
    base = fresh_path(spark, "order_intents")
    path, checkpoint = path or f"{base}/table", checkpoint or f"{base}/checkpoint"
    requests, listings, av, pe, oe = tables(
        spark, folder, "bar_requests", "listings", "account_values", "position_events", "order_events"
    )
    source = stream_table(spark, table_path(folder, "broker_bars"), "broker_bars", **source_options)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/bars/batch={batch_id}")
        bars_so_far = spark.read.parquet(f"{path}/bars").where(F.col("batch") <= batch_id).drop("batch")
        earlier = rn.read_batches(spark, path, "intents", f"{INTENT_SCHEMA}, batch int").where(F.col("batch") < batch_id)
        intents = bot_cycle(bars_so_far, requests, listings, av, pe, oe, earlier=earlier)
        intents.write.mode("overwrite").parquet(f"{path}/intents/batch={batch_id}")

    query = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return rn.read_batches(spark, path, "intents", f"{INTENT_SCHEMA}, batch int").select("batch", *INTENT_COLUMNS)
