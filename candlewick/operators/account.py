"""Account state from broker callbacks: positions, balances, summaries,
orders with their status, and the execution log.

Every "latest" is a ``max_by(..., seq)`` aggregate: a single shuffle on the
record key, combined map-side.  Repeated deliveries share a ``seq`` and are
identical, so they collapse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.expressions import text_to_double, unset_to_null
from candlewick.sources.broker import latest_per_key

# Order statuses that still work at the broker.
ACTIVE_STATUSES = ["PreSubmitted", "PendingCancel", "Submitted", "PendingSubmit"]

# Account summary tags shown as columns, with their column names.
SUMMARY_TAGS = [
    ("NetLiquidation", "net_liquidation"),
    ("TotalCashValue", "total_cash_value"),
    ("BuyingPower", "buying_power"),
    ("AvailableFunds", "available_funds"),
    ("ExcessLiquidity", "excess_liquidity"),
    ("InitMarginReq", "init_margin_req"),
    ("MaintMarginReq", "maint_margin_req"),
    ("GrossPositionValue", "gross_position_value"),
    ("UnrealizedPnL", "unrealized_pnl"),
    ("RealizedPnL", "realized_pnl"),
    ("CashBalance", "cash_balance"),
]


def latest_positions(position_events: DataFrame) -> DataFrame:
    """Latest position row per (account, symbol), zero positions included."""
    return latest_per_key(
        position_events, ["account", "symbol"], "seq", ["sec_type", "currency", "position", "avg_cost"]
    )


def current_positions(position_events: DataFrame) -> DataFrame:
    """Non-zero latest positions with a long flag."""
    return (
        latest_positions(position_events)
        .where(F.col("position") != 0)
        .withColumn("is_long", F.col("position") > 0)
    )


def long_symbols(position_events: DataFrame) -> DataFrame:
    """Sorted distinct symbols each account holds long.  The list per account
    is bounded by the symbol universe."""
    longs = current_positions(position_events).where("is_long")
    return longs.groupBy("account").agg(F.sort_array(F.collect_set("symbol")).alias("symbols"))


def cash_balance(account_values: DataFrame, currency: str = "EUR") -> DataFrame:
    """Latest ``CashBalance`` in one currency per account, as a number."""
    rows = account_values.where((F.col("tag") == "CashBalance") & (F.col("currency") == currency))
    latest = rows.groupBy("account").agg(F.max_by("value", "seq").alias("value"))
    return latest.select("account", text_to_double("value").alias("cash_eur"))


def account_pivot(account_values: DataFrame, tags=SUMMARY_TAGS) -> DataFrame:
    """Latest value of each listed tag per (account, currency), tags as columns.

    The tag list is fixed, so the pivot needs no pass to find its values.
    """
    names = [t for t, _ in tags]
    rows = account_values.where(F.col("tag").isin(names))
    latest = rows.groupBy("account", "currency", "tag").agg(F.max_by("value", "seq").alias("value"))
    wide = latest.groupBy("account", "currency").pivot("tag", names).agg(F.first(text_to_double("value")))
    return wide.select("account", "currency", *[F.col(t).cast("double").alias(c) for t, c in tags])


def margin_segments(account_values: DataFrame) -> DataFrame:
    """Total, securities (``-S``) and commodities (``-C``) value of each margin tag.

    A segment counts from its first non-zero value on, so its value is the
    latest one once it has ever been non-zero; a tag never non-zero in any
    segment gives no row.
    """
    tag = F.col("tag")
    segment = F.when(tag.endswith("-S"), "securities").when(tag.endswith("-C"), "commodities").otherwise("total")
    base = F.when(tag.endswith("-S") | tag.endswith("-C"), F.expr("substring(tag, 1, length(tag) - 2)")).otherwise(tag)
    value = F.trim(F.col("value")).try_cast("double")
    rows = account_values.where(tag != "Currency").select(
        "account", base.alias("base_tag"), segment.alias("segment"), value.alias("v"), "seq"
    )
    seg = rows.groupBy("account", "base_tag", "segment").agg(
        F.max_by("v", "seq").alias("v"),
        F.bool_or(F.coalesce(F.col("v") != 0, F.lit(False))).alias("seen"),
    )
    seg = seg.where("seen")
    wide = seg.groupBy("account", "base_tag").pivot("segment", ["total", "securities", "commodities"]).agg(F.first("v"))
    return wide.select(
        "account",
        "base_tag",
        F.col("total").cast("double").alias("total"),
        F.col("securities").cast("double").alias("securities"),
        F.col("commodities").cast("double").alias("commodities"),
    )


def account_snapshots(account_values: DataFrame) -> DataFrame:
    """Distinct summary records; ``seq`` is not part of a record."""
    return account_values.select("req_id", "account", "tag", "value", "currency").distinct()


def _when_feed(feed: str, c: str) -> Column:
    return F.when(F.col("feed") == feed, F.col(c))


def order_status_book(order_events: DataFrame) -> DataFrame:
    """Current state of every order from the open-order and status feeds.

    One aggregate per ``perm_id`` gives the latest open-order record, the
    latest status over both feeds and the latest fill figures.  Status rows
    of orders never seen in the open-order feed are ignored.
    """
    order_cols = ["account", "order_id", "symbol", "action", "order_type", "total_qty", "lmt_price", "aux_price"]
    fill_cols = ["filled", "remaining", "avg_fill_price"]
    agg = order_events.groupBy("perm_id").agg(
        F.max_by(F.struct(*order_cols), _when_feed("open_order", "seq")).alias("o"),
        F.max_by(F.struct(*fill_cols), _when_feed("order_status", "seq")).alias("f"),
        F.max_by("status", "seq").alias("status"),
        F.count_if(F.col("feed") == "open_order").alias("_n_open"),
    )
    agg = agg.where(F.col("_n_open") > 0)
    return agg.select(
        "perm_id",
        "o.account",
        "o.order_id",
        "o.symbol",
        "o.action",
        "o.order_type",
        "o.total_qty",
        unset_to_null("o.lmt_price").alias("lmt_price"),
        unset_to_null("o.aux_price").alias("aux_price"),
        "status",
        "f.filled",
        "f.remaining",
        unset_to_null("f.avg_fill_price").alias("avg_fill_price"),
        F.col("status").isin(ACTIVE_STATUSES).alias("active"),
    )


def active_orders(order_events: DataFrame) -> DataFrame:
    return order_status_book(order_events).where("active")


def unbacked_orders(order_events: DataFrame, position_events: DataFrame) -> DataFrame:
    """Active orders on symbols the account holds no position in."""
    held = current_positions(position_events).select("account", "symbol")
    return active_orders(order_events).join(held, ["account", "symbol"], "left_anti").select(
        "account", "order_id", "perm_id", "symbol"
    )


def trade_budget(
    account_values: DataFrame,
    position_events: DataFrame,
    portfolio_size: int = 20,
    cap: float = 2000.0,
    min_balance: float = 50.0,
) -> DataFrame:
    """Free slots and the budget of one new trade per account.

    budget = min(balance/slots, cap), or 0 when the balance is missing or
    under ``min_balance`` or no slot is free.
    """
    accounts = account_values.select("account").unionByName(position_events.select("account")).distinct()
    balance = cash_balance(account_values).withColumnRenamed("cash_eur", "balance")
    held = current_positions(position_events).groupBy("account").agg(F.count(F.lit(1)).cast("int").alias("held"))
    t = accounts.join(balance, "account", "left").join(held, "account", "left")
    t = t.withColumn("held", F.coalesce(F.col("held"), F.lit(0)))
    t = t.withColumn("slots", (F.lit(portfolio_size) - F.col("held")).cast("int"))
    budget = (
        F.when(F.col("balance").isNull() | (F.col("balance") < min_balance) | (F.col("slots") <= 0), F.lit(0.0))
        .otherwise(F.least(F.col("balance") / F.col("slots"), F.lit(float(cap))))
    )
    return t.select("account", "balance", "held", "slots", budget.alias("budget"))


def _executions(execution_reports: DataFrame) -> DataFrame:
    ex = execution_reports.where(F.col("report") == "execution").withColumn(
        "trade_key", F.regexp_extract("exec_id", r"^(.*)\.[^.]*$", 1)
    )
    cols = ["exec_id", "ts", "account", "client_id", "order_id", "perm_id", "symbol", "sec_type", "exchange", "side", "shares", "price"]
    return latest_per_key(ex, ["trade_key"], "seq", cols + ["seq"])


def trade_log(execution_reports: DataFrame) -> DataFrame:
    """One row per execution key (exec id up to its last dot): the latest
    correction with its commission attached; orphan commissions dropped."""
    ex = _executions(execution_reports)
    com = latest_per_key(
        execution_reports.where(F.col("report") == "commission"), ["exec_id"], "seq", ["commission", "realized_pnl"]
    )
    joined = ex.join(com, "exec_id", "left")
    return joined.select(
        "trade_key", "exec_id", "ts", "account", "order_id", "perm_id", "symbol", "side", "shares", "price",
        "commission", unset_to_null("realized_pnl").alias("realized_pnl"), "client_id", "sec_type", "exchange", "seq",
    )


def fill_cost(execution_reports: DataFrame) -> DataFrame:
    """Cost of each order's first execution: price * shares + commission."""
    log = trade_log(execution_reports)
    first = log.groupBy("perm_id").agg(
        F.min_by(F.struct("exec_id", "price", "shares", "commission"), "seq").alias("x")
    )
    return first.select(
        "perm_id", "x.exec_id", "x.price", "x.shares", "x.commission",
        (F.col("x.price") * F.col("x.shares") + F.col("x.commission")).alias("cost"),
    )


def filter_executions(
    execution_reports: DataFrame,
    client_id: int | None = None,
    account: str | None = None,
    symbol: str | None = None,
    sec_type: str | None = None,
    exchange: str | None = None,
    side: str | None = None,
    since=None,
) -> DataFrame:
    """Executions equal to every given filter value; ``since`` is a lower time bound."""
    log = trade_log(execution_reports)
    cond = F.lit(True)
    for name, val in [("client_id", client_id), ("account", account), ("symbol", symbol),
                      ("sec_type", sec_type), ("exchange", exchange), ("side", side)]:
        if val is not None:
            cond = cond & (F.col(name) == F.lit(val))
    if since is not None:
        cond = cond & (F.col("ts") >= F.lit(since).cast("timestamp"))
    return log.where(cond).select("trade_key", "exec_id", "ts", "account", "symbol", "side", "shares", "price")


def portfolio_snapshot(position_events: DataFrame, last_prices: DataFrame) -> DataFrame:
    """Latest position per (account, symbol) valued at the symbol's last price.

    Cash lines are skipped, and so is a contract whose position was never
    non-zero.  ``last_prices`` has ``symbol, ts, close``; a symbol without a
    price keeps null value and PnL.  market_value = position * price;
    unrealized_pnl = (price - avg_cost) * position.
    """
    rows = position_events.where(F.col("sec_type") != "CASH")
    latest = rows.groupBy("account", "symbol").agg(
        F.max_by(F.struct("sec_type", "currency", "position", "avg_cost"), "seq").alias("r"),
        F.bool_or(F.col("position") != 0).alias("held"),
    ).where("held")
    priced = latest.join(last_prices.select("symbol", F.col("ts").alias("price_ts"), F.col("close").alias("market_price")),
                         "symbol", "left")
    return priced.select(
        "account", "symbol", "r.sec_type", "r.currency", "r.position", "r.avg_cost", "price_ts", "market_price",
        (F.col("r.position") * F.col("market_price")).alias("market_value"),
        ((F.col("market_price") - F.col("r.avg_cost")) * F.col("r.position")).alias("unrealized_pnl"),
    )
