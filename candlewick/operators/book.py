"""Market-depth books: replay positional depth operations, then cumulate each side.

Depth updates address a side's levels by *position*: insert at p shifts the
deeper levels down, update at p replaces that level, delete at p shifts the deeper levels up.  An operation
at a position the side does not have changes nothing.  The replay is
sequential per (symbol, side), so rows are hash-partitioned by that key,
sorted by arrival, and walked once; memory per key is one book.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Operation codes and sides of depth updates.
INSERT, UPDATE, DELETE = 0, 1, 2
ASK, BID = 0, 1

BOOK_SCHEMA = "symbol string, side int, level int, price double, size bigint"


def apply_operation(book: list, operation: int, position: int, price, size) -> None:
    """Apply one depth operation to a side's book (a list of [price, size]) in place."""
    if position is None or position < 0:
        return
    if operation == INSERT and position <= len(book):
        book.insert(position, [price, size])
    elif operation == UPDATE and position < len(book):
        book[position] = [price, size]
    elif operation == DELETE and position < len(book):
        del book[position]


def latest_subscription(updates: DataFrame) -> DataFrame:
    """Each symbol's operations since its book last started empty, every callback once."""
    newest = updates.groupBy("symbol").agg(F.max("req_id").alias("req_id"))
    return updates.join(newest, ["symbol", "req_id"]).dropDuplicates(["symbol", "side", "seq"])


def replay_book(updates: DataFrame) -> DataFrame:
    """The current book per (symbol, side) after all ``updates``.

    ``updates`` has ``symbol, side, seq, position, operation, price, size``;
    ``seq`` orders the operations of a key.
    """
    cols = ["symbol", "side", "seq", "position", "operation", "price", "size"]
    names = ["symbol", "side", "level", "price", "size"]

    def emit(key, book):
        return [(key[0], key[1], i, p, s) for i, (p, s) in enumerate(book)]

    def run(batches):
        cur = None
        book: list = []
        for pdf in batches:
            out = []
            for sym, side, position, op, price, size in zip(
                pdf["symbol"], pdf["side"], pdf["position"], pdf["operation"], pdf["price"], pdf["size"]
            ):
                key = (sym, int(side))
                if key != cur:
                    if cur is not None:
                        out.extend(emit(cur, book))
                    cur, book = key, []
                apply_operation(
                    book, int(op), None if pd.isna(position) else int(position),
                    None if pd.isna(price) else float(price), None if pd.isna(size) else int(size),
                )
            yield pd.DataFrame(out, columns=names)
        if cur is not None:
            yield pd.DataFrame(emit(cur, book), columns=names)

    ordered = updates.select(*cols).repartition("symbol", "side").sortWithinPartitions("symbol", "side", "seq")
    return ordered.mapInPandas(run, BOOK_SCHEMA)


HISTORY_SCHEMA = (
    "req_id long, symbol string, minute timestamp, bid double, ask double, "
    "bid_size long, ask_size long, bid_levels int, ask_levels int"
)


def depth_history(updates: DataFrame) -> DataFrame:
    """Best prices and total depth of every subscription's book after each minute with an operation.

    Spark marks each minute's last operation (by ``seq``); the replay, one pass over
    each ``req_id`` in ``seq`` order, records the state there.  Repeated callbacks
    count once.  A subscription is one symbol on one day, so that is the most one
    task replays at a time; memory holds its two sides.
    """
    minute = F.date_trunc("minute", "ts")
    rows = updates.repartition("req_id").dropDuplicates(["req_id", "seq"]).withColumn("minute", minute)
    last = F.max("seq").over(Window.partitionBy("req_id", "minute")) == F.col("seq")
    rows = rows.select("req_id", "seq", "symbol", "minute", "side", "position", "operation", "price", "size", last.alias("last"))
    names = [c.split()[0] for c in HISTORY_SCHEMA.split(", ")]

    def run(batches):
        subscription, sides = None, {ASK: [], BID: []}
        for pdf in batches:
            out = []
            columns = (pdf[c] for c in ("req_id", "symbol", "minute", "side", "position", "operation", "price", "size", "last"))
            for req_id, symbol, minute, side, position, operation, price, size, last in zip(*columns):
                if req_id != subscription:
                    subscription, sides = req_id, {ASK: [], BID: []}
                if side in sides:
                    apply_operation(sides[side], operation, position, price, size)
                if last:
                    bid, ask = sides[BID], sides[ASK]
                    best = [side[0][0] if side else None for side in (bid, ask)]
                    depth = [sum(size for _, size in side) for side in (bid, ask)]
                    out.append((req_id, symbol, minute, *best, *depth, len(bid), len(ask)))
            yield pd.DataFrame(out, columns=names)

    return rows.sortWithinPartitions("req_id", "seq").mapInPandas(run, HISTORY_SCHEMA)


def depth_cumulative(book: DataFrame) -> DataFrame:
    """Cumulative size and size-weighted average price from the top of each side down."""
    w = Window.partitionBy("symbol", "side").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    cum_size = F.sum("size").over(w)
    cum_value = F.sum(F.col("price") * F.col("size")).over(w)
    return book.select(
        "symbol", "side", "level", "price", "size", cum_size.alias("cum_size"),
        F.try_divide(cum_value, cum_size).alias("avg_price"),
    )
