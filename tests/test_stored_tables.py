"""Stored bar tables, protective stops and option chains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candlewick.operators import options, orders
from candlewick.session import fresh_path
from candlewick.sources.broker import BAR_COLUMNS, BAR_KEY, add_continuous_bars, store_bars


def test_bar_table_is_the_same_for_any_order_of_runs(spark):
    schema = "symbol string, bar_size string, what_to_show string, ts timestamp, open double, high double, low double, close double, volume long, wap double, bar_count int, seq long"
    bar = lambda minute, close, seq: ("A", "5 mins", "TRADES", dt.datetime(2025, 3, 3, 15, minute), 1.0, 2.0, 0.5, close, 10, 1.0, 1, seq)
    first, second = [bar(0, 1.0, 1), bar(5, 1.1, 2)], [bar(5, 1.2, 3), bar(10, 1.3, 4)]
    tables = []
    for runs in ((first, second), (second, first), (second, first, second), (first + second,)):
        path = fresh_path(spark, "bars-test")
        for rows in runs:
            table = store_bars(spark.createDataFrame(rows, schema), path)
        assert table.columns == BAR_KEY + BAR_COLUMNS
        tables.append(sorted((r.ts.minute, r.close) for r in table.collect()))
    assert tables == [[(0, 1.0), (5, 1.2), (10, 1.3)]] * 4


def test_history_replaces_live_bars_and_never_the_other_way_round(spark):
    schema = "symbol string, ts timestamp, open double, high double, low double, close double, volume long, trade_count long, seq long"
    bar = lambda minute, close, seq: ("A", dt.datetime(2025, 3, 3, 15, minute), 1.0, 2.0, 0.5, close, None, seq, seq)
    loads = [("live", [bar(0, 1.0, 5), bar(5, 1.1, 5)]), ("live", [bar(5, 1.2, 9), bar(10, 1.3, 1)]), ("history", [bar(0, None, 1)])]
    for order in ((0, 1, 2), (2, 1, 0), (1, 2, 0, 1, 0, 2, 2, 0, 1, 0)):
        path = fresh_path(spark, "series-test")
        for i in order:
            source, rows = loads[i]
            series = add_continuous_bars(spark.createDataFrame(rows, schema), source, F.col("seq"), path)
        assert sorted((r.ts.minute, r.source, r.close) for r in series.collect()) == [(0, "history", None), (5, "live", 1.2), (10, "live", 1.3)]


def test_no_stop_without_a_price(spark):
    longs = spark.createDataFrame([("a", "NEW", 5.0, 1.0), ("a", "OLD", 5.0, 1.0)], "account string, symbol string, position double, avg_cost double")
    active = spark.createDataFrame([("a", "NEW", 7), ("a", "OLD", 8)], "account string, symbol string, order_id long")
    last = spark.createDataFrame([("NEW", 9.0, None), ("OLD", 9.0, 1.0)], "symbol string, close double, atr double")
    rows = orders.protect_positions(longs, active, last).collect()
    assert {r.symbol for r in rows} == {"OLD"} and len(rows) == 3
    assert all(r.aux_price is not None for r in rows if r.order_type == "STP")


def test_option_chain_takes_the_latest_ticks(spark):
    contracts = [(1, "A", "20250620", 10.0, "P"), (1, "A", "20250620", 10.0, "P"), (2, "A", "20250321", 12.0, "PUT"), (3, "A", "20250321", 9.0, "CALL")]
    none = (None,) * 6
    ticks = [
        (1, 1, 1, 2.5, *none[:5]), (3, 1, 66, -1.0, *none[:5]), (2, 1, 2, 2.7, *none[:5]), (4, 1, 13, None, 0.3, -0.4, -2.0, 0.1, 0.2),
        (5, 1, 10, None, 0.9, 0.9, 0.9, 0.9, 0.9), (6, 9, 1, 1.0, *none[:5]),
    ]
    chain = options.option_chain(
        spark.createDataFrame(contracts, "con_id long, symbol string, expiry string, strike double, option_right string"),
        spark.createDataFrame(ticks, "seq long, con_id long, tick_type int, price double, implied_vol double, delta double, gamma double, vega double, theta double"),
    )
    rows = {r.con_id: r for r in chain.collect()}
    assert {(i, r.side, r.pos) for i, r in rows.items()} == {(1, "put", 2), (2, "put", 1), (3, "call", 1)}
    assert tuple(rows[1])[4:] == (dt.date(2025, 6, 20), 10.0, None, 2.7, 0.3, -0.4, None, 0.1, 0.2)
    assert tuple(rows[3])[6:] == (None,) * 7
