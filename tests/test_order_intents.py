"""Entry and bracket orders: legs as their reference SQL states, ids unique per
account and continuing after the ids the account has used, exits tied to
their parent."""

from __future__ import annotations

import pytest

from candlewick.plans import account_jobs as aj
from oracle import assert_same, duck

LEG_COLUMNS = {
    "entry": ["account", "symbol", "intent", "action", "order_type", "quantity", "lmt_price", "aux_price"],
    "bracket": ["account", "symbol", "leg", "action", "order_type", "quantity", "lmt_price", "aux_price"],
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01"])
def test_bracket_orders(spark, folder_name, small, medium):
    folder = small if folder_name == "sf0.001" else medium
    got = aj.bracket_orders(spark, folder).toPandas()
    assert_same(got[LEG_COLUMNS["bracket"]], duck(folder, aj.BRACKET_ORDER_LEGS_SQL))
    used = duck(folder, "SELECT account, max(order_id) AS m FROM order_events WHERE account IS NOT NULL GROUP BY account")
    floor = dict(zip(used.account, used.m))
    assert not got.duplicated(["account", "order_id"]).any()
    for r in got.itertuples():
        assert r.order_id > floor.get(r.account, 0)
        if r.leg == "parent":
            assert r.parent_id is None or r.parent_id != r.parent_id
        else:
            parent = got[(got.account == r.account) & (got.symbol == r.symbol) & (got.leg == "parent")]
            assert list(parent.order_id) == [r.parent_id]


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01"])
def test_entry_orders(spark, folder_name, small, medium):
    folder = small if folder_name == "sf0.001" else medium
    got = aj.entry_orders(spark, folder).toPandas()
    assert_same(got[LEG_COLUMNS["entry"]], duck(folder, aj.ENTRY_ORDER_LEGS_SQL))
    assert not got.duplicated(["account", "order_id"]).any()
