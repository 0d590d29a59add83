"""Lots, gains and uncovered trades against plain Python that replays each holding."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from foliolens.operators import lots
from foliolens.plans import positions, trading
from foliolens.schemas import SOURCES
from foliolens.sources.tables import read_source_table


def replay(rows):
    """Sales as (matched, cost, left open) by trade id and the lots left open, buying and selling one trade after the other."""
    holdings, sales = defaultdict(list), {}
    once = {r.trade_id: r for r in rows if r.trade_type in ("BUY", "SELL") and r.quantity > 0 and r.portfolio_id and r.price is not None}
    for r in sorted(once.values(), key=lambda r: (r.trade_date, r.trade_id)):
        open_lots = holdings[r.portfolio_id, r.security_id]
        if r.trade_type == "BUY":
            open_lots.append([r.trade_id, r.quantity, r.price])
            continue
        left, cost = r.quantity, Decimal(0)
        while left and open_lots:
            used = min(left, open_lots[0][1])
            cost += used * open_lots[0][2]
            left -= used
            open_lots[0][1] -= used
            if not open_lots[0][1]:
                open_lots.pop(0)
        sales[r.trade_id] = (r.quantity - left, cost, sum(x[1] for x in open_lots))
    return sales, {x[0]: (x[1], x[1] * x[2]) for found in holdings.values() for x in found}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gains_and_open_lots_equal_a_replay(spark, data_dir, folder):
    location = f"{data_dir}/{folder}"
    sales, left = replay(read_source_table(spark, location, "trades").collect())
    got = trading.realized_gains(spark, location).collect()
    assert {r.trade_id: (r.matched_quantity, r.cost, r.open_quantity) for r in got} == sales
    assert len(got) == len(sales) > 1000
    for r in got:
        assert r.matched_quantity + r.unmatched_quantity == r.quantity
        assert r.proceeds == r.matched_quantity * r.price
        assert r.realized_gain == r.proceeds - r.cost
    lots_left = trading.open_lots(spark, location).collect()
    assert {r.trade_id: (r.open_quantity, r.open_cost) for r in lots_left} == left
    assert len(lots_left) == len(left)


def test_later_purchases_never_cover_an_earlier_sale(spark):
    day = dt.date(2023, 1, 2)
    made_up = [(1, "SELL", 5, 10), (2, "BUY", 4, 10), (3, "SELL", 3, 12), (4, "BUY", 2, 20), (5, "SELL", 9, 30), (5, "SELL", 9, 30)]
    rows = [(i, "P", "S", day, kind, Decimal(q), Decimal(p), None, None, None) for i, kind, q, p in made_up]
    ledger = lots.lot_ledger(spark.createDataFrame(rows, SOURCES["trades"]))
    got = {r.trade_id: (r.matched_quantity, r.unmatched_quantity, r.cost) for r in lots.realized_gains(ledger).collect()}
    assert got == {1: (0, 5, 0), 3: (3, 0, 30), 5: (3, 6, 50)}
    assert lots.open_lots(ledger).count() == 0


def test_more_trades_are_sorted_in_more_tasks(spark, data_dir, monkeypatch):
    location = f"{data_dir}/sf0.01"
    want = trading.realized_gains(spark, location).collect()
    trades = read_source_table(spark, location, "trades").count()
    monkeypatch.setattr(lots, "TASK_ROWS", trades // 40)
    got = trading.realized_gains(spark, location)
    assert got.rdd.getNumPartitions() >= 40
    assert sorted(got.collect()) == sorted(want)


def test_every_trade_is_in_an_interval_or_listed(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    dates = defaultdict(set)
    for r in positions.staged_positions(spark, location).collect():
        dates[r.portfolio_id, r.security_id].add(r.position_date)
    want = set()
    for r in read_source_table(spark, location, "trades").filter("quantity > 0").collect():
        held = dates.get((r.portfolio_id, r.security_id))
        if not held or not min(held) < r.trade_date <= max(held):
            want.add(r.trade_id)
    got = [r.trade_id for r in positions.uncovered_trades(spark, location).collect()]
    assert len(got) == len(want)
    assert set(got) == want
