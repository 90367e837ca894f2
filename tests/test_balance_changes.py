"""A customer's cashback balances over purchases and updates, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shoplake.operators import balances as B
from shoplake.schema import SCHEMAS
from tests.fixtures import frames


def test_purchases_and_updates_interleave(spark):
    t = frames(spark)
    day = dt.datetime(2026, 6, 1, 12)
    hours = [day + dt.timedelta(hours=h) for h in range(6)]

    def table(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    requests = table("line_requests", [(1, 2, 1, 1, D("100.00"), None, hours[1]),   # after the first update
                                       (2, 2, 3, 1, D("50.00"), None, hours[4])])   # after the removal
    updates = table("cashback_updates", [(1, 1, D("3.00")), (2, 1, D("0.00")), (3, 1, D("9.00")),
                                         (4, 1, None), (5, 2, D("1.00")), (6, 1, D("7.00"))])
    postings = table("cashback_postings", [(1, hours[0]), (2, hours[2]), (3, hours[3]), (4, hours[5]), (5, hours[5])])
    events = B.cashback_events(t["sale_headers"], t["sale_items"], requests, t["products"], updates, postings)
    rows = B.cashback_balance_changes(events, t["customers"], t["special_customers"]).orderBy("customer_id", "seq")
    # Customer 1 spent 500.25 on stored lines, then 100 and 50.  The update at hour 3 finds no member,
    # the sixth was never posted.  Customer 2 spent exactly 500, which earns nothing.
    assert [tuple(r) for r in rows.collect()] == [
        (1, 1, "purchase", 2, 2, None, D("10.01")),
        (1, 2, "update", None, None, 1, D("3.00")),
        (1, 3, "purchase", 2, 1, 1, D("12.01")),
        (1, 4, "update", None, None, 2, D("0.00")),
        (1, 5, "purchase", 2, 3, 2, D("13.01")),
        (1, 6, "update", None, None, 4, None)]
