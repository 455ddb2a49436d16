"""Previous-order gaps and running spend against a plain sequential model.

One hot customer holds most orders, several orders share an hour or a timestamp, and
some dates are bare days, so the bucketed computation must carry values across hour
buckets and order ties by order id.
"""

from __future__ import annotations

import datetime as dt
import math

from docfold.plans import reports

ORD = "order_id bigint, order_customer_id bigint, order_date string, order_status string"
ITEM = "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, " \
       "order_item_product_price float, order_item_quantity int, order_item_subtotal float"


def _orders():
    # Made-up orders for the test.
    rows, oid = [], 1000
    for day in range(1, 4):
        for minute in (0, 5, 5, 59):
            oid += 1
            rows.append((oid, 17, f"2024-03-0{day} 10:{minute:02d}:00", "COMPLETE"))
        oid += 1
        rows.append((oid, 17, f"2024-03-0{day}", "CLOSED"))
    rows += [(2001, 5, "2024-03-02 08:00:00", "PENDING"), (2002, 5, "2024-01-01 00:00:00", "PENDING")]
    rows += [(1001, 17, "2024-02-28 09:00:00", "SHIPPED")]   # a second row for order 1001
    return rows


def _model(orders, items):
    first = {}
    for oid, cust, date, _ in orders:
        if oid in first:
            first[oid] = (min(cust, first[oid][0]), min(date, first[oid][1]))
        else:
            first[oid] = (cust, date)
    revenue = {}
    for _, oid, _, _, _, sub in items:
        if oid in first:
            revenue[oid] = revenue.get(oid, 0.0) + float(sub)

    def ts(s):
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S" if len(s) > 10 else "%Y-%m-%d")
    per_customer = {}
    for oid, (cust, date) in first.items():
        per_customer.setdefault(cust, []).append((ts(date), oid))
    gaps, spend = {}, {}
    for cust, seq in per_customer.items():
        seq.sort()
        total, prev = 0.0, None
        for t, oid in seq:
            total += revenue.get(oid, 0.0)
            spend[oid] = (cust, oid, t, revenue.get(oid, 0.0), total)
            gaps[oid] = (cust, oid, t, prev[1] if prev else None,
                         (t - prev[0]).total_seconds() / 86400 if prev else None)
            prev = (t, oid)
    return gaps, spend


def _items(orders):
    out = []
    for k, (oid, *_rest) in enumerate(orders):
        out.append((k, oid, 7, 1.5, 2, float(k % 5) + 0.25))
    return out


def _close(a, b):
    return all((x == y) or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y))
               for x, y in zip(a, b))


def test_gaps_and_running_spend_follow_the_sequential_model(spark):
    orders = _orders()
    items = _items(orders)
    o = spark.createDataFrame(orders, ORD)
    i = spark.createDataFrame(items, ITEM)
    gaps, spend = _model(orders, items)
    got_gaps = {r["order_id"]: tuple(r) for r in reports.days_between_orders(o).collect()}
    got_spend = {r["order_id"]: tuple(r) for r in reports.running_customer_spend(o, i).collect()}
    assert got_gaps.keys() == gaps.keys() and got_spend.keys() == spend.keys()
    for oid in gaps:
        assert _close(got_gaps[oid], gaps[oid]), (got_gaps[oid], gaps[oid])
        assert _close(got_spend[oid], spend[oid]), (got_spend[oid], spend[oid])
