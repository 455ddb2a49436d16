"""Rules for export lines and the jobs over them, on lines made up for each case."""

from __future__ import annotations

from datetime import datetime, timedelta

from docfold import runtime
from docfold.plans import reports

START = datetime(2024, 5, 1)


def test_spend_of_an_order_without_a_date_counts_first(spark):
    orders = spark.createDataFrame([(1, "", 7, "CLOSED"), (2, "2024-01-01 10:00:00", 7, "CLOSED")],
                                   "order_id bigint, order_date string, order_customer_id bigint, order_status string")
    items = spark.createDataFrame([(1, 1, 5, 2.0, 1, 2.0), (2, 2, 5, 3.0, 1, 3.0)],
                                  "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
                                  "order_item_product_price float, order_item_quantity int, order_item_subtotal float")
    got = {r["order_id"]: r["cumulative_revenue"] for r in reports.running_customer_spend(orders, items).collect()}
    assert got == {1: 2.0, 2: 5.0}
