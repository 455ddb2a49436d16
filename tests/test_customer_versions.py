"""Orders meet the customer version of their time. The batches are made up for this test."""

from __future__ import annotations

import datetime as dt
import random

from docfold.plans.senders import orders_with_customer_version
from docfold.sources import tables as tbl


def test_a_customer_with_very_many_versions(spark, data_root):
    schema = tbl.read_table(spark, str(data_root / "odd"), "sender_docs").schema
    start, dice = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), random.Random(1)
    sent = [start + dt.timedelta(hours=17 * k) for k in range(300)]
    batches = spark.createDataFrame([(k, 1, at, 1) for k, at in enumerate(sent)],
                                    "batch_id bigint, sender_id bigint, sent_at timestamp, n_documents bigint")
    times = [start + dt.timedelta(minutes=dice.randrange(-9000, 320_000)) for _ in range(200)] + sent[:20]
    dates = [t.strftime("%Y-%m-%d %H:%M:%S") for t in times] + ["2024-03-01", "2024-3-1", "", None]
    orders = [{"order_id": k, "order_date": d, "order_customer_id": None, "order_status": None, "order_items": None}
              for k, d in enumerate(dates)]
    rows = [{f: None for f in schema.fieldNames()} | {"batch_id": k, "customer_id": 5, "customer_city": f"city {k // 3}",
                                                     "orders": orders if k == 7 else []} for k in range(300)]
    docs = spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema)
    got = {r["order_id"]: r["customer_city"] for r in orders_with_customer_version(batches, docs).collect()}
    known = {k: t for k, t in enumerate(times)} | {len(times): dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)}
    want = {}
    for k in range(len(dates)):
        before = [b for b, at in enumerate(sent) if k in known and at <= known[k]]
        want[k] = f"city {before[-1] // 3}" if before else None
    assert got == want
