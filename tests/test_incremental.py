"""Documents that are kept up to date equal those of one run over all rows."""

from __future__ import annotations

import pytest

from docfold.model import AFTER_SALES, RETAIL
from docfold.plans import incremental


def held(docs):
    return sorted(map(str, docs.collect()))


def test_few_affected_keys_are_sent_to_the_documents(spark):
    """The rows are made up. Telling which documents were rebuilt must not shuffle all of them."""
    make = lambda *ids: {e: spark.createDataFrame([(k, *[None] * 8) for k in ids] if e == "customers" else [], s)
                         for e, s in RETAIL.schemas.items()}
    db = incremental.create_documents(spark, make(1, 2))
    rows = incremental.flat_documents(spark, db, incremental.update_documents(spark, make(1, 2), make(3), db))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {(r["customer_id"], r["rebuilt"]) for r in rows.collect()} == {(1, False), (2, False), (3, True)}
