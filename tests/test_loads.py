"""Loads into partitioned tables, and orders upserted from a stream of export files."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import types as T

from docfold import model, runtime
from docfold.operators import warehouse as wh

ORDERS = "order_id bigint, order_customer_id bigint, order_date string, order_status string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_load_replaces_only_its_own_partition_even_without_rows(spark):
    schema = model.WAREHOUSE_SCHEMAS["orders"]
    db = runtime.unique_name("senders")
    wh.provision(spark, db, runtime.run_folder(spark, "senders"),
                 {"orders": T.StructType([*schema.fields, T.StructField("sender", T.StringType())])}, partition_by=("sender",))
    load = lambda rows, sender: wh.overwrite_partition(spark, spark.createDataFrame(rows, ORDERS), db, "orders", sender)
    a, b, c = (1, 7, "2031-05-01", "NEW"), (1, 8, "2031-05-02", "PAID"), (2, 8, "2031-05-03", None)
    load([a], "north")
    load([b, c], "it's south")
    table = lambda: _rows(spark.table(wh.qualified(db, "orders")))
    assert table() == _rows(spark.createDataFrame([(*a, "north"), (*b, "it's south"), (*c, "it's south")], f"{ORDERS}, s string"))
    load([c], "it's south")
    load([], "north")
    assert table() == [(*c, "it's south")]
    load([a], "north")
    assert len(table()) == 2
