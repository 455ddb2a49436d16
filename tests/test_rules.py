"""Operator semantics on small hand-built tables, including the awkward rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from docfold import model, runtime
from docfold.model import Hierarchy, Level
from docfold.operators import warehouse as wh
from docfold.operators.nest import  nest_tables
from docfold.operators.unnest import (document_rows, flatten_documents, split_documents,
                                      split_entities)
from docfold.plans import ingest as ing
from docfold.sources import json_files

CUST = "customer_id bigint, customer_fname string, customer_lname string, customer_email string, " \
       "customer_password string, customer_street string, customer_city string, customer_state string, " \
       "customer_zipcode string"
ORD = "order_id bigint, order_customer_id bigint, order_date string, order_status string"
ITEM = "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, " \
       "order_item_product_price double, order_item_quantity bigint, order_item_subtotal double"


def cust(i, name="Ann"):
    # A made-up customer for the test; the e-mail and password are placeholders.
    return (i, name, "Lee", f"c{i}@example.com", "redacted", "1 Main St", "Town", "ST", "00001")


@pytest.fixture()
def tables(spark):
    customers = spark.createDataFrame([cust(1), cust(1), cust(2), cust(3)], CUST)
    orders = spark.createDataFrame([
        (12, 1, "2024-02-01 10:00:00", "CLOSED"),
        (11, 1, "2024-03-01 10:00:00", "COMPLETE"),
        (13, 2, "2024-01-01 00:00:00", None),        # NULL status
        (14, 99, "2024-01-01 00:00:00", "PENDING"),   # unknown customer
        (15, None, "2024-01-01 00:00:00", "PENDING"),  # NULL customer
    ], ORD)
    items = spark.createDataFrame([
        (103, 11, 7, 2.5, 1, 2.5), (101, 11, 8, 1.0, 2, 2.0), (102, 12, 7, 2.5, 1, 2.5),
        (102, 12, 7, 2.5, 1, 2.5),                      # exact repeat
        (104, 13, 9, float("nan"), 1, 3.0),             # NaN price, order with NULL status
        (105, 13, 9, 3.0, 1, 3.0),
        (106, 14, 9, 3.0, 1, 3.0),                      # item of an orphan order
        (107, None, 9, 3.0, 1, 3.0),                    # NULL order id
        (101, 12, 8, 1.0, 2, 2.0),                      # same item id under a second order
    ], ITEM)
    return {"customers": customers, "orders": orders, "order_items": items}


def docs_by_id(docs):
    return {r["customer_id"]: r for r in docs.collect()}


def test_childless_parents_get_placeholders_and_orphans_vanish(tables):
    docs = docs_by_id(nest_tables(tables))
    assert set(docs) == {1, 2, 3}
    (placeholder,) = docs[3]["orders"]
    assert all(placeholder[c] is None for c in model.ORDER_COLUMNS)
    assert len(placeholder["order_items"]) == 1
    assert all(v is None for v in placeholder["order_items"][0])
    all_orders = [o["order_id"] for d in docs.values() for o in d["orders"]]
    assert 14 not in all_orders and 15 not in all_orders


def test_childless_empty_mode_gives_empty_arrays(tables):
    docs = docs_by_id(nest_tables(tables, childless="empty"))
    assert docs[3]["orders"] == []


def test_children_sorted_by_id_and_leaf_repeats_kept(tables):
    docs = docs_by_id(nest_tables(tables))
    orders = docs[1]["orders"]
    assert [o["order_id"] for o in orders] == [11, 12]
    assert [i["order_item_id"] for i in orders[0]["order_items"]] == [101, 103]
    assert [i["order_item_id"] for i in orders[1]["order_items"]] == [101, 102, 102]


def test_duplicate_parent_rows_collapse_in_bottom_up_nesting(tables):
    rows = nest_tables(tables).where("customer_id = 1").collect()
    assert len(rows) == 1


def test_split_keeps_rows_sharing_a_key(spark, tables):
    split = split_documents(nest_tables(tables))
    ids = sorted(r["order_item_id"] for r in split["order_items"].collect())
    assert ids.count(101) == 2


def test_null_filter_modes(spark, tables):
    docs = nest_tables(tables)
    any_rows = split_documents(docs, drop="any")
    all_rows = split_documents(docs, drop="all")
    any_orders = {r["order_id"] for r in any_rows["orders"].collect()}
    all_orders = {r["order_id"] for r in all_rows["orders"].collect()}
    assert 13 not in any_orders and 13 in all_orders
    any_items = {r["order_item_id"] for r in any_rows["order_items"].collect()}
    assert 104 not in any_items          # NaN price
    assert 105 in any_items              # the dropped order's items still load
    all_items = all_rows["order_items"].collect()
    assert any(r["order_item_id"] == 104 and math.isnan(r["order_item_product_price"]) for r in all_items)


def test_empty_and_null_arrays(spark):
    schema = f"{CUST}, orders array<struct<{ORD.replace(' bigint', ':bigint').replace(' string', ':string')}, " \
             f"order_items:array<struct<{ITEM.replace(' bigint', ':bigint').replace(' double', ':double')}>>>>"
    docs = spark.createDataFrame([cust(1) + ([],), cust(2) + (None,)], schema)
    assert flatten_documents(docs).count() == 0
    assert flatten_documents(docs, outer=True).count() == 2
    assert split_documents(docs)["customers"].count() == 2
    rows = document_rows(docs).collect()
    assert sorted((r["customer_id"], r["n_orders"], r["order_pos"]) for r in rows) == [(1, 0, None), (2, None, None)]
    assert split_entities(flatten_documents(docs))["customers"].count() == 0


def _warehouse(spark):
    return ing.new_warehouse(spark, "rules")


def test_overwrite_binds_by_name_narrows_and_replaces(spark, tables):
    db = _warehouse(spark)
    items = tables["order_items"]
    wh.overwrite(spark, items.limit(2), db, "order_items")
    wh.overwrite(spark, items.select(*reversed(items.columns)), db, "order_items")
    back = spark.table(wh.qualified(db, "order_items"))
    assert back.count() == items.count()
    assert dict(back.dtypes)["order_item_product_price"] == "float"
    big = spark.createDataFrame([(1, 1, 1, 104997.88, 3_000_000_000, 1.0)], ITEM)
    with pytest.raises(Exception, match="out of int range"):
        wh.overwrite(spark, big, db, "order_items")
    assert spark.table(wh.qualified(db, "order_items")).count() == items.count()
    prices = {r[0] for r in spark.table(wh.qualified(db, "order_items")).select("order_item_product_price").collect()}
    assert 2.5 in prices


def test_missing_target_column_fails_before_any_write(spark, tables):
    db = _warehouse(spark)
    docs = nest_tables(tables).drop("customer_city")
    with pytest.raises(ValueError, match="customer_city"):
        ing.ingest(spark, docs, db)
    assert spark.table(wh.qualified(db, "customers")).count() == 0


def test_extra_fields_are_ignored(spark, tables):
    db = _warehouse(spark)
    docs = nest_tables(tables).withColumn("loyalty_tier", F.lit("gold"))
    ing.ingest(spark, docs, db)
    assert spark.table(wh.qualified(db, "customers")).columns == list(model.CUSTOMER_COLUMNS)


def test_each_load_replaces_the_last(spark, tables):
    db = _warehouse(spark)
    ing.ingest(spark, nest_tables(tables), db)
    one = dict(tables, customers=tables["customers"].where("customer_id = 1"))
    ing.ingest(spark, nest_tables(one), db)
    assert {r[0] for r in spark.table(wh.qualified(db, "customers")).select("customer_id").collect()} == {1}


def test_upsert_semantics(spark):
    db = _warehouse(spark)
    target = spark.createDataFrame([(1, 10, "d1", "OLD"), (2, 20, "d2", "OLD"), (3, 30, "d3", "OLD")], ORD)
    wh.overwrite(spark, target, db, "orders")
    source = spark.createDataFrame([(1, 10, "d1", None), (4, 40, "d4", "NEW"), (None, 50, "d5", "NEW")], ORD)
    counts = wh.upsert(spark, source, db, "orders", "order_id")
    rows = sorted((tuple(r) for r in spark.table(wh.qualified(db, "orders")).collect()),
                  key=lambda r: (r[0] is None, r[0] or 0))
    assert rows == [(1, 10, "d1", None), (2, 20, "d2", "OLD"), (3, 30, "d3", "OLD"),
                    (4, 40, "d4", "NEW"), (None, 50, "d5", "NEW")]
    assert (counts.inserted, counts.updated) == (2, 1)
    clash = spark.createDataFrame([(2, 20, "d2", "A"), (2, 20, "d2", "B")], ORD)
    with pytest.raises(wh.MergeConflict):
        wh.upsert(spark, clash, db, "orders", "order_id")
    assert spark.table(wh.qualified(db, "orders")).count() == 5


def test_upsert_is_idempotent(spark):
    db = _warehouse(spark)
    wh.overwrite(spark, spark.createDataFrame([(1, 10, "d1", "OLD")], ORD), db, "orders")
    source = spark.createDataFrame([(1, 10, "d1", "NEW"), (2, 20, "d2", "NEW")], ORD)
    wh.upsert(spark, source, db, "orders", "order_id")
    first = sorted(tuple(r) for r in spark.table(wh.qualified(db, "orders")).collect())
    wh.upsert(spark, source, db, "orders", "order_id")
    assert sorted(tuple(r) for r in spark.table(wh.qualified(db, "orders")).collect()) == first


def test_append_new_is_idempotent(spark):
    db = _warehouse(spark)
    wh.overwrite(spark, spark.createDataFrame([(1, 10, "d1", "OLD")], ORD), db, "orders")
    source = spark.createDataFrame([(1, 10, "d1", "NEW"), (2, 20, "d2", "NEW"), (2, 20, "d2", "X")], ORD)
    wh.append_new(spark, source, db, "orders", "order_id")
    wh.append_new(spark, source, db, "orders", "order_id")
    assert sorted(tuple(r) for r in spark.table(wh.qualified(db, "orders")).collect()) == [
        (1, 10, "d1", "OLD"), (2, 20, "d2", "NEW"), (2, 20, "d2", "X")]


def test_json_reader_keeps_bad_lines_and_needs_a_schema_for_empty_folders(spark, tmp_path):
    folder = tmp_path / "orders"
    folder.mkdir()
    # Made-up export lines for the test: one good, one cut off mid-record.
    (folder / "part-0.json").write_text('{"order_id": 1, "order_status": "CLOSED"}\n{"order_id": 2, "ord\n')
    df = json_files.read_json_lines(spark, str(folder))
    rows = df.collect()
    assert "_corrupt_record" in df.columns and sum(r["_corrupt_record"] is not None for r in rows) == 1
    empty = tmp_path / "empty"
    empty.mkdir()
    with pytest.raises(Exception):
        json_files.read_json_lines(spark, str(empty)).collect()
    assert json_files.read_json_lines(spark, str(empty), model.ORDERS_SCHEMA).count() == 0


def test_json_lines_round_trip_keeps_all_null_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, None)], "order_id bigint, order_status string")
    path = str(tmp_path / "out")
    json_files.write_json_lines(df, path)
    back = json_files.read_json_lines(spark, path)
    assert sorted(back.columns) == ["order_id", "order_status"]


def test_json_arrays_round_trip_keeps_nan_and_null_arrays(spark, tables, tmp_path):
    docs = nest_tables(tables).unionByName(
        nest_tables(tables).where("customer_id = 3").withColumn("orders", F.lit(None).cast(
            nest_tables(tables).schema["orders"].dataType)))
    path = str(tmp_path / "arrays")
    json_files.write_json_arrays(docs, path)
    back = json_files.read_json_arrays(spark, path)
    assert back.count() == docs.count()
    assert dict(back.select(F.explode("orders.order_items")).select(F.inline("col")).dtypes)[
        "order_item_product_price"] == "double"
    assert back.where(F.col("orders").isNull()).count() == 1


def test_run_folders_are_unique(spark):
    assert runtime.run_folder(spark, "x") != runtime.run_folder(spark, "x")


def test_map_payloads_nest_and_split(spark):
    parents = spark.createDataFrame([(1, {"a": "x", "b": "y"}), (1, {"b": "y", "a": "x"}), (2, {"c": "z"})],
                                    "pid bigint, attrs map<string,string>")
    children = spark.createDataFrame([(11, 1, {"k": "w"}), (10, 1, {"k": "v"}), (10, 1, {"k": "v"})],
                                     "cid bigint, parent bigint, tags map<string,string>")
    h = Hierarchy(levels=(Level("p", "pid", ("pid", "attrs")),
                          Level("c", "cid", ("cid", "parent", "tags"), parent_key="parent", array="cs")))
    docs = {r["pid"]: r for r in nest_tables({"p": parents, "c": children}, h).collect()}
    assert set(docs) == {1, 2}
    assert [c["cid"] for c in docs[1]["cs"]] == [10, 10, 11]
    split = split_documents(nest_tables({"p": parents, "c": children}, h), h)
    assert split["c"].count() == 2 and split["p"].count() == 2


def test_three_table_upsert_is_all_or_nothing(spark, tables):
    db = ing.new_warehouse(spark, "all_or_nothing", bucketed=True)
    docs = nest_tables(tables)
    ing.ingest(spark, docs, db)
    before = {e: sorted(map(tuple, spark.table(wh.qualified(db, e)).collect()), key=repr)
              for e in ("customers", "orders", "order_items")}
    # Two versions of order 11 in the new documents clash on one target row; the
    # customers' new e-mail must not be applied either.
    changed = dict(tables,
                   customers=tables["customers"].withColumn("customer_email", F.lit("new@example.com")),
                   orders=tables["orders"].unionByName(
                       spark.createDataFrame([(11, 1, "2024-03-01 10:00:00", "RETURNED")], ORD)))
    with pytest.raises(wh.MergeConflict):
        ing.ingest(spark, nest_tables(changed), db, mode="upsert")
    after = {e: sorted(map(tuple, spark.table(wh.qualified(db, e)).collect()), key=repr) for e in before}
    assert after == before
