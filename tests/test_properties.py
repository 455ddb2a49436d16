"""Properties of nesting and splitting on generated tables (Hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from docfold.operators.nest import  nest_tables
from docfold.operators.unnest import split_documents
from tests.compare import norm

CUST = "customer_id bigint, customer_fname string, customer_lname string, customer_email string, " \
       "customer_password string, customer_street string, customer_city string, customer_state string, " \
       "customer_zipcode string"
ORD = "order_id bigint, order_customer_id bigint, order_date string, order_status string"
ORD_SCHEMA = "order_id bigint, order_customer_id bigint, order_date string, order_status string"
ITEM = "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, " \
       "order_item_product_price double, order_item_quantity bigint, order_item_subtotal double"

ids = st.integers(min_value=1, max_value=6)
maybe = lambda s: st.one_of(st.none(), s)
text = st.sampled_from(["a", "b", " a", "A"])
price = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 2.5]))
customers = st.lists(st.tuples(ids, maybe(text), text, maybe(text), text, text, text, text, maybe(text)),
                     max_size=6)
orders = st.lists(st.tuples(ids, maybe(ids), maybe(text), maybe(text)), max_size=8)
items = st.lists(st.tuples(ids, maybe(ids), ids, price, maybe(st.integers(0, 3)), price), max_size=10)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _frames(spark, c, o, i, partitions=1):
    return {"customers": spark.createDataFrame(c, CUST).repartition(partitions),
            "orders": spark.createDataFrame(o, ORD).repartition(partitions),
            "order_items": spark.createDataFrame(i, ITEM).repartition(partitions)}


def _rows(df):
    return sorted((norm(r) for r in df.collect()), key=repr)


@SETTINGS
@given(customers, orders, items)
def test_split_with_all_drop_returns_distinct_reachable_rows(spark, c, o, i):
    split = split_documents(nest_tables(_frames(spark, c, o, i)), drop="all")
    cust_ids = {r[0] for r in c}
    reach_orders = {r for r in o if r[1] in cust_ids}
    reach_order_ids = {r[0] for r in reach_orders}
    reach_items = {r for r in i if r[1] in reach_order_ids}
    assert _rows(split["customers"]) == sorted({norm(r) for r in c}, key=repr)
    assert _rows(split["orders"]) == sorted({norm(r) for r in reach_orders}, key=repr)
    assert _rows(split["order_items"]) == sorted({norm(r) for r in reach_items}, key=repr)


@SETTINGS
@given(customers, orders, items)
def test_results_do_not_depend_on_partitioning(spark, c, o, i):
    one = nest_tables(_frames(spark, c, o, i, partitions=1))
    many = nest_tables(_frames(spark, c, o, i, partitions=4))
    assert _rows(one) == _rows(many)


keys = st.one_of(st.none(), st.integers(min_value=1, max_value=5))
order_rows = st.lists(st.tuples(keys, st.integers(1, 3), st.sampled_from(["d1", "d2"]),
                                maybe(st.sampled_from(["NEW", "OLD"]))), max_size=6)


def _merge_model(target, source):
    """Plain-Python upsert on the first field: update matches, insert the rest."""
    by_key = {}
    for row in source:
        if row[0] is not None:
            by_key[row[0]] = row
    out = [by_key.get(t[0], t) if t[0] is not None else t for t in target]
    target_keys = {t[0] for t in target if t[0] is not None}
    out += [s for s in source if s[0] is None or s[0] not in target_keys]
    return sorted(out, key=repr)


@SETTINGS
@given(order_rows, order_rows)
def test_upsert_matches_a_model_and_is_idempotent(spark, target, source):
    from docfold.operators import warehouse as wh
    from docfold.plans import ingest
    # Unique non-NULL keys in the source, as an idempotent upsert needs.
    seen, unique = set(), []
    for row in source:
        if row[0] is None or row[0] not in seen:
            unique.append(row)
            seen.add(row[0])
    source = [r for r in unique if r[0] is not None]
    db = ingest.new_warehouse(spark, "prop")
    wh.overwrite(spark, spark.createDataFrame(target, ORD_SCHEMA), db, "orders")
    src = spark.createDataFrame(source, ORD_SCHEMA)
    wh.upsert(spark, src, db, "orders", "order_id")
    once = sorted((tuple(r) for r in spark.table(wh.qualified(db, "orders")).collect()), key=repr)
    assert once == _merge_model(target, source)
    wh.upsert(spark, src, db, "orders", "order_id")
    twice = sorted((tuple(r) for r in spark.table(wh.qualified(db, "orders")).collect()), key=repr)
    assert twice == once
