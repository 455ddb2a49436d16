"""Queries over nested documents and the row-level nest/unnest operators.

The first group exposes each operator of the fold-and-unfold pipeline on its own:
the outer joins that build wide rows, the two row-grouping nest steps, and the
explode, flatten and split steps used on received documents. The second group
answers questions about documents: per-customer digests, the largest documents,
documents holding a product, and redaction before documents are shared.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold import runtime
from docfold.functions.columns import all_null, sha256_hex, trim_space
from docfold.model import Hierarchy, Level, RETAIL
from docfold.operators import warehouse as wh
from docfold.operators.joins import left_join, left_join_chain
from docfold.operators.nest import nest_items, nest_orders, nest_tables
from docfold.operators.ranking import top_k
from docfold.operators.unnest import (document_rows, explode_children, flatten_documents,
                                      level_schema, split_documents, split_entities)
from docfold.plans.consolidate import FLAT_TYPES
from docfold.sources import tables as tbl


def history_digest(tables: dict[str, DataFrame], hierarchy: Hierarchy = RETAIL) -> DataFrame:
    """Per consolidated document: order and item counts, ordered ids, total quantity.

    Computed without materializing documents: item counts and quantities are
    pre-aggregated per order id, attached to the distinct order rows, aggregated per
    customer id and attached to the distinct customer rows. Only ids and counts
    cross the shuffles, never item payloads. A customer without orders reports
    '~' (its placeholder order) and zero counts.
    """
    cust, order, item = hierarchy.levels
    items = tables[item.name]
    per_order = (items.where(F.col(item.parent_key).isNotNull())
                 .groupBy(F.col(item.parent_key).alias("__oid"))
                 .agg(F.count(F.lit(1)).alias("__n"), F.sum("order_item_quantity").alias("__q")))
    orders = tables[order.name].select(*order.columns).distinct()
    o = orders.join(per_order, orders[order.key] == per_order["__oid"], "left")
    per_cust = (o.where(F.col(order.parent_key).isNotNull())
                .groupBy(F.col(order.parent_key).alias("__cid"))
                .agg(F.count(F.lit(1)).alias("n_orders"),
                     F.sum(F.coalesce("__n", F.lit(0))).alias("n_items"),
                     F.sum("__q").alias("total_quantity"),
                     F.sort_array(F.collect_list(order.key)).alias("__ids")))
    docs = tables[cust.name].select(*cust.columns).distinct()
    d = docs.join(per_cust, docs[cust.key] == per_cust["__cid"], "left")
    return d.select(
        F.col(cust.key).alias("customer_id"),
        F.coalesce("n_orders", F.lit(0)).cast("int").alias("n_orders"),
        F.coalesce("n_items", F.lit(0)).cast("int").alias("n_items"),
        F.coalesce(F.array_join(F.transform("__ids", lambda x: x.cast("string")), ","),
                   F.lit("~")).alias("order_ids"),
        F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"))


def largest_documents(docs: DataFrame, top: int = 20, hierarchy: Hierarchy = RETAIL) -> DataFrame:
    """The ``top`` customers whose documents carry the most real (non-placeholder) items.

    Per row the counts come from higher-order functions over the arrays; per
    customer the largest row wins; the ranking is a top-k that Spark computes per
    partition before merging, so only ``top`` rows per partition move.
    """
    cust, order, item = hierarchy.levels
    real_order = lambda o: ~all_null([o[c] for c in order.columns])
    real_item = lambda i: ~all_null([i[c] for c in item.columns])
    orders = F.coalesce(F.col(order.array), F.array())
    n_orders = F.size(F.filter(orders, real_order))
    n_items = F.aggregate(orders, F.lit(0).cast("bigint"), lambda acc, o: acc + F.size(
        F.filter(F.coalesce(o[item.array], F.array()), real_item)).cast("bigint"))
    per_row = docs.select(F.col(cust.key).alias("customer_id"),
                          F.struct(n_items.cast("bigint").alias("n_items"),
                                   n_orders.cast("bigint").alias("n_orders")).alias("s"))
    best = per_row.groupBy("customer_id").agg(F.max("s").alias("s")) \
        .select("customer_id", "s.n_items", "s.n_orders")
    return top_k(best, [F.col("n_items").desc(), F.col("customer_id").asc()], top,
                 ["customer_id", "n_orders", "n_items"])


def document_sizes(docs: DataFrame, hierarchy: Hierarchy = RETAIL, accuracy: int = 10000) -> DataFrame:
    """How large documents are: real orders and items per document, as percentiles.

    One row per measure ('orders', 'items'): documents, median, 90th and 99th
    percentile (rank error 1/accuracy) and the exact maximum. The maximum tells
    whether the largest document still fits one task comfortably.
    """
    cust, order, item = hierarchy.levels
    real_order = lambda o: ~all_null([o[c] for c in order.columns])
    real_item = lambda i: ~all_null([i[c] for c in item.columns])
    orders = F.coalesce(F.col(order.array), F.array())
    sizes = docs.select(
        F.size(F.filter(orders, real_order)).cast("bigint").alias("orders"),
        F.aggregate(orders, F.lit(0).cast("bigint"), lambda acc, o: acc + F.size(
            F.filter(F.coalesce(o[item.array], F.array()), real_item)).cast("bigint")).alias("items"))
    long = sizes.select(F.expr("stack(2, 'orders', orders, 'items', items) AS (measure, n)"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n_documents"), q.alias("q"), F.max("n").alias("max")).select(
        "measure", "n_documents", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"), "max")


def documents_with_product(docs: DataFrame, product_id: int = 1365,
                           hierarchy: Hierarchy = RETAIL) -> DataFrame:
    """Customers whose (distinct) documents hold a product: its lines and units."""
    cust, order, item = hierarchy.levels
    has = F.exists(F.coalesce(F.col(order.array), F.array()), lambda o: F.exists(
        F.coalesce(o[item.array], F.array()), lambda i: i["order_item_product_id"] == product_id))
    # Filtering before de-duplication is exact and keeps the shuffle small.
    hits = docs.where(has).distinct()
    lines = (hits.select(cust.key, F.explode(order.array).alias("__o"))
             .select(cust.key, F.explode(f"__o.{item.array}").alias("__i"))
             .where(F.col("__i.order_item_product_id") == product_id))
    return lines.groupBy(F.col(cust.key).alias("customer_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("__i.order_item_quantity"), F.lit(0)).cast("bigint").alias("units"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """Documents without passwords and with pseudonymized e-mail addresses.

    The e-mail becomes the SHA-256 of its trimmed, lower-cased text, so addresses
    that differ only in case or surrounding white space map to the same value.
    """
    email = F.col("customer_email")
    pseudo = F.when(email.isNull(), F.lit(None).cast("string")).otherwise(
        sha256_hex(F.lower(trim_space(email))))
    return docs.drop("customer_password").withColumn("customer_email", pseudo)


REDACTED = replace(RETAIL, levels=(
    replace(RETAIL.levels[0], columns=tuple(c for c in RETAIL.levels[0].columns
                                            if c != "customer_password")),
    *RETAIL.levels[1:]))


def unnest_hierarchy(spark: SparkSession, docs: DataFrame, hierarchy: Hierarchy, database: str,
                     location: str, *, drop: str = "any") -> DataFrame:
    """Split documents of any declared hierarchy into one distinct table per level.

    Each level's table is created from the field types found in the documents,
    loaded by overwrite, and returned stacked and tagged by level name.
    """
    schemas = {}
    for depth, lv in enumerate(hierarchy.levels):
        st = level_schema(docs.schema, hierarchy, depth)
        schemas[lv.name] = T.StructType([st[c] for c in lv.columns]) if depth else \
            T.StructType([docs.schema[c] for c in lv.columns])
    wh.provision(spark, database, location, schemas)
    for name, rows in split_documents(docs, hierarchy, drop=drop).items():
        wh.overwrite(spark, rows, database, name)
    return wh.tagged_union({n: spark.table(wh.qualified(database, n)) for n in schemas}, schemas)


# A caller-declared hierarchy: the retail chain with chosen payload columns (no
# password or e-mail travels) and empty arrays for childless parents.
CONTACTLESS = Hierarchy(levels=(
    Level("customers", "customer_id", ("customer_id", "customer_fname", "customer_lname",
                                       "customer_city", "customer_state", "customer_zipcode")),
    Level("orders", "order_id", ("order_id", "order_customer_id", "order_date", "order_status"),
          parent_key="order_customer_id", array="orders"),
    Level("order_items", "order_item_id", ("order_item_id", "order_item_order_id",
                                           "order_item_product_id", "order_item_quantity",
                                           "order_item_subtotal"),
          parent_key="order_item_order_id", array="order_items"),
))


def run_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump customer row with each of its orders; customers without orders once."""
    d = tbl.read_dumps(spark, tables_dir)
    return left_join(d["customers"], d["orders"])


def run_left_join_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, orders and items as one wide row per item, childless parents kept."""
    return left_join_chain(tbl.read_dumps(spark, tables_dir))


def run_nest_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows grouped per customer-and-order row, items collected and sorted."""
    return nest_items(left_join_chain(tbl.read_dumps(spark, tables_dir)))


def run_nest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-level rows grouped per customer row (repeats repeat children), flat."""
    docs = nest_orders(nest_items(left_join_chain(tbl.read_dumps(spark, tables_dir))))
    return document_rows(docs, RETAIL, outer=True, types=FLAT_TYPES)


def run_explode_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order element of each received document."""
    return explode_children(tbl.read_documents_table(spark, tables_dir))


def run_flatten_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per item element of each order element of each document."""
    return flatten_documents(tbl.read_documents_table(spark, tables_dir))


def run_split_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened document rows split into distinct customers, orders and items."""
    wide = flatten_documents(tbl.read_documents_table(spark, tables_dir))
    return wh.tagged_union(split_entities(wide), RETAIL.schemas)


def run_customer_history_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count, item count, ordered ids and quantity per consolidated document."""
    return history_digest(tbl.read_dumps(spark, tables_dir))


def run_document_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles and maximum of orders and items per received document."""
    return document_sizes(tbl.read_documents_table(spark, tables_dir))


def run_largest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers whose received documents carry the most items."""
    return largest_documents(tbl.read_documents_table(spark, tables_dir))


def run_documents_with_product(spark: SparkSession, tables_dir: str, product_id: int = 1365) -> DataFrame:
    """Customers whose received documents contain product ``product_id``."""
    return documents_with_product(tbl.read_documents_table(spark, tables_dir), product_id)


def run_redact_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received documents redacted for sharing, as flat rows."""
    docs = redact_documents(tbl.read_documents_table(spark, tables_dir))
    return document_rows(docs, REDACTED, outer=True, types=FLAT_TYPES)


def run_nest_declared_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nest the dumps along a caller-declared hierarchy (``CONTACTLESS``)."""
    dumps = tbl.read_dumps(spark, tables_dir)
    return nest_tables(dumps, CONTACTLESS, childless="empty")


def run_unnest_declared_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split received documents along a declared hierarchy and load one table per level."""
    docs = tbl.read_documents_table(spark, tables_dir)
    db = runtime.unique_name("wh_levels")
    return unnest_hierarchy(spark, docs, RETAIL, db, runtime.run_folder(spark, "warehouse-levels"))



# DuckDB statements of what the queries above return, over the tables as views.

_CUSTOMER_COLS = ("customer_id, customer_fname, customer_lname, customer_email, customer_password, "
                  "customer_street, customer_city, customer_state, customer_zipcode")

LEFT_JOIN_SQL = """
SELECT c.*, o.* FROM shop_customers c
LEFT JOIN shop_orders o ON o.order_customer_id = c.customer_id
"""

LEFT_JOIN_CHAIN_SQL = """
SELECT c.*, o.*, i.* FROM shop_customers c
LEFT JOIN shop_orders o ON o.order_customer_id = c.customer_id
LEFT JOIN shop_order_items i ON i.order_item_order_id = o.order_id
"""

NEST_ITEMS_SQL = """
WITH w AS (""" + LEFT_JOIN_CHAIN_SQL + """)
SELECT customer_id, customer_fname, customer_lname, customer_email, customer_password,
       customer_street, customer_city, customer_state, customer_zipcode,
       order_id, order_customer_id, order_date, order_status,
       list({'order_item_id': order_item_id, 'order_item_order_id': order_item_order_id,
             'order_item_product_id': order_item_product_id,
             'order_item_product_price': order_item_product_price,
             'order_item_quantity': order_item_quantity, 'order_item_subtotal': order_item_subtotal}
            ORDER BY order_item_id NULLS FIRST, order_item_order_id NULLS FIRST,
                     order_item_product_id NULLS FIRST, order_item_product_price NULLS FIRST,
                     order_item_quantity NULLS FIRST, order_item_subtotal NULLS FIRST) AS order_items
FROM w
GROUP BY ALL
"""

NEST_ORDERS_SQL = """
WITH w AS (""" + LEFT_JOIN_CHAIN_SQL + """),
g AS (SELECT customer_id, customer_fname, customer_lname, customer_email, customer_password,
             customer_street, customer_city, customer_state, customer_zipcode,
             order_id, order_customer_id, order_date, order_status, count(*) AS n_items
      FROM w GROUP BY ALL),
n AS (SELECT g.*,
             row_number() OVER (PARTITION BY customer_id, customer_fname, customer_lname, customer_email,
                                 customer_password, customer_street, customer_city, customer_state,
                                 customer_zipcode
                                ORDER BY order_id NULLS FIRST, order_customer_id NULLS FIRST,
                                         order_date NULLS FIRST, order_status NULLS FIRST) AS order_pos,
             count(*) OVER (PARTITION BY customer_id, customer_fname, customer_lname, customer_email,
                             customer_password, customer_street, customer_city, customer_state,
                             customer_zipcode) AS n_orders
      FROM g),
i AS (SELECT w.*, row_number() OVER (
          PARTITION BY customer_id, customer_fname, customer_lname, customer_email, customer_password,
                       customer_street, customer_city, customer_state, customer_zipcode,
                       order_id, order_customer_id, order_date, order_status
          ORDER BY order_item_id NULLS FIRST, order_item_order_id NULLS FIRST,
                   order_item_product_id NULLS FIRST, order_item_product_price NULLS FIRST,
                   order_item_quantity NULLS FIRST, order_item_subtotal NULLS FIRST) AS item_pos
      FROM w)
SELECT i.customer_id, i.customer_fname, i.customer_lname, i.customer_email, i.customer_password,
       i.customer_street, i.customer_city, i.customer_state, i.customer_zipcode,
       n.n_orders::INTEGER AS n_orders, n.order_pos::INTEGER AS order_pos,
       i.order_id, i.order_customer_id, i.order_date, i.order_status,
       n.n_items::INTEGER AS n_items, i.item_pos::INTEGER AS item_pos,
       i.order_item_id, i.order_item_order_id, i.order_item_product_id, i.order_item_product_price,
       i.order_item_quantity, i.order_item_subtotal
FROM i JOIN n
  ON  i.customer_id IS NOT DISTINCT FROM n.customer_id
  AND i.customer_fname IS NOT DISTINCT FROM n.customer_fname
  AND i.customer_lname IS NOT DISTINCT FROM n.customer_lname
  AND i.customer_email IS NOT DISTINCT FROM n.customer_email
  AND i.customer_password IS NOT DISTINCT FROM n.customer_password
  AND i.customer_street IS NOT DISTINCT FROM n.customer_street
  AND i.customer_city IS NOT DISTINCT FROM n.customer_city
  AND i.customer_state IS NOT DISTINCT FROM n.customer_state
  AND i.customer_zipcode IS NOT DISTINCT FROM n.customer_zipcode
  AND i.order_id IS NOT DISTINCT FROM n.order_id
  AND i.order_customer_id IS NOT DISTINCT FROM n.order_customer_id
  AND i.order_date IS NOT DISTINCT FROM n.order_date
  AND i.order_status IS NOT DISTINCT FROM n.order_status
"""

EXPLODE_CHILDREN_SQL = """
SELECT customer_id, customer_fname, customer_lname, customer_email, customer_password,
       customer_street, customer_city, customer_state, customer_zipcode,
       o.order_id, o.order_customer_id, o.order_date, o.order_status, o.order_items
FROM (SELECT *, unnest(orders) AS o FROM customer_docs)
"""

FLATTEN_DOCUMENTS_SQL = """
WITH o AS (SELECT *, unnest(orders) AS o FROM customer_docs),
i AS (SELECT *, unnest(o.order_items) AS i FROM o)
SELECT customer_id, customer_fname, customer_lname, customer_email, customer_password,
       customer_street, customer_city, customer_state, customer_zipcode,
       o.order_id, o.order_customer_id, o.order_date, o.order_status,
       i.order_item_id, i.order_item_order_id, i.order_item_product_id, i.order_item_product_price,
       i.order_item_quantity, i.order_item_subtotal
FROM i
"""

SPLIT_ENTITIES_SQL = """
WITH f AS (""" + FLATTEN_DOCUMENTS_SQL + """)
SELECT 'customers' AS entity, customer_id, customer_fname, customer_lname, customer_email,
       customer_password, customer_street, customer_city, customer_state, customer_zipcode,
       NULL::BIGINT AS order_id, NULL::BIGINT AS order_customer_id, NULL::VARCHAR AS order_date,
       NULL::VARCHAR AS order_status, NULL::BIGINT AS order_item_id, NULL::BIGINT AS order_item_order_id,
       NULL::BIGINT AS order_item_product_id, NULL::DOUBLE AS order_item_product_price,
       NULL::BIGINT AS order_item_quantity, NULL::DOUBLE AS order_item_subtotal
FROM (SELECT DISTINCT customer_id, customer_fname, customer_lname, customer_email, customer_password,
                      customer_street, customer_city, customer_state, customer_zipcode FROM f)
UNION ALL
SELECT 'orders', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       order_id, order_customer_id, order_date, order_status, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT DISTINCT order_id, order_customer_id, order_date, order_status FROM f)
WHERE order_id IS NOT NULL AND order_customer_id IS NOT NULL AND order_date IS NOT NULL
  AND order_status IS NOT NULL
UNION ALL
SELECT 'order_items', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       order_item_id, order_item_order_id, order_item_product_id, order_item_product_price,
       order_item_quantity, order_item_subtotal
FROM (SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id,
                      order_item_product_price, order_item_quantity, order_item_subtotal FROM f)
WHERE order_item_id IS NOT NULL AND order_item_order_id IS NOT NULL AND order_item_product_id IS NOT NULL
  AND order_item_product_price IS NOT NULL AND NOT isnan(order_item_product_price)
  AND order_item_quantity IS NOT NULL AND order_item_subtotal IS NOT NULL
  AND NOT isnan(order_item_subtotal)
"""

CUSTOMER_HISTORY_DIGEST_SQL = """
WITH c AS (SELECT DISTINCT * FROM shop_customers),
o AS (SELECT DISTINCT * FROM shop_orders),
pi AS (SELECT order_item_order_id AS oid, count(*) AS n, sum(order_item_quantity) AS q
       FROM shop_order_items WHERE order_item_order_id IS NOT NULL GROUP BY order_item_order_id),
oo AS (SELECT o.*, coalesce(pi.n, 0) AS n, pi.q FROM o LEFT JOIN pi ON pi.oid = o.order_id),
pc AS (SELECT order_customer_id AS cid, count(*) AS n_orders, sum(n) AS n_items, sum(q) AS q,
              string_agg(CAST(order_id AS VARCHAR), ',' ORDER BY order_id) AS ids
       FROM oo WHERE order_customer_id IS NOT NULL GROUP BY order_customer_id)
SELECT c.customer_id, coalesce(pc.n_orders, 0)::INTEGER AS n_orders,
       coalesce(pc.n_items, 0)::INTEGER AS n_items, coalesce(pc.ids, '~') AS order_ids,
       coalesce(pc.q, 0)::BIGINT AS total_quantity
FROM c LEFT JOIN pc ON pc.cid = c.customer_id
"""

DOCUMENTS_WITH_PRODUCT_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_docs),
o AS (SELECT customer_id, unnest(orders) AS o FROM d),
i AS (SELECT customer_id, unnest(o.order_items) AS i FROM o)
SELECT customer_id, count(*)::BIGINT AS n_lines, coalesce(sum(i.order_item_quantity), 0)::BIGINT AS units
FROM i WHERE i.order_item_product_id = 1365 GROUP BY customer_id
"""

LARGEST_DOCUMENTS_SQL = """
WITH r AS (
  SELECT customer_id,
         coalesce(len(list_filter(orders, lambda o: NOT (o.order_id IS NULL AND o.order_customer_id IS NULL
                                                  AND o.order_date IS NULL AND o.order_status IS NULL))), 0)
           AS n_orders,
         coalesce(list_sum(list_transform(orders, lambda o: coalesce(len(list_filter(o.order_items,
           lambda i: NOT (i.order_item_id IS NULL AND i.order_item_order_id IS NULL
                          AND i.order_item_product_id IS NULL AND i.order_item_product_price IS NULL
                          AND i.order_item_quantity IS NULL AND i.order_item_subtotal IS NULL))), 0))), 0)
           AS n_items
  FROM customer_docs),
b AS (SELECT customer_id, max({'i': n_items, 'o': n_orders}) AS s FROM r GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY s.i DESC, customer_id)::INTEGER AS rank, customer_id,
       s.o::BIGINT AS n_orders, s.i::BIGINT AS n_items
FROM b ORDER BY rank LIMIT 20
"""

# Documents as flat rows, keeping documents and orders whose arrays are empty or NULL.
_FLAT_DOCS_SQL = """
WITH d AS (SELECT * FROM customer_docs),
o AS (SELECT d.*, CASE WHEN d.orders IS NULL THEN NULL ELSE len(d.orders) END AS n_orders,
             x.pos AS order_pos, x.oe
      FROM d LEFT JOIN LATERAL (SELECT unnest(d.orders) AS oe, generate_subscripts(d.orders, 1) AS pos) x
      ON true),
i AS (SELECT o.*, CASE WHEN o.oe.order_items IS NULL THEN NULL ELSE len(o.oe.order_items) END AS n_items,
             y.pos AS item_pos, y.ie
      FROM o LEFT JOIN LATERAL (SELECT unnest(o.oe.order_items) AS ie,
                                       generate_subscripts(o.oe.order_items, 1) AS pos) y ON true)
SELECT {customer_columns}, n_orders::INTEGER AS n_orders, order_pos::INTEGER AS order_pos,
       oe.order_id, oe.order_customer_id, oe.order_date, oe.order_status,
       n_items::INTEGER AS n_items, item_pos::INTEGER AS item_pos,
       ie.order_item_id, ie.order_item_order_id, ie.order_item_product_id, ie.order_item_product_price,
       ie.order_item_quantity, ie.order_item_subtotal
FROM i
"""

FLAT_DOCUMENTS_SQL = _FLAT_DOCS_SQL.replace("{customer_columns}", _CUSTOMER_COLS)

REDACT_DOCUMENTS_SQL = _FLAT_DOCS_SQL.replace(
    "{customer_columns}",
    "customer_id, customer_fname, customer_lname, "
    "sha256(lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g'))) AS customer_email, "
    "customer_street, customer_city, customer_state, customer_zipcode")
