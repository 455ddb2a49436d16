"""Data-quality reports over the dumps, the received documents and the warehouse.

These make visible what the nest-and-unnest round trip loses or bends: orphans that
reach no document, childless parents that get placeholders, keys that repeat with
conflicting values, NULL and NaN fields, and documents whose children disagree with
their parents. Every report is a join or aggregation planned by Spark; key sets used
for matching are de-duplicated before they are joined, and NULL keys never enter a
shuffle as a join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold import model
from docfold.functions.columns import all_null, is_nan_safe, normalize_text
from docfold.sources import tables as tbl


def key_set(df: DataFrame, col: str, alias: str = "__k") -> DataFrame:
    """Distinct non-NULL values of one column, for matching."""
    return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def unmatched_rows(df: DataFrame, fk: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``fk`` is NULL or absent from ``keys`` (column ``__k``)."""
    null_fk = df.where(F.col(fk).isNull())
    with_fk = df.where(F.col(fk).isNotNull())
    missing = with_fk.join(keys, with_fk[fk] == keys["__k"], "left_anti")
    return null_fk.unionByName(missing)


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows whose customer id is NULL or matches no customer."""
    rows = unmatched_rows(orders, "order_customer_id", key_set(customers, "customer_id"))
    reason = F.when(F.col("order_customer_id").isNull(), "null_customer").otherwise("unknown_customer")
    return rows.select(*orders.columns, reason.alias("reason"))


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows whose order id is NULL or matches no order."""
    rows = unmatched_rows(items, "order_item_order_id", key_set(orders, "order_id"))
    reason = F.when(F.col("order_item_order_id").isNull(), "null_order").otherwise("unknown_order")
    return rows.select(*items.columns, reason.alias("reason"))


def childless_parents(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct customer ids without orders and distinct order ids without items."""
    cust = key_set(customers, "customer_id", "id")
    ords = key_set(orders, "order_id", "id")
    c = cust.join(key_set(orders, "order_customer_id"), cust["id"] == F.col("__k"), "left_anti")
    o = ords.join(key_set(items, "order_item_order_id"), ords["id"] == F.col("__k"), "left_anti")
    return (c.select(F.lit("customers").alias("entity"), "id")
            .unionByName(o.select(F.lit("orders").alias("entity"), "id")))


def key_conflicts(frames: dict[str, DataFrame], hierarchy=model.RETAIL) -> DataFrame:
    """Keys occurring in several rows: row count and count of distinct rows.

    Distinct rows are counted first (repeats collapse map-side), then rows per key,
    again pre-aggregated, so a key or a row repeated very often stays cheap.
    """
    out = None
    for lv in hierarchy.levels:
        df = frames[lv.name].select(*lv.columns).where(F.col(lv.key).isNotNull())
        per_row = df.groupBy(*lv.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = (per_row.groupBy(lv.key)
                   .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
                   .where("n_rows >= 2"))
        part = per_key.select(F.lit(lv.name).alias("entity"), F.col(lv.key).alias("key_value"),
                              F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def null_profile(frames: dict[str, DataFrame]) -> DataFrame:
    """Per table and top-level column: rows, NULLs and NaNs, one scan per table."""
    out = None
    for name, df in frames.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"__n{i}"))
            aggs.append(F.count(F.when(is_nan_safe(c, f.dataType), 1)).alias(f"__x{i}"))
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{f.name}', __n{i}, __x{i}" for i, f in enumerate(df.schema.fields))
        part = wide.selectExpr(
            f"'{name}' AS table_name", "__rows AS n_rows",
            f"stack({len(df.schema.fields)}, {stack}) AS (column_name, n_null, n_nan)")
        part = part.select("table_name", "column_name", F.col("n_rows").cast("bigint"),
                           F.col("n_null").cast("bigint"), F.col("n_nan").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def subtotal_mismatch(items: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Item rows whose subtotal differs from price times quantity by more than ``tolerance``."""
    price, qty, sub = (F.col("order_item_product_price"), F.col("order_item_quantity"),
                       F.col("order_item_subtotal"))
    expected = price * qty.cast("double")
    valid = (price.isNotNull() & qty.isNotNull() & sub.isNotNull() & ~F.isnan(price) & ~F.isnan(sub))
    return (items.where(valid & (F.abs(expected - sub) > tolerance))
            .select(*items.columns, expected.alias("expected_subtotal")))


def reachability_report(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per entity: rows with a NULL parent key, an unknown parent, or a path to a document."""
    cust_keys = key_set(customers, "customer_id")
    o_has = orders.where(F.col("order_customer_id").isNotNull())
    o_flag = o_has.join(cust_keys, o_has["order_customer_id"] == cust_keys["__k"], "left") \
        .select("order_id", F.col("__k").isNotNull().alias("reach"))
    o_null = orders.where(F.col("order_customer_id").isNull()).select(
        "order_id", F.lit(None).cast("boolean").alias("reach"))
    o_all = o_flag.unionByName(o_null)
    o_stats = o_all.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("reach").isNull(), 1)).alias("n_null_parent"),
        F.count(F.when(~F.col("reach"), 1)).alias("n_unknown_parent"),
        F.count(F.when(F.col("reach"), 1)).alias("n_reachable"))
    # One row per order id: does any row with that id reach a customer?
    order_keys = (o_all.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("__o"))
                  .agg(F.max(F.coalesce(F.col("reach"), F.lit(False))).alias("__r")))
    i_has = items.where(F.col("order_item_order_id").isNotNull())
    i_flag = i_has.join(order_keys, i_has["order_item_order_id"] == order_keys["__o"], "left") \
        .select(F.col("__o").isNotNull().alias("known"),
                F.coalesce(F.col("__r"), F.lit(False)).alias("reach"))
    i_null = items.where(F.col("order_item_order_id").isNull()).select(
        F.lit(None).cast("boolean").alias("known"), F.lit(None).cast("boolean").alias("reach"))
    i_stats = i_flag.unionByName(i_null).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("known").isNull(), 1)).alias("n_null_parent"),
        F.count(F.when(~F.col("known"), 1)).alias("n_unknown_parent"),
        F.count(F.when(F.col("reach"), 1)).alias("n_reachable"))
    c_stats = customers.agg(F.count(F.lit(1)).alias("n_rows"))
    c_row = c_stats.select(F.lit("customers").alias("entity"), "n_rows",
                           F.lit(0).cast("bigint").alias("n_null_parent"),
                           F.lit(0).cast("bigint").alias("n_unknown_parent"),
                           F.col("n_rows").alias("n_reachable"))
    o_row = o_stats.select(F.lit("orders").alias("entity"), "*")
    i_row = i_stats.select(F.lit("order_items").alias("entity"), "*")
    cols = ["entity", "n_rows", "n_null_parent", "n_unknown_parent", "n_reachable"]
    return (c_row.select(*cols).unionByName(o_row.select(*cols)).unionByName(i_row.select(*cols))
            .select("entity", *[F.col(c).cast("bigint") for c in cols[1:]]))


def document_integrity(docs: DataFrame, hierarchy=model.RETAIL) -> DataFrame:
    """Findings per document, order element and item element.

    Document level: NULL or empty order list. Order level: all-NULL placeholder, or
    a customer id that is NULL or differs from the document's. Item level:
    all-NULL placeholder, or an order id that is NULL or differs from its order's.
    """
    cust, order, item = hierarchy.levels
    ck = cust.key
    doc_level = docs.select(
        F.col(ck).alias("customer_id"), F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("bigint").alias("order_item_id"),
        F.when(F.col(order.array).isNull(), "null_orders")
         .when(F.size(order.array) == 0, "empty_orders").alias("issue")).where(F.col("issue").isNotNull())
    orders = docs.select(F.col(ck).alias("__c"), F.explode(order.array).alias("__o"))
    o_fields = [F.col(f"__o.{c}") for c in order.columns]
    o_parent = F.col(f"__o.{order.parent_key}")
    order_level = orders.select(
        F.col("__c").alias("customer_id"), F.col(f"__o.{order.key}").alias("order_id"),
        F.lit(None).cast("bigint").alias("order_item_id"),
        F.when(all_null(o_fields), "placeholder_order")
         .when(o_parent.isNull() | (o_parent != F.col("__c")), "order_customer_mismatch").alias("issue")
    ).where(F.col("issue").isNotNull())
    items = orders.select("__c", F.col(f"__o.{order.key}").alias("__oid"),
                          F.explode(F.col(f"__o.{item.array}")).alias("__i"))
    i_fields = [F.col(f"__i.{c}") for c in item.columns]
    i_parent = F.col(f"__i.{item.parent_key}")
    item_level = items.select(
        F.col("__c").alias("customer_id"), F.col("__oid").alias("order_id"),
        F.col(f"__i.{item.key}").alias("order_item_id"),
        F.when(all_null(i_fields), "placeholder_item")
         .when(i_parent.isNull() | ~i_parent.eqNullSafe(F.col("__oid")), "item_order_mismatch").alias("issue")
    ).where(F.col("issue").isNotNull())
    return doc_level.unionByName(order_level).unionByName(item_level)


def duplicate_documents(docs: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys held by several documents: row count and distinct whole documents."""
    df = docs.where(F.col(key).isNotNull())
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy(key)
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
            .where("n_rows >= 2").select(key, "n_rows", "n_distinct"))


def customer_email_duplicates(customers: DataFrame) -> DataFrame:
    """Normalized e-mails held by two or more distinct customer ids, one row per id."""
    pairs = (customers.select(normalize_text(F.col("customer_email")).alias("email_norm"), "customer_id")
             .where(F.col("email_norm").isNotNull() & F.col("customer_id").isNotNull()).distinct())
    counts = (pairs.groupBy("email_norm").agg(F.count(F.lit(1)).alias("n_customers"))
              .where("n_customers >= 2"))
    return pairs.join(counts, "email_norm").select(
        "email_norm", "customer_id", F.col("n_customers").cast("bigint"))


def run_orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump orders that can never reach a customer document."""
    d = tbl.read_dumps(spark, tables_dir)
    return orphan_orders(d["orders"], d["customers"])


def run_orphan_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump items whose order id is NULL or unknown."""
    d = tbl.read_dumps(spark, tables_dir)
    return orphan_order_items(d["order_items"], d["orders"])


def run_childless_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers without orders and orders without items in the dumps."""
    d = tbl.read_dumps(spark, tables_dir)
    return childless_parents(d["customers"], d["orders"], d["order_items"])


def run_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary keys in the dumps: exact repeats versus conflicting versions."""
    return key_conflicts(tbl.read_dumps(spark, tables_dir))


def run_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and NaN counts per column of every retail table."""
    names = [*model.DUMP_TABLES.values(), model.DOCUMENTS_TABLE, model.EXPORT_LINES_TABLE,
             *model.WAREHOUSE_TABLES.values()]
    return null_profile({n: tbl.read_table(spark, tables_dir, n) for n in names})


def run_subtotal_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump items whose subtotal disagrees with price times quantity."""
    return subtotal_mismatch(tbl.read_dumps(spark, tables_dir)["order_items"])


def run_reachability_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many dump rows of each entity reach a customer document."""
    d = tbl.read_dumps(spark, tables_dir)
    return reachability_report(d["customers"], d["orders"], d["order_items"])


def run_document_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structural findings in the received documents."""
    return document_integrity(tbl.read_documents_table(spark, tables_dir))


def run_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers received in more than one document."""
    return duplicate_documents(tbl.read_documents_table(spark, tables_dir))


def run_customer_email_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses shared by several customer ids, ignoring case and edge spaces."""
    return customer_email_duplicates(tbl.read_dumps(spark, tables_dir)["customers"])


def run_drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump orders with a value in every column."""
    from docfold.operators.unnest import drop_rows
    return drop_rows(tbl.read_dumps(spark, tables_dir)["orders"], "any")


def run_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump order items with exact duplicate rows removed."""
    return tbl.read_dumps(spark, tables_dir)["order_items"].distinct()



# DuckDB statements of what the reports above return, over the tables as views.

ORPHAN_ORDERS_SQL = """
SELECT o.*, CASE WHEN o.order_customer_id IS NULL THEN 'null_customer'
                 ELSE 'unknown_customer' END AS reason
FROM shop_orders o
WHERE o.order_customer_id IS NULL
   OR o.order_customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT i.*, CASE WHEN i.order_item_order_id IS NULL THEN 'null_order'
                 ELSE 'unknown_order' END AS reason
FROM shop_order_items i
WHERE i.order_item_order_id IS NULL
   OR i.order_item_order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
"""

CHILDLESS_PARENTS_SQL = """
SELECT 'customers' AS entity, customer_id AS id
FROM (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
WHERE customer_id NOT IN (SELECT order_customer_id FROM shop_orders WHERE order_customer_id IS NOT NULL)
UNION ALL
SELECT 'orders', order_id
FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL)
WHERE order_id NOT IN (SELECT order_item_order_id FROM shop_order_items WHERE order_item_order_id IS NOT NULL)
"""

KEY_CONFLICTS_SQL = """
WITH c AS (SELECT customer_id AS k, count(*) AS n FROM shop_customers WHERE customer_id IS NOT NULL
           GROUP BY customer_id, customer_fname, customer_lname, customer_email, customer_password,
                    customer_street, customer_city, customer_state, customer_zipcode),
o AS (SELECT order_id AS k, count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL
      GROUP BY order_id, order_customer_id, order_date, order_status),
i AS (SELECT order_item_id AS k, count(*) AS n FROM shop_order_items WHERE order_item_id IS NOT NULL
      GROUP BY order_item_id, order_item_order_id, order_item_product_id, order_item_product_price,
               order_item_quantity, order_item_subtotal)
SELECT 'customers' AS entity, k AS key_value, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct
FROM c GROUP BY k HAVING sum(n) >= 2
UNION ALL
SELECT 'orders', k, sum(n)::BIGINT, count(*)::BIGINT FROM o GROUP BY k HAVING sum(n) >= 2
UNION ALL
SELECT 'order_items', k, sum(n)::BIGINT, count(*)::BIGINT FROM i GROUP BY k HAVING sum(n) >= 2
"""

SUBTOTAL_MISMATCH_SQL = """
SELECT *, order_item_product_price * order_item_quantity AS expected_subtotal
FROM shop_order_items
WHERE order_item_product_price IS NOT NULL AND order_item_quantity IS NOT NULL
  AND order_item_subtotal IS NOT NULL
  AND NOT isnan(order_item_product_price) AND NOT isnan(order_item_subtotal)
  AND abs(order_item_product_price * order_item_quantity - order_item_subtotal) > 0.005
"""

REACHABILITY_REPORT_SQL = """
WITH ck AS (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL),
o AS (SELECT order_id, order_customer_id,
             order_customer_id IN (SELECT customer_id FROM ck) AS reach FROM shop_orders),
ok AS (SELECT order_id, bool_or(coalesce(reach, false)) AS r FROM o
       WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT 'customers' AS entity, count(*)::BIGINT AS n_rows, 0::BIGINT AS n_null_parent,
       0::BIGINT AS n_unknown_parent, count(*)::BIGINT AS n_reachable FROM shop_customers
UNION ALL
SELECT 'orders', count(*), count(*) FILTER (WHERE order_customer_id IS NULL),
       count(*) FILTER (WHERE order_customer_id IS NOT NULL AND NOT reach),
       count(*) FILTER (WHERE reach) FROM o
UNION ALL
SELECT 'order_items', count(*), count(*) FILTER (WHERE i.order_item_order_id IS NULL),
       count(*) FILTER (WHERE i.order_item_order_id IS NOT NULL AND ok.order_id IS NULL),
       count(*) FILTER (WHERE ok.r)
FROM shop_order_items i LEFT JOIN ok ON i.order_item_order_id = ok.order_id
"""

DOCUMENT_INTEGRITY_SQL = """
WITH o AS (SELECT customer_id, unnest(orders) AS o FROM customer_docs),
i AS (SELECT customer_id, o.order_id AS oid, unnest(o.order_items) AS i FROM o)
SELECT customer_id, NULL::BIGINT AS order_id, NULL::BIGINT AS order_item_id,
       CASE WHEN orders IS NULL THEN 'null_orders' ELSE 'empty_orders' END AS issue
FROM customer_docs WHERE orders IS NULL OR len(orders) = 0
UNION ALL
SELECT customer_id, o.order_id, NULL::BIGINT,
       CASE WHEN o.order_id IS NULL AND o.order_customer_id IS NULL AND o.order_date IS NULL
                 AND o.order_status IS NULL THEN 'placeholder_order'
            ELSE 'order_customer_mismatch' END
FROM o
WHERE (o.order_id IS NULL AND o.order_customer_id IS NULL AND o.order_date IS NULL AND o.order_status IS NULL)
   OR o.order_customer_id IS NULL OR o.order_customer_id <> customer_id
UNION ALL
SELECT customer_id, oid, i.order_item_id,
       CASE WHEN i.order_item_id IS NULL AND i.order_item_order_id IS NULL AND i.order_item_product_id IS NULL
                 AND i.order_item_product_price IS NULL AND i.order_item_quantity IS NULL
                 AND i.order_item_subtotal IS NULL THEN 'placeholder_item'
            ELSE 'item_order_mismatch' END
FROM i
WHERE (i.order_item_id IS NULL AND i.order_item_order_id IS NULL AND i.order_item_product_id IS NULL
       AND i.order_item_product_price IS NULL AND i.order_item_quantity IS NULL AND i.order_item_subtotal IS NULL)
   OR i.order_item_order_id IS NULL OR i.order_item_order_id IS DISTINCT FROM oid
"""

DUPLICATE_DOCUMENTS_SQL = """
WITH r AS (SELECT customer_id, count(*) AS n FROM customer_docs WHERE customer_id IS NOT NULL
           GROUP BY customer_id, customer_fname, customer_lname, customer_email, customer_password,
                    customer_street, customer_city, customer_state, customer_zipcode, orders)
SELECT customer_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct
FROM r GROUP BY customer_id HAVING sum(n) >= 2
"""

CUSTOMER_EMAIL_DUPLICATES_SQL = """
WITH p AS (SELECT DISTINCT lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS email_norm,
                  customer_id
           FROM shop_customers),
q AS (SELECT * FROM p WHERE email_norm IS NOT NULL AND email_norm <> '' AND customer_id IS NOT NULL),
c AS (SELECT email_norm, count(*) AS n FROM q GROUP BY email_norm HAVING count(*) >= 2)
SELECT q.email_norm, q.customer_id, c.n::BIGINT AS n_customers FROM q JOIN c USING (email_norm)
"""

DROP_NULL_ROWS_SQL = """
SELECT * FROM shop_orders
WHERE order_id IS NOT NULL AND order_customer_id IS NOT NULL AND order_date IS NOT NULL
  AND order_status IS NOT NULL
"""

DISTINCT_ROWS_SQL = """
SELECT DISTINCT * FROM shop_order_items
"""
