"""Single operators of the pipeline, each run on its own over the given tables.

These expose the building blocks that the jobs combine: scanning documents and
tables, writing documents over an existing folder, projecting and casting to a
table's schema, packing and unpacking structs, sorting, and auditing row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold import model, runtime
from docfold.operators import warehouse as wh
from docfold.operators.joins import left_join_chain
from docfold.operators.nest import nest_tables, pack
from docfold.operators.unnest import document_rows, flatten_documents
from docfold.plans.consolidate import FLAT_TYPES
from docfold.sources import parquet_files
from docfold.sources import tables as tbl


def run_parquet_nested_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The received documents read as Parquet, rendered as flat rows."""
    docs = parquet_files.read_documents(spark, f"{tables_dir.rstrip('/')}/{model.DOCUMENTS_TABLE}.parquet")
    return document_rows(docs, model.RETAIL, outer=True, types=FLAT_TYPES)


def run_parquet_overwrite_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated documents written twice into one folder; the second write replaces
    the first. Returns the folder's documents as flat rows."""
    docs = nest_tables(tbl.read_dumps(spark, tables_dir))
    folder = runtime.run_folder(spark, "documents-twice")
    parquet_files.write_documents(docs, folder)
    parquet_files.write_documents(docs, folder)
    return document_rows(parquet_files.read_documents(spark, folder), model.RETAIL, outer=True,
                         types=FLAT_TYPES)


def run_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current orders loaded into a warehouse table, then read back by name."""
    from docfold.plans.ingest import new_warehouse
    db = new_warehouse(spark, "scan")
    wh.overwrite(spark, tbl.read_warehouse_snapshot(spark, tables_dir)["orders"], db, "orders")
    return spark.table(wh.qualified(db, "orders"))


def run_project_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide customer-order-item rows projected onto the orders table's columns."""
    wide = left_join_chain(tbl.read_dumps(spark, tables_dir))
    return wide.select(*model.WH_ORDERS_SCHEMA.fieldNames())


def run_cast_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump's order items bound to the warehouse item schema and narrowed."""
    return wh.conform(tbl.read_dumps(spark, tables_dir)["order_items"], model.WH_ORDER_ITEMS_SCHEMA)


def run_struct_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dump order with its columns packed into one struct."""
    orders = tbl.read_dumps(spark, tables_dir)["orders"]
    return orders.select("order_id", pack(model.ORDER_COLUMNS, "order"))


def run_struct_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order elements of the received documents with their fields promoted."""
    docs = tbl.read_documents_table(spark, tables_dir)
    elems = docs.select("customer_id", F.explode("orders").alias("o"))
    return elems.select("customer_id", *[F.col("o").getField(c).alias(c) for c in model.ORDER_COLUMNS])


def run_global_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened document rows in total order by customer and order id, NULLs first.

    The sort range-partitions the rows, so no task sorts everything.
    """
    flat = flatten_documents(tbl.read_documents_table(spark, tables_dir))
    return flat.orderBy(F.col("customer_id").asc_nulls_first(), F.col("order_id").asc_nulls_first())


def run_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every retail table, one aggregation per table."""
    names = [*model.DUMP_TABLES.values(), model.DOCUMENTS_TABLE, model.EXPORT_LINES_TABLE,
             *model.WAREHOUSE_TABLES.values()]
    out = None
    for n in names:
        part = tbl.read_table(spark, tables_dir, n).agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(n).alias("table_name"), "n_rows")
        out = part if out is None else out.unionByName(part)
    return out


# DuckDB statements of the results above, over the tables as views.

TABLE_SCAN_SQL = """
SELECT * FROM wh_orders
"""

PROJECT_TO_SCHEMA_SQL = """
SELECT o.order_id, o.order_customer_id, o.order_date, o.order_status FROM shop_customers c
LEFT JOIN shop_orders o ON o.order_customer_id = c.customer_id
LEFT JOIN shop_order_items i ON i.order_item_order_id = o.order_id
"""

CAST_TO_SCHEMA_SQL = """
SELECT order_item_id, order_item_order_id, order_item_product_id,
       CAST(order_item_product_price AS FLOAT) AS order_item_product_price,
       CAST(order_item_quantity AS INTEGER) AS order_item_quantity,
       CAST(order_item_subtotal AS FLOAT) AS order_item_subtotal
FROM shop_order_items
"""

STRUCT_PACK_SQL = """
SELECT order_id, {'order_id': order_id, 'order_customer_id': order_customer_id,
                  'order_date': order_date, 'order_status': order_status} AS "order"
FROM shop_orders
"""

STRUCT_UNPACK_SQL = """
SELECT customer_id, o.order_id, o.order_customer_id, o.order_date, o.order_status
FROM (SELECT customer_id, unnest(orders) AS o FROM customer_docs)
"""

ROW_COUNTS_SQL = """
SELECT 'shop_customers' AS table_name, count(*)::BIGINT AS n_rows FROM shop_customers
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'shop_order_items', count(*) FROM shop_order_items
UNION ALL SELECT 'customer_docs', count(*) FROM customer_docs
UNION ALL SELECT 'export_lines', count(*) FROM export_lines
UNION ALL SELECT 'wh_customers', count(*) FROM wh_customers
UNION ALL SELECT 'wh_orders', count(*) FROM wh_orders
UNION ALL SELECT 'wh_order_items', count(*) FROM wh_order_items
"""
