"""Consolidate: fold the retailer's normalized dumps into one document per customer.

The documents are built bottom-up (``operators.nest.nest_tables``): items are
collected per order id, each distinct order row gets its items, orders are collected
per customer id, and each distinct customer row gets its orders. Customers without
orders and orders without items carry one all-NULL placeholder element, so every
document has the same shape. Orphans (a NULL or unknown parent key) belong to no
document. The documents are written as Parquet, replacing the output folder.

Row counts of the inputs and of the documents written are taken with observations
on the same pass that writes the files; no extra scan runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docfold import model, runtime
from docfold.operators.nest import nest_tables
from docfold.operators.unnest import document_rows
from docfold.sources import parquet_files, tables as tbl

# Types of the flat document rows: sizes and positions int, fields as declared.
FLAT_TYPES = {
    **{f.name: f.dataType for s in model.RETAIL.schemas.values() for f in s.fields},
    "n_orders": "int", "order_pos": "int", "n_items": "int", "item_pos": "int",
}


@dataclass
class ConsolidateResult:
    """Where the documents went and the row counts observed while writing them."""

    path: str
    counts: dict[tuple[str, str], int]

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(stage, entity, n) for (stage, entity), n in self.counts.items()]
        return spark.createDataFrame(rows, "stage string, entity string, n_rows bigint")


def build_documents(tables: dict[str, DataFrame], hierarchy=model.RETAIL, *,
                    childless: str = "placeholder") -> DataFrame:
    """The documents as a DataFrame, one per distinct root row."""
    return nest_tables(tables, hierarchy, childless=childless)


def consolidate(tables: dict[str, DataFrame], out_path: str, hierarchy=model.RETAIL, *,
                childless: str = "placeholder") -> ConsolidateResult:
    """Write one document per distinct root row to ``out_path`` (replaced) as Parquet."""
    observed = {}
    counted = {}
    for lv in hierarchy.levels:
        obs = Observation(f"input_{lv.name}")
        counted[lv.name] = tables[lv.name].observe(obs, F.count(F.lit(1)).alias("n"))
        observed[("input", lv.name)] = obs
    docs = build_documents(counted, hierarchy, childless=childless)
    doc_obs = Observation("documents")
    # Sorting each file by the root key (no shuffle) gives tight min/max statistics,
    # so a receiver filtering on that key skips most row groups.
    docs = docs.observe(doc_obs, F.count(F.lit(1)).alias("n")).sortWithinPartitions(hierarchy.root.key)
    parquet_files.write_documents(docs, out_path)
    counts = {k: int(o.get["n"]) for k, o in observed.items()}
    counts[("documents", hierarchy.root.name)] = int(doc_obs.get["n"])
    return ConsolidateResult(out_path, counts)


def flat_documents(spark: SparkSession, path: str, hierarchy=model.RETAIL) -> DataFrame:
    """Documents read back from ``path`` as flat rows with sizes and positions."""
    return document_rows(parquet_files.read_documents(spark, path), hierarchy,
                         outer=True, types=FLAT_TYPES)


def run_consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidate the dumps in ``tables_dir``; return the written documents, flat."""
    out = runtime.run_folder(spark, "documents")
    consolidate(tbl.read_dumps(spark, tables_dir), out)
    return flat_documents(spark, out)


# DuckDB statement of the consolidated documents as flat rows, over the dumps as views.
# Ties on an id are ordered by the remaining fields, as the arrays are sorted.
CONSOLIDATE_SQL = """
WITH c AS (SELECT DISTINCT * FROM shop_customers),
o AS (SELECT DISTINCT * FROM shop_orders),
ip AS (SELECT *, row_number() OVER (PARTITION BY order_item_order_id
                                    ORDER BY order_item_id NULLS FIRST, order_item_product_id NULLS FIRST,
                                             order_item_product_price NULLS FIRST,
                                             order_item_quantity NULLS FIRST,
                                             order_item_subtotal NULLS FIRST) AS pos,
              count(*) OVER (PARTITION BY order_item_order_id) AS n
       FROM shop_order_items WHERE order_item_order_id IS NOT NULL),
op AS (SELECT *, row_number() OVER (PARTITION BY order_customer_id
                                    ORDER BY order_id NULLS FIRST, order_date NULLS FIRST,
                                             order_status NULLS FIRST) AS pos,
              count(*) OVER (PARTITION BY order_customer_id) AS n
       FROM o WHERE order_customer_id IS NOT NULL)
SELECT c.customer_id, c.customer_fname, c.customer_lname, c.customer_email, c.customer_password,
       c.customer_street, c.customer_city, c.customer_state, c.customer_zipcode,
       coalesce(op.n, 1)::INTEGER AS n_orders, coalesce(op.pos, 1)::INTEGER AS order_pos,
       op.order_id, op.order_customer_id, op.order_date, op.order_status,
       coalesce(ip.n, 1)::INTEGER AS n_items, coalesce(ip.pos, 1)::INTEGER AS item_pos,
       ip.order_item_id, ip.order_item_order_id, ip.order_item_product_id, ip.order_item_product_price,
       ip.order_item_quantity, ip.order_item_subtotal
FROM c LEFT JOIN op ON op.order_customer_id = c.customer_id
LEFT JOIN ip ON ip.order_item_order_id = op.order_id
"""
