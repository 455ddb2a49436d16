"""File round trips of the exchange formats: JSON lines, JSON arrays, Parquet.

Each function writes a frame in one format, reads it back the way a receiver
would (JSON with its schema inferred, Parquet from its footers) and returns what
came back, so the exchange can be checked against what was sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold import model, runtime
from docfold.operators import clustering
from docfold.operators.unnest import document_rows
from docfold.plans.consolidate import FLAT_TYPES
from docfold.sources import json_files, parquet_files
from docfold.sources import tables as tbl

def json_lines_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines over ``path`` and read it back with inference.

    Columns come back matched by name, in ``df``'s order.
    """
    json_files.write_json_lines(df, path)
    back = json_files.read_json_lines(spark, path)
    return back.select(*[F.col(f"`{c}`") for c in df.columns])


def json_array_round_trip(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Write documents as multi-line JSON array files and read them back, flat."""
    json_files.write_json_arrays(docs, path)
    back = json_files.read_json_arrays(spark, path)
    return document_rows(back, model.RETAIL, outer=True, types=FLAT_TYPES)


def parquet_round_trip(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Write documents as Parquet over ``path`` (replacing it) and read them back, flat."""
    parquet_files.write_documents(docs, path)
    back = parquet_files.read_documents(spark, path)
    return document_rows(back, model.RETAIL, outer=True, types=FLAT_TYPES)


def run_json_multiline_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The received documents after a round trip through multi-line JSON arrays."""
    docs = tbl.read_documents_table(spark, tables_dir)
    return json_array_round_trip(spark, docs, runtime.run_folder(spark, "json-arrays"))


def run_cluster_exchange_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items in exchange files clustered by order and product; what each file spans."""
    columns = ["order_item_order_id", "order_item_product_id"]
    folder = runtime.run_folder(spark, "clustered-items")
    clustering.write_clustered(tbl.read_dumps(spark, tables_dir)["order_items"], folder, columns)
    return clustering.file_spans(spark, folder, columns)
