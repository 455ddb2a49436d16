"""Join orders with their items while both are still being exported.

An item belongs to an order if both were exported within ``WAIT`` of each other, in any of
their exports. Two streams run over the landing folder. One joins the records of both kinds; its
state forgets a record once the event time has passed it by ``WAIT``. The other keeps the orders,
so that those that never met an item can be told at the end. A record that is exported again
may match again, so readers take every pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold import model
from docfold.sources import export_lines as ex
from docfold.streaming.common import drain, export_stream, read_batches, start, write_batch

#: How far apart an order and its item may be exported, and how late a file may land.
WAIT, LATENESS = "12 hours", "1 hour"
ORDER_COLUMNS, ITEM_COLUMNS = model.ORDER_COLUMNS, model.ITEM_COLUMNS
PAIR_SCHEMA = T.StructType(model.ORDERS_SCHEMA.fields + model.ORDER_ITEMS_SCHEMA.fields)


def _timed_records(lines: DataFrame, entity: str, time: str) -> DataFrame:
    records = ex.records(lines, entity)
    return records.select(F.col("exported_at").alias(time), *ex.ENTITY_SCHEMAS[entity].fieldNames())


def consolidate_landed(spark: SparkSession, landing: str, out: str, checkpoint: str, *,
                       files_per_batch: int = 1, wait: str = WAIT, lateness: str = LATENESS) -> None:
    """Process what has landed since the last call; progress is kept under ``checkpoint``.

    Files must land in the order of their export, give or take ``lateness``.
    """
    def lines() -> DataFrame:
        return export_stream(spark, landing, files_per_batch)

    def started(df: DataFrame, name: str):
        def each_batch(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch.distinct(), f"{out}/{name}", batch_id)
        return start(spark, df.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{checkpoint}/{name}"))

    orders = _timed_records(lines(), "orders", "order_time").where("order_id IS NOT NULL").withWatermark("order_time", lateness)
    items = _timed_records(lines(), "order_items", "item_time").where("order_item_order_id IS NOT NULL").withWatermark("item_time", lateness)
    belongs = F.expr(f"order_item_order_id = order_id AND item_time >= order_time - INTERVAL {wait} "
                     f"AND item_time <= order_time + INTERVAL {wait}")
    pairs = orders.join(items, belongs).select(*ORDER_COLUMNS, *ITEM_COLUMNS)
    queries = [started(pairs, "pairs"), started(ex.records(lines(), "orders").select(*ORDER_COLUMNS), "orders")]
    for query in queries:
        drain(query)


def consolidated_orders(spark: SparkSession, out: str) -> DataFrame:
    """Every order with each item that belongs to it, or with NULLs if none does, so far."""
    pairs = read_batches(spark, f"{out}/pairs", PAIR_SCHEMA).select(*PAIR_SCHEMA.fieldNames()).distinct()
    orders = read_batches(spark, f"{out}/orders", model.ORDERS_SCHEMA).select(*ORDER_COLUMNS).distinct()
    met = pairs.select(*(F.col(c).alias(f"met_{c}") for c in ORDER_COLUMNS)).distinct()
    same = F.lit(True)
    for c in ORDER_COLUMNS:
        same = same & orders[c].eqNullSafe(met[f"met_{c}"])
    alone = orders.join(met, same, "left_anti")
    return pairs.unionByName(alone, allowMissingColumns=True)
