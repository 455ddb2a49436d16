"""Physical plans of the main jobs: built-in operators only, pruned and pushed-down scans."""

from __future__ import annotations

import contextlib
import io

from docfold.operators.unnest import level_rows
from docfold.model import RETAIL
from docfold.plans import documents, quality, reports
from docfold.plans.consolidate import build_documents
from docfold.sources import tables as tbl


def _formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_consolidation_runs_without_python(spark, data_root):
    plan = _formatted(build_documents(tbl.read_dumps(spark, str(data_root / "sf0.01"))))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_consolidation_never_range_partitions(spark, data_root):
    plan = _formatted(build_documents(tbl.read_dumps(spark, str(data_root / "sf0.01"))))
    assert "rangepartitioning" not in plan


def test_level_reads_prune_nested_columns(spark, data_root):
    docs = tbl.read_documents_table(spark, str(data_root / "sf0.01"))
    orders = _formatted(level_rows(docs, RETAIL, 1))
    assert "order_items" not in orders.split("ReadSchema:")[1].split("\n")[0]
    items = _formatted(level_rows(docs, RETAIL, 2))
    read = items.split("ReadSchema:")[1].split("\n")[0]
    assert "order_date" not in read and "customer_email" not in read


def test_report_scans_read_only_needed_columns(spark, data_root):
    plan = _formatted(reports.run_basket_size_histogram(spark, str(data_root / "sf0.01")))
    for read in (part.split("\n")[0] for part in plan.split("ReadSchema:")[1:]):
        assert "order_status" not in read and "order_item_product_price" not in read


def test_null_parent_filter_reaches_the_scan(spark, data_root):
    plan = _formatted(quality.run_orphan_orders(spark, str(data_root / "sf0.01")))
    assert "PushedFilters: [IsNotNull(order_customer_id)]" in plan or "IsNotNull(order_customer_id)" in plan


def test_digest_shuffles_no_item_payload(spark, data_root):
    plan = _formatted(documents.run_customer_history_digest(spark, str(data_root / "sf0.01")))
    item_reads = [p.split("\n")[0] for p in plan.split("ReadSchema:")[1:] if "order_item" in p.split("\n")[0]]
    assert item_reads and all("order_item_product_price" not in r for r in item_reads)


def test_merge_reads_the_bucketed_table_without_shuffling_it(spark, data_root):
    from docfold.operators import warehouse as wh
    from docfold.plans import ingest
    folder = str(data_root / "sf0.01")
    db = ingest.new_warehouse(spark, "plan", bucketed=True)
    wh.overwrite(spark, tbl.read_warehouse_snapshot(spark, folder)["orders"], db, "orders")
    source = ingest.load_rows(tbl.read_documents_table(spark, folder))["orders"]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _formatted(wh.merged_rows(spark.table(wh.qualified(db, "orders")), source, "order_id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    scans = [p for p in plan.split("\n(") if p.split(")", 1)[1].strip().startswith("Scan parquet spark_catalog")]
    assert scans and all("Bucketed: true" in p for p in scans)


def test_postings_of_fingerprints_are_never_broadcast(spark):
    from docfold.llm import simhash
    nodes = spark.range(100).selectExpr("id AS node", "xxhash64(id) AS fingerprint")
    plan = _formatted(simhash.fingerprint_links(nodes))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_nesting_wide_rows_takes_one_shuffle(spark):
    from docfold.operators.nest import nest_items, nest_orders
    columns = ", ".join(f"CAST(id AS {f.dataType.simpleString()}) AS {f.name}" for s in RETAIL.schemas.values() for f in s.fields)
    docs = nest_orders(nest_items(spark.range(9).selectExpr(*columns.split(", "))))
    assert docs._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def _arrays_shuffled(df) -> bool:
    """Whether arrays are collected before a shuffle, so that partly built ones travel."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("\n")
    return any("Exchange" in above and "partial_collect_list" in below for above, below in zip(plan, plan[1:]))


def _dumps(spark):
    """Empty dumps: enough to plan with."""
    return {name: spark.createDataFrame([], RETAIL.schemas[name]) for name in RETAIL.schemas}


def test_nesting_shuffles_plain_rows(spark):
    tables = {name: rows.repartition(3) for name, rows in _dumps(spark).items()}
    assert not _arrays_shuffled(build_documents(tables))


def test_items_are_nested_in_partitions_that_are_not_merged(spark):
    shuffles = [p.split("\n")[0] for p in _formatted(build_documents(_dumps(spark))).split("Arguments: hashpartitioning(")[1:]]
    fixed = [s for s in shuffles if "REPARTITION_BY_NUM" in s]
    assert len(fixed) == 1 and fixed[0].startswith("order_item_order_id")
