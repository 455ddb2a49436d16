"""The pipeline's steps on a small hierarchy declared by the caller: bus lines, trips and stops.

All rows are made up for these tests.
"""

from __future__ import annotations

import json

import pytest

from docfold.model import Hierarchy, Level
from docfold.operators import warehouse as wh
from docfold.operators.nest import nest_tables
from docfold.operators.unnest import split_documents
from docfold.plans import ingest
from docfold.sources import json_files

BUSES = Hierarchy(levels=(
    Level("lines", "line_id", ("line_id", "line_name")),
    Level("trips", "trip_id", ("trip_id", "trip_line_id"), parent_key="trip_line_id", array="trips"),
    Level("stops", "stop_id", ("stop_id", "stop_trip_id", "place"), parent_key="stop_trip_id", array="stops"),
))


@pytest.fixture()
def buses(spark):
    return {
        "lines": spark.createDataFrame([(1, "harbour"), (2, "airport"), (3, "night")], "line_id bigint, line_name string"),
        "trips": spark.createDataFrame([(11, 1), (12, 1), (21, 2), (99, None)], "trip_id bigint, trip_line_id bigint"),
        "stops": spark.createDataFrame([(7, 11, "quay"), (5, 11, "mill"), (6, 21, "gate"), (8, 70, "lost")],
                                       "stop_id bigint, stop_trip_id bigint, place string"),
    }


def test_tables_nest_in_key_order_and_split_back(buses):
    docs = nest_tables(buses, BUSES)
    line = docs.where("line_id = 1").first()
    assert [(t["trip_id"], [s["place"] for s in t["stops"]]) for t in line["trips"]] == [(11, ["mill", "quay"]), (12, [None])]
    back = split_documents(docs, BUSES, drop="any")
    assert {tuple(r) for r in back["stops"].collect()} == {(7, 11, "quay"), (5, 11, "mill"), (6, 21, "gate")}


def test_documents_in_a_pretty_printed_file_read_back_nested(spark, tmp_path):
    docs = [{"line_id": k, "trips": [{"trip_id": 10 * k, "stops": [{"place": "a"}, {"place": "b"}]}]} for k in (4, 5)]
    (tmp_path / "docs.json").write_text(json.dumps(docs, indent=1))
    rows = json_files.read_json_arrays(spark, str(tmp_path)).collect()
    assert sorted((r["line_id"], r["trips"][0]["stops"][1]["place"]) for r in rows) == [(4, "b"), (5, "b")]


ORDERS = "order_id bigint, order_customer_id bigint, order_date string, order_status string"


@pytest.mark.parametrize("format", ["orc", "csv"])
def test_load_keeps_the_format_of_a_table(spark, format):
    db = ingest.new_warehouse(spark, "formats")
    spark.sql(f"CREATE TABLE {wh.qualified(db, 'kept')} ({ORDERS.replace(' bigint', ' BIGINT')}) USING {format}")
    for load in ([(1, 2, "d", "s"), (3, 4, "e", "t")], [(5, 6, "f", "u")]):
        wh.overwrite(spark, spark.createDataFrame(load, ORDERS), db, "kept")
        assert sorted(map(tuple, spark.table(wh.qualified(db, "kept")).collect())) == load


def test_failed_load_leaves_all_tables_as_they_were(spark, data_root):
    db = ingest.new_warehouse(spark, "failed")
    docs = spark.read.parquet(str(data_root / "sf0.001" / "customer_docs.parquet"))
    ingest.ingest(spark, docs.limit(20), db)
    before = {t: sorted(map(str, spark.table(wh.qualified(db, t)).collect())) for t in ("customers", "orders", "order_items")}
    from pyspark.sql import functions as F
    too_large = docs.withColumn("orders", F.transform("orders", lambda o: o.withField("order_items", F.transform(
        o["order_items"], lambda i: i.withField("order_item_quantity", F.lit(1 << 40))))))
    with pytest.raises(Exception, match="out of int range"):
        ingest.ingest(spark, too_large, db)
    assert before == {t: sorted(map(str, spark.table(wh.qualified(db, t)).collect())) for t in before}
