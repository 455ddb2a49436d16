"""Loads into text tables, merges by key range, and scores by rank share. All rows are made up."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from docfold import runtime
from docfold.model import WAREHOUSE_SCHEMAS
from docfold.operators import warehouse as wh
from docfold.operators.ranking import share_scores
from docfold.plans import ingest
from docfold.sources import tables as tbl

HARD = [None, "", " ", '"', '""', "\\", "\\\\", '\\"', ",", "\n", "\r", "\r\n", " a ", "a\\", "\\N", "null", "\0", "#a", "﻿a",
        "漢字", "é", " ", "'", "😀"]


def test_text_tables_keep_every_value(spark):
    db = runtime.unique_name("text")
    schema = spark.createDataFrame([], "note string, id bigint, price float, other string").schema
    wh.provision(spark, db, runtime.run_folder(spark, "text"), {"notes": schema}, storage=wh.TEXT_STORAGE)
    prices = [0.1, 1e-45, 3.4028235e38, math.inf, -0.0, 16777216.0, None]
    rows = [(a, k, prices[k % len(prices)], b) for k, (a, b) in enumerate(itertools.product(HARD, HARD))]
    source = spark.createDataFrame(rows, "note string, id bigint, price double, other string")
    for _ in range(2):
        wh.overwrite(spark, source.repartition(3), db, "notes")
    back = {r["id"]: (r["note"], r["id"], r["price"], r["other"]) for r in spark.table(f"{db}.notes").collect()}
    want = {r[1]: tuple(r) for r in source.withColumn("price", F.col("price").cast("float")).collect()}
    assert back == want
    assert wh._table_details(spark, db, "notes")["Provider"] == "csv"
    # The one text that stands for NULL is refused, and the table stays.
    with pytest.raises(ValueError, match="read back"):
        wh.overwrite(spark, spark.createDataFrame([("￿", 1, 1.0, "")], source.schema), db, "notes")
    assert spark.table(f"{db}.notes").count() == len(rows)


def test_failed_load_leaves_all_text_tables(spark, data_root, monkeypatch):
    folder = str(data_root / "odd")
    db = runtime.unique_name("text")
    wh.provision(spark, db, runtime.run_folder(spark, "text"), storage=wh.TEXT_STORAGE)
    current, docs = tbl.read_warehouse_snapshot(spark, folder), tbl.read_documents_table(spark, folder)
    ingest.seed_warehouse(spark, db, current)
    before = sorted(map(str, ingest.warehouse_contents(spark, db).collect()))
    too_large = docs.withColumn("orders", F.transform("orders", lambda o: o.withField("order_items", F.transform(
        o["order_items"], lambda i: i.withField("order_item_quantity", F.lit(2 ** 40))))))
    with pytest.raises(Exception, match="out of int range"):
        ingest.ingest(spark, too_large, db)
    assert sorted(map(str, ingest.warehouse_contents(spark, db).collect())) == before
    # The same holds if the catalog fails when it has switched some tables already.
    refresh, calls = type(spark.catalog).refreshTable, []

    def failing(catalog, name):
        calls.append(name)
        if len(calls) == 2:
            raise OSError("made to fail")
        return refresh(catalog, name)

    monkeypatch.setattr(type(spark.catalog), "refreshTable", failing)
    with pytest.raises(OSError):
        ingest.ingest(spark, docs, db)
    assert sorted(map(str, ingest.warehouse_contents(spark, db).collect())) == before


@pytest.mark.parametrize("n", [0, 1, 3, 5, 99])
def test_scores_are_rank_shares_rounded_up(spark, n):
    dice = random.Random(n)
    rows = [(dice.choice([None, math.nan, 1.0, 2.0, dice.random()]), dice.randrange(1, 30)) for _ in range(n)]
    got = share_scores(spark.createDataFrame(rows, "a double, b int").repartition(5), {"x": "a", "y": "b"}, 4).collect()
    size = lambda v: -math.inf if v is None else math.inf if v != v else v
    for r in got:
        for score, own, column in ((r["x"], r["a"], 0), (r["y"], r["b"], 1)):
            assert score == math.ceil(4 * sum(size(o[column]) <= size(own) for o in rows) / n)
    assert len(got) == n
