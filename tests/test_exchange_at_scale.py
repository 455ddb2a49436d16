"""Documents in parts, clustered files and the comparison of copies. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from docfold import model
from docfold.operators import clustering, digests
from docfold.plans import ingest

ITEMS = model.ORDER_ITEMS_SCHEMA


def test_every_difference_between_copies_is_found(spark):
    dice, nan = random.Random(3), float("nan")
    item = lambda k: (k, 1, None, nan if k and k % 5 == 0 else 2.0, 3, None)
    sent = [item(dice.choice([None, dice.randrange(-3000, 3000), 7])) for _ in range(3000)] + [(9000, None, 1, 0.0, 1, 1.0)]
    received = sent[40:-1] + [(9000, None, 1, -0.0, 1, 1.0), (9001, 1, 1, 1.0, 1, 1.0), item(7), item(None)]
    # A value that moves to the next column changes the row.
    received.append((9002, 5, None, 1.0, 1, 1.0))
    sent.append((9002, None, 5, 1.0, 1, 1.0))
    sides = [digests.table_digests(spark.createDataFrame(rows, ITEMS), "order_item_id", (1000, 100, 10)) for rows in (sent, received)]
    got = {r["order_item_id"]: tuple(r)[1:] for r in digests.differing_keys(*sides).collect()}
    held = [defaultdict(Counter), defaultdict(Counter)]
    for rows, by_key in zip((sent, received), held):
        for r in rows:
            by_key[r[0]][str([0.0 if v == 0 and isinstance(v, float) else v for v in r])] += 1
    want = {}
    for k in held[0].keys() | held[1].keys():
        a, b = (sum(h[k].values()) if k in h else 0 for h in held)
        if held[0].get(k) != held[1].get(k):
            want[k] = (a, b, "missing" if not b else "extra" if not a else "changed")
    assert got == want and {None, 9001, 9002} <= got.keys() and 9000 not in got
    assert digests.differing_keys(sides[0], sides[0]).count() == 0
    nothing = digests.table_digests(spark.createDataFrame([], ITEMS), "order_item_id", (1000, 100, 10))
    assert digests.differing_keys(nothing, sides[1]).count() == len(held[1])


def test_a_filter_on_either_column_reads_few_files(spark, tmp_path):
    dice = random.Random(4)
    rows = [(k, k // 3, None if k % 50 == 0 else dice.choice([7, dice.randrange(500)]), 1.0, 1, 1.0) for k in range(20_000)]
    columns = ["order_item_order_id", "order_item_product_id"]
    clustering.write_clustered(spark.createDataFrame(rows, ITEMS), str(tmp_path / "out"), columns)
    assert Counter(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect())) == Counter(rows)
    files = clustering.file_spans(spark, str(tmp_path / "out"), columns).collect()
    assert sum(f["n_rows"] for f in files) == len(rows) and len(files) > 40
    for column, values in ((columns[0], range(0, 6000, 97)), (columns[1], range(20, 500, 9))):
        read = [sum(f[f"min_{column}"] is not None and f[f"min_{column}"] <= v <= f[f"max_{column}"] for f in files) for v in values]
        assert sum(read) / len(read) < len(files) / 3
    clustering.write_clustered(spark.createDataFrame([], ITEMS), str(tmp_path / "empty"), columns)
    assert spark.read.parquet(str(tmp_path / "empty")).count() == 0
