"""Hierarchies that branch, and declared hierarchies against plain nesting in Python.

The small rows are made up for these tests.
"""

from __future__ import annotations

import pytest

from docfold.model import AFTER_SALES, Hierarchy, Level, WAREHOUSE_SCHEMAS
from docfold.operators.nest import nest_tables
from docfold.plans import documents, ingest
from docfold.sources import tables as tbl
from tests.compare import assert_matches_sql, assert_same_rows, norm

SCHOOL = Hierarchy(levels=(
    Level("schools", "school", ("school", "town")),
    Level("classes", "class", ("class", "class_school"), parent_key="class_school", array="classes"),
    Level("pupils", "pupil", ("pupil", "pupil_class"), parent_key="pupil_class", array="pupils"),
    Level("lessons", "lesson", ("lesson", "lesson_class"), parent_key="lesson_class", array="lessons", parent="classes"),
    Level("buses", "bus", ("bus", "bus_school"), parent_key="bus_school", array="buses", parent="schools"),
))


@pytest.fixture()
def school(spark):
    rows = {"schools": [(1, "Au"), (1, "Au"), (2, None)], "classes": [(10, 1), (11, 1), (12, 9), (13, None)],
            "pupils": [(7, 10), (5, 10), (5, 10), (6, 12), (8, None)], "lessons": [(3, 10), (4, 11)], "buses": [(1, 2), (2, 2)]}
    return {lv.name: spark.createDataFrame(rows[lv.name], f"{lv.columns[0]} bigint, {lv.columns[1]} "
                                           + ("string" if lv.name == "schools" else "bigint")) for lv in SCHOOL.levels}


def test_siblings_nest_side_by_side(school):
    docs = nest_tables(school, SCHOOL, childless="empty")
    assert docs.columns == ["school", "town", "classes", "buses"]
    assert sorted(norm(tuple(r)) for r in docs.collect()) == [
        (1, "Au", ((10, 1, ((5, 10), (5, 10), (7, 10)), ((3, 10),)), (11, 1, (), ((4, 11),))), ()),
        (2, None, (), ((1, 2), (2, 2)))]


def nested(tables, hierarchy, level):
    """Documents as tuples, by dictionaries of children."""
    rows = [tuple(r[c] for c in level.columns) for r in tables[level.name]]
    children = hierarchy.children(level)
    if children:
        rows = list(dict.fromkeys(norm(r) for r in rows))
    for child in children:
        at = child.columns.index(child.parent_key)
        by_key = {}
        for row in nested(tables, hierarchy, child):
            by_key.setdefault(row[at], []).append(row)
        order = child.columns.index(child.key)
        null_first = lambda v: (v is not None, v if v is not None else 0) if not isinstance(v, tuple) else (True, str(v))
        for found in by_key.values():
            found.sort(key=lambda r: (null_first(r[order]), [null_first(v) for v in r]))
        key = level.columns.index(level.key)
        rows = [(*r, tuple(by_key.get(r[key], ()) if r[key] is not None else ())) for r in rows]
    return rows


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_declared_hierarchy_nests_as_in_plain_python(spark, data_root, dataset):
    folder = str(data_root / dataset)
    dumps = {e: [r.asDict() for r in df.collect()] for e, df in tbl.read_dumps(spark, folder).items()}
    got = documents.run_nest_declared_hierarchy(spark, folder)
    assert_same_rows([tuple(r) for r in got.collect()], nested(dumps, documents.CONTACTLESS, documents.CONTACTLESS.root), dataset)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_declared_hierarchy_splits_like_an_ingest(spark, data_root, dataset):
    folder = str(data_root / dataset)
    wide = ingest.INGEST_SQL.replace("AS FLOAT", "AS DOUBLE").replace("::FLOAT", "::DOUBLE").replace(
        "AS INTEGER", "AS BIGINT").replace("::INTEGER", "::BIGINT")
    assert_matches_sql(documents.run_unnest_declared_hierarchy(spark, folder), folder, wide, dataset)


def test_schema_check_names_missing_and_unfit_columns(spark, data_root):
    rows = [tuple(r) for r in ingest.run_target_schema_check(spark, str(data_root / "odd")).collect()]
    wide = {"float": "double", "int": "bigint"}
    assert rows == [(e, f.name, t := f.dataType.simpleString(), wide.get(t, t), "ok")
                    for e, schema in WAREHOUSE_SCHEMAS.items() for f in schema.fields]
    docs = tbl.read_documents_table(spark, str(data_root / "odd"))
    changed = docs.drop("customer_city").withColumn("customer_id", docs["customer_id"].cast("string"))
    bad = [r for r in ingest.schema_check(changed.schema) if r[4] != "ok"]
    assert bad == [("customers", "customer_id", "bigint", "string", "incompatible"),
                   ("customers", "customer_city", "string", None, "missing")]
    with pytest.raises(ValueError, match="customer_city: missing"):
        ingest.check_targets(changed)
