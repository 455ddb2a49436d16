"""Rows that come straight from files are read again rather than shuffled whole.

The small rows are made up for these tests.
"""

from __future__ import annotations

import pytest

from docfold.model import Hierarchy, Level
from docfold.operators.keysets import split_by_keys
from docfold.operators.nest import nest_tables
from docfold.operators.unnest import distinct_rows, distinct_stored_rows, split_documents
from tests.compare import norm

SHELVES = Hierarchy(levels=(
    Level("shelves", "shelf", ("shelf", "room")),
    Level("books", "book", ("book", "book_shelf", "title"), parent_key="book_shelf", array="books"),
    Level("loans", "loan", ("loan", "loan_book"), parent_key="loan_book", array="loans"),
))


def sorted_rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=str)


def shuffled_bytes(df):
    """Size of the rows that all shuffles of ``df`` wrote when it was last computed."""
    def below(plan):
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return below(plan.executedPlan())
        if name.endswith("QueryStageExec"):
            return below(plan.plan())
        own = plan.metrics().apply("dataSize").value() if name == "ShuffleExchangeExec" else 0
        children = plan.children()
        return own + sum(below(children.apply(i)) for i in range(children.size()))
    return below(df._jdf.queryExecution().executedPlan())


@pytest.fixture()
def library(spark):
    """Repeated rows, keys with several versions, keys that are NULL, and children without a parent."""
    return {
        "shelves": spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (None, "c"), (None, "c")], "shelf long, room string"),
        "books": spark.createDataFrame([(10, 1, "x"), (10, 1, "x"), (10, 2, "x"), (11, 1, None), (12, 9, "y"), (12, 9, "y"),
                                        (13, None, "z"), (None, 1, "n"), (None, 1, "n"), (None, 2, "m")],
                                       "book long, book_shelf long, title string"),
        "loans": spark.createDataFrame([(5, 10), (5, 10), (6, 10), (7, 12), (8, None), (9, 99)], "loan long, loan_book long")}


@pytest.mark.parametrize("childless", ["empty", "placeholder", "null"])
def test_stored_tables_nest_and_split_like_others(library, childless):
    plain = nest_tables(library, SHELVES, childless=childless)
    docs = nest_tables(library, SHELVES, childless=childless, stored=True, rare_levels={"loans"})
    assert docs.schema.simpleString() == plain.schema.simpleString() and sorted_rows(docs) == sorted_rows(plain)
    again, once = split_documents(docs, SHELVES, stored=True), split_documents(plain, SHELVES)
    assert {e: sorted_rows(r) for e, r in again.items()} == {e: sorted_rows(r) for e, r in once.items()}


def test_keys_equal_across_types_still_find_their_children(spark, library):
    library["loans"] = library["loans"].selectExpr("loan", "cast(loan_book as int) loan_book")
    docs = nest_tables(library, SHELVES, stored=True, rare_levels={"loans"})
    assert sorted_rows(docs) == sorted_rows(nest_tables(library, SHELVES))


def test_zeros_and_nans_are_equal_keys(spark):
    rows = spark.createDataFrame([(0.0, 1), (-0.0, 1), (float("nan"), 2), (float("nan"), 2), (3.0, 3)], "k double, v long")
    assert distinct_stored_rows(rows, rows.select("k")).count() == distinct_rows(rows).count() == 3


def test_every_row_is_in_one_part_and_no_match_is_missed(spark):
    rows = spark.range(5000).selectExpr("nullif(id, 7) k")
    may_match, others = split_by_keys(rows, "k", rows.where("k % 50 = 0 or k is null"))
    found, rest = ([r.k for r in part.collect()] for part in (may_match, others))
    assert len(found) + len(rest) == 5000 and {None, *range(0, 5000, 50)} <= set(found) and len(found) < 200


@pytest.fixture()
def large_tables(spark):
    """Joins as between tables that are too large to be broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)
