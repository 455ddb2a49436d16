"""Fold flat rows into nested documents.

Two routes produce documents:

* ``nest_tables`` works bottom-up from the normalized tables: each level's rows are
  collected into an array per parent key, and the array is joined onto the parent.
  Parent payloads are never repeated per child and never used as grouping keys, and
  duplicate parent rows do not multiply their children.
* ``nest_wide`` groups already-joined wide rows by every column of the upper levels,
  collecting the lower level into an array. A repeated parent row repeats the
  children beneath it.

Arrays are sorted by the child key (then by the whole element, so the order is fully
deterministic and a recomputed task yields the same bytes). A parent without
children gets one all-NULL placeholder element by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.functions.columns import has_map, placeholder
from docfold.model import Hierarchy, Level, RETAIL
from docfold.operators.keysets import split_by_keys
from docfold.operators.unnest import distinct_rows, distinct_stored_rows

CHILDLESS_MODES = ("placeholder", "empty", "null")


def pack(columns, name: str) -> Column:
    """Pack columns (arrays included) into one struct column."""
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns]).alias(name)


def sorted_collect(element: Column, sort_key: Column, element_type: T.DataType | None = None, *,
                   key_first: bool = False) -> Column:
    """Collect ``element`` values into an array ordered by ``sort_key`` (NULL first).

    Ties on the key fall back to comparing the whole element; with ``key_first`` the key is
    the element's first field, so that comparison alone gives the order. Elements holding maps
    are not orderable; they are sorted with a comparator on the key and then on the
    element's JSON text.
    """
    if element_type is None or not has_map(element_type):
        if key_first:
            return F.sort_array(F.collect_list(element))
        tagged = F.collect_list(F.struct(sort_key.alias("k"), element.alias("v")))
        return F.transform(F.sort_array(tagged), lambda x: x["v"])
    tagged = F.collect_list(F.struct(sort_key.alias("k"), F.to_json(element).alias("t"), element.alias("v")))

    def before(a, b):
        return F.when(a["k"].isNull() & b["k"].isNotNull(), -1) \
            .when(a["k"].isNotNull() & b["k"].isNull(), 1) \
            .when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1) \
            .when(a["t"] < b["t"], -1).when(a["t"] > b["t"], 1).otherwise(0)
    return F.transform(F.array_sort(tagged, before), lambda x: x["v"])


def fill_childless(arr: Column, element_type: T.StructType, childless: str) -> Column:
    """Replace the NULL array of a parent without children."""
    if childless == "placeholder":
        return F.coalesce(arr, F.array(placeholder(element_type)))
    if childless == "empty":
        return F.coalesce(arr, F.filter(F.array(placeholder(element_type)), lambda x: F.lit(False)))
    if childless == "null":
        return arr
    raise ValueError(f"childless must be one of {CHILDLESS_MODES}")


def nest_tables(tables: dict[str, DataFrame], hierarchy: Hierarchy = RETAIL, *,
                childless: str = "placeholder", distinct_levels=None, stored: bool = False, rare_levels=()) -> DataFrame:
    """One document per root row, built bottom-up from normalized tables.

    A level with several kinds of children gets an array for each. ``distinct_levels`` names
    the levels whose identical rows collapse; by default those with children, so repeated
    leaf rows stay. Children whose parent key is NULL or matches no parent are dropped
    (they belong to no document; ``unplaced_rows`` finds them). ``stored`` says that the
    tables come straight from files: they are then read more than once, so that rows without
    an equal are not shuffled to find their repeats. ``rare_levels`` names levels that few of
    their parents have rows of: the other parents are not shuffled to join them.
    """
    if distinct_levels is None:
        distinct_levels = {lv.name for lv in hierarchy.levels if hierarchy.children(lv)}

    def nested(level: Level) -> DataFrame:
        rows = tables[level.name].select(*level.columns)
        if level.name in distinct_levels:
            # Partial aggregation collapses repeated rows before they are shuffled.
            rows = distinct_stored_rows(rows, rows.select(level.key)) if stored else distinct_rows(rows)
        for child in hierarchy.children(level):
            below = nested(child)
            element = F.struct(*below.columns)
            element_type = below.select(element.alias("e")).schema["e"].dataType
            # Plain rows are shuffled, as arrays collected before the shuffle would take more room. Each task
            # sorts them, their arrays and their parents at once. Below the root, where nothing is written yet,
            # the partitions have a fixed number, so that they are not merged into ones that spill.
            number = [] if level == hierarchy.root else [int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))]
            arrays = (below.where(F.col(child.parent_key).isNotNull()).repartition(*number, F.col(child.parent_key))
                      .groupBy(F.col(child.parent_key).alias("__pk"))
                      .agg(sorted_collect(element, F.col(child.key), element_type,
                                          key_first=below.columns[0] == child.key).alias("__arr")))
            columns, barren = rows.columns, None
            parents = tables[child.name].select(child.parent_key)
            # Keys of different types may be equal without having the same hash.
            if child.name in rare_levels and parents.schema[0].dataType == rows.schema[level.key].dataType:
                rows, barren = split_by_keys(rows, level.key, parents)
            # Every join is on the level's key, so its rows are shuffled once for all arrays.
            rows = rows.join(arrays, rows[level.key] == arrays["__pk"], "left")
            if barren is not None:
                rows = rows.unionByName(barren, allowMissingColumns=True)
            rows = rows.select(*columns, fill_childless(F.col("__arr"), element_type, childless).alias(child.array))
        return rows

    return nested(hierarchy.root)


def nest_wide(wide: DataFrame, group_columns: list[str], element_columns: list[str],
              array_name: str, sort_key: str) -> DataFrame:
    """Group wide rows by ``group_columns``; collect the rest into a sorted array.

    NULL equals NULL in the grouping, and every wide row of a group contributes one
    element, so repeated parent rows repeat their children. A row whose element
    columns are all NULL (a parent without children) contributes one all-NULL element.
    """
    element = F.struct(*[F.col(c) for c in element_columns])
    element_type = wide.select(element.alias("e")).schema["e"].dataType
    return (wide.groupBy(*group_columns)
            .agg(sorted_collect(element, F.col(sort_key), element_type,
                                key_first=element_columns[0] == sort_key).alias(array_name)))


def nest_items(wide: DataFrame, hierarchy: Hierarchy = RETAIL) -> DataFrame:
    """Wide customer-order-item rows to one row per customer and order row.

    The rows of a customer row are brought together, so ``nest_orders`` need not move them again.
    """
    cust, order, item = hierarchy.levels
    if hashable := [c for c in cust.columns if not has_map(wide.schema[c].dataType)]:
        wide = wide.repartition(*hashable)
    return nest_wide(wide, [*cust.columns, *order.columns], list(item.columns),
                     item.array, item.key)


def nest_orders(order_rows: DataFrame, hierarchy: Hierarchy = RETAIL) -> DataFrame:
    """Order-level rows (from ``nest_items``) to one document per customer row."""
    cust, order, item = hierarchy.levels
    return nest_wide(order_rows, list(cust.columns), [*order.columns, item.array],
                     order.array, order.key)
