"""Unfold nested documents back into flat rows and entity tables.

* ``explode_children`` and ``flatten_documents`` reproduce the plain unnesting: an
  inner explode per level, so an empty or NULL array drops its parent.
* ``document_rows`` renders documents as flat rows with array sizes and 1-based
  positions, the form used to compare documents; ``outer=True`` keeps parents
  whose arrays are empty or NULL.
* ``split_entities`` splits wide rows into distinct per-entity rows.
* ``split_documents`` reads each level straight from the documents without building
  the wide table: a level's fields are pulled out as arrays of the wanted leaf fields
  only, so Parquet reads just those nested columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.functions.columns import has_map, is_nan_safe, no_null_or_nan, size_or_null
from docfold.model import Hierarchy, RETAIL
from docfold.operators.keysets import split_by_keys

DROP_MODES = ("any", "all", "none")


def _fields(level, source: str) -> list[Column]:
    return [F.col(f"{source}.{c}").alias(c) for c in level.columns]


def explode_children(docs: DataFrame, hierarchy: Hierarchy = RETAIL, *,
                     outer: bool = False) -> DataFrame:
    """One row per element of the root's child array, repeating the root columns.

    The element's fields become columns and its own child array is kept as is.
    """
    root, child = hierarchy.levels[0], hierarchy.levels[1]
    explode = F.explode_outer if outer else F.explode
    out = docs.select(*root.columns, explode(child.array).alias("__e"))
    cols = [*root.columns, *_fields(child, "__e")]
    if len(hierarchy.levels) > 2:
        grand = hierarchy.levels[2]
        cols.append(F.col(f"__e.{grand.array}").alias(grand.array))
    return out.select(*cols)


def flatten_documents(docs: DataFrame, hierarchy: Hierarchy = RETAIL, *,
                      outer: bool = False) -> DataFrame:
    """One wide row per leaf element, with every level's fields as columns."""
    levels = hierarchy.chain()
    explode = F.explode_outer if outer else F.explode
    keep = list(levels[0].columns)
    cur = docs.select(*keep, F.col(levels[1].array).alias("__a"))
    for depth, lv in enumerate(levels[1:], start=1):
        cur = cur.select(*keep, explode("__a").alias("__e"))
        nxt = [*keep, *_fields(lv, "__e")]
        if depth + 1 < len(levels):
            nxt.append(F.col(f"__e.{levels[depth + 1].array}").alias("__a"))
        cur = cur.select(*nxt)
        keep = keep + list(lv.columns)
    return cur


def document_rows(docs: DataFrame, hierarchy: Hierarchy = RETAIL, *, outer: bool = True,
                  types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Documents as flat rows: one per leaf element, with sizes and positions.

    Per level below the root: the array's size (NULL for a NULL array), the
    element's 1-based position and its fields. With ``outer``, an empty or NULL
    array yields one row whose position and fields are NULL; a NULL element counts
    as all fields NULL. ``types`` optionally casts output columns by name.
    """
    levels = hierarchy.chain()
    explode = F.posexplode_outer if outer else F.posexplode
    keep: list[str] = list(levels[0].columns)
    cur = docs.select(*keep, F.col(levels[1].array).alias("__a"))
    for depth, lv in enumerate(levels[1:], start=1):
        cur = cur.select(*keep, size_or_null(F.col("__a")).alias(lv.n_column),
                         explode("__a").alias("__p", "__e"))
        nxt = [*keep, lv.n_column, (F.col("__p") + 1).cast("int").alias(lv.position_column),
               *_fields(lv, "__e")]
        if depth + 1 < len(levels):
            nxt.append(F.col(f"__e.{levels[depth + 1].array}").alias("__a"))
        cur = cur.select(*nxt)
        keep = keep + [lv.n_column, lv.position_column] + list(lv.columns)
    if types:
        cur = cur.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                           for c in cur.columns])
    return cur


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication (NULL equals NULL, NaN equals NaN).

    Rows holding maps cannot go through ``distinct``; they are grouped instead,
    which compares maps regardless of entry order. Both run as a partial
    aggregation on each partition before the shuffle.
    """
    if not has_map(df.schema):
        return df.distinct()
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n")).drop("__n")


def distinct_stored_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """``distinct_rows`` for rows that are read straight from files and mostly differ in their key.

    ``keys`` holds the key column of all rows. Keys are counted first; only rows whose key
    occurs more than once are shuffled whole, as the others have no equal.
    """
    [key] = keys.columns
    repeated = keys.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(key)
    several, single = split_by_keys(df, key, repeated)
    return single.unionByName(distinct_rows(several))


def drop_rows(df: DataFrame, how: str = "any") -> DataFrame:
    """Drop rows holding NULL or NaN in any column (``any``) or in all (``all``)."""
    if how == "none":
        return df
    if how == "any":
        return df.where(no_null_or_nan(df.schema))
    if how == "all":
        has_value = [F.col(f.name).isNotNull() & ~is_nan_safe(F.col(f.name), f.dataType)
                     for f in df.schema.fields]
        return df.where(reduce(lambda a, b: a | b, has_value))
    raise ValueError(f"how must be one of {DROP_MODES}")


def split_entities(wide: DataFrame, hierarchy: Hierarchy = RETAIL, *,
                   drop: str = "any") -> dict[str, DataFrame]:
    """Distinct rows per level from wide rows; NULL/NaN rows dropped below the root."""
    out = {}
    for depth, lv in enumerate(hierarchy.levels):
        rows = distinct_rows(wide.select(*lv.columns))
        out[lv.name] = rows if depth == 0 else drop_rows(rows, drop)
    return out


def level_rows(docs: DataFrame, hierarchy: Hierarchy, depth: int, columns=None) -> DataFrame:
    """Every element of level ``depth`` across all documents, as flat rows of ``columns`` (by default, all).

    Only the level's own leaf fields are extracted (``arrays_zip`` over field
    arrays), so a columnar reader skips the payload of other levels.
    """
    columns = columns or hierarchy.levels[depth].columns
    if depth == 0:
        return docs.select(*columns)
    # Arrays of the level's element structs, one array per parent element.
    first, *below = hierarchy.array_path(depth)
    cur = docs.select(F.col(first).alias("__a"))
    for array in below:
        cur = cur.select(F.explode(F.col("__a")[array]).alias("__a"))
    zipped = F.arrays_zip(*[F.col("__a")[c].alias(c) for c in columns])
    return cur.select(F.inline(zipped)).select(*columns)


def level_schema(docs_schema: T.StructType, hierarchy, depth: int) -> T.StructType | None:
    """The struct type of level ``depth``'s elements inside the documents."""
    st = docs_schema
    for name in hierarchy.array_path(depth):
        if name not in st.fieldNames():
            return None
        dt = st[name].dataType
        if not isinstance(dt, T.ArrayType) or not isinstance(dt.elementType, T.StructType):
            return None
        st = dt.elementType
    return st


def split_documents(docs: DataFrame, hierarchy: Hierarchy = RETAIL, *,
                    drop: str = "any", stored: bool = False) -> dict[str, DataFrame]:
    """Distinct rows per level, read level by level from the documents.

    Unlike ``split_entities`` on wide rows, root rows of documents without
    children are kept, and children of rows dropped for NULLs still load. ``stored`` says that
    the documents come straight from files: levels below the root are then read more than
    once, so that rows without an equal need not be shuffled.
    """
    out = {}
    for depth, lv in enumerate(hierarchy.levels):
        rows = level_rows(docs, hierarchy, depth)
        rows = (distinct_stored_rows(rows, level_rows(docs, hierarchy, depth, [lv.key])) if stored and depth
                else distinct_rows(rows))
        out[lv.name] = rows if depth == 0 else drop_rows(rows, drop)
    return out
