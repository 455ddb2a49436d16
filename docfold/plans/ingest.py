"""Ingest: unfold received documents into the three warehouse tables.

Each level is read straight from the documents (``split_documents``): customers are
the distinct root rows, orders the distinct order elements without NULL fields, and
order items the distinct item elements without NULL or NaN fields (items of dropped
orders still load). Values are then bound to the warehouse tables by name and
narrowed (double to float, bigint to int; an int overflow fails the load).

Before anything is written, every target column must exist in the documents at its
level with a convertible type. Loads replace each table's rows (``overwrite``), merge
on the key (``upsert``), or add only new keys (``append_new``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold import model, runtime
from docfold.operators import ranges
from docfold.operators import warehouse as wh
from docfold.operators.unnest import level_schema, split_documents
from docfold.sources import tables as tbl

# Implicit narrowing a load accepts: (document type, table type).
NARROWING = {("bigint", "int"), ("double", "float")}

ENTITY_TABLES = ("customers", "orders", "order_items")


def schema_check(docs_schema: T.StructType, hierarchy=model.RETAIL,
                 targets: dict[str, T.StructType] = model.WAREHOUSE_SCHEMAS) -> list[tuple]:
    """(table, column, expected, found, status) for every target column.

    ``status`` is 'missing' when the documents lack the field at its level, 'ok'
    when the types are equal or differ only by narrowing, else 'incompatible'.
    """
    rows = []
    for depth, lv in enumerate(hierarchy.levels):
        st = level_schema(docs_schema, hierarchy, depth)
        for f in targets[lv.name].fields:
            expected = f.dataType.simpleString()
            present = st is not None and f.name in st.fieldNames()
            found = st[f.name].dataType.simpleString() if present else None
            if found is None:
                status = "missing"
            elif found == expected or (found, expected) in NARROWING:
                status = "ok"
            else:
                status = "incompatible"
            rows.append((lv.name, f.name, expected, found, status))
    return rows


def check_targets(docs: DataFrame, hierarchy=model.RETAIL,
                  targets: dict[str, T.StructType] = model.WAREHOUSE_SCHEMAS) -> None:
    """Raise before any write unless every target column is present and convertible."""
    bad = [r for r in schema_check(docs.schema, hierarchy, targets) if r[4] != "ok"]
    if bad:
        raise ValueError("documents do not fit the warehouse tables: " +
                         "; ".join(f"{t}.{c}: {s} (found {fd}, expected {e})"
                                   for t, c, e, fd, s in bad))


def split_for_load(docs: DataFrame, hierarchy=model.RETAIL, *, drop: str = "any",
                   stored: bool = False) -> dict[str, DataFrame]:
    """Distinct, NULL-filtered rows per entity, still in document types."""
    return split_documents(docs, hierarchy, drop=drop, stored=stored)


def load_rows(docs: DataFrame, hierarchy=model.RETAIL,
              targets: dict[str, T.StructType] = model.WAREHOUSE_SCHEMAS, *,
              drop: str = "any") -> dict[str, DataFrame]:
    """The rows an ingest loads, per entity, narrowed to the table types."""
    check_targets(docs, hierarchy, targets)
    return {e: wh.conform(df, targets[e]) for e, df in split_for_load(docs, hierarchy, drop=drop).items()}


@dataclass
class IngestResult:
    """The loaded database and row counts per (stage, entity)."""

    database: str
    counts: dict = field(default_factory=dict)

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(s, e, int(n)) for (s, e), n in self.counts.items()]
        return spark.createDataFrame(rows, "stage string, entity string, n_rows bigint")


def _each(spark: SparkSession, tables: Iterable[str], load: Callable) -> dict:
    """The result of ``load`` for every table. The loads run side by side, so that the last
    tasks of one leave no executor idle."""
    tables = list(tables)
    with ThreadPoolExecutor(max(1, len(tables))) as threads:
        return dict(zip(tables, threads.map(inheritable_thread_target(spark)(load), tables)))


def ingest(spark: SparkSession, docs: DataFrame, database: str, hierarchy=model.RETAIL, *,
           mode: str = "overwrite", drop: str = "any",
           keys: dict[str, str] | None = None, stored: bool = False) -> IngestResult:
    """Load documents into the tables of ``database`` (which must exist).

    ``mode`` is 'overwrite' (each table's rows are replaced) or 'upsert' (merged on
    each level's key; raises ``MergeConflict`` before any write when a target row
    matches several source rows). ``stored`` documents come straight from files, and are
    read more than once rather than shuffled whole.
    """
    targets = {lv.name: ranges.contents(spark, database, lv.name).schema for lv in hierarchy.levels}
    check_targets(docs, hierarchy, targets)
    doc_obs = Observation("documents_read")
    # Documents are counted in the pass over their own columns only: an observation
    # below the other splits would make them read every nested field.
    split = split_for_load(docs, hierarchy, drop=drop, stored=stored)
    root = hierarchy.root.name
    split[root] = split_for_load(docs.observe(doc_obs, F.count(F.lit(1)).alias("n")), hierarchy, drop=drop)[root]
    result = IngestResult(database)
    keys = keys or {lv.name: lv.key for lv in hierarchy.levels}
    if mode == "overwrite":
        # New versions of all tables are written before any table is switched to its own, so a
        # load that fails leaves them as they were. Tables with partitions follow.
        observed = {e: Observation(f"split_{e}") for e in split}
        rows = {e: r.observe(observed[e], F.count(F.lit(1)).alias("n")) for e, r in split.items()}
        versioned = [e for e in rows if wh.is_versioned(spark, database, e)]
        wh.point_tables_at(spark, database, _each(spark, versioned, lambda e: wh.write_table_version(
            spark, wh.conform(rows[e], targets[e]), database, e)))
        for entity in rows.keys() - versioned:
            wh.overwrite(spark, rows[entity], database, entity)
        result.counts |= {("split", e): obs.get["n"] for e, obs in observed.items()}
    elif mode == "upsert" and all(ranges.layout(spark, database, e) for e in split):
        merges = list(_each(spark, split, lambda e: ranges.prepare_merge(spark, split[e], database, e)).values())
        ranges.apply_merges(spark, database, merges)
        result.counts |= {("inserted", m.table): m.counts.inserted for m in merges}
        result.counts |= {("updated", m.table): m.counts.updated for m in merges}
    elif mode == "upsert":
        # Every table's merged version is written first; the tables are switched over
        # only if no table has a conflict, so the load is all or nothing.
        prepared = _each(spark, split, lambda e: wh.prepare_upsert(spark, split[e], database, e, keys[e]))
        clashes = [e for e, p in prepared.items() if p.conflicts]
        if clashes:
            raise wh.MergeConflict(f"{', '.join(clashes)}: a target row matches several source rows")
        wh.point_tables_at(spark, database, {e: p.version for e, p in prepared.items()})
        for entity, p in prepared.items():
            result.counts[("inserted", entity)] = p.counts.inserted
            result.counts[("updated", entity)] = p.counts.updated
    else:
        raise ValueError("mode must be 'overwrite' or 'upsert'")
    result.counts[("documents", hierarchy.root.name)] = doc_obs.get["n"]
    for lv in hierarchy.levels:
        result.counts[("loaded", lv.name)] = spark.table(wh.qualified(database, lv.name)).count()
    return result


def warehouse_contents(spark: SparkSession, database: str,
                       schemas: dict[str, T.StructType] = model.WAREHOUSE_SCHEMAS) -> DataFrame:
    """All three tables stacked and tagged by entity."""
    frames = {e: ranges.contents(spark, database, e) for e in schemas}
    return wh.tagged_union(frames, schemas)


def new_warehouse(spark: SparkSession, purpose: str, *, bucketed: bool = False,
                  buckets: int | None = None) -> str:
    """Provision an empty warehouse database in a fresh shared folder.

    With ``bucketed``, each table is bucketed and sorted by its key (as many buckets
    as shuffle partitions unless ``buckets`` says otherwise): merges and anti joins on
    the key then read the table co-partitioned instead of shuffling it, at the price
    of hash-partitioning each full load by key. Tables that are only ever replaced
    whole gain nothing from it.
    """
    db = runtime.unique_name(f"wh_{purpose}")
    bucket_by = {lv.name: lv.key for lv in model.RETAIL.levels} if bucketed else None
    wh.provision(spark, db, runtime.run_folder(spark, f"warehouse-{purpose}"),
                 bucket_by=bucket_by, buckets=buckets)
    return db


def seed_warehouse(spark: SparkSession, database: str, current: dict[str, DataFrame]) -> None:
    """Load the warehouse's current rows (a snapshot) into ``database``'s tables."""
    _each(spark, current, lambda e: wh.overwrite(spark, current[e], database, e))


def merge_warehouse(spark: SparkSession, purpose: str, current: dict[str, DataFrame], *,
                    range_width: int = 100_000) -> str:
    """A new warehouse with the given rows, in tables that merges rewrite by ranges of their key."""
    db = runtime.unique_name(f"wh_{purpose}")
    ranges.provision(spark, db, runtime.run_folder(spark, f"warehouse-{purpose}"),
                     {e: model.WAREHOUSE_SCHEMAS[e] for e in current}, {e: model.RETAIL.level(e).key for e in current}, range_width)
    _each(spark, current, lambda e: ranges.append(spark, current[e], db, e))
    return db


def run_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the received documents into a fresh warehouse; return its tables."""
    db = new_warehouse(spark, "ingest")
    ingest(spark, tbl.read_documents_table(spark, tables_dir), db)
    return warehouse_contents(spark, db)


def run_ingest_into_text_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the received documents into tables of delimited text that hold the current rows."""
    db = runtime.unique_name("wh_text")
    wh.provision(spark, db, runtime.run_folder(spark, "warehouse-text"), storage=wh.TEXT_STORAGE)
    seed_warehouse(spark, db, tbl.read_warehouse_snapshot(spark, tables_dir))
    ingest(spark, tbl.read_documents_table(spark, tables_dir), db)
    return warehouse_contents(spark, db)


def run_ingest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the received documents into the current warehouse tables by key.

    When a target row matches several source rows the merge is refused and the
    tables keep their current rows.
    """
    db = merge_warehouse(spark, "upsert", tbl.read_warehouse_snapshot(spark, tables_dir))
    try:
        ingest(spark, tbl.read_documents_table(spark, tables_dir), db, mode="upsert")
    except wh.MergeConflict:
        pass
    return warehouse_contents(spark, db)


def _upsert_one(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    current = tbl.read_warehouse_snapshot(spark, tables_dir)
    db = merge_warehouse(spark, f"upsert_{entity}", {entity: current[entity]})
    source = load_rows(tbl.read_documents_table(spark, tables_dir))[entity]
    try:
        ranges.apply_merges(spark, db, [ranges.prepare_merge(spark, source, db, entity)])
    except wh.MergeConflict:
        pass
    return ranges.contents(spark, db, entity)


def run_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the documents' orders into the current orders table on order_id."""
    return _upsert_one(spark, tables_dir, "orders")


def run_upsert_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the documents' customers into the current customers table on customer_id."""
    return _upsert_one(spark, tables_dir, "customers")


def run_upsert_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the documents' items into the current order items table on order_item_id."""
    return _upsert_one(spark, tables_dir, "order_items")


def run_append_new_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append complete, distinct dump orders whose order_id the table lacks.

    The append runs twice; the second run adds nothing, as a rerun must not.
    """
    from docfold.operators.unnest import drop_rows
    db = new_warehouse(spark, "append", bucketed=True)
    wh.overwrite(spark, tbl.read_warehouse_snapshot(spark, tables_dir)["orders"], db, "orders")
    source = drop_rows(tbl.read_dumps(spark, tables_dir)["orders"], "any").distinct()
    for _ in range(2):
        wh.append_new(spark, source, db, "orders", "order_id")
    return spark.table(wh.qualified(db, "orders"))


def run_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidate the dumps, then ingest the written documents into a fresh warehouse."""
    from docfold.plans.consolidate import consolidate
    from docfold.sources.parquet_files import read_documents
    docs_path = runtime.run_folder(spark, "round-trip-documents")
    consolidate(tbl.read_dumps(spark, tables_dir), docs_path)
    db = new_warehouse(spark, "round_trip")
    ingest(spark, read_documents(spark, docs_path), db)
    return warehouse_contents(spark, db)


def run_stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at every stage of consolidate followed by ingest."""
    from docfold.plans.consolidate import consolidate
    from docfold.sources.parquet_files import read_documents
    docs_path = runtime.run_folder(spark, "stage-count-documents")
    cres = consolidate(tbl.read_dumps(spark, tables_dir), docs_path)
    db = new_warehouse(spark, "stage_counts")
    ires = ingest(spark, read_documents(spark, docs_path), db)
    rows = [(s, e, int(n)) for (s, e), n in cres.counts.items()]
    rows += [(s, e, int(n)) for (s, e), n in ires.counts.items() if s in ("split", "loaded")]
    return spark.createDataFrame(rows, "stage string, entity string, n_rows bigint")


def run_target_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the received documents' fields with the warehouse columns."""
    docs = tbl.read_documents_table(spark, tables_dir)
    return spark.createDataFrame(
        schema_check(docs.schema),
        "table_name string, column_name string, expected_type string, found_type string, status string")


def run_provision_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset a warehouse database holding the current tables, then describe it.

    The database is first filled with the current warehouse rows, so the reset
    demonstrably drops existing tables before creating the three empty targets.
    """
    db = runtime.unique_name("wh_provision")
    location = runtime.run_folder(spark, "warehouse-provision")
    wh.provision(spark, db, location)
    seed_warehouse(spark, db, tbl.read_warehouse_snapshot(spark, tables_dir))
    wh.provision(spark, db, location + "-reset")
    return wh.describe_tables(spark, db, list(ENTITY_TABLES))


def change_set(source: dict[str, DataFrame], target: dict[str, DataFrame],
               hierarchy=model.RETAIL) -> DataFrame:
    """Classify each key per entity: insert, update, unchanged or target_only.

    Rows are compared as sets per key (NULL equals NULL). Both steps are grouped
    aggregations with map-side partial aggregation, so repeated rows collapse before
    they are shuffled and a key with many rows never lands in one task whole.
    """
    out = None
    for lv in hierarchy.levels:
        cols = target[lv.name].columns
        s = source[lv.name].select(*cols).withColumn("__s", F.lit(1)).withColumn("__t", F.lit(0))
        t = target[lv.name].select(*cols).withColumn("__s", F.lit(0)).withColumn("__t", F.lit(1))
        both = s.unionByName(t).where(F.col(lv.key).isNotNull())
        per_row = both.groupBy(*cols).agg(F.max("__s").alias("s"), F.max("__t").alias("t"))
        per_key = per_row.groupBy(lv.key).agg(
            F.max("s").alias("in_s"), F.max("t").alias("in_t"),
            F.min(F.col("s") * F.col("t")).alias("all_both"))
        change = (F.when(F.col("in_t") == 0, "insert")
                  .when(F.col("in_s") == 0, "target_only")
                  .when(F.col("all_both") == 1, "unchanged")
                  .otherwise("update"))
        part = per_key.select(F.lit(lv.name).alias("entity"), F.col(lv.key).alias("key_value"),
                              change.alias("change"))
        out = part if out is None else out.unionByName(part)
    return out


def run_warehouse_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an upsert of the received documents would change in the warehouse."""
    source = load_rows(tbl.read_documents_table(spark, tables_dir))
    target = tbl.read_warehouse_snapshot(spark, tables_dir)
    return change_set(source, {e: df.distinct() for e, df in target.items()})


def run_accumulate_sender_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each sender's load side by side: loads replace only their own partition.

    The tables carry a ``sender`` partition column and each load replaces one partition, so
    loading one sender's batch never erases another's. The current warehouse rows are loaded
    as sender 'warehouse', the received documents as sender 'documents'; the documents are
    then loaded a second time, which replaces only the first load.
    """
    schemas = {e: T.StructType(s.fields + [T.StructField("sender", T.StringType())])
               for e, s in model.WAREHOUSE_SCHEMAS.items()}
    db = runtime.unique_name("wh_senders")
    wh.provision(spark, db, runtime.run_folder(spark, "warehouse-senders"), schemas,
                 partition_by=("sender",))
    batches = [("warehouse", tbl.read_warehouse_snapshot(spark, tables_dir))]
    docs_rows = load_rows(tbl.read_documents_table(spark, tables_dir))
    batches += [("documents", docs_rows), ("documents", docs_rows)]
    for sender, frames in batches:
        for entity, df in frames.items():
            wh.overwrite_partition(spark, df, db, entity, sender)
    frames = {e: spark.table(wh.qualified(db, e)) for e in schemas}
    result = None
    all_cols = [f for s in model.WAREHOUSE_SCHEMAS.values() for f in s.fields]
    for e, df in frames.items():
        own = set(df.columns)
        part = df.select(F.col("sender"), F.lit(e).alias("entity"), *[
            (F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in all_cols])
        result = part if result is None else result.unionByName(part)
    return result


# DuckDB statements of what the jobs above leave in the warehouse, over the tables as views.

# Rows an ingest of customer_docs loads: src_c, src_o and src_i (items narrowed).
INGEST_ROWS_CTE_SQL = """
WITH src_c AS (SELECT DISTINCT customer_id, customer_fname, customer_lname, customer_email,
                      customer_password, customer_street, customer_city, customer_state, customer_zipcode
               FROM customer_docs),
doc_o AS (SELECT unnest(orders) AS o FROM customer_docs),
src_o AS (SELECT DISTINCT o.order_id, o.order_customer_id, o.order_date, o.order_status FROM doc_o
          WHERE o.order_id IS NOT NULL AND o.order_customer_id IS NOT NULL AND o.order_date IS NOT NULL
            AND o.order_status IS NOT NULL),
doc_i AS (SELECT unnest(o.order_items) AS i FROM doc_o),
raw_i AS (SELECT DISTINCT i.order_item_id, i.order_item_order_id, i.order_item_product_id,
                 i.order_item_product_price, i.order_item_quantity, i.order_item_subtotal FROM doc_i
          WHERE i.order_item_id IS NOT NULL AND i.order_item_order_id IS NOT NULL
            AND i.order_item_product_id IS NOT NULL AND i.order_item_product_price IS NOT NULL
            AND NOT isnan(i.order_item_product_price) AND i.order_item_quantity IS NOT NULL
            AND i.order_item_subtotal IS NOT NULL AND NOT isnan(i.order_item_subtotal)),
src_i AS (SELECT order_item_id, order_item_order_id, order_item_product_id,
                 CAST(order_item_product_price AS FLOAT) AS order_item_product_price,
                 CAST(order_item_quantity AS INTEGER) AS order_item_quantity,
                 CAST(order_item_subtotal AS FLOAT) AS order_item_subtotal FROM raw_i)
"""

# The three tables t_c, t_o and t_i stacked and tagged by entity.
TAGGED_TABLES_SQL = """
SELECT 'customers' AS entity, customer_id, customer_fname, customer_lname, customer_email,
       customer_password, customer_street, customer_city, customer_state, customer_zipcode,
       NULL::BIGINT AS order_id, NULL::BIGINT AS order_customer_id, NULL::VARCHAR AS order_date,
       NULL::VARCHAR AS order_status, NULL::BIGINT AS order_item_id, NULL::BIGINT AS order_item_order_id,
       NULL::BIGINT AS order_item_product_id, NULL::FLOAT AS order_item_product_price,
       NULL::INTEGER AS order_item_quantity, NULL::FLOAT AS order_item_subtotal
FROM t_c
UNION ALL
SELECT 'orders', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       order_id, order_customer_id, order_date, order_status, NULL, NULL, NULL, NULL, NULL, NULL
FROM t_o
UNION ALL
SELECT 'order_items', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       order_item_id, order_item_order_id, order_item_product_id, order_item_product_price,
       order_item_quantity, order_item_subtotal
FROM t_i
"""

INGEST_SQL = INGEST_ROWS_CTE_SQL + """,
t_c AS (SELECT * FROM src_c), t_o AS (SELECT * FROM src_o), t_i AS (SELECT * FROM src_i)
""" + TAGGED_TABLES_SQL

# Each sender's rows side by side.
SENDER_LOADS_SQL = f"""
SELECT 'documents' AS sender, * FROM ({INGEST_SQL})
UNION ALL
SELECT 'warehouse', * FROM (
WITH t_c AS (SELECT * FROM wh_customers), t_o AS (SELECT * FROM wh_orders), t_i AS (SELECT * FROM wh_order_items)
{TAGGED_TABLES_SQL})
"""

ROUND_TRIP_SQL = """
WITH ro AS (SELECT * FROM shop_orders
            WHERE order_customer_id IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)),
t_c AS (SELECT DISTINCT * FROM shop_customers),
t_o AS (SELECT DISTINCT * FROM ro WHERE order_id IS NOT NULL AND order_customer_id IS NOT NULL
          AND order_date IS NOT NULL AND order_status IS NOT NULL),
raw_i AS (SELECT DISTINCT * FROM shop_order_items
          WHERE order_item_order_id IN (SELECT order_id FROM ro WHERE order_id IS NOT NULL)
            AND order_item_id IS NOT NULL AND order_item_product_id IS NOT NULL
            AND order_item_product_price IS NOT NULL AND NOT isnan(order_item_product_price)
            AND order_item_quantity IS NOT NULL AND order_item_subtotal IS NOT NULL
            AND NOT isnan(order_item_subtotal)),
t_i AS (SELECT order_item_id, order_item_order_id, order_item_product_id,
               CAST(order_item_product_price AS FLOAT) AS order_item_product_price,
               CAST(order_item_quantity AS INTEGER) AS order_item_quantity,
               CAST(order_item_subtotal AS FLOAT) AS order_item_subtotal FROM raw_i)
""" + TAGGED_TABLES_SQL

# Upsert of src_x into wh_x on key, refused (table unchanged) when a target row
# matches several source rows. Placeholders: {t} target table, {s} source, {k} key,
# {set} the non-key columns taken from the source when matched.
_UPSERT_TEMPLATE_SQL = """
{name}_bad AS (SELECT count(*) > 0 AS x FROM
                 (SELECT {k} FROM {s} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1) d
               WHERE {k} IN (SELECT {k} FROM {t} WHERE {k} IS NOT NULL)),
{name}_merged AS (SELECT t.{k}, {set} FROM {t} t LEFT JOIN {s} s ON s.{k} = t.{k}
                  UNION ALL
                  SELECT * FROM {s} WHERE {k} IS NULL OR {k} NOT IN (SELECT {k} FROM {t} WHERE {k} IS NOT NULL))
"""


def _upsert_cte(name: str, target: str, source: str, key: str, columns: list[str]) -> str:
    sets = ", ".join(f"CASE WHEN s.{key} IS NULL THEN t.{c} ELSE s.{c} END AS {c}"
                     for c in columns if c != key)
    return (_UPSERT_TEMPLATE_SQL.replace("{name}", name).replace("{t}", target).replace("{s}", source)
            .replace("{k}", key).replace("{set}", sets))


_C_COLS = list(model.CUSTOMERS_SCHEMA.fieldNames())
_O_COLS = list(model.ORDERS_SCHEMA.fieldNames())
_I_COLS = list(model.ORDER_ITEMS_SCHEMA.fieldNames())

TABLE_UPSERT_SQL = (INGEST_ROWS_CTE_SQL + "," + _upsert_cte("o", "wh_orders", "src_o", "order_id", _O_COLS)
                    + """
SELECT * FROM o_merged WHERE NOT (SELECT x FROM o_bad)
UNION ALL SELECT * FROM wh_orders WHERE (SELECT x FROM o_bad)
""")

UPSERT_CUSTOMERS_SQL = (INGEST_ROWS_CTE_SQL + ","
                        + _upsert_cte("c", "wh_customers", "src_c", "customer_id", _C_COLS) + """
SELECT * FROM c_merged WHERE NOT (SELECT x FROM c_bad)
UNION ALL SELECT * FROM wh_customers WHERE (SELECT x FROM c_bad)
""")

UPSERT_ORDER_ITEMS_SQL = (INGEST_ROWS_CTE_SQL + ","
                          + _upsert_cte("i", "wh_order_items", "src_i", "order_item_id", _I_COLS) + """
SELECT * FROM i_merged WHERE NOT (SELECT x FROM i_bad)
UNION ALL SELECT * FROM wh_order_items WHERE (SELECT x FROM i_bad)
""")

INGEST_UPSERT_SQL = (INGEST_ROWS_CTE_SQL + ","
                     + _upsert_cte("c", "wh_customers", "src_c", "customer_id", _C_COLS) + ","
                     + _upsert_cte("o", "wh_orders", "src_o", "order_id", _O_COLS) + ","
                     + _upsert_cte("i", "wh_order_items", "src_i", "order_item_id", _I_COLS) + """,
any_bad AS (SELECT (SELECT x FROM c_bad) OR (SELECT x FROM o_bad) OR (SELECT x FROM i_bad) AS x),
t_c AS (SELECT * FROM c_merged WHERE NOT (SELECT x FROM any_bad)
        UNION ALL SELECT * FROM wh_customers WHERE (SELECT x FROM any_bad)),
t_o AS (SELECT * FROM o_merged WHERE NOT (SELECT x FROM any_bad)
        UNION ALL SELECT * FROM wh_orders WHERE (SELECT x FROM any_bad)),
t_i AS (SELECT * FROM i_merged WHERE NOT (SELECT x FROM any_bad)
        UNION ALL SELECT * FROM wh_order_items WHERE (SELECT x FROM any_bad))
""" + TAGGED_TABLES_SQL)

APPEND_NEW_ORDERS_SQL = """
SELECT * FROM wh_orders
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM shop_orders
               WHERE order_id IS NOT NULL AND order_customer_id IS NOT NULL AND order_date IS NOT NULL
                 AND order_status IS NOT NULL)
WHERE order_id NOT IN (SELECT order_id FROM wh_orders WHERE order_id IS NOT NULL)
"""


def _change_cte(name: str, source: str, target: str, key: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"""
{name}_u AS (SELECT {cols}, 1 AS s, 0 AS t FROM {source}
             UNION ALL SELECT {cols}, 0, 1 FROM (SELECT DISTINCT {cols} FROM {target})),
{name}_r AS (SELECT {key} AS k, max(s) AS s, max(t) AS t FROM {name}_u WHERE {key} IS NOT NULL
             GROUP BY {cols}),
{name}_k AS (SELECT k, CASE WHEN max(t) = 0 THEN 'insert' WHEN max(s) = 0 THEN 'target_only'
                            WHEN min(s * t) = 1 THEN 'unchanged' ELSE 'update' END AS change
             FROM {name}_r GROUP BY k)"""


WAREHOUSE_CHANGE_SET_SQL = (INGEST_ROWS_CTE_SQL + ","
                            + _change_cte("c", "src_c", "wh_customers", "customer_id", _C_COLS) + ","
                            + _change_cte("o", "src_o", "wh_orders", "order_id", _O_COLS) + ","
                            + _change_cte("i", "src_i", "wh_order_items", "order_item_id", _I_COLS) + """
SELECT 'customers' AS entity, k AS key_value, change FROM c_k
UNION ALL SELECT 'orders', k, change FROM o_k
UNION ALL SELECT 'order_items', k, change FROM i_k
""")

STAGE_ROW_COUNTS_SQL = """
WITH rt AS (""" + ROUND_TRIP_SQL + """),
split AS (SELECT entity, count(*) AS n FROM rt GROUP BY entity)
SELECT 'input' AS stage, 'customers' AS entity, count(*)::BIGINT AS n_rows FROM shop_customers
UNION ALL SELECT 'input', 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'input', 'order_items', count(*) FROM shop_order_items
UNION ALL SELECT 'documents', 'customers', count(*) FROM (SELECT DISTINCT * FROM shop_customers)
UNION ALL SELECT 'split', entity, n FROM split
UNION ALL SELECT 'loaded', entity, n FROM split
"""

PROVISION_WAREHOUSE_SQL = """
SELECT * FROM (VALUES
  ('customers', 'customer_id', 1, 'bigint', 0), ('customers', 'customer_fname', 2, 'string', 0),
  ('customers', 'customer_lname', 3, 'string', 0), ('customers', 'customer_email', 4, 'string', 0),
  ('customers', 'customer_password', 5, 'string', 0), ('customers', 'customer_street', 6, 'string', 0),
  ('customers', 'customer_city', 7, 'string', 0), ('customers', 'customer_state', 8, 'string', 0),
  ('customers', 'customer_zipcode', 9, 'string', 0),
  ('orders', 'order_id', 1, 'bigint', 0), ('orders', 'order_customer_id', 2, 'bigint', 0),
  ('orders', 'order_date', 3, 'string', 0), ('orders', 'order_status', 4, 'string', 0),
  ('order_items', 'order_item_id', 1, 'bigint', 0), ('order_items', 'order_item_order_id', 2, 'bigint', 0),
  ('order_items', 'order_item_product_id', 3, 'bigint', 0),
  ('order_items', 'order_item_product_price', 4, 'float', 0),
  ('order_items', 'order_item_quantity', 5, 'int', 0), ('order_items', 'order_item_subtotal', 6, 'float', 0)
) AS t(table_name, column_name, position, data_type, n_rows)
"""
