"""Warehouse tables: provisioning, conforming, overwrite, upsert and append loads.

Tables lie in a session-catalog database with an explicit location on shared storage,
as Parquet unless they were created in another format (``TEXT_STORAGE`` for delimited
text), which loads keep. Loads bind columns by name, then narrow values to the declared
types (double to float, bigint to int); an integer that does not fit fails the load before
anything is written.

A full replacement never deletes the table's files first: the new rows are written
to a fresh version folder beside the current one, and only when that write has
succeeded is the table pointed at it (``ALTER TABLE ... SET LOCATION``), a single
catalog update. A load that fails (an int overflow, a lost job) leaves the table as it
was, and readers never see a half-written table. Earlier version folders are left for
the operator's retention policy.

Parquet tables have no MERGE, so an upsert computes the merged table as a join and
writes it as a new version in one pass, counting updates, inserts and conflicting
matches as it goes; only a merge without conflicts is switched to.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.model import WAREHOUSE_SCHEMAS

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

#: Delimited text in which every value reads back as it was: fields are quoted, so they may hold
#: delimiters and line breaks, and NULL is a character that no valid text contains. A file is
#: read by one task, as a line break need not end a row; loads write one file a task.
TEXT_STORAGE = r"""USING csv OPTIONS (
    sep ',', quote '"', escape '\\', charToEscapeQuoteEscaping '\\', quoteAll 'true', nullValue '\uffff',
    multiLine 'true', lineSep '\n', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')"""


class MergeConflict(RuntimeError):
    """Several source rows match one target row; nothing was changed."""


def qualified(database: str, table: str) -> str:
    """A quoted database.table name for SQL and the catalog."""
    return f"`{database}`.`{table}`"


def provision(spark: SparkSession, database: str, location: str,
              schemas: dict[str, T.StructType] = WAREHOUSE_SCHEMAS, *,
              partition_by: tuple[str, ...] = (), bucket_by: dict[str, str] | None = None,
              buckets: int | None = None, storage: str = "USING parquet") -> None:
    """Drop ``database`` with all its tables if present, then create it empty.

    Each table is created from its schema under ``location``, in the format that
    ``storage`` names, optionally partitioned, or bucketed and sorted by its key (``bucket_by`` maps a
    table to its key column). A bucketed table is read already hash-partitioned by
    its key, so merges and anti joins on the key shuffle only the other side.
    """
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{location}'")
    for table, schema in schemas.items():
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        layout = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        key = (bucket_by or {}).get(table)
        if key:
            n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            layout += f" CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {n} BUCKETS"
        spark.sql(f"CREATE TABLE {qualified(database, table)} ({cols}) {storage}{layout}")


def describe_tables(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """One row per column of each table: name, 1-based position, type, row count."""
    meta = []
    for t in tables:
        for pos, f in enumerate(spark.table(qualified(database, t)).schema.fields, start=1):
            meta.append((t, f.name, pos, f.dataType.simpleString()))
    meta_df = spark.createDataFrame(
        meta, "table_name string, column_name string, position int, data_type string")
    counts = None
    for t in tables:
        c = spark.table(qualified(database, t)).agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(t).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return meta_df.join(counts, "table_name").select(
        "table_name", "column_name", "position", "data_type", "n_rows")


def narrow(col: Column, src: T.DataType, dst: T.DataType, name: str) -> Column:
    """Cast to the table type; integers out of range raise instead of wrapping."""
    if isinstance(dst, T.IntegerType) and isinstance(src, (T.LongType, T.DecimalType)):
        ok = col.isNull() | col.between(INT_MIN, INT_MAX)
        return F.when(ok, col.cast(dst)).otherwise(
            F.raise_error(F.concat(F.lit(f"value out of int range for {name}: "),
                                   col.cast("string")))).cast(dst)
    if src == dst:
        return col
    return col.cast(dst)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to a table schema by column name and narrow its types.

    Extra columns are ignored; a missing one raises before any work runs.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"source lacks target columns {missing}")
    src = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[narrow(F.col(f.name), src[f.name], f.dataType, f.name).alias(f.name)
                       for f in schema.fields])


def partition_columns(spark: SparkSession, database: str, table: str) -> list[str]:
    """Names of the table's partition columns (empty when unpartitioned)."""
    return [c.name for c in spark.catalog.listColumns(f"{database}.{table}") if c.isPartition]


def _table_details(spark: SparkSession, database: str, table: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}") \
        .where(F.col("col_name").isin("Location", "Provider", "Num Buckets", "Bucket Columns", "Sort Columns")) \
        .collect()
    return {r["col_name"]: r["data_type"] for r in rows}


def _column_list(text: str | None) -> list[str]:
    """Column names from a catalog listing such as "[`a`, `b`]"."""
    if not text:
        return []
    return [c.strip().strip("`") for c in text.strip("[]").split(",") if c.strip()]


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """The folder holding a table's current data."""
    return _table_details(spark, database, table)["Location"]


def is_versioned(spark: SparkSession, database: str, table: str) -> bool:
    """Whether loads write a new version folder: all tables without partitions."""
    return not partition_columns(spark, database, table)


def _content(schema: T.StructType) -> list[Column]:
    """Aggregates that are equal for equal rows in any order: their number and a sum of hashes."""
    return [F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64(*schema.fieldNames()).cast("decimal(20,0)")).alias("digest")]


def write_table_version(spark: SparkSession, rows: DataFrame, database: str, table: str) -> str:
    """Write ``rows`` (already in the table's schema) into a new version folder.

    The folder has the table's format, options and buckets. The table is not touched;
    ``point_tables_at`` switches it over. Text does not carry types, so text files are read
    back and compared with what was written. Returns the folder.
    """
    details = _table_details(spark, database, table)
    parent, name = details["Location"].rstrip("/").rsplit("/", 1)
    base, tag = name.split("__v", 1)[0], uuid.uuid4().hex[:12]
    version, stage = f"{parent}/{base}__v{tag}", qualified(database, f"{base}__stage_{tag}")
    if bucket_cols := _column_list(details.get("Bucket Columns")):
        # One file per bucket; for rows that are dealt out like the buckets already (a merge
        # joined on the key), Spark drops the repartition.
        rows = rows.repartition(int(details["Num Buckets"]), *bucket_cols)
    is_text = details["Provider"].lower() in ("csv", "json")
    written = Observation()
    if is_text:
        rows = rows.observe(written, *_content(rows.schema))
    # A catalog entry like the table, for the time of writing; its files stay when it goes.
    spark.sql(f"CREATE TABLE {stage} LIKE {qualified(database, table)} LOCATION '{version}'")
    try:
        rows.write.insertInto(stage)
        if is_text and spark.table(stage).agg(*_content(rows.schema)).first().asDict() != written.get:
            raise ValueError(f"{table}: some values would not read back as they are")
    finally:
        spark.sql(f"DROP TABLE {stage}")
    return version


def point_tables_at(spark: SparkSession, database: str, versions: dict[str, str]) -> None:
    """Make written version folders the data of their tables: one catalog update a table.

    If one fails, the tables before it go back to the folders they had.
    """
    before = {table: table_location(spark, database, table) for table in versions}

    def point(table: str, folder: str) -> None:
        spark.sql(f"ALTER TABLE {qualified(database, table)} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(qualified(database, table))

    done = []
    try:
        for table, version in versions.items():
            done.append(table)
            point(table, version)
    except Exception:
        for table in done:
            point(table, before[table])
        raise


def replace_table_data(spark: SparkSession, rows: DataFrame, database: str, table: str) -> str:
    """Write ``rows`` as the table's new version and switch the table to it.

    The table points at the new folder only if the write succeeded.
    """
    version = write_table_version(spark, rows, database, table)
    point_tables_at(spark, database, {table: version})
    return version


def table_schema(spark: SparkSession, database: str, table: str) -> T.StructType:
    """The declared columns and types of a table."""
    return spark.table(qualified(database, table)).schema


def overwrite(spark: SparkSession, df: DataFrame, database: str, table: str) -> None:
    """Replace all rows of a table with ``df``, bound by name."""
    target = table_schema(spark, database, table)
    conformed = conform(df, target)
    if is_versioned(spark, database, table):
        replace_table_data(spark, conformed, database, table)
    else:
        conformed.write.insertInto(qualified(database, table), overwrite=True)


def overwrite_partition(spark: SparkSession, df: DataFrame, database: str, table: str, value: str) -> None:
    """Replace the rows of one partition of a Parquet table, partitioned by one text column, with ``df``.

    The rows go to a fresh folder that the partition is then pointed at, so a failed load
    changes nothing, and a load without rows leaves the partition empty.
    """
    [column] = partition_columns(spark, database, table)
    fields = [f for f in table_schema(spark, database, table).fields if f.name != column]
    version = f"{table_location(spark, database, table).rstrip('/')}__v{uuid.uuid4().hex[:12]}"
    conform(df, T.StructType(fields)).write.parquet(version)
    name, quoted = qualified(database, table), value.replace("\\", "\\\\").replace("'", "\\'")
    partition = f"PARTITION (`{column}` = '{quoted}')"
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION '{version}'")
    spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)


def append(spark: SparkSession, df: DataFrame, database: str, table: str) -> None:
    """Add ``df``'s rows to a table, bound by name; existing rows are untouched."""
    target = table_schema(spark, database, table)
    conform(df, target).write.insertInto(qualified(database, table), overwrite=False)


def append_new(spark: SparkSession, df: DataFrame, database: str, table: str,
               key: str) -> None:
    """Append only rows whose key the table does not hold yet (idempotent reruns)."""
    current = spark.table(qualified(database, table)).select(F.col(key).alias("__k")) \
        .where(F.col("__k").isNotNull()).distinct()
    new_rows = df.join(current, df[key] == current["__k"], "left_anti")
    # Reading and appending to the same table in one job is safe: the table's files
    # are listed when the job is planned, and new files appear only at its commit.
    append(spark, new_rows, database, table)


@dataclass
class MergeCounts:
    """Source rows an upsert inserted and source rows that updated a target row."""

    inserted: int
    updated: int


def _merge(target: DataFrame, source: DataFrame, key: str):
    """The merged rows, plus an observation filled when they are computed.

    It counts target rows matched by a source row (``updated``), those matched by several
    (``conflicts``) and source rows that match no target row (``inserted``). Both sides are
    read once: source rows are counted per key in the partitioning that the join needs.
    """
    cols = target.columns
    src = source.select(*[F.col(c).alias(f"__s_{c}") for c in cols]).withColumn(
        "__m", F.count(F.lit(1)).over(Window.partitionBy(f"__s_{key}")))
    old = target.withColumn("__t", F.lit(True))
    is_old, is_new = F.col("__t").isNotNull(), F.col("__m").isNotNull()
    seen = Observation()
    joined = old.join(src, old[key] == src[f"__s_{key}"], "full_outer").observe(
        seen, F.count(F.when(is_old & is_new, 1)).alias("updated"),
        F.count(F.when(is_old & (F.col("__m") > 1), 1)).alias("conflicts"),
        F.count(F.when(~is_old, 1)).alias("inserted"))
    return joined.select(*[F.when(is_new, F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c) for c in cols]), seen


def merged_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """The table after an upsert of ``source`` into ``target`` on ``key``.

    Matched target rows take every non-key value of their source row, NULLs
    included; unmatched source rows are added whole; other target rows stay.
    Assumes no target row is matched by several source rows.
    """
    return _merge(target, source, key)[0]


@dataclass
class PreparedMerge:
    """A merged table written as a new version, not yet switched to."""
    table: str
    version: str
    conflicts: int
    counts: MergeCounts


def prepare_upsert(spark: SparkSession, df: DataFrame, database: str, table: str,
                   key: str) -> PreparedMerge:
    """Write the table as it would be after merging ``df`` on ``key``, in one pass.

    The merged rows go to a new version folder while observations count updated and
    inserted rows and target rows matched more than once. The table is untouched.
    """
    if not is_versioned(spark, database, table):
        raise ValueError(f"{table}: only unpartitioned tables can be merged into")
    schema = table_schema(spark, database, table)
    source = conform(df, schema)
    target = spark.table(qualified(database, table))
    merged, seen = _merge(target, source, key)
    version = write_table_version(spark, merged.select(*schema.fieldNames()), database, table)
    n = seen.get
    return PreparedMerge(table, version, int(n["conflicts"]),
                         MergeCounts(inserted=int(n["inserted"]), updated=int(n["updated"])))


def upsert(spark: SparkSession, df: DataFrame, database: str, table: str, key: str) -> MergeCounts:
    """Merge ``df`` into a table on ``key``: update matches, insert the rest.

    Raises ``MergeConflict`` and leaves the table as it was when a target row is
    matched by several source rows: the merged version is written but never used.
    """
    prepared = prepare_upsert(spark, df, database, table, key)
    if prepared.conflicts:
        raise MergeConflict(f"{table}: a target row matches several source rows on {key}")
    point_tables_at(spark, database, {table: prepared.version})
    return prepared.counts


def tagged_union(frames: dict[str, DataFrame], schemas: dict[str, T.StructType]) -> DataFrame:
    """Stack entity tables into one frame tagged by ``entity``, other columns NULL."""
    all_fields: list[T.StructField] = []
    for schema in schemas.values():
        all_fields.extend(schema.fields)
    out = None
    for entity, df in frames.items():
        own = set(df.columns)
        cols = [F.lit(entity).alias("entity")] + [
            (F.col(f.name).cast(f.dataType) if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in all_fields]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out
