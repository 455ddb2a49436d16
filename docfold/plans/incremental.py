"""Keep consolidated documents up to date as further dump rows arrive.

The documents lie in a Parquet table with key ranges. New rows are followed up the hierarchy to
the root keys whose documents they belong to; only these documents are nested again, from
all rows known so far, and only their ranges are rewritten. Rows that had no parent when
they came take their place as soon as it arrives, because a new parent affects its document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold import runtime
from docfold.model import RETAIL, Hierarchy, Level
from docfold.operators import ranges
from docfold.operators.joins import by_placement
from docfold.operators.nest import nest_tables
from docfold.operators.unnest import document_rows
from docfold.plans.consolidate import FLAT_TYPES

TABLE = "documents"


def create_documents(spark: SparkSession, tables: dict[str, DataFrame], hierarchy: Hierarchy = RETAIL, *,
                     range_width: int = 100_000) -> str:
    """Consolidate ``tables`` into the documents table of a new database; returns its name."""
    docs, db = nest_tables(tables, hierarchy), runtime.unique_name("documents")
    ranges.provision(spark, db, runtime.run_folder(spark, "documents"), {TABLE: docs.schema},
                     {TABLE: hierarchy.root.key}, range_width)
    ranges.append(spark, docs, db, TABLE)
    return db


def affected_keys(earlier: dict[str, DataFrame], later: dict[str, DataFrame], hierarchy: Hierarchy = RETAIL) -> DataFrame:
    """(key): root keys of the documents that hold a later row at any level."""
    def above(level: Level) -> list[DataFrame]:
        """Keys of ``level`` whose rows have a later row below them."""
        keys = []
        for child in hierarchy.children(level):
            keys.append(later[child.name].select(F.col(child.parent_key).alias("key")))
            if below := above(child):
                found = reduce(DataFrame.unionByName, below).distinct()
                rows = earlier[child.name].unionByName(later[child.name]).select(child.key, child.parent_key)
                keys.append(rows.join(found, rows[child.key] == found["key"], "left_semi").select(F.col(child.parent_key).alias("key")))
        return keys

    own = later[hierarchy.root.name].select(F.col(hierarchy.root.key).alias("key"))
    return reduce(DataFrame.unionByName, above(hierarchy.root), own).where("key IS NOT NULL").distinct()


@dataclass
class Update:
    """The root keys of an update and how many documents were rebuilt and kept."""
    keys: DataFrame
    rebuilt: int
    kept: int


def update_documents(spark: SparkSession, earlier: dict[str, DataFrame], later: dict[str, DataFrame], database: str,
                     hierarchy: Hierarchy = RETAIL) -> Update:
    """Bring the documents up to date with the ``later`` rows.

    Afterwards they equal those of one consolidation of all rows. A root row that comes again
    with other values adds a document, and those with its key are rebuilt with it.
    """
    root = hierarchy.root
    # Stored as a file, the keys have a known size. Where they are few, they are sent to the documents.
    folder = runtime.run_folder(spark, "affected-keys")
    affected = affected_keys(earlier, later, hierarchy)
    affected.write.parquet(folder)
    keys = spark.read.schema(affected.schema).parquet(folder)
    known = {lv.name: earlier[lv.name].unionByName(later[lv.name]) for lv in hierarchy.levels}
    known[root.name] = known[root.name].join(keys, known[root.name][root.key] == keys["key"], "left_semi")
    docs = nest_tables(by_placement(known, hierarchy)[0], hierarchy)
    change = ranges.prepare_replacement(spark, docs, keys, database, TABLE)
    ranges.apply_merges(spark, database, [change])
    total = ranges.contents(spark, database, TABLE).count()
    return Update(keys, change.counts.inserted, total - change.counts.inserted)


def flat_documents(spark: SparkSession, database: str, update: Update, hierarchy: Hierarchy = RETAIL) -> DataFrame:
    """The documents as flat rows without positions, and whether the update rebuilt them."""
    rows = document_rows(ranges.contents(spark, database, TABLE), hierarchy, types=FLAT_TYPES).drop(
        *(lv.position_column for lv in hierarchy.levels[1:]))
    keys = update.keys.select(F.col("key").alias("__key"))
    return rows.join(keys, rows[hierarchy.root.key] == keys["__key"], "left").select(
        *rows.columns, F.col("__key").isNotNull().alias("rebuilt"))
