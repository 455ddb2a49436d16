"""Read named tables from a folder of Parquet tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfold import model
from docfold.sources.json_files import read_json_lines


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table; filters and projections applied later reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_dumps(spark: SparkSession, folder: str, tables: dict[str, str] = model.DUMP_TABLES) -> dict[str, DataFrame]:
    """The retailer's dumps, keyed by entity, cast to the declared schemas."""
    schemas = model.AFTER_SALES.schemas
    out = {}
    for entity, table in tables.items():
        df = read_table(spark, folder, table)
        out[entity] = conform_columns(df, schemas[entity])
    return out


def read_json_dumps(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three dumps from JSON-lines folders ``<folder>/<table>``, read with the declared
    schemas: nothing is inferred, so text that looks like a number stays text."""
    return {entity: read_json_lines(spark, f"{folder.rstrip('/')}/{table}", model.RETAIL.schemas[entity])
            for entity, table in model.DUMP_TABLES.items()}


def read_warehouse_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The warehouse's current rows, keyed by entity, in warehouse types."""
    out = {}
    for entity, table in model.WAREHOUSE_TABLES.items():
        df = read_table(spark, folder, table)
        out[entity] = conform_columns(df, model.WAREHOUSE_SCHEMAS[entity])
    return out


def read_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """Received customer documents as stored in the tables folder."""
    return read_table(spark, folder, model.DOCUMENTS_TABLE)


def conform_columns(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns by name, in its order, cast to its types.

    A missing column is an analysis error, raised here before any work runs.
    """
    from pyspark.sql import functions as F

    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
