"""Command line: run the sender and receiver jobs with spark-submit or python -m docfold.

    docfold consolidate --tables DIR --out DOCS [--format json]   # dumps -> documents (Parquet)
    docfold provision   --database NAME --location DIR [--bucketed]
    docfold ingest      --documents DOCS --database NAME [--mode overwrite|upsert]

Each job prints its row counts per stage as JSON lines. The session comes from the
environment (spark-submit's master and configuration).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="docfold", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("consolidate", help="fold the three dumps into documents")
    c.add_argument("--tables", required=True, help="folder with shop_customers/orders/order_items")
    c.add_argument("--format", default="parquet", choices=["parquet", "json"], help="json: a JSON-lines folder for each table")
    c.add_argument("--out", required=True, help="document folder, replaced")
    c.add_argument("--childless", default="placeholder", choices=["placeholder", "empty"])
    v = sub.add_parser("provision", help="reset a warehouse database and create its tables")
    v.add_argument("--database", required=True)
    v.add_argument("--location", required=True)
    v.add_argument("--bucketed", action="store_true", help="bucket and sort tables by key")
    i = sub.add_parser("ingest", help="unfold documents into the warehouse tables")
    i.add_argument("--documents", required=True)
    i.add_argument("--database", required=True)
    i.add_argument("--mode", default="overwrite", choices=["overwrite", "upsert"])
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    """Run one command; returns the counts it printed, keyed by (stage, entity)."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"docfold-{args.command}").getOrCreate()
    from docfold import model
    from docfold.operators import warehouse as wh
    from docfold.plans import consolidate, ingest
    from docfold.sources import parquet_files, tables

    if args.command == "consolidate":
        read = tables.read_json_dumps if args.format == "json" else tables.read_dumps
        counts = consolidate.consolidate(read(spark, args.tables), args.out,
                                         childless=args.childless).counts
    elif args.command == "provision":
        bucket_by = {lv.name: lv.key for lv in model.RETAIL.levels} if args.bucketed else None
        wh.provision(spark, args.database, args.location, bucket_by=bucket_by)
        counts = {("provisioned", t): 0 for t in model.WAREHOUSE_SCHEMAS}
    else:
        docs = parquet_files.read_documents(spark, args.documents)
        counts = ingest.ingest(spark, docs, args.database, mode=args.mode).counts
    for (stage, entity), n in counts.items():
        print(json.dumps({"stage": stage, "entity": entity, "n_rows": int(n)}))
    return counts


if __name__ == "__main__":
    main(sys.argv[1:])
