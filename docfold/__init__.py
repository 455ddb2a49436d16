"""docfold: nest normalized tables into documents and unfold them again, on Spark.

A retailer keeps customers, orders and order items in separate tables. ``docfold``
folds them into one nested document per customer (``plans.consolidate``), exchanges
the documents as Parquet, and unfolds them back into distinct warehouse tables that
are loaded by overwrite, upsert or append (``plans.ingest``). Every step is a plain
DataFrame plan, so Catalyst prunes, pushes down and plans the shuffles.
"""

from docfold.model import Hierarchy, Level, RETAIL

__all__ = ["Hierarchy", "Level", "RETAIL"]
