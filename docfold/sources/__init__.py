"""Readers and writers: table folders, JSON lines and arrays, Parquet documents, export lines."""
