"""End-to-end jobs and reports, each a DataFrame plan over the tables it reads.

Every ``run_<name>(spark, tables_dir)`` function reads its inputs from a folder of
Parquet tables and returns the result as a DataFrame.
"""
