"""The corpus pipeline: from raw documents to a training mix, one operator a stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the
columns of ``documents``; the last returns the mix. ``run`` writes what each stage returns
to shared storage and reads it again, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfold.llm import common, decontaminate, line_rules, mixing, simhash, substrings


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject repetitive and depleted documents; take out lines that recur across a source."""
    return line_rules.clean(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each repeated passage once, and the documents with any text left."""
    return substrings.drop_repeats(docs).where(f"text rlike '{common.WORD}'")


def benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.drop_leaked(docs, common.read(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the mix, each as often as it is taken."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("source mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = common.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = common.store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
