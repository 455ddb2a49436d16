"""Helpers that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold import runtime

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of a tables folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the session's shared storage and read it back.

    Later steps then start from the written rows: they neither repeat the work nor
    depend on the executors that did it.
    """
    folder = runtime.run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: The column that ``keyed`` adds.
ROW_KEY = "__row"


def keyed(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with a number for each row in the column ``ROW_KEY``, in the order of their ids.

    Joins on it find each row once. Where every row has an id of its own, that is the number.
    Only documents with repeated or NULL ids are stored once more, with numbers.
    """
    number = F.col(id_col).cast("bigint")
    shared = docs.groupBy(number.alias("id")).count().where("id IS NULL OR count > 1")
    if shared.isEmpty():
        return docs.withColumn(ROW_KEY, number)
    return store(docs.orderBy(F.col(id_col).asc_nulls_last()).withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed")


def utf8(text: Column | str) -> Column:
    """Text as UTF-8 bytes, NULL as no bytes. Python's ``bytes.split`` and
    ``bytes.lower`` then treat exactly the ASCII white space and the letters A-Z."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array for an empty or NULL text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE), lambda w: w != "")


def with_text(joined: DataFrame, docs: DataFrame, text: Column, text_col: str = "text") -> DataFrame:
    """The columns of ``docs``, taken from ``joined``, with another text and its length in
    ``n_chars`` if there is such a column."""
    changed = {text_col: text, "n_chars": F.char_length(text).cast("bigint")}
    return joined.select(*(changed.get(c, docs[c]).alias(c) for c in docs.columns))
