"""Write a table so that a filter on any of several columns reads few of its files.

Every column is cut into ranges that hold about the same number of rows, and the bits of the
range numbers are interleaved. Rows that are close in this order are close in every column, so
each file covers a small part of each column's values, and readers skip the others by the
minimum and maximum that Parquet keeps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Each column is cut into 2 ** BITS ranges.
BITS = 8
#: A file holds this many rows, unless there would be fewer files than a filter can choose from.
FILE_ROWS, MIN_FILES = 5_000_000, 64


def _interleaved(ranks: list[Column]) -> Column:
    """One number from the bits of ``ranks``, the highest bits of all first."""
    bits = [F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1).cast("bigint")), bit * len(ranks) + place)
            for bit in range(BITS) for place, rank in enumerate(ranks)]
    return reduce(Column.bitwiseOR, bits)


def write_clustered(df: DataFrame, path: str, columns: list[str], *, file_rows: int = FILE_ROWS) -> None:
    """Write ``df`` to ``path`` (replaced) as Parquet, clustered by all of the numeric ``columns``.

    NULL and NaN lie above all other values. Rows that are equal in ``columns`` may share a file.
    """
    shares = [k / 2 ** BITS for k in range(1, 2 ** BITS)]
    borders = df.approxQuantile(columns, shares, 1 / 2 ** (BITS + 2))
    ranked, ranks = df, [f"__rank_{c}" for c in columns]
    for column, rank, found in zip(columns, ranks, borders):
        splits = [float("-inf"), *sorted(set(found) or {0.0}), float("inf")]
        cut = Bucketizer(splits=splits, inputCol=f"__{column}", outputCol=rank, handleInvalid="keep")
        ranked = cut.transform(ranked.withColumn(f"__{column}", F.col(column).cast("double"))).drop(f"__{column}")
    # The number above all ranges, of NULL and NaN, may need one bit more than there is.
    place = _interleaved([F.least(F.col(r).cast("bigint"), F.lit(2 ** BITS - 1)) for r in ranks])
    files = max(MIN_FILES, -(-df.count() // file_rows))
    dealt = ranked.withColumn("__place", place).repartitionByRange(files, "__place", *columns)
    dealt.sortWithinPartitions("__place", *columns).select(*df.columns).write.mode("overwrite").parquet(path)


def file_spans(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Per file of ``path``: its number, its rows, and the least and greatest value of ``columns``."""
    number = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int")
    spans = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))]
    return spark.read.parquet(path).groupBy(number.alias("file_no")).agg(F.count(F.lit(1)).alias("n_rows"), *spans)
