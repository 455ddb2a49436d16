"""JSON files: JSON-lines folders and folders of multi-line JSON array files.

Writers keep NULL fields (``ignoreNullFields=false``) so that a column that is NULL
in every row survives a round trip through schema inference. Non-finite doubles are
written as bare ``NaN``/``Infinity`` tokens, which the reader accepts as numbers,
instead of the quoted strings Spark's generator emits, so that a NaN does not turn a
double field into a string on inference.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None, *,
                    mode: str = "PERMISSIVE") -> DataFrame:
    """One row per line; with ``schema``, no inference pass runs."""
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One row per element of each file's top-level JSON array.

    A multi-line file is parsed whole by one task, so this scales with the number
    of files, not their size.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _double_fields(dt: T.DataType, out: set[str]) -> set[str]:
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                out.add(f.name)
            _double_fields(f.dataType, out)
    elif isinstance(dt, T.ArrayType):
        _double_fields(dt.elementType, out)
    elif isinstance(dt, T.MapType):
        _double_fields(dt.valueType, out)
    return out


def json_text(df: DataFrame) -> Column:
    """Each row as one JSON object, NULL fields written, non-finite doubles bare."""
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    names = sorted(_double_fields(df.schema, set()))
    if names:
        # Keys appear unescaped only as keys; inside string values quotes are escaped.
        alternatives = "|".join(n.replace("\\", "\\\\") for n in names)
        text = F.regexp_replace(text, f'"({alternatives})":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return text


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines into ``path``, replacing the folder's contents."""
    df.select(json_text(df).alias("value")).write.mode("overwrite").text(path)


def write_json_arrays(df: DataFrame, path: str) -> None:
    """Write ``df`` as files that each hold one multi-line JSON array of rows.

    Each partition becomes one file; the rows stay distributed, and the only work
    in Python is framing each partition's lines with brackets and commas.
    """
    def array_file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Defined here so it is shipped to executors by value, not imported there.
        # One output file per partition: '[', elements separated by ',', ']'.
        yield pd.DataFrame({"value": ["["]})
        first = True
        for batch in batches:
            if batch.empty:
                continue
            values = batch["value"].tolist()
            yield pd.DataFrame({"value": [("" if first and i == 0 else ",") + v
                                          for i, v in enumerate(values)]})
            first = False
        yield pd.DataFrame({"value": ["]"]})

    lines = df.select(json_text(df).alias("value"))
    framed = lines.mapInPandas(array_file, "value string")
    framed.write.mode("overwrite").text(path)
