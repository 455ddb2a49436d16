"""Column expressions: placeholders, NULL and NaN tests, text normalization, dates.

Everything here is composed from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Surrounding white space, Unicode-aware, as one regular expression.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def placeholder(dtype: T.StructType) -> Column:
    """A struct whose fields are all NULL, standing in for a missing child.

    An array-of-struct field holds one placeholder of its own element type, so a
    parent without children still carries one all-NULL element at every level below.
    """
    fields = []
    for f in dtype.fields:
        dt = f.dataType
        if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType):
            fields.append(F.array(placeholder(dt.elementType)).alias(f.name))
        else:
            fields.append(F.lit(None).cast(dt).alias(f.name))
    return F.struct(*fields)


def has_map(dtype: T.DataType) -> bool:
    """True when a type holds a map anywhere; maps cannot be sorted or set-compared."""
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.StructType):
        return any(has_map(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return has_map(dtype.elementType)
    return False


def all_null(cols: list[Column]) -> Column:
    """True when every column is NULL."""
    return reduce(lambda a, b: a & b, [c.isNull() for c in cols])


def is_nan_safe(c: Column, dtype: T.DataType) -> Column:
    """True for a floating NaN, False otherwise (NULL counts as not NaN)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.isnan(c), F.lit(False))
    return F.lit(False)


def no_null_or_nan(schema: T.StructType, prefix: str | None = None) -> Column:
    """True when no column of ``schema`` is NULL or NaN."""
    conds = []
    for f in schema.fields:
        c = F.col(f"{prefix}.{f.name}") if prefix else F.col(f.name)
        conds.append(c.isNotNull() & ~is_nan_safe(c, f.dataType))
    return reduce(lambda a, b: a & b, conds)


def one_zero(field: T.StructField) -> Column:
    """The column of ``field`` with -0.0 written as 0.0: the two are equal, but their text is not."""
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return (F.col(field.name) + F.lit(0).cast(field.dataType)).alias(field.name)
    return F.col(field.name)


def size_or_null(c: Column) -> Column:
    """Element count of an array, NULL for a NULL array, whatever the ANSI setting."""
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(F.size(c))


def trim_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (not only the space character)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_text(c: Column) -> Column:
    """Trim surrounding white space and lower-case; empty results become NULL."""
    v = F.lower(trim_space(c))
    return F.when(v == "", F.lit(None)).otherwise(v)


def sha256_hex(c: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the string's UTF-8 bytes."""
    return F.sha2(c, 256)


def order_day(c: Column) -> Column:
    """The date written in the first ten characters of an order date string."""
    return F.substring(c, 1, 10).try_cast("date")


def order_timestamp(c: Column) -> Column:
    """An order date string read as 'yyyy-MM-dd HH:mm:ss'; a bare date is midnight."""
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd")),
    )


def month_of(c: Column) -> Column:
    """'YYYY-MM' from the first seven characters of a date string."""
    return F.substring(c, 1, 7)

