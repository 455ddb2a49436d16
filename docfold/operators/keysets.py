"""Tell rows whose key may be in a set from rows whose key surely is not, without moving them.

The set travels as a bit map of fixed size: each key sets the bit that its hash names. A key
outside the set may share a bit with one inside, so the rows that may match still need an exact
join or aggregation, but only they are shuffled for it. Both parts read the rows anew, which pays
for rows that come straight from files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a map. They are kept 64 to a row, so that 262,144 short rows are broadcast at most.
BITS = 2 ** 24


def _word_and_place(key: str) -> tuple[Column, Column]:
    bit = F.pmod(F.xxhash64(key), F.lit(BITS))
    return F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: where ``key`` may be one of ``keys``, and where it is surely none.

    ``keys`` has one column, of the type of ``key``. NULL is a key like any other.
    """
    word, place = _word_and_place(keys.columns[0])
    bits = (keys.select(word.alias("__word"), F.expr("1L").alias("__one"), place.alias("__place"))
            .groupBy("__word").agg(F.bit_or(F.expr("shiftleft(__one, __place)")).alias("__bits")))
    word, place = _word_and_place(key)
    marked = rows.join(F.broadcast(bits), word == F.col("__word"), "left")
    may_match = F.coalesce(F.getbit("__bits", place), F.lit(0)) == 1
    return marked.where(may_match).select(*rows.columns), marked.where(~may_match).select(*rows.columns)
