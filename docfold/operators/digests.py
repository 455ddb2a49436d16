"""Compare two copies of a table that lie apart, by digests of ranges of their key.

Each side sums the digests of its rows by ranges of keys, once, and adds them up to wider and
wider ranges. The widest are compared first, and only those that differ are opened. Rows are
looked at in the narrowest ranges that differ, so what travels follows the differences and not
the size of the table. Sums don't depend on the order of rows, but count repeated ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.columns import one_zero
from docfold.runtime import cut_lineage

#: Keys in a range, from the widest to the narrowest. Each is a multiple of the next.
WIDTHS = (1_000_000, 20_000, 400)
#: Rows and the sums of two independent hashes: equal if the rows are, and else as good as never.
DIGEST = ("n", "first", "second")


def _row_hashes(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of a row. NULLs are told apart from each other by their places."""
    fields = [one_zero(f) for f in df.schema.fields]
    empty = [F.col(f.name).isNull() for f in df.schema.fields]
    return [F.xxhash64(F.lit(seed), *fields, *empty).cast("decimal(20,0)") for seed in (1, 2)]


def _sums(columns: list[Column]) -> list[Column]:
    return [F.sum(c).cast("decimal(38,0)").alias(name) for c, name in zip(columns, DIGEST[1:])]


def _range_of(key: Column, width: int) -> Column:
    """The number of a key's range; keys around zero share one, and NULL has its own."""
    return F.call_function("div", key, F.lit(width).cast("bigint"))


@dataclass
class TableDigests:
    """One side's rows and the digests of its narrowest ranges."""
    rows: DataFrame
    key: str
    widths: tuple[int, ...]
    narrowest: DataFrame

    def at(self, width: int) -> DataFrame:
        """(range, n, first, second) of the ranges with ``width`` keys."""
        wider = _range_of(F.col("range"), width // self.widths[-1])
        return self.narrowest.groupBy(wider.alias("range")).agg(
            F.sum("n").alias("n"), *_sums([F.col(c) for c in DIGEST[1:]]))


def table_digests(rows: DataFrame, key: str, widths: tuple[int, ...] = WIDTHS) -> TableDigests:
    """Read a table once and keep the digests of its narrowest ranges."""
    if any(wide % narrow for wide, narrow in zip(widths, widths[1:])):
        raise ValueError("each width must be a multiple of the next")
    narrowest = rows.groupBy(_range_of(F.col(key).cast("bigint"), widths[-1]).alias("range")).agg(
        F.count(F.lit(1)).alias("n"), *_sums(_row_hashes(rows)))
    return TableDigests(rows, key, widths, cut_lineage(narrowest))


def _unequal(sent: DataFrame, received: DataFrame, by: str) -> DataFrame:
    """The values of ``by`` whose digests differ, with the number of rows on each side."""
    sides = [df.select(*(F.col(c).alias(f"{side}_{c}") for c in (by, *DIGEST)))
             for side, df in (("sent", sent), ("received", received))]
    both = sides[0].join(sides[1], F.col(f"sent_{by}").eqNullSafe(F.col(f"received_{by}")), "full")
    same = F.lit(True)
    for c in DIGEST:
        same = same & F.col(f"sent_{c}").eqNullSafe(F.col(f"received_{c}"))
    return both.where(~same).select(F.coalesce(f"sent_{by}", f"received_{by}").alias(by), *(
        F.coalesce(f"{side}_n", F.lit(0)).cast("bigint").alias(f"n_{side}") for side in ("sent", "received")))


def _within(df: DataFrame, value: Column, ranges: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``value`` is one of ``ranges``."""
    found = ranges.select(F.col("range").alias("__range"))
    return df.join(found, value.eqNullSafe(found["__range"]), "left_semi")


def differing_ranges(sent: TableDigests, received: TableDigests) -> DataFrame:
    """(range): the narrowest ranges that differ, found from the widest down."""
    found, above = None, None
    for width in sent.widths:
        sides = [side.at(width) for side in (sent, received)]
        if found is not None:
            sides = [_within(df, _range_of(F.col("range"), above // width), found) for df in sides]
        found, above = cut_lineage(_unequal(*sides, by="range").select("range")), width
    return found


def differing_keys(sent: TableDigests, received: TableDigests) -> DataFrame:
    """Keys whose rows differ between the two sides.

    Returns the key, n_sent and n_received (its rows on each side) and difference: 'missing' if
    none was received, 'extra' if none was sent, else 'changed'. A key agrees if both sides hold
    the same rows, each equally often. NULL equals NULL, NaN equals NaN, and NULL is a key.
    """
    ranges, key = differing_ranges(sent, received), sent.key
    sides = []
    for side in (sent, received):
        rows = _within(side.rows, _range_of(F.col(key).cast("bigint"), side.widths[-1]), ranges)
        sides.append(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *_sums(_row_hashes(rows))))
    difference = F.when(F.col("n_received") == 0, "missing").when(F.col("n_sent") == 0, "extra").otherwise("changed")
    return _unequal(*sides, by=key).withColumn("difference", difference)
