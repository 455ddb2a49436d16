"""Ranks and rank shares over all rows, without sending all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.runtime import cut_lineage


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order``, with a 1-based ``rank`` column first.

    ``orderBy`` followed by ``limit`` runs as a per-partition top-k that is merged
    afterwards, so only ``k`` rows per partition move; the single window that numbers
    them sees at most ``k`` rows. ``order`` must make rows unique for a stable rank.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def share_scores(df: DataFrame, values: dict[str, str], parts: int = 5) -> DataFrame:
    """``df`` with a score from 1 to ``parts`` for each of ``values``, a map of new to given columns.

    A score is ``parts`` times the share of rows whose value is less than or equal to the row's
    own, rounded up: equal values score the same, and the greatest scores ``parts``. NULL is
    the least value and NaN the greatest. Values are compared as doubles.

    Only the ``parts - 1`` greatest values that still get each lower score are needed. They come
    from the number of rows per distinct value, sorted across partitions, with a running total
    in each partition and over the partitions' sums.
    """
    each = df.select(F.explode(F.array(*(
        F.struct(F.lit(name).alias("score"), F.col(c).cast("double").alias("value")) for name, c in values.items()))).alias("e"))
    counts = each.groupBy("e.score", "e.value").agg(F.count(F.lit(1)).alias("n"))
    # The borders of the partitions come from a sample, so what they hold is kept, not computed again.
    dealt = cut_lineage(counts.repartitionByRange("score", "value").withColumn("part", F.spark_partition_id()))
    up_to = Window.partitionBy("score").orderBy("part")
    sums = dealt.groupBy("score", "part").agg(F.sum("n").alias("sum")).select(
        "score", "part", (F.sum("sum").over(up_to) - F.col("sum")).alias("before"),
        F.sum("sum").over(Window.partitionBy("score")).alias("all"))
    within = Window.partitionBy("score", "part").orderBy("value")
    ranked = dealt.withColumn("within", F.sum("n").over(within)).join(F.broadcast(sums), ["score", "part"])
    low = [parts * (F.col("before") + F.col("within")) <= k * F.col("all") for k in range(1, parts)]
    cuts = {r["score"]: r for r in ranked.groupBy("score").agg(
        *(F.max(F.when(c, F.struct("value"))).alias(f"cut{k}") for k, c in enumerate(low, 1))).collect()}

    def score(name: str) -> Column:
        value, total = F.col(values[name]).cast("double"), F.lit(1)
        for k in range(1, parts):
            cut = cuts[name][f"cut{k}"] if name in cuts else None
            above = F.lit(True) if cut is None else value.isNotNull() if cut["value"] is None else value > cut["value"]
            total = total + F.coalesce(above, F.lit(False)).cast("int")
        return total.alias(name)

    return df.select("*", *(score(name) for name in values))
