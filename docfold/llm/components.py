"""Connected components of a link table, computed as alternating star contractions.

Each round first links every node's larger neighbours to its smallest neighbour, then
every node's smaller neighbours to the smallest of them. Both steps keep the
components and only shorten paths, so after few rounds each component is a star around
its smallest node. A round is two grouped minima and two joins over the links; the
minima aggregate before they shuffle, so a node with very many links is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.common import store

#: The most links whose minima Spark may broadcast. It judges by the size of the files, and
#: links to few nodes compress to almost nothing.
BROADCAST_LINKS = 200_000


def _toward_smallest(links: DataFrame, both_ways: bool, merge: bool = False) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest node among them and ``a``.

    With ``merge`` nothing is broadcast.
    """
    pairs = links
    if both_ways:
        pairs = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    met = pairs.join(least.hint("merge") if merge else least, "a")
    if both_ways:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)`` that is not the smallest of
    its component; ``component`` is that smallest node.

    Links may repeat, point either way or join a node to itself. Without links the
    result is empty.
    """
    links = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    seen = None
    while True:
        # The sum of row hashes and the count tell whether a round changed any link.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        merge = state[0] > BROADCAST_LINKS
        links = store(_toward_smallest(_toward_smallest(links, True, merge), False, merge), "links")
