"""Customer identity clusters: ids that probably denote one person.

Two customer ids are linked when any of their rows share a normalized e-mail, or
share both a normalized street and a normalized zip code. Clusters are the connected
components of these links.

The links are never expanded into pairs of ids (a popular e-mail would make that
quadratic). Instead every id is a member of its link groups, and components are
found by min-label propagation over that bipartite graph: each round, a group takes
the smallest label of its members, each id the smallest label of its groups, and then
the label of its label (pointer jumping), so long chains converge in few rounds.
Every round is one pair of grouped aggregations whose partial aggregation absorbs
hot groups. Labels are checkpointed to the shared checkpoint folder each round, so
the lineage stays short and a lost executor never forces a replay of earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.columns import normalize_text
from docfold.runtime import cut_lineage
from docfold.sources import tables as tbl


def identity_memberships(customers: DataFrame) -> DataFrame:
    """(customer_id, link) for every link group an id belongs to."""
    email = normalize_text(F.col("customer_email"))
    street, zipcode = normalize_text(F.col("customer_street")), normalize_text(F.col("customer_zipcode"))
    address = F.when(street.isNotNull() & zipcode.isNotNull(),
                     F.to_json(F.array(street, zipcode)))
    rows = customers.where(F.col("customer_id").isNotNull())
    by_email = rows.select("customer_id", F.concat(F.lit("e"), email).alias("link"))
    by_address = rows.select("customer_id", F.concat(F.lit("a"), address).alias("link"))
    # A 256-bit hash stands for the text, which may be long.
    return by_email.unionByName(by_address).where(F.col("link").isNotNull()).select(
        "customer_id", F.unhex(F.sha2("link", 256)).alias("link")).distinct()


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, over node-group memberships.

    ``nodes`` has column ``customer_id``; ``memberships`` has ``customer_id`` and
    ``link``. Returns ``customer_id`` and ``label``.
    """
    # A group with one member links nothing.
    shared = memberships.groupBy("link").agg(F.count_distinct("customer_id").alias("n")).where("n > 1").select("link")
    members = cut_lineage(memberships.join(shared, "link", "left_semi").select("customer_id", "link"))
    labels = cut_lineage(nodes.select("customer_id").distinct()
                         .withColumn("label", F.col("customer_id")))
    while True:
        group_min = (members.join(labels, "customer_id")
                     .groupBy("link").agg(F.min("label").alias("glabel")))
        offered = (members.join(group_min, "link")
                   .groupBy("customer_id").agg(F.min("glabel").alias("offer")))
        proposed = labels.join(offered, "customer_id", "left").select(
            "customer_id", F.col("label").alias("old"),
            F.least("label", F.coalesce("offer", "label")).alias("label"))
        # Pointer jumping: a node also takes the label of its label, which halves
        # the remaining distance each round instead of moving one hop.
        hop = proposed.select(F.col("customer_id").alias("__via"), F.col("label").alias("__far"))
        step = proposed.join(hop, proposed["label"] == hop["__via"], "left").select(
            "customer_id",
            F.least("label", F.coalesce("__far", "label")).alias("label"),
            (F.least("label", F.coalesce("__far", "label")) < F.col("old")).alias("changed"))
        step = cut_lineage(step)
        moved = step.where("changed").limit(1).count()
        labels = step.select("customer_id", "label")
        if moved == 0:
            return labels


def identity_clusters(customers: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id in its component) and cluster_size."""
    nodes = customers.where(F.col("customer_id").isNotNull()).select("customer_id")
    labels = connected_components(nodes, identity_memberships(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint"))


def run_customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of dump customer ids linked by e-mail or by street and zip code."""
    return identity_clusters(tbl.read_dumps(spark, tables_dir)["customers"])
