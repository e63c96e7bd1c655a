"""Connected components of a large undirected graph, as DataFrame iterations.

Each round every node takes the smallest label among itself and its
neighbours, then jumps to its label's label (pointer jumping), which halves
chain lengths per round.  Rounds end when no label changes; labels are
checkpointed every round so lineage stays short and a lost executor re-reads
the last round instead of replaying all of them.  Edges are grouped as stars
(each member linked to its group's smallest member) so a group of k members
adds k edges, never k squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.text import normalize_text


def star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Undirected edges (src, dst) linking each member of a group to the group's smallest member.

    One aggregation finds each group's smallest and largest member; only
    groups where they differ (the few with two or more members) are joined
    back to list their members, so the bulk of single-member groups costs a
    single partially aggregated pass.
    """
    valid = memberships.where(F.col(group).isNotNull() & F.col(member).isNotNull()).select(group, member)
    spans = valid.groupBy(group).agg(F.min(member).alias("__hub"), F.max(member).alias("__top"))
    multi = spans.where(F.col("__hub") != F.col("__top")).select(group, "__hub")
    edges = (valid.join(multi, group).where(F.col(member) != F.col("__hub"))
                  .select(F.col(member).alias("src"), F.col("__hub").alias("dst")).distinct())
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Label every node with the smallest node of its component: (node, component).

    The edges are materialised once, so rounds never recompute them.  Only
    nodes with an edge take part in the rounds; every other node is its
    own component.  Each round carries the previous label beside the new one,
    so the convergence test is a filter on the round's own (checkpointed)
    output rather than a join with the previous round.
    """
    if checkpoint:
        edges = edges.checkpoint(eager=True)
    linked = edges.select(F.col("src").alias("node")).distinct()
    isolated = nodes.select("node").distinct().join(linked, "node", "left_anti") \
                    .select("node", F.col("node").alias("component"))
    if checkpoint:
        linked = linked.checkpoint(eager=True)
    labels = linked.select(F.col("node"), F.col("node").alias("label"))
    while True:
        incoming = edges.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old"))
        own = labels.select("node", "label", F.col("label").alias("old"))
        proposed = own.unionByName(incoming).groupBy("node").agg(F.min("label").alias("label"),
                                                                 F.max("old").alias("old"))
        parent = proposed.select(F.col("node").alias("__p"), F.col("label").alias("__pl"))
        jumped = (proposed.join(parent, proposed["label"] == parent["__p"], "left")
                          .select("node", F.least("label", F.coalesce("__pl", "label")).alias("label"), "old"))
        if checkpoint:
            jumped = jumped.checkpoint(eager=True)
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component").unionByName(isolated)


def email_identity_components(leads: DataFrame) -> DataFrame:
    """Normalized lead emails grouped by shared lead ids: (email, component_id, component_size)."""
    rows = leads.select("lead_id", normalize_text("email").alias("email"))
    nodes = rows.where(F.col("email").isNotNull()).select(F.col("email").alias("node")).distinct()
    edges = star_edges(rows, "lead_id", "email")
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy(F.col("component").alias("__c")).agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, labels["component"] == sizes["__c"]).select(
        F.col("node").alias("email_normalized"), F.col("component").alias("component_id"), "component_size")

