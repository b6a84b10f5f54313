"""Connected components of an undirected graph by hooking and pointer jumping.

Every node carries the smallest node id it has heard of as its label.  In each
pass a node that hears of a smaller label takes it and also hands it to the
node that its old label names, so whole trees merge at once; following each
label one step further then halves the remaining depth.  Long chains therefore
settle in a number of passes that grows with the logarithm of their length.

Each pass is two joins and partially aggregated ``min`` group-bys, so a node
with many edges is combined before the shuffle.  Labels are checkpointed to the
shared checkpoint folder, which cuts the lineage and lets a lost executor
recompute only the last pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``, node ids) with its component's smallest id.

    Returns ``node`` and ``component``. Edges with a null end are ignored; a loop makes its node known.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).select(
        "node", F.least("node", "component").alias("component")
    )
    while True:
        heard = (
            links.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("heard"))
        )
        known = labels.join(heard, "node")
        offers = known.select("node", F.least("component", "heard").alias("offer"), F.col("component").alias("old")).union(
            known.where("heard < component").select("component", "heard", F.lit(None))
        )
        hooked = offers.groupBy("node").agg(F.min("offer").alias("component"), F.max("old").alias("old"))
        further = hooked.select(F.col("node").alias("via"), F.col("component").alias("next"))
        settled = hooked.join(further, F.col("component") == F.col("via"), "left").select(
            "node", F.least("component", "next").alias("component"), "old"
        ).checkpoint()
        labels = settled.select("node", "component")
        if settled.where("component < old").isEmpty():
            return labels


def bipartite_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every left node with the smallest left-node id of its component.

    ``nodes`` has one column ``node`` (left-node ids, long); ``edges`` has
    ``node`` and ``right`` (right-node ids).  Returns ``node`` and ``component``.
    """
    hubs = edges.groupBy("right").agg(F.min("node").alias("b"))
    through = edges.join(hubs, "right").select(F.col("node").alias("a"), "b")
    return connected_components(through.union(nodes.select("node", "node")))
