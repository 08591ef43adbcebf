"""Connected components of a bipartite node-link graph, as iterated DataFrame joins.

Nodes (for example customers) are linked when they share a link value (for
example a click id).  Every node starts with its own id as label; each round
gives every link the smallest label of its nodes, gives every node the
smallest label of its links, and then lets every node adopt its label's label
(pointer jumping), which halves chain lengths.  It stops when no label changes,
with no cap on rounds.  Each round's labels are checkpointed to the shared
checkpoint folder, so the lineage stays short and a lost executor only costs
the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(node, link)`` -> ``(node, component)``, component = smallest node id."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("node", "link").distinct().checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        link_min = (edges.join(labels, "node").groupBy("link")
                    .agg(F.min("label").alias("link_label")))
        node_min = (edges.join(link_min, "link").groupBy("node")
                    .agg(F.min("link_label").alias("label")))
        parent = node_min.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = (node_min.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("grand", "label")).alias("label")))
        new_labels = jumped.checkpoint()
        changed = (new_labels.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new_labels
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
