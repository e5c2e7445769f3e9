"""Connected components of a bipartite graph by iterated min-label propagation.

Nodes carry a label, initially their own id. Each round, every link key (for example a land
parcel) takes the smallest label of its nodes, and every node the smallest label among its
keys; then every node also takes the label of its label (pointer jumping), which lets labels
travel along long chains in far fewer rounds. Rounds repeat until no label changes. Both steps are partial aggregations, so a key
shared by a very large number of nodes is combined map-side. Each round's labels are written
to the checkpoint folder to keep the plan short and restartable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.config import ensure_checkpoint_dir


def bipartite_components(links: DataFrame, nodes: DataFrame, node: str, key: str,
                         label: str = "component") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``links`` holds (node, key) pairs; two nodes are connected when they share a key, and
    transitively. ``nodes`` lists every node (nodes without links form their own component).
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = links.select(node, key).where(F.col(key).isNotNull()).distinct().checkpoint()
    labels = nodes.select(node).distinct().withColumn(label, F.col(node)).checkpoint()
    while True:
        key_min = links.join(labels, node).groupBy(key).agg(F.min(label).alias("_k"))
        node_min = links.join(key_min, key).groupBy(node).agg(F.min("_k").alias("_n"))
        stepped = labels.join(node_min, node, "left").select(
            node, F.least(F.col(label), F.coalesce(F.col("_n"), F.col(label))).alias(label))
        # a label is itself a node of the same component: take its label too
        via = stepped.select(F.col(node).alias("_via"), F.col(label).alias("_jump"))
        updated = stepped.join(via, stepped[label] == via["_via"], "left").select(
            node, F.least(F.col(label), F.coalesce(F.col("_jump"), F.col(label))).alias(label)
        ).checkpoint()
        changed = updated.join(labels.withColumnRenamed(label, "_old"), node).where(
            F.col(label) != F.col("_old")).limit(1).count()
        labels = updated
        if changed == 0:
            return labels
