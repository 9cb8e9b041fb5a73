"""Connected components of a graph held as DataFrames.

Nodes are linked when they share a value (a device serial, a phone text).
Linking every pair of nodes that share a value would emit k^2 edges for a
value held by k nodes, so each value instead links its members to the
smallest member only (a star), which keeps the edge count linear.

Components are then found by min-label propagation with pointer jumping:

1. each node takes the smallest label among itself and its neighbours,
2. each node jumps to its label's label,

repeated until no label changes.  Jumping makes the number of rounds grow
with the logarithm of the component diameter rather than the diameter.  Every
round's labels are checkpointed to the shared checkpoint folder, which cuts
the lineage so the plan does not grow with the number of rounds and a lost
executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.settings import ensure_checkpoint_dir


def star_edges(memberships: DataFrame, node: str = "node", value: str = "value") -> DataFrame:
    """Edges (src, dst) linking every member of a shared value to its smallest member."""
    m = memberships.select(F.col(node).alias("node"), F.col(value).alias("value")).where(
        F.col("node").isNotNull() & F.col("value").isNotNull()).distinct()
    hub = m.groupBy("value").agg(F.min("node").alias("hub"))
    return (m.join(hub, "value").where(F.col("node") != F.col("hub"))
            .select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``
    (undirected).  Isolated nodes form their own component.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()

    while True:
        # 1. smallest label among a node and its neighbours
        offered = und.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "offer"), "dst") \
            .select(F.col("src").alias("node"), "offer")
        best = labels.join(offered.groupBy("node").agg(F.min("offer").alias("offer")), "node", "left") \
            .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"))
        # 2. pointer jumping: adopt the label's own label
        parent = best.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = best.join(parent, "label", "left") \
            .select("node", F.least("label", F.coalesce("grand", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
