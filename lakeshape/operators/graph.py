"""Connected components of an undirected graph held in DataFrames.

Min-label propagation with shortcutting: every round each node takes the
smallest label among itself and its neighbours, then jumps to its label's label.
Labels only ever decrease, stay inside the component, and reach the smallest
node id of the component; shortcutting halves path lengths each round, so the
number of rounds grows with the logarithm of the component diameter rather than
the diameter itself. Each round is a few joins and one aggregate; the labels are
written to a fresh folder below the shared folder every round to keep the
lineage short, and the driver only reads one count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.session import materialize, run_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id of the
    node's component. ``nodes`` has a ``node`` column, ``edges`` ``src`` and
    ``dst`` (direction ignored; self-loops and repeats are harmless)."""
    work = run_dir(nodes.sparkSession, "connected_components")
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.filter(F.col("src") != F.col("dst")).distinct(), f"{work}/edges")
    # the first labels: the smallest of a node and its neighbours
    own = nodes.select("node", F.col("node").alias("label"))
    near = both.select(F.col("dst").alias("node"), F.col("src").alias("label"))
    labels = materialize(own.unionByName(near).groupBy("node").agg(F.min("label").alias("label")), f"{work}/labels-0")
    round_no = 0
    while True:
        round_no += 1
        # hook: the smallest label among a node and its neighbours
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        held = labels.select("node", "label", F.col("label").alias("old"))
        hooked = held.unionByName(offered.withColumn("old", F.lit(None).cast(held.schema["old"].dataType)))
        hooked = hooked.groupBy("node").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        # shortcut: jump to the label's own label
        parent = labels.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = hooked.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce("grand", "label")).alias("label"), "old"
        )
        labels = materialize(jumped, f"{work}/labels-{round_no}")
        if labels.filter("label != old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
