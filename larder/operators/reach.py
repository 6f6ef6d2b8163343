"""How many nodes each node of a directed graph leads to, estimated without storing a single pair of nodes.

Every node keeps a HyperLogLog sketch of the nodes it is known to reach. At first these are its direct successors; then
sketches are passed back along the edges and united until none changes any more. A sketch has at most 4 KB, however much a
node reaches, and counts a node once, however many ways lead to it, so cycles do no harm. The number of rounds is the length
of the longest shortest way. Each round passes on only sketches that changed in the round before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import cut_lineage

#: Sketches of 2^12 registers are off by 1.6% on average, so an error of 10% is six times the usual one.
REGISTERS_LOG2 = 12


def estimated_reach(edges: DataFrame) -> DataFrame:
    """``(src, direct, reach)`` of every node with an outgoing edge in ``edges (src, dst)``.

    ``direct`` is the exact number of different successors, ``reach`` estimates how many nodes can be reached in one step or
    more. A node on a cycle reaches itself. Repeated edges count once.
    """
    edges = cut_lineage(edges.select("src", "dst").distinct())
    sketch = F.hll_sketch_agg("dst", F.lit(REGISTERS_LOG2)).alias("sketch")
    reached = cut_lineage(edges.groupBy("src").agg(F.count(F.lit(1)).alias("direct"), sketch).withColumn("changed", F.lit(True)))
    while not reached.filter("changed").isEmpty():
        passed = (edges.join(reached.filter("changed").select(F.col("src").alias("dst"), "sketch"), "dst")
                  .groupBy("src").agg(F.hll_union_agg("sketch").alias("more")))
        united = F.when(F.col("more").isNull(), F.col("sketch")).otherwise(F.hll_union("sketch", "more"))
        size = F.hll_sketch_estimate
        reached = cut_lineage(reached.join(passed, "src", "left").withColumn("united", united).select(
            "src", "direct", F.col("united").alias("sketch"), (size("united") != size("sketch")).alias("changed")))
    return reached.select("src", "direct", F.hll_sketch_estimate("sketch").cast("double").alias("reach"))
