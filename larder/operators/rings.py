"""Groups of nodes that all lead to each other in a directed graph.

Every node learns the smallest node that leads to it and the smallest one that it leads to. If both are the same node, it is
in a ring with that one. All members of a ring learn the same two nodes, so edges between nodes that learnt different ones
lie in no ring and are dropped. What is left is searched again, until no edge is left; each search settles at least the
ring of the smallest node in every connected part. Only nodes and edges are stored, never pairs of connected nodes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import cut_lineage


def _without_loose_ends(edges: DataFrame) -> DataFrame:
    """Edges that some edge leads to and some edge follows; others lie in no ring."""
    return (edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))


def _least_connected(edges: DataFrame) -> DataFrame:
    """``(node, before, after)``: the smallest node that leads to each node, and the smallest it leads to, or itself.

    The number of rounds is the length of the longest shortest way to such a node.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    least, total = cut_lineage(ends.select("node", F.col("node").alias("before"), F.col("node").alias("after"))), None
    while True:
        # Labels only ever get smaller, so equal sums mean that none has changed.
        now = least.agg(*[F.sum(F.col(c).cast("decimal(38,0)")) for c in ("before", "after")]).first()
        if now == total:
            return least
        total, nothing = now, F.lit(None).cast("long")
        forward = edges.join(least.withColumnRenamed("node", "src"), "src").select("dst", "before", nothing)
        backward = edges.join(least.withColumnRenamed("node", "dst"), "dst").select("src", nothing, "after")
        least = cut_lineage(least.union(forward).union(backward).groupBy("node")
                            .agg(F.min("before").alias("before"), F.min("after").alias("after")))


def rings(edges: DataFrame) -> DataFrame:
    """``(node, ring, members)`` of every node that can be reached from another node that it leads to.

    ``edges`` has the integer columns ``src`` and ``dst``. ``ring`` is the smallest node of the ring, ``members`` their
    number. Rings that share a node are one. Repeated edges count once; loops and edges with a null are ignored.
    """
    left = edges.select(F.col("src").cast("long"), F.col("dst").cast("long")).filter("src != dst").distinct()
    left, found = cut_lineage(_without_loose_ends(cut_lineage(left))), []
    while not left.isEmpty():
        least = _least_connected(left)
        found.append(least.filter("before = after").select("node", F.col("before").alias("ring")))
        label = F.struct("before", "after")
        open_nodes = least.filter("before != after")
        inside = (left.join(open_nodes.select(F.col("node").alias("src"), label.alias("one")), "src")
                  .join(open_nodes.select(F.col("node").alias("dst"), label.alias("two")), "dst").filter("one = two"))
        left = cut_lineage(_without_loose_ends(cut_lineage(inside.select("src", "dst"))))
    if not found:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("ring"), F.lit(0).cast("long").alias("members"))
    settled = reduce(DataFrame.union, found)
    sizes = settled.groupBy("ring").agg(F.count("*").alias("members")).filter("members > 1")
    return settled.join(sizes, "ring").select("node", "ring", "members")
