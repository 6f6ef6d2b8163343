"""Connected components of an edge table, without bringing a component into one task.

Each round replaces edges by links to smaller neighbours: first for the larger neighbours of every node, then for the
smaller ones. Minima are partial aggregates, and the joins that hand them back are split by adaptive execution when one
node has very many edges. Rounds end when every node is linked to its component's smallest node and nothing changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import cut_lineage

EDGES = "a long, b long"


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node of a batch to the smallest node it is connected with inside the batch."""
    for batch in batches:
        edges = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        nodes, flat = np.unique(edges, return_inverse=True)
        left, right = flat.reshape(edges.shape).T
        label = np.arange(len(nodes))
        while True:
            low = np.minimum(label[left], label[right])
            before = label.copy()
            np.minimum.at(label, label[left], low)
            np.minimum.at(label, label[right], low)
            label = label[label]
            if np.array_equal(before, label):
                break
        moved = label != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[label[moved]])], ["a", "b"])


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return both.join(least, "a").filter("b > a").selectExpr("b as a", "low as b").distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    joined = edges.join(least, "a")
    return joined.filter("b > low").selectExpr("b as a", "low as b").union(least.select("a", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another; ``component`` is the smallest node reached.

    ``edges`` has two integer columns, in any direction; repeated edges and loops are harmless, rows with a null are
    ignored, and an empty table gives an empty result.
    """
    edges = edges.toDF("a", "b").selectExpr("cast(a as long) a", "cast(b as long) b").filter("a != b")
    edges = cut_lineage(edges.mapInArrow(_stars, EDGES).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.selectExpr("a as node", "b as component").union(
                edges.selectExpr("b as node", "b as component").distinct())
        state = now
        edges = cut_lineage(_link_smaller(_link_larger(edges)))
