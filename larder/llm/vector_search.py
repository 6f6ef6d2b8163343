"""Exact top-k search by integer inner product, with a KD-tree per shard.

Vectors are dealt evenly into shards and queries into blocks; each pair of a shard and a block is one task's work. A
shard's tree splits at the median of the widest dimension and keeps the tight bounding box of every node. For a query, no
vector in a box can score more than the sum over dimensions of the better of the box's two ends; nodes are visited from
the highest such bound down, until it falls below the k-th best score. That score is first found in one shard per query
and passed on to the others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.ranking import top_k
from larder.session import cut_lineage

SHARD_VECTORS = 4096
BLOCK_QUERIES = 2048
LEAF = 256
FOUND = "query_id long, vec_id long, score long"


class BoxTree:
    """A KD-tree over integer vectors; ``search`` finds the best inner products with a query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.arange(len(ids))
        self.nodes: list[tuple[int, int, int]] = []  # rows from, rows to, first of two children (0: a leaf)
        boxes, todo = [], [(0, len(ids))]
        while len(self.nodes) < len(todo):
            start, end = todo[len(self.nodes)]
            own = vectors[self.order[start:end]]
            low, high = own.min(axis=0), own.max(axis=0)
            boxes.append((low, high))
            widest = int(np.argmax(high - low))
            if end - start <= LEAF or low[widest] == high[widest]:
                self.nodes.append((start, end, 0))
                continue
            half = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(own[:, widest], half)]
            self.nodes.append((start, end, len(todo)))
            todo += [(start, start + half), (start + half, end)]
        self.low, self.high = (np.array(side) for side in zip(*boxes))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def search(self, query_id: int, query: np.ndarray, k: int, least: int | None) -> list[tuple[int, int]]:
        """The ``k`` best as (score, -id), without those below ``least``; ties go to smaller ids."""
        bounds = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        best: list[tuple[int, int]] = []
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if least is not None and -bound < least:
                break
            start, end, child = self.nodes[node]
            if child:
                heapq.heappush(queue, (-bounds[child], child))
                heapq.heappush(queue, (-bounds[child + 1], child + 1))
                continue
            scores, ids = self.vectors[start:end] @ query, self.ids[start:end]
            fitting = ids != query_id
            if least is not None:
                fitting &= scores >= least
            for score, own in zip(scores[fitting].tolist(), ids[fitting].tolist()):
                if len(best) < k:
                    heapq.heappush(best, (int(score), -own))
                elif (score, -own) > best[0]:
                    heapq.heapreplace(best, (int(score), -own))
            if len(best) == k:
                least = best[0][0] if least is None else max(least, best[0][0])
        return best


def _matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """One row per vector, padded with zeros."""
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    for row, vector in zip(matrix, vectors):
        values = vector.values.to_numpy()
        row[: len(values)] = values
    return matrix


def _search_task(k: int, dimensions: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(queries):
            points, asked = (_matrix(t.column("vector"), dimensions) for t in (vectors, queries))
            largest = [float(np.abs(m).max(initial=0)) for m in (points, asked)]
            if largest[0] * largest[1] * dimensions < 2**53:  # floating point is exact up to here, and faster
                points, asked = points.astype(np.float64), asked.astype(np.float64)
            tree = BoxTree(vectors.column("vec_id").to_numpy(), points)
            for own, query, least in zip(queries.column("vec_id").to_pylist(), asked, queries.column("least").to_pylist()):
                found += [(own, -other, score) for score, other in tree.search(own, query, k, least)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    return run


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors with the highest inner products.

    Both tables have ``vec_id`` and ``vector``, an array of integers; products must fit 64 bits. A shorter vector counts
    as padded with zeros. Rows with a query's own id are not among its results; ties go to the smaller id, and a query
    with fewer than ``k`` others gets all. Null vectors, vectors with a null, and null ids take no part. Ids are unique
    among queries. An empty table gives an empty result, and other columns are ignored.
    """
    usable = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    columns = [F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")]
    vectors, queries = (cut_lineage(t.filter(usable).select(*columns)) for t in (vectors, queries))
    n, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked, asked_dimensions = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards, blocks = max(1, -(-n // shard_vectors)), max(1, -(-asked // BLOCK_QUERIES))
    task = _search_task(k, max(dimensions or 0, asked_dimensions or 0, 1))
    deal = lambda parts: F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)).cast("int")
    spread = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    vectors = vectors.withColumn("shard", deal(shards)).withColumn("block", spread(blocks))
    queries = queries.withColumn("block", deal(blocks)).withColumn("home", F.pmod("vec_id", F.lit(shards)).cast("int"))
    search = lambda q: vectors.groupBy("shard", "block").cogroup(q.groupBy("shard", "block")).applyInArrow(task, FOUND)

    first = cut_lineage(search(queries.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("long"))))
    kth = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("found")).filter(F.col("found") == k)
    others = (queries.join(kth, F.col("vec_id") == F.col("query_id"), "left").drop("query_id", "found")
              .withColumn("shard", spread(shards)).filter("shard != home"))
    best = top_k(first.union(search(others)), ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")
