"""Shuffling a corpus into shards of equal row counts.

A two-pass external shuffle: seeded hashes first scatter the rows evenly into buckets that fit a task's memory, then each
bucket is put in random order by a Fisher-Yates shuffle. The buckets one after the other are one random order of the
whole corpus, and its rows are dealt to the shards in turn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20
ROW_BYTES = 16


def _fisher_yates(n: int, seed: int) -> np.ndarray:
    """A random order of 0..n-1: each place, from the last, swaps with a random one not after it."""
    order = np.arange(n)
    partners = (np.random.default_rng(seed).random(n) * np.arange(1, n + 1)).astype(np.int64).tolist()
    for last in range(n - 1, 0, -1):
        other = partners[last]
        order[last], order[other] = order[other], order[last]
    return order


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, shard, slot)`` per row of ``docs``, in random order, with slots from 0 in each shard.

    Shards differ by at most one row. The result depends on the rows and ``seed`` alone, so reruns and repeated tasks
    agree. Null texts stay null, repeated rows get places of their own, and other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(max(1, -(-total // bucket_bytes)))).alias("bucket")
    counts = rows.groupBy(bucket).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = counts.select("bucket", before.alias("first"))

    def shuffle(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        place = _fisher_yates(len(table), seed * 1_000_003 + key[0].as_py()) + table.column("first").to_numpy()
        return pa.table({"doc_id": table.column("doc_id"), "text": table.column("text"),
                         "shard": pa.array((place % shards).astype(np.int32)), "slot": pa.array(place // shards)})

    dealt = rows.select("*", bucket).join(firsts, "bucket")
    return dealt.groupBy("bucket").applyInArrow(shuffle, "doc_id long, text string, shard int, slot long")


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder ``shard=K`` of Parquet files per shard under ``path``, rows in slot order."""
    (shuffled.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
