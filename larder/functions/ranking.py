"""Ranking and numbering that stay correct and balanced when one group is huge.

``top_k`` relies on Spark's window group limit: a ``row_number() <= k`` filter
is planned with a partial per-partition limit before the shuffle, so a hot
group sends at most k rows per map task.

``sequence_number`` numbers *every* row of a group (1, 2, ...) without putting
the group into one task: rows are range-partitioned by (group, order), numbered
within each range partition, and shifted by the counts of the earlier range
partitions of the same group. Only one row per (partition, group) pair is ever
brought together per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import cut_lineage

OrderSpec = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order: OrderSpec, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their 1-based rank."""
    window = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)


def sequence_number(df: DataFrame, keys: Sequence[str], order: OrderSpec, name: str = "seq") -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group by ``order`` (a total order)."""
    pid = "_seq_part"
    local = "_seq_local"
    # Materialised once: both branches below must see the same range partitions, and a recomputed range
    # sort may sample different bounds when its input comes from a shuffle.
    ranged = cut_lineage(df.orderBy(*[F.col(k) for k in keys], *order).withColumn(pid, F.spark_partition_id()))
    numbered = ranged.withColumn(local, F.row_number().over(Window.partitionBy(pid, *keys).orderBy(*order)))
    counts = ranged.groupBy(pid, *keys).agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.partitionBy(*keys).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_seq_offset", F.coalesce(F.sum("_seq_n").over(before), F.lit(0))).drop("_seq_n")
    return (numbered.join(offsets, [pid, *keys], "inner")
            .withColumn(name, (F.col(local) + F.col("_seq_offset")).cast("long"))
            .drop(pid, local, "_seq_offset"))
