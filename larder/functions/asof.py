"""As-of joins: what held for a row's key at the row's time.

Facts and rows are dealt out together by ranges of key and time, so a key with a third of all rows is spread over many tasks.
Within a range the last fact before a row is found by a window. Rows at the start of a range take the last fact of an earlier
range of their key, for which only one fact per range and key is brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import cut_lineage


def last_fact(rows: DataFrame, facts: DataFrame, key: str, row_time: str, fact_time: str) -> DataFrame:
    """``rows`` with ``fact``, the latest row of ``facts`` with the same ``key`` that isn't later, and ``key_known``.

    ``fact`` is a struct of all columns of ``facts``, or null if the key has no fact so early; ``key_known`` tells whether the
    key has any fact at all. A fact holds from its own time on. Of facts with the same key and time give only one. Rows without a
    key or time have no fact, and facts without them never hold.
    """
    row, fact = F.struct(*[F.col(c) for c in rows.columns]), F.struct(*[F.col(c) for c in facts.columns])
    events = facts.select(F.col(key).alias("key"), F.col(fact_time).alias("at"), fact.alias("fact")).dropna(subset=["key", "at"]).unionByName(
        rows.select(F.col(key).alias("key"), F.col(row_time).alias("at"), row.alias("row")), True)
    # Materialised once: both uses below must see the same ranges.
    parts = cut_lineage(events.repartitionByRange("key", "at").withColumn("part", F.spark_partition_id()))
    so_far = Window.partitionBy("part", "key").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = parts.withColumn("here", F.last("fact", True).over(so_far)).filter("row is not null")
    ends = parts.groupBy("part", "key").agg(F.max_by("fact", F.when(F.col("fact").isNotNull(), F.col("at"))).alias("end"))
    of_key = Window.partitionBy("key")
    before = of_key.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("part", "key", F.last("end", True).over(before).alias("earlier"),
                          (F.count("end").over(of_key) > 0).alias("key_known"))
    timed = F.col("at").isNotNull()
    return found.join(carried, ["part", "key"], "left").select(
        "row.*", F.when(timed, F.coalesce("here", "earlier")).alias("fact"), F.coalesce("key_known", F.lit(False)).alias("key_known"))
