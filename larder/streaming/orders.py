"""Streaming ingestion of order rows: latest versions, order-item fact months and hourly activity.

Arriving rows are read with Structured Streaming and applied per micro-batch
with ``foreachBatch``. The state is a table of the latest version of every
order, partitioned by the (year, month) of its creation time; a micro-batch
rewrites only the months it touches (the months of its rows and the months
where earlier versions of the same orders live), recomputes those months of
the derived tables and replaces exactly those months. Every write is a new
version computed from the previous state and the batch, so replaying a batch after a failure gives the same tables, and the streaming
checkpoint records which input has been consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.money import round_money
from larder.functions.text import normalized
from larder.operators.warehouse import FACT_ORDER_COLUMNS, fact_order_items
from larder.schemas import ORDER_STATUSES, RAW
from larder.session import cut_lineage
from larder.sources.canonical import ORDER_COLUMNS, canonical_orders, latest_versions
from larder.sources.raw import stream_raw
from larder.sources.store import read_months, write_months, write_table

MONTH = ["year", "month"]


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("created_at")).withColumn("month", F.month("created_at"))


def merge_latest(spark: SparkSession, batch: DataFrame, state_path: str) -> tuple[DataFrame, DataFrame]:
    """Merge raw rows into the latest-version state; returns (touched months, new state of those months)."""
    batch = _with_month(latest_versions(batch))
    state = read_months(spark, state_path, batch.schema, "parquet").filter("id is not null")
    ids = batch.select("id").distinct()
    old_months = state.join(ids, "id", "left_semi").select(*MONTH)
    touched = cut_lineage(batch.select(*MONTH).unionByName(old_months).distinct())
    # Orders without a creation time share a month of nulls.
    same_month = state["year"].eqNullSafe(touched["year"]) & state["month"].eqNullSafe(touched["month"])
    in_touched = state.join(touched, same_month, "left_semi")
    merged = cut_lineage(_with_month(latest_versions(in_touched.drop(*MONTH).unionByName(batch.drop(*MONTH)))))
    write_months(merged, state_path, "parquet", touched)
    return touched, merged


def apply_order_facts_batch(spark: SparkSession, batch: DataFrame, dishes: DataFrame, store: str) -> None:
    """Apply one micro-batch of raw order rows to the state, quarantine and fact tables."""
    state_path = f"{store}/latest_orders"
    touched, merged = merge_latest(spark, batch, state_path)
    good, bad = canonical_orders(merged.drop(*MONTH))
    write_months(_with_month(bad), f"{store}/quarantine", "parquet", touched)
    fact = fact_order_items(good, dishes).select(*FACT_ORDER_COLUMNS)
    write_months(fact, f"{store}/fact_order_items", touched=touched)


def run_order_facts(spark: SparkSession, source_dir: str, dishes: DataFrame, store: str) -> DataFrame:
    """Run the order-fact stream until the available input is consumed; return the fact table."""
    empty_orders = canonical_orders(spark.createDataFrame([], RAW["food_orders"]))[0]
    empty_fact = fact_order_items(empty_orders, dishes).select(*FACT_ORDER_COLUMNS)
    query = (stream_raw(spark, source_dir, "food_orders").writeStream
             .foreachBatch(lambda df, _: apply_order_facts_batch(spark, df, dishes, store))
             .option("checkpointLocation", f"{store}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_months(spark, f"{store}/fact_order_items", empty_fact.schema).filter("order_id is not null")


def hourly_activity(latest: DataFrame) -> DataFrame:
    """Orders and revenue per hour of order time over latest versions that are not cancelled."""
    live = latest.filter(F.col("status") != "cancelled")
    agg = live.groupBy(F.date_trunc("hour", "created_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("_rev"))
    return agg.select(F.col("window_start").cast("timestamp_ntz").alias("window_start"), "orders",
                      round_money(F.col("_rev")).alias("revenue"))


def _usable(latest: DataFrame) -> DataFrame:
    """Latest versions with a time and a known status; an order whose latest version has neither does not count at all."""
    status = normalized(F.col("status"))
    return latest.filter(F.col("created_at").isNotNull() & status.isin(*ORDER_STATUSES)).withColumn("status", status)


def apply_hourly_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str) -> None:
    """Apply one micro-batch: update latest versions, recompute the touched months' hours, emit changed windows.

    A window that has lost its last order is emitted with 0 orders.
    """
    touched, merged = merge_latest(spark, batch.select(*ORDER_COLUMNS), f"{store}/latest_orders")
    hours = cut_lineage(hourly_activity(_usable(merged)).withColumn("year", F.year("window_start"))
                        .withColumn("month", F.month("window_start")))
    before = read_months(spark, f"{store}/hourly", hours.schema, "parquet").filter("window_start is not null").join(touched, MONTH, "left_semi")
    counts = F.struct("orders", "revenue")
    pairs = cut_lineage(before.select("window_start", counts.alias("old")).join(hours.select("window_start", counts.alias("new")), "window_start", "full"))
    changed = pairs.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "window_start", F.coalesce("new.orders", F.lit(0)).alias("orders"), F.coalesce("new.revenue", F.lit(0.0)).alias("revenue"))
    write_months(hours, f"{store}/hourly", "parquet", touched)
    write_table(changed.withColumn("batch_id", F.lit(batch_id)), f"{store}/updates", partition_by=("batch_id",),
                dynamic=True)


def run_hourly_activity(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """Run the hourly-activity stream until the available input is consumed; return the hourly table."""
    query = (stream_raw(spark, source_dir, "food_orders").writeStream
             .foreachBatch(lambda df, batch_id: apply_hourly_batch(spark, df, batch_id, store))
             .option("checkpointLocation", f"{store}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    hours = read_months(spark, f"{store}/hourly", "window_start timestamp_ntz, orders bigint, revenue double", "parquet")
    return hours.filter("window_start is not null")
