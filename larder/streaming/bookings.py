"""Streaming booking occupancy: active bookings, cancellations and guests per restaurant and day.

A Structured Streaming aggregation: repeated copies are dropped by booking id
(rows equal in id are copies), statuses are normalised and unknown ones
ignored, and the per-(restaurant, day) counts are kept in Spark's state store.
Updated groups are merged into a result table partitioned by month; each
update carries the group's full current values, so replaying a micro-batch
rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import normalized
from larder.schemas import BOOKING_STATUSES
from larder.session import cut_lineage
from larder.sources.raw import stream_raw
from larder.sources.store import read_months, write_months

KEYS = ["restaurant_id", "date"]
MONTH = ["year", "month"]
RESULT_COLUMNS = ["restaurant_id", "date", "active", "cancelled", "guests"]
RESULT_SCHEMA = "restaurant_id bigint, date date, active bigint, cancelled bigint, guests bigint, year int, month int"
# Late rows count however late they are, so every booking id is remembered; this store keeps them on disk.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def occupancy_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running occupancy per restaurant and day over the arriving booking rows."""
    rows = stream_raw(spark, source_dir, "bookings")
    usable = (rows.dropDuplicates(["id"]).withColumn("status", normalized(F.col("status")))
              .filter(F.col("status").isin(*BOOKING_STATUSES)))
    active = F.col("status") == "reserved"
    return usable.groupBy(*KEYS).agg(
        F.count(F.when(active, 1)).alias("active"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"),
        F.coalesce(F.sum(F.when(active, F.col("party_size"))), F.lit(0)).cast("long").alias("guests"))


def merge_updates(spark: SparkSession, updates: DataFrame, path: str) -> None:
    """Replace the updated (restaurant, day) rows in the month partitions they belong to."""
    updates = cut_lineage(updates.withColumn("year", F.year("date")).withColumn("month", F.month("date")))
    current = read_months(spark, path, RESULT_SCHEMA, "parquet").join(updates.select(*MONTH).distinct(), MONTH, "left_semi")
    kept = current.join(updates.select(*KEYS), KEYS, "left_anti").select(*RESULT_COLUMNS, *MONTH)
    write_months(kept.unionByName(updates.select(*RESULT_COLUMNS, *MONTH)), path, "parquet")


def run_booking_occupancy(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """Run the occupancy stream until the available input is consumed; return the result table."""
    path = f"{store}/occupancy"
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = (occupancy_stream(spark, source_dir).writeStream.outputMode("update")
             .foreachBatch(lambda df, _: merge_updates(spark, df, path))
             .option("checkpointLocation", f"{store}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_months(spark, path, RESULT_SCHEMA, "parquet").select(*RESULT_COLUMNS)
