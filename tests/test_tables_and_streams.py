"""Versioned tables, and streams that must end with what the batch queries give."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from larder.plans import streaming_jobs
from larder.schemas import RAW
from larder.streaming.orders import hourly_activity


@pytest.fixture()
def order_files(spark, tmp_path):
    """A folder that takes files of order rows made up for the test, one file per call."""
    folder = str(tmp_path / "source")

    def add(*rows: tuple) -> None:
        made = [{"id": i, "user_id": 1, "restaurant_id": 1, "items": '[{"menu_id": 1, "quantity": 2}]', "status": status,
                 "created_at": created and datetime.datetime.fromisoformat(created), "delivery_type": kind,
                 "updated_at": datetime.datetime(2024, 6, 1, second=version)} for i, version, status, created, kind in rows]
        df = spark.createDataFrame(made, "id long, user_id long, restaurant_id long, items string, status string,"
                                         " created_at timestamp_ntz, delivery_type string, updated_at timestamp_ntz")
        for field in RAW["food_orders"].fields:
            if field.name not in df.columns:
                df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
        amounts = {c: F.lit(10).cast(RAW["food_orders"][c].dataType) for c in ("subtotal", "tax", "total")}
        df.withColumns(amounts).select(*RAW["food_orders"].fieldNames()).coalesce(1).write.mode("append").parquet(
            os.path.join(folder, "food_orders.parquet"))

    return folder, add


def test_booking_stream_equals_batch(spark, small):
    got = streaming_jobs.streaming_booking_occupancy_job(spark, small)
    rows = spark.read.parquet(f"{small}/bookings.parquet").dropDuplicates(["id"])
    status = F.lower(F.trim("status"))
    want = rows.filter(status.isin("reserved", "cancelled")).groupBy("restaurant_id", "date").agg(
        F.count(F.when(status == "reserved", 1)).alias("active"))
    assert sorted(map(tuple, got.select("restaurant_id", "date", "active").collect())) == sorted(map(tuple, want.collect()))
