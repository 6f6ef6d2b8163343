"""Entry points of the streaming jobs; each runs until the available input is consumed.

A stream keeps its checkpoint and state under the job's store, so running the
entry point again only processes input that arrived since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.context import JobContext
from larder.plans.report_jobs import Star
from larder.streaming.bookings import run_booking_occupancy
from larder.streaming.changes import run_change_feed
from larder.streaming.dashboard import control_totals, run_dashboard_views
from larder.streaming.orders import run_hourly_activity, run_order_facts


def streaming_order_facts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    return run_order_facts(spark, source_dir, ctx.canon.dishes, ctx.path("streams/order_facts"))


def streaming_hourly_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    return run_hourly_activity(spark, source_dir, ctx.path("streams/hourly_activity"))


def streaming_booking_occupancy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    return run_booking_occupancy(spark, source_dir, ctx.path("streams/booking_occupancy"))


def streaming_change_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every request of both change feeds; keeps current tables under the job's store."""
    ctx = JobContext(spark, source_dir)
    return run_change_feed(spark, source_dir, ctx.canon.tables, ctx.path("streams/change_feed"))


def streaming_dashboard_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals of the seven warehouse views, which are kept up to date from arriving orders and bookings."""
    ctx = JobContext(spark, source_dir)
    return control_totals(run_dashboard_views(spark, source_dir, Star(ctx), ctx.path("streams/dashboard")))
