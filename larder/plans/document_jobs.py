"""Entry points that load the document store's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import document_sync as D
from larder.plans.context import JobContext


def document_store_sync_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all exports; write the five new tables and the rejected documents, and return each document's outcome."""
    ctx = JobContext(spark, source_dir)
    parsed = D.parse_documents(ctx.raw("document_exports"))
    latest = ctx.publish(D.latest_documents(parsed), "document_sync/latest")
    tables = {name: getattr(ctx.canon, name) for name in D.RAW_TABLES}
    for name, table in tables.items():
        ctx.write(D.merge_documents(table, latest, name), f"document_sync/{name}")
    ctx.write(parsed.filter("reason is not null").select("doc_key", "collection", "reason"), "document_sync/rejected")
    return D.document_outcomes(parsed, latest, tables)


def _merged(spark: SparkSession, source_dir: str, collection: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    exports = ctx.raw("document_exports").filter(F.col("collection") == collection)
    latest = D.latest_documents(D.parse_documents(exports))
    return D.merge_documents(getattr(ctx.canon, collection), latest, collection)


def merged_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All orders of both stores, documents loaded over the relational rows."""
    return _merged(spark, source_dir, "orders")


def merged_bookings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All bookings of both stores, documents loaded over the relational rows."""
    return _merged(spark, source_dir, "bookings")
