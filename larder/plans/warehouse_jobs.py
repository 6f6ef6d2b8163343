"""Warehouse loads and dashboard snapshots.

The warehouse is a set of ORC tables (Snappy) under the job's store: five
dimensions replaced whole and two facts partitioned by (year, month) of which
only the months present in the input are replaced. Every write is an
overwrite, so rerunning a load after a failure leaves no duplicates.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import normalized
from larder.operators import views
from larder.operators import warehouse as W
from larder.operators.change_feed import settle_feed
from larder.operators.history import row_versions, versioned_dimension, with_version_then
from larder.operators.warehouse import order_item_lines
from larder.plans.context import JobContext
from larder.plans.operation_jobs import both_feeds
from larder.plans.report_jobs import Star
from larder.sources import catalog
from larder.sources.store import complete_versions, read_months, write_months

DIMENSIONS = ["dim_time", "dim_user", "dim_restaurant", "dim_product", "dim_location"]
FACTS = {"fact_order_items": W.FACT_ORDER_COLUMNS, "fact_reservations": W.FACT_RESERVATION_COLUMNS}
WAREHOUSE_TABLES = DIMENSIONS + list(FACTS)
REPORT_SCHEMA = "table_name string, year int, month int, rows bigint"
DASHBOARD_VIEWS = ["revenue_by_month_category", "activity_by_location", "order_outcomes"]


def _table(name: str) -> str:
    return f"warehouse/{name}"


def star_tables(star: Star) -> dict[str, DataFrame]:
    return {"dim_time": star.dim_time, "dim_user": star.dim_user, "dim_restaurant": star.dim_restaurant,
            "dim_product": star.dim_product, "dim_location": star.dim_location,
            "fact_order_items": star.fact_orders, "fact_reservations": star.fact_reservations}


def load_warehouse(ctx: JobContext) -> DataFrame:
    """Write the star schema and return the load report, counted on the written tables."""
    tables = star_tables(Star(ctx))
    written = [ctx.publish(tables[name], _table(name), fmt="orc").select(
        F.lit(name).alias("table_name"), F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"))
        for name in DIMENSIONS]
    for name in FACTS:
        write_months(tables[name], ctx.path(_table(name)))
        # Only what this run wrote: a month without source rows keeps its older rows and is not reported.
        loaded = ctx.spark.read.schema(tables[name].schema).orc(complete_versions(ctx.spark, ctx.path(_table(name)))[0])
        written.append(loaded.select(F.lit(name).alias("table_name"), "year", "month"))
    show_in_catalog(ctx, WAREHOUSE_TABLES)
    rows = reduce(DataFrame.unionByName, written)
    counts = rows.groupBy("table_name", "year", "month").agg(F.count(F.lit(1)).alias("rows"))
    expected = ctx.spark.createDataFrame([(name, None, None, 0) for name in DIMENSIONS], REPORT_SCHEMA)
    empty = expected.join(counts.select("table_name"), "table_name", "left_anti")
    return counts.unionByName(empty)


def catalog_schema(ctx: JobContext) -> str:
    """The catalogue schema of the job's warehouse; every source folder has its own."""
    return re.sub(r"\W", "_", f"larder_{ctx.store.rsplit('/', 1)[1]}").lower()


def show_in_catalog(ctx: JobContext, names: list[str]) -> None:
    """Let the warehouse tables that are declared in the catalogue show what was last loaded."""
    schema = catalog_schema(ctx)
    if ctx.spark.catalog.databaseExists(schema):
        for name in names:
            catalog.point_to_newest(ctx.spark, schema, name, ctx.path(_table(name)))


def declare_warehouse(ctx: JobContext) -> str:
    """Declare the seven warehouse tables and seven views in the catalogue where absent; return their schema's name."""
    schema = catalog_schema(ctx)
    ctx.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, table in star_tables(Star(ctx)).items():
        catalog.declare_table(ctx.spark, schema, name, table.schema, ctx.path(_table(name)))
    catalog.declare_views(ctx.spark, schema)
    return schema


def warehouse_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare the warehouse in the catalogue and load it; returns one row per column of what can be queried by name."""
    ctx = JobContext(spark, source_dir)
    schema = declare_warehouse(ctx)
    load_warehouse(ctx)
    names = [(name, "table") for name in WAREHOUSE_TABLES] + [(name, "view") for name in catalog.VIEWS]
    return reduce(DataFrame.unionByName, [catalog.describe(spark.table(f"{schema}.{name}"), name, kind) for name, kind in names])


def warehouse_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily load of the star schema; returns one report row per dimension and per fact partition."""
    ctx = JobContext(spark, source_dir)
    return ctx.publish(load_warehouse(ctx).coalesce(1), "warehouse/_load_report")


def read_warehouse(ctx: JobContext, name: str) -> DataFrame | None:
    """A warehouse table as last written; None if it never was."""
    if name in DIMENSIONS:
        return ctx.read(_table(name), "orc")
    versions = complete_versions(ctx.spark, ctx.path(_table(name)))
    return read_months(ctx.spark, ctx.path(_table(name)), star_tables(Star(ctx))[name].schema) if versions else None


def incremental_load(ctx: JobContext, mark_table: str = "warehouse/_incremental_mark") -> DataFrame:
    """Rewrite only the fact months touched by rows changed since the stored mark, then advance the mark.

    The new mark is taken first. Rows that arrive later are above it, so the next run finds their months.
    """
    spark = ctx.spark
    stored = ctx.read(mark_table)
    mark = stored.first()["mark"] if stored is not None else None
    raw_orders = ctx.raw("food_orders")
    raw_bookings = ctx.raw("bookings")

    latest = raw_orders.select("updated_at").unionByName(raw_bookings.select("updated_at")).agg(F.max("updated_at")).first()[0]

    def changed(df):
        upto = df.filter(F.col("updated_at") <= F.lit(latest))
        return upto if mark is None else upto.filter(F.col("updated_at") > F.lit(mark))

    order_months = (changed(raw_orders).filter(F.col("created_at").isNotNull())
                    .select(F.year("created_at").alias("year"), F.month("created_at").alias("month")).distinct())
    booking_months = changed(raw_bookings).select(F.year("date").alias("year"), F.month("date").alias("month")).distinct()
    touched = (order_months.select(F.lit("fact_order_items").alias("table_name"), "year", "month")
               .unionByName(booking_months.select(F.lit("fact_reservations").alias("table_name"), "year", "month")))
    touched = ctx.publish(touched, "warehouse/_incremental_touched")
    if touched.isEmpty():
        return touched
    star = Star(ctx)
    tables = {"fact_order_items": star.fact_orders, "fact_reservations": star.fact_reservations}
    for name, fact in tables.items():
        months = touched.filter(F.col("table_name") == name).select("year", "month")
        changed = fact.join(F.broadcast(months), ["year", "month"], "left_semi").select(*fact.columns)
        write_months(changed, ctx.path(_table(name)))
    show_in_catalog(ctx, list(tables))
    ctx.write(spark.createDataFrame([(latest,)], "mark timestamp_ntz"), mark_table)
    return touched


def incremental_warehouse_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental_load(JobContext(spark, source_dir))


def _simplified(df: DataFrame) -> DataFrame:
    def target(dt):
        if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return "bigint"
        if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
            return "double"
        return "string"
    return df.select(*[F.col(f.name).cast(target(f.dataType)).alias(f.name) for f in df.schema.fields])


def materialize_views(ctx: JobContext) -> DataFrame:
    """Snapshot the three dashboard views with simplified types; returns one row per written column."""
    star = Star(ctx)
    results = {"revenue_by_month_category": views.revenue_by_month_category(star.fact_orders, star.dim_product),
               "activity_by_location": views.activity_by_location(star.fact_orders, star.dim_location),
               "order_outcomes": views.order_outcomes(star.fact_orders, star.dim_restaurant)}
    spark = ctx.spark
    rows = []
    for name, df in results.items():
        written = ctx.publish(_simplified(df), f"dashboard/{name}")
        n = written.count()
        for f in written.schema.fields:
            rows.append((name, f.name, f.dataType.simpleString(), n))
    return spark.createDataFrame(rows, "view string, column_name string, data_type string, rows bigint")


def materialize_dashboard_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize_views(JobContext(spark, source_dir))


#: Versioned dimensions: table, id column of order lines, key column, and the columns kept over time.
VERSIONED = {"user": ("users", "user_id", "user_key", {"name": "string", "email": "string"}),
             "restaurant": ("restaurants", "restaurant_id", "restaurant_key", {"name": "string", "address": "string"}),
             "product": ("dishes", "menu_id", "product_key", {"name": "string", "category": "string"})}


def versioned_load(ctx: JobContext) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write user, restaurant and product dimensions with one row per version, and an order-item fact that points to them.

    Returns the dimensions and the fact as written. Both change feeds make the versions.
    """
    tables = ctx.canon.tables
    settled = settle_feed(both_feeds(ctx), tables)
    fact = order_item_lines(ctx.canon.orders).filter("created_at is not null")
    dimensions = {}
    for name, (table, row_id, key, fields) in VERSIONED.items():
        births = settled.upserts if table == "dishes" else settled.upserts.limit(0)
        versions = row_versions(tables[table], settled.writes[table], settled.removals[table], births, fields)
        if "category" in fields:
            versions = versions.withColumn("category", F.nullif(normalized(F.col("category")), F.lit("")))
        dimensions[name] = ctx.publish(versioned_dimension(versions, key), f"warehouse_history/dim_{name}", "orc")
        fact = with_version_then(fact, dimensions[name], row_id, key)
    return dimensions, ctx.publish(fact.drop("created_at"), "warehouse_history/fact_order_items", "orc")


def versioned_warehouse_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load dimensions with their history; returns every order line with the names, address and category of its day."""
    dimensions, lines = versioned_load(JobContext(spark, source_dir))
    for name, (_, _, key, fields) in VERSIONED.items():
        lines = lines.join(dimensions[name].select(key, *[F.col(f).alias(f"{name}_{f}") for f in fields]), key, "left")
    return lines.select("order_id", "position", "user_name", "user_email", "restaurant_name", "restaurant_address", "product_name",
                        F.col("product_category").alias("category"))
