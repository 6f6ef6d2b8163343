"""The seven warehouse views kept up to date while orders, corrected orders and bookings arrive.

A micro-batch touches the months of its rows, and those where earlier versions of its orders were. Only the facts of these
months are built again, from the latest version of each order, so what an earlier version contributed is gone. Four views
have a row per month and need no more. The other three cover all time. For each month, sums that can be added up and the
pairs of location and customer are kept, and the view is put together from these small tables instead of from the facts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators import views as V
from larder.operators.warehouse import fact_order_items, fact_reservations
from larder.schemas import RAW
from larder.session import cut_lineage
from larder.sources.canonical import canonical_bookings, canonical_orders
from larder.sources.raw import stream_raw
from larder.sources.store import complete_versions, new_version, read_months, write_months, write_table
from larder.streaming.orders import MONTH, merge_latest

WRITERS = 4
#: The key of each view; its other numeric columns are its measures.
KEYS = {"revenue_by_month_category": (*MONTH, "category"), "activity_by_location": ("location_id",),
        "order_outcomes": (*MONTH, "restaurant_name"), "warehouse_peak_hours": ("hour", "weekday_name"),
        "customer_frequency": ("user_id",), "restaurant_category_trends": (*MONTH, "category", "restaurant_name"),
        "monthly_totals": tuple(MONTH)}
MONTHLY = ("revenue_by_month_category", "order_outcomes", "restaurant_category_trends", "monthly_totals")
#: A column that every row of a stored table fills; a month without rows is stored as one row with nothing in it.
FILLED = {**{name: "month_name" for name in MONTHLY}, "location_sums": "location_id", "location_customers": "location_id",
          "order_hours": "hour", "user_orders": "user_id", "booking_hours": "hour", "user_bookings": "user_id"}


def _order_parts(fact: DataFrame, star) -> dict[str, DataFrame]:
    """Everything the views need from the order facts of some months."""
    kept = fact.filter("is_cancelled = 0")
    no_bookings = fact_reservations(canonical_bookings(fact.sparkSession.createDataFrame([], RAW["bookings"]))[0])
    return {"revenue_by_month_category": V.revenue_by_month_category(fact, star.dim_product),
            "order_outcomes": V.order_outcomes(fact, star.dim_restaurant),
            "restaurant_category_trends": V.restaurant_category_trends(fact, star.dim_product),
            "monthly_totals": V.monthly_totals(fact),
            "location_sums": kept.groupBy(*MONTH, "location_id").agg(*V.location_sums()),
            "location_customers": kept.select(*MONTH, "location_id", "user_id").distinct(),
            "order_hours": V.hourly_counts(fact, no_bookings, tuple(MONTH)),
            "user_orders": V.orders_per_user(fact, tuple(MONTH))}


def _booking_parts(fact: DataFrame, star) -> dict[str, DataFrame]:
    """Everything the views need from the reservation facts of some months."""
    no_orders = _order_facts(fact.sparkSession.createDataFrame([], RAW["food_orders"]), star)
    return {"booking_hours": V.hourly_counts(no_orders, fact, tuple(MONTH)),
            "user_bookings": V.reservations_per_user(fact, tuple(MONTH))}


def _order_facts(rows: DataFrame, star) -> DataFrame:
    return fact_order_items(canonical_orders(rows)[0], star.ctx.canon.dishes)


def _empty_parts(spark: SparkSession, star) -> dict[str, DataFrame]:
    """All stored tables without rows, for their schemas."""
    no_bookings = fact_reservations(canonical_bookings(spark.createDataFrame([], RAW["bookings"]))[0])
    return {**_order_parts(_order_facts(spark.createDataFrame([], RAW["food_orders"]), star), star), **_booking_parts(no_bookings, star)}


def _write_parts(parts: dict[str, DataFrame], store: str, touched: DataFrame) -> None:
    """Replace the touched months of several tables. They are small, so they are written side by side."""
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(lambda name: write_months(parts[name], f"{store}/{name}", "parquet", touched), parts))


def apply_orders_batch(spark: SparkSession, batch: DataFrame, star, store: str, schemas: dict[str, DataFrame]) -> None:
    """Bring the tables that come from orders up to date with one micro-batch."""
    touched, latest = merge_latest(spark, batch, f"{store}/latest_orders")
    _write_parts(_order_parts(cut_lineage(_order_facts(latest.drop(*MONTH), star)), star), store, touched.dropna())
    _put_together(spark, star, store, schemas)


def apply_bookings_batch(spark: SparkSession, batch: DataFrame, star, store: str, schemas: dict[str, DataFrame]) -> None:
    """Bring the tables that come from bookings up to date with one micro-batch."""
    batch = batch.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    touched = cut_lineage(batch.select(*MONTH).distinct())
    seen = read_months(spark, f"{store}/bookings", batch.schema, "parquet").filter("id is not null").join(touched, MONTH, "left_semi")
    merged = cut_lineage(seen.select(*batch.columns).unionByName(batch).dropDuplicates(["id"]))
    write_months(merged, f"{store}/bookings", "parquet", touched)
    _write_parts(_booking_parts(fact_reservations(canonical_bookings(merged)[0]), star), store, touched)
    _put_together(spark, star, store, schemas)


def _put_together(spark: SparkSession, star, store: str, schemas: dict[str, DataFrame]) -> None:
    """Write the three views over all time from the tables kept per month."""
    part = lambda name: read_months(spark, f"{store}/{name}", schemas[name].schema, "parquet").filter(F.col(FILLED[name]).isNotNull())
    total = lambda *names: [F.sum(name).alias(name) for name in names]
    customers = part("location_customers").groupBy("location_id").agg(F.countDistinct("user_id").alias("customers"))
    locations = part("location_sums").groupBy("location_id").agg(*total("orders", "_order_rev", "_rev")).join(customers, "location_id")
    hours = part("order_hours").unionByName(part("booking_hours")).groupBy("hour", "weekday_name", "is_weekend").agg(
        *total("reservations", "guests", "orders", "_rev"))
    orders = part("user_orders").groupBy("user_id").agg(*total("orders", "_spend"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    bookings = part("user_bookings").groupBy("user_id").agg(*total("reservations"))
    for name, view in {"activity_by_location": V.location_report(locations, star.dim_location), "warehouse_peak_hours": V.peak_hours_report(hours),
                       "customer_frequency": V.customer_report(star.dim_user, orders, bookings)}.items():
        write_table(view, new_version(f"{store}/{name}"))


def run_dashboard_views(spark: SparkSession, source_dir: str, star, store: str) -> dict[str, DataFrame]:
    """Apply the orders and bookings that have arrived; return the seven views as stored."""
    schemas = _empty_parts(spark, star)
    for table, apply in (("food_orders", apply_orders_batch), ("bookings", apply_bookings_batch)):
        query = (stream_raw(spark, source_dir, table).writeStream
                 .foreachBatch(lambda df, _, apply=apply: apply(spark, df, star, store, schemas))
                 .option("checkpointLocation", f"{store}/_checkpoint_{table}").trigger(availableNow=True).start())
        query.awaitTermination()
    if not complete_versions(spark, f"{store}/customer_frequency"):
        _put_together(spark, star, store, schemas)
    monthly = {name: read_months(spark, f"{store}/{name}", schemas[name].schema, "parquet").filter(F.col(FILLED[name]).isNotNull())
               for name in MONTHLY}
    return {name: monthly[name] if name in monthly else spark.read.parquet(complete_versions(spark, f"{store}/{name}")[0]) for name in KEYS}


def control_totals(views: dict[str, DataFrame]) -> DataFrame:
    """``(view, measure, rows, total)``: the sum of every measure of every view, to compare with a full rebuild."""
    out = None
    for name, view in views.items():
        measures = [f.name for f in view.schema if isinstance(f.dataType, T.NumericType) and f.name not in KEYS[name]]
        sums = view.agg(F.count(F.lit(1)).alias("rows"), *[F.sum(m).cast("double").alias(m) for m in measures])
        rows = sums.select(F.lit(name).alias("view"), "rows", F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("total")) for m in measures])))
        rows = rows.select("view", "measure", "rows", "total")
        out = rows if out is None else out.unionByName(rows)
    return out
