"""Entry points of the batch business rules.

Snapshot-producing jobs write the new snapshot under the job's store and never
over the table they read; rejected requests are written with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import operations as O
from larder.operators.booking_replay import replay_bookings
from larder.operators.change_feed import apply_changes, dish_price_periods, patchable_fields
from larder.operators.history import items_at_past_prices
from larder.operators.ownership import field_settings, judge_patches
from larder.operators.warehouse import order_item_lines
from larder.plans.context import JobContext

PAGE_SKIP = 0
PAGE_LIMIT = 10


def lookup_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users behind the booking and order requests, each once."""
    ctx = JobContext(spark, source_dir)
    keys = (ctx.raw("booking_requests").select(F.col("user_id").alias("key"))
            .unionByName(ctx.raw("order_requests").select(F.col("user_id").alias("key"))))
    return O.lookup_rows(ctx.canon.users, keys)


def paginated_listing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First page of each restaurant's order listing, oldest first."""
    orders = JobContext(spark, source_dir).canon.orders.withColumnRenamed("id", "order_id")
    return O.paginate(orders, "restaurant_id", [F.asc_nulls_last("created_at"), "order_id"], "order_id",
                      PAGE_SKIP, PAGE_LIMIT)


def table_availability_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    return O.table_availability(ctx.canon.bookings, ctx.canon.restaurants)


def assign_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    return O.assign_tables(ctx.raw("booking_requests"), ctx.canon.bookings, ctx.canon.restaurants)


def replay_bookings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of every booking and request, given out in order of arrival with cancelled tables used again."""
    ctx = JobContext(spark, source_dir)
    return replay_bookings(ctx.canon.bookings, ctx.raw("booking_requests"), ctx.raw("change_requests"), ctx.canon.restaurants)


def admit_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    return O.admit_orders(ctx.raw("order_requests"), ctx.canon.dishes, ctx.canon.restaurants)


def price_baskets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    return O.price_baskets(ctx.raw("order_requests"), ctx.canon.dishes)


def assign_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids for the admitted order requests, after the largest existing order id."""
    ctx = JobContext(spark, source_dir)
    requests = ctx.raw("order_requests")
    verdicts = O.admit_orders(requests, ctx.canon.dishes, ctx.canon.restaurants)
    accepted = requests.join(verdicts.filter(F.col("reason").isNull()).select("request_id"), "request_id", "left_semi")
    return O.assign_ids(accepted, ctx.canon.orders)


def record_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = JobContext(spark, source_dir).canon
    return O.record_violations(c.users, c.restaurants, c.dishes, c.bookings, c.orders)


def insert_unique_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay sign-ups; write accepted accounts to the user table and rejected ones with their reason."""
    ctx = JobContext(spark, source_dir)
    users = ctx.canon.users
    verdicts = ctx.publish(O.insert_unique_users(users), "signups/verdicts")
    ctx.write(users.join(verdicts.filter("accepted").select("id"), "id", "left_semi"), "signups/users")
    ctx.write(verdicts.filter(~F.col("accepted")), "signups/rejected")
    return verdicts


def upsert_dishes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply dish upserts and write the new catalogue snapshot."""
    ctx = JobContext(spark, source_dir)
    return ctx.publish(O.upsert_dishes(ctx.canon.dishes, ctx.raw("change_requests")), "snapshots/upserted_dishes")


def patch_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply user patches; write rejected requests and the new user snapshot."""
    ctx = JobContext(spark, source_dir)
    snapshot, rejected = O.patch_users(ctx.canon.users, ctx.raw("change_requests"))
    ctx.write(rejected, "snapshots/patch_users_rejected")
    return ctx.publish(snapshot, "snapshots/patched_users")


def apply_cancellations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply cancellations and deactivations; write the updated booking, order and user snapshots."""
    ctx = JobContext(spark, source_dir)
    c = ctx.canon
    results, bookings, orders, users = O.apply_cancellations(ctx.raw("change_requests"), c.bookings, c.orders, c.users)
    ctx.write(bookings, "snapshots/cancelled_bookings")
    ctx.write(orders, "snapshots/cancelled_orders")
    ctx.write(users, "snapshots/deactivated_users")
    return ctx.publish(results, "snapshots/cancellation_results")


def cascade_delete_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply hard deletes with cascades; write snapshots without the removed rows and return what was removed."""
    ctx = JobContext(spark, source_dir)
    c = ctx.canon
    removed = ctx.publish(O.cascade_delete(ctx.raw("change_requests"), c.users, c.restaurants, c.dishes, c.bookings,
                                           c.orders), "snapshots/removed_rows")
    for name, table in [("users", c.users), ("restaurants", c.restaurants), ("dishes", c.dishes),
                        ("bookings", c.bookings), ("orders", c.orders)]:
        ctx.write(O.remove_rows(table, removed, name), f"snapshots/after_delete/{name}")
    return removed


def check_ownership_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    c = ctx.canon
    return O.check_ownership(c.users, c.restaurants, c.dishes, ctx.raw("booking_requests"),
                             ctx.raw("order_requests"), ctx.raw("change_requests"))


def restaurant_patch_ownership_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the restaurant and dish patches of both feeds that the owners made; return the last value of each field set.

    Writes the new restaurant and dish tables, and the refused patches with their reason.
    """
    ctx = JobContext(spark, source_dir)
    c = ctx.canon
    feed = both_feeds(ctx)
    judged = ctx.publish(judge_patches(feed, c.users, c.restaurants, c.dishes), "owned_patches/judged")
    applied = judged.filter("reason is null")
    for entity, table in (("restaurant", c.restaurants), ("dish", c.dishes)):
        patches = applied.filter(F.col("entity") == entity)
        ctx.write(O.apply_field_changes(table, patches, patchable_fields(table)), f"owned_patches/{PATCHED_TABLES[entity]}")
    ctx.write(judged.filter("reason is not null").select("request_id", "reason"), "owned_patches/refused")
    return field_settings(applied)


def find_restaurants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = JobContext(spark, source_dir).canon
    return O.find_restaurants(c.restaurants, c.dishes)


PATCHED_TABLES = {"dish": "dishes", "restaurant": "restaurants", "order": "orders", "booking": "bookings"}


def both_feeds(ctx: JobContext) -> DataFrame:
    """The requests of the ordering service and of the back office."""
    return ctx.raw("change_requests").unionByName(ctx.raw("backoffice_requests"))


def unknown_field_patches(feed: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per patched field that its table does not have or does not let patches set."""
    fields = feed.filter("action = 'patch'").select("request_id", "entity", F.explode("changes.field").alias("field"))
    known = F.lit(False)
    for entity, name in {**PATCHED_TABLES, "user": "users"}.items():
        known = known | ((F.col("entity") == entity) & F.col("field").isin(*patchable_fields(tables[name])))
    return fields.filter(~F.coalesce(known, F.lit(False))).withColumn("reason", F.lit("unknown_field"))


def apply_change_feed(ctx: JobContext) -> dict[str, DataFrame]:
    """New snapshots of all entities after the whole change feed, in request order.

    Patches of fields that a table lacks are written to a table of rejected changes.
    """
    feed = ctx.raw("change_requests")
    tables = ctx.canon.tables
    ctx.write(unknown_field_patches(feed, tables), "snapshots/after_changes_rejected")
    return apply_changes(feed, tables)


def apply_change_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the whole change feed, write every new snapshot and return their row counts."""
    ctx = JobContext(spark, source_dir)
    counts = None
    for name, df in apply_change_feed(ctx).items():
        written = ctx.publish(df, f"snapshots/after_changes/{name}")
        row = written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def dish_price_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dish's price over time from both change feeds, to value past orders at the price of their day."""
    ctx = JobContext(spark, source_dir)
    return dish_price_periods(both_feeds(ctx), ctx.canon.tables)


def order_items_at_past_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line at the price its dish had when the order was placed."""
    ctx = JobContext(spark, source_dir)
    return items_at_past_prices(order_item_lines(ctx.canon.orders), dish_price_periods(both_feeds(ctx), ctx.canon.tables))
