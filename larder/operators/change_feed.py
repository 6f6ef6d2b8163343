"""The whole change feed applied to all tables in request order.

Nothing is replayed one request at a time. Every request becomes a write of fields at its moment (an upsert writes all
fields, a cancellation the status), and the last write of each field wins. Deletes are worked out first: a row goes when it
is deleted or when the row it belongs to at that moment goes. Only a dish can come back, by a later upsert, which leaves
nothing of what it was before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.operations import apply_field_changes, judge_user_patches
from larder.operators.ownership import holding_periods
from larder.session import cut_lineage

FIXED_FIELDS = ("id", "items", "created_at", "updated_at")
#: The rows that each table's rows belong to: column and table.
BELONGS_TO = {"users": {}, "restaurants": {"admin_id": "users"}, "dishes": {"restaurant_id": "restaurants"},
              "bookings": {"user_id": "users", "restaurant_id": "restaurants"},
              "orders": {"user_id": "users", "restaurant_id": "restaurants"}}
#: What a request may ask for.
ALLOWED = """action = 'patch' and entity in ('user', 'restaurant', 'dish', 'booking', 'order') or action = 'upsert' and entity = 'dish'
or action = 'cancel' and entity in ('booking', 'order') or action = 'deactivate' and entity = 'user'
or action = 'delete' and entity in ('user', 'restaurant', 'dish')"""
ENTITIES = {"users": "user", "restaurants": "restaurant", "dishes": "dish", "bookings": "booking", "orders": "order"}


def patchable_fields(table: DataFrame) -> dict[str, str]:
    """The fields of a table that patches may set, with their types."""
    return {name: kind for name, kind in table.dtypes if name not in FIXED_FIELDS}


def last_entry(field: str):
    """What a request's ``changes`` set a field to at last; null if they don't list it."""
    return F.try_element_at(F.filter("changes", lambda c: c["field"] == field), F.lit(-1))


def _one_change(field: str, value: str):
    return F.array(F.struct(F.lit(field).alias("field"), F.lit(value).alias("value")))


def _removals(writes: dict[str, DataFrame], feed: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table ``(id, gone)``: the rows that deletes reach, and when."""
    removals: dict[str, DataFrame] = {}
    for name, parents in BELONGS_TO.items():
        gone = feed.filter((F.col("action") == "delete") & (F.col("entity") == ENTITIES[name])).select(
            F.col("target_id").alias("id"), F.col("k").alias("gone"))
        for column, parent in parents.items():
            moves = writes[name].withColumn("entry", last_entry(column)).filter("entry is not null").select(
                F.col("target_id").alias("row"), "k", F.col("entry.value").alias("text"),
                F.col("entry.value").try_cast("long").alias("holder")).filter("text is null or holder is not null")
            held = holding_periods(tables[name].select(F.col("id").alias("row"), F.col(column).alias("holder")), moves)
            lost = removals[parent].withColumnRenamed("id", "holder")
            then = (F.col("since").isNull() | (F.col("since") < F.col("gone"))) & (F.col("until").isNull() | (F.col("until") > F.col("gone")))
            gone = gone.unionByName(held.join(lost, "holder").filter(then).select(F.col("row").alias("id"), "gone"))
        if name != "dishes":  # What cannot come back goes only once, and takes nothing along later.
            gone = gone.groupBy("id").agg(F.min("gone").alias("gone")).join(tables[name].select("id"), "id", "left_semi")
        removals[name] = cut_lineage(gone)
    return removals


def _booking_cancellations(feed: DataFrame, bookings: DataFrame) -> DataFrame:
    """``(request_id, target_id, k, reason)``: the booking cancellations, judged by the booking's user and status at that moment.

    After its user's attempt a booking is never reserved, whether the attempt counted or not, until a patch reserves it.
    """
    events = feed.filter("entity = 'booking' and action in ('patch', 'cancel')")
    asked = events.filter("action = 'cancel'").select("target_id").distinct()
    start = bookings.select(F.col("id").alias("target_id"), F.struct("user_id").alias("owner"), F.struct("status").alias("state"))
    user, status = last_entry("user_id"), last_entry("status")
    usable = user["value"].isNull() | user["value"].try_cast("long").isNotNull()
    moves = events.select(
        "request_id", "target_id", "k", "action", "requested_by",
        F.when((F.col("action") == "patch") & user.isNotNull() & usable, F.struct(user["value"].try_cast("long").alias("user_id"))).alias("owner"),
        F.when((F.col("action") == "patch") & status.isNotNull(), F.struct(status["value"].alias("status"))).alias("state"))
    rows = start.unionByName(moves, allowMissingColumns=True).join(asked, "target_id", "left_semi")
    before = Window.partitionBy("target_id").orderBy(F.asc_nulls_first("k")).rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce((F.col("action") == "cancel") & (F.last("owner", True).over(before)["user_id"] == F.col("requested_by")), F.lit(False))
    rows = rows.withColumn("own", own).withColumn(
        "state", F.when(F.col("own"), F.struct(F.lit("cancelled").alias("status"))).otherwise(F.col("state")))
    rows = rows.withColumn("was", F.last("state", True).over(before)["status"])
    reason = F.when(~F.col("own"), "not_owner").when(~F.col("was").eqNullSafe("reserved"), "not_cancellable")
    return rows.filter("action = 'cancel'").select("request_id", "target_id", "k", reason.alias("reason"))


def _writes(feed: DataFrame, dishes: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """The feed with its order ``k``, the dish upserts as writes of all fields, and the patches (and upserts) per table."""
    feed = feed.withColumn("k", F.struct(F.col("requested_at").alias("at"), F.col("request_id").alias("id")))
    changes = ["target_id", "k", "changes"]
    writes = {name: feed.filter((F.col("entity") == entity) & (F.col("action") == "patch")).select(*changes)
              for name, entity in ENTITIES.items()}
    whole = F.array(*[F.struct(F.lit(f).alias("field"), last_entry(f)["value"].alias("value")) for f in patchable_fields(dishes)])
    upserts = feed.filter("entity = 'dish' and action = 'upsert'").withColumn("changes", whole).select(*changes)
    writes["dishes"] = writes["dishes"].unionByName(upserts)
    return feed, upserts, writes


def _with_standing_target(feed: DataFrame, tables: dict[str, DataFrame], upserts: DataFrame, removals: dict[str, DataFrame]) -> DataFrame:
    """``request_id`` of the requests whose target exists at their moment."""
    found = feed.limit(0).select("request_id")
    for name, entity in ENTITIES.items():
        own = feed.filter(F.col("entity") == entity).select("request_id", "k", F.col("target_id").alias("id"))
        old = tables[name].select("id").join(own, "id", "left_semi")
        if name == "dishes":  # These may go and come back.
            events = (own.unionByName(old.withColumn("exists", F.lit(True)), True)
                      .unionByName(upserts.select(F.col("target_id").alias("id"), "k", F.lit(True).alias("exists")), True)
                      .unionByName(removals[name].select("id", F.col("gone").alias("k"), F.lit(False).alias("exists")), True))
            before = Window.partitionBy("id").orderBy(F.asc_nulls_first("k"), F.asc_nulls_first("exists"))
            standing = events.withColumn("stands", F.last("exists", True).over(before)).filter("request_id is not null and stands")
        else:
            standing = own.join(old, "id", "left_semi").join(removals[name], "id", "left").filter("gone is null or k <= gone")
        found = found.unionByName(standing.select("request_id"))
    return found


@dataclass
class SettledFeed:
    """What a feed does to the tables: writes and removals per table, dish upserts, and what became of each request."""

    writes: dict[str, DataFrame]
    removals: dict[str, DataFrame]
    upserts: DataFrame
    results: DataFrame


def settle_feed(feed: DataFrame, tables: dict[str, DataFrame]) -> SettledFeed:
    """Decide all requests of ``feed`` in (requested_at, request_id) order.

    A patch may set any field but those in ``FIXED_FIELDS``; one that gives a user an email which another user has at that
    moment is refused as a whole. ``results`` has ``(request_id, applied, reason)``, with the reasons 'unsupported',
    'unknown_target', 'email_taken', 'not_owner' and 'not_cancellable'.
    """
    asked = feed.select("request_id", F.coalesce(F.expr(ALLOWED), F.lit(False)).alias("allowed"), "action")
    feed, upserts, writes = _writes(feed.filter(ALLOWED), tables["dishes"])
    changes = ["target_id", "k", "changes"]
    removals = _removals(writes, feed, tables)

    left = removals["users"].select(F.col("id").alias("user"), F.col("gone").alias("k"))
    too_late = feed.join(left.select(F.col("user").alias("target_id"), F.col("k").alias("gone")), "target_id").filter(
        "entity = 'user' and k > gone").select("request_id")
    patches, rejected = judge_user_patches(tables["users"], feed.join(too_late, "request_id", "left_anti").drop("k"), left)
    off = feed.filter("entity = 'user' and action = 'deactivate'").withColumn("changes", _one_change("active", "false"))
    writes["users"] = patches.select(*changes).unionByName(off.select(*changes))
    cancelled = feed.filter("entity = 'order' and action = 'cancel'").withColumn("changes", _one_change("status", "cancelled"))
    writes["orders"] = writes["orders"].unionByName(cancelled.select(*changes))
    cancels = _booking_cancellations(feed, tables["bookings"])
    done = cancels.filter("reason is null").withColumn("changes", _one_change("status", "cancelled"))
    writes["bookings"] = writes["bookings"].unionByName(done.select(*changes))

    standing = _with_standing_target(feed, tables, upserts, removals).withColumn("stands", F.lit(True))
    refused = rejected.unionByName(cancels.select("request_id", "reason")).filter("reason is not null")
    reason = (F.when(~F.col("allowed"), "unsupported").when(F.col("action") == "upsert", None)
              .when(F.col("stands").isNull(), "unknown_target").otherwise(F.col("reason")))
    results = (asked.join(standing, "request_id", "left").join(refused, "request_id", "left")
               .withColumn("reason", reason).select("request_id", F.col("reason").isNull().alias("applied"), "reason"))
    return SettledFeed(writes, removals, upserts, results)


def apply_settled(settled: SettledFeed, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """New versions of the tables users, restaurants, dishes, bookings and orders after the requests of a settled feed."""
    last = {name: gone.groupBy("id").agg(F.max("gone").alias("gone")) for name, gone in settled.removals.items()}
    kept = {name: table.join(last[name], "id", "left_anti").select(*table.columns) for name, table in tables.items()}
    born = (settled.upserts.select(F.col("target_id").alias("id"), "k").join(last["dishes"], "id", "left")
            .filter("gone is null or k > gone").groupBy("id").agg(F.min("k.at").alias("created_at"))
            .join(kept["dishes"].select("id"), "id", "left_anti"))
    kept["dishes"] = kept["dishes"].unionByName(born, allowMissingColumns=True)
    return {name: apply_field_changes(table, settled.writes[name], patchable_fields(table)) for name, table in kept.items()}


def apply_changes(feed: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables after all requests of ``feed``, decided as ``settle_feed`` says."""
    return apply_settled(settle_feed(feed, tables), tables)


def dish_price_periods(feed: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``(product_id, valid_from, valid_to, price)``: every dish's price over time, as ``apply_changes`` would leave it.

    ``valid_to`` is exclusive, and null while the price holds. A deleted dish has no price until an upsert brings it back.
    Of several requests at the same time only the state after the last one counts.
    """
    feed, upserts, writes = _writes(feed, tables["dishes"])
    removed = _removals(writes, feed, tables)["dishes"].select("id", F.col("gone").alias("k"), F.lit(False).alias("exists"))
    entry = last_entry("price")
    price = entry["value"].try_cast("decimal(18,2)")
    patches = feed.filter("entity = 'dish' and action = 'patch'").filter(
        entry.isNotNull() & (entry["value"].isNull() | price.isNotNull()))
    events = (tables["dishes"].select("id", F.col("created_at").alias("at"), F.lit(True).alias("exists"), "price")
              .unionByName(upserts.select(F.col("target_id").alias("id"), "k", "k.at", F.lit(True).alias("exists"), price.alias("price")), True)
              .unionByName(patches.select(F.col("target_id").alias("id"), "k", "k.at", price.alias("price")), True)
              .unionByName(removed.withColumn("at", F.col("k.at")), True))
    of_dish = Window.partitionBy("id").orderBy(F.asc_nulls_first("k"))
    so_far = of_dish.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("exists", F.coalesce(F.last("exists", True).over(so_far), F.lit(False)))
    state = F.when(F.col("exists"), F.struct("price"))
    states = events.select("id", "k", "at", state.alias("state"), F.lead("at").over(of_dish).alias("next")).filter(
        "next is null or next != at")
    changed = states.withColumn("before", F.lag("state").over(of_dish)).filter(~F.col("state").eqNullSafe(F.col("before")))
    return changed.withColumn("valid_to", F.lead("at").over(of_dish)).filter("state is not null").select(
        F.col("id").alias("product_id"), F.col("at").alias("valid_from"), "valid_to", "state.price")
