"""Patches of restaurants and dishes, judged by who owns the restaurant at that moment.

Patches may hand a restaurant to another admin or move a dish to another restaurant, so whether a patch counts depends on
those before it. Only such transfers need deciding in order: every one is judged by the owners that the transfers accepted
so far give, again and again, until no decision changes. Each round settles at least one more transfer of any chain. All
other patches are then judged at once, by joining them with the periods in which each owner held a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import cut_lineage


def holding_periods(start: DataFrame, transfers: DataFrame) -> DataFrame:
    """``(row, since, until, holder)``: who holds each row of ``start (row, holder)`` after which transfer, and up to which."""
    events = start.select("row", F.lit(None).cast("struct<at:timestamp_ntz,id:bigint>").alias("since"), "holder").unionByName(
        transfers.select("row", F.col("k").alias("since"), "holder"))
    until = F.lead("since").over(Window.partitionBy("row").orderBy(F.asc_nulls_first("since")))
    return events.withColumn("until", until)


def _held(patches: DataFrame, row: str, periods: DataFrame, name: str) -> DataFrame:
    """``patches`` with the holder, as ``name``, of the row in column ``row`` just before the patch, and ``name_known``."""
    p = periods.select(F.col("row").alias("_row"), "since", "until", F.col("holder").alias(name), F.lit(True).alias(f"{name}_known"))
    then = ((F.col(row) == F.col("_row")) & (F.col("since").isNull() | (F.col("since") < F.col("k")))
            & (F.col("until").isNull() | (F.col("until") >= F.col("k"))))
    return patches.join(p, then, "left").drop("_row", "since", "until")


def _settle(start: DataFrame, transfers: DataFrame, owner: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The periods that result from those of ``transfers`` that their row's owner asked for.

    ``owner(transfers, periods)`` adds the column ``admin``, the owner before each transfer.
    """
    accepted = transfers = cut_lineage(transfers)
    while True:
        judged = owner(transfers, holding_periods(start, accepted)).filter("admin = requested_by").select(*transfers.columns)
        judged = cut_lineage(judged)
        same = (judged.join(accepted, "request_id", "left_anti").isEmpty()
                and accepted.join(judged, "request_id", "left_anti").isEmpty())
        accepted = judged
        if same:
            return holding_periods(start, accepted)


def judge_patches(requests: DataFrame, users: DataFrame, restaurants: DataFrame, dishes: DataFrame) -> DataFrame:
    """The restaurant and dish patches among ``requests`` with the reason to refuse them, null for those to apply.

    Reasons, the first that fits: 'unknown_user', 'wrong_role' (not an admin), 'unknown_dish', 'unknown_restaurant' and
    'not_owner'. Patches count in (requested_at, request_id) order. Other requests are left out.
    """
    patches = (requests.filter("action = 'patch' and entity in ('restaurant', 'dish')")
               .withColumn("k", F.struct(F.col("requested_at").alias("at"), F.col("request_id").alias("id")))
               .join(users.select(F.col("id").alias("requested_by"), "role"), "requested_by", "left"))

    def transfers(entity: str, field: str) -> DataFrame:
        """Patches by admins that set ``field``; a value that is no id changes nothing."""
        entry = F.try_element_at(F.filter("changes", lambda c: c["field"] == field), F.lit(-1))
        rows = patches.filter((F.col("entity") == entity) & (F.col("role") == "admin")).withColumn("entry", entry)
        holder = F.col("entry.value").try_cast("long")
        return rows.filter(F.col("entry").isNotNull() & (F.col("entry.value").isNull() | holder.isNotNull())).select(
            "request_id", "requested_by", "k", F.col("target_id").alias("row"), holder.alias("holder"))

    owners = _settle(restaurants.select(F.col("id").alias("row"), F.col("admin_id").alias("holder")),
                     transfers("restaurant", "admin_id"), lambda moves, held: _held(moves, "row", held, "admin"))
    menus = _settle(dishes.select(F.col("id").alias("row"), F.col("restaurant_id").alias("holder")),
                    transfers("dish", "restaurant_id"),
                    lambda moves, held: _held(_held(moves, "row", held, "place"), "place", owners, "admin"))
    of_dishes = _held(patches.filter("entity = 'dish'"), "target_id", menus, "place")
    of_restaurants = patches.filter("entity = 'restaurant'").withColumns({"place": F.col("target_id"), "place_known": F.lit(True)})
    reason = (F.when(F.col("role").isNull(), "unknown_user").when(F.col("role") != "admin", "wrong_role")
              .when(F.col("place_known").isNull(), "unknown_dish").when(F.col("admin_known").isNull(), "unknown_restaurant")
              .when(~F.col("admin").eqNullSafe(F.col("requested_by")), "not_owner"))
    judged = _held(of_dishes.unionByName(of_restaurants), "place", owners, "admin")
    return judged.select(*requests.columns, reason.alias("reason"))


def field_settings(applied: DataFrame) -> DataFrame:
    """``(entity, id, field, value, request_id)``: the last value that the applied patches gave each field they list."""
    entries = applied.select("entity", F.col("target_id").alias("id"), "requested_at", "request_id",
                             F.posexplode("changes").alias("n", "change"))
    last = F.max_by(F.struct("change.value", "request_id"), F.struct("requested_at", "request_id", "n"))
    return (entries.groupBy("entity", "id", F.col("change.field").alias("field")).agg(last.alias("last"))
            .select("entity", "id", "field", "last.value", "last.request_id"))
