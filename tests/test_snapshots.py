"""Sign-ups, upserts, cancellations, deletes, prices and the order fact on rows made up for each rule."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from larder.operators import operations as O
from larder.schemas import RAW

NOW = datetime.datetime(2025, 1, 31, 18, 30)


def _later(hours: int) -> datetime.datetime:
    return NOW + datetime.timedelta(hours=hours)


def _rows(spark, table: str, rows: list[dict]):
    """Rows of a raw table; columns that a row does not name are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in RAW[table]) for r in rows], RAW[table])


def _feed(spark, rows: list[tuple]):
    """Requests ``(entity, target, action, by, changes)``, one an hour."""
    return spark.createDataFrame([(k, *row, _later(k)) for k, row in enumerate(rows)], RAW["change_requests"])


def test_the_first_account_of_an_email_wins(spark):
    users = _rows(spark, "app_users", [{"id": k, "email": e, "created_at": _later(h)} for k, e, h in
                                       [(1, "a@x", 2), (2, "a@x", 1), (3, "A@x", 3), (4, "b@x", 1), (5, "b@x", 1)]])
    got = {r["id"]: r["reason"] for r in O.insert_unique_users(users).collect()}
    assert got == {1: "email_taken", 2: None, 3: None, 4: None, 5: "email_taken"}


def test_upserts_replace_whole_dishes_but_keep_creation_times(spark):
    dishes = _rows(spark, "dishes", [{"id": k, "name": "old", "category": "soup", "restaurant_id": 1, "created_at": NOW,
                                      "updated_at": NOW} for k in (1, 2)])
    new = [("name", "new"), ("price", "3.50"), ("restaurant_id", "7"), ("available", "false")]
    feed = _feed(spark, [("dish", 1, "upsert", 9, [("name", "first")]), ("dish", 1, "upsert", 9, new),
                         ("dish", 3, "upsert", 9, new), ("dish", 2, "patch", 9, new)])
    first, second, third = O.upsert_dishes(dishes, feed).orderBy("id").collect()
    assert (first["name"], str(first["price"]), first["restaurant_id"], first["available"]) == ("new", "3.50", 7, False)
    assert (first["category"], first["created_at"], first["updated_at"]) == (None, NOW, _later(1))
    assert (second["name"], second["updated_at"]) == ("old", NOW)
    assert third["created_at"] == third["updated_at"] == _later(2)


def test_only_the_owner_cancels_a_reserved_booking_once(spark):
    bookings = _rows(spark, "bookings", [{"id": k, "user_id": 5, "status": s, "updated_at": NOW}
                                         for k, s in [(1, "reserved"), (2, "cancelled"), (3, "reserved")]])
    orders = _rows(spark, "food_orders", [{"id": 1, "user_id": 5, "status": "delivered"}])
    users = _rows(spark, "app_users", [{"id": 5, "active": True}])
    cases = [("booking", 1, "cancel", 6, "not_owner"), ("booking", 1, "cancel", 5, None), ("booking", 1, "cancel", 5, "not_cancellable"),
             ("booking", 2, "cancel", 5, "not_cancellable"), ("booking", 9, "cancel", 5, "unknown_target"),
             ("order", 1, "cancel", 6, None), ("order", 1, "cancel", 6, None), ("order", 9, "cancel", 6, "unknown_target"),
             ("user", 5, "deactivate", 6, None), ("user", 9, "deactivate", 6, "unknown_target")]
    feed = _feed(spark, [(*c[:4], []) for c in cases] + [("user", 5, "patch", 5, [])])
    results, new_bookings, new_orders, new_users = O.apply_cancellations(feed, bookings, orders, users)
    assert [tuple(r) for r in results.orderBy("request_id").collect()] == [(k, c[4] is None, c[4]) for k, c in enumerate(cases)]
    got = [(r["status"], r["updated_at"]) for r in new_bookings.orderBy("id").collect()]
    assert got == [("cancelled", _later(1)), ("cancelled", NOW), ("reserved", NOW)]
    assert (new_orders.first()["status"], new_orders.first()["updated_at"]) == ("cancelled", _later(6))
    assert new_users.first()["active"] is False


def test_deletes_take_along_what_belongs_to_a_row(spark):
    rng = random.Random(2)
    users = [{"id": k} for k in range(8)]
    restaurants = [{"id": k, "admin_id": rng.randrange(9)} for k in range(8)]
    dishes = [{"id": k, "restaurant_id": rng.randrange(9)} for k in range(30)]
    bookings, orders = ([{"id": k, "user_id": rng.randrange(9), "restaurant_id": rng.randrange(9)} for k in range(30)] for _ in "ab")
    deletes = [("user", 1), ("user", 1), ("user", 99), ("restaurant", 2), ("dish", 3), ("dish", 99)]
    gone_users = {1}
    gone_places = {r["id"] for r in restaurants if r["id"] == 2 or r["admin_id"] in gone_users}
    expected = {("users", 1)} | {("restaurants", k) for k in gone_places}
    expected |= {("dishes", d["id"]) for d in dishes if d["id"] == 3 or d["restaurant_id"] in gone_places}
    for name, rows in (("bookings", bookings), ("orders", orders)):
        expected |= {(name, r["id"]) for r in rows if r["user_id"] in gone_users or r["restaurant_id"] in gone_places}
    tables = [_rows(spark, name, rows) for name, rows in
              [("app_users", users), ("restaurants", restaurants), ("dishes", dishes), ("bookings", bookings), ("food_orders", orders)]]
    removed = O.cascade_delete(_feed(spark, [(e, t, "delete", 0, []) for e, t in deletes]), *tables)
    assert sorted(tuple(r) for r in removed.collect()) == sorted(expected)
    assert O.remove_rows(tables[2], removed, "dishes").count() == 30 - sum(t == "dishes" for t, _ in expected)


def test_baskets_have_exact_prices_and_new_orders_get_the_next_ids(spark):
    dishes = _rows(spark, "dishes", [{"id": 1}, {"id": 2}]).withColumn(
        "price", F.when(F.col("id") == 1, F.lit("12.50")).otherwise("9.00").cast("decimal(18,2)"))
    baskets = [[(1, 1), (2, 1)], [], [(1, 1), (9, 1)], [(1, 1)], None]
    requests = _rows(spark, "order_requests", [{"request_id": k, "items": b, "requested_at": _later(-k)} for k, b in enumerate(baskets[:4])])
    got = {r["request_id"]: tuple(r)[2:] for r in O.price_baskets(requests, dishes).collect()}
    assert got == {0: (21.5, 1.72, 23.22), 1: (0.0, 0.0, 0.0), 3: (12.5, 1.0, 13.5)}
    numbered = O.assign_ids(requests, _rows(spark, "food_orders", [{"id": 40}, {"id": 7}])).collect()
    assert {r["request_id"]: r["order_id"] for r in numbered} == {3: 41, 2: 42, 1: 43, 0: 44}
