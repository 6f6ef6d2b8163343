"""Order admission, ownership, patches and item parsing on rows made up for each rule."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from larder.operators import operations as O
from larder.operators import paths as P
from larder.operators.change_feed import patchable_fields
from larder.plans.operation_jobs import unknown_field_patches
from larder.sources.canonical import parse_items

NOW = datetime.datetime(2025, 1, 1)
CHANGES = ("request_id long, entity string, target_id long, action string, requested_by long,"
           " changes array<struct<field string, value string>>, requested_at timestamp_ntz")


def test_every_reason_to_reject_an_order(spark):
    dishes = spark.createDataFrame([(1, 7, True), (2, 8, True), (3, 7, False)], "id long, restaurant_id long, available boolean")
    dishes = dishes.withColumn("price", F.lit("2.50").cast("decimal(18,2)"))
    restaurants = spark.createDataFrame([(7,), (8,)], "id long")
    cases = [([], 7, None, None, "no_items"), ([(1, 1), (1, 0)], 7, None, None, "bad_quantity"),
             ([(1, 1)], 9, None, None, "unknown_restaurant"), ([(99, 1)], 7, None, None, "unknown_dish"),
             ([(2, 1)], 7, None, None, "wrong_restaurant"), ([(3, 1)], 7, None, None, "unavailable_dish"),
             ([(1, 1)], 7, "Delivery", " ", "missing_address"), ([(1, 3), (99, 1)], 7, "delivery", "here", None),
             ([(1, 1)], 7, None, None, None)]
    requests = spark.createDataFrame(
        [(k, r, items, kind, at) for k, (items, r, kind, at, _) in enumerate(cases)],
        "request_id long, restaurant_id long, items array<struct<menu_id long, quantity int>>, delivery_type string,"
        " delivery_address string")
    got = {r["request_id"]: r for r in O.admit_orders(requests, dishes, restaurants).collect()}
    assert [got[k]["reason"] for k in range(len(cases))] == [c[-1] for c in cases]
    assert tuple(got[7])[2:] == (7.5, 0.0, 7.5, "pending") and tuple(got[0])[2:] == (None,) * 4


def test_every_reason_to_refuse_a_request(spark):
    users = spark.createDataFrame([(1, "customer"), (2, "admin"), (3, "admin")], "id long, role string")
    restaurants = spark.createDataFrame([(7, 2)], "id long, admin_id long")
    dishes = spark.createDataFrame([(70, 7)], "id long, restaurant_id long")
    asked = "request_id long, user_id long, restaurant_id long"
    bookings = spark.createDataFrame([(1, 1, 7), (2, 9, 7), (3, 2, 7), (4, 1, 9)], asked)
    changes = [("restaurant", 7, 2, []), ("dish", 70, 2, []), ("dish", 70, 3, []), ("dish", 71, 2, [("restaurant_id", "7")]),
               ("restaurant", 7, 1, []), ("restaurant", 7, 9, []), ("restaurant", 9, 2, []), ("user", 1, 9, [])]
    feed = spark.createDataFrame([(k, e, t, "patch", by, c, NOW) for k, (e, t, by, c) in enumerate(changes)], CHANGES)
    rows = O.check_ownership(users, restaurants, dishes, bookings, bookings.limit(0), feed).collect()
    reasons = {(r["source"], r["request_id"]): r["reason"] for r in rows}
    assert [reasons["booking", k] for k in (1, 2, 3, 4)] == [None, "unknown_user", "wrong_role", "unknown_restaurant"]
    assert [reasons["change", k] for k in range(7)] == [
        None, None, "not_owner", None, "wrong_role", "unknown_user", "unknown_restaurant"]
    assert ("change", 7) not in reasons


def test_patches_set_any_field_and_report_unknown_ones(spark):
    table = spark.createDataFrame([(1, 4.0, 5, NOW), (2, 3.0, 6, NOW)],
                                  "id long, rating double, admin_id long, updated_at timestamp_ntz")
    changes = [[("rating", "2.5"), ("admin_id", "x")], [("admin_id", None), ("colour", "red")], [("id", "9")]]
    feed = spark.createDataFrame([(k, "restaurant", k % 2 + 1, "patch", 1, c, NOW) for k, c in enumerate(changes)], CHANGES)
    got = O.apply_field_changes(table, feed, patchable_fields(table)).orderBy("id").collect()
    assert [tuple(r)[:3] for r in got] == [(1, 2.5, 5), (2, 3.0, None)]
    tables = dict.fromkeys(("users", "restaurants", "dishes", "orders", "bookings"), table)
    rejected = unknown_field_patches(feed, tables).collect()
    assert {(r["request_id"], r["field"]) for r in rejected} == {(1, "colour"), (2, "id")}


def test_referral_depth_is_the_farthest_distance(spark):
    # A chain of 12, a shortcut in it, a cycle of three with a tail, and a user who referred themself.
    edges = [(k, k + 1) for k in range(12)] + [(0, 5), (20, 21), (21, 22), (22, 20), (22, 23), (30, 30)]
    expected = {}
    for start in {a for a, _ in edges}:
        seen, level, depth = set(), {start}, 0
        while level := {b for a, b in edges if a in level} - seen:
            seen, depth = seen | level, depth + 1
        expected[start] = depth
    rows = spark.createDataFrame([(str(a), str(b)) for a, b in edges + edges], "src string, dst string")
    assert {r["user_id"]: r["depth"] for r in P.referral_depth(rows).collect()} == expected


def test_items_are_parsed_only_from_whole_arrays(spark):
    one = '[{"menu_id": 1, "quantity": 2}]'
    texts = [one, f"\n {one}\n", f"{one} x", one[:-1], '{"menu_id": 1, "quantity": 2}', "[]", None,
             '[{"menu_id": "1", "quantity": 2}]']
    rows = spark.createDataFrame(list(enumerate(texts)), "k long, t string").select("k", F.size(parse_items(F.col("t"))).alias("n"))
    assert [r["n"] for r in rows.orderBy("k").collect()] == [1, 1, 0, 0, 0, 0, 0, 0]
