"""The change feed against a replay of one request after the other. All rows and requests are made up for the test."""

from __future__ import annotations

import datetime
import random

import pytest

from larder.operators.change_feed import apply_settled, dish_price_periods, settle_feed
from larder.schemas import RAW
from larder.streaming.changes import current_tables, run_change_feed

NOW = datetime.datetime(2025, 1, 1)
COLUMNS = {"users": "id long, email string, name string, active boolean", "restaurants": "id long, name string, admin_id long",
           "dishes": "id long, name string, restaurant_id long", "bookings": "id long, user_id long, restaurant_id long, status string",
           "orders": "id long, user_id long, restaurant_id long, status string"}
TABLES = {"user": "users", "restaurant": "restaurants", "dish": "dishes", "booking": "bookings", "order": "orders"}


def _delete(tables, name, gone):
    for key in [k for k, row in tables[name].items() if gone(row)]:
        del tables[name][key]
        if name == "users":
            _delete(tables, "restaurants", lambda r: r["admin_id"] == key)
        if name == "restaurants":
            _delete(tables, "dishes", lambda r: r["restaurant_id"] == key)
        for other in ("bookings", "orders") if name in ("users", "restaurants") else ():
            _delete(tables, other, lambda r: r[name[:-1] + "_id"] == key)


def _replay(feed, tables):
    """Apply the requests to ``tables`` and return why some were refused."""
    reasons = {}
    for number, entity, target, action, by, changes, at in sorted(feed, key=lambda r: (r[6], r[0])):
        rows, changes = tables.get(TABLES.get(entity), {}), dict(changes)
        if entity not in TABLES or action == "delete" and entity in ("booking", "order"):
            reasons[number] = "unsupported"
            continue
        row = rows.get(target)
        if action == "upsert":
            rows[target] = {"id": target, "name": changes.get("name"), "restaurant_id": int(changes["restaurant_id"]),
                            "created_at": row["created_at"] if row else at, "updated_at": at}
        elif row is None:
            reasons[number] = "unknown_target"
        elif action == "delete":
            _delete(tables, TABLES[entity], lambda r: r["id"] == target)
        elif action == "patch":
            if entity == "user" and any(r["email"] == changes.get("email", "") and r is not row for r in rows.values()):
                reasons[number] = "email_taken"
                continue
            row.update({f: int(v) if f.endswith("_id") else v for f, v in changes.items()}, updated_at=at)
        elif action == "deactivate":
            row.update(active=False, updated_at=at)
        elif entity == "order" or (row["user_id"] == by and row["status"] == "reserved"):
            row.update(status="cancelled", updated_at=at)
        else:
            reasons[number] = "not_cancellable" if row["user_id"] == by else "not_owner"
    return reasons


def made_up_feed(spark, seed):
    """Tables as DataFrames and as dictionaries, and 500 requests that often meet on the same rows."""
    rng = random.Random(seed)
    pick = lambda n: rng.randrange(n)
    tables = {"users": [(k, f"{k}@x", "n", True) for k in range(12)], "restaurants": [(k, "n", pick(12)) for k in range(12)],
              "dishes": [(k, "n", pick(12)) for k in range(20)],
              "bookings": [(k, pick(12), pick(12), rng.choice(["reserved", "cancelled"])) for k in range(40)],
              "orders": [(k, pick(12), pick(12), "ready") for k in range(40)]}
    fields = {"user": [("email", lambda: f"{pick(14)}@x"), ("name", lambda: rng.choice("ab"))],
              "restaurant": [("name", lambda: "r"), ("admin_id", lambda: str(pick(12)))],
              "dish": [("name", lambda: rng.choice("ab")), ("restaurant_id", lambda: str(pick(12)))],
              "booking": [("status", lambda: "reserved"), ("user_id", lambda: str(pick(3)))],
              "order": [("status", lambda: "ready"), ("restaurant_id", lambda: str(pick(12)))]}
    feed = []
    for number in range(500):
        entity = rng.choice(list(TABLES))
        actions = {"user": ["patch"] * 9 + ["deactivate", "delete"], "restaurant": ["patch"] * 20 + ["delete"],
                   "dish": ["patch", "patch", "upsert", "delete"]}.get(entity, ["patch", "cancel", "cancel"])
        action = rng.choice(actions) if number > 60 or entity == "dish" else "patch"
        changes = [(f, value()) for f, value in fields[entity] if action == "upsert" or (action == "patch" and rng.random() < 0.6)]
        if action == "patch" and not changes:
            continue
        feed.append((number, entity, pick(22 if entity == "dish" else 13 if entity in ("user", "restaurant") else 40), action, pick(4),
                     changes, NOW + datetime.timedelta(hours=number // 2)))
    feed += [(600, "order", 1, "delete", 0, [], NOW), (601, "menu", 1, "patch", 0, [("name", "x")], NOW)]
    frames, model = {}, {}
    for name, rows in tables.items():
        frames[name] = spark.createDataFrame([(*r, NOW, NOW) for r in rows], f"{COLUMNS[name]}, created_at timestamp_ntz, updated_at timestamp_ntz")
        model[name] = {r["id"]: r.asDict() for r in frames[name].collect()}
    return frames, model, feed


def test_the_feed_applies_in_request_order(spark):
    frames, model, feed = made_up_feed(spark, 11)
    settled = settle_feed(spark.createDataFrame(feed, RAW["change_requests"]), frames)
    reasons = _replay(feed, model)
    for name, table in apply_settled(settled, frames).items():
        assert {r["id"]: r.asDict() for r in table.collect()} == model[name], name
        assert model[name], name
    assert {r["request_id"]: (r["applied"], r["reason"]) for r in settled.results.collect()} == {
        r[0]: (r[0] not in reasons, reasons.get(r[0])) for r in feed}
    assert {*reasons.values()} == {"unsupported", "unknown_target", "email_taken", "not_owner", "not_cancellable"}


@pytest.mark.parametrize("order", ["as asked", "late"])
def test_the_stream_gives_the_same_in_any_split(spark, tmp_path, order):
    frames, model, feed = made_up_feed(spark, 12)
    reasons = _replay(feed, model)
    feed.sort(key=lambda r: (r[6], r[0]))
    parts = [feed[:200], feed[200:]] if order == "as asked" else [feed[1::2], feed[::2]]
    for number, part in enumerate(parts):
        for half, name in enumerate(("change_requests", "backoffice_requests")):
            spark.createDataFrame(part[half::2], RAW["change_requests"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/{name}.parquet")
        results = run_change_feed(spark, f"{tmp_path}/in", frames, f"{tmp_path}/state")  # A stop and a restart each time.
    assert {r["request_id"]: (r["applied"], r["reason"]) for r in results.collect()} == {
        r[0]: (r[0] not in reasons, reasons.get(r[0])) for r in feed}
    for name, table in current_tables(spark, f"{tmp_path}/state").items():
        assert {r["id"]: r.asDict() for r in table.collect()} == model[name], name


def test_price_periods_follow_patches_upserts_and_deletes(spark):
    day = lambda n: NOW + datetime.timedelta(days=n)
    rows = {"app_users": [(1,)], "restaurants": [(7, 1), (8, 2)], "dishes": [(1, 7), (2, 8)], "bookings": [], "food_orders": []}
    tables = {}
    for (raw, values), name in zip(rows.items(), COLUMNS):
        ids = spark.createDataFrame([(*v, NOW) for v in values], {"app_users": "id long", "restaurants": "id long, admin_id long",
                                    "dishes": "id long, restaurant_id long"}.get(raw, "id long, user_id long, restaurant_id long")
                                    + ", created_at timestamp_ntz")
        tables[name] = ids.selectExpr("*", "cast(5 as decimal(18,2)) as price")
    new = [("price", "9"), ("restaurant_id", "8")]
    asked = [("dish", 1, "patch", [("price", "6")], 1), ("dish", 1, "patch", [("price", "6.00")], 2), ("dish", 1, "patch", [("price", "7")], 3),
             ("dish", 1, "patch", [("price", "8")], 3), ("user", 1, "delete", [], 4), ("dish", 1, "patch", [("price", "1")], 5),
             ("dish", 1, "upsert", new, 6), ("dish", 3, "patch", [("price", "1")], 1), ("dish", 3, "upsert", new, 2), ("dish", 3, "delete", [], 3)]
    feed = spark.createDataFrame([(k, e, t, a, 0, c, day(d)) for k, (e, t, a, c, d) in enumerate(asked)], RAW["change_requests"])
    got = sorted((r[0], r[1], r[2], float(r[3])) for r in dish_price_periods(feed, tables).collect())
    assert got == [(1, NOW, day(1), 5), (1, day(1), day(3), 6), (1, day(3), day(4), 8), (1, day(6), None, 9),
                   (2, NOW, None, 5), (3, day(2), day(3), 9)]
