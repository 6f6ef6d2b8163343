"""Document exports and dish recommendations against rows and a model made up for the test."""

from __future__ import annotations

import datetime
import json
import random
from collections import Counter

from pyspark.sql import functions as F

from larder.operators import document_sync as D
from larder.operators.recommendations import recommend_dishes
from larder.schemas import RAW
from larder.sources.canonical import Canonical

DAY = datetime.datetime(2025, 12, 1)
BOOKING = {"id": 1, "user_id": 5, "restaurant_id": 6, "date": "2025-03-04", "time": "9:5", "party_size": 2, "status": " Reserved"}
ORDER = {"id": 1, "user_id": 5, "restaurant_id": 6, "items": [{"menu_id": 3, "quantity": 2}, {"menu_id": 3, "quantity": 0}],
         "subtotal": 27, "tax": 2.16, "total": 29.16, "status": "READY", "delivery_type": "pickup"}
USER = {"id": 1, "email": "new@diner.invalid", "name": "New", "role": "admin"}


def _exports(spark, documents):
    """Documents made up for the test; each is exported an hour after the one before."""
    rows = [(k, collection, body if isinstance(body, str) else json.dumps(body), DAY + datetime.timedelta(hours=k))
            for k, (collection, body) in enumerate(documents)]
    return spark.createDataFrame(rows, RAW["document_exports"])


def _tables(spark):
    """Canonical tables with one user, booking and order, all with id 1."""
    rows = {"app_users": [(1, "old@diner.invalid", "Old", "customer", True, DAY, DAY)],
            "bookings": [(1, 9, 9, DAY.date(), "10:00", 1, "cancelled", "window", 4, DAY, DAY)],
            "food_orders": [(1, 9, 9, "[]", None, None, None, "pending", None, "here", "x", "North", None, DAY)]}

    class Raw:
        def __init__(self):
            self.spark = spark

        def __getitem__(self, name):
            return spark.createDataFrame(rows.get(name, []), RAW[name])

    canon = Canonical(Raw())
    return {name: getattr(canon, name) for name in D.RAW_TABLES}


def test_outcome_of_every_kind_of_document(spark):
    without_time = {k: v for k, v in BOOKING.items() if k != "time"}
    cases = [("bookings", BOOKING, "superseded"), ("bookings", BOOKING, "updated"), ("bookings", BOOKING | {"id": 2}, "inserted"),
             ("users", USER, "kept"), ("orders", ORDER | {"id": 2}, "inserted"), ("bookings", json.dumps(BOOKING)[:-1], "rejected"),
             ("bookings", json.dumps([BOOKING]), "rejected"), ("bookings", without_time, "rejected"),
             ("bookings", BOOKING | {"time": None}, "rejected"), ("bookings", BOOKING | {"status": "seated"}, "rejected"),
             ("users", USER | {"role": "guest"}, "rejected"), ("orders", ORDER | {"id": None}, "rejected"),
             ("orders", ORDER | {"delivery_type": "drone"}, "rejected"), ("menus", {"id": 1}, "rejected"),
             ("orders", "", "rejected"), ("orders", "null", "rejected")]
    parsed = D.parse_documents(_exports(spark, [c[:2] for c in cases]))
    got = D.document_outcomes(parsed, D.latest_documents(parsed), _tables(spark)).orderBy("doc_key").collect()
    assert [r["outcome"] for r in got] == [c[2] for c in cases]


def test_loaded_documents_replace_values_but_keep_creation_times(spark):
    written = {"$date": "2025-03-04T00:00:00Z"}
    made = {"$date": "2025-08-02T14:22:04Z"}
    documents = [("bookings", BOOKING), ("bookings", BOOKING | {"id": 2, "date": written, "notes": "quiet"}), ("users", USER),
                 ("orders", ORDER | {"created_at": made}), ("orders", ORDER | {"id": 2, "created_at": made}), ("users", USER | {"id": 2})]
    latest, tables = D.latest_documents(D.parse_documents(_exports(spark, documents))), _tables(spark)
    merged = {name: [r.asDict(recursive=True) for r in D.merge_documents(table, latest, name).orderBy("id").collect()]
              for name, table in tables.items()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = D.merge_documents(tables["bookings"], latest, "bookings").orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    first, second = merged["bookings"]
    assert [r.asDict() for r in elsewhere] == [first, second]
    assert first["date"] == second["date"] == datetime.date(2025, 3, 4) and first["time"] == "09:05:00"
    assert (first["status"], first["notes"], first["table_number"], first["created_at"]) == ("reserved", None, None, DAY)
    assert (second["notes"], second["created_at"], second["updated_at"]) == ("quiet", None, DAY + datetime.timedelta(hours=1))
    first, second = merged["orders"]
    assert first["items"] == ORDER["items"] and str(first["subtotal"]) == "27.00" and str(first["total"]) == "29.16"
    assert (first["created_at"], first["delivery_zone"], first["delivery_address"]) == (None, "North", None)
    assert (second["created_at"], second["delivery_zone"]) == (datetime.datetime(2025, 8, 2, 14, 22, 4), None)
    assert [(u["name"], u["active"]) for u in merged["users"]] == [("Old", True), ("New", True)]
    assert merged["dishes"] == merged["restaurants"] == []


def test_recommendations_equal_a_model(spark):
    rng = random.Random(3)
    orders = [(k, rng.randrange(12), [(rng.randrange(14), 1) for _ in range(rng.randrange(5))],
               rng.choice(["ready", "ready", "cancelled"])) for k in range(60)]
    available = {dish: dish % 5 != 0 for dish in range(12)}
    baskets = [(user, {d for d, _ in items if d in available}) for _, user, items, status in orders if status != "cancelled"]
    together = Counter((a, b) for _, basket in baskets for a in basket for b in basket if a != b)
    expected = set()
    for user in {u for u, _ in baskets}:
        had = set().union(*(b for u, b in baskets if u == user))
        scores = {d: sum(together[h, d] for h in had) for d in available if available[d] and d not in had}
        best = sorted((-score, d) for d, score in scores.items() if score)[:3]
        expected |= {(user, rank + 1, d, -score) for rank, (score, d) in enumerate(best)}
    rows = spark.createDataFrame(orders, "id long, user_id long, items array<struct<menu_id long, quantity int>>, status string")
    dishes = spark.createDataFrame(list(available.items()), "id long, available boolean")
    assert {tuple(r) for r in recommend_dishes(rows, dishes, 3).collect()} == expected
    assert recommend_dishes(rows.filter(F.lit(False)), dishes).count() == 0
