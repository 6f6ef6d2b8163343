"""Dimensions, facts, views, analyses, graph queries, routes and search on a handful of rows, with results written by hand.

All people, restaurants and orders are made up for the test. Both restaurants and two customers share a name.
"""

from __future__ import annotations

import datetime
import math

import pytest

from larder.operators import analytics as A
from larder.operators import graph as G
from larder.operators import operations as O
from larder.operators import quality as Q
from larder.operators import routing as X
from larder.schemas import RAW
from larder.sources.canonical import Canonical

DAY = datetime.date
AT = lambda month, day, hour=0, minute=0: datetime.datetime(2024, month, day, hour, minute)
BORN = AT(1, 1)
ITEMS = lambda *pairs: "[" + ", ".join(f'{{"menu_id": {dish}, "quantity": {n}}}' for dish, n in pairs) + "]"
ROWS = {
    "app_users": [(1, "a@x", "Ana", "CUSTOMER", None), (2, "b@x", "Ana", "customer", False), (3, "c@x", "Bo", " admin", True), (4, "d@x", "Di", None, True)],
    "restaurants": [(1, "Roma", None, "Harbor row 5", "5550100100", "r@x", 3, "9:00", "22:00", 4, 4.0),
                    (2, "Roma", "good", "somewhere", "5550100101", "s@x", 99, "noon", None, None, None)],
    "dishes": [(10, 1, "Pizza", "hot", 500, None, 10, " Pizza "), (11, 1, "Soup", None, 250, False, None, " "), (12, 2, "Pizza", "  ", 400, True, 5, "pizza"),
               (13, 9, "Tea", "hot tea", 100, True, 0, "drink")],
    "bookings": [(1, 1, 1, DAY(2024, 1, 6), "20:30", 4, "Reserved", None, 2), (1, 1, 1, DAY(2024, 1, 6), "20:30", 4, "Reserved", None, 2),
                 (2, 2, 1, DAY(2024, 1, 6), "20:00", 2, "cancelled", None, None), (3, 1, 2, DAY(2024, 2, 1), "late", 3, "reserved", None, None),
                 (4, 1, 2, DAY(2024, 2, 1), "10:00", 3, "no_show", None, None)],
    "food_orders": [(100, 1, 1, ITEMS((10, 2), (11, 1), (10, 1)), 2000, "DELIVERED", "delivery", "Mill", AT(1, 6, 20, 15)),
                    (101, 1, 1, ITEMS((10, 1), (12, 1)), 950, "cancelled", None, None, AT(1, 6, 20, 45)),
                    (102, 2, 2, ITEMS((12, 3), (77, 1)), 1201, "pending", "delivery", None, AT(2, 1, 9)),
                    (103, 9, 1, ITEMS((11, 2)), 500, "ready", "delivery", "Mill", None),
                    (104, 2, 1, ITEMS((10, 1), (12, 1)), 999, "ready", "delivery", "Harbor Row", AT(2, 1, 10))],
}
COLUMNS = {"app_users": "id email name role active", "restaurants": "id name description address phone email admin_id opens_at closes_at total_tables rating",
           "dishes": "id restaurant_id name description price available prep_minutes category",
           "bookings": "id user_id restaurant_id date time party_size status notes table_number",
           "food_orders": "id user_id restaurant_id items total status delivery_type delivery_zone created_at"}


class Tables(dict):
    """Raw tables as the canonical ones expect them."""

    spark = None


@pytest.fixture(scope="module")
def c(spark) -> Canonical:
    tables = Tables()
    for name, rows in ROWS.items():
        made = [dict(zip(COLUMNS[name].split(), row)) for row in rows]
        kinds = {f.name: f.dataType.simpleString() for f in RAW[name]}
        values = spark.createDataFrame([{"created_at": BORN, "updated_at": BORN} | row for row in made], ", ".join(
            f"{k} {'long' if 'decimal' in kind else kind}" for k, kind in kinds.items()))
        tables[name] = values.selectExpr(*[f"cast({k} / 100 as {kind}) as {k}" if "decimal" in kind else k for k, kind in kinds.items()]).cache()
    return Canonical(tables)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def by_text(found) -> list[tuple]:
    return sorted(found, key=str)


def test_analyses(c):
    trends, peaks = A.consumption_trends(c.orders, c.dishes), A.peak_hours(c.orders, c.bookings)
    assert rows(trends) == [(2024, 1, "pizza", 1, 3, 15.0, 5.0), (2024, 1, None, 1, 1, 2.5, 2.5), (2024, 2, "pizza", 2, 5, 21.0, 4.33)]
    assert rows(A.top_category_months(trends, 2)) == [(1, 2024, 2, "pizza", 2, 5, 21.0, 4.33), (2, 2024, 1, "pizza", 1, 3, 15.0, 5.0)]
    busy = [(20, 7, "Saturday", 1, 2, 6, 1, 20.0), (9, 5, "Thursday", 0, 0, 0, 1, 12.01), (10, 5, "Thursday", 0, 0, 0, 1, 9.99)]
    assert rows(peaks) == busy and rows(A.top_peak_hours(peaks, 2)) == [(1, *busy[0]), (2, *busy[1])]
    assert rows(A.monthly_growth(c.orders)) == [(2024, 1, 1, 1, 20.0, 20.0, None, None, None, None), (2024, 2, 2, 1, 22.0, 11.0, 20.0, 1, 10.0, 100.0)]


@pytest.fixture(scope="module")
def graph(spark, c):
    zones = spark.createDataFrame([("Harbor", 1), ("Harbor Row", 0), ("Mill", 2)], RAW["zones"])
    links = spark.createDataFrame([("Harbor Row", "Mill", 4), ("Mill", "Harbor Row", 3), ("Mill", "Lost", 1)], RAW["zone_links"])
    referrals = spark.createDataFrame([(1, 2, BORN), (1, 2, AT(2, 2)), (1, 1, BORN), (2, 9, BORN)], RAW["referrals"])
    placed_in = G.restaurant_zones(c.restaurants, zones, "Mill").cache()
    contains = G.order_contains_edges(c.orders, c.dishes).cache()
    edges = G.graph_edges(c.users, c.restaurants, c.dishes, c.orders, zones, referrals, contains, G.zone_edges(links, zones), placed_in).cache()
    return placed_in, contains, edges, G.graph_vertices(c.users, c.restaurants, c.dishes, c.orders, zones, placed_in).cache()


def test_graph(spark, c, graph):
    placed_in, contains, edges, vertices = graph
    assert by_text(rows(placed_in)) == [(1, "Roma", "Harbor Row"), (2, "Roma", "Mill")]
    assert by_text(rows(contains)) == [(100, 10, 3), (100, 11, 1), (101, 10, 1), (101, 12, 1), (102, 12, 3), (103, 11, 2), (104, 10, 1), (104, 12, 1)]
    assert dict((r[:2], r[2]) for r in rows(G.graph_census(vertices, edges))) == {
        ("vertex", "user"): 3, ("vertex", "restaurant"): 2, ("vertex", "product"): 4, ("vertex", "order"): 5, ("vertex", "zone"): 3, ("edge", "placed"): 4,
        ("edge", "ordered_at"): 4, ("edge", "belongs_to"): 3, ("edge", "located_in"): 2, ("edge", "referred"): 2, ("edge", "contains"): 7, ("edge", "connects"): 2}
    assert rows(vertices.filter("label = 'product' and id = 11").select("name", "category")) == [("Soup", "general")]
    assert rows(edges.filter("type = 'connects'").orderBy("src")) == [("connects", "Harbor Row", "Mill", 3.0), ("connects", "Mill", "Harbor Row", 3.0)]
    assert rows(G.co_purchases(contains, c.orders, c.dishes)) == [(1, "Pizza", "Pizza", 1), (2, "Pizza", "Soup", 1)]
    assert rows(G.top_customers(edges, c.users, c.orders)) == [("Ana", "a@x", 2, 30.0), ("Ana", "b@x", 2, 22.0)]
    assert rows(G.direct_referrals(edges, c.users)) == [(1, "Ana", "a@x", 2, ["Ana", "Ana"])]
    assert rows(G.best_sellers(edges, vertices)) == [("Roma", "Pizza", "pizza", 4), ("Roma", "Soup", "general", 1)]
    assert rows(G.restaurant_revenue_by_zone(edges, vertices)) == [("Roma", "Harbor Row", 1, 20.0)]
    asked = spark.createDataFrame([(100,), (103,)], "order_id long")
    assert by_text(rows(G.order_neighborhood(edges, vertices, asked))) == [(100, 10, "Ana", "Roma", "Pizza", 3), (100, 11, "Ana", "Roma", "Soup", 1)]


def test_routes(spark, c, graph):
    pending = X.pending_deliveries(c.orders, c.users, c.restaurants, graph[0]).cache()
    assert rows(pending) == [(102, "Ana", None, "Roma", "Mill", 12.01, "pending", AT(2, 1, 9)), (104, "Ana", "Harbor Row", "Roma", "Harbor Row", 9.99, "ready", AT(2, 1, 10))]
    matrix = spark.createDataFrame([("Harbor Row", "Mill", 3)], "zone_a string, zone_b string, km long")
    assert by_text(rows(X.delivery_leg_distances(pending, matrix))) == [(102, "Mill", None, 999), (104, "Harbor Row", "Harbor Row", 0)]
    assignment, routes = X.courier_assignment(pending), X.nearest_neighbor_routes(pending, matrix)
    assert rows(assignment) == [("Roma", "Mill", 1, 1)]
    assert by_text(rows(routes)) == [(102, "Roma", 1, "Mill", 0), (104, "Roma", 2, "Harbor Row", 3)]
    assert rows(X.courier_plan(assignment, routes)) == [(1, 1, 3, 2), (2, 0, 0, 0)]


def test_rules_and_lookups(spark, c):
    assert by_text(rows(O.record_violations(c.users, c.restaurants, c.dishes, c.bookings, c.orders))) == [
        ("booking", 3, "date"), ("dish", 13, "prep_minutes"), ("restaurant", 2, "closes_at")]
    keys = spark.createDataFrame([(2,), (2,), (7,), (None,)], "key long")
    assert [r["id"] for r in O.lookup_rows(c.users, keys).collect()] == [2]
    page = O.paginate(c.orders.withColumnRenamed("id", "order_id"), "restaurant_id", ["order_id"], "order_id", 1, 2)
    assert by_text(rows(page)) == [(1, 1, 101), (1, 2, 103)]
    # A restaurant without an owner can be changed by nobody, and a value that is no number does not stop the job.
    nobodys = c.restaurants.selectExpr("id", "cast(null as long) as admin_id")
    asked = spark.createDataFrame([(1, "restaurant", 1, "patch", 3, [], BORN), (2, "dish", 50, "upsert", 3, [("restaurant_id", "x"), ("price", "much")], BORN)],
                                  RAW["change_requests"])
    none = [spark.createDataFrame([], RAW[f"{name}_requests"]) for name in ("booking", "order")]
    assert by_text(rows(O.check_ownership(c.users, nobodys, c.dishes, *none, asked))) == [("change", 1, "not_owner"), ("change", 2, "unknown_restaurant")]
    assert rows(O.upsert_dishes(c.dishes, asked).filter("id = 50").select("restaurant_id", "price")) == [(None, None)]


def test_check_summary(spark):
    checks = spark.createDataFrame([("a", "x", 1, "pass"), ("a", "y", 0, "warn"), ("b", "z", 0, "fail")], Q.CHECK_SCHEMA)
    assert by_text(rows(Q.check_summary(checks))) == [("a", 2, 1, 1, 0, True), ("all", 3, 1, 1, 1, False), ("b", 1, 0, 0, 1, False)]
    readable = {"there": checks, "missing": None}
    assert by_text(rows(Q.row_count_checks({"rows": checks, "empty": checks.limit(0)}, readable))) == [
        ("row_counts", "empty", 0, "fail"), ("row_counts", "missing", 0, "fail"), ("row_counts", "rows", 3, "pass"), ("row_counts", "there", 3, "pass")]
