"""Past orders with the values of their day. All rows are made up for the test."""

from __future__ import annotations

import datetime
import random

import pytest

from larder.functions.asof import last_fact
from larder.operators.change_feed import apply_settled, settle_feed
from larder.operators.history import items_at_past_prices, row_versions, versioned_dimension, with_version_then
from larder.schemas import RAW

DAY = lambda n: datetime.datetime(2025, 1, 1) + datetime.timedelta(days=n)


@pytest.mark.parametrize("ranges", ["1", "7"])
def test_last_fact_with_a_busy_key(spark, ranges):
    rng = random.Random(6)
    facts = [(k, DAY(n), f"{k}/{n}") for k in range(5) for n in rng.sample(range(5, 60), 3 if k else 40)]
    rows = [(n, rng.choice([0, 0, 0, 0, 1, 2, 3, 4, 9, None]), rng.choice([None, *map(DAY, range(70))])) for n in range(800)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        got = last_fact(spark.createDataFrame(rows, "n long, place int, at timestamp_ntz"),
                        spark.createDataFrame(facts, "place int, since timestamp_ntz, name string"), "place", "at", "since").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == 800
    for r in got:
        past = [f for f in facts if f[0] == r["place"] and r["at"] and f[1] <= r["at"]]
        assert (r["fact"] and r["fact"]["name"]) == (max(past, key=lambda f: f[1])[2] if past else None), r
        assert r["key_known"] == (r["place"] in range(5))


def test_lines_take_the_price_of_their_moment(spark):
    prices = spark.createDataFrame([(1, DAY(0), DAY(5), 200), (1, DAY(5), DAY(8), 305), (1, DAY(9), None, 100), (2, DAY(4), None, None)],
                                   "product_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, cents int").selectExpr(
        "product_id", "valid_from", "valid_to", "cast(cents / 100 as decimal(18,2)) as price")
    moments = [(1, 0, 2), (1, 4, 1), (1, 5, 3), (1, 8, 1), (1, 9, -2), (1, -1, 1), (2, 3, 1), (2, 4, 1), (7, 4, 1), (1, None, 1)]
    lines = spark.createDataFrame([(k, 0, dish, n, None if day is None else DAY(day)) for k, (dish, day, n) in enumerate(moments)],
                                  "order_id long, position int, menu_id long, quantity int, created_at timestamp_ntz")
    got = [(r["unit_price"], r["item_subtotal"], r["reason"]) for r in items_at_past_prices(lines, prices).orderBy("order_id").collect()]
    assert got == [(2.0, 4.0, None), (2.0, 2.0, None), (3.05, 9.15, None), (None, None, "not_on_menu"), (1.0, -2.0, None),
                   (None, None, "before_first_price"), (None, None, "before_first_price"), (None, None, None), (None, None, "unknown_dish")]


def test_orders_point_to_the_versions_of_their_day(spark):
    from test_change_feed import _replay, made_up_feed

    frames, model, feed = made_up_feed(spark, 13)
    settled = settle_feed(spark.createDataFrame(feed, RAW["change_requests"]), frames)
    versions = row_versions(frames["dishes"], settled.writes["dishes"], settled.removals["dishes"], settled.upserts,
                            {"name": "string", "restaurant_id": "long"})
    dimension = versioned_dimension(versions, "version").cache()
    moments = sorted({r[6] for r in feed})[::9]
    rows = [(dish, at) for at in moments for dish in range(24)]
    found = with_version_then(spark.createDataFrame(rows, "dish long, created_at timestamp_ntz"), dimension, "dish", "version")
    got = {(r["dish"], r["created_at"]): (r["name"], r["restaurant_id"]) for r in found.join(dimension, "version", "left").collect()}
    feed.sort(key=lambda r: (r[6], r[0]))
    done = 0
    for at in moments:
        upto = sum(r[6] <= at for r in feed)
        _replay(feed[done:upto], model)
        done = upto
        for dish in range(24):
            row = model["dishes"].get(dish, {})
            assert got[dish, at] == (row.get("name"), row.get("restaurant_id")), (dish, at)
    last = {r["id"]: (r["name"], r["restaurant_id"]) for r in dimension.filter("valid_to is null").collect()}
    assert last == {r["id"]: (r["name"], r["restaurant_id"]) for r in apply_settled(settled, frames)["dishes"].collect()}
