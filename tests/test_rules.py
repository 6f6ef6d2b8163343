"""Hand-built cases and brute-force models for rules that look sequential or iterative.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from larder.functions.money import div_round, mean_money, percent_2dp
from larder.operators import operations as O
from larder.operators import paths as P
from larder.operators import routing as R
from larder.schemas import RAW
from larder.sources.canonical import canonical_orders

T0 = dt.datetime(2025, 1, 1, 12, 0)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (1, 3), (2, 3), (7, 0)], "n long, d long")
    got = [r[0] for r in df.select(div_round(F.col("n"), F.col("d"))).collect()]
    assert [None if g is None else int(g) for g in got] == [3, -3, 0, 1, None]
    money = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("1.00"), 3)], "s decimal(18,2), n long")
    assert [r[0] for r in money.select(mean_money(F.col("s"), F.col("n"))).collect()] == [0.03, 0.33]
    assert spark.range(1).select(percent_2dp(F.lit(2), F.lit(3))).first()[0] == 66.67


def _order(i, items, status="delivered", updated=0, dtype="pickup", created=0):
    return (i, 1, 1, items, Decimal("10.00"), Decimal("0.80"), Decimal("10.80"), status, dtype, None, None, None,
            ts(created), ts(updated))


def test_canonical_orders_versions_items_and_quarantine(spark):
    rows = [
        _order(1, '[{"menu_id": 5, "quantity": 2}]', "PENDING", 0),
        _order(1, '[{"menu_id": 5, "quantity": 2}]', " Delivered  ", 5),  # later version wins
        _order(1, '[{"menu_id": 5, "quantity": 2}]', " Delivered  ", 5),  # identical copy
        _order(2, '[{"menu_id": "7", "quantity": 1}]'),  # menu id as a string
        _order(3, '[{"menu_id": 8, "quantity": '),  # truncated
        _order(4, '{"menu_id": 9, "quantity": 1}'),  # an object, not an array
        _order(5, '[{"menu_id": 9, "quantity": 1}, {"menu_id": 9, "quantity": 0}]', dtype=None),
        _order(6, None, "refunded"),
    ]
    good, bad = canonical_orders(spark.createDataFrame(rows, RAW["food_orders"]))
    got = {r["id"]: r for r in good.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1]["status"] == "delivered" and got[1]["updated_at"] == ts(5)
    assert [len(got[i]["items"]) for i in (1, 2, 3, 4, 5)] == [1, 0, 0, 0, 2]
    assert got[5]["delivery_type"] == "pickup"
    assert [(r["id"], r["reason"]) for r in bad.collect()] == [(6, "unknown_status")]


def _zone_graph(spark):
    links = [("A", "B", 10), ("A", "C", 1), ("C", "D", 1), ("D", "B", 1), ("B", "F", 2), ("C", "F", 9)]
    both = links + [(b, a, k) for a, b, k in links]
    return spark.createDataFrame(both + [("E", "E", 1)], "src string, dst string, km int").filter("src != 'E'")


def _brute_paths(edges, key):
    """All-pairs best paths by exhaustive search over simple paths, ranked by ``key``."""
    adj = {}
    for a, b, k in edges:
        adj.setdefault(a, []).append((b, k))
    best = {}
    for origin in adj:
        stack = [(origin, [origin], 0)]
        while stack:
            at, path, km = stack.pop()
            for nxt, k in adj.get(at, []):
                if nxt in path:
                    continue
                cand = (len(path), km + k, path + [nxt])
                cur = best.get((origin, nxt))
                if cur is None or key(cand) < key(cur):
                    best[(origin, nxt)] = cand
                stack.append((nxt, path + [nxt], km + k))
    return best


def test_fewest_hop_and_km_paths_match_exhaustive_search(spark):
    zg = _zone_graph(spark)
    edges = [tuple(r) for r in zg.collect()]
    hops = {(r["origin"], r["destination"]): (r["hops"], r["km"], list(r["path"]))
            for r in P.fewest_hop_paths(zg).collect()}
    assert hops == _brute_paths(edges, key=lambda c: (c[0], c[1], c[2]))
    kms = {(r["origin"], r["destination"]): (r["km"], r["hops"]) for r in P.shortest_km(zg).collect()}
    brute = _brute_paths(edges, key=lambda c: (c[1], c[0]))
    assert kms == {k: (v[1], v[0]) for k, v in brute.items()}
    assert hops[("A", "B")][:2] == (1, 10) and kms[("A", "B")] == (3, 3)


def test_referral_closure_with_cycle_and_self_loop(spark):
    pairs = [("1", "2"), ("2", "3"), ("3", "1"), ("4", "4"), ("5", "1")]
    got = {tuple(r) for r in P.reachable_pairs(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    reach = {}
    for s, _ in pairs:
        seen, todo = set(), [s]
        while todo:
            for a, b in pairs:
                if a == todo[-1] and b not in seen:
                    seen.add(b)
                    todo.append(b)
                    break
            else:
                todo.pop()
        reach[s] = seen
    assert got == {(s, d) for s, ds in reach.items() for d in ds}


def _nn_model(orders, start, dist):
    """Sequential nearest-neighbour walk over (order_id, place, age) rows."""
    left = list(orders)
    cur, out = start, []
    while left:
        nxt = min(left, key=lambda o: (dist(cur, o[1]), o[2], o[0]))
        out.append((nxt[0], len(out) + 1, nxt[1], dist(cur, nxt[1])))
        cur = nxt[1]
        left.remove(nxt)
    return out


def test_nearest_neighbor_routes_match_sequential_walk(spark):
    matrix = spark.createDataFrame([("A", "B", 5), ("A", "C", 2), ("B", "C", 4)], "zone_a string, zone_b string, km bigint")
    pend = [(1, "x", "B", "R1", "A", 1.0, "pending", ts(3)), (2, "x", "C", "R1", "A", 1.0, "ready", ts(1)),
            (3, "x", None, "R1", "A", 1.0, "ready", ts(2)), (4, "x", "Nowhere", "R1", "A", 1.0, "ready", ts(0)),
            (5, "x", "B", "R1", "A", 1.0, "ready", None), (6, "x", "C", "R2", "B", 1.0, "ready", ts(4))]
    schema = ("order_id long, customer string, delivery_zone string, restaurant_name string, restaurant_zone string, "
              "total double, status string, created_at timestamp_ntz")
    got = {r["order_id"]: (r["sequence"], r["place"], r["leg_km"])
           for r in R.nearest_neighbor_routes(spark.createDataFrame(pend, schema), matrix).collect()}
    km = {("A", "B"): 5, ("A", "C"): 2, ("B", "C"): 4}

    def dist(a, b):
        return 0 if a == b else km.get((min(a, b), max(a, b)), 999)

    want = {}
    for group, zone in (("R1", "A"), ("R2", "B")):
        rows = [(o, dz or zone, (c is None, c or T0, o)) for o, _, dz, g, _, _, _, c in pend if g == group]
        for oid, seq, place, leg in _nn_model(rows, zone, dist):
            want[oid] = (seq, place, leg)
    assert got == want


def test_assign_tables_matches_one_at_a_time(spark):
    restaurants = spark.createDataFrame([(1, 4), (2, 3)], "id long, total_tables int")
    day = dt.date(2025, 3, 1)
    bookings = spark.createDataFrame(
        [(1, 1, day, "reserved", 2), (1, 1, day, "reserved", 3), (1, 1, day, "cancelled", 1),
         (2, 1, day, "reserved", None), (2, 1, day, "reserved", 9)],
        "restaurant_id long, user_id long, date date, status string, table_number int")
    reqs = [(i, r, day, ts(m)) for i, (r, m) in enumerate([(1, 5), (1, 1), (1, 9), (2, 2), (2, 3), (7, 0)], start=1)]
    requests = spark.createDataFrame(reqs, "request_id long, restaurant_id long, date date, requested_at timestamp_ntz")
    got = {r["request_id"]: (r["table_number"], r["reason"])
           for r in O.assign_tables(requests, bookings, restaurants).collect()}
    state = {1: (2, {2, 3}, 4), 2: (2, {9}, 3)}
    want = {}
    for rid, rest, _, _ in sorted(reqs, key=lambda r: (r[3], r[0])):
        if rest not in state:
            want[rid] = (None, "unknown_restaurant")
            continue
        c, taken, t = state[rest]
        free = [n for n in range(1, t + 1) if n not in taken]
        if c < t and free:
            want[rid] = (free[0], None)
            state[rest] = (c + 1, taken | {free[0]}, t)
        else:
            want[rid] = (None, "full")
    assert got == want


def test_email_patches_follow_request_order(spark):
    users = spark.createDataFrame(
        [(1, "a@x", "A", "customer", True, T0, T0), (2, "b@x", "B", "customer", True, T0, T0),
         (3, "z@x", "C", "customer", True, T0, T0)],
        "id long, email string, name string, role string, active boolean, created_at timestamp_ntz, "
        "updated_at timestamp_ntz")

    def patch(rid, target, minutes, **fields):
        return (rid, "user", target, "patch", target, [(k, v) for k, v in fields.items()], ts(minutes))

    feed = spark.createDataFrame([
        patch(10, 3, 0, email="b@x"),  # user 2 still holds b@x: refused
        patch(11, 2, 1, email="c@x"),  # user 2 moves to c@x
        patch(12, 3, 2, email="b@x"),  # now free: accepted
        patch(13, 1, 3, email="c@x"),  # held by user 2: refused
        patch(14, 9, 4, name="nobody"),  # unknown target
        patch(15, 1, 5, name=None),  # explicit null
    ], RAW["change_requests"])
    snapshot, rejected = O.patch_users(users, feed)
    assert {(r["request_id"], r["reason"]) for r in rejected.collect()} == {
        (10, "email_taken"), (13, "email_taken"), (14, "unknown_target")}
    got = {r["id"]: (r["email"], r["name"], r["updated_at"]) for r in snapshot.collect()}
    assert got == {1: ("a@x", None, ts(5)), 2: ("c@x", "B", ts(1)), 3: ("b@x", "C", ts(2))}


def test_sequence_number_spreads_a_hot_group(spark):
    from larder.functions.ranking import sequence_number
    df = spark.range(0, 5000).select((F.col("id") % 3 == 0).cast("int").alias("g"), F.col("id"))
    got = sequence_number(df, ["g"], ["id"], "n").collect()
    for g in (0, 1):
        ids = sorted(r["id"] for r in got if r["g"] == g)
        assert sorted((r["id"], r["n"]) for r in got if r["g"] == g) == [(i, k + 1) for k, i in enumerate(ids)]
