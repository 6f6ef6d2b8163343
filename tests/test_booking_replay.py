"""Bookings, requests and cancellations replayed one at a time. All rows are made up for the test."""

from __future__ import annotations

import datetime
import random

from larder.operators.booking_replay import replay_bookings
from larder.schemas import RAW

START = datetime.datetime(2025, 3, 1)


def _model(bookings, requests, cancels, tables):
    """Serve one event after the other, looking for the lowest free table each time."""
    events = []
    for number, user, place, date, status, created, updated in bookings:
        events.append(((created, 1, number, 0), "booking", number, place, date))
        own = [at for _, target, by, at in sorted(cancels, key=lambda c: (c[3], c[0])) if target == number and by == user]
        freed = updated if status == "cancelled" else own[0] if own else None
        if freed:
            events.append(((freed, 0, number, 0) if freed > created else (created, 1, number, 1), "cancel", number, place, date))
    events += [((at, 2, number, 0), "request", number, place, date) for number, place, date, at in requests]
    taken, result = {}, {}
    for _, kind, number, place, date in sorted(events):
        day = taken.setdefault((place, date), {})
        if kind == "cancel":
            day.pop(("booking", number), None)
            continue
        free = [t for t in range(1, tables.get(place, 0) + 1) if t not in day.values()]
        if free:
            day[kind, number] = free[0]
        result[kind, number] = (free[0], None) if free else (None, "full" if place in tables else "unknown_restaurant")
    return result


def test_replay_equals_one_event_at_a_time(spark):
    rng = random.Random(4)
    at = lambda: START + datetime.timedelta(hours=rng.randrange(60))
    tables = {1: 3, 2: 0, 3: 1, 4: 7}
    day = lambda: datetime.date(2025, 4, rng.choice([1, 1, 1, 2]))
    place = lambda: rng.choice([1, 1, 1, 2, 3, 4, 9])
    bookings = [(k, rng.randrange(3), place(), day(), rng.choice(["reserved", "reserved", "cancelled"]), at(), at()) for k in range(400)]
    requests = [(k, place(), day(), at()) for k in range(300)]
    cancels = [(k, rng.randrange(420), rng.randrange(3), at()) for k in range(500)]
    frames = [
        spark.createDataFrame(bookings, "id long, user_id long, restaurant_id long, date date, status string, created_at timestamp_ntz,"
                                        " updated_at timestamp_ntz"),
        spark.createDataFrame(requests, "request_id long, restaurant_id long, date date, requested_at timestamp_ntz"),
        spark.createDataFrame([(k, "booking", b, "cancel", user, [], t) for k, b, user, t in cancels]
                              + [(900, "order", 1, "cancel", 0, [], START), (901, "booking", 1, "patch", 0, [], START)], RAW["change_requests"]),
        spark.createDataFrame(list(tables.items()), "id long, total_tables int")]
    got = {(r["source"], r["id"]): (r["table_number"], r["reason"]) for r in replay_bookings(*frames).collect()}
    want = _model(bookings, requests, cancels, tables)
    assert got == want and len(got) == 700
    assert {reason for _, reason in want.values()} == {None, "full", "unknown_restaurant"}
