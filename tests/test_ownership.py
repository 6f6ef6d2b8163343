"""Patches by owners, against a replay of one request after the other. The requests are made up for the test."""

from __future__ import annotations

import datetime
import random

from larder.operators.ownership import field_settings, judge_patches
from larder.schemas import RAW

NOW = datetime.datetime(2025, 1, 1)


def _replay(feed, roles, owners, menus):
    """The reasons and the last settings, one request after the other."""
    owners, menus, reasons, settings = dict(owners), dict(menus), {}, {}
    for number, entity, target, _, by, changes, _ in sorted(feed, key=lambda r: (r[6], r[0])):
        place = target if entity == "restaurant" else menus.get(target)
        reason = ("unknown_user" if by not in roles else "wrong_role" if roles[by] != "admin"
                  else "unknown_dish" if entity == "dish" and target not in menus
                  else "unknown_restaurant" if place not in owners else "not_owner" if owners[place] != by else None)
        reasons[number] = reason
        for field, value in changes if reason is None else []:
            settings[entity, target, field] = value, number
            if field == "admin_id":
                owners[target] = value and int(value)
            elif field == "restaurant_id":
                menus[target] = value and int(value)
    return reasons, settings


def test_patches_count_only_from_the_owner_of_the_moment(spark):
    rng = random.Random(5)
    roles = {k: "admin" if k < 4 else "customer" for k in range(5)}
    owners, menus = {k: k % 4 for k in range(4)}, {k: k % 5 for k in range(6)}
    feed = []
    for number in range(400):
        entity = rng.choice(["restaurant", "dish"])
        handed = ("admin_id", rng.choice("0123")) if entity == "restaurant" else ("restaurant_id", rng.choice("01234"))
        changes = [rng.choice([("name", rng.choice(["a", "b", None])), handed]) for _ in range(rng.randrange(1, 4))]
        feed.append((number, entity, rng.randrange(5 if entity == "restaurant" else 7), "patch", rng.choice([0, 0, 1, 1, 2, 3, 4, 5]),
                     changes, NOW + datetime.timedelta(hours=rng.randrange(150))))
    users = spark.createDataFrame(list(roles.items()), "id long, role string")
    restaurants = spark.createDataFrame(list(owners.items()), "id long, admin_id long")
    dishes = spark.createDataFrame(list(menus.items()), "id long, restaurant_id long")
    others = [(900, "restaurant", 0, "delete", 0, [], NOW), (901, "user", 0, "patch", 0, [("name", "c")], NOW)]
    judged = judge_patches(spark.createDataFrame(feed + others, RAW["change_requests"]), users, restaurants, dishes).cache()
    reasons, settings = _replay(feed, roles, owners, menus)
    assert {r["request_id"]: r["reason"] for r in judged.collect()} == reasons
    assert sum(r is None for r in reasons.values()) > 50 and len(set(reasons.values())) == 6
    rows = field_settings(judged.filter("reason is null")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == settings
